"""Convert texts to sets of hashed word shingles."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from holdfast.llm.buffers import (
    differs_from_previous,
    list_array,
    mix_hashes,
    lengths_to_offsets,
    slice_text_batches,
)
from holdfast.llm.corpus import row_key, select_texts

SET_SCHEMA = "doc_id long, row_key string, digest binary, shingles array<long>"


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, distinct ``shingles`` as sorted 64-bit hashes, and their ``digest``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    produces a single shingle containing all of them; a text with no words produces no shingles.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = list(_sets(*_word_hashes(batch["text"]), shingle_words))
            digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            shingles = list_array(
                np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
            )
            yield batch.drop_columns("text").append_column(
                "digest", digests
            ).append_column("shingles", shingles)

    return (
        select_texts(docs)
        .select("doc_id", row_key().alias("row_key"), "text")
        .mapInArrow(shingle_batches, SET_SCHEMA)
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[words.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _sets(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> Iterator[np.ndarray]:
    shingles = _window_hashes(word_hashes, shingle_words)
    for start, end in pairwise(offsets.tolist()):
        if end - start < shingle_words:
            yield _window_hashes(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            yield sorted_shingles[differs_from_previous(sorted_shingles)]


def _window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes = mix_hashes(hashes + word_hashes[offset : offset + len(hashes)])
    return hashes.view(np.int64)
