import struct
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import queries
from holdfast.llm.corpus import vocabulary_path
from holdfast.llm.token_files import (
    chunk_index,
    pack_chunk,
    read_ids,
    read_token_files,
    write_token_files,
)
from holdfast.llm.tokenizing import TextEncoder
from tests.llm.samples import (
    create_corpus_df,
    make_edge_case_docs,
    generate_text,
    load_sample_docs,
)
from tests.support import data_dir

BYTE_BPE_PATH = vocabulary_path("byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x00",
    "a",
    "The",
    "é",
    "漢",
    "😀",
    "'s",
    "'",
    "42",
    ".",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += ["\r\n", "\x0b", "\x1c", "\x85", ",", "!", "|", "…", "s", "ll"]


@cache
def encoders(path):
    return TextEncoder(Path(path).read_bytes()), Tokenizer.from_file(path)


def stream_order(doc):
    doc_id, content = doc[0], (doc[1] or "").encode()
    return doc_id is None, doc_id or 0, zlib.crc32(content), content


def reference_token_stream(docs):
    start = 0
    for doc_id, text in sorted(docs, key=stream_order):
        ids = [
            *encoders(BYTE_BPE_PATH)[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        yield doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)
        start += len(ids)


@pytest.mark.parametrize(
    "path",
    [BYTE_BPE_PATH, vocabulary_path("word_bpe_49k.json")],
    ids=["by piece", "whole"],
)
@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
@example(["a\n\n<|endoftext|>", "a\n\n <|endoftext|>\n\n", "b"])
def test_batch_encoding_matches_per_text_encoding(path, texts):
    encoder, tokenizer = encoders(path)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pack_chunk_writes_four_compressed_byte_planes():
    ids = np.array([0x04030201, 0xFFFFFFFF, 7], np.uint32)
    packed = pack_chunk(ids)
    n_ids, low_plane_size, *_ = struct.unpack_from("<5I", packed)
    assert (
        n_ids == 3
        and zstandard.decompress(packed[20 : 20 + low_plane_size]) == b"\x01\xff\x07"
    )
    assert read_ids(pa.BufferReader(packed), 0, 3).tolist() == ids.tolist()


def test_edge_case_docs_round_trip_with_small_chunks(spark, as_if_large, tmp_path):
    docs = make_edge_case_docs() + [(i, generate_text(i, i)) for i in range(100)]
    output_dir = tmp_path / "token files"
    write_token_files(
        create_corpus_df(spark, docs),
        str(output_dir),
        BYTE_BPE_PATH,
        end_id=2,
        chunk_ids=500,
    )
    (output_dir / "data" / "000000-lost-attempt.planes").write_bytes(
        b"what a failed task left behind"
    )
    assert list(
        map(tuple, read_token_files(spark, str(output_dir)).orderBy("start").collect())
    ) == list(reference_token_stream(docs))

    stream = np.frombuffer(
        b"".join(ids for *_, ids in reference_token_stream(docs)), "<u4"
    )
    chunks = chunk_index(spark, str(output_dir)).collect()
    assert sum(chunk.n_ids for chunk in chunks) == len(stream)
    assert (
        1
        < sum(chunk.n_ids != 500 for chunk in chunks)
        <= len({chunk.shard for chunk in chunks})
    )
    for chunk in chunks:
        with pa.OSFile(str(output_dir / "data" / chunk.file)) as file:
            start = chunk.shard_start + chunk.chunk_start
            assert np.array_equal(
                read_ids(file, chunk.byte_offset, 1),
                stream[start : start + chunk.n_ids],
            )


def test_null_doc_ids_do_not_skew_shards(spark, as_if_large, tmp_path):
    docs = [(None, generate_text(20, i)) for i in range(200)]
    write_token_files(
        create_corpus_df(spark, docs), str(tmp_path), BYTE_BPE_PATH, end_id=2
    )
    assert list(
        map(tuple, read_token_files(spark, str(tmp_path)).orderBy("start").collect())
    ) == list(reference_token_stream(docs))
    assert (
        max(
            len(chunk.documents)
            for chunk in chunk_index(spark, str(tmp_path)).collect()
        )
        < len(docs) / 4
    )


def test_empty_corpus_produces_empty_stream(spark, tmp_path):
    write_token_files(
        create_corpus_df(spark, []), str(tmp_path), BYTE_BPE_PATH, end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_stream_query_matches_reference_on_sample_corpus(spark):
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_token_stream(load_sample_docs())
    ]
    assert (
        sorted(map(tuple, queries.token_stream(spark, data_dir("sf0.01")).collect()))
        == expected
    )
