"""Batch tokenization of Arrow text columns with a ``tokenizers`` vocabulary."""

import json
import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdfast.llm.buffers import binary_array, flatten_to_bytes

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 64 * 2**20
_PIECES_PER_CALL = 256

# Byte classes. The last two are printable.
_UNKNOWN, _SPACE, _BREAK, _PUNCTUATION, _ALPHANUMERIC = range(5)


class TextEncoder:
    """Caching encoder that returns the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer encodes words, punctuation and line breaks independently of each other. Texts are split
    wherever their ASCII characters guarantee a pre-token boundary, and each distinct piece is encoded once. For other
    tokenizers, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_bytes: bytes) -> None:
        # A task has one core; the library would otherwise start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_bytes)
        self.kinds = (
            _classify_bytes(config) if _is_plain_byte_level(config) else bytes(256)
        )
        self.known_pieces = self.known_ids = pa.array([], pa.large_binary())

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_to_bytes(column)
        byte_classes = np.frombuffer(bytearray(data).translate(self.kinds), np.uint8)
        # Mask each text's first byte so it cannot affect boundary detection in the preceding text.
        byte_classes[text_offsets[text_offsets < len(data)]] = _UNKNOWN
        is_boundary = _pretoken_boundaries(byte_classes)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        ids, piece_offsets = flatten_to_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(ID_TYPE),
            piece_offsets[np.searchsorted(boundaries, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct pieces, encoding any cache misses.

        A full cache evicts its newer half, because the older half holds the frequent pieces.
        """
        indices = np.full(len(pieces) + 1, -1)
        indices[pc.index_in(self.known_pieces, pieces).fill_null(-1).to_numpy()] = (
            np.arange(len(self.known_pieces))
        )
        misses = np.flatnonzero(indices[:-1] < 0)
        indices[misses] = len(self.known_pieces) + np.arange(len(misses))
        batches = [
            pieces.take(misses[i : i + _PIECES_PER_CALL])
            for i in range(0, len(misses), _PIECES_PER_CALL)
        ]
        self.known_pieces = pa.concat_arrays([self.known_pieces, *batches])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, *map(self._encode_each, batches)]
        )
        ids = self.known_ids.take(indices[:-1])
        if self.known_pieces.nbytes + self.known_ids.nbytes > CACHE_BYTES:
            half = len(self.known_pieces) // 2
            self.known_pieces, self.known_ids = (
                self.known_pieces[:half],
                self.known_ids[:half],
            )
        return ids

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        strings = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return binary_array(
            ids.values.to_numpy().view(np.uint8),
            ids.offsets.to_numpy() * ID_TYPE.itemsize,
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


def _classify_bytes(config: dict) -> bytes:
    """Build a translation table that maps each byte to its class.

    An added token must not be split, and it terminates the preceding text. Its first character and its punctuation
    therefore cannot be used to detect boundaries, and are classified as unknown.
    """
    classes = (
        dict.fromkeys(string.punctuation, _PUNCTUATION)
        | dict.fromkeys("\t\n\r", _BREAK)
        | {" ": _SPACE}
    )
    classes |= dict.fromkeys(string.ascii_letters + string.digits, _ALPHANUMERIC)
    for added_token in (token["content"] for token in config["added_tokens"]):
        classes |= dict.fromkeys(
            {added_token[0], *set(added_token).intersection(string.punctuation)},
            _UNKNOWN,
        )
    return bytes(classes.get(chr(byte), _UNKNOWN) for byte in range(256))


def _pretoken_boundaries(byte_classes: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token boundaries, with one entry before each byte and one at the end.

    A space attaches to the following piece; a tab or line break forms its own piece.
    """
    padded = np.pad(byte_classes, (2, 2))
    is_printable = padded >= _PUNCTUATION
    is_whitespace = (padded == _SPACE) | (padded == _BREAK)
    previous, current = padded[1:-2], padded[2:-1]
    return (
        (is_whitespace[2:-1] & (is_printable[1:-2] | is_printable[3:]))
        | ((previous == _BREAK) & is_printable[2:-1])
        | ((previous == _ALPHANUMERIC) & (current == _PUNCTUATION))
    )
