"""Bit-packing that stores several small integer codes in each word."""

import numpy as np

# A 2-D array of packed words, plus the (word row, bit offset, bit width) of each row of codes.
PackedCodes = tuple[np.ndarray, list[tuple[int, int, int]]]


def packed(codes: np.ndarray) -> PackedCodes:
    """Bit-pack rows of unsigned codes, widest first, placing each in the first word with enough free bits."""
    widths = [int(max_code).bit_length() for max_code in codes.max(axis=1)]
    words = np.zeros_like(codes, order="C")
    used_bits = [0] * len(codes)
    fields = {}
    for row, width in sorted(enumerate(widths), key=lambda field: -field[1]):
        word = next(
            word
            for word, n_bits in enumerate(used_bits)
            if n_bits + width <= 8 * codes.itemsize
        )
        fields[row] = word, used_bits[word], width
        words[word] |= codes[row] << used_bits[word]
        used_bits[word] += width
    return words[: max(1, np.count_nonzero(used_bits))], [
        fields[row] for row in range(len(codes))
    ]


def unpack_codes(codes: PackedCodes) -> np.ndarray:
    words, fields = codes
    rows = np.empty((len(fields), words.shape[1]), words.dtype)
    for row, (word, bit_offset, width) in zip(rows, fields):
        shifted = (
            np.right_shift(words[word], bit_offset, out=row)
            if bit_offset
            else words[word]
        )
        np.bitwise_and(shifted, 2**width - 1, out=row)
    return rows
