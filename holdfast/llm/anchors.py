"""Content-defined splitting of texts, such that identical byte windows fall in fragments with the same anchor.

A window's anchor is a substring of over half its length, determined only by the window's content: it starts at the
position of the minimum seed hash, modulo the number of possible starts (Groot Koerkamp and Pibiri, "The mod-minimizer",
2024). Adjacent windows usually share an anchor, and a fragment is a run of consecutive windows that do.
"""

from typing import NamedTuple

import numpy as np

from holdfast.llm.buffers import differs_from_previous, mix_hashes

# Windows per chunk, small enough that a position fits in the low 16 bits of a uint32.
_STEP = 2**15
_SEED_BYTES = 7
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Fragment i belongs to text ``rows[i]`` and covers the windows starting in ``[starts[i], stops[i])``."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Fragments:
    """Split the concatenated texts in ``data`` into fragments. Each window within a text belongs to exactly one."""
    n_starts = max((window_size + 1 - _SEED_BYTES) // 2, 1)
    anchor_bytes = window_size - n_starts + 1
    padded = np.concatenate([data, np.zeros(window_size + 8, np.uint8)])
    words = np.ndarray(len(data) + window_size, "<u8", padded, strides=1)
    text_stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[text_stops] = True

    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for base in range(0, len(data), _STEP):
        n_windows = min(_STEP, len(data) - base)
        chunk = words[base : base + n_windows + window_size].copy()
        anchor_positions = _anchor_positions(chunk, n_windows, n_starts)
        local_starts = (
            differs_from_previous(anchor_positions)
            | is_boundary[base : base + n_windows]
        ).nonzero()[0]
        starts.append(base + local_starts)
        anchors.append(
            _hash_substrings(
                chunk, anchor_positions[local_starts].astype(np.intp), anchor_bytes
            )
        )

    starts = np.concatenate(starts)
    rows = np.repeat(
        np.arange(len(text_stops)), np.diff(np.searchsorted(starts, offsets))
    )
    fragments = Fragments(
        rows,
        starts,
        np.append(starts, len(data))[1:],
        np.concatenate(anchors).view(np.int64),
    )
    within_text = starts < text_stops[rows]
    return Fragments(*(column[within_text] for column in fragments))


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash ``length`` bytes from each start position. ``words`` holds the 64-bit word at every byte offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix_hashes(
            hashes
            + (
                words[offset:].take(starts)
                << np.uint64(8 * max(offset + 8 - length, 0))
            )
        )
    return hashes


def _anchor_positions(words: np.ndarray, n_windows: int, n_starts: int) -> np.ndarray:
    seed_hashes = (words << np.uint64(8 * (8 - _SEED_BYTES))) * _GOLDEN_RATIO
    positions = np.arange(len(words), dtype=np.uint32)
    minima = (seed_hashes >> np.uint64(48)).astype(np.uint32) << 16 | positions
    span = 1
    while span < 2 * n_starts:
        step = min(span, 2 * n_starts - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    min_positions = minima[:n_windows] & 0xFFFF
    return min_positions - np.uint32(n_starts) * (
        min_positions - positions[:n_windows] >= n_starts
    )
