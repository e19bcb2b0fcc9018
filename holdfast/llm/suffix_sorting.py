"""Build suffix and longest common prefix (LCP) arrays by external induced sorting, for texts that may exceed memory.

A suffix is S-type (``rising``) if it is smaller than the next suffix, and L-type otherwise. An LMS (leftmost S-type)
suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending pass through a
priority queue induces the order of all L-type suffixes, and a descending pass that of all S-type suffixes: popping a
suffix pushes the suffix that starts one symbol earlier. The LMS suffixes are ordered by recursively sorting a reduced
text with one symbol per LMS suffix, which is at most half as long. Each queue entry stores its LCP in bytes with the
previous entry, induced along with the order (Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External
Memory", 2013).

All text-sized arrays come from a ``ScratchAllocator``, and are processed ``BATCH`` entries at a time.
"""

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.buffers import run_starts

BATCH = 2**14
MAX_DEPTH = 2**15 - 1
# Sentinel for an LCP that cannot be induced because the adjacent entry came from another batch or queue.
_UNKNOWN = -1

SuffixEntries = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ScratchAllocator:
    """Allocates zeroed arrays. If ``folder`` is set, those over ``max_array_bytes`` are memory-mapped temp files."""

    folder: str | None
    max_array_bytes: int

    def array(self, length: int, dtype: np.typing.DTypeLike) -> np.ndarray:
        if (
            self.folder is None
            or length * np.dtype(dtype).itemsize <= self.max_array_bytes
        ):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.memmap(file, dtype, "w+", shape=length).view(np.ndarray)


def sort_suffixes(
    padded_text: np.ndarray, depth: int, scratch: ScratchAllocator
) -> SuffixEntries:
    """Return the suffix array and each suffix's LCP with the previous one, capped at ``depth`` bytes.

    ``padded_text`` holds the text bytes followed by ``depth`` bytes of padding, which are not part of the text.
    """
    length = len(padded_text) - depth
    return _Level(
        _Text(padded_text, depth, scratch), padded_text[:length], 256, None
    ).sorted_suffixes()


def batches(length: int) -> Iterator[slice]:
    return (
        slice(start, min(start + BATCH, length)) for start in range(0, length, BATCH)
    )


class _Text:
    def __init__(
        self, padded_text: np.ndarray, depth: int, scratch: ScratchAllocator
    ) -> None:
        self.length = len(padded_text) - depth
        self.depth = depth
        self.scratch = scratch
        self.windows = sliding_window_view(padded_text, depth)
        self.index_type = np.int32 if self.length < 2**30 else np.int64

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct byte comparison."""
        mismatches = np.ones((len(left), self.depth + 1), bool)
        np.not_equal(self.windows[left], self.windows[right], out=mismatches[:, :-1])
        return np.minimum(
            mismatches.argmax(axis=1), self.length - np.maximum(left, right)
        )


class _SuffixQueue:
    """A priority queue of suffixes and their LCPs. Entries with the same key are popped in FIFO order.

    The number of entries per key is known in advance, so each key gets a contiguous bucket in the backing arrays. A
    push appends to that bucket, and popping is a single sequential scan of the arrays.
    """

    def __init__(self, bucket_sizes: np.ndarray, scratch: ScratchAllocator) -> None:
        self.tails = scratch.array(len(bucket_sizes), bucket_sizes.dtype)
        total = 0
        for part in batches(len(bucket_sizes)):
            ends = total + bucket_sizes[part].cumsum()
            self.tails[part], total = ends - bucket_sizes[part], ends[-1]
        self.suffixes = scratch.array(total, bucket_sizes.dtype)
        self.commons = scratch.array(total, np.int16)
        self.filled = scratch.array(total + 1, bool)

    def push(
        self, keys: np.ndarray, suffixes: np.ndarray, lcps: np.ndarray | None
    ) -> None:
        """Add entries, which must already be sorted by key."""
        group_starts = run_starts(keys)
        distinct_keys = keys.take(group_starts).astype(np.intp)
        counts = np.concatenate([group_starts, [len(keys)]])[1:] - group_starts
        tails = self.tails.take(distinct_keys)
        slots = (tails - group_starts).repeat(counts) + np.arange(len(keys))
        self.tails[distinct_keys] = tails + counts
        self.suffixes[slots], self.filled[slots] = suffixes, True
        if lcps is not None:
            self.commons[slots], self.commons[tails] = lcps, _UNKNOWN

    def pops(self) -> Iterator[slice]:
        """Yield slices of the smallest entries, stopping each at the first slot that a later push could fill."""
        head = 0
        while self.filled[head]:
            is_filled = self.filled[head : head + BATCH]
            end = head + (int(is_filled.argmin()) or len(is_filled))
            yield slice(head, end)
            head = end


class _Level:
    """One recursion level. ``origins`` maps symbols to byte offsets; at the top level the symbols are the bytes."""

    def __init__(
        self,
        text: _Text,
        symbols: np.ndarray,
        n_symbols: int,
        origins: np.ndarray | None,
    ) -> None:
        self.text = text
        self.symbols = symbols
        self.n_symbols = n_symbols
        self.origins = origins
        self.rises = text.scratch.array(len(symbols), bool)
        for part in reversed(list(batches(len(symbols) - 1))):
            current = symbols[part]
            following = symbols[part.start + 1 : part.stop + 1]
            # In a run of equal symbols, the suffix type is determined by the first different symbol after the run.
            mismatch_idx = np.where(
                current != following, np.arange(len(current)), len(current)
            )
            is_s_type = np.append(current < following, self.rises[part.stop])
            self.rises[part] = is_s_type[
                np.minimum.accumulate(mismatch_idx[::-1])[::-1]
            ]

    def sorted_suffixes(self) -> SuffixEntries:
        lms_suffixes = self._gather(
            self._valleys_among(np.arange(part.start, part.stop))
            for part in self._batches()
        )
        lcps = np.zeros(len(lms_suffixes), np.int16) if len(lms_suffixes) < 2 else None
        if lcps is None:
            order, lcps = self._reduced(lms_suffixes).sorted_suffixes()
            lms_suffixes = self._gather(
                lms_suffixes[order[part]] for part in batches(len(order))
            )
        return self._induce(lms_suffixes, lcps)

    def _reduced(self, lms_suffixes: np.ndarray) -> "_Level":
        """Build the reduced text, whose symbols are the ranks of the LMS substrings (one LMS position to the next)."""
        lengths = self._array(len(self.symbols))
        for part in batches(len(lms_suffixes) - 1):
            lengths[lms_suffixes[part]] = (
                lms_suffixes[part.start + 1 : part.stop + 1] - lms_suffixes[part] + 1
            )

        # Inducing from unsorted LMS suffixes sorts only the LMS substrings.
        partially_sorted, _ = self._induce(lms_suffixes, None)
        ranks = self._array(len(self.symbols))
        n_ranks = 0
        previous = lms_suffixes[-1:]
        for part in self._batches():
            lms_batch = np.append(previous, self._valleys_among(partially_sorted[part]))
            is_new = ~self._same_stretches(lms_batch[:-1], lms_batch[1:], lengths)
            ranks[lms_batch[1:]] = n_ranks + is_new.cumsum() - 1
            n_ranks = n_ranks + int(is_new.sum())
            previous = lms_batch[-1:]
        symbols = self._gather(
            ranks[lms_suffixes[part]] for part in batches(len(lms_suffixes))
        )
        origins = self._gather(
            self._origin(lms_suffixes[part]) for part in batches(len(lms_suffixes))
        )
        return _Level(self.text, symbols, n_ranks, origins)

    def _same_stretches(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compare pairs of LMS substrings for equality. The last substring has length 0 and never matches."""
        length = lengths.take(left)
        is_equal = (length == lengths.take(right)) & (length > 0)
        pending, offset = is_equal.nonzero()[0], 0
        while len(pending):
            symbols_match = self.symbols[offset:].take(left[pending]) == self.symbols[
                offset:
            ].take(right[pending])
            is_equal[pending], offset = symbols_match, offset + 1
            pending = pending[symbols_match & (length[pending] > offset)]
        return is_equal

    def _induce(
        self, lms_suffixes: np.ndarray, lcps: np.ndarray | None
    ) -> SuffixEntries:
        """Induce the order of all suffixes from the LMS suffixes, along with their LCPs if ``lcps`` is given."""
        ascending_queue = self._pass(lms_suffixes, lcps, rising=False)
        l_type_entries = self._falling_reversed(ascending_queue)
        descending_queue = self._pass(
            l_type_entries[0], None if lcps is None else l_type_entries[1], rising=True
        )
        # In the descending pass, each LCP is relative to the next larger suffix, so shift them by one.
        for part in batches(len(self.symbols) - 1):
            descending_queue.commons[part] = descending_queue.commons[
                part.start + 1 : part.stop + 1
            ]
        descending_queue.commons[-1:] = 0
        return descending_queue.suffixes[::-1], descending_queue.commons[::-1]

    def _pass(
        self, seeds: np.ndarray, lcps: np.ndarray | None, rising: bool
    ) -> _SuffixQueue:
        """Induce S-type suffixes in descending order if ``rising``, otherwise L-type suffixes in ascending order."""
        queue = _SuffixQueue(self._key_sizes(seeds, rising), self.text.scratch)
        for part in batches(len(seeds)):
            keys = self._keys(self.symbols.take(seeds[part]), rising) + 1
            order = keys.argsort(kind="stable")
            queue.push(
                keys[order],
                seeds[part][order],
                None if lcps is None else lcps[part][order],
            )
        if not rising and len(self.symbols):
            last_suffix = np.array([len(self.symbols) - 1])
            queue.push(
                self._keys(self.symbols[last_suffix], rising),
                last_suffix,
                np.array([_UNKNOWN]),
            )

        for part in queue.pops():
            predecessors = queue.suffixes[part] - 1
            parents = (
                (self.rises.take(predecessors) == rising) & (predecessors >= 0)
            ).nonzero()[0]
            keys = self._keys(self.symbols.take(predecessors.take(parents)), rising)
            order = keys.argsort(kind="stable")
            parents = parents.take(order)
            induced_lcps = (
                None if lcps is None else self._induced_commons(queue, part, parents)
            )
            queue.push(keys.take(order), predecessors.take(parents), induced_lcps)
        return queue

    def _induced_commons(
        self, queue: _SuffixQueue, part: slice, parents: np.ndarray
    ) -> np.ndarray:
        """Compute the LCPs of newly induced suffixes.

        For two suffixes with the same first symbol, the LCP is that symbol's length in bytes plus the minimum LCP in
        the range between their parents.
        """
        lcps = queue.commons[part]
        unknown_idx = (lcps == _UNKNOWN).nonzero()[0]
        left, right = (
            self._origin(queue.suffixes[part.start + unknown_idx - lag])
            for lag in (0, 1)
        )
        lcps[unknown_idx] = self.text.common(left, right)
        range_minima = np.minimum.reduceat(
            np.concatenate([lcps, lcps[:1]]), np.concatenate([[0], parents + 1])
        )
        suffixes = queue.suffixes[part][parents]
        return np.minimum(
            self._origin(suffixes) - self._origin(suffixes - 1) + range_minima[:-1],
            self.text.depth,
        )

    def _falling_reversed(self, ascending_queue: _SuffixQueue) -> SuffixEntries:
        """Return an ascending pass's L-type suffixes in descending order, each with its LCP with the previous one."""
        suffixes = self._array(len(ascending_queue.suffixes))
        count = 0
        lcps = self.text.scratch.array(len(suffixes) + 1, np.int16)
        for part in batches(len(suffixes)):
            is_l_type = ~self.rises.take(ascending_queue.suffixes[::-1][part])
            end = count + int(is_l_type.sum())
            suffixes[count:end] = ascending_queue.suffixes[::-1][part].compress(
                is_l_type
            )
            lcps[count + 1 : end + 1], count = (
                ascending_queue.commons[::-1][part].compress(is_l_type),
                end,
            )
        return suffixes[:count], lcps[:count]

    def _key_sizes(self, seeds: np.ndarray, rising: bool) -> np.ndarray:
        bucket_sizes = self._array(2 * self.n_symbols)
        increment = bucket_sizes.dtype.type(1)
        for part in self._batches():
            np.add.at(
                bucket_sizes,
                self._keys(
                    self.symbols[part].compress(self.rises[part] == rising), rising
                ),
                increment,
            )
        for part in batches(len(seeds)):
            np.add.at(
                bucket_sizes,
                self._keys(self.symbols.take(seeds[part]), rising) + 1,
                increment,
            )
        return bucket_sizes

    def _keys(self, symbols: np.ndarray, rising: bool) -> np.ndarray:
        """Map first symbols to even queue keys in pass order. The odd key after each is reserved for its seeds."""
        symbols = symbols.astype(
            np.uint16 if self.n_symbols <= 2**15 else self.text.index_type
        )
        return 2 * (self.n_symbols - 1 - symbols if rising else symbols)

    def _valleys_among(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes.compress(
            self.rises.take(suffixes) & ~self.rises.take(suffixes - 1) & (suffixes > 0)
        )

    def _origin(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes if self.origins is None else self.origins.take(suffixes)

    def _batches(self) -> Iterator[slice]:
        return batches(len(self.symbols))

    def _array(self, length: int) -> np.ndarray:
        return self.text.scratch.array(length, self.text.index_type)

    def _gather(self, parts: Iterator[np.ndarray]) -> np.ndarray:
        """Concatenate arrays whose total length is at most the number of LMS suffixes."""
        result = self._array(len(self.symbols) // 2)
        count = 0
        for part in parts:
            result[count : count + len(part)], count = part, count + len(part)
        return result[:count]
