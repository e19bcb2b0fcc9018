"""Merge rows with identical codes into weighted cells and partition the cells evenly.

Cells move in batches of many thousands; converting and shuffling them individually would cost far more than merging.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from holdfast.boosting.trees import MODEL_NO, rows_by_model, taken
from holdfast.columns import LABEL
from holdfast.sources.files import checkpoint_rows

# Tasks pre-aggregate this many rows at a time before the shuffle, so frequent cells do not cause partition skew.
ROWS_PER_PIECE = 262_144

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PIECES = f"{MODEL_NO} long, n_cells long, codes binary, counts binary"

# Maps rows of one ``model_no`` to their codes (one array per code position), keyed by each model trained on them.
Encoder = Callable[[int, pa.RecordBatch], Mapping[int, list[np.ndarray]]]


class CellBatch(NamedTuple):
    """Codes and total/positive row counts for a batch of one model's cells, with one column per cell."""

    model_no: int
    codes: np.ndarray
    counts: np.ndarray

    @property
    def n_cells(self) -> int:
        return self.codes.shape[1]

    def hashes(self) -> np.ndarray:
        hashes = np.zeros(self.n_cells, np.uint64)
        for codes in self.codes:
            hashes ^= codes
            hashes *= _HASH_FACTOR
        return hashes

    def merged(self) -> CellBatch:
        """Sort cells by hash and sum the counts of adjacent duplicates. Hash collisions never merge distinct cells."""
        order = self.hashes().argsort()
        codes = taken(self.codes, order)
        run_starts = np.flatnonzero(
            np.append(True, (codes[:, 1:] != codes[:, :-1]).any(axis=0))
        )
        counts = np.add.reduceat(
            taken(self.counts, order), run_starts, axis=1, dtype=np.uint64
        )
        return CellBatch(
            self.model_no,
            taken(codes, run_starts),
            counts.astype(np.min_scalar_type(counts.max())),
        )


def checkpoint_cells(
    df: DataFrame,
    encode: Encoder,
    code_type: np.dtype,
    task_count: Callable[[int], int],
    block_size: int,
) -> RDD:
    """Encode rows into a checkpointed RDD of cell batches. ``task_count`` maps cell count to partition count."""
    serialized_df = checkpoint_rows(
        df.mapInArrow(
            lambda batches: _serialize_batches(
                _encode_batches(batches, encode, code_type)
            ),
            _PIECES,
        )
    )
    sizes = dict(sorted(serialized_df.groupBy(MODEL_NO).sum("n_cells").collect()))
    cells = _rebalance_cells(
        serialized_df.rdd.map(partial(_deserialize_batch, code_type)),
        sizes,
        task_count(sum(sizes.values())),
        block_size,
    )
    cells.checkpoint()
    cells.count()
    return cells


def _rebalance_cells(
    batches: RDD, sizes: Mapping[int, int], n_tasks: int, block_size: int
) -> RDD:
    """Repartition cells evenly, merge duplicates, and rebatch them into about ``block_size`` cells each.

    Cells are range-partitioned by model and hash into equal-sized ranges. This keeps a small model in a few
    partitions, spreads a large one across many, and gives each of a model's partitions an even share of every leaf.
    """
    n_cells = max(1, sum(sizes.values()))
    ranges_per_task = math.ceil(n_cells / n_tasks / block_size)
    spans = dict(zip(sizes, pairwise([0, *accumulate(sizes.values())])))
    return (
        batches.flatMap(
            partial(_split_by_hash_range, spans, n_tasks * ranges_per_task / n_cells)
        )
        .repartitionAndSortWithinPartitions(
            n_tasks, lambda range_id: range_id // ranges_per_task
        )
        .mapPartitions(
            lambda records: _concat_by_model(
                _merge_hash_ranges(records), block_size // 2
            )
        )
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encode: Encoder, code_type: np.dtype
) -> Iterator[CellBatch]:
    for batch in batches:
        is_positive = np.asarray(batch[LABEL]) == 1
        features = batch.drop_columns([MODEL_NO, LABEL])
        counts = np.array([np.ones_like(is_positive), is_positive], np.uint8)
        for input_model_no, indices in rows_by_model(batch[MODEL_NO]):
            model_features = (
                features if len(indices) == len(batch) else features.take(indices)
            )
            for model_no, codes in encode(input_model_no, model_features).items():
                yield CellBatch(
                    model_no, np.array(codes, code_type), taken(counts, indices)
                )


def _serialize_batches(batches: Iterable[CellBatch]) -> Iterator[pa.RecordBatch]:
    for batch in map(CellBatch.merged, _concat_by_model(batches, ROWS_PER_PIECE)):
        arrays = {"codes": [batch.codes.tobytes()], "counts": [batch.counts.tobytes()]}
        yield pa.record_batch(
            {MODEL_NO: [batch.model_no], "n_cells": [batch.n_cells], **arrays}
        )


def _deserialize_batch(code_type: np.dtype, stored: Row) -> CellBatch:
    model_no, n_cells, codes, counts = stored
    return CellBatch(
        model_no,
        np.frombuffer(codes, code_type).reshape(-1, n_cells),
        np.frombuffer(counts, f"u{len(counts) // (2 * n_cells)}").reshape(2, n_cells),
    )


def _split_by_hash_range(
    spans: Mapping[int, tuple[int, int]], stretches_per_cell: float, piece: CellBatch
) -> Iterator[tuple]:
    """Split a merged (hash-sorted) batch into slices keyed by hash range id."""
    start, end = spans[piece.model_no]
    positions = np.minimum(start + piece.hashes() / 2.0**64 * (end - start), end - 1)
    range_ids = (positions * stretches_per_cell).astype(np.int64)
    for lo, hi in pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)), piece.n_cells]
    ):
        yield int(range_ids[lo]), (
            piece.model_no,
            piece.codes[:, lo:hi],
            piece.counts[:, lo:hi],
        )


def _merge_hash_ranges(records: Iterable[tuple]) -> Iterator[CellBatch]:
    for _, group in groupby(records, lambda record: record[0]):
        yield from map(
            CellBatch.merged,
            _concat_by_model((CellBatch(*fields) for _, fields in group), math.inf),
        )


def _concat_by_model(
    batches: Iterable[CellBatch], n_cells: float
) -> Iterator[CellBatch]:
    """Buffer batches until they total at least ``n_cells`` cells or input ends, then concatenate them by model."""
    batches = iter(batches)
    while True:
        buffers, size = defaultdict(list), 0
        while size < n_cells and (batch := next(batches, None)):
            buffers[batch.model_no].append((batch.codes, batch.counts))
            size += batch.n_cells
        if not buffers:
            return
        for model_no, arrays in buffers.items():
            yield CellBatch(model_no, *map(np.hstack, zip(*arrays)))
