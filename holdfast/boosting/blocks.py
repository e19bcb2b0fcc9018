"""Cached, distributed training data for the repeated passes of boosting.

Rows are encoded as short vectors of integer codes. Rows with identical codes are merged into weighted cells, since
no tree can distinguish them, and cells are packed into blocks that tasks read without parsing. Each pass aggregates
gradients over all blocks. Unless the aggregates are tiny, they are also reduced and finalized on the executors.

Blocks are cached as an RDD, whose bytes reach a task without conversion. A cached DataFrame would be converted to
rows and then to Arrow on every pass, which takes several times as long as the aggregation. Data transfer is still a
large part of each pass, so the cached codes are bit-packed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from holdfast.boosting.cells import Encoder, CellBatch, checkpoint_cells
from holdfast.boosting.packing import PackedCodes, packed, unpack_codes
from holdfast.boosting.shipping import TaskSerializer
from holdfast.boosting.trees import sigmoid, taken

CELLS_PER_BLOCK = 131_072
MIN_CELLS_PER_TASK = 131_072
MAX_CELLS_PER_TASK = 4_000_000
# If all tasks combined return at most this many sums, collecting to the driver is cheaper than a shuffle.
MAX_COLLECTED_SUMS = 2**19
# Refresh the cached margins after this many trees; until then, tasks apply pending trees on the fly.
TREES_PER_RENEWAL = 3
# Each refresh extends the lineage. Recomputing a lost partition from the checkpoint takes at most this many steps.
MAX_RECOVERY_STEPS = 9

_WORKING_BYTES = 128 * CELLS_PER_BLOCK


class Block(NamedTuple):
    """Cells of one model. ``codes`` has one row per code position; the other arrays have one value per cell."""

    codes: np.ndarray
    n_rows: np.ndarray
    n_positive: np.ndarray
    margins: np.ndarray

    def derivatives(self) -> np.ndarray:
        """Return per-cell logistic-loss derivatives as gradient + i * hessian, so one addition sums both."""
        p = sigmoid(self.margins)
        expected = self.n_rows * p
        derivatives = np.empty(len(p), complex)
        np.subtract(expected, self.n_positive, out=derivatives.real)
        np.multiply(expected, np.subtract(1, p, out=p), out=derivatives.imag)
        return derivatives


class SparseSums(NamedTuple):
    """Sparse vector of complex sums, sorted by integer slot. Omitted slots are 0."""

    slots: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, slots: np.ndarray, values: np.ndarray) -> SparseSums:
        unique_slots, inverse = np.unique(slots.astype(np.int64), return_inverse=True)
        sums = np.zeros(len(unique_slots), complex)
        np.add.at(sums, inverse, values)
        return cls(unique_slots, sums)

    def plus(self, other: SparseSums) -> SparseSums:
        if np.array_equal(self.slots, other.slots):
            return SparseSums(self.slots, self.sums + other.sums)
        return SparseSums.of(
            np.append(self.slots, other.slots), np.append(self.sums, other.sums)
        )


PartialAggregator = Callable[[Block], Iterable[SparseSums]]


class AggregationSpec(NamedTuple):
    """The aggregation to compute for one model during a pass.

    ``tally`` returns the same number of partial aggregates for every block, with at most ``n_slots`` slots in total.
    Each is summed across blocks, and ``conclude`` reduces its total to a small result. The optional ``wanted`` filter
    takes a block's codes and returns the indices of the cells to aggregate.
    """

    tally: PartialAggregator
    conclude: Callable[[SparseSums], Any]
    n_slots: int
    wanted: Callable[[np.ndarray], np.ndarray] | None = None


# Maps finished trees (in any representation the caller uses) and cell codes to the trees' margin contributions.
Predictor = Callable[[Sequence, np.ndarray], np.ndarray]
# Cached block format: packed codes, total and positive row counts, and margins by model.
_PackedBlock = tuple[PackedCodes, np.ndarray, dict[int, np.ndarray]]
# The (slots, sums) of a partial aggregate, keyed by (model_no, part_no).
_PartialAggregate = tuple[tuple[int, int], tuple[np.ndarray, np.ndarray]]


class TrainingBlocks:
    """Cached cells and margins for one or more models. Use as a context manager to unpersist the cache on exit."""

    def __init__(
        self,
        df: DataFrame,
        encode: Encoder,
        n_codes: int,
        predict: Predictor,
        n_sharing: int = 1,
    ):
        """``df`` holds ``model_no``, the 0/1 label, and the features that ``encode`` maps to codes below ``n_codes``.

        Codes are shared by ``n_sharing`` consecutive models, starting at the model number returned by ``encode``.
        """
        task_count = partial(
            _task_count, n_cores=df.sparkSession.sparkContext.defaultParallelism
        )
        cells = checkpoint_cells(
            df, encode, np.min_scalar_type(n_codes), task_count, CELLS_PER_BLOCK
        )
        self._stored = cells.map(partial(_init_block, n_sharing))
        self._n_tasks = cells.getNumPartitions()
        self._predict = predict
        self._n_sharing = n_sharing
        self._shipper = TaskSerializer()
        self._cached = self._cache(self._stored, {})
        self._n_renewals = 0
        self._in_cache: dict[int, list] = defaultdict(list)
        self._pending: dict[int, list] = defaultdict(list)

    def __enter__(self) -> TrainingBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()

    def add_tree(self, model_no: int, tree: object) -> None:
        self._pending[model_no].append(tree)

    def summarise(self, summaries: Mapping[int, AggregationSpec]) -> dict[int, list]:
        """Run one pass at the current margins and return the results, in part order, for each model that has rows."""
        previous_cache = self._cached
        if any(len(trees) >= TREES_PER_RENEWAL for trees in self._pending.values()):
            self._renew_margins()
        try:
            results = self._conclusions(summaries)
        finally:
            if previous_cache is not self._cached:
                previous_cache.unpersist()
        by_model = defaultdict(list)
        for model_no, _, result in sorted(results):
            by_model[model_no].append(result)
        return dict(by_model)

    def _conclusions(
        self, summaries: Mapping[int, AggregationSpec]
    ) -> list[tuple[int, int, Any]]:
        aggregate = partial(
            _aggregate_block, summaries, self._predict, dict(self._pending)
        )
        finalize = partial(_finalize_aggregate, summaries)
        partials = self._cached.mapPartitions(
            self._shipper.packed(partial(_aggregate_partition, aggregate))
        )
        # Models occupy consecutive partitions, so each partition boundary splits the cells of at most one model.
        n_slots = [spec.n_slots for spec in summaries.values()]
        if (
            sum(n_slots) + self._n_tasks * self._n_sharing * max(n_slots)
            <= MAX_COLLECTED_SUMS
        ):
            return list(map(finalize, _sum_by_key(partials.collect())))
        return partials.reduceByKey(_merge_sums, self._n_tasks).map(finalize).collect()

    def _renew_margins(self) -> None:
        for model_no, trees in self._pending.items():
            self._in_cache[model_no] += trees
        self._n_renewals += 1
        if self._n_renewals % MAX_RECOVERY_STEPS:
            self._cached = self._cache(self._cached, self._pending)
        else:
            self._cached = self._cache(self._stored, self._in_cache)
        self._pending.clear()

    def _cache(self, cells: RDD, trees: Mapping[int, Sequence]) -> RDD:
        """Add each model's tree predictions to its margins and persist the result."""
        add_trees = partial(
            _update_margins,
            self._predict,
            {model_no: list(model_trees) for model_no, model_trees in trees.items()},
        )
        return cells.map(self._shipper.packed(add_trees)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )


def _task_count(n_cells: int, n_cores: int) -> int:
    useful_tasks = min(n_cores, math.ceil(n_cells / MIN_CELLS_PER_TASK))
    min_tasks = math.ceil(n_cells / MAX_CELLS_PER_TASK)
    # Round up to full task waves: in every pass, a partial last wave would take as long as a full one.
    return max(
        2,
        useful_tasks,
        min_tasks if min_tasks <= n_cores else n_cores * math.ceil(min_tasks / n_cores),
    )


def _init_block(n_sharing: int, piece: CellBatch) -> _PackedBlock:
    model_no, codes, counts = piece
    return (
        packed(codes),
        counts,
        dict.fromkeys(range(model_no, model_no + n_sharing), np.zeros(piece.n_cells)),
    )


def _update_margins(
    predict: Predictor, trees: Mapping[int, Sequence], cells: _PackedBlock
) -> _PackedBlock:
    packed_codes, counts, margins = cells
    codes = unpack_codes(packed_codes)
    # Add trees one at a time so the floating-point sum does not depend on where a refresh starts.
    updated_margins = {
        model_no: sum(
            (predict([tree], codes) for tree in trees.get(model_no, [])), model_margins
        )
        for model_no, model_margins in margins.items()
    }
    return packed_codes, counts, updated_margins


def _aggregate_block(
    summaries: Mapping[int, AggregationSpec],
    predict: Predictor,
    pending: Mapping[int, Sequence],
    cells: _PackedBlock,
) -> Iterator[_PartialAggregate]:
    packed_codes, all_counts, margins_by_model = cells
    all_codes = unpack_codes(packed_codes)
    for model_no in margins_by_model.keys() & summaries.keys():
        spec, codes, counts, margins = (
            summaries[model_no],
            all_codes,
            all_counts,
            margins_by_model[model_no],
        )
        if spec.wanted:
            indices = spec.wanted(codes)
            codes, counts, margins = (
                taken(values, indices) for values in (codes, counts, margins)
            )
        if pending.get(model_no):
            deltas = predict(pending[model_no], codes)
            margins = np.add(margins, deltas, out=deltas)
        for part_no, sums in enumerate(spec.tally(Block(codes, *counts, margins))):
            yield (model_no, part_no), tuple(sums)


def _aggregate_partition(
    tally: Callable[[_PackedBlock], Iterable[_PartialAggregate]],
    blocks: Iterable[_PackedBlock],
) -> Iterable[_PartialAggregate]:
    # After freeing a buffer this large, glibc reuses working memory between blocks instead of unmapping it.
    np.empty(_WORKING_BYTES, np.uint8)
    return _sum_by_key(aggregate for block in blocks for aggregate in tally(block))


def _sum_by_key(partials: Iterable[_PartialAggregate]) -> Iterable[_PartialAggregate]:
    totals = {}
    for key, sums in partials:
        totals[key] = _merge_sums(totals[key], sums) if key in totals else sums
    return totals.items()


def _merge_sums(one: tuple, other: tuple) -> tuple:
    """Merge two partial aggregates. Plain tuples avoid pickling the ``SparseSums`` class with each one."""
    return tuple(SparseSums(*one).plus(SparseSums(*other)))


def _finalize_aggregate(
    summaries: Mapping[int, AggregationSpec], total: _PartialAggregate
) -> tuple[int, int, Any]:
    (model_no, part_no), sums = total
    return model_no, part_no, summaries[model_no].conclude(SparseSums(*sums))
