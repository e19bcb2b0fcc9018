"""Sequential, level-wise tree growth, with each level computed from one pass over the current residuals.

Histogram subtraction: sibling histograms sum to their parent's, so a pass aggregates only the child with the smaller
hessian sum in each new split. Its sibling is derived by subtraction, which is exact because the sums are exact.

Speculative root split: a finished tree's histograms predict the next root split, so the root pass aggregates both
sides of it. The root split is still chosen from exact sums; if it matches the prediction, the second level needs no pass.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain, compress

import numpy as np

from holdfast.boosting.binning import Binning, BinRange
from holdfast.boosting.blocks import AggregationSpec, SparseSums
from holdfast.boosting.histograms import best_splits, counted_cells, leaf_histograms
from holdfast.boosting.params import BoostingParams
from holdfast.boosting.trees import ScalerStats, Tree

MIN_GAIN = 1e-6
# Histograms with more (leaf, bin) slots than this stay on the executors, and every leaf is aggregated directly.
MAX_KEPT_SLOTS = 2**15


def leaf_values(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    """Return the Newton step, scaled by the learning rate, for derivatives summed as gradient + i * hessian."""
    return params.learning_rate * -sums.real / (sums.imag + params.l2_penalty)


class Booster:
    """Training state of one model: its finished trees and the tree being grown."""

    def __init__(
        self, params: BoostingParams, binning: Binning, statistics: ScalerStats
    ):
        self.trees: list[Tree] = []
        self._params = params
        self._binning = binning
        self._layout = binning.layout()
        self._statistics = statistics
        self._root_hessians: np.ndarray | None = None
        self._start_tree()

    @property
    def is_done(self) -> bool:
        return len(self.trees) == self._params.n_estimators

    def summary(self) -> AggregationSpec:
        """Return the next pass's aggregation: the missing histograms or, if they are large, each leaf's best splits."""
        layout, tree = self._layout, self._growing
        if self._guess:
            aggregate = partial(
                leaf_histograms, Tree({1: self._guess}, {}), np.ones(2, bool), layout
            )
            return AggregationSpec(aggregate, tuple, 2 * layout.n_bins)
        if not self._subtracts:
            aggregate = partial(
                leaf_histograms, tree, np.ones(tree.n_leaves, bool), layout
            )
            return AggregationSpec(
                aggregate,
                partial(best_splits, layout, self._params),
                tree.n_leaves * layout.n_bins,
            )
        is_counted = np.isin(tree.leaves(), self._lighter)
        aggregate = partial(leaf_histograms, tree, is_counted, layout)
        cell_filter = partial(counted_cells, tree, is_counted) if tree.rules else None
        return AggregationSpec(
            aggregate, tuple, len(self._lighter) * layout.n_bins, cell_filter
        )

    def advance(self, results_by_group: Sequence) -> Tree | None:
        """Apply each leaf's best split. Return the tree, with bin-range rules, if it is now finished."""
        if not self._subtracts:
            return self._split(results_by_group)
        if not self._guess:
            return self._split(
                [
                    self._splits_by_subtraction(
                        self._table(results_by_group, len(self._lighter))
                    )
                ]
            )
        predicted_split, self._guess, child_histograms = (
            self._guess,
            None,
            self._table(results_by_group, 2),
        )
        finished_tree = self._split(
            [self._splits_by_subtraction([child_histograms.sum(axis=0)])]
        )
        if finished_tree or self._growing.rules[1] != predicted_split:
            return finished_tree
        return self._split(
            [
                self._splits_by_subtraction(
                    [child_histograms[leaf - 2] for leaf in self._lighter]
                )
            ]
        )

    def _split(self, splits_by_group: Sequence) -> Tree | None:
        leaves, best = self._growing.leaves(), {}
        for leaf_idx, *split in chain.from_iterable(splits_by_group):
            best[leaves[leaf_idx]] = max(
                best.get(leaves[leaf_idx], split),
                split,
                key=lambda candidate: candidate[0],
            )

        rules, values, smaller_children = (
            dict(self._growing.rules),
            {1: 0.0} | self._growing.values,
            [],
        )
        for leaf, (gain, bin_range, left, right) in best.items():
            if gain > MIN_GAIN:
                rules[leaf] = bin_range
                smaller_children.append(2 * leaf + int(right.imag < left.imag))
            sums = (
                {2 * leaf: left, 2 * leaf + 1: right}
                if leaf in rules
                else {leaf: left + right}
            )
            values |= {
                node: float(leaf_values(total, self._params))
                for node, total in sums.items()
            }
        tree = Tree(
            rules, {node: value for node, value in values.items() if node not in rules}
        )

        if tree.n_leaves > len(leaves) and self._depth + 1 < self._params.max_depth:
            self._growing, self._depth, self._lighter = (
                tree,
                self._depth + 1,
                smaller_children,
            )
            return None
        split_rules = {
            node: self._binning.rule(bin_range, self._statistics)
            for node, bin_range in rules.items()
        }
        self.trees.append(Tree(split_rules, tree.values))
        self._start_tree(
            self._next_root(tree) if self._depth and self._subtracts else None
        )
        return tree

    @property
    def _subtracts(self) -> bool:
        return self._growing.n_leaves * self._layout.n_bins <= MAX_KEPT_SLOTS

    def _start_tree(self, predicted_split: BinRange | None = None) -> None:
        self._growing, self._depth, self._lighter, self._guess = (
            Tree({}, {}),
            0,
            [1],
            predicted_split,
        )
        self._histograms: dict[int, np.ndarray] = {}

    def _next_root(self, tree: Tree) -> BinRange | None:
        """Predict the next root split by shifting each gradient by its hessian times its leaf value.

        Children of the final splits have no histograms, so their two values are averaged for other features' bins.
        Hessians are extrapolated linearly from their change over the previous tree.
        """
        starts = self._layout.starts
        root = np.zeros(self._layout.n_bins, complex)
        for node, histogram in self._histograms.items():
            steps = np.full(len(root), tree.values.get(node, 0.0))
            if node in tree.rules:
                feature_no, low, high = tree.rules[node]
                feature_bins = slice(starts[feature_no], starts[feature_no + 1])
                values = np.full(
                    feature_bins.stop - feature_bins.start, tree.values[2 * node]
                )
                values[low : high + 1] = tree.values[2 * node + 1]
                steps[:] = (
                    values
                    @ histogram.imag[feature_bins]
                    / (histogram.imag[feature_bins].sum() or 1)
                )
                steps[feature_bins] = values
            root += histogram + histogram.imag * steps
        previous_hessians, self._root_hessians = self._root_hessians, root.imag.copy()
        if previous_hessians is not None:
            root.imag = np.maximum(2 * root.imag - previous_hessians, 0)
        splits = best_splits(
            self._layout, self._params, SparseSums(np.arange(len(root)), root)
        )
        return next(
            (bin_range for _, gain, bin_range, *_ in splits if gain > MIN_GAIN), None
        )

    def _table(self, aggregates: Sequence[tuple], n_leaves: int) -> np.ndarray:
        table = np.zeros((n_leaves, self._layout.n_bins), complex)
        for slots, sums in aggregates:
            table.put(slots, sums)
        return table

    def _splits_by_subtraction(
        self, computed_histograms: Iterable[np.ndarray]
    ) -> list[tuple]:
        leaves = self._growing.leaves()
        for leaf, histogram in zip(
            compress(leaves, np.isin(leaves, self._lighter)), computed_histograms
        ):
            self._histograms[leaf] = histogram
            if leaf > 1:
                self._histograms[leaf ^ 1] = self._histograms.pop(leaf // 2) - histogram
        sums = np.concatenate([self._histograms[leaf] for leaf in leaves])
        return best_splits(
            self._layout, self._params, SparseSums(np.arange(len(sums)), sums)
        )
