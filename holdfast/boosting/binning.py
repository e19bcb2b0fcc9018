"""Feature binning for histograms, and split rules expressed as bin ranges."""

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.boosting.trees import (
    BranchEvaluator,
    SplitRule,
    ScalerStats,
    to_float_array,
)

INDICATOR_THRESHOLD = 0.5

# Adjacent features are grouped up to this many bins; a single task reduces each group's histograms.
BINS_PER_GROUP = 1024

# A split rule on bin codes, (feature_no, low, high): go right if the feature's code is in [low, high].
BinRange = tuple[int, int, int]
# Ascending bin thresholds for each numeric feature.
Thresholds = dict[str, list[float]]


def make_branch_evaluator(codes: np.ndarray) -> BranchEvaluator:
    """Return a function that evaluates bin-range rules against a block's codes."""

    def goes_right(rule: BinRange) -> np.ndarray:
        feature_no, low, high = rule
        if low == high:
            return codes[feature_no] == low
        # Codes are unsigned, so values below the range wrap around and fail the comparison.
        return codes[feature_no] - codes.dtype.type(low) <= high - low

    return goes_right


class BinLayout(NamedTuple):
    """Per-feature bin offsets (ending with the total bin count) and the number of numeric features."""

    starts: list[int]
    n_numbers: int

    @property
    def n_bins(self) -> int:
        return self.starts[-1]

    @property
    def sizes(self) -> list[int]:
        return [end - start for start, end in pairwise(self.starts)]

    def groups(self) -> list[slice]:
        group_starts = [0]
        for feature_no, end in enumerate(self.starts[2:], 1):
            if end - self.starts[group_starts[-1]] > BINS_PER_GROUP:
                group_starts.append(feature_no)
        return [
            slice(start, end)
            for start, end in pairwise([*group_starts, len(self.starts) - 1])
        ]


class Binning(NamedTuple):
    """Bin definitions, indexed globally with numeric features first. A code is a bin's index within its feature.

    A numeric feature has one bin per threshold interval, then one for missing values. A categorical feature has one
    bin per value, then one for null. Rules cannot match null directly; it remains after all values are split off.
    """

    thresholds: Thresholds
    categories: dict[str, list[str]]

    def layout(self) -> BinLayout:
        sizes = [len(edges) + 2 for edges in self.thresholds.values()]
        sizes += [len(values) + 1 for values in self.categories.values()]
        return BinLayout([0, *accumulate(sizes)], len(self.thresholds))

    def codes(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        bins = []
        for feature, edges in self.thresholds.items():
            x = to_float_array(batch[feature])
            bins.append(
                np.where(
                    np.isnan(x), len(edges) + 1, np.searchsorted(edges, x, side="right")
                )
            )
        for feature, values in self.categories.items():
            indices = pc.index_in(batch[feature], pa.array(values, batch[feature].type))
            bins.append(indices.fill_null(len(values)).to_numpy())
        return bins

    def rule(self, bin_range: BinRange, statistics: ScalerStats) -> SplitRule:
        """Convert a bin range to the equivalent split rule on standardised values."""
        feature_no, low, high = bin_range
        feature = [*self.thresholds, *self.categories][feature_no]
        if feature in self.categories:
            return SplitRule(
                feature,
                self.categories[feature][low],
                INDICATOR_THRESHOLD,
                missing_left=True,
            )
        (mean, scale), edges = statistics[feature], self.thresholds[feature]
        return SplitRule(
            feature,
            None,
            (edges[low - 1] - mean) / scale,
            missing_left=high <= len(edges),
        )
