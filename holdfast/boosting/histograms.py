"""Per-leaf gradient histograms and best-split search.

Splits use the regularised second-order gain of Chen and Guestrin (2016). Large histograms are stored sparsely, so
neither a deep tree nor a large vocabulary makes them larger than the data.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np

from holdfast.boosting.binning import BinLayout, make_branch_evaluator
from holdfast.boosting.blocks import Block, SparseSums
from holdfast.boosting.params import BoostingParams
from holdfast.boosting.trees import Tree, predict_margins, taken

# Derivatives are rounded to multiples of this value, making their sums exact in any order (up to billions
# of rows), so the trees do not depend on how the rows were partitioned.
RESOLUTION = 2.0**-20

# Use a dense table for up to this many (leaf, bin) slots, and sort-based aggregation above that.
TABLE_SLOTS = 2**20
# Several features are aggregated at once in a joint histogram over all their bin combinations. It is fast to fill
# while it fits in the CPU cache, and only worth marginalizing if it is much smaller than the block.
JOINT_SLOTS = 2**15
CELLS_PER_JOINT_SLOT = 4


def predict_cells(trees: Sequence[Tree], codes: np.ndarray) -> np.ndarray:
    """Return each cell's summed leaf values for trees with bin-range rules."""
    return predict_margins(trees, make_branch_evaluator(codes), codes.shape[1])


def counted_cells(tree: Tree, is_counted: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the indices of the cells that reach a leaf selected by ``is_counted``."""
    selected_leaves = set(compress(tree.leaves(), is_counted))
    return np.flatnonzero(
        np.broadcast_to(
            tree.reaches(selected_leaves, make_branch_evaluator(codes)), codes.shape[1]
        )
    )


def leaf_histograms(
    tree: Tree, is_counted: np.ndarray, layout: BinLayout, block: Block
) -> Iterator[SparseSums]:
    """Yield the block's derivatives summed by ``leaf * n_bins + bin``, for each feature group.

    Only leaves selected by ``is_counted`` are indexed, and every cell in the block must belong to one of them.
    """
    derivatives = _round_derivatives(block.derivatives())
    n_leaves = np.count_nonzero(is_counted)
    sizes = layout.sizes
    leaf_indices = (is_counted.cumsum() - is_counted).astype(
        np.min_scalar_type(n_leaves)
    )
    leaves = np.zeros(len(derivatives), leaf_indices.dtype)
    if n_leaves > 1:
        leaves = taken(
            leaf_indices,
            tree.route(make_branch_evaluator(block.codes), len(derivatives)),
        )
    for features in layout.groups():
        starts = np.array(layout.starts[features])[:, None]
        if n_leaves * layout.n_bins > TABLE_SLOTS:
            slots = (
                leaves.astype(np.int64) * layout.n_bins + starts + block.codes[features]
            )
            yield SparseSums.of(slots.ravel(), np.tile(derivatives, len(slots)))
        else:
            table = np.hstack(
                _build_histograms(
                    leaves,
                    n_leaves,
                    block.codes[features],
                    sizes[features],
                    derivatives,
                )
            )
            slots = (
                np.arange(n_leaves)[:, None] * layout.n_bins
                + starts[0]
                + np.arange(table.shape[1])
            )
            yield SparseSums(slots.ravel(), table.ravel())


def _round_derivatives(derivatives: np.ndarray) -> np.ndarray:
    components = derivatives.view(float)
    components *= 1 / RESOLUTION
    np.rint(components, out=components)
    components *= RESOLUTION
    return derivatives


def _build_histograms(
    leaves: np.ndarray,
    n_leaves: int,
    codes: np.ndarray,
    sizes: Sequence[int],
    derivatives: np.ndarray,
) -> list[np.ndarray]:
    """Return one dense histogram of summed derivatives per feature, with a row per leaf and a column per bin."""
    tables = {}
    for bundle in _bundle_features(
        sizes, min(JOINT_SLOTS, len(derivatives) // CELLS_PER_JOINT_SLOT) // n_leaves
    ):
        joint = np.zeros(n_leaves * math.prod(bundle.values()), complex)
        slots = leaves.astype(np.min_scalar_type(len(joint)))
        for feature_no, size in bundle.items():
            slots *= size
            slots += codes[feature_no]
        np.add.at(joint, slots, derivatives)
        for feature_no, size in bundle.items():
            joint = joint.reshape(n_leaves, size, -1)
            tables[feature_no], joint = joint.sum(axis=2), joint.sum(axis=1)
    return [tables[feature_no] for feature_no in range(len(sizes))]


def _bundle_features(
    sizes: Sequence[int], max_combinations: int
) -> list[dict[int, int]]:
    """Greedily pack features into bundles of at most ``max_combinations`` bin combinations, each sorted by size.

    A feature that exceeds the limit gets its own bundle.
    """
    bundles = []
    for feature_no, size in sorted(enumerate(sizes), key=lambda feature: -feature[1]):
        bundle = next(
            (
                bundle
                for bundle in bundles
                if size * math.prod(bundle.values()) <= max_combinations
            ),
            {},
        )
        if not bundle:
            bundles.append(bundle)
        bundle[feature_no] = size
    return [dict(reversed(bundle.items())) for bundle in bundles]


def best_splits(
    layout: BinLayout, params: BoostingParams, histograms: SparseSums
) -> list[tuple]:
    """Return each leaf's best split as (leaf index, gain, bin range, left derivative sum, right derivative sum).

    A leaf that cannot be split has gain 0. Ties go to the first split.
    """
    slots, sums = (column[histograms.sums != 0] for column in histograms)
    if not len(slots):
        return []
    leaves, bins = np.divmod(slots, layout.n_bins)
    features = np.searchsorted(layout.starts, bins, "right") - 1
    missing_bins = np.array(layout.starts)[features + 1] - 1
    is_numeric = features < layout.n_numbers

    run_starts, run_ids = _find_runs(leaves * layout.n_bins + missing_bins)
    total = np.add.reduceat(sums, run_starts)[run_ids]
    missing = np.add.reduceat(sums * (bins == missing_bins), run_starts)[run_ids] * (
        bins < missing_bins
    )
    cumulative = sums.cumsum()
    cumulative -= (cumulative - sums)[run_starts][run_ids]

    # Numeric: split after the bin, with missing values sent right or left. Categorical: only that bin goes right.
    left = np.where(is_numeric, [cumulative, cumulative + missing], total - sums).T
    right = total[:, None] - left
    gains = (
        _structure_score(left, params)
        + _structure_score(right, params)
        - _structure_score(total, params)[:, None]
    )
    gains[
        (np.minimum(left.imag, right.imag) < params.min_child_weight)
        | (bins == missing_bins)[:, None]
    ] = 0

    splits = []
    leaf_starts = _find_runs(leaves)[0].tolist()
    for start, end in zip(leaf_starts, [*leaf_starts[1:], len(slots)]):
        best, side = divmod(2 * start + int(gains[start:end].argmax()), 2)
        low, high = (
            (bins[best] + 1, missing_bins[best] - side)
            if is_numeric[best]
            else (bins[best], bins[best])
        )
        offset = layout.starts[features[best]]
        bin_range = int(features[best]), int(low - offset), int(high - offset)
        splits.append(
            (
                int(leaves[best]),
                gains[best, side],
                bin_range,
                left[best, side],
                right[best, side],
            )
        )
    return splits


def _find_runs(ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values, and each element's run id."""
    is_run_start = np.diff(ascending, prepend=-1) != 0
    return np.flatnonzero(is_run_start), is_run_start.cumsum() - 1


def _structure_score(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    return sums.real**2 / (sums.imag + params.l2_penalty)
