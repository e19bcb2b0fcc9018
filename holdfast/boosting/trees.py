"""Decision trees and their vectorised evaluation on batches of rows within a task."""

from collections.abc import (
    Callable,
    Container,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MODEL_NO = "model_no"

# Given a split rule, returns a boolean mask of the rows in a batch that take the right branch.
BranchEvaluator = Callable[[Hashable], np.ndarray]
# The (mean, divisor) used to standardise each numeric column.
ScalerStats = Mapping[str, tuple[float | None, float]]


class Encoding(NamedTuple):
    """A model's feature encoding. Unseen categories map to the first category, matching the one-hot encoding."""

    statistics: ScalerStats
    vocabulary: Mapping[str, Sequence[str | None]]


class SplitRule(NamedTuple):
    """A split that goes left if x < threshold, where x is a standardised value or a 0/1 indicator of ``category``."""

    feature: str
    category: str | None
    threshold: float
    missing_left: bool


class Tree(NamedTuple):
    """Split rules and leaf values keyed by node number. The root is 1, and node n has children 2n and 2n + 1."""

    rules: dict[int, Hashable]
    values: dict[int, float]

    @property
    def n_leaves(self) -> int:
        return len(self.rules) + 1

    def leaves(self, node: int = 1) -> list[int]:
        """Return the leaf node numbers under ``node``, from left to right."""
        return (
            self.leaves(2 * node) + self.leaves(2 * node + 1)
            if node in self.rules
            else [node]
        )

    def route(self, goes_right: BranchEvaluator, n_rows: int) -> np.ndarray:
        """Return the leaf that each row reaches, as an index into ``leaves()``."""
        if 1 not in self.rules:
            return np.zeros(n_rows, np.uint8)
        index_dtype = np.min_scalar_type(self.n_leaves)
        return self._descend(1, goes_right, index_dtype)[0].astype(
            index_dtype, copy=False
        )

    def reaches(
        self, leaves: Container[int], goes_right: BranchEvaluator, node: int = 1
    ) -> np.ndarray | bool:
        """Return a mask of the rows that reach one of ``leaves``, or a single bool that applies to all rows."""
        if node not in self.rules:
            return node in leaves
        left = self.reaches(leaves, goes_right, 2 * node)
        right = self.reaches(leaves, goes_right, 2 * node + 1)
        if left is right and isinstance(left, bool):
            return left
        is_right = goes_right(self.rules[node])
        if isinstance(left, bool) and isinstance(right, bool):
            return is_right if right else ~is_right
        if isinstance(left, bool):
            return is_right <= right if left else is_right & right
        if isinstance(right, bool):
            return is_right | left if right else is_right < left
        return (is_right & right) | (is_right < left)

    def predict(self, goes_right: BranchEvaluator, n_rows: int) -> np.ndarray:
        """Return each row's leaf value, or 0 for rows routed to a missing node."""
        return taken(
            np.array([self.values.get(leaf, 0.0) for leaf in self.leaves()]),
            self.route(goes_right, n_rows),
        )

    def _descend(
        self, node: int, goes_right: BranchEvaluator, index_dtype: np.dtype
    ) -> tuple[np.ndarray, int]:
        """Return each row's leaf index within the subtree of an internal node, and the subtree's leaf count.

        Branches are selected by arithmetic on the smallest integer dtype, which is much faster than boolean masking.
        """
        (left, n_left), (right, n_right) = [
            (
                self._descend(child, goes_right, index_dtype)
                if child in self.rules
                else (0, 1)
            )
            for child in (2 * node, 2 * node + 1)
        ]
        leaf_indices = is_right = goes_right(self.rules[node]).view(np.uint8)
        if n_left + n_right > 2:
            leaf_indices = np.add(right, n_left, dtype=index_dtype, casting="unsafe")
            leaf_indices *= is_right.astype(index_dtype, copy=False)
        if n_left > 1:
            np.maximum(leaf_indices, left, out=leaf_indices)
        return leaf_indices, n_left + n_right


class FeatureBatch:
    """A batch of cleaned feature values. Results are cached, so each distinct split rule is evaluated only once."""

    def __init__(self, values: pa.RecordBatch | pa.StructArray, encoding: Encoding):
        statistics, self._vocabulary = encoding
        batch = (
            pa.RecordBatch.from_struct_array(values)
            if isinstance(values, pa.StructArray)
            else values
        )
        self.n_rows = batch.num_rows
        self._texts = {
            name: batch[name] for name in batch.column_names if name not in statistics
        }
        self._numbers = {
            name: (to_float_array(batch[name]) - mean) / divisor
            for name, (mean, divisor) in statistics.items()
            if mean is not None
        }
        self._answers: dict[SplitRule, np.ndarray] = {}

    def goes_right(self, rule: SplitRule) -> np.ndarray:
        if rule not in self._answers:
            x = self._value(rule)
            self._answers[rule] = (
                x >= rule.threshold if rule.missing_left else ~(x < rule.threshold)
            )
        return self._answers[rule]

    def staged_margins(self, trees: Iterable[Tree]) -> Iterator[np.ndarray]:
        """Yield the cumulative margins after each tree."""
        margins = np.zeros(self.n_rows)
        for tree in trees:
            margins = margins + tree.predict(self.goes_right, self.n_rows)
            yield margins

    def probabilities(self, trees: Iterable[Tree]) -> np.ndarray:
        return sigmoid(predict_margins(trees, self.goes_right, self.n_rows))

    def _value(self, rule: SplitRule) -> np.ndarray:
        if rule.feature in self._numbers:
            return self._numbers[rule.feature]
        if rule.feature not in self._texts:
            return np.full(self.n_rows, np.nan)
        column = self._texts[rule.feature]
        categories = self._vocabulary.get(rule.feature)
        if categories and rule.category == categories[0]:
            is_match = pc.invert(
                pc.is_in(column, pa.array(categories[1:], column.type))
            )
        else:
            is_match = pc.equal(
                column, pa.scalar(rule.category, column.type)
            ).fill_null(False)
        return is_match.to_numpy(zero_copy_only=False).astype(float)


def predict_margins(
    trees: Iterable[Tree], goes_right: BranchEvaluator, n_rows: int
) -> np.ndarray:
    margins = np.zeros(n_rows)
    for tree in trees:
        margins += tree.predict(goes_right, n_rows)
    return margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    denominators = np.negative(margins, dtype=float)
    with np.errstate(over="ignore"):
        np.exp(denominators, out=denominators)
    denominators += 1
    return np.divide(1, denominators, out=denominators)


def taken(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values along the last axis. Indices must be valid: wrap mode is over twice as fast as bounds checking."""
    return values.take(indices, axis=-1, mode="wrap")


def to_float_array(column: pa.Array) -> np.ndarray:
    """Convert an Arrow double column to a NumPy array, with nulls as NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_list_array(columns: Sequence[np.ndarray]) -> pa.ListArray:
    """Combine the columns into an Arrow list array with one list per row."""
    matrix = np.column_stack(columns)
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(columns), np.int32), matrix.ravel()
    )


def rows_by_model(model_numbers: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each model number in a batch, with the indices of its rows."""
    model_nos = np.asarray(model_numbers)
    for model_no in np.flatnonzero(np.bincount(model_nos)):
        yield int(model_no), np.flatnonzero(model_nos == model_no)
