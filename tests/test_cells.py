"""Tests for aggregating training rows into weighted cells and routing cells through a tree."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from holdfast.boosting import cells
from holdfast.boosting.binning import make_branch_evaluator
from holdfast.boosting.trees import Tree


def test_duplicate_rows_merge_across_partitions_without_skew(spark, monkeypatch):
    monkeypatch.setattr(cells, "ROWS_PER_PIECE", 500)
    columns = (
        "CAST(id % 2 AS INT) AS model_no",
        "CAST(id % 3 = 0 AS INT) AS churned",
        "greatest(id % 4000, 2000) AS x",
    )
    df = spark.range(12_000, numPartitions=3).selectExpr(*columns)
    cells_rdd = cells.checkpoint_cells(
        df,
        lambda model_no, batch: {model_no: [batch["x"].to_numpy()]},
        np.dtype(np.uint16),
        lambda _: 4,
        600,
    )

    partitions = cells_rdd.map(tuple).glom().collect()
    actual = [
        [
            (model_no, *cell)
            for model_no, codes, counts in partition
            for cell in zip(*codes, *counts)
        ]
        for partition in partitions
    ]
    n_rows, n_positive = (
        Counter((n % 2, max(n % 4000, 2000)) for n in range(0, 12_000, step))
        for step in (1, 3)
    )
    assert sorted(sum(actual, [])) == sorted(
        (*cell, n_rows[cell], n_positive[cell]) for cell in n_rows
    )
    assert max(map(len, actual)) < 1.2 * len(n_rows) / 4
    assert cells_rdd.isCheckpointed()


def test_hash_collisions_do_not_merge_distinct_cells(monkeypatch):
    monkeypatch.setattr(cells, "_HASH_FACTOR", np.uint64(0))
    merged = cells.CellBatch(
        0, np.array([[1, 1, 2], [5, 6, 6]], np.uint8), np.ones((2, 3), np.uint8)
    ).merged()
    assert sorted(zip(*merged.codes, *merged.counts)) == [
        (1, 5, 1, 1),
        (1, 6, 1, 1),
        (2, 6, 1, 1),
    ]


@pytest.mark.parametrize("depth", [0, 1, 3, 9])
def test_full_tree_routes_each_cell_to_distinct_leaf(depth):
    tree = Tree(
        {node: (node.bit_length() - 1, 1, 1) for node in range(1, 2**depth)}, {}
    )
    cell_ids = np.arange(2**depth)
    leaves = tree.leaves()
    goes_right = make_branch_evaluator(
        np.array([cell_ids >> shift & 1 for shift in reversed(range(depth))], np.uint8)
    )
    assert tree.route(goes_right, len(cell_ids)).tolist() == cell_ids.tolist()
    for target_leaves in (
        subset for size in range(9) for subset in combinations(leaves[:8], size)
    ):
        assert np.all(
            tree.reaches(target_leaves, goes_right) == np.isin(leaves, target_leaves)
        )


def test_predict_ignores_splits_below_leaf():
    tree = Tree({2: (0, 1, 1)}, {1: 0.5})
    assert tree.predict(
        make_branch_evaluator(np.array([[0, 1]], np.uint8)), 2
    ).tolist() == [0.5, 0.5]
