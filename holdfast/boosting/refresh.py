"""Refresh a model on new data by recomputing its leaf values while keeping its splits fixed."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.boosting.blocks import Block, AggregationSpec, SparseSums, TrainingBlocks
from holdfast.boosting.growth import leaf_values
from holdfast.boosting.model import BoostedModel
from holdfast.boosting.params import BoostingParams
from holdfast.boosting.trees import MODEL_NO, FeatureBatch, Tree
from holdfast.columns import LABEL


def refresh_leaves(
    df: DataFrame, model: BoostedModel, params: BoostingParams
) -> tuple[BoostedModel, dict[tuple[int, int], int]]:
    """Refit the leaf values on ``df``, and return the new model and the row count per (tree_no, node_no).

    The splits are fixed, so each row is routed through the trees once and then represented by its leaf indices.
    Each tree's values depend on the preceding trees, so the refit takes one pass per tree.
    """
    trees, encoding = model.for_tasks()

    def encode_leaf_indices(
        _: int, batch: pa.RecordBatch
    ) -> dict[int, list[np.ndarray]]:
        features = FeatureBatch(batch, encoding)
        return {0: [tree.route(features.goes_right, features.n_rows) for tree in trees]}

    refreshed_trees, row_counts = {}, {}
    input_df = df.select(F.lit(0).alias(MODEL_NO), LABEL, *model.preprocessor.inputs())
    with TrainingBlocks(
        input_df,
        encode_leaf_indices,
        max(tree.n_leaves for tree in trees),
        _sum_leaf_values,
    ) as blocks:
        for tree_idx, (tree_no, tree) in enumerate(model.trees.items()):
            leaves = tree.leaves()
            agg_spec = AggregationSpec(
                partial(_leaf_sums, tree_idx, len(leaves)),
                attrgetter("sums"),
                2 * len(leaves),
            )
            (sums,) = blocks.summarise({0: agg_spec}).get(
                0, [np.zeros(agg_spec.n_slots)]
            )
            derivatives, counts = sums.reshape(2, -1)
            # Rows routed to a missing node contribute 0, both before and after the refresh.
            has_value = np.isin(leaves, list(tree.values)) & (counts.real > 0)
            values = np.where(has_value, leaf_values(derivatives, params), 0.0)
            blocks.add_tree(0, (tree_idx, values))

            value_by_leaf, count_by_leaf = dict(zip(leaves, values.tolist())), dict(
                zip(leaves, counts.real.tolist())
            )
            refreshed_trees[tree_no] = Tree(
                tree.rules, {leaf: value_by_leaf.get(leaf, 0.0) for leaf in tree.values}
            )
            row_counts |= {
                (tree_no, leaf): round(count_by_leaf.get(leaf, 0))
                for leaf in tree.values
            }
    return replace(model, trees=refreshed_trees), row_counts


def _leaf_sums(place: int, n_leaves: int, block: Block) -> list[SparseSums]:
    """Return the per-leaf derivative sums, followed by the per-leaf row counts, for the tree at index ``place``."""
    sums = np.zeros(n_leaves, complex)
    np.add.at(sums, block.codes[place], block.derivatives())
    return [
        SparseSums(
            np.arange(2 * n_leaves),
            np.append(sums, np.bincount(block.codes[place], block.n_rows, n_leaves)),
        )
    ]


def _sum_leaf_values(
    trees: Sequence[tuple[int, np.ndarray]], codes: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values across ``trees``, given as (index into ``codes``, leaf values) pairs."""
    return sum(
        (values.take(codes[tree_idx]) for tree_idx, values in trees),
        np.zeros(codes.shape[1]),
    )
