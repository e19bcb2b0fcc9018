"""Per-feature contributions to a row's margin, computed as exact SHAP values (Lundberg, Erion and Lee, 2018).

A split on a feature outside the coalition follows both branches, weighted by their background row counts. A leaf's
weight is then a product of one factor per feature on its path: 0 or 1 if the feature is in the coalition, and its
background fraction otherwise. The Shapley values of such a product are integrals of polynomials, which Gauss-Legendre
quadrature evaluates exactly.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.boosting.trees import FeatureBatch, Tree, to_list_array, predict_margins
from holdfast.functions.numbers import round_for_comparison

# Maps each feature on a path to (fraction of background rows satisfying its splits, mask of batch rows that do).
_Path = dict[str, tuple[float, np.ndarray]]


def explain(
    df: DataFrame, model: BoostedModel, background_df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, ``margin``, ``base_margin``, ``contributions`` and ``top_reason`` for each cleaned row.

    Contributions are ordered like the model's input columns and sum to ``margin - base_margin``. ``top_reason`` is
    the feature with the largest contribution, or null if no contribution is positive.
    """
    (trees, encoding), feature_cols = model.for_tasks(), model.preprocessor.columns
    node_weights = _node_weights(background_df, model)

    @F.arrow_udf("array<double>")
    def shap_udf(values: pa.Array) -> pa.Array:
        features = FeatureBatch(values, encoding)
        margins = predict_margins(trees, features.goes_right, features.n_rows)
        return to_list_array(
            [margins, *_shapley_values(trees, node_weights, features, feature_cols)]
        )

    explanation = F.col("parts")
    rounded = F.array(
        *(round_for_comparison(explanation[i]) for i, _ in enumerate(feature_cols, 2))
    )
    top_feature = F.element_at(
        F.lit(feature_cols), F.array_position(rounded, F.array_max(rounded)).cast("int")
    )
    return df.select(*keep_cols, shap_udf(model.input_struct()).alias("parts")).select(
        *keep_cols,
        explanation[0].alias("margin"),
        explanation[1].alias("base_margin"),
        F.slice(explanation, 3, len(feature_cols)).alias("contributions"),
        F.when(F.array_max(rounded) > 0, top_feature).alias("top_reason"),
    )


def _node_weights(
    background_df: DataFrame, model: BoostedModel
) -> list[dict[int, int]]:
    """Count the background rows that reach each node of each tree."""
    trees, encoding = model.for_tasks()

    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features in (FeatureBatch(batch, encoding) for batch in batches):
            for tree_idx, tree in enumerate(trees):
                leaves = tree.leaves()
                counts = np.bincount(
                    tree.route(features.goes_right, features.n_rows),
                    minlength=len(leaves),
                )
                yield pa.record_batch(
                    {
                        "place": [tree_idx] * len(counts),
                        "leaf": leaves,
                        "n_rows": counts,
                    }
                )

    counts_df = background_df.select(*model.preprocessor.inputs()).mapInArrow(
        count_leaf_rows, "place long, leaf long, n_rows long"
    )
    weights = [{} for _ in trees]
    for tree_idx, leaf, n_rows in (
        counts_df.groupBy("place", "leaf").sum("n_rows").collect()
    ):
        for node in (leaf >> shift for shift in range(leaf.bit_length())):
            weights[tree_idx][node] = weights[tree_idx].get(node, 0) + n_rows
    return weights


def _shapley_values(
    trees: Sequence[Tree],
    weights: Sequence[Mapping[int, int]],
    features: FeatureBatch,
    feature_cols: Sequence[str],
) -> list[np.ndarray]:
    """Return the base margins, followed by one array of SHAP values per feature."""
    base_margin = np.zeros(features.n_rows)
    contributions = {name: np.zeros(features.n_rows) for name in feature_cols}
    quadrature = cache(np.polynomial.legendre.leggauss)
    for tree, node_weights in zip(trees, weights):
        for leaf_value, path in _iter_leaf_paths(tree, node_weights, features, 1, {}):
            # A feature that is not a model input cannot be marginalised out. Its splits route all rows the same way.
            if not all(
                mask.all()
                for name, (_, mask) in path.items()
                if name not in contributions
            ):
                continue
            path_features = [name for name in path if name in contributions]
            fractions = np.array([path[name][0] for name in path_features])
            base_margin += leaf_value * fractions.prod()
            if not path_features:
                continue
            # Rows that satisfy the same features' splits have equal SHAP values, so compute them once per bitmask.
            bitmasks = pa.array(
                sum(path[name][1] << bit for bit, name in enumerate(path_features))
            ).dictionary_encode()
            deltas = (
                bitmasks.dictionary.to_numpy()[:, None] >> np.arange(len(path_features))
                & 1
            ) - fractions
            quad_points, quad_weights = quadrature((len(path_features) + 1) // 2)
            factors = fractions + deltas * (quad_points[:, None, None] + 1) / 2
            leave_one_out_products = factors.prod(axis=2, keepdims=True) / np.where(
                factors == 0, 1, factors
            )
            shap_by_bitmask = (
                leaf_value
                * deltas
                * np.einsum("p,prc->rc", quad_weights / 2, leave_one_out_products)
            )
            bitmask_indices = bitmasks.indices.to_numpy().astype(np.intp)
            for name, shap_values in zip(path_features, shap_by_bitmask.T):
                contributions[name] += shap_values.take(bitmask_indices)
    return [base_margin, *contributions.values()]


def _iter_leaf_paths(
    tree: Tree,
    weights: Mapping[int, int],
    features: FeatureBatch,
    node: int,
    path: _Path,
) -> Iterator[tuple[float, _Path]]:
    """Yield the value and decision path of each leaf under ``node``."""
    if node not in tree.rules:
        yield tree.values.get(node, 0.0), path
        return
    rule = tree.rules[node]
    path_fraction, path_mask = path.get(rule.feature, (1.0, True))
    for child, mask in (
        (2 * node, ~features.goes_right(rule)),
        (2 * node + 1, features.goes_right(rule)),
    ):
        fraction = weights[child] / weights[node] if weights.get(node) else 0.5
        yield from _iter_leaf_paths(
            tree,
            weights,
            features,
            child,
            path | {rule.feature: (path_fraction * fraction, path_mask & mask)},
        )
