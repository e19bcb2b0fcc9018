import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from holdfast.boosting import binning, blocks, growth, histograms, training
from holdfast.boosting.model import BoostedModel
from holdfast.boosting.params import BoostingParams
from holdfast.boosting.refresh import refresh_leaves
from holdfast.boosting.scoring import score
from holdfast.boosting.training import fit_model, fit_models, fit_trees
from holdfast.columns import ColumnRoles
from holdfast.errors import DataError
from tests.support import create_df, logistic

ROLES = ColumnRoles(
    numeric=("age", "fee"), zero_filled=(), categories=("plan",), integer_categories=()
)
SCHEMA = "row_id bigint, churned int, age double, fee double, plan string"
PARAMS = BoostingParams(n_estimators=5, max_depth=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def customers():
    """Generate customers who tend to churn if their age is low or null, or if they pay a high fee on the gold plan."""
    rng, rows = random.Random(0), []
    for row_id in range(600):
        age = rng.choice([None, *map(float, range(12))])
        fee = float(rng.randint(0, 20))
        plan = rng.choice(["basic", "gold", "silver", None])
        margin = 3 * (age is None or age < 3) + 3 * (plan == "gold" and fee > 10) - 2
        rows.append({"row_id": row_id, "age": age, "fee": fee, "plan": plan})
        rows[-1]["churned"] = int(rng.random() < logistic(margin))
    return rows


@pytest.fixture(scope="module")
def rows(spark, customers):
    return create_df(spark, SCHEMA, customers)


@pytest.fixture(scope="module")
def model(rows):
    return fit_model(rows, PARAMS, ROLES)


def probabilities(rows, model):
    return [row.probability for row in sorted(score(rows, model).collect())]


def reference_boosting(customers, params):
    """Return probabilities from row-by-row, exact greedy second-order boosting. Ties go to the first split."""
    splits = [
        lambda row, name=name, threshold=threshold, missing=missing: (
            missing if row[name] is None else row[name] > threshold
        )
        for name in ROLES.numeric
        for threshold in sorted({row[name] for row in customers} - {None})
        for missing in (True, False)
    ]
    splits += [
        lambda row, plan=plan: row["plan"] == plan
        for plan in ("basic", "gold", "silver")
    ]

    def sum_hessians(group):
        return sum(row["hessian"] for row in group)

    def newton_step(group):
        return -sum(row["gradient"] for row in group) / (
            sum_hessians(group) + params.l2_penalty
        )

    def gain(*groups):
        return -sum(
            newton_step(group) * sum(row["gradient"] for row in group)
            for group in groups
        )

    def grow_leaves(group, depth):
        candidates = [
            ([r for r in group if split(r)], [r for r in group if not split(r)])
            for split in splits
            if depth
        ]
        valid_splits = [
            pair
            for pair in candidates
            if min(map(sum_hessians, pair)) >= params.min_child_weight
        ]
        best = max(valid_splits, key=lambda pair: gain(*pair), default=None)
        if best is None or gain(*best) - gain(group) <= 1e-6:
            return [group]
        return grow_leaves(best[0], depth - 1) + grow_leaves(best[1], depth - 1)

    train_rows = [row | {"margin": 0.0} for row in customers]
    for _ in range(params.n_estimators):
        for row in train_rows:
            p = logistic(row["margin"])
            row.update(gradient=p - row["churned"], hessian=p * (1 - p))
        for leaf in grow_leaves(train_rows, params.max_depth):
            leaf_value = params.learning_rate * newton_step(leaf)
            for row in leaf:
                row["margin"] += leaf_value
    return [logistic(row["margin"]) for row in train_rows]


def test_predictions_match_reference_boosting(rows, customers, model):
    assert probabilities(rows, model) == pytest.approx(
        reference_boosting(customers, PARAMS), abs=1e-5
    )


@pytest.mark.parametrize(
    "changes",
    [{}, {"max_depth": 14, "min_child_weight": 0.1, "l2_penalty": 0.01}],
    ids=str,
)
def test_default_and_deep_trees_match_reference_boosting(rows, customers, changes):
    params = BoostingParams(n_estimators=1 if changes else 3, **changes)
    model = fit_model(rows, params, ROLES)
    assert max(model.trees[1].values).bit_length() > min(params.max_depth, 11)
    assert probabilities(rows, model) == pytest.approx(
        reference_boosting(customers, params), abs=1e-5
    )


def test_refresh_on_training_data_preserves_predictions(rows, model):
    refreshed, _ = refresh_leaves(rows, model, PARAMS)
    assert probabilities(rows, refreshed) == pytest.approx(
        probabilities(rows, model), abs=1e-5
    )


def test_trees_are_independent_of_partitioning_and_caching(
    spark, rows, model, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_CELLS_PER_TASK", 70)
    monkeypatch.setattr(blocks, "MAX_COLLECTED_SUMS", 0)
    monkeypatch.setattr(binning, "BINS_PER_GROUP", 1)
    monkeypatch.setattr(histograms, "TABLE_SLOTS", 0)
    monkeypatch.setattr(blocks, "TREES_PER_RENEWAL", 2)
    retrained = fit_trees(
        rows.repartition(5),
        model.preprocessor,
        PARAMS,
        lambda _: spark.catalog.clearCache(),
    )
    assert retrained.trees == model.trees


def test_histograms_below_root_scan_only_smaller_children(
    spark, rows, model, monkeypatch
):
    n_cells = spark.sparkContext.accumulator(0)
    original_histograms = growth.leaf_histograms
    cumulative_counts = []

    def spy_histograms(*args):
        n_cells.add(len(args[-1].margins))
        return original_histograms(*args)

    monkeypatch.setattr(growth, "leaf_histograms", spy_histograms)
    retrained = fit_trees(
        rows,
        model.preprocessor,
        PARAMS,
        lambda _: cumulative_counts.append(n_cells.value),
    )
    assert retrained.trees == model.trees
    assert cumulative_counts[-1] < 0.7 * cumulative_counts[0] * len(cumulative_counts)


@pytest.mark.parametrize("kept_slots", [0, 100, 10_000])
def test_histogram_subtraction_and_joint_histograms_preserve_trees(
    rows, model, monkeypatch, kept_slots
):
    monkeypatch.setattr(growth, "MAX_KEPT_SLOTS", kept_slots)
    monkeypatch.setattr(blocks, "MAX_COLLECTED_SUMS", kept_slots)
    monkeypatch.setattr(binning, "BINS_PER_GROUP", 30)
    monkeypatch.setattr(histograms, "CELLS_PER_JOINT_SLOT", 0.001)
    assert fit_trees(rows, model.preprocessor, PARAMS).trees == model.trees


def test_margins_are_recomputed_after_cache_eviction(spark, rows, model, monkeypatch):
    def drop_cached_blocks(_):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    monkeypatch.setattr(blocks, "TREES_PER_RENEWAL", 1)
    monkeypatch.setattr(blocks, "MAX_RECOVERY_STEPS", 3)
    assert (
        fit_trees(rows, model.preprocessor, PARAMS, drop_cached_blocks).trees
        == model.trees
    )


def test_models_with_shared_rows_match_separately_trained_models(rows, model):
    stump_params = replace(PARAMS, n_estimators=7, max_depth=1)
    stump_model, full_model = fit_models(
        rows, [stump_params, PARAMS], ROLES, same_rows=True
    )
    assert probabilities(rows, stump_model) == probabilities(
        rows, fit_model(rows, stump_params, ROLES)
    )
    assert probabilities(rows, full_model) == probabilities(rows, model)


@pytest.mark.parametrize("wave_size", [1, 2])
def test_models_with_overlapping_rows_match_separately_trained_models(
    rows, model, monkeypatch, wave_size
):
    monkeypatch.setattr(training, "MODELS_PER_WAVE", wave_size)
    is_gold = F.col("plan").eqNullSafe("gold")
    subset_model, full_model = training.fit_overlapping_models(
        rows, is_gold.cast("int"), [[0, 1], [1]], [PARAMS] * 2, ROLES
    )
    assert subset_model.preprocessor.vocabulary == {"plan": ["basic", "silver", None]}
    assert full_model.preprocessor.vocabulary == model.preprocessor.vocabulary
    assert probabilities(rows, subset_model) == probabilities(
        rows, fit_model(rows.filter(~is_gold), PARAMS, ROLES)
    )
    assert probabilities(rows, full_model) == probabilities(rows, model)


def test_large_cell_counts_and_high_cardinality_columns_do_not_overflow(spark):
    churned = [{"row_id": row_id, "churned": 1, "plan": "z"} for row_id in range(300)]
    retained = [
        {"row_id": row_id, "churned": 0, "plan": f"p{row_id}"}
        for row_id in range(300, 600)
    ]
    model = fit_model(
        create_df(spark, SCHEMA, churned + retained),
        replace(PARAMS, n_estimators=1),
        ROLES,
    )
    leaf_value = PARAMS.learning_rate * 150 / (75 + PARAMS.l2_penalty)
    assert model.trees[1].rules[1].category == "z"
    assert model.trees[1].values == pytest.approx({2: -leaf_value, 3: leaf_value})


def test_jointly_trained_models_are_independent(rows, model):
    flipped_df = rows.limit(200).withColumns(
        {"churned": 1 - F.col("churned"), "model_no": F.lit(0)}
    )
    combined_df = flipped_df.unionByName(rows.withColumn("model_no", F.lit(1)))
    stump_model, full_model = fit_models(
        combined_df, [replace(PARAMS, n_estimators=2, max_depth=1), PARAMS], ROLES
    )
    assert [len(tree.rules) for tree in stump_model.trees.values()] == [1, 1]
    assert probabilities(rows, full_model) == probabilities(rows, model)


def test_constant_features_produce_single_leaf_trees(spark):
    constant_df = create_df(
        spark,
        SCHEMA,
        [
            {"row_id": row_id, "churned": int(row_id < 5), "fee": 1.0}
            for row_id in range(20)
        ],
    )
    model = fit_model(
        constant_df, replace(PARAMS, max_depth=1, learning_rate=1.0), ROLES
    )
    assert not model.tested_features()
    assert probabilities(constant_df, model) == pytest.approx([0.25] * 20, abs=0.01)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    assert BoostedModel.load(spark, f"{tmp_path}/model") == model


def test_load_rejects_partially_saved_model(spark, model, tmp_path):
    model.nodes(spark).write.parquet(f"{tmp_path}/model/nodes")
    with pytest.raises(DataError, match="No finished model"):
        BoostedModel.load(spark, f"{tmp_path}/model")
