"""Tests for feature encoding edge cases: high-cardinality columns, informative nulls and missing columns."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.boosting.params import BoostingParams
from holdfast.errors import DataError
from holdfast.queries import features, inputs, preparation, training
from holdfast.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.support import find_leaf, records, group_nodes_by_tree

N_HANDSETS = 12_000
CHURNER_HANDSET = f"model {N_HANDSETS - 1:05}"


@pytest.fixture(scope="module")
def handsets_dir(spark, tmp_path_factory):
    """Write training data with at least one customer per handset, where only those with the last handset churn."""
    handsets = [f"model {i:05}" for i in range(N_HANDSETS)] + [CHURNER_HANDSET] * 500
    rows = [
        {
            "row_id": row_id,
            "handset": handset,
            "churn": "Yes" if handset == CHURNER_HANDSET else "No",
        }
        for row_id, handset in enumerate(handsets)
    ]
    scoring_rows = rows[:N_HANDSETS:1000] + rows[-1:]
    return write_tables(
        tmp_path_factory.mktemp("handsets"),
        {"subscribers": rows, "subscribers_drifted": scoring_rows},
    )


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    def patched_job_settings(spark, data_dir):
        return replace(
            inputs.job_settings(spark, data_dir),
            boosting=BoostingParams(n_estimators=3),
        )

    monkeypatch.setattr(training, "job_settings", patched_job_settings)


def test_trees_split_on_predictive_category_in_high_cardinality_column(
    spark, handsets_dir
):
    assert (
        training.fit_boosted_trees(spark, handsets_dir)
        .filter("node_no = 1")
        .first()
        .category
        == CHURNER_HANDSET
    )
    assert training.train_to_approval(spark, handsets_dir).first().auc == 1


def test_instance_vectors_dummy_encode_high_cardinality_column(spark, handsets_dir):
    vector_stats_df = features.instance_vectors(spark, handsets_dir).select(
        F.array_position("instance", 1), F.size("instance")
    )
    expected_positions = [0, *range(1003, N_HANDSETS, 1000), N_HANDSETS + 2]
    assert sorted(vector_stats_df.collect()) == [
        (position, N_HANDSETS + 2) for position in expected_positions
    ]


def test_prepared_splits_keep_all_training_categories(
    spark, handsets_dir, tmp_path, monkeypatch
):
    export_df = read_table(spark, handsets_dir, "subscribers")
    export_df.union(export_df.withColumn("row_id", -1 - F.col("row_id"))).write.parquet(
        f"{tmp_path}/subscribers.parquet"
    )
    monkeypatch.setattr(inputs, "fresh_folder", lambda *_: f"{tmp_path}/prepared")
    train_df = preparation.prepare_splits(spark, str(tmp_path)).filter(
        "split_name = 'train'"
    )
    n_categories, vector_size = train_df.agg(
        F.count_distinct(F.array_position("features", 1)), F.max(F.size("features"))
    ).first()
    assert n_categories > 11_000 and vector_size == n_categories + 2
    assert (
        len(pq.read_schema(next(tmp_path.glob("prepared/test/*.parquet"))))
        == vector_size + 1
    )


def test_trees_distinguish_null_from_first_category(spark, tmp_path):
    non_churner = {"support_plan": "Basic", "churn": "No"}
    churner = {"support_plan": None, "churn": "Yes"}
    rows = [
        {
            "row_id": row_id,
            "tenure": row_id % 7,
            **(non_churner if row_id % 4 else churner),
        }
        for row_id in range(400)
    ]
    data_dir = write_tables(tmp_path, {"subscribers": rows})
    assert training.train_to_approval(spark, data_dir).first().auc > 0.99
    tree = group_nodes_by_tree(records(training.fit_boosted_trees(spark, data_dir)))[1]
    assert (
        tree[find_leaf(tree, non_churner)]["split_value"]
        < 0
        < tree[find_leaf(tree, churner)]["split_value"]
    )


@pytest.mark.parametrize("column", ["customer_id", "total_charges"])
def test_queries_raise_on_missing_required_column(spark, awkward_dir, tmp_path, column):
    read_table(spark, awkward_dir, "subscribers").drop(column).write.parquet(
        f"{tmp_path}/subscribers.parquet"
    )
    for query in (
        preparation.clean_training_rows,
        preparation.stratified_split,
        training.fit_boosted_trees,
    ):
        with pytest.raises(DataError, match=column):
            query(spark, str(tmp_path))
