"""Tests that the retraining jobs avoid unnecessary conversions, sorts and shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from holdfast.boosting import training
from holdfast.operators import joins
from holdfast.operators.cleaning import latest_labelled_records
from holdfast.plans import alert_retraining
from holdfast.plans.experiments import compare_with_retrained
from holdfast.plans.preparation import prepare_training_rows


def export(spark, n_rows):
    """Return a synthetic customer export with `n_rows` rows."""
    return spark.range(n_rows, numPartitions=2).selectExpr(
        "id AS row_id",
        "concat('c', id) AS customer_id",
        "concat('h', id % 3) AS handset",
        "id % 7 AS tenure",
        "id / 3 AS monthly_charges",
        "id / 2 AS total_charges",
        "if(id % 7 < 3, 'Yes', 'No') AS churn",
    )


def test_old_rows_are_read_once_for_both_models(spark, settings, monkeypatch):
    row_counts = []
    original_blocks_cls = training.TrainingBlocks

    def spy_training_blocks(df, *args):
        row_counts.append(df.count())
        return original_blocks_cls(df, *args)

    monkeypatch.setattr(training, "TrainingBlocks", spy_training_blocks)
    result_df = compare_with_retrained(export(spark, 100), export(spark, 50), settings)
    assert dict(result_df.select("model_kind", "train_rows").collect()) == {
        "old": 100,
        "retrained": 140,
    }
    assert row_counts == [140]


@pytest.mark.parametrize("broadcast_bytes", [-1, joins.BROADCAST_BYTES])
def test_deduplication_sorts_only_customers_with_duplicates(
    spark, monkeypatch, broadcast_bytes
):
    original_max_by = F.max_by

    def max_by_duplicates_only(record, order_col):
        is_duplicate = F.col("customer_id").isin("c0", "c1")
        return original_max_by(
            record,
            F.when(is_duplicate, F.col(order_col)).otherwise(
                F.raise_error("A single row was sorted")
            ),
        )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(F, "max_by", max_by_duplicates_only)
    updated_df = export(spark, 1).withColumns(
        {"row_id": F.lit(9), "handset": F.lit(None)}
    )
    unlabelled_df = export(spark, 4).withColumns(
        {"row_id": F.col("row_id") + 10, "churn": F.lit("Unknown")}
    )
    latest_df = latest_labelled_records(
        export(spark, 4).union(export(spark, 2)).union(updated_df).union(unlabelled_df)
    )
    expected = [("c0", 9, None), ("c1", 1, "h1"), ("c2", 2, "h2"), ("c3", 3, "h0")]
    assert (
        sorted(latest_df.select("customer_id", "row_id", "handset").collect())
        == expected
    )


def test_rescoring_deduplicates_traffic_without_shuffling_features(
    spark, settings, monkeypatch, capsys
):
    train_df, roles = prepare_training_rows(export(spark, 40), settings)
    model = training.fit_model(train_df, settings.boosting, roles)
    log_exprs = (
        "row_id AS prediction_id",
        "1L AS endpoint_id",
        "timestamp(row_id) AS served_at",
        "0.5D AS probability",
    )
    traffic_df = export(spark, 40).union(export(spark, 20)).selectExpr("*", *log_exprs)
    monkeypatch.setattr(alert_retraining, "read_traffic", lambda *_: traffic_df)
    monkeypatch.setattr(alert_retraining, "write_table", lambda df, _: df)

    alerts_df = spark.sql("SELECT 1L AS endpoint_id, timestamp(10) AS alerted_at")
    rescored_df = alert_retraining._rescore_after_alert(alerts_df, model, settings)
    rescored_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        "handset#" in columns for columns in shuffle_inputs
    )
    assert sorted(row.prediction_id for row in rescored_df.collect()) == list(
        range(10, 40)
    )
