"""Streaming jobs that consume the prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES
from holdfast.functions.names import alias_columns
from holdfast.functions.numbers import moments
from holdfast.operators.cleaning import clean_numbers
from holdfast.operators.traffic import has_customer_risk, latest_risk, served_date
from holdfast.plans.workspace import prediction_table
from holdfast.sources.stores import InsertOnlyTable, KeyedTable
from holdfast.streaming.runner import StreamRunner


def log_payloads(traffic: DataFrame, runner: StreamRunner) -> DataFrame:
    """Write deduplicated predictions with all their columns, partitioned by served date, and return the table."""
    table = _get_predictions_table(runner)
    predictions_df = traffic.select("*", served_date())
    runner.store_once(predictions_df, table)
    return table.read(traffic.sparkSession, predictions_df.schema)


def track_feature_moments(traffic: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain the count, mean and population standard deviation of each numeric feature per endpoint."""
    features_df = traffic.select(
        "prediction_id",
        "logged_at",
        "endpoint_id",
        *CUSTOMER_ROLES.numeric,
        served_date(),
    )
    moments_df = (
        runner.store_once(features_df, _get_predictions_table(runner))
        .unpivot(
            "endpoint_id", alias_columns(clean_numbers(features_df)), "feature", "value"
        )
        .filter(F.isnotnull("value"))
        .groupBy("endpoint_id", "feature")
        .agg(*moments("value"))
    )
    return runner.keep_current(
        moments_df,
        KeyedTable(f"{runner.folder}/feature_moments", ["endpoint_id", "feature"]),
    )


def track_latest_risk(traffic: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain each customer's latest prediction by ``served_at``, along with their prediction count."""
    predictions_df = traffic.filter(has_customer_risk()).select(
        "prediction_id",
        "logged_at",
        "customer_id",
        "served_at",
        "model_id",
        "probability",
        served_date(),
    )
    risk_df = latest_risk(
        runner.store_once(predictions_df, _get_predictions_table(runner)),
        "model_id",
        "probability",
    )
    return runner.keep_current(
        risk_df, KeyedTable(f"{runner.folder}/latest_risk", ["customer_id"])
    )


def _get_predictions_table(runner: StreamRunner) -> InsertOnlyTable:
    return prediction_table(f"{runner.folder}/predictions")
