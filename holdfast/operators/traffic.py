"""Aggregations over scored traffic.

The log can deliver a prediction more than once. Duplicates are identical, so each operator selects only the columns
it needs before deduplicating, which Spark does partially before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.names import ColumnOrName, col
from holdfast.functions.numbers import clamp, finite_or_null, or_default, hash_fraction
from holdfast.functions.scores import is_predicted_positive, is_probability
from holdfast.functions.times import hour_number, add_hours, utc_date, utc_hour
from holdfast.operators.joins import skew_aware_lookup

DAY_KEYS = ["endpoint_id", "served_date"]

# A prediction is late if it is logged more than this many hours after it was served.
ON_TIME_HOURS = 1

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2 ** SKETCH_BITS customers, and have a standard error of 0.8% above that.
SKETCH_BITS = 14


def served_date() -> Column:
    return utc_date("served_at").alias("served_date")


def is_late() -> Column:
    return F.col("logged_at") > add_hours("served_at", ON_TIME_HOURS)


def has_customer_risk() -> Column:
    return F.isnotnull("customer_id") & is_probability()


def daily_predictions(traffic_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return deduplicated predictions with their endpoint, UTC date and the given columns."""
    return traffic_df.select(
        "prediction_id", "endpoint_id", served_date(), *map(col, columns)
    ).distinct()


def sample(traffic_df: DataFrame, rate: Column | float) -> DataFrame:
    """Sample predictions at ``rate`` by hashing their ID, so duplicates and reruns get the same result."""
    return traffic_df.filter(hash_fraction("prediction_id", "traffic sample") < rate)


def sample_by_endpoint(
    traffic_df: DataFrame, endpoints_df: DataFrame, default_rate: float = 1.0
) -> DataFrame:
    """Sample at each endpoint's ``sample_rate``, which is added as a column. Does not deduplicate."""
    joined_df = skew_aware_lookup(
        traffic_df,
        endpoints_df.select("endpoint_id", "sample_rate"),
        "endpoint_id",
        spread_by="prediction_id",
    )
    rate = clamp(or_default("sample_rate", default_rate), 0.0, 1.0).alias("sample_rate")
    return sample(
        joined_df.select(*map(col, traffic_df.columns), rate), F.col("sample_rate")
    )


def hourly_summary(traffic_df: DataFrame) -> DataFrame:
    """Summarize volume, customers, failures, predicted churn and preceding idle hours per endpoint and active hour."""
    predictions_df = traffic_df.select(
        "prediction_id",
        "endpoint_id",
        utc_hour("served_at").alias("hour_start"),
        "customer_id",
        F.when(is_probability(), F.col("probability")).alias("probability"),
    ).distinct()
    hourly_df = predictions_df.groupBy("endpoint_id", "hour_start").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_if(F.isnull("probability")).alias("n_failed"),
        F.count_if(is_predicted_positive()).alias("n_flagged"),
        F.avg("probability").alias("mean_probability"),
    )
    hour = hour_number("hour_start")
    endpoint_window = Window.partitionBy("endpoint_id").orderBy("hour_start")
    return hourly_df.withColumn(
        "silent_hours", hour - F.lag(hour).over(endpoint_window) - 1
    )


def daily_summary(payloads: DataFrame) -> DataFrame:
    """Return total, late and failed row counts and the serving time range per date and endpoint of a payload table."""
    return payloads.groupBy("served_date", "endpoint_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_late()).alias("n_late"),
        F.count_if(~is_probability()).alias("n_failed"),
        F.min("served_at").alias("first_served"),
        F.max("served_at").alias("last_served"),
    )


def daily_quantiles(traffic_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the value count and approximate 5th, 50th and 95th percentiles per endpoint, day and feature."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        daily_predictions(traffic_df, *features)
        .unpivot(
            DAY_KEYS,
            [finite_or_null(feature).alias(feature) for feature in features],
            "feature",
            "value",
        )
        .filter(F.isnotnull("value"))
        .groupBy(*DAY_KEYS, "feature")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select(*DAY_KEYS, "feature", "n_values", *quantile_columns)
    )


def daily_customers(traffic_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct customer counts per endpoint.

    The cumulative count is a running union of daily theta sketches. A sketch depends only on its set of customers,
    so no deduplication is needed and only sketches are shuffled.
    """
    # Sketches ignore empty strings, so hash the IDs first.
    sketch = F.theta_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("sketch")
    sketches_df = (
        traffic_df.filter(F.isnotnull("customer_id"))
        .groupBy("endpoint_id", served_date())
        .agg(sketch)
    )
    cumulative_sketch = F.theta_union_agg("sketch", SKETCH_BITS).over(
        Window.partitionBy("endpoint_id").orderBy("served_date")
    )
    return sketches_df.select(
        *DAY_KEYS,
        F.theta_sketch_estimate("sketch").alias("customers_day"),
        F.theta_sketch_estimate(cumulative_sketch).alias("customers_to_date"),
    )


def latest_risk(predictions_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each customer's latest valid prediction, plus ``n_predictions``. Supports streaming."""
    latest = F.max(F.struct("served_at", "prediction_id", *columns))
    return (
        predictions_df.filter(has_customer_risk())
        .groupBy("customer_id")
        .agg(latest.alias("latest"), F.count("*").alias("n_predictions"))
        .select("customer_id", "latest.*", "n_predictions")
    )


def top_risk_by_segment(traffic_df: DataFrame, segment: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` customers of each segment by latest probability, with their ``risk_rank``.

    Spark applies the limit within each task before the shuffle, which avoids sorting an entire segment.
    """
    risk_window = Window.partitionBy(segment).orderBy(
        F.desc("probability"), "customer_id"
    )
    return (
        latest_risk(traffic_df, segment, "probability")
        .select(
            segment,
            F.row_number().over(risk_window).alias("risk_rank"),
            "customer_id",
            "probability",
        )
        .filter(F.col("risk_rank") <= top_n)
    )


def summarize_stale_traffic(traffic_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Summarize, per endpoint and model, the predictions served after a newer model version was registered.

    Predictions are stale from the first such registration onward, and version lag never decreases. Each prediction
    is therefore compared with a single timestamp, and lag is computed only for the last prediction of each group.
    """
    newer_versions_window = (
        Window.partitionBy("model_name")
        .orderBy(F.desc("version_no"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    superseded_df = versions_df.select(
        "model_id",
        "model_name",
        "version_no",
        F.min("registered_at").over(newer_versions_window).alias("superseded_at"),
    )
    predictions_df = traffic_df.select(
        "prediction_id", "endpoint_id", "model_id", "served_at"
    ).distinct()
    stale_at = F.when(F.col("served_at") >= F.col("superseded_at"), F.col("served_at"))
    summary_df = (
        skew_aware_lookup(
            predictions_df, superseded_df, "model_id", spread_by="prediction_id"
        )
        .groupBy("endpoint_id", "model_id", "model_name", "version_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(stale_at).alias("n_stale"),
            F.min(stale_at).alias("first_stale_at"),
            F.max("served_at").alias("last_served_at"),
        )
    )

    other_versions_df = versions_df.select(
        "model_name", "version_no", "registered_at"
    ).toDF("other_name", "other_no", "other_at")
    is_newer = [
        F.col("other_name") == F.col("model_name"),
        F.col("other_no") > F.col("version_no"),
        F.col("other_at") <= F.col("last_served_at"),
    ]
    lag_df = (
        summary_df.join(other_versions_df, is_newer, "left")
        .groupBy(*summary_df.columns)
        .agg(F.count("other_no").alias("lag"))
    )
    is_registered = F.isnotnull("model_name")
    return lag_df.select(
        "endpoint_id",
        "model_id",
        "n_rows",
        F.when(is_registered, F.col("n_stale")).alias("n_stale"),
        F.when(is_registered, F.col("lag").cast("int")).alias("max_lag"),
        "first_stale_at",
    )


def count_decision_changes(rescored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, per group, the decisions that differ between the new ``probability`` and the ``logged`` one."""
    is_comparable = is_probability("logged")
    return rescored_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(is_predicted_positive()).alias("n_flagged"),
        F.count_if(is_comparable).alias("n_compared"),
        F.count_if(
            is_comparable & (is_predicted_positive("logged") != is_predicted_positive())
        ).alias("n_flipped"),
    )
