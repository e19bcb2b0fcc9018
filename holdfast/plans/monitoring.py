"""Drift monitoring, and backfill jobs that correct its results for late-arriving traffic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.functions.numbers import exceeds
from holdfast.operators import drift, traffic
from holdfast.operators.drift import HOUR_KEY
from holdfast.operators.joins import join_null_safe
from holdfast.plans.alerts import DETAIL_COLUMNS
from holdfast.plans.registration import Registry
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources.files import checkpoint_rows

logger = logging.getLogger(__name__)

_ON_TIME_COLUMNS = [*HOUR_KEY, "on_time_counts", "on_time_distance"]


def read_traffic(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read ``traffic_log`` if it is set, otherwise the payloads logged by the scoring job."""
    if settings.traffic_log:
        return spark.read.parquet(settings.traffic_log)
    payloads = Workspace(settings.workspace).scored_payloads
    if not payloads.exists(spark):
        raise DataError(
            "There is no traffic to monitor: set traffic_log, or score an export first"
        )
    return payloads.read(spark)


def with_alerts(distances: DataFrame, settings: Settings) -> DataFrame:
    """Check hourly distances against the configured and per-endpoint thresholds, and add each hour's alert recipient."""
    endpoints = Registry(distances.sparkSession, settings).endpoints()
    recipient = settings.alert_email or None
    thresholds = settings.feature_thresholds, settings.drift_threshold
    return drift.with_endpoint_alerts(distances, endpoints, *thresholds, recipient)


def run_monitor_job(
    spark: SparkSession, settings: Settings, endpoint_name: str | None = None
) -> DataFrame:
    """Compare each hour of traffic with the previous hour, for all endpoints or only ``endpoint_name``.

    Distances are upserted, so a later run corrects them. Each threshold breach is written to the alert table once,
    with its recipient, and is withdrawn if a later run no longer detects it. Returns the distance table.
    """
    settings.require("workspace")
    endpoint_filter = F.lit(True)
    if endpoint_name:
        endpoint_filter = (
            F.col("endpoint_id")
            == Registry(spark, settings).require_endpoint(endpoint_name).endpoint_id
        )
    distances = drift.compare_with_previous_hour(
        _histograms(read_traffic(spark, settings).filter(endpoint_filter), settings)
    )
    return _publish_drift_results(with_alerts(distances, settings), settings).filter(
        endpoint_filter
    )


def store_on_time_results(traffic_log: DataFrame, settings: Settings) -> None:
    """Store each hour's histogram and distance, excluding late rows. Unchanged hours keep their corrections."""
    spark = traffic_log.sparkSession
    table = Workspace(settings.workspace).backfilled_distances
    results = drift.compare_with_previous_hour(
        _histograms(traffic_log.filter(~traffic.is_late()), settings)
    ).select(
        *HOUR_KEY,
        F.col("counts").alias("on_time_counts"),
        F.col("distance").alias("on_time_distance"),
        F.lit(0).cast("bigint").alias("n_late"),
        "distance",
        F.lit(False).alias("corrected"),
    )
    if table.exists(spark):
        results = join_null_safe(
            results,
            table.read(spark).select(*_ON_TIME_COLUMNS),
            _ON_TIME_COLUMNS,
            "left_anti",
        )
    table.put(results)


def backfill_late_traffic(traffic_log: DataFrame, settings: Settings) -> DataFrame:
    """Merge late-arriving rows into the stored histograms and correct only the affected hours.

    Only late rows are re-aggregated, but the resulting distances and alerts match those of a full monitor run.
    Returns the corrected hours, with whether the late rows raise or withdraw an alert.
    """
    table = Workspace(settings.workspace).backfilled_distances
    late_counts = _histograms(traffic_log.filter(traffic.is_late()), settings)
    results = with_alerts(
        drift.merge_late_counts(
            table.read(traffic_log.sparkSession).select(*_ON_TIME_COLUMNS), late_counts
        ),
        settings,
    )
    results = checkpoint_rows(results)
    corrections = results.filter("corrected")
    table.upsert(
        corrections.select(*_ON_TIME_COLUMNS, "n_late", "distance", "corrected")
    )
    _publish_drift_results(results, settings)

    was_alert = exceeds("on_time_distance", F.col("threshold"))
    is_alert = F.col("alert")
    return corrections.select(
        *HOUR_KEY,
        "n_late",
        F.col("on_time_distance").alias("old_distance"),
        F.col("distance").alias("new_distance"),
        F.when(was_alert == is_alert, "none")
        .when(is_alert, "raised")
        .otherwise("withdrawn")
        .alias("alert_change"),
    )


def run_backfill_job(spark: SparkSession, settings: Settings) -> DataFrame:
    """Refresh the stored on-time results, then correct them for late-arriving traffic."""
    settings.require("workspace")
    traffic_log = read_traffic(spark, settings)
    store_on_time_results(traffic_log, settings)
    return backfill_late_traffic(traffic_log, settings)


def _histograms(traffic_log: DataFrame, settings: Settings) -> DataFrame:
    sampled = traffic.sample(traffic_log, settings.sample_rate)
    return drift.traffic_histograms(
        sampled, settings.interval_hours, settings.bin_widths
    )


def _publish_drift_results(results: DataFrame, settings: Settings) -> DataFrame:
    """Upsert hourly drift results into the distance table and update the alerts. Returns the distance table."""
    workspace = Workspace(settings.workspace)
    distances = workspace.distances.upsert(
        results.filter(F.isnotnull("previous_start")).select(
            *HOUR_KEY, *DETAIL_COLUMNS, "alert"
        )
    )
    workspace.alerts.record(distances)
    logger.info(
        "Drift alerts, and when each was raised or withdrawn, are in %s",
        workspace.alerts.path,
    )
    return distances
