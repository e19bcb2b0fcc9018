"""Queries that monitor drift and volume in prediction traffic."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES
from holdfast.functions.times import utc_date
from holdfast.operators import baselines, drift, requests, traffic
from holdfast.operators.drift import DRIFT_THRESHOLD, HOUR_KEY
from holdfast.plans.monitoring import run_backfill_job, run_monitor_job
from holdfast.queries.inputs import (
    read_both_exports,
    job_settings,
    new_stream_runner,
    new_workspace,
)
from holdfast.settings import Settings
from holdfast.sources.files import fresh_folder
from holdfast.sources.stores import write_table
from holdfast.sources.tables import read_table, read_tables, stream_table
from holdfast.streaming.jobs import run_stream_job
from holdfast.streaming.monitor import DriftMonitor

REDUCED_SAMPLE_RATE = 0.25
FALLBACK_RECIPIENT = "monitoring@example.invalid"


def drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor job and return hour-over-hour drift in tenure and charges per endpoint, with alerts."""
    return run_monitor_job(spark, job_settings(spark, data_dir)).drop("recipient")


def drift_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly drift monitor on streaming traffic, excluding late rows, and return its alerts."""
    monitor = DriftMonitor(
        new_stream_runner(spark), _uniform_threshold_settings(spark, data_dir)
    )
    return monitor.watch(stream_table(spark, data_dir, "prediction_log")).drop(
        "threshold", "recipient"
    )


def endpoint_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming alert job on all traffic, including late rows, and return the final alerts with recipients."""
    settings = replace(
        job_settings(spark, data_dir),
        feature_thresholds={"tenure": DRIFT_THRESHOLD},
        alert_email=FALLBACK_RECIPIENT,
    )
    return run_stream_job(spark, settings, "alerts")


def drift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a chi-square test to the hourly comparisons to distinguish real drift from noise in low-volume hours."""
    drift_df = drift.compare_with_previous_hour(
        drift.traffic_histograms(_log(spark, data_dir))
    )
    result_df = drift.with_significance(drift_df.filter(F.isnotnull("previous_start")))
    return result_df.select(
        *HOUR_KEY,
        "n_values",
        "n_previous",
        "distance",
        "chi_square",
        "degrees_of_freedom",
        "significant"
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly drift directly on the scaled, positional feature vectors that batch clients submit."""
    parsed_df = requests.parse_requests(read_table(spark, data_dir, "request_log"))
    instances_df = requests.instances(requests.extract_numeric_features(parsed_df))
    drift_df = drift.compare_with_previous_hour(drift.instance_histograms(instances_df))
    return drift.with_alert(
        drift_df.filter(F.isnotnull("previous_start")).select(
            *HOUR_KEY, "n_values", "distance"
        )
    )


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each numeric column between the training export and the later export."""
    return drift.with_alert(
        baselines.export_distances(*read_both_exports(spark, data_dir))
    )


def hourly_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly histograms of the monitored features, partitioned by date, for drift checks and dashboards."""
    shares_df = drift.bin_shares(
        drift.unpivot_features(drift.prediction_bins(_log(spark, data_dir)).distinct())
    )
    output_df = shares_df.withColumn("served_date", utc_date("hour_start")).hint(
        "rebalance", "served_date"
    )
    return write_table(
        output_df, fresh_folder(spark, "histograms"), "served_date"
    ).drop("served_date")


def drift_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour with all prior endpoint traffic to detect gradual drift that hour-over-hour checks miss."""
    drift_df = drift.compare_with_history(
        drift.traffic_histograms(_log(spark, data_dir))
    )
    return drift.with_alert(
        drift_df.select(*HOUR_KEY, "n_values", "n_history", "distance")
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's daily traffic with the training export, using quantile bins from the training data."""
    training_df = read_table(spark, data_dir, "subscribers")
    return drift.with_alert(
        baselines.numeric_skew(
            _log(spark, data_dir), training_df, list(drift.BIN_WIDTHS)
        )
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift from the training export per categorical column, with the category that shifted most."""
    training_df = read_table(spark, data_dir, "subscribers")
    return drift.with_alert(
        baselines.category_skew(
            _log(spark, data_dir), training_df, CUSTOMER_ROLES.categories
        )
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's daily distribution of served probabilities with its holdout distribution."""
    versions_df, scores_df = read_tables(
        spark, data_dir, "model_versions", "holdout_scores"
    )
    return drift.with_alert(
        baselines.score_skew(_log(spark, data_dir), versions_df, scores_df)
    )


def drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hours of drift from the training data into episodes, so each incident raises one alert."""
    histograms_df = drift.traffic_histograms(_log(spark, data_dir))
    distances_df = drift.compare_with_export(
        histograms_df, read_table(spark, data_dir, "subscribers")
    )
    return new_workspace(spark).episodes.upsert(drift.episodes(distances_df))


def late_traffic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write on-time drift results, backfill late traffic, and return the corrected hours with their alert changes."""
    return run_backfill_job(spark, _uniform_threshold_settings(spark, data_dir))


def traffic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic random sample of each endpoint's traffic at that endpoint's sampling rate."""
    sampled_df = traffic.sample_by_endpoint(
        _log(spark, data_dir), read_table(spark, data_dir, "endpoints")
    )
    table = new_workspace(spark).sampled_traffic
    output_df = sampled_df.select("*", traffic.served_date())
    table.insert(output_df)
    return table.read(spark, output_df.schema).select(
        "prediction_id", "endpoint_id", "served_at", "sample_rate"
    )


def sampled_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drift between consecutive clock hours from a 25% traffic sample to reduce cost."""
    sampled_df = traffic.sample(_log(spark, data_dir), REDUCED_SAMPLE_RATE)
    drift_df = drift.compare_with_adjacent_hour(drift.traffic_histograms(sampled_df))
    return drift_df.select(
        *HOUR_KEY, F.col("n_values").alias("n_kept"), "n_previous", "distance"
    )


def traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly traffic per endpoint: volume, customers, failures, predicted churn and gaps in traffic."""
    return traffic.hourly_summary(_log(spark, data_dir))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of each endpoint's numeric features to show the direction of drift."""
    return traffic.daily_quantiles(_log(spark, data_dir), CUSTOMER_ROLES.numeric)


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct customers scored by each endpoint."""
    return traffic.daily_customers(_log(spark, data_dir))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _uniform_threshold_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Return settings that apply the default drift threshold to every feature, overriding endpoint thresholds."""
    return replace(
        job_settings(spark, data_dir),
        feature_thresholds=dict.fromkeys(drift.BIN_WIDTHS, DRIFT_THRESHOLD),
    )
