"""Registry of named streaming jobs, with input and output paths taken from the settings."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.models import require_model
from holdfast.plans.registration import Registry
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources import schemas
from holdfast.sources.tables import stream_files
from holdfast.streaming.customers import keep_customer_table, score_records
from holdfast.streaming.monitor import DriftMonitor
from holdfast.streaming.runner import StreamRunner
from holdfast.streaming.runs import track_steps
from holdfast.streaming.traffic import (
    log_payloads,
    track_feature_moments,
    track_latest_risk,
)

_StartFn = Callable[[DataFrame, StreamRunner, Settings], DataFrame]


class StreamJob(NamedTuple):
    input_setting: str
    schema: str
    start: _StartFn


def run_stream_job(
    spark: SparkSession,
    settings: Settings,
    name: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Start or resume a job and return its output table. With a trigger interval, it runs in the background."""
    job = STREAM_JOBS[name]
    settings.require("workspace", job.input_setting)
    source_df = stream_files(
        spark, getattr(settings, job.input_setting), job.schema, files_per_batch
    )
    return job.start(
        source_df,
        StreamRunner(Workspace(settings.workspace).stream_folder(name), interval),
        settings,
    )


def _start_drift_monitor(
    traffic: DataFrame, runner: StreamRunner, settings: Settings
) -> DataFrame:
    return DriftMonitor(runner, settings).watch(traffic)


def _start_drift_monitor_with_late_data(
    traffic: DataFrame, runner: StreamRunner, settings: Settings
) -> DataFrame:
    return DriftMonitor(runner, settings, count_late=True).watch(traffic)


def _score_with_deployed_model(
    records: DataFrame, runner: StreamRunner, settings: Settings
) -> DataFrame:
    spark = records.sparkSession
    model_id = (
        Registry(spark, settings)
        .require_endpoint(settings.endpoint_name)
        .deployed_model_id
    )
    return score_records(
        records, runner, model_id, require_model(spark, settings, model_id)
    )


def _ignore_settings(
    start_fn: Callable[[DataFrame, StreamRunner], DataFrame],
) -> _StartFn:
    return lambda source_df, runner, _: start_fn(source_df, runner)


STREAM_JOBS = {
    "drift": StreamJob("traffic_log", schemas.PREDICTION_LOG, _start_drift_monitor),
    "alerts": StreamJob(
        "traffic_log", schemas.PREDICTION_LOG, _start_drift_monitor_with_late_data
    ),
    "payloads": StreamJob(
        "traffic_log", schemas.PREDICTION_LOG, _ignore_settings(log_payloads)
    ),
    "moments": StreamJob(
        "traffic_log", schemas.PREDICTION_LOG, _ignore_settings(track_feature_moments)
    ),
    "risk": StreamJob(
        "traffic_log", schemas.PREDICTION_LOG, _ignore_settings(track_latest_risk)
    ),
    "customers": StreamJob(
        "deliveries", schemas.EXPORT_LINES, _ignore_settings(keep_customer_table)
    ),
    "steps": StreamJob("event_log", schemas.RUN_EVENTS, _ignore_settings(track_steps)),
    "scores": StreamJob("scoring_export", schemas.EXPORT, _score_with_deployed_model),
}
