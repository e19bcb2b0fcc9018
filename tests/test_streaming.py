"""Tests that run each streaming job on edge-case data across micro-batches, crashes, replays and restarts."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.operators.traffic import daily_summary, served_date
from holdfast.plans.workspace import prediction_table
from holdfast.queries import (
    features_sql,
    ingestion_sql,
    monitoring_sql,
    registry_sql,
    scoring_sql,
)
from holdfast.settings import Settings
from holdfast.sources.schemas import PREDICTION_LOG
from holdfast.sources.tables import stream_files, table_path
from holdfast.streaming.jobs import STREAM_JOBS, run_stream_job
from holdfast.streaming.monitor import DriftMonitor
from holdfast.streaming.runner import StreamRunner
from holdfast.streaming.traffic import track_latest_risk
from tests.awkward_tables import generate_edge_case_tables, write_file
from tests.support import assert_same_rows, at, create_df, records, run_sql

# Job name -> (input table, reference SQL for the final result, optional transform applied to the job's output).
JOBS = {
    "drift": ("prediction_log", monitoring_sql.DRIFT_MONITOR_STREAM, None),
    "alerts": ("prediction_log", monitoring_sql.ENDPOINT_ALERTS_STREAM, None),
    "payloads": ("prediction_log", ingestion_sql.PAYLOAD_LOG_STREAM, daily_summary),
    "moments": ("prediction_log", features_sql.SCALER_FIT_STREAM, None),
    "risk": ("prediction_log", scoring_sql.LATEST_RISK_STREAM, None),
    "customers": ("export_lines", ingestion_sql.EXPORT_SNAPSHOT_STREAM, None),
    "steps": ("run_events", registry_sql.STEP_STATUS_STREAM, None),
    "scores": ("subscribers_drifted", scoring_sql.SCORE_STREAM, None),
}


def deliveries(table):
    """Split the table's rows into three batches. Duplicates land in different batches; export files are not split."""
    rows = generate_edge_case_tables()[table]
    if table == "export_lines":
        return [
            [row for row in rows if row["file_id"] % 3 in remainders]
            for remainders in ((2,), (1, 2), (0,))
        ]
    return [rows[offset::3] for offset in range(3)]


def inject_crash_after_first_sink_write(monkeypatch):
    """Fail each query once after a sink write, so that Spark replays the uncommitted micro-batch on restart."""
    original_for_each_batch = StreamRunner.for_each_batch
    crashed_queries = set()

    def for_each_batch_with_crash(runner, name, stream_df, handler):
        def handle_and_crash(batch_df):
            handler(batch_df)
            if name not in crashed_queries:
                crashed_queries.add(name)
                raise RuntimeError("planned crash")

        original_for_each_batch(runner, name, stream_df, handle_and_crash)

    monkeypatch.setattr(StreamRunner, "for_each_batch", for_each_batch_with_crash)


def run_with_restarts(spark, settings, job):
    while True:
        try:
            return run_stream_job(spark, settings, job, files_per_batch=1)
        except StreamingQueryException as error:
            if "planned crash" not in str(error):
                raise


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_result_is_unaffected_by_batching_crashes_and_restarts(
    spark, job, awkward_dir, tmp_path, monkeypatch
):
    (table, reference_sql, summarise), input_dir = JOBS[job], tmp_path / "inbox"
    settings = Settings(
        workspace=str(tmp_path / "workspace"),
        training_export=table_path(awkward_dir, "subscribers"),
        imported_tables=awkward_dir,
        feature_thresholds=dict.fromkeys(
            ["tenure"] if job == "alerts" else ["tenure", "monthly_charges"], 0.3
        ),
        alert_email="monitoring@example.invalid",
        **{STREAM_JOBS[job].input_setting: str(input_dir)},
    )
    first_batch, *remaining_batches = deliveries(table)

    write_file(input_dir / "0.parquet", table, first_batch)
    run_stream_job(spark, settings, job)
    for batch_no, rows in enumerate(remaining_batches, 1):
        write_file(input_dir / f"{batch_no}.parquet", table, rows)
    os.utime(input_dir / "2.parquet", (1000, 1000))
    inject_crash_after_first_sink_write(monkeypatch)
    result_df = run_with_restarts(spark, settings, job)

    expected = run_sql(reference_sql, awkward_dir)
    assert_same_rows(
        (summarise(result_df) if summarise else result_df).select(
            *expected.column_names
        ),
        expected,
    )


def prediction(prediction_id, served_hour, logged_hour, **fields):
    return {
        "prediction_id": prediction_id,
        "endpoint_id": 1,
        "served_at": at(served_hour),
        "logged_at": at(logged_hour),
        **fields,
    }


def test_running_monitor_alerts_only_after_hourly_window_closes(spark, tmp_path):
    monitor = DriftMonitor(
        StreamRunner(str(tmp_path), interval="1 minute"),
        Settings(workspace=str(tmp_path)),
    )
    first_batch = [
        prediction(1, 0.5, 0.5, tenure=1),
        prediction(2, 1.9, 2.9, tenure=70),
        prediction(3, 1, 2.1, tenure=1),
    ]
    monitor.handle_batch(create_df(spark, PREDICTION_LOG, first_batch))
    assert monitor.alerts.read(spark).isEmpty()

    monitor.handle_batch(
        create_df(spark, PREDICTION_LOG, [prediction(4, 3, 3, tenure=1)])
    )
    assert [
        (row["hour_start"], row["distance"])
        for row in records(monitor.alerts.read(spark))
    ] == [(at(1), 1)]
    assert [row.prediction_id for row in monitor.late.read(spark).collect()] == [3]


@pytest.mark.parametrize(
    "batches", [[[0, 1, 90]], [[0, 90], [1]], [[1], [0], [90]]], ids=str
)
def test_running_monitor_alerts_are_independent_of_file_order(spark, tmp_path, batches):
    monitor = DriftMonitor(
        StreamRunner(str(tmp_path), interval="1 minute"),
        Settings(workspace=str(tmp_path)),
    )
    for hours in batches:
        monitor.handle_batch(
            create_df(
                spark,
                PREDICTION_LOG,
                [prediction(h, h, h, tenure=10 * h) for h in hours],
            )
        )
    assert [row["hour_start"] for row in records(monitor.alerts.standing(spark))] == [
        at(1)
    ]


def test_late_data_withdraws_alert_and_each_change_is_logged_once(spark, tmp_path):
    settings = Settings(
        workspace=str(tmp_path),
        alert_email="team@example.invalid",
        feature_thresholds={"tenure": 0.5},
    )
    monitor = DriftMonitor(StreamRunner(str(tmp_path)), settings, count_late=True)
    on_time_rows = [prediction(1, 0, 0, tenure=1), prediction(2, 200, 200, tenure=70)]
    late_rows = [prediction(3, 100, 300, tenure=1), prediction(4, 100, 300, tenure=70)]
    for rows in (on_time_rows, on_time_rows, late_rows, late_rows):
        monitor.handle_batch(create_df(spark, PREDICTION_LOG, rows))
    assert monitor.alerts.standing(spark).isEmpty()
    notifications = records(monitor.alerts.notifications(spark).orderBy("change_no"))
    assert [
        (row["hour_start"], row["change"], row["recipient"]) for row in notifications
    ] == [
        (at(200), "raised", "team@example.invalid"),
        (at(200), "withdrawn", "team@example.invalid"),
    ]


@pytest.mark.parametrize("job", ["drift", "payloads"])
def test_batch_prunes_partitions_scans_input_once_and_writes_one_file_per_partition(
    spark, tmp_path, job
):
    def handle_batch(batch_df):
        if job == "drift":
            DriftMonitor(
                StreamRunner(str(tmp_path)), Settings(workspace=str(tmp_path))
            ).handle_batch(batch_df)
        else:
            prediction_table(f"{tmp_path}/payloads").insert(
                batch_df.select("*", served_date())
            )

    def count_scanned_rows(batches):
        for batch in batches:
            n_scanned.add(batch.num_rows)
            yield batch

    handle_batch(
        create_df(
            spark,
            PREDICTION_LOG,
            [prediction(h, h, h, tenure=h % 80) for h in range(0, 480, 10)],
        )
    )
    existing_files = set(tmp_path.glob("*/*_date=*/*.parquet"))
    old_files = [
        file
        for file in existing_files
        if file.parent.name[-10:] < str(at(18 * 24).date())
    ]
    assert len(old_files) >= 18
    for file in old_files:
        # Corrupt the file so that the batch fails if its partition is not pruned.
        file.write_bytes(b"no Parquet")

    n_scanned = spark.sparkContext.accumulator(0)
    new_rows = [prediction(-i, 475, 475, tenure=1) for i in range(1, 200)]
    handle_batch(
        create_df(spark, PREDICTION_LOG, new_rows)
        .repartition(6)
        .mapInArrow(count_scanned_rows, PREDICTION_LOG)
    )
    new_files = set(tmp_path.glob("*/*_date=*/*.parquet")) - existing_files
    assert n_scanned.value == len(new_rows)
    assert (
        len(new_files)
        == len({file.parent for file in new_files})
        == (3 if job == "drift" else 1)
    )


def test_stream_with_trigger_interval_processes_new_files_in_background(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    traffic_df = stream_files(spark, str(input_dir), PREDICTION_LOG)
    try:
        assert track_latest_risk(
            traffic_df, StreamRunner(str(job_dir), "200 milliseconds")
        ).isEmpty()
        write_file(
            tmp_path / "0.parquet",
            "prediction_log",
            [prediction(1, 0, 0, customer_id="c1", probability=0.5)],
        )
        (input_dir / "0.parquet").hardlink_to(tmp_path / "0.parquet")
        revision_dir = wait_for_file(job_dir, "latest_risk/*/*/_COMMITTED").parent
    finally:
        for query in spark.streams.active:
            query.stop()
    assert [
        row.customer_id for row in spark.read.parquet(str(revision_dir)).collect()
    ] == ["c1"]


def wait_for_file(directory: Path, pattern: str) -> Path:
    deadline = time.monotonic() + 60
    while not (matches := list(directory.glob(pattern))):
        assert time.monotonic() < deadline, f"{pattern} did not appear"
        time.sleep(0.1)
    return matches[0]
