"""Tests for batch job outputs, failure handling and idempotency."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.errors import DataError, RunStopped
from holdfast.operators.drift import HOUR_KEY
from holdfast.operators.runs import summarize_run_states
from holdfast.operators.traffic import is_late
from holdfast.plans.alert_retraining import retrain_on_alert
from holdfast.plans.daily_retraining import run_daily_job
from holdfast.plans.ingestion import run_delivery_load, run_request_load
from holdfast.plans.monitoring import run_backfill_job, run_monitor_job
from holdfast.plans.preparation import merge_export, run_preparation_job
from holdfast.plans.registration import Registry
from holdfast.plans.scoring import run_scoring_job
from holdfast.plans.segment_models import train_per_segment
from holdfast.plans.tracking import Run, read_run_events, read_runs
from holdfast.plans.training import (
    TrainingAttempt,
    read_test_predictions,
    run_training_job,
)
from holdfast.plans.workspace import Workspace
from holdfast.sources import files
from holdfast.sources.tables import read_table, read_tables, table_path
from tests.awkward_tables import generate_edge_case_tables, write_file
from tests.support import assert_same_rows


@pytest.fixture
def workspace(settings):
    return Workspace(settings.workspace)


@pytest.fixture
def registry(spark, settings):
    return Registry(spark, settings)


def logged(spark, workspace, step, kind):
    events = read_run_events(spark, workspace).collect()
    return {
        event.entry_name: event.entry_value
        for event in events
        if (event.step_name, event.kind) == (step, kind)
    }


def states(spark, workspace):
    runs = summarize_run_states(
        read_runs(spark, workspace), read_run_events(spark, workspace)
    )
    return runs.select("status", "resume_step").collect()


def count_all_written_rows(spark, table):
    return spark.read.parquet(table.path).count()


def test_preparation_writes_named_features_with_label_last_and_no_id(
    spark, settings, awkward_dir
):
    edge_case_settings = replace(
        settings, training_export=table_path(awkward_dir, "subscribers")
    )
    train, test = run_preparation_job(spark, edge_case_settings).collect()
    for report in (train, test):
        output_df = spark.read.parquet(report.path)
        assert (output_df.count(), len(output_df.columns)) == (
            report.n_rows,
            report.n_columns,
        )
    assert output_df.columns[:4] == [
        "tenure",
        "monthly_charges",
        "total_charges",
        "market_North",
    ]
    assert output_df.columns[-1] == "churned"

    quarantine = spark.read.parquet(
        str(Path(train.path).parent / "quarantine")
    ).collect()
    assert {row.churn for row in quarantine} == {"yes", "No ", None}
    assert len(quarantine) + train.n_rows + test.n_rows == len(
        generate_edge_case_tables()["subscribers"]
    )


def test_strict_preparation_raises_on_unseen_test_category(spark, settings, tmp_path):
    rows = [
        {"row_id": key, "handset": f"model {key}", "churn": "Yes" if key % 2 else "No"}
        for key in range(20)
    ]
    write_file(tmp_path / "export.parquet", "subscribers", rows)
    strict_settings = replace(
        settings, training_export=f"{tmp_path}/export.parquet", strict_categories=True
    )
    with pytest.raises(DataError, match="4 category value"):
        run_preparation_job(spark, strict_settings)


def test_approved_model_gets_one_version_and_one_endpoint(spark, settings, registry):
    first = run_training_job(spark, settings).first()
    second = run_training_job(spark, settings).first()
    (version,) = registry.versions().filter(F.isnotnull("model_path")).collect()
    (endpoint,) = (
        registry.endpoints().filter(F.isnotnull("created_for_model_id")).collect()
    )
    assert first == second and first.approved
    assert (version.version_no, version.auc, version.version_labels.env) == (
        first.version_no,
        first.auc,
        "live",
    )
    assert (endpoint.endpoint_name, endpoint.created_for_model_id) == (
        settings.endpoint_name,
        version.model_id,
    )


def test_rejected_model_is_logged_but_not_registered(
    spark, settings, workspace, awkward_dir
):
    strict_settings = replace(
        settings,
        training_export=table_path(awkward_dir, "subscribers"),
        auc_threshold=0.999,
    )
    result = run_training_job(spark, strict_settings).first()
    assert (result.approved, result.version_no) == (False, None)
    assert not workspace.versions.exists(spark) and not workspace.endpoints.exists(
        spark
    )

    params = {
        "learning_rate": "0.5",
        "max_depth": "3",
        "n_estimators": "4",
        "objective": "binary:logistic",
    }
    assert logged(spark, workspace, "train", "param") == params
    metrics = {
        name: float(value)
        for name, value in logged(spark, workspace, "train", "metric").items()
    }
    assert metrics == dict(
        zip(("accuracy", "precision", "recall", "f1_score"), result[3:7])
    )


def test_stopped_attempt_is_logged_as_failed_and_its_output_is_not_reused(
    spark, settings, workspace
):
    def stop_run(_):
        raise RunStopped("stopped by the test")

    stopped = TrainingAttempt(spark, settings)
    with pytest.raises(RunStopped):
        stopped.train(stopped.prepare(), stop_run)
    assert states(spark, workspace) == [("failed", "train")]

    resumed = TrainingAttempt(spark, settings)
    splits = resumed.prepare()
    assert (
        read_test_predictions(spark, resumed.train(splits)).count() == splits.test_rows
    )
    assert resumed.actions == {"prepare": "reused", "train": "ran"}


def test_step_reruns_when_input_or_parameters_change(spark, settings, tmp_path):
    def run_prepare(**overrides):
        attempt = TrainingAttempt(
            spark,
            replace(
                settings, training_export=f"{tmp_path}/export.parquet", **overrides
            ),
        )
        attempt.prepare()
        return attempt.actions["prepare"]

    rows = [{"row_id": key, "churn": "Yes" if key % 2 else "No"} for key in range(30)]
    write_file(tmp_path / "export.parquet" / "0.parquet", "subscribers", rows[:20])
    assert [run_prepare(), run_prepare(auc_threshold=0.9), run_prepare(seed=1)] == [
        "ran",
        "reused",
        "ran",
    ]
    assert run_prepare(multiline_csv=True) == "ran"
    write_file(tmp_path / "export.parquet" / "1.parquet", "subscribers", rows[20:])
    assert run_prepare() == "ran"


def test_missing_export_marks_run_as_failed(spark, settings, workspace, tmp_path):
    with pytest.raises(DataError, match="no export at"):
        run_training_job(
            spark, replace(settings, training_export=f"{tmp_path}/absent.csv")
        )
    assert states(spark, workspace) == [("failed", "prepare")]


def test_original_error_propagates_when_logging_fails(spark, settings, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    with pytest.raises(ValueError, match="first"), Run(spark, settings).step(
        "train", {}
    ):
        monkeypatch.setattr(files, "write_text", raise_disk_full)
        raise ValueError("first")


def test_run_registration_is_idempotent(spark, settings, registry):
    tables = read_tables(
        spark, settings.imported_tables, "training_runs", "holdout_scores"
    )
    n_imported = registry.versions().count()
    registry.register_approved_runs(*tables)
    first = registry.versions().toArrow()
    registry.register_approved_runs(*tables)
    assert first.num_rows > n_imported
    assert_same_rows(registry.versions(), first)


def test_deployment_is_idempotent(registry):
    first, second = (
        registry.deploy_to_empty_endpoints().sort("endpoint_id").collect()
        for _ in range(2)
    )
    assert "deployed" in {row.action for row in first} - {row.action for row in second}
    assert [row.model_id for row in first] == [row.deployed_model_id for row in second]


def test_deployed_model_is_not_replaced_by_version_without_artifacts(
    spark, settings, registry
):
    registry.register_approved_runs(
        *read_tables(spark, settings.imported_tables, "training_runs", "holdout_scores")
    )
    before = registry.require_endpoint(settings.endpoint_name)
    with pytest.raises(DataError, match="neither saved files nor imported nodes"):
        registry.deploy_to_empty_endpoints(settings.endpoint_name)
    assert registry.require_endpoint(settings.endpoint_name) == before


def test_scoring_logs_named_raw_payloads_and_batch_ranges(spark, settings, workspace):
    n_rows = run_scoring_job(spark, settings).count()
    raw_columns = ["row_id", "customer_id", "market", F.col("tenure").cast("double")]
    export_df = spark.read.parquet(settings.scoring_export)
    assert_same_rows(
        workspace.scored_payloads.read(spark).select(*raw_columns),
        export_df.select(*raw_columns),
    )
    ranges = (
        spark.read.parquet(workspace.scoring_batches)
        .select("start_index", "end_index")
        .collect()
    )
    assert sorted(ranges) == [
        (start, min(start + 100, n_rows)) for start in range(0, n_rows, 100)
    ]


def test_unknown_endpoint_is_reported(spark, settings, caplog):
    assert run_scoring_job(spark, replace(settings, endpoint_name="nowhere")).isEmpty()
    assert "'nowhere' does not exist" in caplog.text
    with pytest.raises(DataError, match="no endpoint named 'nowhere'"):
        run_monitor_job(spark, settings, "nowhere")


def test_monitor_alerts_once_per_breach_with_recipient(spark, settings, workspace):
    email_settings = replace(settings, alert_email="team@example.invalid")
    run_monitor_job(spark, email_settings, settings.endpoint_name)
    n_breaches = run_monitor_job(spark, email_settings).filter("alert").count()
    recipients = {row.recipient for row in workspace.alerts.read(spark).collect()}
    assert count_all_written_rows(spark, workspace.alerts) == n_breaches
    assert {"team@example.invalid"} < recipients and None not in recipients


def test_backfill_is_idempotent(spark, settings, workspace):
    first = run_backfill_job(spark, settings).toArrow()
    n_written = count_all_written_rows(spark, workspace.backfilled_distances)
    assert_same_rows(run_backfill_job(spark, settings), first)
    assert count_all_written_rows(spark, workspace.backfilled_distances) == n_written


def test_backfill_raises_and_withdraws_monitor_alerts(
    spark, settings, workspace, tmp_path
):
    def collect_keys(df):
        return set(df.select(*HOUR_KEY).collect())

    spark.read.parquet(settings.traffic_log).filter(~is_late()).write.parquet(
        f"{tmp_path}/on_time"
    )
    run_monitor_job(spark, replace(settings, traffic_log=f"{tmp_path}/on_time"))
    before = collect_keys(workspace.alerts.standing(spark))
    changes = run_backfill_job(spark, settings)
    raised, withdrawn = (
        collect_keys(changes.filter(changes.alert_change == kind))
        for kind in ("raised", "withdrawn")
    )
    assert (
        raised
        and withdrawn
        and collect_keys(workspace.alerts.standing(spark))
        == before - withdrawn | raised
    )
    assert collect_keys(workspace.alerts.read(spark).filter("withdrawn")) == withdrawn

    n_changes = count_all_written_rows(spark, workspace.alerts)
    assert (
        collect_keys(run_monitor_job(spark, settings).filter("alert"))
        == before - withdrawn | raised
    )
    assert count_all_written_rows(spark, workspace.alerts) == n_changes


@pytest.mark.parametrize("load", [run_delivery_load, run_request_load])
def test_load_is_idempotent(spark, settings, awkward_dir, load):
    lines_path = table_path(awkward_dir, "export_lines")
    requests_path = table_path(awkward_dir, "request_log")
    edge_case_settings = replace(
        settings, deliveries=lines_path, request_log=requests_path
    )
    first = dict(load(spark, edge_case_settings).collect())
    assert {"ok"} < first.keys()
    assert dict(load(spark, edge_case_settings).collect()) == first


def test_merge_export_is_idempotent(spark, workspace, awkward_dir):
    merge_export(read_table(spark, awkward_dir, "subscribers"), "january", workspace)
    drifted_df = read_table(spark, awkward_dir, "subscribers_drifted")
    merged = merge_export(drifted_df, "march", workspace).toArrow()
    assert_same_rows(merge_export(drifted_df, "march", workspace), merged)


def test_daily_job_registers_one_version_per_date_as_champion(
    spark, settings, workspace, registry
):
    first, second = (
        run_daily_job(spark, settings, date(2030, 1, 1)).first() for _ in range(2)
    )
    (version,) = registry.versions().filter(F.isnotnull("model_path")).collect()
    assert first == second and (first.status, first.version_no) == (
        "approved",
        version.version_no,
    )
    assert workspace.aliases.read(spark).collect() == [
        ("churn-core", "champion", version.model_id, version.version_no)
    ]
    assert [run.run_id for run in read_runs(spark, workspace).collect()] == [
        version.run_id
    ]


def test_daily_job_skips_date_with_too_few_rows(spark, settings, workspace):
    assert run_daily_job(spark, settings, date(2000, 1, 1)).first()[1:] == (
        0,
        None,
        None,
        "skipped",
        None,
    )
    assert logged(spark, workspace, "train", "metric") == {
        "n_rows": "0",
        "status": "skipped",
    }
    assert states(spark, workspace) == [("succeeded", None)]


def test_segment_models_are_independent_of_batch_size(spark, settings):
    export_df = spark.read.parquet(settings.training_export)
    single_batch = train_per_segment(export_df, "market", settings).toArrow()
    multi_batch = train_per_segment(export_df, "market", settings, wave_size=4)
    assert_same_rows(
        multi_batch.drop("model_path"), single_batch.drop_columns("model_path")
    )

    results = single_batch.to_pylist()
    assert {row["trained"] for row in results} == {True, False}
    assert all(row["approved"] == bool(row["model_path"]) for row in results)
    assert BoostedModel.load(
        spark, next(row["model_path"] for row in results if row["approved"])
    ).trees


def test_alert_retraining_deploys_once_and_only_if_approved(
    spark, settings, workspace, registry
):
    rejected = retrain_on_alert(spark, replace(settings, auc_threshold=0.999)).collect()
    assert {(row.approved, row.model_id, row.n_rescored) for row in rejected} == {
        (False, None, 0)
    }
    assert not workspace.endpoints.exists(spark)

    lenient_settings = replace(settings, auc_threshold=0.5)
    deployed = dict(
        retrain_on_alert(spark, lenient_settings)
        .select("endpoint_id", "model_id")
        .collect()
    )
    assert deployed.keys() == {row.endpoint_id for row in rejected}
    assert (
        deployed.items()
        <= dict(
            registry.endpoints().select("endpoint_id", "deployed_model_id").collect()
        ).items()
    )
    assert retrain_on_alert(spark, lenient_settings).isEmpty()
