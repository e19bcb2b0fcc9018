"""Tests for the logs, models and auxiliary tables that jobs write as side effects."""

from pathlib import Path
from statistics import fmean

import pytest

from holdfast.boosting.model import BoostedModel, read_nodes
from holdfast.plans import experiments
from holdfast.plans.tracking import read_run_events
from holdfast.plans.workspace import Workspace
from holdfast.queries import ingestion, inputs, preparation, registry, training
from holdfast.queries.ingestion_sql import PARSED_LINES_CTE
from holdfast.sources import files
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, pairwise_auc, run_sql


@pytest.fixture
def workspace(settings, monkeypatch):
    """Return the workspace from `settings` and patch the built-in queries to use it too."""
    monkeypatch.setattr(inputs, "fresh_folder", lambda *_: settings.workspace)
    return Workspace(settings.workspace)


@pytest.fixture
def export(spark, settings):
    return spark.read.parquet(settings.training_export)


def group_entries_by_run(spark, workspace):
    runs = {}
    for event in (
        read_run_events(spark, workspace).filter("entry_name != 'objective'").collect()
    ):
        runs.setdefault(event.run_id, {})[event.entry_name] = float(event.entry_value)
    return list(runs.values())


def list_output_paths(workspace, subdir):
    return list(map(str, Path(workspace.root, subdir).iterdir()))


def compute_auc(rows, label="churned"):
    return pairwise_auc([row[label] for row in rows], [row.probability for row in rows])


def test_cross_validation_logs_auc_per_fold(spark, export, settings, workspace):
    rows = experiments.cross_validate(export, settings, 3).collect()
    aucs = [
        compute_auc([row for row in rows if row.fold_no == fold]) for fold in (1, 2, 3)
    ]
    (logged,) = group_entries_by_run(spark, workspace)
    assert [logged[f"auc_fold_{fold}"] for fold in (1, 2, 3)] == pytest.approx(aucs)
    assert logged["auc_mean"] == pytest.approx(fmean(aucs))


def test_adversarial_validation_logs_drift_auc(spark, export, settings, workspace):
    rows = experiments.run_adversarial_validation(
        export, spark.read.parquet(settings.scoring_export), settings
    ).collect()
    assert group_entries_by_run(spark, workspace)[0]["drift_auc"] == pytest.approx(
        compute_auc(rows, "drifted")
    )


def test_multi_batch_grid_search_logs_all_trials_and_saves_best_model(
    spark, export, settings, workspace
):
    rows = experiments.run_grid_search(
        export, settings, [step / 10 for step in range(1, 12)], [1, 2, 3], [2]
    ).collect()
    logged = {
        (run["learning_rate"], run["max_depth"]): run["valid_auc"]
        for run in group_entries_by_run(spark, workspace)
    }
    assert len(rows) == 33 and logged == {
        (row.learning_rate, row.max_depth): row.valid_auc for row in rows
    }

    (best,), (model_dir,) = [row for row in rows if row.is_best], list_output_paths(
        workspace, "models"
    )
    metadata = files.read_json(spark, f"{model_dir}/metadata.json")
    assert all(
        metadata[name] == best[name]
        for name in ("learning_rate", "max_depth", "test_auc")
    )
    assert len(BoostedModel.load(spark, model_dir).trees) == 2


def test_refreshed_model_is_saved_with_original_splits_and_updated_leaves(
    spark, awkward_dir, workspace
):
    leaves_df = training.refresh_saved_model(spark, awkward_dir).select(
        "tree_no", "node_no", "new_value"
    )
    nodes_df = read_nodes(spark, *list_output_paths(workspace, "models"))
    assert_same_rows(
        nodes_df.filter("feature IS NULL").selectExpr(
            "tree_no", "node_no", "split_value new_value"
        ),
        leaves_df,
    )
    splits_sql = "SELECT * EXCLUDE (model_id) FROM model_nodes WHERE model_id = 3 AND feature IS NOT NULL"
    assert_same_rows(
        nodes_df.filter("feature IS NOT NULL"), run_sql(splits_sql, awkward_dir)
    )


def test_merge_quarantines_rows_with_null_id_or_invalid_label(
    spark, awkward_dir, workspace
):
    preparation.merge_exports(spark, awkward_dir)
    rows = (
        generate_edge_case_tables()["subscribers"]
        + generate_edge_case_tables()["subscribers_drifted"]
    )
    expected = [
        row["row_id"]
        for row in rows
        if row["customer_id"] is None or row["churn"] not in ("Yes", "No")
    ]
    quarantined_rows = spark.read.parquet(
        *list_output_paths(workspace, "unmergeable_rows")
    ).collect()
    assert sorted(row.row_id for row in quarantined_rows) == sorted(expected)


def test_customer_stream_quarantines_records_with_null_id(
    spark, awkward_dir, workspace
):
    ingestion.export_snapshot_stream(spark, awkward_dir)
    null_id_sql = f"WITH {PARSED_LINES_CTE} SELECT file_id, line_no FROM records WHERE customer_id IS NULL"
    quarantined_df = (
        workspace.rejected_lines.read(spark)
        .filter("status = 'no_id'")
        .select("file_id", "line_no")
    )
    assert not quarantined_df.isEmpty()
    assert_same_rows(quarantined_df, run_sql(null_id_sql, awkward_dir))


def test_champions_are_stored_as_aliases(spark, settings, workspace):
    champions = registry.champion_alias(spark, settings.imported_tables).collect()
    assert any(row.champion_model_id for row in champions)
    expected = {
        (row.model_name, "champion", row.champion_model_id, row.champion_version)
        for row in champions
    }
    assert set(workspace.aliases.read(spark).collect()) == expected
