"""Jobs that evaluate saved models and logged runs, and persist the results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.boosting.scoring import score_with_all_models
from holdfast.columns import LABEL
from holdfast.operators.metrics import evaluate_scores, with_approval
from holdfast.operators.runs import gate_runs
from holdfast.plans.models import require_model
from holdfast.plans.preparation import read_labelled_export, prepare_training_rows
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources.stores import append_report
from holdfast.sources.tables import create_local_df


def run_evaluation_job(
    spark: SparkSession, settings: Settings, model_id: int
) -> DataFrame:
    """Load a registered model and re-evaluate it on the labelled rows of ``scoring_export``."""
    settings.require("workspace", "scoring_export")
    labelled_df, _ = prepare_training_rows(
        read_labelled_export(spark, settings.scoring_export, settings), settings
    )
    return build_model_report(
        labelled_df, {model_id: require_model(spark, settings, model_id)}, settings
    )


def build_model_report(
    labelled_df: DataFrame, models: Mapping[int, BoostedModel], settings: Settings
) -> DataFrame:
    """Score labelled rows with all models in one pass, and report each model's AUC, F1, threshold and approval."""
    metrics_df = evaluate_scores(
        score_with_all_models(labelled_df, models, LABEL), ["model_id"]
    )
    report_df = (
        create_local_df(
            labelled_df.sparkSession,
            [(model_id,) for model_id in models],
            "model_id bigint",
        )
        .join(
            F.broadcast(metrics_df.select("model_id", "n_rows", "auc", "f1")),
            "model_id",
            "left",
        )
        .fillna(0, ["n_rows", "f1"])
    )
    return append_report(
        with_approval(report_df, settings.auc_threshold),
        Workspace(settings.workspace).model_reports,
    )


def write_run_report(
    runs_df: DataFrame, holdout_scores_df: DataFrame, settings: Settings
) -> DataFrame:
    """Gate each run on its holdout scores, and append the results to the report table."""
    gate_results_df = gate_runs(runs_df, holdout_scores_df, settings.auc_threshold)
    report_df = gate_results_df.select(
        "run_id", "n_rows", "auc", "f1", "threshold", "approved"
    )
    return append_report(report_df, Workspace(settings.workspace).verdicts)
