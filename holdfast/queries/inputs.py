"""Shared query helpers for settings, workspaces, input tables and saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.operators.cleaning import labelled_rows
from holdfast.operators.metrics import filter_valid_scores
from holdfast.plans.models import load_imported_models
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources.files import fresh_folder
from holdfast.sources.tables import read_table, read_tables, table_path
from holdfast.streaming.runner import StreamRunner

# Table names of the training export and the later scoring export.
EXPORTS = ("subscribers", "subscribers_drifted")


def job_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Return default settings that read the tables in ``data_dir`` and write to a new workspace."""
    return Settings(
        workspace=fresh_folder(spark, "workspace"),
        training_export=table_path(data_dir, "subscribers"),
        scoring_export=table_path(data_dir, "subscribers_drifted"),
        deliveries=table_path(data_dir, "export_lines"),
        traffic_log=table_path(data_dir, "prediction_log"),
        request_log=table_path(data_dir, "request_log"),
        request_layout=table_path(data_dir, "request_layout"),
        imported_tables=data_dir,
    )


def new_workspace(spark: SparkSession) -> Workspace:
    return Workspace(fresh_folder(spark, "workspace"))


def new_stream_runner(spark: SparkSession) -> StreamRunner:
    return StreamRunner(fresh_folder(spark, "stream"))


def read_both_exports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, *EXPORTS)


def read_recent_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(read_table(spark, data_dir, "subscribers_drifted"))


def read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def load_saved_models(spark: SparkSession, data_dir: str) -> dict[int, BoostedModel]:
    """Load the models in ``model_nodes``, keyed by ID. Feature scaling uses the training export's statistics."""
    return load_imported_models(spark, job_settings(spark, data_dir))


def load_latest_saved_model(
    spark: SparkSession, data_dir: str
) -> tuple[int, BoostedModel] | tuple[None, None]:
    """Return the highest model ID in ``model_nodes`` and its model, or ``(None, None)`` if there are no models."""
    (model_id,) = (
        read_table(spark, data_dir, "model_nodes").agg(F.max("model_id")).first()
    )
    if model_id is None:
        return None, None
    return (
        model_id,
        load_imported_models(spark, job_settings(spark, data_dir), model_id)[model_id],
    )
