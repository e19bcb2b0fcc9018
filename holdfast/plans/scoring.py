"""Batch scoring job: score an export with an endpoint's deployed model and log every payload."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.boosting.reasons import explain
from holdfast.boosting.scoring import score
from holdfast.columns import ROW_ID
from holdfast.functions.names import col
from holdfast.operators.batching import batch_ranges, with_batch_no
from holdfast.plans.models import load_model, select_model_inputs, require_model
from holdfast.plans.preparation import read_unlabelled_export
from holdfast.plans.registration import Registry
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources import files
from holdfast.sources.stores import append_report
from holdfast.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

SCORES_SCHEMA = f"{ROW_ID} bigint, batch_no bigint, probability double, prediction int"


def run_scoring_job(spark: SparkSession, settings: Settings) -> DataFrame:
    """Score ``scoring_export`` with the model deployed to ``endpoint_name``.

    Rows are scored and logged without a shuffle; only their IDs and scores are then sorted into batches.
    Returns an empty DataFrame if the endpoint does not exist or has no loadable model.
    """
    settings.require("workspace", "scoring_export", "endpoint_name")
    endpoint = Registry(spark, settings).find_endpoint(settings.endpoint_name)
    model = (
        load_model(spark, settings, endpoint.deployed_model_id) if endpoint else None
    )
    if model is None:
        reason = "has no model that can be loaded" if endpoint else "does not exist"
        logger.error(
            "Nothing was scored: the endpoint %r %s", settings.endpoint_name, reason
        )
        return create_empty_df(spark, SCORES_SCHEMA)

    export_df = read_unlabelled_export(spark, settings.scoring_export, settings)
    customer_id = (
        col(settings.columns.id)
        if settings.columns.id in export_df.columns
        else F.lit(None)
    )
    input_df = select_model_inputs(
        export_df,
        model,
        settings.columns,
        ROW_ID,
        customer_id.cast("string").alias("customer_id"),
    )

    workspace = Workspace(settings.workspace)
    scoring_run = files.unique_name("scoring")
    payloads_df = _log_payloads(
        score(input_df, model), endpoint, scoring_run, workspace
    )
    batched_df = with_batch_no(payloads_df.select(ROW_ID, "probability", "prediction"))
    append_report(
        batch_ranges(batched_df).withColumn("scoring_run", F.lit(scoring_run)),
        workspace.scoring_batches,
    )
    logger.info(
        "The row range of each batch of %s is in %s",
        scoring_run,
        workspace.scoring_batches,
    )
    return batched_df.select(ROW_ID, "batch_no", "probability", "prediction")


def run_explanation_job(
    spark: SparkSession, settings: Settings, model_id: int
) -> DataFrame:
    """Compute each column's contribution to the model's margin for every row of ``scoring_export``.

    The training export is used as the background dataset.
    """
    settings.require("workspace", "training_export", "scoring_export")
    model = require_model(spark, settings, model_id)
    input_df, background_df = (
        select_model_inputs(
            read_unlabelled_export(spark, path, settings),
            model,
            settings.columns,
            ROW_ID,
        )
        for path in (settings.scoring_export, settings.training_export)
    )
    return explain(input_df, model, background_df, ROW_ID)


def _log_payloads(
    scored_df: DataFrame, endpoint: Row, scoring_run: str, workspace: Workspace
) -> DataFrame:
    """Append scored rows with their named, unscaled features to the payload log and return the stored rows.

    The rows are logged as endpoint traffic so that the monitor can read them.
    """
    now = datetime.now(UTC)
    payloads_df = scored_df.withColumns(
        {
            "prediction_id": F.xxhash64(F.lit(scoring_run), ROW_ID),
            "endpoint_id": F.lit(endpoint.endpoint_id).cast("bigint"),
            "model_id": F.lit(endpoint.deployed_model_id).cast("bigint"),
            "scoring_run": F.lit(scoring_run),
            "served_at": F.lit(now),
            "logged_at": F.lit(now),
            "served_date": F.lit(now.date()),
        }
    )
    workspace.scored_payloads.append(payloads_df)
    stored_df = workspace.scored_payloads.read(
        scored_df.sparkSession, payloads_df.schema, [now.date()]
    )
    return stored_df.filter(F.col("scoring_run") == scoring_run)
