"""Serving job: score the positional feature vectors in each request with its endpoint's deployed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.boosting.model import BoostedModel
from holdfast.boosting.scoring import score_with_assigned_model
from holdfast.boosting.trees import MODEL_NO
from holdfast.concurrency import run_concurrently
from holdfast.functions.names import literal_array
from holdfast.functions.scores import prediction
from holdfast.operators import requests
from holdfast.operators.joins import skew_aware_lookup
from holdfast.operators.layouts import VectorLayout
from holdfast.operators.requests import INSTANCE_KEYS
from holdfast.plans.ingestion import quarantine_requests, read_request_log
from holdfast.plans.models import load_serving_models
from holdfast.plans.registration import Registry
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources import schemas
from holdfast.sources.stores import cached

_PAYLOAD_SCHEMA = """request_id bigint, instance_no int, endpoint_id bigint, model_id bigint, status string,
    received_at timestamp, vector array<double>, handled_at timestamp, request_date date"""


def run_serving_job(spark: SparkSession, settings: Settings) -> DataFrame:
    """Score the requests in ``request_log`` using the vector layout defined by the ``request_layout`` table."""
    settings.require("workspace", "request_log", "request_layout")
    layout_df = spark.read.schema(schemas.REQUEST_LAYOUT).parquet(
        settings.request_layout
    )
    layout = VectorLayout.from_table(layout_df, settings.columns.numeric)
    return answer_requests(read_request_log(spark, settings), layout, settings)


def answer_requests(
    request_log_df: DataFrame, layout: VectorLayout, settings: Settings
) -> DataFrame:
    """Score and log each unscored vector, and return the latest status and prediction of all vectors seen so far.

    Invalid requests are quarantined, as are vectors whose endpoint has no loadable model (``no_model``) and vectors
    of the wrong length (``bad_width``). Later runs retry those vectors.
    """
    spark = request_log_df.sparkSession
    workspace = Workspace(settings.workspace)
    deployments_df = (
        Registry(spark, settings)
        .endpoints()
        .select("endpoint_id", F.col("deployed_model_id").alias("model_id"))
    )
    models = load_serving_models(
        spark, settings, deployments_df.agg(F.collect_set("model_id")).first()[0]
    )
    model_no = (
        F.array_position(literal_array(list(models), "bigint"), F.col("model_id")) - 1
    )
    width_status = F.when(F.size("vector") == layout.width, "ok").otherwise("bad_width")
    status = F.when(model_no >= 0, width_status).otherwise("no_model")
    payload_schema = StructType.fromDDL(_PAYLOAD_SCHEMA)

    with cached(requests.parse_requests(request_log_df.distinct())) as parsed_df:
        requests_df = skew_aware_lookup(
            parsed_df,
            deployments_df,
            "endpoint_id",
            spread_by="request_id",
            hot_in=request_log_df,
        )
        vectors_df = requests.vectors(requests_df).withColumns(
            {"status": status, "handled_at": F.current_timestamp()}
        )
        pending_df = workspace.answers.unseen(vectors_df.select(*payload_schema.names))
        unscorable_df = workspace.unscored_vectors.unseen(
            pending_df.filter("status != 'ok'")
        )
        scorable_df = pending_df.filter("status = 'ok'").withColumn(MODEL_NO, model_no)
        run_concurrently(
            spark,
            lambda: quarantine_requests(parsed_df, workspace),
            lambda: workspace.unscored_vectors.append_evenly(unscorable_df),
            lambda: _score_and_append(
                scorable_df, layout, list(models.values()), workspace
            ),
        )

    scored_df = workspace.answers.read(
        spark,
        StructType.fromDDL(f"{_PAYLOAD_SCHEMA}, probability double, prediction int"),
    )
    results_df = scored_df.unionByName(
        workspace.unscored_vectors.read(spark, payload_schema), allowMissingColumns=True
    )
    latest_result = F.max_by(
        F.struct("endpoint_id", "model_id", "status", "probability", "prediction"),
        "handled_at",
    )
    return (
        results_df.groupBy(*INSTANCE_KEYS)
        .agg(latest_result.alias("latest"))
        .select(*INSTANCE_KEYS, "latest.*")
    )


def _score_and_append(
    vectors_df: DataFrame,
    layout: VectorLayout,
    models: list[BoostedModel],
    workspace: Workspace,
) -> None:
    if not models:
        return
    feature_columns = {name for model in models for name in model.preprocessor.columns}
    features_df = vectors_df.withColumns(
        {name: layout.value(F.col("vector"), name) for name in feature_columns}
    )
    scored_df = score_with_assigned_model(features_df, models)
    workspace.answers.append_evenly(
        scored_df.withColumn("prediction", prediction()).drop(
            MODEL_NO, *feature_columns
        )
    )
