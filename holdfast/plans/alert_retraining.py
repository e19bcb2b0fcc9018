"""Alert-triggered retraining: on a drift alert, train, gate and deploy a new model, then rescore later traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.boosting.scoring import score
from holdfast.boosting.training import fit_model
from holdfast.functions.names import col
from holdfast.functions.times import add_hours
from holdfast.operators.cleaning import latest_labelled_records
from holdfast.operators.joins import skew_aware_lookup
from holdfast.operators.metrics import evaluate_scores, with_approval
from holdfast.operators.traffic import count_decision_changes
from holdfast.plans.gating import GatedModel, save_if_approved
from holdfast.plans.models import select_model_inputs
from holdfast.plans.monitoring import read_traffic, run_monitor_job
from holdfast.plans.preparation import (
    read_labelled_export,
    split_train_test,
    prepare_training_rows,
)
from holdfast.plans.registration import Candidate, Registry
from holdfast.plans.tracking import Run
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources.files import checkpoint_rows
from holdfast.sources.stores import write_table
from holdfast.sources.tables import create_empty_df, create_local_df

_REPLACEMENTS = (
    "model_name string, auc double, approved boolean, model_id bigint, version_no int"
)
_RESCORED = (
    "prediction_id bigint, endpoint_id bigint, logged double, probability double"
)


def retrain_on_alert(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run the drift monitor and, if a registered endpoint has an alert, retrain its model with recent customer data.

    The new model is trained on each customer's latest labelled record and gated on a holdout of recent records. If it
    passes, it is registered under each affected model name and deployed to the alerted endpoints, and their traffic
    after the first alert is rescored. Their alerts are then marked as handled and trigger no further retraining.
    Returns one row per alerted endpoint.
    """
    settings.require("workspace", "training_export", "scoring_export")
    registry = Registry(spark, settings)
    workspace = Workspace(settings.workspace)
    alerted_df = checkpoint_rows(_get_alerted_endpoints(spark, registry, settings))
    name_rows = alerted_df.select("model_name").distinct().collect()

    model, replacements = (
        _retrain_and_register(spark, sorted(name for (name,) in name_rows), settings)
        if name_rows
        else (None, [])
    )
    outcomes_df = alerted_df.join(
        create_local_df(spark, replacements, _REPLACEMENTS), "model_name"
    )
    rescored_df = create_empty_df(spark, _RESCORED)
    if model and model.approved:
        registry.deploy(outcomes_df)
        rescored_df = _rescore_after_alert(
            alerted_df, BoostedModel.load(spark, model.model_path), settings
        )
        workspace.answered_alerts.put(
            alerted_df.select(
                "endpoint_id", F.col("last_hour").alias("answered_through")
            )
        )

    changes_df = count_decision_changes(rescored_df, ["endpoint_id"]).select(
        "endpoint_id",
        F.col("n_rows").alias("n_rescored"),
        "mean_probability",
        "n_flipped",
    )
    return (
        outcomes_df.drop("last_hour")
        .join(changes_df, "endpoint_id", "left")
        .fillna(0, ["n_rescored", "n_flipped"])
    )


def _get_alerted_endpoints(
    spark: SparkSession, registry: Registry, settings: Settings
) -> DataFrame:
    """Return the registered endpoints with unhandled alerts. An alert is raised at the end of the window it covers."""
    handled_table = Workspace(settings.workspace).answered_alerts
    handled_df = handled_table.read(
        spark, "endpoint_id bigint, answered_through timestamp"
    )
    endpoints_df = registry.endpoints().select(
        "endpoint_id",
        "model_name",
        F.col("deployed_model_id").alias("previous_model_id"),
    )
    return (
        run_monitor_job(spark, settings)
        .filter("alert")
        .join(handled_df, "endpoint_id", "left")
        .filter(
            F.isnull("answered_through")
            | (F.col("hour_start") > F.col("answered_through"))
        )
        .groupBy("endpoint_id")
        .agg(
            add_hours(F.min("hour_start"), settings.interval_hours).alias("alerted_at"),
            F.count("*").alias("n_alerts"),
            F.max("hour_start").alias("last_hour"),
        )
        .join(endpoints_df, "endpoint_id")
    )


def _retrain_and_register(
    spark: SparkSession, names: Sequence[str], settings: Settings
) -> tuple[GatedModel, list[tuple]]:
    """Train one model and, if approved, register it under each name. Return the model and a result row per name."""
    run = Run(spark, settings)
    with run.all_steps(
        settings.boosting.logged() | {"alerted_models": ", ".join(names)}
    ) as metrics:
        model = _train_on_recent_customers(spark, settings)
        metrics.update(model.metrics)
    versions = [(None, None)] * len(names)
    if model.approved:
        candidates = [
            Candidate(name, run.run_id, model.model_path, model.auc) for name in names
        ]
        versions = Registry(spark, settings).register(candidates)
    return model, [
        (name, model.auc, model.approved, *version)
        for name, version in zip(names, versions)
    ]


def _train_on_recent_customers(spark: SparkSession, settings: Settings) -> GatedModel:
    """Train and gate a model, excluding recent customers' older records so the holdout cannot leak into training."""
    historical_df, recent_df = (
        latest_labelled_records(
            read_labelled_export(spark, path, settings), settings.columns
        )
        for path in (settings.training_export, settings.scoring_export)
    )
    prepared_historical_df, roles = prepare_training_rows(
        historical_df.join(recent_df, settings.columns.id, "left_anti"), settings
    )
    prepared_recent_df, _ = prepare_training_rows(recent_df, settings)
    combined_df = prepared_historical_df.withColumn(
        "is_recent", F.lit(False)
    ).unionByName(
        prepared_recent_df.withColumn("is_recent", F.lit(True)),
        allowMissingColumns=True,
    )
    df = write_table(
        combined_df, Workspace(settings.workspace).new_path("retraining_rows")
    )

    is_test = F.col("is_recent") & (
        split_train_test(df.filter("is_recent"), settings).part == "test"
    )
    model = fit_model(df.filter(~is_test), settings.boosting, roles)
    evaluation = with_approval(
        evaluate_scores(score(df.filter(is_test), model)), settings.auc_threshold
    ).first()
    return save_if_approved(
        spark, model, evaluation, {"trigger": "drift alert"}, settings
    )


def _rescore_after_alert(
    alerted_df: DataFrame, model: BoostedModel, settings: Settings
) -> DataFrame:
    """Write the ``logged`` and new probabilities of each prediction served after its endpoint's first alert."""
    traffic_df = read_traffic(alerted_df.sparkSession, settings)
    alerted_traffic_df = skew_aware_lookup(
        traffic_df,
        alerted_df.select("endpoint_id", "alerted_at"),
        "endpoint_id",
        "prediction_id",
        "inner",
    )
    post_alert_df = alerted_traffic_df.filter(
        F.col("served_at") >= F.col("alerted_at")
    ).withColumnRenamed("probability", "logged")
    passthrough_columns = ["prediction_id", "endpoint_id", "logged"]
    scored_df = score(
        select_model_inputs(
            post_alert_df, model, settings.columns, *passthrough_columns
        ),
        model,
    )
    # Deduplicate after scoring, so that a hash of the features is shuffled instead of the features themselves.
    features_hash = F.xxhash64(*map(col, model.preprocessor.columns)).alias("_features")
    rescored_df = (
        scored_df.select(*passthrough_columns, "probability", features_hash)
        .distinct()
        .drop("_features")
    )
    return write_table(
        rescored_df, Workspace(settings.workspace).new_path("rescored_traffic")
    )
