"""Model versions, their aliases, and the endpoints that serve them. Name lookups always use exact matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.columns import ROW_ID
from holdfast.functions.numbers import exceeds
from holdfast.operators.joins import skew_aware_lookup
from holdfast.operators.metrics import (
    AUC_THRESHOLD,
    evaluate_scores,
    filter_valid_scores,
)
from holdfast.operators.ordering import with_running_totals


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the ``version_no``, ``model_id`` and ``run_id`` of the highest version for each model name."""
    latest = F.max(F.struct("version_no", "model_id", "run_id")).alias("latest")
    return versions.groupBy("model_name").agg(latest).select("model_name", "latest.*")


def get_scores_for_versions(
    holdout_scores: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the holdout scores of the runs that produced the given versions."""
    return skew_aware_lookup(
        holdout_scores,
        versions.select("run_id").distinct(),
        "run_id",
        spread_by=ROW_ID,
        how="inner",
    )


def assign_version_numbers(approved_runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the unregistered runs, each with the next available ``version_no`` for its model.

    New versions continue from the model's highest version, in submission order. The number is a running total,
    in which a seed row holds the highest existing version and each run adds one.
    """
    new_runs = approved_runs.join(
        versions.select("run_id"), "run_id", "left_anti"
    ).withColumn("versions", F.lit(1))
    seed_df = versions.groupBy("model_name").agg(F.max("version_no").alias("versions"))
    order_by = [F.asc_nulls_first("submitted_at"), "run_id"]
    return (
        with_running_totals(
            new_runs.unionByName(seed_df, allowMissingColumns=True),
            ["model_name"],
            order_by,
            ["versions"],
        )
        .filter(F.isnotnull("run_id"))
        .select(
            *approved_runs.columns,
            F.col("versions_through").cast("int").alias("version_no"),
        )
    )


def select_champions(
    versions: DataFrame, holdout_scores: DataFrame, threshold: float = AUC_THRESHOLD
) -> DataFrame:
    """Return each model's latest version and its champion, the highest version whose run exceeds the AUC threshold."""
    metrics = evaluate_scores(
        filter_valid_scores(get_scores_for_versions(holdout_scores, versions)),
        ["run_id"],
    )
    candidate = F.struct(
        F.col("version_no").alias("champion_version"),
        F.col("model_id").alias("champion_model_id"),
        "auc",
        "version_labels.data_version",
    )
    return (
        versions.drop("auc")
        .join(metrics.select("run_id", "auc"), "run_id", "left")
        .groupBy("model_name")
        .agg(
            F.max("version_no").alias("latest_version"),
            F.max(F.when(exceeds("auc", threshold), candidate)).alias("champion"),
        )
        .select("model_name", "latest_version", "champion.*")
    )


def find_endpoint_by_name(endpoints: DataFrame, name: str) -> DataFrame:
    """Return the matching endpoint with the lowest ID, or an empty DataFrame if none has the given name."""
    return (
        endpoints.filter(F.col("endpoint_name") == name).orderBy("endpoint_id").limit(1)
    )


def plan_deployments(endpoints: DataFrame, versions: DataFrame) -> DataFrame:
    """Return every endpoint with the ``model_id`` it should serve, that model's ``version_no``, and the ``action``.

    The action is ``kept`` if the endpoint already serves a model, ``deployed`` if it gets its model's latest version,
    and otherwise ``no_model``. ``found_by_name`` flags the endpoints that ``find_endpoint_by_name`` returns.
    """
    latest = latest_versions(versions).select(
        "model_name", F.col("model_id").alias("latest_id")
    )
    is_registered = F.isnotnull("latest_id")
    action = (
        F.when(F.isnotnull("deployed_model_id"), "kept")
        .when(is_registered, "deployed")
        .otherwise("no_model")
    )
    min_endpoint_id = F.min("endpoint_id").over(Window.partitionBy("endpoint_name"))
    plan_df = endpoints.join(latest, "model_name", "left").select(
        *endpoints.columns,
        action.alias("action"),
        F.coalesce("deployed_model_id", "latest_id").alias("model_id"),
        is_registered.alias("is_registered"),
        (F.col("endpoint_id") == min_endpoint_id).alias("found_by_name"),
    )
    return plan_df.join(versions.select("model_id", "version_no"), "model_id", "left")
