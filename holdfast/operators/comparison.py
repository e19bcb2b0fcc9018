"""Validation of holdout results: segment metrics, incumbent comparison, production metrics and leakage checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES, LABEL, ROW_ID
from holdfast.functions.scores import is_probability, encode_label, prediction
from holdfast.operators.cleaning import is_mergeable
from holdfast.operators.joins import skew_aware_lookup
from holdfast.operators.metrics import evaluate_scores, filter_valid_scores
from holdfast.operators.registry import latest_versions, get_scores_for_versions
from holdfast.operators.traffic import served_date
from holdfast.operators.vocabulary import VALUE, unpivot_categories
from holdfast.sources.files import checkpoint_rows


def segment_metrics(
    holdout_scores: DataFrame, export: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each run's metrics for every value of the given categorical columns."""
    matched = filter_valid_scores(holdout_scores).join(
        export.select(ROW_ID, *columns), ROW_ID
    )
    return evaluate_scores(
        unpivot_categories(matched, columns, "run_id", LABEL, "probability"),
        ["run_id", *VALUE],
    )


def count_leaked_rows(holdout_scores: DataFrame, export: DataFrame) -> DataFrame:
    """Count, per run, the holdout rows whose customer also appears outside the holdout set.

    A customer is leaked when they have fewer rows in the run's holdout set than in the export. Comparing these
    counts avoids a row-level self-join.
    """
    customers = export.select(ROW_ID, "customer_id", F.lit(True).alias("matched"))
    holdout_counts = (
        holdout_scores.select("run_id", ROW_ID)
        .distinct()
        .join(customers, ROW_ID, "left")
        .groupBy("run_id", "customer_id")
        .agg(F.count("*").alias("n_held"), F.count("matched").alias("n_matched"))
    )
    n_holdout = F.col("n_held")
    n_exported = F.col("n_exported")
    duplicates = (
        export.groupBy("customer_id")
        .agg(F.count("*").alias("n_exported"))
        .filter(n_exported > 1)
    )
    return (
        holdout_counts.join(duplicates, "customer_id", "left")
        .groupBy("run_id")
        .agg(
            F.sum(n_holdout).alias("n_rows"),
            F.sum(n_holdout - F.col("n_matched")).alias("n_unmatched"),
            F.sum(F.when(n_exported > n_holdout, n_holdout).otherwise(0)).alias(
                "n_leaked"
            ),
        )
        .withColumn("leak_share", F.col("n_leaked") / F.col("n_rows"))
    )


def compare_with_incumbent(
    holdout_scores: DataFrame, runs: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compare each run with the latest registered version of its model on their shared holdout rows."""
    incumbents = checkpoint_rows(
        latest_versions(versions).select("model_name", "run_id")
    )
    challengers = (
        skew_aware_lookup(
            runs,
            incumbents.withColumnRenamed("run_id", "incumbent_run_id"),
            "model_name",
            "run_id",
            "inner",
        )
        .filter(F.col("run_id") != F.col("incumbent_run_id"))
        .select("run_id", "incumbent_run_id")
    )
    outcome = F.struct(
        LABEL, "probability", (prediction() == F.col(LABEL)).alias("is_right")
    )
    challenger_scores = skew_aware_lookup(
        filter_valid_scores(holdout_scores),
        challengers,
        "run_id",
        spread_by=ROW_ID,
        how="inner",
    ).select("run_id", "incumbent_run_id", ROW_ID, outcome.alias("challenger"))
    incumbent_scores = filter_valid_scores(
        get_scores_for_versions(holdout_scores, incumbents)
    ).select(
        F.col("run_id").alias("incumbent_run_id"), ROW_ID, outcome.alias("incumbent")
    )

    pair_keys = ["run_id", "incumbent_run_id"]
    outcomes = (
        challenger_scores.join(incumbent_scores, ["incumbent_run_id", ROW_ID])
        .withColumn(
            "disagree", F.col("challenger.is_right") != F.col("incumbent.is_right")
        )
        .unpivot(
            [*pair_keys, "disagree"], ["challenger", "incumbent"], "side", "outcome"
        )
        .select(*pair_keys, "side", "disagree", "outcome.*")
    )
    metrics = evaluate_scores(
        outcomes,
        [*pair_keys, "side"],
        {"n_alone_right": F.col("disagree") & F.col("is_right")},
    )
    return metrics.groupBy(*pair_keys).agg(
        F.max("n_rows").alias("n_shared"),
        _metric_for_side("challenger", "auc").alias("challenger_auc"),
        _metric_for_side("incumbent", "auc").alias("incumbent_auc"),
        _metric_for_side("challenger", "n_alone_right").alias("n_gained"),
        _metric_for_side("incumbent", "n_alone_right").alias("n_lost"),
    )


def served_metrics(traffic: DataFrame, label_export: DataFrame) -> DataFrame:
    """Evaluate logged predictions against delayed ground-truth labels, per model and day."""
    labels = (
        label_export.filter(is_mergeable())
        .groupBy("customer_id")
        .agg(F.max_by(encode_label(CUSTOMER_ROLES.target), ROW_ID).alias(LABEL))
    )
    predictions = (
        traffic.filter(F.isnotnull("model_id") & is_probability())
        .select(
            "prediction_id", "model_id", served_date(), "customer_id", "probability"
        )
        .distinct()
    )
    labelled = skew_aware_lookup(
        predictions, checkpoint_rows(labels), "customer_id", spread_by="prediction_id"
    )
    return evaluate_scores(
        labelled, ["model_id", "served_date"], {"n_labelled": F.isnotnull(LABEL)}
    )


def _metric_for_side(side: str, metric: str) -> Column:
    return F.max(F.when(F.col("side") == side, F.col(metric)))
