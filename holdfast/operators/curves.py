"""Ranking metrics over rows sorted by descending probability: ROC points, cutoffs, gains and AUC standard error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import LABEL, ROW_ID
from holdfast.functions.numbers import clamp, exceeds, int_div
from holdfast.functions.scores import f1_score, is_predicted_positive
from holdfast.operators.metrics import AUC_THRESHOLD, score_counts
from holdfast.operators.ordering import with_running_totals

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def roc_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one point on the ROC and precision-recall curves for each distinct probability."""
    return _counts_at_cutoffs(scores, keys).select(
        *keys,
        F.col("probability").alias("cutoff"),
        "tp",
        "fp",
        F.try_divide("tp", "positives_total").alias("tpr"),
        F.try_divide("fp", "negatives_total").alias("fpr"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision_score"),
    )


def best_f1(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest cutoff that maximises F1, and the F1 at the default threshold, per group with positives."""
    n_flagged = F.col("tp") + F.col("fp")
    n_positives = F.col("positives_total")
    candidates = (
        _counts_at_cutoffs(scores, keys)
        .filter(n_positives > 0)
        .select(
            *keys,
            F.col("probability").alias("cutoff"),
            f1_score(F.col("tp"), n_flagged, n_positives).alias("f1"),
            n_flagged.alias("n_flagged"),
        )
    )
    # The default threshold flags the same rows as the lowest cutoff above it, or none if there is no such cutoff.
    default_f1 = F.zeroifnull(
        F.min_by("f1", F.when(is_predicted_positive("cutoff"), F.col("cutoff")))
    )
    return (
        candidates.groupBy(*keys)
        .agg(
            F.max(F.struct("f1", "cutoff", "n_flagged")).alias("best"),
            default_f1.alias("default_f1"),
        )
        .select(
            *keys,
            "best.cutoff",
            F.col("best.f1").alias("best_f1"),
            "best.n_flagged",
            "default_f1",
        )
    )


def auc_with_interval(
    scores: DataFrame, keys: Sequence[str], threshold: float = AUC_THRESHOLD
) -> DataFrame:
    """Compute AUC and its 95% confidence interval (DeLong et al., 1988) for groups with at least two rows per class.

    A row's placement value is the fraction of opposite-class rows that it is ranked correctly against. Tied scores
    have equal placement values, so the variance is aggregated per distinct score.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    n_positives = F.col("positives_total")
    n_negatives = F.col("negatives_total")
    pos_placement = (n_negatives - F.col("fp") + negatives / 2) / n_negatives
    neg_placement = (F.col("tp") - positives / 2) / n_positives
    moments = (
        _counts_at_cutoffs(scores, keys)
        .filter((n_positives > 1) & (n_negatives > 1))
        .groupBy(*keys, n_positives, n_negatives)
        .agg(
            (F.sum(positives * pos_placement) / n_positives).alias("auc"),
            (F.sum(positives * pos_placement * pos_placement) / n_positives).alias(
                "positive_square"
            ),
            (F.sum(negatives * neg_placement * neg_placement) / n_negatives).alias(
                "negative_square"
            ),
        )
    )

    auc = F.col("auc")
    pos_variance, neg_variance = (
        F.greatest(F.col(mean_square) - auc * auc, F.lit(0.0)) / (count - 1)
        for mean_square, count in (
            ("positive_square", n_positives),
            ("negative_square", n_negatives),
        )
    )
    std_error = F.sqrt(pos_variance + neg_variance)
    low = clamp(auc - Z_95 * std_error, 0.0, 1.0)
    high = clamp(auc + Z_95 * std_error, 0.0, 1.0)
    return moments.select(
        *keys,
        auc,
        std_error.alias("std_error"),
        low.alias("auc_low"),
        high.alias("auc_high"),
        exceeds(low, threshold).alias("clear_pass"),
    )


def cumulative_gains(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the cumulative share of churners captured and the lift per group and decile, highest risk first."""
    counts = scores.select(
        *keys, ROW_ID, "probability", F.lit(1).alias("n"), F.col(LABEL).alias("leavers")
    )
    ranked = with_running_totals(
        counts, keys, [F.desc("probability"), ROW_ID], ["n", "leavers"]
    )
    n_total = F.col("n_total")
    churned_total = F.col("leavers_total")
    decile = (int_div(10 * (F.col("n_through") - 1), n_total) + 1).cast("int")
    return (
        ranked.groupBy(*keys, decile.alias("decile"), n_total, churned_total)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("leavers").alias("n_churned"),
            F.try_divide(F.max("leavers_through"), churned_total).alias("captured"),
            F.try_divide(F.avg("leavers"), churned_total / n_total).alias("lift"),
        )
        .drop("n_total", "leavers_total")
    )


def _counts_at_cutoffs(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return class counts per distinct probability, with ``tp`` and ``fp`` at or above it and the group totals."""
    totals = with_running_totals(
        score_counts(scores, keys),
        keys,
        [F.desc("probability")],
        ["positives", "negatives"],
    )
    return totals.withColumnsRenamed(
        {"positives_through": "tp", "negatives_through": "fp"}
    )
