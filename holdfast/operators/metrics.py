"""Per-group classification metrics: confusion counts, exact and approximate AUC, and calibration.

Input rows have a 0/1 label and a ``probability``. Groups may be heavily skewed: rows are pre-aggregated
by distinct score, and no task sorts an entire group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import LABEL
from holdfast.functions.histograms import probability_bin
from holdfast.functions.numbers import exceeds
from holdfast.functions.scores import (
    confusion_metrics,
    is_predicted_positive,
    is_probability,
)
from holdfast.operators.ordering import SLICE_ID, with_range_slice_id, sum_preceding

AUC_THRESHOLD = 0.70

# Scores in the same bin of the approximate AUC differ by less than 1 / AUC_BINS.
AUC_BINS = 1024


def filter_valid_scores(holdout_scores: DataFrame) -> DataFrame:
    """Return the deduplicated holdout rows with a 0/1 label and a probability in [0, 1]."""
    return holdout_scores.filter(F.col(LABEL).isin(0, 1) & is_probability()).distinct()


def confusion_table(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``accuracy``, ``precision_score``, ``recall`` and ``f1`` per group."""
    actual_positive = F.col(LABEL) == 1
    predicted_positive = is_predicted_positive()
    counts = scores.groupBy(*keys).agg(
        F.count_if(actual_positive & predicted_positive).alias("tp"),
        F.count_if(~actual_positive & predicted_positive).alias("fp"),
        F.count_if(actual_positive & ~predicted_positive).alias("fn"),
        F.count_if(~actual_positive & ~predicted_positive).alias("tn"),
    )
    return counts.withColumns(confusion_metrics())


def score_counts(
    scores: DataFrame,
    keys: Sequence[str],
    extra_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count ``positives``, ``negatives`` and rows matching each extra condition, per group and distinct probability."""
    conditions = {
        "positives": F.col(LABEL) == 1,
        "negatives": F.col(LABEL) == 0,
        **(extra_counts or {}),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return scores.groupBy(*keys, "probability").agg(*counts)


def evaluate_scores(
    scores: DataFrame,
    keys: Sequence[str] = (),
    extra_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``positives``, ``negatives``, exact ``auc``, and confusion counts and metrics per group.

    The AUC is the fraction of positive-negative pairs in which the positive row scores higher, with ties counting
    half; it is null unless both labels occur. Rows with a null label count only in ``n_rows``. ``extra_counts`` maps
    output column names to additional conditions to count in the same pass.
    """
    extra_counts = {"n_rows": F.lit(True), **(extra_counts or {})}
    positives = F.col("positives")
    negatives = F.col("negatives")
    predicted_positive = is_predicted_positive()
    per_score = with_range_slice_id(
        score_counts(scores, keys, extra_counts), keys, ["probability"]
    ).withColumns(
        {
            "wins": _pair_count() / 2,
            "tp": F.when(predicted_positive, positives).otherwise(0),
            "fp": F.when(predicted_positive, negatives).otherwise(0),
        }
    )
    sum_cols = ["tp", "fp", *extra_counts]
    per_slice = _merge_score_ranges(
        per_score, [SLICE_ID, *keys], "probability", sum_cols
    )
    per_group = _merge_score_ranges(per_slice, keys, SLICE_ID, sum_cols).fillna(
        0, ["positives", "negatives", *sum_cols]
    )
    derived = {
        "fn": positives - F.col("tp"),
        "tn": negatives - F.col("fp"),
        "auc": F.try_divide("wins", _pair_count()),
    }
    return per_group.withColumns(derived).withColumns(confusion_metrics()).drop("wins")


def with_approval(
    metrics: DataFrame, threshold: Column | float = AUC_THRESHOLD
) -> DataFrame:
    """Add ``threshold`` and ``approved``, which is true if the AUC is strictly above it. A null AUC never passes."""
    return metrics.withColumns(
        {"threshold": F.lit(threshold), "approved": exceeds("auc", threshold)}
    )


def approximate_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the AUC per group from a fixed number of score bins, with guaranteed lower and upper bounds.

    Pairs in different bins are ranked exactly. Pairs in the same bin count as discordant for ``auc_low`` and as
    concordant for ``auc_high``.
    """
    binned = scores.withColumn("probability", F.floor(F.col("probability") * AUC_BINS))
    per_bin = score_counts(binned, keys).withColumns(
        {"wins": F.lit(0.0), "undecided": _pair_count()}
    )
    concordant_pairs = F.col("wins")
    tied_pairs = F.col("undecided")
    total_pairs = _pair_count()
    return _merge_score_ranges(per_bin, keys, "probability", ["undecided"]).select(
        *keys,
        (F.col("positives") + F.col("negatives")).alias("n_rows"),
        F.try_divide(concordant_pairs + tied_pairs / 2, total_pairs).alias("auc"),
        F.try_divide(concordant_pairs, total_pairs).alias("auc_low"),
        F.try_divide(concordant_pairs + tied_pairs, total_pairs).alias("auc_high"),
    )


def calibration(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute predicted and observed churn rates and the Brier score per group and probability bin of width 0.1."""
    return scores.groupBy(*keys, probability_bin().alias("bin_no")).agg(
        F.count("*").alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(LABEL).alias("churn_rate"),
        F.avg((F.col("probability") - F.col(LABEL)) ** 2).alias("squared_error"),
    )


def _merge_score_ranges(
    ranges_df: DataFrame, keys: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive score ranges, counting each positive as concordant with all negatives in lower ranges."""
    concordant_pairs = F.col("wins") + F.col("positives").cast(
        "double"
    ) * sum_preceding("negatives", keys, order_by)
    sums = [
        F.sum(name).alias(name)
        for name in ("positives", "negatives", "wins", *sum_cols)
    ]
    return ranges_df.withColumn("wins", concordant_pairs).groupBy(*keys).agg(*sums)


def _pair_count() -> Column:
    # Cast to double because the product of two counts can overflow a bigint.
    return F.col("positives").cast("double") * F.col("negatives")
