"""Training-serving skew: distances between a model's training baseline and later data."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES, ROW_ID, ColumnRoles
from holdfast.functions.histograms import (
    N_BINS,
    bin_counts,
    clamped_bin,
    js_divergence,
    probability_bin,
)
from holdfast.functions.names import alias_columns
from holdfast.functions.numbers import finite_or_null, round_for_comparison
from holdfast.functions.scores import is_probability, prediction
from holdfast.operators.cleaning import clean_features
from holdfast.operators.drift import histograms
from holdfast.operators.joins import join_null_safe
from holdfast.operators.ordering import quantile_edges
from holdfast.operators.registry import get_scores_for_versions
from holdfast.operators.traffic import DAY_KEYS, daily_predictions, served_date
from holdfast.operators.vocabulary import (
    VALUE,
    category_counts,
    with_category_positions,
)
from holdfast.sources.files import checkpoint_rows
from holdfast.sources.tables import create_local_df


def export_distances(
    old_export: DataFrame, new_export: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES
) -> DataFrame:
    """Compute the JS divergence between two exports per numeric column.

    Values are bucketed into ten equal-width bins over the combined range of both exports.
    """
    old_rows = clean_features(old_export, F.lit(False).alias("is_new"), roles=roles)
    new_rows = clean_features(new_export, F.lit(True).alias("is_new"), roles=roles)
    values = old_rows.unionByName(new_rows).unpivot(
        "is_new", list(roles.numeric), "feature", "value"
    )

    min_max = {
        row.feature: row
        for row in values.groupBy("feature")
        .agg(F.min("value"), F.max("value"))
        .collect()
    }
    bounds = [min_max.get(feature, (feature, None, None)) for feature in roles.numeric]
    ranges = create_local_df(
        old_export.sparkSession, bounds, "feature string, low double, high double"
    )

    offset = F.col("value") - F.col("low")
    width = F.col("high") - F.col("low")
    is_new = F.col("is_new")
    old_bin = F.when(~is_new, F.col("bin_no"))
    new_bin = F.when(is_new, F.col("bin_no"))
    feature_histograms = (
        values.join(F.broadcast(ranges), "feature")
        .withColumn(
            "bin_no",
            clamped_bin(F.when(width > 0, N_BINS * offset / width).otherwise(offset)),
        )
        .groupBy("feature")
        .agg(
            F.count(old_bin).alias("n_old"),
            F.count(new_bin).alias("n_new"),
            bin_counts(old_bin).alias("old"),
            bin_counts(new_bin).alias("new"),
        )
    )
    joined = ranges.join(F.broadcast(feature_histograms), "feature", "left").fillna(
        0, ["n_old", "n_new"]
    )
    return joined.select(
        "feature",
        "n_old",
        "n_new",
        "low",
        "high",
        js_divergence("old", "new").alias("distance"),
    )


def numeric_skew(
    traffic: DataFrame, export: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the JS divergence from the export per endpoint, day and feature, binned at the export's exact deciles."""
    finite_values = {feature: finite_or_null(feature) for feature in features}
    training_values = export.unpivot(
        [], alias_columns(finite_values), "feature", "value"
    )
    edges = sorted(quantile_edges(training_values, ["feature"], N_BINS).collect())

    bins = dict.fromkeys(features, F.lit(None).cast("int"))
    baselines = []
    for feature in sorted({edge.feature for edge in edges}):
        deciles = [
            next(e for e in edges if e.feature == feature and e.last_edge_no > k)
            for k in range(N_BINS)
        ]
        bins[feature] = sum(
            (finite_values[feature] > edge.value).cast("int") for edge in deciles[:-1]
        )
        cumulative_counts = [0, *(edge.n_through for edge in deciles)]
        baselines.append(
            (feature, [high - low for low, high in pairwise(cumulative_counts)])
        )
    baseline_df = create_local_df(
        traffic.sparkSession, baselines, "feature string, baseline array<bigint>"
    )

    binned = daily_predictions(traffic, *features).unpivot(
        DAY_KEYS, alias_columns(bins), "feature", "bin_no"
    )
    daily = histograms(binned, [*DAY_KEYS, "feature"]).join(
        F.broadcast(baseline_df), "feature"
    )
    return daily.select(
        *DAY_KEYS,
        "feature",
        "n_values",
        js_divergence("counts", "baseline").alias("distance")
    )


def category_skew(
    traffic: DataFrame, export: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the L-infinity distance from the export per endpoint, day and categorical column.

    Returns the largest absolute difference in a category's share, along with that category. For a category absent
    from a day's traffic, the difference is its share of the export. Only the most frequent absent category can be the
    maximum, so it is looked up by rank to avoid a cross join of days with the full vocabulary.
    """
    n_export = export.count()
    shares = category_counts(export, columns).select(
        *VALUE, (F.col("n_rows") / n_export).alias("export_share")
    )
    frequency_order = [
        "column_name",
        round_for_comparison("export_share").desc(),
        F.asc_nulls_last("category"),
    ]
    rank = (F.col("place") - F.col("first_place") + 1).alias("rank")
    baseline = with_category_positions(shares, frequency_order).select(
        *shares.columns, rank
    )

    keys = [*DAY_KEYS, "column_name"]
    daily_counts = category_counts(
        daily_predictions(traffic, *columns), columns, DAY_KEYS
    )
    observed = checkpoint_rows(join_null_safe(daily_counts, baseline, VALUE, "left"))
    daily_totals = observed.groupBy(*keys).agg(F.sum("n_rows").alias("n_day"))
    share_diff = F.abs(F.col("n_rows") / F.col("n_day") - F.zeroifnull("export_share"))
    present = observed.join(daily_totals, keys).select(
        *keys, "category", share_diff.alias("gap")
    )
    absent = _first_missing_rank(observed, keys).join(baseline, ["column_name", "rank"])
    share_diffs = present.unionByName(
        absent.select(*keys, "category", F.col("export_share").alias("gap"))
    )

    sort_key = F.struct(-round_for_comparison("gap"), F.isnull("category"), "category")
    distances = share_diffs.groupBy(*keys).agg(
        F.max("gap").alias("distance"),
        F.min(sort_key)["category"].alias("top_category"),
    )
    return distances if n_export else distances.limit(0)


def score_skew(
    traffic: DataFrame, versions: DataFrame, holdout_scores: DataFrame
) -> DataFrame:
    """Compute the JS divergence between served and holdout probabilities per model and day."""
    bin_no = probability_bin().alias("bin_no")
    served = (
        traffic.filter(F.isnotnull("model_id") & is_probability())
        .select(
            "prediction_id",
            "model_id",
            served_date(),
            bin_no,
            prediction().alias("prediction"),
        )
        .distinct()
        .groupBy("model_id", "served_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("prediction").alias("flagged_share"),
            bin_counts("bin_no").alias("served"),
        )
    )
    holdout = get_scores_for_versions(
        holdout_scores.filter(is_probability()), versions
    ).select("run_id", ROW_ID, bin_no)
    baselines = versions.select("model_id", "run_id").join(
        histograms(holdout.distinct(), ["run_id"]), "run_id"
    )
    return served.join(baselines, "model_id", "left").select(
        "model_id",
        "served_date",
        "n_rows",
        "flagged_share",
        F.zeroifnull("n_values").alias("n_baseline"),
        js_divergence("served", "counts").alias("distance"),
    )


def _first_missing_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the smallest 1-based ``rank`` missing from each group. The only candidates are 1 and each rank + 1."""
    rank = F.col("rank")
    candidates = [
        rank.alias("taken"),
        (rank + 1).alias("next"),
        F.lit(1).alias("first"),
    ]
    return (
        df.unpivot(list(keys), candidates, "vote", "candidate")
        .groupBy(*keys, "candidate")
        .agg(F.bool_and(F.col("vote") != "taken").alias("is_free"))
        .filter("is_free")
        .groupBy(*keys)
        .agg(F.min("candidate").alias("rank"))
    )
