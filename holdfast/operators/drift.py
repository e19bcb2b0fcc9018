"""Feature drift detection: hourly histograms of the monitored features and the distances between them.

Traffic is reduced to one histogram per endpoint, feature and hour in a single aggregation. All window functions run
over those histograms, so partition size depends on the time span rather than the traffic volume.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.histograms import (
    N_BINS,
    added,
    bin_counts,
    chi_square,
    clamped_bin,
    fixed_width_bin,
    js_divergence,
)
from holdfast.functions.names import col
from holdfast.functions.numbers import exceeds, or_default
from holdfast.functions.times import hour_number, add_hours, utc_hour
from holdfast.operators.joins import skew_aware_lookup

DRIFT_THRESHOLD = 0.3

# Bin width for each monitored feature, in the feature's units: months of tenure and charges per month.
BIN_WIDTHS = {"tenure": 8, "monthly_charges": 15}

SERIES_KEY = ["endpoint_id", "feature"]
HOUR_KEY = [*SERIES_KEY, "hour_start"]

MISSING_BIN = -1

# Chi-square critical values at a significance level of 0.001, for 1 to 9 degrees of freedom.
CHI_SQUARE_CRITICAL_VALUES = (
    10.828,
    13.816,
    16.266,
    18.467,
    20.515,
    22.458,
    24.322,
    26.124,
    27.877,
)


def prediction_bins(
    traffic: DataFrame,
    interval_hours: int = 1,
    bin_widths: Mapping[str, float] = BIN_WIDTHS,
    *extra_columns: str
) -> DataFrame:
    """Select each prediction's id, endpoint, hour and feature bins (null if missing). Duplicates are kept."""
    hour = utc_hour("served_at", interval_hours).alias("hour_start")
    return traffic.select(
        "prediction_id", "endpoint_id", hour, *_bin_columns(bin_widths), *extra_columns
    )


def unpivot_features(
    bins: DataFrame, features: Iterable[str] = BIN_WIDTHS
) -> DataFrame:
    """Unpivot prediction bins to long format: one row per prediction and ``feature``, with its ``bin_no``."""
    return bins.unpivot(
        ["endpoint_id", "hour_start"], list(map(col, features)), "feature", "bin_no"
    )


def traffic_histograms(
    traffic: DataFrame,
    interval_hours: int = 1,
    bin_widths: Mapping[str, float] = BIN_WIDTHS,
) -> DataFrame:
    return histograms(
        unpivot_features(
            prediction_bins(traffic, interval_hours, bin_widths).distinct(), bin_widths
        )
    )


def instance_histograms(instances: DataFrame) -> DataFrame:
    """Build hourly histograms of standardised vectors, with bins half a standard deviation wide around the mean."""
    bins = [
        clamped_bin(F.floor(2 * F.col(scaled_column)) + N_BINS / 2).alias(feature)
        for feature, scaled_column in (
            ("tenure", "tenure_scaled"),
            ("monthly_charges", "monthly_scaled"),
        )
    ]
    hour = utc_hour("received_at").alias("hour_start")
    return histograms(
        instances.unpivot(["endpoint_id", hour], bins, "feature", "bin_no")
    )


def histograms(binned: DataFrame, keys: Sequence[str] = HOUR_KEY) -> DataFrame:
    """Aggregate per-bin ``counts`` and their total ``n_values`` for each group with non-null values."""
    aggregated = binned.groupBy(*keys).agg(
        bin_counts("bin_no").alias("counts"), F.count("bin_no").alias("n_values")
    )
    return aggregated.filter(F.col("n_values") > 0)


def bin_shares(binned: DataFrame) -> DataFrame:
    """Return hourly histograms in long format, with a bin for missing values and each bin's share of its hour."""
    return (
        binned.fillna(MISSING_BIN, ["bin_no"])
        .groupBy("endpoint_id", "hour_start", "feature", "bin_no")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "row_share",
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*HOUR_KEY)),
        )
    )


def compare_with_previous_hour(hourly: DataFrame) -> DataFrame:
    """Add the previous non-empty hour and the ``distance`` from it. Both are null for the first hour of a series."""
    lag_columns = {
        "previous_start": _lag("hour_start"),
        "previous_counts": _lag("counts"),
        "n_previous": _lag("n_values"),
    }
    return hourly.withColumns(lag_columns).withColumn(
        "distance", js_divergence("counts", "previous_counts")
    )


def with_significance(distances: DataFrame) -> DataFrame:
    """Add a chi-square test of whether each hour differs significantly from the previous one.

    Sampling noise makes low-traffic hours differ even when nothing has changed, so distance alone overstates drift.
    """
    statistic = chi_square(
        "counts", "previous_counts", F.col("n_values"), F.col("n_previous")
    )
    degrees_of_freedom = (
        F.size(F.array_remove(added("counts", "previous_counts"), 0)) - 1
    )
    critical_value = F.get(
        F.lit(list(CHI_SQUARE_CRITICAL_VALUES)), F.col("degrees_of_freedom") - 1
    )
    with_stats = distances.withColumns(
        {"chi_square": statistic, "degrees_of_freedom": degrees_of_freedom}
    )
    return with_stats.withColumn("significant", exceeds("chi_square", critical_value))


def compare_with_adjacent_hour(hourly: DataFrame) -> DataFrame:
    """Apply ``compare_with_previous_hour``, keeping only hours that immediately follow a non-empty hour."""
    return compare_with_previous_hour(hourly).filter(
        add_hours("previous_start", 1) == F.col("hour_start")
    )


def compare_with_history(hourly: DataFrame) -> DataFrame:
    """Add ``n_history`` and the ``distance`` from all earlier hours pooled, dropping the first hour of each series."""
    history_window = _series_window().rowsBetween(Window.unboundedPreceding, -1)
    history = F.array(
        *(
            F.sum(F.col("counts")[bin_no]).over(history_window)
            for bin_no in range(N_BINS)
        )
    )
    pooled = hourly.withColumns(
        {"history": history, "n_history": F.sum("n_values").over(history_window)}
    )
    return pooled.filter(F.col("n_history") > 0).withColumn(
        "distance", js_divergence("counts", "history")
    )


def compare_with_export(
    hourly: DataFrame, export: DataFrame, bin_widths: Mapping[str, float] = BIN_WIDTHS
) -> DataFrame:
    """Add each hour's ``distance`` from the same feature's distribution in an export."""
    export_histograms = histograms(
        export.unpivot([], _bin_columns(bin_widths), "feature", "bin_no"), ["feature"]
    )
    # Safe to broadcast: one row per monitored feature.
    baseline = F.broadcast(
        export_histograms.select("feature", F.col("counts").alias("baseline"))
    )
    return hourly.join(baseline, "feature").withColumn(
        "distance", js_divergence("counts", "baseline")
    )


def with_alert(
    distances: DataFrame, threshold: Column | float = DRIFT_THRESHOLD
) -> DataFrame:
    return distances.withColumn("alert", exceeds("distance", threshold))


def with_endpoint_alerts(
    distances: DataFrame,
    endpoints: DataFrame,
    feature_thresholds: Mapping[str, float],
    default_threshold: float,
    default_recipient: str | None,
) -> DataFrame:
    """Add the ``threshold``, the ``recipient`` and the resulting ``alert`` flag.

    Per-feature thresholds take precedence, followed by the endpoint's settings and then the defaults.
    """
    alert_settings = endpoints.select("endpoint_id", "drift_threshold", "alert_email")
    overrides = [
        F.when(F.col("feature") == name, float(threshold))
        for name, threshold in feature_thresholds.items()
    ]
    with_settings = skew_aware_lookup(
        distances, alert_settings, "endpoint_id", spread_by="hour_start"
    ).select(
        *distances.columns,
        F.coalesce(*overrides, or_default("drift_threshold", default_threshold)).alias(
            "threshold"
        ),
        F.coalesce("alert_email", F.lit(default_recipient)).alias("recipient"),
    )
    return with_alert(with_settings, F.col("threshold"))


def episodes(distances: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Group consecutive hours whose distance exceeds the threshold into drift episodes."""
    # Gaps and islands: hour number minus row number is constant across consecutive hours.
    island_id = hour_number("hour_start") - F.row_number().over(_series_window())
    return (
        distances.filter(exceeds("distance", threshold))
        .withColumn("stretch", island_id)
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            F.min("hour_start").alias("started_at"),
            add_hours(F.max("hour_start"), 1).alias("ended_at"),
            F.sum("n_values").alias("n_values"),
            F.max("distance").alias("peak_distance"),
        )
        .drop("stretch")
    )


def merge_late_counts(on_time: DataFrame, late: DataFrame) -> DataFrame:
    """Merge ``n_late`` late-arriving values into the stored counts and compare every hour with the previous one.

    ``on_time`` holds the key and ``on_time_counts``; ``late`` holds the histograms of the late values. An hour is
    marked ``corrected`` if it or the previous hour received late values, since either can change its distance.
    """
    merged = on_time.join(late, HOUR_KEY, "full").withColumns(
        {
            "counts": added("on_time_counts", "counts"),
            "n_late": F.zeroifnull("n_values"),
        }
    )
    is_corrected = F.col("n_late") + F.zeroifnull(_lag("n_late")) > 0
    n_values = sum(F.col("counts")[bin_no] for bin_no in range(N_BINS))
    return compare_with_previous_hour(
        merged.withColumns({"corrected": is_corrected, "n_values": n_values})
    )


def _bin_columns(bin_widths: Mapping[str, float]) -> list[Column]:
    return [
        fixed_width_bin(feature, width).alias(feature)
        for feature, width in bin_widths.items()
    ]


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("hour_start")


def _lag(column: str) -> Column:
    return F.lag(column).over(_series_window())
