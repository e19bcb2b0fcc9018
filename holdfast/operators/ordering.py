"""Row numbers, running totals and exact quantiles over tables and groups of any size.

A window over a group sorts the entire group in one task. To avoid that, these operators range-partition the
rows into evenly sized slices, so that a large group spans many slices. Rows are aggregated within their slice, and
only one subtotal per slice is propagated as an offset to later slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.names import ColumnOrName
from holdfast.functions.numbers import int_div
from holdfast.operators.joins import join_null_safe
from holdfast.sources.files import checkpoint_rows

SLICE_ID = "_slice"
_SEQUENCE_ID = "_serial"


def with_range_slice_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_by``, and add the partition ID as the slice ID.

    Range boundaries are sampled, so they can differ between evaluations. Use the result once, or checkpoint it.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_ID, F.spark_partition_id()
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``place``, a 1-based global row number in the given order. The rows are shuffled once."""
    sorted_df = with_range_slice_id(df, [], order_by).sortWithinPartitions(*order_by)
    sliced_df = checkpoint_rows(
        sorted_df.withColumn(_SEQUENCE_ID, F.monotonically_increasing_id())
    )
    # Safe to broadcast: one row per shuffle partition.
    offsets_df = F.broadcast(
        compute_partition_offsets(sliced_df, SLICE_ID, _SEQUENCE_ID)
    )
    numbered_df = sliced_df.join(offsets_df, SLICE_ID).withColumn(
        "place", F.col(_SEQUENCE_ID) + F.col("_shift")
    )
    return numbered_df.drop(SLICE_ID, _SEQUENCE_ID, "_shift")


def compute_partition_offsets(
    df: DataFrame, partition_col: str, sequence_col: str
) -> DataFrame:
    """Compute the ``_shift`` that turns each partition's consecutive sequence IDs into 1-based global row numbers."""
    sizes_df = df.groupBy(partition_col).agg(
        F.count("*").alias("n_rows"), F.min(sequence_col).alias("first_serial")
    )
    n_preceding = sum_preceding("n_rows", [], partition_col)
    return sizes_df.select(
        partition_col, (n_preceding + 1 - F.col("first_serial")).alias("_shift")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_through`` (inclusive running total) and ``<name>_total`` (group total) for each of ``sum_cols``.

    ``order_by`` must have no ties within a group.
    """
    sliced_df = checkpoint_rows(with_range_slice_id(df, keys, order_by))
    slice_window = Window.partitionBy(SLICE_ID, *keys).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    totals = {}
    for name in sum_cols:
        totals[f"{name}_through"] = F.zeroifnull(f"_{name}_before") + F.sum(name).over(
            running_window
        )
        totals[f"{name}_total"] = F.coalesce(
            f"_{name}_total", F.sum(name).over(full_window)
        )

    # Safe to broadcast: only a slice's first and last groups can span slices, so at most two rows per partition.
    offsets_df = F.broadcast(_compute_slice_offsets(sliced_df, keys, sum_cols))
    joined_df = join_null_safe(sliced_df, offsets_df, [SLICE_ID, *keys], "left")
    return joined_df.withColumns(totals).select(*df.columns, *totals)


def quantile_edges(df: DataFrame, keys: Sequence[str], n_bins: int) -> DataFrame:
    """Compute exact quantiles of the ``value`` column, ignoring nulls, with at most ``n_bins`` rows per group.

    Edge k is the value at rank ``ceil(k * n / n_bins)``, so edge ``n_bins`` is the maximum. A frequent value can
    cover several edges; it gets one row, with the highest edge number. Returns the keys, ``value``, ``last_edge_no``
    and ``n_through``, the number of values at or below the edge.
    """
    counts_df = (
        df.filter(F.isnotnull("value"))
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("n"))
    )
    cumulative = F.col("n_through")
    total = F.col("n_total")
    last_edge_no, prev_edge_no = (
        int_div(rank * n_bins, total) for rank in (cumulative, cumulative - F.col("n"))
    )
    return (
        with_running_totals(counts_df, keys, ["value"], ["n"])
        .filter(last_edge_no > prev_edge_no)
        .select(*keys, "value", last_edge_no.alias("last_edge_no"), "n_through")
    )


def sum_preceding(sum_col: str, keys: Sequence[str], order_by: str) -> Column:
    """Sum a column over a group's preceding rows with a regular window. Use only for groups known to be small."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(sum_col).over(window) - F.col(sum_col)


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute each slice's offset (the sum of preceding slices) and the group total, for groups that span slices."""
    group_window = Window.partitionBy(*keys)
    subtotals_df = sliced_df.groupBy(SLICE_ID, *keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets_df = subtotals_df.select(
        SLICE_ID,
        *keys,
        *(
            sum_preceding(name, keys, SLICE_ID).alias(f"_{name}_before")
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"_{name}_total") for name in sum_cols),
        (F.count("*").over(group_window) > 1).alias("_is_split"),
    )
    return offsets_df.filter("_is_split").drop("_is_split")
