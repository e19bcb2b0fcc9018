"""Split a table into consecutive batches for scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import ROW_ID
from holdfast.functions.numbers import int_div
from holdfast.operators.ordering import with_global_row_number

BATCH_SIZE = 100


def with_batch_no(df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add zero-based ``row_index`` and ``batch_no`` columns, ordered by ``row_id``."""
    index = F.col("place") - 1
    batch_columns = {"row_index": index, "batch_no": int_div(index, batch_size)}
    return with_global_row_number(df, [ROW_ID]).withColumns(batch_columns).drop("place")


def batch_ranges(batched: DataFrame) -> DataFrame:
    """Return each batch's start index, exclusive end index, and minimum and maximum row id."""
    return batched.groupBy("batch_no").agg(
        F.min("row_index").alias("start_index"),
        (F.max("row_index") + 1).alias("end_index"),
        F.min(ROW_ID).alias("first_row_id"),
        F.max(ROW_ID).alias("last_row_id"),
    )
