"""Read customer exports from Parquet or from CSV with a header."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.columns import CUSTOMER_ROLES, ROW_ID, ColumnRoles, require_columns
from holdfast.errors import DataError
from holdfast.functions.csv_text import parse_csv_line, unless_missing
from holdfast.functions.names import alias_columns, col
from holdfast.functions.numbers import parse_decimal, parse_integer
from holdfast.operators.joins import skew_aware_lookup
from holdfast.operators.ordering import compute_partition_offsets
from holdfast.sources import files
from holdfast.sources.stores import write_table

logger = logging.getLogger(__name__)

# Common string representations of infinity, which is treated as a missing value.
_INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?\z"
# An integer in canonical form, optionally with a zero fraction. Zero-padded codes such as 007 remain strings.
_PLAIN_INTEGER_PATTERN = r"^(0|-?[1-9]\d{0,14})(\.0+)?\z"

# Column holding the raw text of any line whose field count differs from the header's.
_CORRUPT_RECORD = "_odd_line"

# With enforceSchema disabled, a file whose header differs from the first file's fails instead of misaligning columns.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}


def read_export(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    roles: ColumnRoles = CUSTOMER_ROLES,
    multiline: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read an export as Parquet if the path ends in ``.parquet``, otherwise as CSV with a header.

    Fails if a required column is missing. If there is no ``row_id`` column, IDs are assigned in file order.
    ``multiline`` allows line breaks in quoted CSV fields, but each file is then read by a single task.
    CSV rows with a value that cannot be cast to its column's type are written, as strings and with the rejection
    reason, to a new table at ``quarantine``. If no quarantine path is given, they raise ``DataError``.
    """
    if not files.glob_paths(spark, path):
        raise DataError(f"There is no export at {path}")
    if not path.rstrip("/").endswith(".parquet"):
        return _read_csv(spark, path, required_columns, roles, multiline, quarantine)
    export_df = spark.read.parquet(path)
    require_columns(export_df.columns, required_columns)
    return (
        export_df
        if ROW_ID in export_df.columns
        else _assign_row_ids(
            _stage_to_parquet(export_df, [F.col("*")]), export_df.columns
        )
    )


def _read_csv(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    roles: ColumnRoles,
    multiline: bool,
    quarantine: str | None,
) -> DataFrame:
    """Read a CSV export, taking column names from the header and types from ``roles``.

    Other categorical columns are inferred as integers if all their values are integers, and otherwise remain strings.
    """
    raw_df = _read_csv_as_strings(spark, path, required_columns, multiline)
    string_cols = {
        name: unless_missing(col(name).cast("string")) for name in raw_df.columns
    }
    typed_cols = {
        name: _cast_to_declared_type(string_col, roles.declared_type(name))
        for name, string_col in string_cols.items()
    }
    cast_errors = [
        F.when(
            string_col.isNotNull()
            & typed_cols[name].isNull()
            & ~string_col.rlike(_INFINITY_PATTERN),
            f"{name} is no {data_type}",
        )
        for name, string_col in string_cols.items()
        if (data_type := roles.declared_type(name)) != "string"
    ]
    reason = F.concat_ws(", ", *cast_errors)
    undeclared_names = [
        name
        for name in roles.for_columns(raw_df.columns).categories
        if name not in roles.integer_categories
    ]
    integer_checks = (
        F.bool_and(string_cols[name].rlike(_PLAIN_INTEGER_PATTERN))
        for name in undeclared_names
    )
    n_invalid, sample_reason, *integer_flags = raw_df.agg(
        F.count_if(reason != ""), F.max(reason), *integer_checks
    ).first()

    if n_invalid:
        message = f"{n_invalid} row(s) of {path} have an unreadable value, for example: {sample_reason}"
        if not quarantine:
            raise DataError(message)
        raw_df.filter(reason != "").withColumn("_reason", reason).write.parquet(
            quarantine
        )
        logger.warning("%s. They are set aside in %s", message, quarantine)
        raw_df = raw_df.filter(reason == "")
    inferred_cols = {
        name: parse_integer(name)
        for name, is_integer in zip(undeclared_names, integer_flags)
        if is_integer
    }
    return raw_df.select(*alias_columns(typed_cols | inferred_cols))


def _read_csv_as_strings(
    spark: SparkSession, path: str, required_columns: Sequence[str], multiline: bool
) -> DataFrame:
    """Read all fields as strings, because Spark supports only one null marker and would null values it cannot cast.

    Short lines are padded with nulls. A line with too many fields raises ``DataError``, since its values would be
    assigned to the wrong columns.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline)
    column_names = reader.csv(path).columns
    require_columns(column_names, required_columns)
    raw_df = reader.schema(
        StructType(
            [
                StructField(name, StringType())
                for name in (*column_names, _CORRUPT_RECORD)
            ]
        )
    ).csv(path)

    is_short = F.array_size(parse_csv_line(_CORRUPT_RECORD)) < len(column_names)
    staged_df = _stage_to_parquet(
        raw_df,
        [
            *map(col, column_names),
            F.when(is_short, None)
            .otherwise(F.col(_CORRUPT_RECORD))
            .alias("_malformed"),
        ],
    )
    if (
        malformed_row := staged_df.select("_malformed")
        .filter(F.isnotnull("_malformed"))
        .first()
    ):
        raise DataError(
            f"A line of {path} has broken quoting or more fields than the header: {malformed_row[0]!r}"
        )
    return (
        staged_df.select(*map(col, column_names))
        if ROW_ID in column_names
        else _assign_row_ids(staged_df, column_names)
    )


def _cast_to_declared_type(string_col: Column, declared_type: str) -> Column:
    if declared_type == "string":
        return string_col
    return (
        parse_decimal(string_col)
        if declared_type == "double"
        else parse_integer(string_col).try_cast(declared_type)
    )


def _stage_to_parquet(export_df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Stage the columns and each row's source file position as Parquet, so later passes avoid reparsing the input."""
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_split"
    )
    with_position_df = export_df.select(
        *columns, file_split, F.monotonically_increasing_id().alias("_serial")
    )
    return write_table(
        with_position_df, files.fresh_folder(export_df.sparkSession, "export")
    )


def _assign_row_ids(staged_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Assign 1-based row IDs in file order, regardless of input splits. Only the per-split counts are sorted."""
    with_offsets_df = skew_aware_lookup(
        staged_df,
        compute_partition_offsets(staged_df, "_split", "_serial"),
        "_split",
        spread_by="_serial",
    )
    return with_offsets_df.select(
        (F.col("_serial") + F.col("_shift")).alias(ROW_ID), *map(col, column_names)
    )
