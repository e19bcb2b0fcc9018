"""Helpers for reading input tables and moving small results between Spark and Python."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.columns import CUSTOMER_ROLES, require_columns
from holdfast.sources import files
from holdfast.sources.schemas import TABLE_SCHEMAS

# An explicit schema fills missing columns with nulls, so these are validated against the files' own schema.
REQUIRED_COLUMNS = {
    "subscribers": CUSTOMER_ROLES.named,
    "subscribers_drifted": CUSTOMER_ROLES.numeric,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises if an export is missing a required column."""
    path = table_path(base_dir, name)
    if name in REQUIRED_COLUMNS:
        require_columns(spark.read.parquet(path).columns, REQUIRED_COLUMNS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in names]


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(base_dir, name), TABLE_SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files under a path as a stream."""
    # By default, Spark ignores files last modified over a week before the newest one it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Uses Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )
