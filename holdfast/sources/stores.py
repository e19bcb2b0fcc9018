"""Parquet tables that support idempotent writes.

Writes only add files, so a job that fails partway loses no data and can be rerun to completion.
Each table expects one writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.names import col
from holdfast.operators.joins import join_null_safe
from holdfast.sources import files
from holdfast.sources.tables import create_empty_df

# Keys of date-partitioned tables are one or two integers, so this many take a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000
_COMMITTED = "_COMMITTED"


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return _reorder_columns(
        rows.sparkSession.read.schema(rows.schema).parquet(path), rows.schema
    )


def append_report(rows: DataFrame, path: str) -> DataFrame:
    """Append the rows to a report history table as a new partition, and return them."""
    timestamped_df = rows.withColumn("reported_at", F.current_timestamp())
    return write_table(
        timestamped_df, f"{path}/report={files.unique_name('report')}"
    ).drop("reported_at")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class BatchStats(NamedTuple):
    """A batch's row count, its partition dates, and a predicate matching stored rows in its time range."""

    n_rows: int
    dates: list[date]
    covers: Column


@dataclass(frozen=True)
class InsertOnlyTable:
    """A date-partitioned table of immutable facts, deduplicated on insert.

    Duplicates have the same date and ``time_column`` value, so a batch only reads the partitions for its own dates.
    If that timestamp mostly increases between batches, Parquet statistics let Spark skip nearly all files in them.
    """

    path: str
    key: Sequence[str]
    date_column: str
    time_column: str

    def exists(self, spark: SparkSession) -> bool:
        return bool(files.glob_paths(spark, f"{self.path}/{self.date_column}=*"))

    def read(
        self,
        spark: SparkSession,
        schema: StructType | None = None,
        dates: Sequence[date] | None = None,
    ) -> DataFrame:
        """Read all partitions, or only the given dates. The schema is required only if there may be no data."""
        candidate_paths = (
            [self.path]
            if dates is None
            else [f"{self.path}/{self.date_column}={day}" for day in dates]
        )
        paths = [path for path in candidate_paths if files.exists(spark, path)]
        reader = spark.read.option("basePath", self.path)
        if schema is None:
            return reader.parquet(*paths)
        return (
            _reorder_columns(reader.schema(schema).parquet(*paths), schema)
            if paths
            else create_empty_df(spark, schema)
        )

    def insert(self, rows: DataFrame) -> None:
        """Deduplicate the rows and append those not already in the table. The input is computed only once."""
        if not self.exists(rows.sparkSession):
            self.append_evenly(rows.distinct())
            return
        with cached(rows) as batch_df:
            self.append_evenly(self.unseen(batch_df.distinct(), batch_df))

    def append(self, rows: DataFrame) -> None:
        """Append rows whose keys are known to be new and unique. Writes one file per task and date, with no shuffle."""
        rows.write.mode("append").partitionBy(self.date_column).parquet(self.path)

    def append_evenly(self, rows: DataFrame) -> None:
        """Like ``append``, but rebalance to one file per date, or several evenly sized files for a large partition."""
        self.append(rows.hint("rebalance", self.date_column))

    def span_of(self, rows: DataFrame) -> BatchStats:
        micros = F.unix_micros(self.time_column)
        date_stats = (
            rows.groupBy(self.date_column)
            .agg(F.count("*"), F.min(micros), F.max(micros))
            .collect()
        )
        if not date_stats:
            return BatchStats(0, [], F.lit(False))
        dates, row_counts, min_times, max_times = zip(*date_stats)
        start, end = (
            F.timestamp_micros(F.lit(time).cast("bigint"))
            for time in (min(min_times), max(max_times))
        )
        return BatchStats(
            sum(row_counts), list(dates), F.col(self.time_column).between(start, end)
        )

    def unseen(
        self,
        rows: DataFrame,
        keys_df: DataFrame | None = None,
        stats: BatchStats | None = None,
    ) -> DataFrame:
        """Return the rows whose key is not in the table yet.

        For small batches, a broadcast semi join filters the existing keys first, so only matching keys are shuffled.
        Callers may pass a ``keys_df`` that has the same keys but is cheaper to compute, and its ``stats`` if known.
        """
        spark = rows.sparkSession
        key_columns = list(self.key)
        keys_df = rows if keys_df is None else keys_df
        if not self.exists(spark):
            return rows
        stats = stats or self.span_of(keys_df)
        existing_df = self.read(
            spark,
            keys_df.select(*key_columns, self.time_column, self.date_column).schema,
            stats.dates,
        )
        existing_df = existing_df.filter(stats.covers)
        if stats.n_rows <= MAX_BROADCAST_KEYS:
            existing_df = existing_df.join(
                F.broadcast(keys_df.select(*key_columns)), key_columns, "left_semi"
            )
        return rows.join(existing_df.select(*key_columns), key_columns, "left_anti")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored under ``generation=<g>/revision=<r>``.

    A generation's first revision is a full snapshot, and each later one is a delta of changed rows. Reads take each
    key's row from its latest revision. When a generation is full, the next write compacts it into a new one, so
    reads stay cheap however long a stream runs. A revision becomes visible once its commit marker is written.
    """

    path: str
    key: Sequence[str]
    revisions_per_generation: int = 24

    def exists(self, spark: SparkSession) -> bool:
        return bool(self._revisions(spark))

    def read(
        self, spark: SparkSession, schema: str | StructType | None = None
    ) -> DataFrame:
        """Read the latest row for each key. The schema is required only if the table may not exist yet."""
        revisions = self._revisions(spark)
        if not revisions:
            if schema is None:
                raise FileNotFoundError(f"No table has been written at {self.path}")
            return create_empty_df(spark, schema)
        reader = spark.read if schema is None else spark.read.schema(schema)
        if len(revisions) == 1:
            return reader.parquet(revisions[0])
        history_df = reader.option("basePath", files.parent(revisions[0])).parquet(
            *revisions
        )
        revision_rank = F.row_number().over(
            Window.partitionBy(*map(col, self.key)).orderBy(F.desc("revision"))
        )
        return (
            history_df.withColumn("_age", revision_rank)
            .filter(F.col("_age") == 1)
            .drop("revision", "_age")
        )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Write only the new or changed rows, and return the updated table."""
        spark = rows.sparkSession
        if self.exists(spark):
            self.put(
                join_null_safe(
                    rows, self.read(spark, rows.schema), rows.columns, "left_anti"
                )
            )
        else:
            self.put(rows)
        return self.read(spark, rows.schema)

    def put(self, rows: DataFrame) -> None:
        """Write the rows without change detection, for callers that already know they have changed."""
        spark = rows.sparkSession
        revisions = self._revisions(spark)
        if not revisions:
            generation_path = _next_partition_path(spark, self.path, "generation")
        elif len(revisions) < self.revisions_per_generation:
            generation_path = files.parent(revisions[0])
        else:
            generation_path = _next_partition_path(spark, self.path, "generation")
            _commit_revision(self.read(spark, rows.schema), generation_path)
        _commit_revision(rows, generation_path)

    def _revisions(self, spark: SparkSession) -> list[str]:
        """List the committed revision paths of the latest generation that has any."""
        markers = files.glob_paths(
            spark, f"{self.path}/generation=*/revision=1/{_COMMITTED}"
        )
        if not markers:
            return []
        generation_path = max(
            (files.parent(files.parent(marker)) for marker in markers),
            key=_parse_partition_number,
        )
        return [
            files.parent(marker)
            for marker in files.glob_paths(
                spark, f"{generation_path}/revision=*/{_COMMITTED}"
            )
        ]


def _commit_revision(rows: DataFrame, generation_path: str) -> None:
    revision_path = _next_partition_path(rows.sparkSession, generation_path, "revision")
    rows.write.parquet(revision_path)
    files.write_text(rows.sparkSession, f"{revision_path}/{_COMMITTED}", "")


def _next_partition_path(spark: SparkSession, parent: str, kind: str) -> str:
    """Return the path after the highest-numbered partition. Paths left by incomplete writes are not reused."""
    existing_numbers = map(
        _parse_partition_number, files.glob_paths(spark, f"{parent}/{kind}=*")
    )
    return f"{parent}/{kind}={max(existing_numbers, default=0) + 1}"


def _parse_partition_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _reorder_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Restore the schema's column order, since Spark puts partition columns last on read."""
    return df if df.columns == schema.names else df.select(*map(col, schema.names))
