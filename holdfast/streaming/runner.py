"""The streaming query runner and the two sinks shared by the streaming jobs.

Duplicates can arrive arbitrarily late, so no watermark could safely evict row IDs from the state store. IDs are
therefore not kept in state at all. One query deduplicates rows into a date-partitioned table, and a second query
reads that table and keeps state only for its aggregation keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from holdfast.sources import files
from holdfast.sources.stores import InsertOnlyTable, KeyedTable
from holdfast.sources.tables import stream_files


@dataclass(frozen=True)
class StreamRunner:
    """Starts one job's streaming queries, with their checkpoints and tables under ``folder``.

    Without an ``interval``, each query processes the available data and stops; rerunning the job resumes from the
    checkpoint. With a trigger interval, such as "5 minutes", the queries keep running in the background.
    """

    folder: str
    interval: str | None = None

    def start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        if self.interval:
            writer.trigger(processingTime=self.interval).start()
        else:
            writer.trigger(availableNow=True).start().awaitTermination()

    def for_each_batch(
        self, name: str, stream_df: DataFrame, handler: Callable[[DataFrame], object]
    ) -> None:
        """Run ``handler`` on each micro-batch. It must be idempotent, as a batch may be replayed after a failure."""
        self.start(
            name,
            stream_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: handler(batch_df)
            ),
        )

    def store_once(self, stream_df: DataFrame, table: InsertOnlyTable) -> DataFrame:
        """Deduplicate the stream into a table, and return a stream that reads from that table."""
        self.for_each_batch("store", stream_df, table.insert)
        return stream_inserts(
            stream_df.sparkSession, table, stream_df.drop(table.date_column).schema
        )

    def keep_current(self, aggregated_df: DataFrame, table: KeyedTable) -> DataFrame:
        """Upsert each micro-batch's updated rows into a table, and return the table's current snapshot."""
        self.for_each_batch("upsert", aggregated_df, table.put)
        return table.read(aggregated_df.sparkSession, aggregated_df.schema)


def stream_inserts(
    spark: SparkSession, table: InsertOnlyTable, schema: str | StructType
) -> DataFrame:
    """Read the rows inserted into a table as a stream. The schema must exclude the date partition column."""
    files.make_folder(spark, table.path)
    return stream_files(spark, table.path, schema)
