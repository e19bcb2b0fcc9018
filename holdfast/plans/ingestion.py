"""Ingest delivered CSV lines and raw scoring requests into typed tables, quarantining invalid rows with a reason."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES, ColumnRoles
from holdfast.functions.names import col
from holdfast.functions.times import utc_date
from holdfast.operators import deliveries, requests
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources import schemas
from holdfast.sources.stores import InsertOnlyTable, cached


class IngestionResult(NamedTuple):
    """The typed table and its quarantine table. Both are opened lazily, since opening a table lists all its files."""

    read_accepted: Callable[[], DataFrame]
    read_rejected: Callable[[], DataFrame]

    @property
    def accepted(self) -> DataFrame:
        return self.read_accepted()

    @property
    def rejected(self) -> DataFrame:
        return self.read_rejected()

    def status_counts(self) -> DataFrame:
        statuses = self.accepted.select(F.lit("ok").alias("status")).unionByName(
            self.rejected.select("status")
        )
        return statuses.groupBy("status").count()


def read_deliveries(spark: SparkSession, settings: Settings) -> DataFrame:
    settings.require("deliveries")
    return spark.read.schema(schemas.EXPORT_LINES).parquet(settings.deliveries)


def read_request_log(spark: SparkSession, settings: Settings) -> DataFrame:
    return spark.read.schema(schemas.REQUEST_LOG).parquet(settings.request_log)


def run_delivery_load(spark: SparkSession, settings: Settings) -> DataFrame:
    """Ingest ``deliveries`` and return the total number of stored lines per status."""
    settings.require("workspace")
    lines = read_deliveries(spark, settings)
    return ingest_lines(
        lines, Workspace(settings.workspace), settings.columns
    ).status_counts()


def run_request_load(spark: SparkSession, settings: Settings) -> DataFrame:
    """Ingest ``request_log`` and return the total counts of stored instances and of rejected requests per status."""
    settings.require("workspace", "request_log")
    return ingest_requests(
        read_request_log(spark, settings), Workspace(settings.workspace)
    ).status_counts()


def ingest_lines(
    lines: DataFrame,
    workspace: Workspace,
    roles: ColumnRoles = CUSTOMER_ROLES,
    require_id: bool = False,
) -> IngestionResult:
    """Ingest the lines of complete files idempotently, skipping lines that are already loaded.

    With ``require_id``, valid lines without a customer id are also quarantined, with status ``no_id``.
    """
    is_ok = F.col("status") == "ok"
    dated_lines = deliveries.parse_lines(lines, roles).withColumn(
        "delivered_date", utc_date("delivered_at")
    )
    if require_id:
        dated_lines = dated_lines.withColumn(
            "status",
            F.when(is_ok & col(roles.id).isNull(), "no_id").otherwise(F.col("status")),
        )
    with cached(dated_lines) as parsed:
        invalid_lines = parsed.filter(~is_ok).select(
            *lines.columns, "status", "delivered_date"
        )
        # An already loaded line may be redelivered without its header; do not quarantine such duplicates.
        read_rejected = _insert_new_rows(
            workspace.rejected_lines, workspace.records.unseen(invalid_lines)
        )
        return IngestionResult(
            _insert_new_rows(
                workspace.records, parsed.filter(is_ok).drop("status", "line_text")
            ),
            read_rejected,
        )


def ingest_requests(request_log: DataFrame, workspace: Workspace) -> IngestionResult:
    """Ingest the deduplicated instances of valid requests, and quarantine invalid requests with their bodies."""
    with cached(requests.parse_requests(request_log.distinct())) as parsed:
        read_rejected = quarantine_requests(parsed, workspace)
        return IngestionResult(
            _insert_new_rows(workspace.instances, requests.instances(parsed)),
            read_rejected,
        )


def quarantine_requests(
    parsed: DataFrame, workspace: Workspace
) -> Callable[[], DataFrame]:
    return _insert_new_rows(
        workspace.rejected_requests,
        parsed.filter(F.col("status") != "ok").drop("vectors"),
    )


def _insert_new_rows(
    table: InsertOnlyTable, rows: DataFrame
) -> Callable[[], DataFrame]:
    """Append the rows not yet in the table and return a function that reads it. ``rows`` must be deduplicated."""
    table.append_evenly(table.unseen(rows))
    return partial(table.read, rows.sparkSession, rows.schema)
