"""Storage for drift alerts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.times import utc_date
from holdfast.operators.drift import HOUR_KEY
from holdfast.sources.stores import InsertOnlyTable

DETAIL_COLUMNS = ["previous_start", "n_values", "distance", "threshold", "recipient"]

_CHANGELOG_SCHEMA = """endpoint_id bigint, feature string, hour_start timestamp, previous_start timestamp, n_values bigint,
    distance double, threshold double, recipient string, change_no int, change string, changed_at timestamp,
    hour_date date"""


class AlertTable:
    """An append-only changelog of numbered alert events: ``raised``, ``updated`` with new details, or ``withdrawn``.

    An alert's latest event is its current state. Only state changes are written, so re-evaluating the same hours is
    idempotent, and the notification log is always consistent with the table.
    """

    def __init__(self, path: str):
        self.path = path
        self._changes = InsertOnlyTable(
            path, [*HOUR_KEY, "change_no"], "hour_date", "hour_start"
        )

    def read(
        self, spark: SparkSession, dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Return the current state of every alert ever raised, optionally limited to ``dates``."""
        changes_df = self._changes.read(
            spark, StructType.fromDDL(_CHANGELOG_SCHEMA), dates
        )
        is_withdrawn = (F.col("change") == "withdrawn").alias("withdrawn")
        latest_change = F.max_by(
            F.struct(*DETAIL_COLUMNS, "change_no", is_withdrawn), "change_no"
        )
        return (
            changes_df.groupBy(*HOUR_KEY)
            .agg(latest_change.alias("last"))
            .select(*HOUR_KEY, "last.*")
        )

    def standing(self, spark: SparkSession) -> DataFrame:
        return (
            self.read(spark)
            .filter(~F.col("withdrawn"))
            .select(*HOUR_KEY, *DETAIL_COLUMNS)
        )

    def notifications(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``raised`` or ``withdrawn`` event, with its timestamp and recipient."""
        return self._changes.read(spark, StructType.fromDDL(_CHANGELOG_SCHEMA)).filter(
            F.col("change") != "updated"
        )

    def record(self, drift_df: DataFrame, dates: Sequence[date] | None = None) -> None:
        """Append the state changes implied by the hourly ``alert`` flags in ``drift_df``.

        If the ``dates`` of those hours are given, only their partitions are read.
        """
        current_state_df = self.read(drift_df.sparkSession, dates).select(
            *HOUR_KEY,
            "change_no",
            F.when(~F.col("withdrawn"), F.struct(*DETAIL_COLUMNS)).alias("standing"),
        )
        is_alert = F.col("alert")
        active_details = F.col("standing")
        change_type = (
            F.when(is_alert & active_details.isNull(), "raised")
            .when(is_alert & (active_details != F.struct(*DETAIL_COLUMNS)), "updated")
            .when(~is_alert & active_details.isNotNull(), "withdrawn")
        )
        changes_df = drift_df.join(current_state_df, HOUR_KEY, "left").select(
            *HOUR_KEY,
            *DETAIL_COLUMNS,
            (F.zeroifnull("change_no") + 1).alias("change_no"),
            change_type.alias("change"),
            F.current_timestamp().alias("changed_at"),
            utc_date("hour_start").alias("hour_date"),
        )
        self._changes.append_evenly(
            changes_df.filter(F.isnotnull("change")).to(
                StructType.fromDDL(_CHANGELOG_SCHEMA)
            )
        )
