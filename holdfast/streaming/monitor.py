"""Hourly drift monitoring for live prediction traffic."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.concurrency import run_concurrently
from holdfast.functions.names import col
from holdfast.functions.times import HOUR_SECONDS, hour_number, utc_date
from holdfast.operators import drift
from holdfast.operators.drift import HOUR_KEY, SERIES_KEY
from holdfast.operators.traffic import ON_TIME_HOURS, is_late, sample, served_date
from holdfast.plans.alerts import AlertTable
from holdfast.plans.monitoring import with_alerts
from holdfast.plans.workspace import prediction_table
from holdfast.settings import Settings
from holdfast.sources.files import checkpoint_rows
from holdfast.sources.stores import InsertOnlyTable, KeyedTable, cached
from holdfast.streaming.runner import StreamRunner

# The dates on which each series has data, and the high-water mark (``clock``): the latest ``logged_at`` hour of any
# row counted when the entry was written.
_CALENDAR_SCHEMA = "endpoint_id bigint, feature string, dates array<date>, clock bigint"


class DriftMonitor:
    """Maintains hourly traffic histograms and raises one alert for each hour that drifts from the previous one.

    Each micro-batch stores its binned rows, then recomputes the histograms of the affected hours from the stored
    bins. Batches are therefore idempotent and the stream is stateless. A batch reads only the affected dates, the
    adjacent dates in each series, and dates not yet evaluated, so its cost does not grow with the history.

    Late rows go to a side table unless ``count_late`` is set. With a trigger interval, an hour is evaluated once no
    more on-time rows can arrive for it. In ``availableNow`` mode, hours that are still open are evaluated too. An
    alert is retracted if later rows invalidate it.
    """

    def __init__(
        self, runner: StreamRunner, settings: Settings, count_late: bool = False
    ):
        self._runner = runner
        self._settings = settings
        self._count_late = count_late
        self._calendar = KeyedTable(f"{runner.folder}/calendar", SERIES_KEY)
        self.bins = InsertOnlyTable(
            f"{runner.folder}/bins", ["prediction_id"], "hour_date", "hour_start"
        )
        self.late = prediction_table(f"{runner.folder}/late_predictions")
        # Counts only increase, so an hour's latest histogram is the one with the highest n_values.
        self.histograms = InsertOnlyTable(
            f"{runner.folder}/histograms",
            [*HOUR_KEY, "n_values"],
            "hour_date",
            "hour_start",
        )
        self.alerts = AlertTable(f"{runner.folder}/alerts")

    def watch(self, traffic_df: DataFrame) -> DataFrame:
        """Start or resume the monitor, and return the active alerts."""
        self._runner.for_each_batch(
            "monitor", sample(traffic_df, self._settings.sample_rate), self.handle_batch
        )
        return self.alerts.standing(traffic_df.sparkSession)

    def handle_batch(self, batch_df: DataFrame) -> None:
        required_columns = [
            "prediction_id",
            "endpoint_id",
            "served_at",
            "logged_at",
            *map(col, self._settings.bin_widths),
        ]
        late_record = F.when(
            is_late() & F.lit(not self._count_late), F.struct("*", served_date())
        ).alias("set_aside")
        with cached(batch_df.select(*required_columns, late_record)) as cached_df:
            late_df = cached_df.filter(F.isnotnull("set_aside")).select("set_aside.*")
            accepted_df = cached_df.filter(F.isnull("set_aside"))
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.late.insert(late_df),
                lambda: self._count(accepted_df),
            )

    def _count(self, traffic_df: DataFrame) -> None:
        spark = traffic_df.sparkSession
        bin_widths = self._settings.bin_widths
        bins_df = drift.prediction_bins(
            traffic_df, self._settings.interval_hours, bin_widths, "logged_at"
        )
        has_value = F.coalesce(*map(col, bin_widths)).isNotNull()
        bins_df = bins_df.filter(has_value).withColumn(
            "hour_date", utc_date("hour_start")
        )
        batch_stats = self.bins.span_of(bins_df)
        if not batch_stats.n_rows:
            return

        calendar_df = self._calendar.read(spark, _CALENDAR_SCHEMA)
        _, (prev_max_hour,), (batch_max_hour,) = run_concurrently(
            spark,
            lambda: self.bins.append_evenly(
                self.bins.unseen(bins_df.distinct(), bins_df, batch_stats)
            ),
            calendar_df.agg(F.max("clock")).first,
            bins_df.agg(hour_number(F.max("logged_at"))).first,
        )
        stored_df = self.bins.read(spark, bins_df.schema, batch_stats.dates).filter(
            batch_stats.covers
        )
        hourly_df = drift.histograms(
            drift.unpivot_features(stored_df, bin_widths)
        ).withColumn("hour_date", utc_date("hour_start"))
        hourly_df = checkpoint_rows(hourly_df)
        self.histograms.append_evenly(hourly_df)

        max_hour = max(
            batch_max_hour, batch_max_hour if prev_max_hour is None else prev_max_hour
        )
        affected_dates_df = hourly_df.groupBy(*SERIES_KEY).agg(
            F.collect_set("hour_date").alias("touched")
        )
        merged_dates = F.sort_array(
            F.array_union(
                *(F.coalesce(name, F.array()) for name in ("dates", "touched"))
            )
        )
        calendar_df = checkpoint_rows(
            calendar_df.join(affected_dates_df, SERIES_KEY, "full").withColumn(
                "dates", merged_dates
            )
        )
        self._judge(
            self._dates_to_read(calendar_df, prev_max_hour), hourly_df.schema, max_hour
        )
        # Update the calendar last, so a batch that fails before this point evaluates the same hours on replay.
        changed_df = calendar_df.filter(F.isnotnull("touched")).select(
            *SERIES_KEY, "dates"
        )
        self._calendar.put(
            changed_df.withColumn("clock", F.lit(max_hour).cast("bigint"))
        )

    def _dates_to_read(
        self, calendar_df: DataFrame, prev_max_hour: int | None
    ) -> DataFrame:
        """Return each series' dates that are ``due`` for evaluation, plus the preceding dates needed for comparison."""
        first_open_date = None
        if prev_max_hour is not None:
            first_open_date = datetime.fromtimestamp(
                (prev_max_hour - self._closing_hours + 1) * HOUR_SECONDS, UTC
            ).date()

        def date_at(offset: int) -> Column:
            return F.get("dates", F.col("place") + offset)

        def is_due(offset: int) -> Column:
            is_affected = F.arrays_overlap(
                "touched", F.array(date_at(offset - 1), date_at(offset))
            )
            return F.coalesce(
                is_affected | (date_at(offset) >= F.lit(first_open_date)), F.lit(False)
            )

        exploded_df = calendar_df.select(
            "*", F.posexplode("dates").alias("place", "hour_date")
        )
        return exploded_df.filter(is_due(0) | is_due(1)).select(
            *SERIES_KEY, "hour_date", is_due(0).alias("due")
        )

    def _judge(self, dates_df: DataFrame, schema: StructType, max_hour: int) -> None:
        (dates,) = dates_df.agg(F.collect_set("hour_date")).first()
        versions_df = self.histograms.read(dates_df.sparkSession, schema, dates).join(
            dates_df, [*SERIES_KEY, "hour_date"]
        )
        latest_version = F.max(F.struct("n_values", "counts", "due")).alias("fullest")
        latest_df = (
            versions_df.repartition(*SERIES_KEY)
            .groupBy(*HOUR_KEY)
            .agg(latest_version)
            .select(*HOUR_KEY, "fullest.*")
        )
        comparison_df = drift.compare_with_previous_hour(latest_df).filter("due")
        if self._runner.interval:
            comparison_df = comparison_df.filter(
                hour_number("hour_start") + self._closing_hours <= max_hour
            )
        self.alerts.record(with_alerts(comparison_df, self._settings), dates)

    @property
    def _closing_hours(self) -> int:
        """Hours from a window's start until it closes: the window length plus the allowed lateness."""
        return self._settings.interval_hours + ON_TIME_HOURS
