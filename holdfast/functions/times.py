"""UTC date arithmetic on epoch seconds, since ``date_trunc`` and ``to_date`` depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.names import ColumnOrName
from holdfast.functions.numbers import int_div

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
SECOND_MICROS = 1_000_000


def utc_hour(timestamp: ColumnOrName, hours: int = 1) -> Column:
    """Truncate the timestamp to the start of its tumbling window of ``hours`` hours."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, hours * HOUR_SECONDS))


def hour_number(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since the epoch; consecutive hours differ by one."""
    return F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS)


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + hours * HOUR_SECONDS * SECOND_MICROS
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds elapsed from ``start`` to ``end``."""
    return int_div(F.unix_micros(end) - F.unix_micros(start), SECOND_MICROS)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyyMMdd-HHmmss`` in UTC."""
    date = utc_date(timestamp)
    second_of_day = F.pmod(F.unix_seconds(timestamp), DAY_SECONDS)
    time_parts = (
        int_div(second_of_day, HOUR_SECONDS),
        int_div(second_of_day, 60) % 60,
        second_of_day % 60,
    )
    return F.format_string(
        "%04d%02d%02d-%02d%02d%02d",
        F.year(date),
        F.month(date),
        F.day(date),
        *time_parts,
    )
