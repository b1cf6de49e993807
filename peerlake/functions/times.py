"""Column expressions for timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    make_dt_interval,
    make_ym_interval,
    to_date,
    trunc,
    unix_micros,
)


def naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return naive_utc(datetime.now(UTC))


def time_literal(dt: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{naive_utc(dt).isoformat(sep=' ')}'")


def to_naive_utc(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP`` column to ``TIMESTAMP_NTZ`` in UTC."""
    epoch_seconds = unix_micros(timestamp).cast("decimal(20)") / 1_000_000
    return time_literal(datetime(1970, 1, 1)) + make_dt_interval(secs=epoch_seconds)


def format_iso_timestamp(dt: datetime) -> Column:
    """Format a datetime as ISO 8601 for the state table, omitting fractional seconds if zero."""
    return lit(naive_utc(dt).isoformat())


def add_calendar_months(timestamp: Column, months: Column | int) -> Column:
    """Add calendar months, preserving the time of day and clamping to the last day of the month."""
    return timestamp + make_ym_interval(months=lit(months))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def floor_to_seconds(duration: Column) -> Column:
    """Convert an interval to whole seconds, rounding down."""
    return floor(duration.cast("decimal(20, 6)")).cast("long")
