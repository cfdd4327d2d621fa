"""UTC date helpers that are independent of the session time zone, and conversions from times to integer ticks."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import DateType, IntegralType, TimestampType

SECONDS_PER_DAY = 86_400

# A ``timedelta`` for timestamp and date columns, or an ``int`` for integer time columns.
Duration = timedelta | int


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``. Comparing a column with it supports predicate pushdown."""
    return datetime.combine(day, time.min, timezone.utc)


def time_to_ticks(df: DataFrame, column_name: str) -> Column:
    """Convert a time column to longs: timestamps and dates become epoch microseconds, integers keep their value."""
    match df.schema[column_name].dataType:
        case TimestampType():
            return unix_micros(column_name)
        case DateType():
            return unix_date(column_name) * duration_to_ticks(timedelta(days=1))
        case IntegralType():
            return col(column_name).cast("long")
        case data_type:
            raise ValueError(
                f"{column_name} must hold instants, dates or integers, not {data_type.simpleString()}"
            )


def duration_to_ticks(duration: Duration) -> int:
    """Convert a duration to the unit used by ``time_to_ticks``. Raise ``ValueError`` if it is negative."""
    ticks = (
        duration // timedelta(microseconds=1)
        if isinstance(duration, timedelta)
        else duration
    )
    if ticks < 0:
        raise ValueError(f"a duration cannot be negative, got {duration!r}")
    return ticks
