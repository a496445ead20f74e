"""Conversions between instants and Tokyo local time that are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_dt_interval,
    replace,
    timestamp_seconds,
    unix_seconds,
)

TOKYO_UTC_OFFSET_HOURS = 9
TOKYO_TZ = dt.timezone(dt.timedelta(hours=TOKYO_UTC_OFFSET_HOURS))


def now() -> dt.datetime:
    return dt.datetime.now(dt.UTC)


def today_in_tokyo() -> dt.date:
    return dt.datetime.now(TOKYO_TZ).date()


def _local_epoch(utc_offset_hours: int) -> Column:
    """Return the Unix epoch as a TIMESTAMP_NTZ in local time at the given UTC offset."""
    return expr(f"TIMESTAMP_NTZ '1970-01-01 {utc_offset_hours:02}:00:00'")


def format_local_timestamp(
    timestamp: Column, utc_offset_hours: int = TOKYO_UTC_OFFSET_HOURS
) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in local time at the given UTC offset.

    Uses TIMESTAMP_NTZ arithmetic because `date_format` would convert through the session time zone and
    shift times that fall in a daylight-saving gap.
    """
    return (
        _local_epoch(utc_offset_hours) + make_dt_interval(secs=unix_seconds(timestamp))
    ).cast("string")


def tokyo_to_instant(local_timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in Tokyo local time to an instant, with second precision."""
    return timestamp_seconds(
        (local_timestamp - _local_epoch(TOKYO_UTC_OFFSET_HOURS)).cast("long")
    )


def format_date(column: Column) -> Column:
    """Format a date or TIMESTAMP_NTZ as yyyyMMdd."""
    return replace(column.cast("date").cast("string"), lit("-"))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-length bucket that contains the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, 24 * 3600).cast("int"))
