"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket(bucket_secs: int, timestamp: Column | str = "event_time") -> Column:
    """Return the index of the bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_secs)


def bucket_start(bucket_secs: int, bucket: Column) -> Column:
    """Return the start timestamp of a `time_bucket` index."""
    return timestamp_seconds(bucket * bucket_secs)


def time_buckets_around(bucket_secs: int, before: int, after: int) -> Column:
    """Return the array of buckets from ``before`` seconds before event_time to ``after`` after."""
    secs = unix_seconds("event_time")
    return sequence(
        floor((secs - before) / bucket_secs), floor((secs + after) / bucket_secs)
    )


def utc_day(timestamp: Column | str = "event_time") -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(DAY, timestamp).cast("int"))


def utc_hour(timestamp: Column | str = "event_time") -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket(HOUR, timestamp), lit(24)).cast("int")


def format_utc(timestamp: Column | str = "event_time", exact: bool = False) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC, including any fractional seconds if ``exact``."""
    unit, to_unix = ("MICROSECOND", unix_micros) if exact else ("SECOND", unix_seconds)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add(unit, to_unix(timestamp), epoch).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
