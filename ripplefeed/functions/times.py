"""Arithmetic on timezone-naive UTC timestamps. Results are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ripplefeed.schemas import BIGINT, UTC_TIME

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(moment: datetime | None) -> Column:
    """Return `moment` as a TIMESTAMP_NTZ literal; `lit` alone would interpret it as local time."""
    return F.lit(moment and moment.isoformat()).cast(UTC_TIME)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, as a decimal."""
    return (end - start).cast("decimal(19,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.floor(seconds_between(start, end)).cast(BIGINT)


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from `start` to `end`, rounded down."""
    return F.floor(whole_seconds_between(start, end) / SECONDS_PER_DAY)


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to integer microseconds since the Unix epoch."""
    return (
        seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), moment)
        * MICROS_PER_SECOND
    ).cast(BIGINT)
