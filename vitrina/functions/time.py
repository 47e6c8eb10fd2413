"""Time arithmetic that doesn't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(ts) if isinstance(ts, str) else ts)


def epoch_seconds(ts: Column | str) -> Column:
    return epoch_micros(ts) / F.lit(1_000_000.0)


def from_epoch_seconds(seconds: Column) -> Column:
    """The wall-clock timestamp a whole number of seconds after the epoch."""
    return F.timestamp_add("SECOND", seconds, _epoch())


def step_ceiling(ts: Column | str, step_seconds: int) -> Column:
    """The multiple of ``step_seconds`` t (in epoch seconds) with ts in (t - step, t]."""
    us = epoch_micros(ts)
    step_us = step_seconds * 1_000_000
    return (F.ceil(us / F.lit(step_us)) * F.lit(step_seconds)).cast("bigint")


def utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp."""
    return F.to_date(F.to_utc_timestamp(timestamp, F.current_timezone()))
