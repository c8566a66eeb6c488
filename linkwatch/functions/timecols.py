"""Time bucketing that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def floor_time(ts: Column, seconds: int, anchor_micros: int = 0) -> Column:
    """Start of the bucket of ``seconds`` holding ``ts`` (start inclusive).

    Buckets are aligned to the epoch, or shifted to start at ``anchor_micros``
    (for clock hours of a zone whose offset is not a whole hour).
    """
    step = seconds * MICROS
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us - F.lit(anchor_micros), F.lit(step)))


def ntz_as_utc(ts: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant, whatever the session zone."""
    return F.to_utc_timestamp(ts.cast("timestamp"), F.current_timezone())


def is_aligned(value, seconds: int) -> bool:
    """True when a Python datetime (naive = UTC) lies on an epoch-aligned bucket boundary."""
    import datetime as dt

    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = round(value.timestamp() * MICROS)
    return micros % (seconds * MICROS) == 0
