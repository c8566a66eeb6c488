"""Time-zone and clock-hour arithmetic for the scheduled jobs (driver-side scalars only)."""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

DEFAULT_ZONE = "UTC+8"
HOUR = dt.timedelta(hours=1)


def parse_zone(zone: str) -> dt.tzinfo:
    """A tzinfo from ``UTC``, ``UTC+8``, ``UTC-05:30``, ``+08:00`` or an IANA name."""
    m = re.fullmatch(r"(?:UTC|GMT)?\s*([+-])(\d{1,2})(?::?(\d{2}))?", zone.strip())
    if m:
        sign = 1 if m.group(1) == "+" else -1
        delta = dt.timedelta(hours=int(m.group(2)), minutes=int(m.group(3) or 0))
        return dt.timezone(sign * delta)
    if zone.strip().upper() in ("UTC", "GMT", "Z"):
        return dt.timezone.utc
    return ZoneInfo(zone)


def as_utc(value: dt.datetime, zone: str = "UTC") -> dt.datetime:
    """An aware UTC datetime; naive values are read in ``zone``."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=parse_zone(zone))
    return value.astimezone(dt.timezone.utc)


def last_complete_hour(now: dt.datetime, zone: str = DEFAULT_ZONE) -> tuple[dt.datetime, dt.datetime]:
    """``[start, end)`` in UTC of the last complete clock hour of ``zone`` before ``now``.

    A naive ``now`` is taken as UTC.
    """
    tz = parse_zone(zone)
    local = as_utc(now).astimezone(tz)
    end_local = local.replace(minute=0, second=0, microsecond=0)
    start_local = end_local - HOUR
    return start_local.astimezone(dt.timezone.utc), end_local.astimezone(dt.timezone.utc)


def parse_local(text: str, zone: str = DEFAULT_ZONE) -> dt.datetime:
    """UTC instant of wall-clock text ``YYYY-MM-DD HH:MM:SS`` in ``zone``."""
    value = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=parse_zone(zone))
    return value.astimezone(dt.timezone.utc)


def require_whole_hour(value: dt.datetime, zone: str = DEFAULT_ZONE) -> None:
    local = as_utc(value).astimezone(parse_zone(zone))
    if (local.minute, local.second, local.microsecond) != (0, 0, 0):
        raise ValueError(f"{value} is not on a whole hour of {zone}")


def require_whole_minute(value: dt.datetime) -> None:
    v = as_utc(value)
    if (v.second, v.microsecond) != (0, 0):
        raise ValueError(f"{value} is not on a whole minute")


def hour_anchor_micros(value: dt.datetime) -> int:
    """Offset of ``value`` within the UTC hour, in microseconds (0 for whole-hour zones)."""
    v = as_utc(value)
    return (v.minute * 60 + v.second) * 1_000_000 + v.microsecond
