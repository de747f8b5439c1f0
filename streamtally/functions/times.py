"""Window bounds and event-time derivations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_MS = {
    "millisecond": 1, "milliseconds": 1, "second": 1000, "seconds": 1000,
    "minute": 60_000, "minutes": 60_000, "hour": 3_600_000, "hours": 3_600_000,
    "day": 86_400_000, "days": 86_400_000,
}


def duration_ms(text: str) -> int:
    """Milliseconds of an interval string such as ``"2 seconds"`` or ``"1 hour"``."""
    amount, unit = text.split()
    return int(amount) * _UNITS_MS[unit.lower()]


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window holding ``ms`` (floor, also for negatives)."""
    return ms - F.pmod(ms, F.lit(size_ms))


def millis_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)
