"""Time arithmetic on TIMESTAMP_NTZ columns that never consults the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _c(ts))


def from_micros(us) -> Column:
    return F.timestamp_add("MICROSECOND", _c(us), F.expr(EPOCH_NTZ))


def floor_to(ts, seconds: int) -> Column:
    """Start of the fixed-length window of ``seconds`` holding ``ts``."""
    step = seconds * 1_000_000
    us = micros(ts)
    return from_micros(us - F.pmod(us, F.lit(step)))


def as_instant(ts) -> Column:
    """The wall-clock time read as UTC, as a TIMESTAMP (for event-time watermarks)."""
    return F.timestamp_micros(micros(ts))


def from_instant(ts) -> Column:
    """Inverse of ``as_instant``."""
    return from_micros(F.unix_micros(_c(ts)))
