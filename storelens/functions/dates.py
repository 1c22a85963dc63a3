"""Epoch-millisecond conversions that do not depend on the session time zone.

Order times are stored as milliseconds since 1970-01-01 00:00:00 UTC. Casting such a value to
a Spark ``TIMESTAMP`` and then to a date would go through the session zone, so every helper
here works on ``TIMESTAMP_NTZ`` (wall-clock time) instead: the instant is first laid out as UTC
wall-clock time, then, where asked, moved to another zone with ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_utc(ms: Column | str) -> Column:
    """UTC wall-clock time (``TIMESTAMP_NTZ``) of an epoch-millisecond instant."""
    return F.timestamp_add("MILLISECOND", _col(ms), _ntz_epoch())


def epoch_ms_to_local(ms: Column | str, tz: str) -> Column:
    """Wall-clock time (``TIMESTAMP_NTZ``) of an epoch-millisecond instant in zone ``tz``."""
    utc = epoch_ms_to_utc(ms)
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def epoch_ms_to_date(ms: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-millisecond instant in zone ``tz`` (UTC by default)."""
    return epoch_ms_to_local(ms, tz).cast("date")


def year_month_key(d: Column | str) -> Column:
    """``YYYY-MM`` text of a date or NTZ timestamp."""
    return F.date_format(_col(d), "yyyy-MM")
