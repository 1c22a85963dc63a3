"""Date text as found in the order dump: ``YYYY-MM-DD HH:MM:SS[.f]`` or a bare ``YYYY-MM-DD``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
_DATE_TIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?: ([0-9]{2}):([0-9]{2}):([0-5][0-9])(?:\.([0-9]+))?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text_prefix(c: Column | str, grain: str) -> Column:
    """The period of a date text: ``day`` (``YYYY-MM-DD``), ``month`` (``YYYY-MM``) or
    ``year`` (``YYYY``, of texts starting with ``YYYY-MM``); null when the text does not
    start that way. Whatever follows the prefix is ignored."""
    c = _col(c)
    if grain == "day":
        return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(c, 1, 10))
    if grain == "month":
        return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}"), F.substring(c, 1, 7))
    if grain == "year":
        return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}"), F.substring(c, 1, 4))
    raise ValueError(f"unknown grain {grain!r}; use day, month or year")


def date_text_to_epoch_ms(c: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC of a UTC date-time text
    ``YYYY-MM-DD HH:MM:SS[.f]`` or a bare ``YYYY-MM-DD`` (midnight); null for anything else,
    including impossible dates. Independent of the session time zone."""
    c = _col(c)

    def g(i: int) -> Column:
        return F.regexp_extract(c, _DATE_TIME, i)

    matches = c.rlike(_DATE_TIME)
    has_time = g(4) != ""
    seconds = F.when(has_time, F.concat(g(6), F.lit("."), F.rpad(g(7), 6, "0").substr(1, 6)))
    ts = F.try_make_timestamp_ntz(
        g(1).cast("int"),
        g(2).cast("int"),
        g(3).cast("int"),
        F.when(has_time, g(4).cast("int")).otherwise(F.lit(0)),
        F.when(has_time, g(5).cast("int")).otherwise(F.lit(0)),
        F.coalesce(seconds.cast("decimal(16,6)"), F.lit(0).cast("decimal(16,6)")),
    )
    return F.when(matches, F.timestamp_diff("MILLISECOND", _ntz_epoch(), ts))
