"""Line predicates and renderings for log search.

A needle is a literal: ``contains`` and ``replace`` never interpret it as a pattern. Only a needle
wrapped in ``Regex`` is one.
The exception test is ``error`` followed later by ``exception`` in any ASCII case, with any
characters (a carriage return included) in between.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCEPTION_PATTERN = r"(?is)error.*exception"
RULE_WIDTH = 29
RECORD_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}):[0-9]{2}:[0-9]{2},[0-9]{3} "
LEVEL_PATTERN = RECORD_PATTERN + r"(\S+)"
EXCEPTION_TYPE_PATTERN = r"(?<![A-Za-z0-9._$])[A-Za-z0-9._$]*Exception(?![A-Za-z0-9._$])"


class Regex(str):
    """A needle that is a regular expression, in the syntax of Spark's ``rlike``."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_needle(line: Column | str, needle: str) -> Column:
    """The line contains ``needle`` as a case-sensitive substring, or a match of it if it is a
    ``Regex``."""
    return _col(line).rlike(needle) if isinstance(needle, Regex) else _col(line).contains(needle)


def looks_like_exception(line: Column | str) -> Column:
    """``error`` and later ``exception``, ASCII case ignored."""
    return _col(line).rlike(EXCEPTION_PATTERN)


def is_rule_line(line: Column | str, width: int = RULE_WIDTH) -> Column:
    """The line contains ``width`` consecutive asterisks."""
    return _col(line).contains("*" * width)


def highlight(line: Column | str, needle: str, before: str = "[", after: str = "]") -> Column:
    """The line without trailing white space, every non-overlapping occurrence of the needle
    (left to right) wrapped in ``before``/``after``."""
    trimmed = F.regexp_replace(_col(line), r"\s+\z", "")
    if isinstance(needle, Regex):
        # In a replacement, a backslash takes the next character literally.
        literal = lambda text: re.sub(r"([\\$])", r"\\\1", text)
        return F.regexp_replace(trimmed, needle, f"{literal(before)}$0{literal(after)}")
    return F.replace(trimmed, F.lit(needle), F.lit(before + needle + after))


def record_timestamp(line: Column | str) -> Column:
    """The ``YYYY-MM-DD HH:MM:SS,mmm`` stamp that starts a record line, else null."""
    c = _col(line)
    return F.when(c.rlike(RECORD_PATTERN), F.substring(c, 1, 23))


def record_level(line: Column | str) -> Column:
    """The level word after a record line's time stamp, else null (one regex evaluation: the
    extract is empty when the line is not a record)."""
    level = F.regexp_extract(_col(line), LEVEL_PATTERN, 2)
    return F.when(level != "", level)


def record_message(line: Column | str) -> Column:
    """What a record line says: the text after its first `` - ``, or after the level word."""
    said = F.regexp_extract(_col(line), LEVEL_PATTERN + r"((?s:.*))", 3)
    dash = F.instr(said, " - ")
    return F.when(dash > 0, F.substring(said, dash + 3, F.length(said))).otherwise(said)


def without_numbers(text: Column | str) -> Column:
    """The text without blanks, tabs and carriage returns around it, each run of digits as ``#``,
    so that messages that differ in ids or line numbers only become equal."""
    return F.regexp_replace(F.btrim(_col(text), F.lit(" \t\r")), "[0-9]+", "#")


def exception_type(line: Column | str) -> Column:
    """The first maximal run of ``[A-Za-z0-9._$]`` ending in ``Exception``, else null."""
    t = F.regexp_extract(_col(line), EXCEPTION_TYPE_PATTERN, 0)
    return F.when(t != "", t)


def stamp_to_ms(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 of a ``YYYY-MM-DD HH:MM:SS,mmm`` wall-clock stamp; null
    for an impossible date or time."""
    c = _col(ts)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    seconds = F.concat(F.substring(c, 18, 2), F.lit("."), F.substring(c, 21, 3))
    stamp = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        seconds.try_cast("decimal(16,6)"),
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MILLISECOND", epoch, stamp)


def service_of(path: Column | str) -> Column:
    """The name of the directory that directly holds a log file, which is its service's name on
    every host; empty for a path without a directory."""
    return F.regexp_extract(_col(path), "([^/]*)/[^/]*$", 1)


def directory_prefixes(path: Column | str) -> Column:
    """Every prefix of a path ending just before a ``/``, the empty one excluded:
    ``/a/b/f`` gives ``/a`` and ``/a/b``."""
    parts = F.split(_col(path), "/", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )
    # A path without any "/" has no directory; sequence(1, 1) would still yield one entry.
    return F.filter(prefixes, lambda p: (p != "") & (F.size(parts) > 1))
