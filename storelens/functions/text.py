"""Helpers for raw delimited text and for rendering rows as delimited text.

The raw exports have no quoting: a line is split on every separator, empty fields are kept and
extra trailing fields are ignored. Numeric fields may carry surrounding blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c: Column | str) -> Column:
    """Drop one carriage return at the very end of the text, as left by CRLF line endings."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing empty fields."""
    return F.split(_col(c), r"\Q" + sep + r"\E", -1)


def field(arr: Column | str, i: int) -> Column:
    """The ``i``-th field (1-based) of a split line, null when the line is too short."""
    return F.get(_col(arr), i - 1)


def is_int64_text(c: Column | str) -> Column:
    """True when the text is an optionally signed 64-bit integer, blanks around allowed."""
    t = F.trim(_col(c))
    return F.coalesce(t.rlike(_INT_TEXT) & t.try_cast("bigint").isNotNull(), F.lit(False))


def is_int32_text(c: Column | str) -> Column:
    """True when the text is an optionally signed 32-bit integer, blanks around allowed."""
    t = F.trim(_col(c))
    return F.coalesce(t.rlike(_INT_TEXT) & t.try_cast("int").isNotNull(), F.lit(False))


def is_decimal_text(c: Column | str, scale_type: str = "decimal(18,2)") -> Column:
    """True when the text is a finite plain decimal number that fits ``scale_type``."""
    t = F.trim(_col(c))
    return F.coalesce(t.rlike(_DECIMAL_TEXT) & t.try_cast(scale_type).isNotNull(), F.lit(False))


def csv_field(c: Column | str) -> Column:
    """Render a value as one comma-delimited field.

    Null becomes an empty field. A value holding a comma, a double quote or a line break is
    enclosed in double quotes with inner quotes doubled. Blanks are kept as they are.
    """
    s = _col(c).cast("string")
    needs_quotes = s.rlike("[,\"\r\n]")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(s), F.lit(""))


def csv_line(*cols: Column | str) -> Column:
    """Render several values as one comma-delimited line (see ``csv_field``)."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def parsed_once(df, *cols):
    """``df.select(*cols)``, computed once per row even when later filtered.

    Catalyst pushes a filter on a derived column below the projection that derives it and
    inlines the expression, so a filter such as ``reason IS NULL`` would split and test every
    line again. Passing the row through a one-element ``inline`` stops that: a predicate on
    generated columns stays above the generator.
    """
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.inline(F.array(F.struct(*exprs))))
