"""The comma-delimited text dump of orders: ``order_id,order_date,order_customer_id,order_status``.

The dump has no header handling, no quoting and no escaping. A line is accepted when it has at
least four fields and its id fields are 64-bit integers (surrounding blanks allowed, empty not);
extra fields are ignored and the date and status are kept exactly as written. Lines that fail
are kept with a reason instead of failing the job, so they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import (
    field,
    is_int64_text,
    parsed_once,
    split_fields,
    strip_one_cr,
)

ORDER_TEXT_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]


def parse_order_text(lines: DataFrame, allow_empty_customer: bool = False) -> DataFrame:
    """Parse ``value`` lines into typed orders plus a ``reason`` (null when accepted).

    Reasons, first failing check wins: ``short`` (fewer than four fields), ``bad_id``
    (field 1), ``bad_customer`` (field 3). With ``allow_empty_customer`` an empty field 3 is
    accepted as a null customer. Every input column is carried along.
    """
    # Split once and trim the id fields once; later expressions refer to these columns.
    split = lines.select("*", split_fields(strip_one_cr("value"), ",").alias("_f"))
    fields = split.select(
        "*",
        F.size("_f").alias("_n"),
        F.trim(field("_f", 1)).alias("_id"),
        field("_f", 2).alias("order_date"),
        F.trim(field("_f", 3)).alias("_customer"),
        field("_f", 4).alias("order_status"),
    )
    customer_ok = is_int64_text("_customer")
    if allow_empty_customer:
        customer_ok = customer_ok | (F.col("_customer") == "")
    reason = (
        F.when(F.col("_n") < 4, F.lit("short"))
        .when(~is_int64_text("_id"), F.lit("bad_id"))
        .when(~customer_ok, F.lit("bad_customer"))
    )
    return parsed_once(
        fields,
        *lines.columns,
        F.col("_id").try_cast("bigint").alias("order_id"),
        "order_date",
        F.col("_customer").try_cast("bigint").alias("order_customer_id"),
        "order_status",
        reason.alias("reason"),
    )


def accepted_orders(parsed: DataFrame) -> DataFrame:
    """The typed orders of a parsed dump, one row per accepted line."""
    return parsed.filter(F.col("reason").isNull()).select(*ORDER_TEXT_COLUMNS)


def rejected_orders(parsed: DataFrame) -> DataFrame:
    """The lines of a parsed dump that were not accepted, with their reason."""
    keep = [c for c in ("file", "value") if c in parsed.columns]
    return parsed.filter(F.col("reason").isNotNull()).select(*keep, "reason")


def ingest_orders(spark, path: str, **options) -> DataFrame:
    """Read comma-delimited order dump files at ``path`` (a file, folder or glob) and parse
    them: ``file, value`` plus the typed order columns and ``reason``."""
    from storelens.sources.text import scan_text

    lines = scan_text(spark, path).select(F.col("_metadata.file_path").alias("file"), "value")
    return parse_order_text(lines, **options)
