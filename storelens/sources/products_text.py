"""The pipe-delimited product catalogue:
``productID|productCatID|productName|productDesc|productPrice|productImage``.

No quoting: quotes are ordinary characters and empty fields stay empty strings. A line is
accepted when it has at least six fields, both ids are 32-bit integers and the price is a
finite plain decimal number (surrounding blanks allowed); extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.money import MONEY
from storelens.functions.text import (
    parsed_once,
    field,
    is_decimal_text,
    is_int32_text,
    split_fields,
    strip_one_cr,
)

PRODUCT_COLUMNS = [
    "productID",
    "productCatID",
    "productName",
    "productDesc",
    "productPrice",
    "productImage",
]


def parse_product_text(lines: DataFrame) -> DataFrame:
    """Parse ``value`` lines into the six product fields plus ``price_exact`` and ``reason``.

    ``price_exact`` is the price as written, as ``DECIMAL(18,2)``; ``productPrice`` is the same
    value as a 32-bit float. ``reason`` is null for accepted lines, else the first failing
    check: ``short``, ``bad_id`` or ``bad_price``. Every input column is carried along.
    """
    # Split once and trim the numeric fields once; later expressions refer to these columns.
    split = lines.select("*", split_fields(strip_one_cr("value"), "|").alias("_f"))
    fields = split.select(
        "*",
        F.size("_f").alias("_n"),
        F.trim(field("_f", 1)).alias("_id"),
        F.trim(field("_f", 2)).alias("_cat"),
        F.trim(field("_f", 5)).alias("_price"),
    )
    reason = (
        F.when(F.col("_n") < 6, F.lit("short"))
        .when(~(is_int32_text("_id") & is_int32_text("_cat")), F.lit("bad_id"))
        .when(~is_decimal_text("_price"), F.lit("bad_price"))
    )
    return parsed_once(
        fields,
        *lines.columns,
        F.col("_id").try_cast("int").alias("productID"),
        F.col("_cat").try_cast("int").alias("productCatID"),
        field("_f", 3).alias("productName"),
        field("_f", 4).alias("productDesc"),
        F.col("_price").try_cast("float").alias("productPrice"),
        field("_f", 6).alias("productImage"),
        F.col("_price").try_cast(MONEY).alias("price_exact"),
        reason.alias("reason"),
    )


def accepted_products(parsed: DataFrame, exact: bool = True) -> DataFrame:
    """Accepted catalogue lines; with ``exact`` the ``price_exact`` column is kept."""
    cols = PRODUCT_COLUMNS + (["price_exact"] if exact else [])
    return parsed.filter(F.col("reason").isNull()).select(*cols)


def rejected_products(parsed: DataFrame) -> DataFrame:
    """Catalogue lines that were not accepted, unchanged, with their reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("value", "reason")


def ingest_products(spark, path: str) -> DataFrame:
    """Read pipe-delimited catalogue files at ``path`` and parse them: ``value`` plus the six
    product fields, ``price_exact`` and ``reason``."""
    from storelens.sources.text import scan_text

    return parse_product_text(scan_text(spark, path))
