"""Catalogue jobs over the raw product text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import products as ops
from storelens.plans.inputs import (
    PRODUCTS_CTE_SQL,
    half_up_cents_sql,
    parsed_products,
    products,
)
from storelens.sinks.writers import sink_parquet
from storelens.sources.products_text import (
    PRODUCT_COLUMNS,
    accepted_products,
    ingest_products,
    rejected_products,
)
from storelens.workspace import fresh_dir


def category_price_report(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """The category price job: parse the catalogue (malformed lines set aside), keep products
    below 100 and report per category; publishes one gzip and one snappy Parquet file under
    ``out_dir`` and returns the rows as read back."""
    out = (out_dir or fresh_dir(spark, "category_price_report")).rstrip("/")
    stats = ops.category_price_stats(products(spark, data_dir))
    sink_parquet(stats, f"{out}/gzip", "gzip", single_file=True)
    published = spark.read.parquet(f"{out}/gzip").orderBy("productCatID")
    sink_parquet(published, f"{out}/snappy", "snappy", single_file=True)
    return published


def category_price_report_from_files(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """The category price job over catalogue text files below ``folder``. Malformed lines go with
    their reason to ``rejects/``, the report to ``report/`` as one snappy Parquet file."""
    out = (out_dir or fresh_dir(spark, "category_price_report")).rstrip("/")
    parsed = ingest_products(spark, folder)
    sink_parquet(rejected_products(parsed), f"{out}/rejects")
    stats = ops.category_price_stats(accepted_products(parsed))
    sink_parquet(stats, f"{out}/report", "snappy", single_file=True)
    return spark.read.parquet(f"{out}/report").orderBy("productCatID")


def product_ingest_text(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Parse the catalogue into the six-field product table (``products/``); rejected lines
    go with their reason to ``rejects/``. Returns the written products."""
    out = (out_dir or fresh_dir(spark, "product_ingest")).rstrip("/")
    parsed = parsed_products(spark, data_dir)
    sink_parquet(rejected_products(parsed), f"{out}/rejects")
    sink_parquet(accepted_products(parsed, exact=False), f"{out}/products")
    return spark.read.parquet(f"{out}/products").select(*PRODUCT_COLUMNS)


def product_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines that cannot be parsed, with the reason."""
    return rejected_products(parsed_products(spark, data_dir))


def category_price_stats_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category price statistics in SQL, the average as DECIMAL(10,2)."""
    return ops.category_price_stats_decimal(products(spark, data_dir))


def category_price_stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category price statistics over lines, unrounded average."""
    return ops.category_price_stats_rows(products(spark, data_dir))


def products_below_price(spark: SparkSession, data_dir: str, limit: float = 100):
    """Accepted products priced strictly below ``limit``."""
    return ops.products_below_price(products(spark, data_dir), limit)


def product_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed with different prices."""
    return ops.product_price_conflicts(products(spark, data_dir))


def product_catalogue_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per product: its last listing in catalogue order (file, then row)."""
    listed = parsed_products(spark, data_dir, position=True).filter("reason IS NULL")
    return ops.product_catalogue_latest(listed, ["_file", "_row"])


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile price per category."""
    return ops.approx_price_quantiles_by_category(products(spark, data_dir))


# --- DuckDB reference SQL ------------------------------------------------------------------

_BELOW_100 = "FROM products WHERE price < 100"

CATEGORY_PRICE_REPORT_SQL = f"""
WITH {PRODUCTS_CTE_SQL}
SELECT productCatID, MAX(productPrice) AS max_price, COUNT(DISTINCT productID) AS tot_products,
       CAST({half_up_cents_sql("SUM(price)", "COUNT(*)")} AS DOUBLE) AS avg_price,
       MIN(productPrice) AS min_price
{_BELOW_100}
GROUP BY 1 ORDER BY 1
"""

CATEGORY_PRICE_STATS_DECIMAL_SQL = f"""
WITH {PRODUCTS_CTE_SQL}
SELECT productCatID, MAX(productPrice) AS maximum_price,
       COUNT(DISTINCT productID) AS total_products,
       CAST({half_up_cents_sql("SUM(price)", "COUNT(*)")} AS DECIMAL(10,2)) AS average_price,
       MIN(productPrice) AS minimum_price
{_BELOW_100}
GROUP BY 1 ORDER BY 1
"""

CATEGORY_PRICE_STATS_ROWS_SQL = f"""
WITH {PRODUCTS_CTE_SQL}
SELECT productCatID, MAX(productPrice) AS max_price, COUNT(*) AS tot_products,
       CAST(SUM(price) AS DOUBLE) / COUNT(*) AS avg_price, MIN(productPrice) AS min_price
{_BELOW_100}
GROUP BY 1 ORDER BY 1
"""

PRODUCTS_BELOW_PRICE_SQL = f"""
WITH {PRODUCTS_CTE_SQL}
SELECT productID, productCatID, productName, productDesc, productPrice, productImage
{_BELOW_100}
"""

PRODUCT_INGEST_TEXT_SQL = f"""
WITH {PRODUCTS_CTE_SQL}
SELECT productID, productCatID, productName, productDesc, productPrice, productImage
FROM products
"""

PRODUCT_INGEST_REJECTS_SQL = f"""
WITH {PRODUCTS_CTE_SQL}
SELECT value, reason FROM product_checked WHERE reason IS NOT NULL
"""

PRODUCT_PRICE_CONFLICTS_SQL = f"""
WITH {PRODUCTS_CTE_SQL}
SELECT productID, COUNT(*) AS lines, list_sort(list(DISTINCT price)) AS prices
FROM products GROUP BY 1 HAVING COUNT(DISTINCT price) >= 2
"""
