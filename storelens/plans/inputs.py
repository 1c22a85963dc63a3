"""Loading the shop's inputs for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.orders_text import accepted_orders, parse_order_text
from storelens.sources.products_text import accepted_products, parse_product_text
from storelens.sources.tables import read_table


def shop_orders(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "shop_orders", fmt)


def order_items(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "order_items", fmt)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def parsed_order_text(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return parse_order_text(read_table(spark, data_dir, "order_text"), **options)


def text_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines of the text order dump."""
    return accepted_orders(parsed_order_text(spark, data_dir))


def parsed_products(spark: SparkSession, data_dir: str, position: bool = False) -> DataFrame:
    """The parsed catalogue; with ``position`` each line also carries its source file and row
    index (``_file``, ``_row``), i.e. its place in the listing."""
    raw = read_table(spark, data_dir, "product_text")
    if position:
        raw = raw.select(
            "value",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return parse_product_text(raw)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted catalogue lines, with the exact price."""
    return accepted_products(parsed_products(spark, data_dir))


# --- DuckDB reference SQL shared by the jobs' own checks -----------------------------------
# Each job module states, next to the job, DuckDB SQL that computes the same result from the
# tables registered as views under their names. The pieces below are the common inputs.

INT_TEXT_SQL = "coalesce(regexp_full_match(trim({f}), '[+-]?[0-9]+') AND TRY_CAST(trim({f}) AS {t}) IS NOT NULL, false)"


def _int_ok(f: str, t: str = "BIGINT") -> str:
    return INT_TEXT_SQL.format(f=f, t=t)


# Accepted lines of the text order dump, as (order_id, order_date, order_customer_id,
# order_status); also the raw split lines.
ORDER_TEXT_CTE_SQL = f"""
order_text_split AS (
    SELECT file, value, string_split(regexp_replace(value, '\\r$', ''), ',') AS f
    FROM order_text
),
text_orders AS (
    SELECT TRY_CAST(trim(f[1]) AS BIGINT) AS order_id,
           f[2] AS order_date,
           TRY_CAST(trim(f[3]) AS BIGINT) AS order_customer_id,
           f[4] AS order_status
    FROM order_text_split
    WHERE len(f) >= 4 AND {_int_ok('f[1]')} AND {_int_ok('f[3]')}
)"""

DECIMAL_TEXT_SQL = (
    "coalesce(regexp_full_match(trim(f[5]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "AND TRY_CAST(trim(f[5]) AS DECIMAL(18,2)) IS NOT NULL, false)"
)

# Catalogue lines with their reject reason, and the accepted products with the exact price.
PRODUCTS_CTE_SQL = f"""
product_split AS (
    SELECT value, string_split(regexp_replace(value, '\\r$', ''), '|') AS f FROM product_text
),
product_checked AS (
    SELECT value, f,
           CASE WHEN len(f) < 6 THEN 'short'
                WHEN NOT ({_int_ok('f[1]', 'INTEGER')} AND {_int_ok('f[2]', 'INTEGER')})
                     THEN 'bad_id'
                WHEN NOT {DECIMAL_TEXT_SQL} THEN 'bad_price'
           END AS reason
    FROM product_split
),
products AS (
    SELECT CAST(trim(f[1]) AS INTEGER) AS productID,
           CAST(trim(f[2]) AS INTEGER) AS productCatID,
           f[3] AS productName,
           f[4] AS productDesc,
           CAST(trim(f[5]) AS FLOAT) AS productPrice,
           f[6] AS productImage,
           CAST(trim(f[5]) AS DECIMAL(18,2)) AS price
    FROM product_checked
    WHERE reason IS NULL
)"""


def half_up_cents_sql(sum_expr: str, count_expr: str) -> str:
    """DuckDB expression: sum/count rounded half-up to two places, exactly, as DECIMAL(18,2)
    (DuckDB divides decimals into doubles, so this works in integer cents)."""
    s = f"CAST(({sum_expr}) * 100 AS HUGEINT)"
    n = f"CAST(({count_expr}) AS HUGEINT)"
    return (
        f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) "
        f"* CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"
    )


UTC_DATE_SQL = "CAST(epoch_ms({c}) AS DATE)"
UTC_MONTH_SQL = "strftime(epoch_ms({c}), '%Y-%m')"
MONEY_SQL = "CAST({c} AS DECIMAL(18,2))"
