"""Revenue jobs over the typed order and item exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession


from storelens.operators import revenue as rev
from storelens.plans.inputs import (
    PRODUCTS_CTE_SQL,
    half_up_cents_sql,
    order_items,
    products,
    shop_orders,
)
from storelens.sinks.writers import sink_parquet, sink_text_lines, text_to_lines
from storelens.sources.tables import read_table, scan_avro
from storelens.workspace import fresh_dir

log = logging.getLogger(__name__)


def publish_daily_revenue(orders: DataFrame, items: DataFrame, out_dir: str) -> DataFrame:
    """Per UTC day and status: revenue and distinct orders, sorted newest first.

    The result is computed once and written as one gzip Parquet file; the snappy Parquet file and
    the headerless comma-delimited text file are written from that small result, each replacing
    earlier output under ``out_dir`` (``gzip/``, ``snappy/``, ``text/``). Returns the rows as
    read back from the published Parquet.
    """
    out = out_dir.rstrip("/")
    sink_parquet(rev.daily_revenue(orders, items), f"{out}/gzip", "gzip", single_file=True)
    published = rev.sort_revenue(orders.sparkSession.read.parquet(f"{out}/gzip"))
    sink_parquet(published, f"{out}/snappy", "snappy", single_file=True)
    sink_text_lines(text_to_lines(published), f"{out}/text", single_file=True)
    return published


def daily_revenue_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The daily revenue job over the exports in ``data_dir``, read as ``fmt`` (``parquet`` or
    ``avro``); see ``publish_daily_revenue``."""
    return publish_daily_revenue(
        shop_orders(spark, data_dir, fmt),
        order_items(spark, data_dir, fmt),
        out_dir or fresh_dir(spark, "daily_revenue_report"),
    )


def daily_revenue_from_avro(
    spark: SparkSession, orders_path: str, items_path: str, out_dir: str | None = None
) -> DataFrame:
    """The daily revenue job over Avro exports, each read with the schema stored in its files; see
    ``publish_daily_revenue``."""
    return publish_daily_revenue(
        scan_avro(spark, orders_path),
        scan_avro(spark, items_path),
        out_dir or fresh_dir(spark, "daily_revenue_from_avro"),
    )


def revenue_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """The daily revenue report as comma-delimited text, written as one file under
    ``out_dir``; returns one row per line of the report, a status with a line break included."""
    out = (out_dir or fresh_dir(spark, "revenue_csv_export")).rstrip("/")
    lines = rev.daily_revenue_csv_lines(shop_orders(spark, data_dir), order_items(spark, data_dir))
    rows = fresh_dir(spark, "revenue_csv_rows")
    sink_parquet(lines, rows, "snappy", single_file=True)
    rendered = spark.read.parquet(rows)
    sink_text_lines(rendered, out, single_file=True)
    return rendered.toDF("line")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and status: revenue and distinct orders, sorted newest first."""
    return rev.daily_revenue(shop_orders(spark, data_dir), order_items(spark, data_dir))


def daily_revenue_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily revenue report in Spark SQL, the total as DECIMAL(10,2)."""
    return rev.daily_revenue_decimal(shop_orders(spark, data_dir), order_items(spark, data_dir))


def daily_revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per status counting item rows instead of orders."""
    return rev.daily_revenue_lines(shop_orders(spark, data_dir), order_items(spark, data_dir))


def revenue_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows of the sorted daily revenue report, numbered."""
    return rev.revenue_preview(shop_orders(spark, data_dir), order_items(spark, data_dir))


def order_item_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order joined to each of its item rows."""
    return rev.order_item_pairs(shop_orders(spark, data_dir), order_items(spark, data_dir))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that no item row points to."""
    return rev.orders_without_items(shop_orders(spark, data_dir), order_items(spark, data_dir))


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows whose order is missing from the export."""
    return rev.orphan_order_items(shop_orders(spark, data_dir), order_items(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, first and last day, items and revenue."""
    return rev.customer_order_summary(shop_orders(spark, data_dir), order_items(spark, data_dir))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products with the highest revenue in each UTC month."""
    return rev.top_products_by_month(shop_orders(spark, data_dir), order_items(spark, data_dir))


def items_per_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have 0, 1, 2, ... item rows."""
    return rev.items_per_order_histogram(shop_orders(spark, data_dir), order_items(spark, data_dir))


def status_revenue_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month and status: revenue and its share of the month."""
    return rev.status_revenue_share_by_month(shop_orders(spark, data_dir), order_items(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers with the highest item revenue."""
    return rev.top_customers_by_revenue(shop_orders(spark, data_dir), order_items(spark, data_dir))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: revenue and its year-to-date running total."""
    return rev.daily_revenue_running_total(shop_orders(spark, data_dir), order_items(spark, data_dir))


def average_order_value_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: orders with items, revenue and average order value."""
    return rev.average_order_value_by_day(shop_orders(spark, data_dir), order_items(spark, data_dir))


def approx_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with sketch-estimated distinct orders."""
    return rev.approx_daily_orders(shop_orders(spark, data_dir), order_items(spark, data_dir))


def daily_revenue_new_york(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with days taken in the America/New_York zone."""
    return rev.daily_revenue(
        shop_orders(spark, data_dir), order_items(spark, data_dir), tz="America/New_York"
    )


def order_items_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Publish the item export with one row per item id, replacing earlier output; returns
    the published table. ``order_items_dedup_report`` also returns the removed row count."""
    return order_items_dedup_report(spark, data_dir, out_dir)[0]


def order_items_dedup_report(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Like ``order_items_dedup`` and also return how many item rows were removed."""
    out = (out_dir or fresh_dir(spark, "order_items")).rstrip("/")
    items = order_items(spark, data_dir)
    sink_parquet(rev.order_items_dedup(items), out, "snappy")
    published = spark.read.parquet(out)
    removed = items.count() - published.count()
    log.info("order_items_dedup removed %d repeated item rows", removed)
    return published, removed


def item_subtotal_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows whose subtotal is not quantity times unit price."""
    return rev.item_subtotal_mismatches(order_items(spark, data_dir))


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and item rows per UTC month and product category."""
    return rev.monthly_revenue_by_category(
        shop_orders(spark, data_dir),
        order_items(spark, data_dir),
        products(spark, data_dir),
        read_table(spark, data_dir, "categories"),
    )


def yearly_revenue_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per UTC year and department."""
    return rev.yearly_revenue_by_department(
        shop_orders(spark, data_dir),
        order_items(spark, data_dir),
        products(spark, data_dir),
        read_table(spark, data_dir, "categories"),
        read_table(spark, data_dir, "departments"),
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The management report: revenue and orders by year, department and order status, with every
    subtotal and the grand total."""
    return rev.revenue_rollup(
        shop_orders(spark, data_dir),
        order_items(spark, data_dir),
        products(spark, data_dir),
        read_table(spark, data_dir, "categories"),
    )


def items_without_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold but missing from the parseable catalogue."""
    return rev.items_without_catalogue(order_items(spark, data_dir), products(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least one percent of all item rows."""
    return rev.approx_top_products(order_items(spark, data_dir))




# --- DuckDB reference SQL ------------------------------------------------------------------

_ITEMS_JOINED = """
    FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id"""
_AMOUNT = "CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2))"
_AMOUNT_OR_ZERO = (
    "CAST(COALESCE(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))), 0) AS DECIMAL(18,2))"
)
_REVENUE_ORDER = (
    "ORDER BY order_date DESC NULLS LAST, order_status NULLS FIRST, "
    "total_amount DESC NULLS LAST, {count} NULLS FIRST"
)

DAILY_REVENUE_SQL = f"""
SELECT order_date, order_status, total_amount, total_orders FROM (
    SELECT CAST(epoch_ms(o.order_date) AS DATE) AS order_date, o.order_status,
           {_AMOUNT} AS total_amount, COUNT(DISTINCT o.order_id) AS total_orders
    {_ITEMS_JOINED}
    GROUP BY 1, 2
) {_REVENUE_ORDER.format(count="total_orders")}
"""

DAILY_REVENUE_NEW_YORK_SQL = f"""
SELECT CAST(timezone('America/New_York', timezone('UTC', epoch_ms(o.order_date))) AS DATE)
           AS order_date,
       o.order_status, {_AMOUNT} AS total_amount, COUNT(DISTINCT o.order_id) AS total_orders
{_ITEMS_JOINED}
GROUP BY 1, 2
"""

DAILY_REVENUE_LINES_SQL = f"""
SELECT order_date, order_status, total_amount, total_lines FROM (
    SELECT CAST(epoch_ms(o.order_date) AS DATE) AS order_date, o.order_status,
           {_AMOUNT} AS total_amount, COUNT(*) AS total_lines
    {_ITEMS_JOINED}
    GROUP BY 1, 2
) {_REVENUE_ORDER.format(count="total_lines")}
"""

DAILY_REVENUE_DECIMAL_SQL = f"""
SELECT CAST(epoch_ms(o.order_date) AS DATE) AS order_formatted_date, o.order_status,
       TRY_CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(10,2))
           AS total_amount,
       COUNT(DISTINCT o.order_id) AS total_orders
{_ITEMS_JOINED}
GROUP BY 1, 2
"""

_CSV_FIELD = (
    "COALESCE(CASE WHEN regexp_matches({c}, '[,\"\\r\\n]') "
    "THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END, '')"
)

REVENUE_CSV_EXPORT_SQL = f"""
SELECT {_CSV_FIELD.format(c="CAST(order_date AS VARCHAR)")} || ',' ||
       {_CSV_FIELD.format(c="order_status")} || ',' ||
       {_CSV_FIELD.format(c="CAST(total_amount AS VARCHAR)")} || ',' ||
       {_CSV_FIELD.format(c="CAST(total_orders AS VARCHAR)")} AS line
FROM ({DAILY_REVENUE_SQL})
"""

REVENUE_PREVIEW_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (
           ORDER BY order_date DESC NULLS LAST, order_status NULLS FIRST,
                    total_amount DESC NULLS LAST, total_orders) AS INTEGER) AS pos,
       order_date, order_status, total_amount, total_orders
FROM ({DAILY_REVENUE_SQL})
QUALIFY pos <= 20
"""

ORDER_ITEM_JOIN_SQL = f"""
SELECT o.order_id, o.order_date, o.order_customer_id, o.order_status,
       i.order_item_id, i.order_item_order_id, i.order_item_product_id, i.order_item_quantity,
       i.order_item_subtotal, i.order_item_product_price
{_ITEMS_JOINED}
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT * FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT * FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_item_order_id)
"""

_PER_ORDER = """
per_order AS (
    SELECT order_item_order_id AS oid, COUNT(*) AS n,
           SUM(CAST(order_item_subtotal AS DECIMAL(18,2))) AS amt
    FROM order_items GROUP BY 1
)"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {_PER_ORDER}
SELECT o.order_customer_id, COUNT(*) AS orders,
       MIN(CAST(epoch_ms(o.order_date) AS DATE)) AS first_order_date,
       MAX(CAST(epoch_ms(o.order_date) AS DATE)) AS last_order_date,
       CAST(COALESCE(SUM(t.n), 0) AS BIGINT) AS items,
       CAST(COALESCE(SUM(t.amt), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders o LEFT JOIN per_order t ON o.order_id = t.oid
WHERE o.order_customer_id IS NOT NULL
GROUP BY 1
"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""
WITH per AS (
    SELECT strftime(epoch_ms(o.order_date), '%Y-%m') AS period,
           i.order_item_product_id AS product_id, {_AMOUNT_OR_ZERO} AS revenue
    {_ITEMS_JOINED}
    WHERE o.order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT period,
       CAST(ROW_NUMBER() OVER (PARTITION BY period ORDER BY revenue DESC, product_id)
            AS INTEGER) AS rank,
       product_id, revenue
FROM per
QUALIFY rank <= 5
"""

ITEMS_PER_ORDER_HISTOGRAM_SQL = f"""
WITH {_PER_ORDER}
SELECT CAST(COALESCE(t.n, 0) AS BIGINT) AS item_rows, COUNT(*) AS orders
FROM shop_orders o LEFT JOIN per_order t ON o.order_id = t.oid
GROUP BY 1
"""

STATUS_REVENUE_SHARE_BY_MONTH_SQL = f"""
WITH per AS (
    SELECT strftime(epoch_ms(o.order_date), '%Y-%m') AS period, o.order_status,
           {_AMOUNT_OR_ZERO} AS revenue
    {_ITEMS_JOINED}
    WHERE o.order_date IS NOT NULL
    GROUP BY 1, 2
), months AS (
    SELECT *, CAST(SUM(revenue) OVER (PARTITION BY period) AS DECIMAL(18,2)) AS month_revenue
    FROM per
)
SELECT period, order_status, revenue, month_revenue,
       CASE WHEN month_revenue <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(month_revenue AS DOUBLE) END AS share
FROM months
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH per AS (
    SELECT o.order_customer_id, {_AMOUNT_OR_ZERO} AS revenue,
           COUNT(DISTINCT o.order_id) AS orders
    {_ITEMS_JOINED}
    WHERE o.order_customer_id IS NOT NULL
    GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, order_customer_id) AS INTEGER) AS rank,
       order_customer_id, revenue, orders
FROM per
QUALIFY rank <= 100
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH per AS (
    SELECT CAST(epoch_ms(o.order_date) AS DATE) AS order_date, {_AMOUNT_OR_ZERO} AS revenue
    {_ITEMS_JOINED}
    WHERE o.order_date IS NOT NULL
    GROUP BY 1
)
SELECT order_date, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS year_to_date
FROM per
"""

AVERAGE_ORDER_VALUE_BY_DAY_SQL = f"""
WITH {_PER_ORDER},
per AS (
    SELECT CAST(epoch_ms(o.order_date) AS DATE) AS order_date, COUNT(*) AS orders,
           CAST(COALESCE(SUM(t.amt), 0) AS DECIMAL(18,2)) AS revenue
    FROM shop_orders o JOIN per_order t ON o.order_id = t.oid
    GROUP BY 1
)
SELECT order_date, orders, revenue,
       {half_up_cents_sql("revenue", "orders")} AS avg_order_value
FROM per
"""

ORDER_ITEMS_DEDUP_SQL = """
SELECT * FROM order_items
QUALIFY ROW_NUMBER() OVER (
    PARTITION BY order_item_id
    ORDER BY order_item_order_id NULLS FIRST, order_item_product_id NULLS FIRST,
             order_item_quantity NULLS FIRST, order_item_subtotal NULLS FIRST,
             order_item_product_price NULLS FIRST) = 1
"""

ITEM_SUBTOTAL_MISMATCHES_SQL = """
SELECT order_item_id, order_item_order_id, order_item_subtotal, expected_subtotal FROM (
    SELECT *, CAST(order_item_quantity * CAST(order_item_product_price AS DECIMAL(18,2))
                   AS DECIMAL(18,2)) AS expected_subtotal
    FROM order_items
)
WHERE order_item_subtotal IS NULL
   OR CAST(order_item_subtotal AS DECIMAL(18,2)) <> expected_subtotal
"""

_CATALOGUE_CATEGORY = f"""
WITH {PRODUCTS_CTE_SQL},
product_category AS (
    SELECT CAST(productID AS BIGINT) AS product_id, CAST(MIN(productCatID) AS BIGINT) AS category_id
    FROM products GROUP BY 1
)"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
{_CATALOGUE_CATEGORY}
SELECT strftime(epoch_ms(o.order_date), '%Y-%m') AS period, pc.category_id, c.category_name,
       {_AMOUNT_OR_ZERO} AS revenue, COUNT(*) AS item_lines
{_ITEMS_JOINED}
LEFT JOIN product_category pc ON pc.product_id = i.order_item_product_id
LEFT JOIN categories c ON c.category_id = pc.category_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""

YEARLY_REVENUE_BY_DEPARTMENT_SQL = f"""
{_CATALOGUE_CATEGORY}
SELECT CAST(year(epoch_ms(o.order_date)) AS INTEGER) AS year, c.category_department_id AS department_id,
       d.department_name, {_AMOUNT_OR_ZERO} AS revenue, COUNT(DISTINCT o.order_id) AS orders
{_ITEMS_JOINED}
LEFT JOIN product_category pc ON pc.product_id = i.order_item_product_id
LEFT JOIN categories c ON c.category_id = pc.category_id
LEFT JOIN departments d ON d.department_id = c.category_department_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""

REVENUE_ROLLUP_SQL = f"""
{_CATALOGUE_CATEGORY},
sold AS (
    SELECT CAST(year(epoch_ms(o.order_date)) AS INTEGER) AS year, o.order_status, o.order_id,
           c.category_department_id AS department_id, i.order_item_subtotal
    {_ITEMS_JOINED}
    LEFT JOIN product_category pc ON pc.product_id = i.order_item_product_id
    LEFT JOIN categories c ON c.category_id = pc.category_id
)
SELECT GROUPING(year) = 0 AS by_year, GROUPING(department_id) = 0 AS by_department,
       GROUPING(order_status) = 0 AS by_status, year, department_id, order_status,
       {_AMOUNT_OR_ZERO} AS revenue, COUNT(DISTINCT order_id) AS orders
FROM sold AS i GROUP BY CUBE (year, department_id, order_status)
"""

ITEMS_WITHOUT_CATALOGUE_SQL = f"""
WITH {PRODUCTS_CTE_SQL}
SELECT i.order_item_product_id, COUNT(*) AS item_rows, {_AMOUNT_OR_ZERO} AS subtotal
FROM order_items i
WHERE i.order_item_product_id NOT IN (SELECT CAST(productID AS BIGINT) FROM products)
GROUP BY 1
"""


def fraud_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud risk of every order not marked SUSPECTED_FRAUD, learned from those marked."""
    from storelens.operators.models import fraud_risk_scores as score

    return score(shop_orders(spark, data_dir), order_items(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 28 days of daily revenue per order status."""
    from storelens.operators.models import daily_revenue_forecast as forecast

    return forecast(shop_orders(spark, data_dir), order_items(spark, data_dir))
