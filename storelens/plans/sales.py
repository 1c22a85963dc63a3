"""Jobs over the items sold: the sales table, products bought together, customer loyalty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import epoch_ms_to_date, year_month_key
from storelens.operators import sales as ops
from storelens.operators.revenue import ITEM_COLUMNS, order_items_dedup
from storelens.plans.inputs import DECIMAL_TEXT_SQL, INT_TEXT_SQL, order_items, shop_orders
from storelens.sinks.writers import sink_parquet
from storelens.sources.products_text import parse_product_text
from storelens.sources.tables import read_table
from storelens.workspace import fresh_dir, shared_dir


def sales_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sales table behind shop analysis: one row per item sold, with its order and the
    catalogue price, category and department valid when it was ordered.

    Written below ``out_dir``, replacing earlier output: ``sales/`` divided by order month,
    ``unknown_orders/`` with the items whose order is missing, and ``rejected_listings/`` with
    the catalogue lines that cannot be parsed and the reason. Returns the written sales."""
    out = (out_dir or fresh_dir(spark, "sales_table")).rstrip("/")
    shared_dir(spark)
    listings = parse_product_text(read_table(spark, data_dir, "product_listings")).select(
        "listing_id",
        "listed_at",
        F.col("productID").cast("bigint").alias("product_id"),
        F.col("productCatID").cast("bigint").alias("category_id"),
        F.col("price_exact").alias("list_price"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
    )
    # Both tables feed the sales and a quarantine; each is read and computed once.
    listings = listings.checkpoint()
    orders = shop_orders(spark, data_dir).select("order_id", "order_date", "order_status")
    items = order_items_dedup(order_items(spark, data_dir))
    items = items.join(orders, items["order_item_order_id"] == orders["order_id"], "left").checkpoint()

    rejected = listings.filter("reason IS NOT NULL").select("listing_id", "listed_at", "value", "reason")
    sink_parquet(rejected, f"{out}/rejected_listings")
    sink_parquet(items.filter("order_id IS NULL").select(*ITEM_COLUMNS), f"{out}/unknown_orders")
    sales = ops.sales_table(
        items.filter("order_id IS NOT NULL"),
        listings.filter("reason IS NULL"),
        read_table(spark, data_dir, "categories"),
    )
    # Few files per month, and several tasks for a large one.
    monthly = sales.withColumn("order_month", year_month_key("order_date")).hint("rebalance", "order_month")
    monthly.write.mode("overwrite").partitionBy("order_month").parquet(f"{out}/sales")
    return spark.read.schema(monthly.schema).parquet(f"{out}/sales").select(*ops.SALES_COLUMNS)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the five others most often on the same order, for suggestions in the
    shop."""
    return ops.products_bought_together(order_items(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase, the share of those customers who order again in each later
    month, to judge customer loyalty."""
    return ops.customer_retention(shop_orders(spark, data_dir))


# --- DuckDB reference SQL ------------------------------------------------------------------

SALES_TABLE_SQL = f"""
WITH split AS (
    SELECT *, string_split(regexp_replace(value, '\\r$', ''), '|') AS f FROM product_listings
),
listings AS (
    SELECT listing_id, listed_at, CAST(trim(f[1]) AS BIGINT) AS product_id,
           CAST(trim(f[2]) AS BIGINT) AS category_id, CAST(trim(f[5]) AS DECIMAL(18,2)) AS list_price
    FROM split
    WHERE len(f) >= 6 AND {INT_TEXT_SQL.format(f="f[1]", t="INTEGER")}
      AND {INT_TEXT_SQL.format(f="f[2]", t="INTEGER")} AND {DECIMAL_TEXT_SQL}
),
items AS (SELECT DISTINCT * FROM order_items),
valid AS (
    SELECT i.order_item_id, arg_max(l, (l.listed_at, l.listing_id)) AS l
    FROM items i JOIN shop_orders o ON o.order_id = i.order_item_order_id
    JOIN listings l ON l.product_id = i.order_item_product_id AND l.listed_at <= o.order_date
    GROUP BY 1
)
SELECT i.order_item_id, o.order_id, i.order_item_product_id AS product_id,
       i.order_item_quantity AS quantity, CAST(i.order_item_subtotal AS DECIMAL(18,2)) AS subtotal,
       CAST(epoch_ms(o.order_date) AS DATE) AS order_date, o.order_status,
       v.l.list_price AS list_price, v.l.category_id AS category_id,
       c.category_department_id AS department_id
FROM items i JOIN shop_orders o ON o.order_id = i.order_item_order_id
LEFT JOIN valid v ON v.order_item_id = i.order_item_id
LEFT JOIN categories c ON c.category_id = v.l.category_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
    SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_items
    WHERE order_item_order_id IS NOT NULL AND order_item_product_id IS NOT NULL
),
n AS (SELECT p, COUNT(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.p AS product_id, b.p AS other_product_id, COUNT(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.o = b.o AND a.p <> b.p GROUP BY 1, 2
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id
                                 ORDER BY orders_together DESC, other_product_id) AS pos
    FROM pairs
)
SELECT product_id, pos, other_product_id, orders_together,
       orders_together * (SELECT COUNT(DISTINCT order_item_order_id) FROM order_items)
         / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM ranked JOIN n a ON a.p = product_id JOIN n b ON b.p = other_product_id
WHERE pos <= 5
"""

CUSTOMER_RETENTION_SQL = """
WITH months AS (
    SELECT DISTINCT order_customer_id AS c, date_trunc('month', epoch_ms(order_date)) AS m
    FROM shop_orders WHERE order_customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (SELECT c, MIN(m) AS f FROM months GROUP BY 1),
sizes AS (SELECT f, COUNT(*) AS customers FROM firsts GROUP BY 1),
grid AS (
    SELECT f, customers, unnest(generate_series(f, (SELECT MAX(m) FROM months), INTERVAL 1 MONTH)) AS m
    FROM sizes
)
SELECT strftime(g.f, '%Y-%m') AS cohort, datediff('month', g.f, g.m) AS months_after, g.customers,
       COUNT(a.c) AS active, COUNT(a.c) / g.customers AS retention
FROM grid g LEFT JOIN (SELECT * FROM months JOIN firsts USING (c)) a ON a.f = g.f AND a.m = g.m
GROUP BY g.f, g.m, g.customers
"""
