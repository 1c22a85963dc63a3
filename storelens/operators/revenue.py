"""Revenue reports over the typed order export and the item export.

Shared plan shape: items are first summed per order (a map-side-combined aggregation keyed by
order id), then joined one-to-one to the orders. Order ids are unique in the order export, so
every report keyed by something an order determines (its day, month, status, customer) counts
orders with a plain ``count`` instead of a distinct aggregation, and the join moves one row per
order instead of one per item. Reports keyed by product aggregate to (period, product) before
touching the catalogue, so one very popular product never lands in a single join task.

Money is summed as ``DECIMAL(18,2)`` (see ``storelens.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.dates import epoch_ms_to_date, year_month_key
from storelens.functions.money import MONEY, money
from storelens.sinks.writers import text_to_lines
from storelens.workspace import shared_dir

ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]
ITEM_COLUMNS = [
    "order_item_id",
    "order_item_order_id",
    "order_item_product_id",
    "order_item_quantity",
    "order_item_subtotal",
    "order_item_product_price",
]


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _sum_money(c: Column | str) -> Column:
    return F.sum(money(c)).cast(MONEY)


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join of orders to their item rows; unmatched rows on either side drop out."""
    return orders.join(items, orders["order_id"] == items["order_item_order_id"], "inner")


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order id of the item export: ``amount`` (null if every subtotal is null) and
    ``lines`` (item rows, repeats and null subtotals included)."""
    return items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        _sum_money("order_item_subtotal").alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )


def orders_with_totals(orders: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Orders joined to their per-order item totals (``amount``, ``lines``)."""
    return orders.join(order_item_totals(items), "order_id", how)


def _by_day_and_status(orders: DataFrame, items: DataFrame, tz: str) -> DataFrame:
    j = orders_with_totals(orders.select("order_id", "order_date", "order_status"), items)
    return j.groupBy(
        epoch_ms_to_date("order_date", tz).alias("order_date"), "order_status"
    ).agg(
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("lines").alias("total_lines"),
    )


def sort_revenue(df: DataFrame, date_col: str = "order_date", count_col: str = "total_orders"):
    """Newest day first, then status, larger amount, fewer orders."""
    return df.orderBy(
        F.col(date_col).desc(), F.col("order_status"), F.col("total_amount").desc(),
        F.col(count_col),
    )


def daily_revenue(orders: DataFrame, items: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per calendar day (in ``tz``) and status: revenue and distinct orders, sorted."""
    g = _by_day_and_status(orders, items, tz).select(
        "order_date", "order_status", "total_amount", "total_orders"
    )
    return sort_revenue(g)


def daily_revenue_lines(orders: DataFrame, items: DataFrame, tz: str = "UTC") -> DataFrame:
    """As ``daily_revenue`` but counting joined item rows instead of orders."""
    g = _by_day_and_status(orders, items, tz).select(
        "order_date", "order_status", "total_amount", "total_lines"
    )
    return sort_revenue(g, count_col="total_lines")


DAILY_REVENUE_DECIMAL_QUERY = """
SELECT d.order_formatted_date,
       d.order_status,
       try_cast(sum(d.amount) AS DECIMAL(10,2)) AS total_amount,
       count(*) AS total_orders
FROM (
    SELECT date_from_unix_date(CAST(floor(o.order_date / 86400000) AS INT)) AS order_formatted_date,
           o.order_status,
           t.amount
    FROM {orders} o
    JOIN (SELECT order_item_order_id AS order_id,
                 sum(CAST(order_item_subtotal AS DECIMAL(18,2))) AS amount
          FROM {items}
          GROUP BY order_item_order_id) t
      ON o.order_id = t.order_id
) d
GROUP BY d.order_formatted_date, d.order_status
ORDER BY order_formatted_date DESC, order_status, total_amount DESC, total_orders
"""


def daily_revenue_decimal(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The daily revenue report in Spark SQL, total narrowed to ``DECIMAL(10,2)``
    (null when it does not fit)."""
    spark = orders.sparkSession
    return spark.sql(DAILY_REVENUE_DECIMAL_QUERY, orders=orders, items=items)


def revenue_preview(orders: DataFrame, items: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the sorted daily revenue report, numbered by ``pos``."""
    top = daily_revenue(orders, items).limit(n)
    w = Window.orderBy(
        F.col("order_date").desc(), F.col("order_status"), F.col("total_amount").desc(),
        F.col("total_orders"),
    )
    return top.select(F.row_number().over(w).alias("pos"), "*").orderBy("pos")


def daily_revenue_csv_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The daily revenue report rendered as headerless comma-delimited ``line`` values."""
    return text_to_lines(daily_revenue(orders, items))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose id appears on no item row."""
    ids = items.select(F.col("order_item_order_id").alias("order_id"))
    return orders.join(ids, "order_id", "left_anti").select(*ORDER_COLUMNS)


def orphan_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows whose order id is not in the order export."""
    ids = orders.select(F.col("order_id").alias("order_item_order_id"))
    return items.join(ids, "order_item_order_id", "left_anti").select(*ITEM_COLUMNS)


def order_item_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every (order, item row) pair with all ten columns."""
    return join_order_items(orders, items).select(*ORDER_COLUMNS, *ITEM_COLUMNS)


def customer_order_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order day, item rows and item revenue."""
    j = orders_with_totals(
        orders.filter(F.col("order_customer_id").isNotNull()).select(
            "order_id", "order_customer_id", "order_date"
        ),
        items,
        "left",
    )
    day = epoch_ms_to_date("order_date")
    return j.groupBy("order_customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(day).alias("first_order_date"),
        F.max(day).alias("last_order_date"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("revenue"),
    )


def _items_with_order(orders: DataFrame, items: DataFrame, *order_cols: str) -> DataFrame:
    o = orders.select("order_id", *order_cols)
    return items.join(o, items["order_item_order_id"] == o["order_id"], "inner")


def top_products_by_month(orders: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC month the ``k`` products with the highest revenue (ties: lower id first)."""
    j = _items_with_order(orders.filter(F.col("order_date").isNotNull()), items, "order_date")
    per = j.groupBy(
        year_month_key(epoch_ms_to_date("order_date")).alias("period"),
        F.col("order_item_product_id").alias("product_id"),
    ).agg(F.coalesce(_sum_money("order_item_subtotal"), _zero()).alias("revenue"))
    w = Window.partitionBy("period").orderBy(F.col("revenue").desc(), F.col("product_id"))
    ranked = per.select("period", F.row_number().over(w).alias("rank"), "product_id", "revenue")
    return ranked.filter(F.col("rank") <= k)


def items_per_order_histogram(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2, ... item rows."""
    j = orders_with_totals(orders.select("order_id"), items, "left")
    return j.groupBy(F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("item_rows")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def status_revenue_share_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per UTC month and status: revenue, the month's revenue and the status's share."""
    j = orders_with_totals(
        orders.filter(F.col("order_date").isNotNull()).select(
            "order_id", "order_date", "order_status"
        ),
        items,
    )
    per = j.groupBy(
        year_month_key(epoch_ms_to_date("order_date")).alias("period"), "order_status"
    ).agg(F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("revenue"))
    month = F.sum("revenue").over(Window.partitionBy("period")).cast(MONEY)
    per = per.withColumn("month_revenue", month)
    share = F.when(
        F.col("month_revenue") != 0,
        F.col("revenue").cast("double") / F.col("month_revenue").cast("double"),
    )
    return per.select("period", "order_status", "revenue", "month_revenue", share.alias("share"))


def top_customers_by_revenue(orders: DataFrame, items: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest item revenue, ranked 1..n."""
    j = orders_with_totals(
        orders.filter(F.col("order_customer_id").isNotNull()).select(
            "order_id", "order_customer_id"
        ),
        items,
    )
    per = j.groupBy("order_customer_id").agg(
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )
    order = [F.col("revenue").desc(), F.col("order_customer_id")]
    top = per.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "order_customer_id", "revenue", "orders",
    )


def daily_revenue_running_total(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per UTC day: revenue, and its running total since the start of the calendar year."""
    j = orders_with_totals(
        orders.filter(F.col("order_date").isNotNull()).select("order_id", "order_date"), items
    )
    per = j.groupBy(epoch_ms_to_date("order_date").alias("order_date")).agg(
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("revenue")
    )
    w = Window.partitionBy(F.year("order_date")).orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per.select("order_date", "revenue", F.sum("revenue").over(w).cast(MONEY).alias(
        "year_to_date"
    ))


def average_order_value_by_day(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per UTC day: orders with items, their revenue and the average revenue per order."""
    j = orders_with_totals(orders.select("order_id", "order_date"), items)
    per = j.groupBy(epoch_ms_to_date("order_date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("revenue"),
    )
    avg = F.round(F.col("revenue") / F.col("orders").cast("decimal(20,0)"), 2).cast(MONEY)
    return per.select("order_date", "orders", "revenue", avg.alias("avg_order_value"))


def approx_daily_orders(orders: DataFrame, items: DataFrame, lg_k: int = 14) -> DataFrame:
    """Daily revenue with the distinct order count estimated by an HLL sketch.

    One shuffle of bounded-size sketches per (day, status) instead of the exact report's
    per-order pre-aggregation. The DataSketches HLL keeps exact hash lists while a group is
    small and switches to 2^lg_k registers (relative error about 1.04 / 2^(lg_k/2), 0.8% at
    14) when it grows.
    """
    j = _items_with_order(orders, items, "order_date", "order_status")
    return j.groupBy(epoch_ms_to_date("order_date").alias("order_date"), "order_status").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k))
        .cast("double")
        .alias("orders_estimate"),
        _sum_money("order_item_subtotal").alias("total_amount"),
    )


def order_items_dedup(items: DataFrame) -> DataFrame:
    """One row per item id; among differing copies, the least by the remaining columns
    (nulls smallest)."""
    rest = ITEM_COLUMNS[1:]
    best = F.min(F.struct(*[F.col(c) for c in rest])).alias("_best")
    return items.groupBy("order_item_id").agg(best).select(
        "order_item_id", *[F.col(f"_best.{c}").alias(c) for c in rest]
    )


def item_subtotal_mismatches(items: DataFrame) -> DataFrame:
    """Item rows whose subtotal is null or differs from quantity x unit price (2 places)."""
    expected = (F.col("order_item_quantity") * money("order_item_product_price")).cast(MONEY)
    return items.select(
        "order_item_id", "order_item_order_id", "order_item_subtotal",
        expected.alias("expected_subtotal"),
    ).filter(
        F.col("order_item_subtotal").isNull()
        | (money("order_item_subtotal") != F.col("expected_subtotal"))
    )


def _product_category(products: DataFrame) -> DataFrame:
    """A product's category: the least category id over its accepted catalogue lines."""
    return products.groupBy(F.col("productID").cast("bigint").alias("product_id")).agg(
        F.min("productCatID").cast("bigint").alias("category_id")
    )


def monthly_revenue_by_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Revenue and item rows per UTC month and product category."""
    j = _items_with_order(orders.filter(F.col("order_date").isNotNull()), items, "order_date")
    per_product = j.groupBy(
        year_month_key(epoch_ms_to_date("order_date")).alias("period"),
        F.col("order_item_product_id").alias("product_id"),
    ).agg(
        _sum_money("order_item_subtotal").alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )
    with_cat = per_product.join(_product_category(products), "product_id", "left")
    # The category list is a small lookup table of fixed size.
    cats = F.broadcast(categories.select("category_id", "category_name"))
    per_cat = with_cat.groupBy("period", "category_id").agg(
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("revenue"),
        F.sum("lines").alias("item_lines"),
    )
    return per_cat.join(cats, "category_id", "left").select(
        "period", "category_id", "category_name", "revenue", "item_lines"
    )


#: Keys over which the order rows of one product are dealt before the product join.
PRODUCT_SALTS = 16


def yearly_revenue_by_department(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Revenue and distinct orders per UTC year and department (product -> category ->
    department)."""
    j = _items_with_order(orders.filter(F.col("order_date").isNotNull()), items, "order_date")
    # Sum per (order, product) first: the product join then sees one row per pair, and the
    # distinct order count below works on (year, department, order) keys, not on products.
    per_pair = j.groupBy(
        F.year(epoch_ms_to_date("order_date")).alias("year"),
        "order_id",
        F.col("order_item_product_id").alias("product_id"),
    ).agg(_sum_money("order_item_subtotal").alias("amount"))
    depts = departments.select("department_id", "department_name")
    # Joined first, so that a category of an unknown department counts as unknown.
    dept_of_cat = categories.select(
        "category_id", F.col("category_department_id").alias("department_id")
    ).join(depts, "department_id")
    # One product may be on a large share of all orders: its rows are dealt over several keys.
    spread = F.sequence(F.lit(0), F.lit(PRODUCT_SALTS - 1))
    product_dept = (
        _product_category(products)
        .join(dept_of_cat, "category_id")
        .select("product_id", "department_id", F.explode(spread).alias("salt"))
    )
    salted = per_pair.withColumn("salt", F.pmod(F.hash("order_id"), F.lit(PRODUCT_SALTS)))
    with_dept = salted.join(product_dept, ["product_id", "salt"], "left")
    per_dept = with_dept.groupBy("year", "department_id").agg(
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
    )
    return per_dept.join(depts, "department_id", "left").select(
        F.col("year").cast("int").alias("year"), "department_id", "department_name", "revenue",
        "orders",
    )


def revenue_rollup(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Revenue and distinct orders by every subset of UTC year, department and order status, with
    all subtotals and the grand total. ``by_year``, ``by_department`` and ``by_status`` tell which
    columns a row is grouped by; the others are null. Unknown years, departments and statuses form
    groups of their own.

    The subtotals are built from one small table. An order has one year and status but maybe
    several departments, so that table counts it twice: in each of its departments, and in only
    one of them for the totals over departments.
    """
    department = _product_category(products).join(
        categories.select("category_id", F.col("category_department_id").alias("department_id")),
        "category_id",
    )
    # Summed per order and product first; a product on many orders is dealt over several keys.
    per_pair = items.groupBy(
        F.col("order_item_order_id").alias("order_id"),
        F.col("order_item_product_id").alias("product_id"),
    ).agg(_sum_money("order_item_subtotal").alias("amount"))
    spread = F.sequence(F.lit(0), F.lit(PRODUCT_SALTS - 1))
    dealt = department.select("product_id", "department_id", F.explode(spread).alias("salt"))
    salted = per_pair.withColumn("salt", F.pmod(F.hash("order_id"), F.lit(PRODUCT_SALTS)))
    per_department = (
        salted.join(dealt, ["product_id", "salt"], "left")
        .groupBy("order_id", "department_id")
        .agg(F.sum("amount").alias("amount"))
    )
    one = F.row_number().over(Window.partitionBy("order_id").orderBy("department_id")) == 1
    year = F.year(epoch_ms_to_date("order_date")).alias("year")
    parts = (
        orders.select("order_id", year, "order_status")
        .join(per_department.withColumn("one", one), "order_id")
        .groupBy("year", "department_id", "order_status")
        .agg(
            F.sum("amount").alias("amount"),
            F.count(F.lit(1)).alias("in_department"),
            F.count_if("one").alias("in_total"),
        )
    )
    by = {"by_year": "year", "by_department": "department_id", "by_status": "order_status"}
    flags = [(F.grouping(column) == 0).alias(flag) for flag, column in by.items()]
    return (
        parts.cube(*by.values())
        .agg(
            *flags,
            F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("revenue"),
            F.sum("in_department").alias("in_department"),
            F.sum("in_total").alias("in_total"),
        )
        # Without any order there is no grand total either.
        .filter("in_total IS NOT NULL")
        .select(
            *by,
            *by.values(),
            "revenue",
            F.when(F.col("by_department"), F.col("in_department")).otherwise(F.col("in_total")).alias("orders"),
        )
    )


def items_without_catalogue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold on item rows that have no accepted catalogue line."""
    per_product = items.groupBy("order_item_product_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.coalesce(_sum_money("order_item_subtotal"), _zero()).alias("subtotal"),
    )
    known = products.select(F.col("productID").cast("bigint").alias("order_item_product_id"))
    return per_product.join(known, "order_item_product_id", "left_anti")


def approx_top_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all item rows, with their row counts.

    One pass over the items: counts per product are combined map-side (so a product on a
    tenth of all rows costs no more than any other) and checkpointed, one row per product, to
    the shared folder. The row total is then summed from those counts. Counts are exact,
    which meets any error bound asked of an estimate.
    """
    shared_dir(items.sparkSession)
    counts = (
        items.groupBy("order_item_product_id")
        .agg(F.count(F.lit(1)).alias("rows_estimate"))
        .checkpoint(eager=True)
    )
    total = counts.agg(F.sum("rows_estimate")).first()[0] or 0
    return counts.filter(F.col("rows_estimate") >= F.lit(share * total))
