"""Operators on what was sold: with the catalogue of its day, together with what, and to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.dates import epoch_ms_to_date
from storelens.functions.money import money
from storelens.operators.ordered import running_aggregate
from storelens.workspace import shared_dir

DAY_MS = 24 * 60 * 60 * 1000
SALES_COLUMNS = [
    "order_item_id", "order_id", "product_id", "quantity", "subtotal", "order_date",
    "order_status", "list_price", "category_id", "department_id",
]


def listed_at_order_time(sold: DataFrame, listings: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """``sold`` (``product_id``, ``order_date`` in epoch ms, ...) with ``list_price`` and
    ``category_id`` of the product's latest listing that is not younger than the order.

    ``listings`` holds ``product_id, listing_id, listed_at, list_price, category_id``; of
    listings made at the same time the greatest ``listing_id`` counts. Both are null where the
    order time is null or no listing is old enough; listings without a time never match.

    Orders and listings are laid on one time line per product and the latest listing is carried
    along it. The line is cut into buckets of ``bucket_ms``, so that a product on a large share
    of all orders is spread over as many tasks as it was sold on days.
    """
    state = F.struct("listed_at", "listing_id", "list_price", "category_id")
    # Doubled times leave room to put a listing before an order of the same millisecond.
    listed = listings.filter("listed_at IS NOT NULL AND product_id IS NOT NULL").select(
        "product_id", (F.col("listed_at") * 2).alias("_at"), state.alias("_state")
    )
    asked = sold.select("*", (F.col("order_date") * 2 + 1).alias("_at"), F.lit(True).alias("_sold"))
    line = asked.unionByName(listed, allowMissingColumns=True)
    latest = running_aggregate(
        line, ["product_id"], "_at", F.col("_state"), "max", "_latest", bucket=2 * bucket_ms
    )
    return latest.filter("_sold").select(
        *[F.col(c) for c in sold.columns],
        F.col("_latest.list_price").alias("list_price"),
        F.col("_latest.category_id").alias("category_id"),
    )


def sales_table(sold: DataFrame, listings: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per item sold: its order, and the price, category and department that the
    catalogue gave its product at that time. ``sold`` holds item and order columns of the
    exports."""
    items = sold.select(
        "order_item_id",
        "order_id",
        F.col("order_item_product_id").alias("product_id"),
        F.col("order_item_quantity").alias("quantity"),
        money("order_item_subtotal").alias("subtotal"),
        "order_date",
        "order_status",
    )
    # The category list is a small lookup table of fixed size.
    departments = F.broadcast(
        categories.select("category_id", F.col("category_department_id").alias("department_id"))
    )
    return (
        listed_at_order_time(items, listings)
        .join(departments, "category_id", "left")
        .withColumn("order_date", epoch_ms_to_date("order_date"))
        .select(*SALES_COLUMNS)
    )


def products_bought_together(items: DataFrame, k: int = 5, large_order: int = 1_000) -> DataFrame:
    """For each product the ``k`` others on most of the same orders: ``product_id, pos,
    other_product_id, orders_together, lift``; ties go to the lower product id.

    ``lift`` compares ``orders_together`` with what independent purchases would give. A product
    counts once per order, whatever the rows and quantities; rows without an order or a product
    pair with nothing.

    Each pair is counted in one direction only and combined before the shuffle. The pairs of an
    order with more than ``large_order`` products are built by several tasks. What each order
    holds is checkpointed, as pairs and product counts both start there.
    """
    shared_dir(items.sparkSession)
    orders = items.select(F.col("order_item_order_id").alias("order_id")).dropna()
    baskets = (
        items.select(
            F.col("order_item_order_id").alias("order_id"),
            F.col("order_item_product_id").alias("product_id"),
        )
        .dropna()
        # One exchange by order serves both the distinct rows and the sizes.
        .repartition("order_id")
        .distinct()
        .withColumn("size", F.count("*").over(Window.partitionBy("order_id")))
        .checkpoint()
    )

    def pairs(rows: DataFrame, keys: list[str], others: DataFrame) -> DataFrame:
        others = others.select(*keys, F.col("product_id").alias("other_product_id"))
        return rows.join(others, keys).filter("product_id < other_product_id").select(
            "product_id", "other_product_id"
        )

    usual, large = baskets.filter(F.col("size") <= large_order), baskets.filter(F.col("size") > large_order)
    parts = F.ceil(F.col("size") / large_order)
    dealt = large.withColumn("part", F.pmod(F.xxhash64("product_id"), parts))
    copied = large.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    found = pairs(usual, ["order_id"], usual).unionByName(
        pairs(dealt, ["order_id", "part"], copied)
    )
    together = found.groupBy("product_id", "other_product_id").agg(
        F.count("*").alias("orders_together")
    )
    one, other = F.col("product_id"), F.col("other_product_id")
    directions = F.array(
        F.struct(one.alias("product_id"), other.alias("other_product_id")),
        F.struct(other.alias("product_id"), one.alias("other_product_id")),
    )
    both = together.select(F.inline(directions), "orders_together")
    rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    )
    top = both.withColumn("pos", rank).filter(F.col("pos") <= k)
    on_orders = baskets.groupBy("product_id").agg(F.count("*").cast("double").alias("n"))
    of_other = on_orders.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("m"))
    all_orders = orders.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together") * all_orders / (F.col("n") * F.col("m"))
    return (
        top.join(on_orders, "product_id")
        .join(of_other, "other_product_id")
        .select("product_id", "pos", "other_product_id", "orders_together", lift.alias("lift"))
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of a first order (``cohort``) and each month since, also those in which nobody
    ordered: ``months_after``, ``customers`` of the cohort, those ``active`` in that month and
    their share, ``retention``. Orders without a customer or a date don't count.

    A customer is one set of months, however many orders they place; all else is one row per
    pair of months at most.
    """
    date = epoch_ms_to_date("order_date")
    months = orders.filter("order_customer_id IS NOT NULL AND order_date IS NOT NULL").select(
        "order_customer_id", (F.year(date) * 12 + F.month(date) - 1).alias("month")
    )
    customers = months.groupBy("order_customer_id").agg(F.collect_set("month").alias("months"))
    active = (
        customers.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
        .groupBy("first", "month")
        .agg(F.count("*").alias("active"))
    )
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "active")))
    last = months.agg(F.max("month")).scalar()
    grid = active.groupBy("first").agg(by_month.alias("active")).select(
        "first", "active", F.explode(F.sequence("first", last)).alias("month")
    )
    size, now = F.col("active")[F.col("first")], F.coalesce(F.col("active")[F.col("month")], F.lit(0))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return grid.select(
        cohort.alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_after"),
        size.alias("customers"),
        now.alias("active"),
        (now / size).alias("retention"),
    )
