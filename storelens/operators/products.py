"""Catalogue reports over accepted product lines (see ``storelens.sources.products_text``).

Prices are compared, summed and averaged as the exact two-place decimals written in the
catalogue (``price_exact``); the 32-bit float ``productPrice`` is only reported. Averages are
rounded half-up on the exact decimal, so they do not depend on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.money import half_up_mean
from storelens.operators.ordered import following_value
from storelens.sources.products_text import PRODUCT_COLUMNS

#: About three months.
HISTORY_BUCKET_MS = 90 * 24 * 60 * 60 * 1000


def filter_price_below(products: DataFrame, limit: float = 100) -> DataFrame:
    """Products priced strictly below ``limit`` (negative prices pass)."""
    return products.filter(F.col("price_exact") < F.lit(limit))


def products_below_price(products: DataFrame, limit: float = 100) -> DataFrame:
    """Accepted catalogue lines priced strictly below ``limit``, in the six-field schema."""
    return filter_price_below(products, limit).select(*PRODUCT_COLUMNS)


def category_price_stats(products: DataFrame, limit: float = 100) -> DataFrame:
    """Per category, of products below ``limit``: highest and lowest price, distinct
    products and the average price over lines, rounded half-up to two places."""
    kept = filter_price_below(products, limit)
    return (
        kept.groupBy("productCatID")
        .agg(
            F.max("productPrice").alias("max_price"),
            F.countDistinct("productID").alias("tot_products"),
            half_up_mean("price_exact").cast("double").alias("avg_price"),
            F.min("productPrice").alias("min_price"),
        )
        .orderBy("productCatID")
    )


CATEGORY_PRICE_STATS_QUERY = """
SELECT productCatID,
       max(productPrice) AS maximum_price,
       count(DISTINCT productID) AS total_products,
       CAST(round(sum(price_exact) / count(*), 2) AS DECIMAL(10,2)) AS average_price,
       min(productPrice) AS minimum_price
FROM {products}
WHERE price_exact < :limit
GROUP BY productCatID
ORDER BY productCatID
"""


def category_price_stats_decimal(products: DataFrame, limit: float = 100) -> DataFrame:
    """``category_price_stats`` in Spark SQL, the average as ``DECIMAL(10,2)``."""
    spark = products.sparkSession
    return spark.sql(CATEGORY_PRICE_STATS_QUERY, args={"limit": limit}, products=products)


def category_price_stats_rows(products: DataFrame, limit: float = 100) -> DataFrame:
    """Per category, of products below ``limit``: true extremes, the number of lines and the
    exact mean price (decimal sum over line count) as a double."""
    kept = filter_price_below(products, limit)
    return (
        kept.groupBy("productCatID")
        .agg(
            F.max("productPrice").alias("max_price"),
            F.count(F.lit(1)).alias("tot_products"),
            (F.sum("price_exact").cast("double") / F.count(F.lit(1))).alias("avg_price"),
            F.min("productPrice").alias("min_price"),
        )
        .orderBy("productCatID")
    )


def product_price_conflicts(products: DataFrame) -> DataFrame:
    """Products whose accepted lines carry two or more different prices."""
    return (
        products.groupBy("productID")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.array_sort(F.collect_set("price_exact")).alias("prices"),
        )
        .filter(F.size("prices") >= 2)
    )


def product_catalogue_latest(products: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per product: its last accepted listing by ``order_cols`` (the listing position,
    e.g. source file and row index), so a product listed again at a new price shows the new
    price. A map-side-combinable ``max_by`` rather than a sort of each product's lines."""
    position = F.struct(*[F.col(c) for c in order_cols])
    latest = F.max_by(F.struct(*[F.col(c) for c in PRODUCT_COLUMNS]), position).alias("_row")
    return (
        products.groupBy("productID")
        .agg(latest, F.count(F.lit(1)).alias("listings"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in PRODUCT_COLUMNS], "listings")
    )


def approx_price_quantiles_by_category(
    products: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per category: accepted lines and the estimated 50th, 90th and 99th percentile price.

    ``percentile_approx`` keeps a bounded-size summary per category and merges summaries
    across partitions; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("productPrice", [0.5, 0.9, 0.99], accuracy)
    return (
        products.groupBy("productCatID")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "productCatID",
            "n",
            F.col("_q")[0].cast("float").alias("p50"),
            F.col("_q")[1].cast("float").alias("p90"),
            F.col("_q")[2].cast("float").alias("p99"),
        )
    )


def price_history(listings: DataFrame, bucket_ms: int = HISTORY_BUCKET_MS) -> DataFrame:
    """Which price of a product was valid from when to when: ``productID, valid_from, valid_to,
    price``, from rows of ``productID, listed_at, listing_id, price``.

    Of listings made at the same time the greatest ``listing_id`` counts. A listing that repeats
    the current price starts no new period; the last period has no end. A product's listings are
    followed in buckets of time, so a product with very many of them is spread over tasks.
    """
    listed = listings.groupBy("productID", "listed_at").agg(F.max_by("price", "listing_id").alias("price"))
    # Along times turned round, the row that follows is the listing before.
    turned = listed.withColumn("_back", -F.col("listed_at"))
    compared = following_value(turned, ["productID"], "_back", F.col("price"), "_before", bucket_ms)
    starts = compared.filter(~F.col("price").eqNullSafe(F.col("_before"))).select(
        "productID", F.col("listed_at").alias("valid_from"), "price"
    )
    periods = following_value(
        starts, ["productID"], "valid_from", F.col("valid_from"), "valid_to", bucket_ms
    )
    return periods.select("productID", "valid_from", "valid_to", "price")
