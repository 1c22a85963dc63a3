"""The price history of every product, kept up to date while listings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.operators.products import price_history
from storelens.sources.products_text import parse_product_text
from storelens.streaming.batches import computed_once, read_batches, trigger_options, write_batch

LISTED = "productID INT, listed_at BIGINT, listing_id BIGINT, price DECIMAL(18,2)"
HISTORY = "productID INT, valid_from BIGINT, valid_to BIGINT, price DECIMAL(18,2)"
REJECTED = "listing_id BIGINT, listed_at BIGINT, value STRING, reason STRING"


def start_price_history(
    listings: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    parts: int = 64,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start merging a stream of catalogue listings (``listing_id, listed_at, value``), late ones
    included, into the price history below ``out_dir``.

    Products are dealt over ``parts`` partitions, which has to stay the same for one ``out_dir``.
    Each batch adds its listings to ``listings/`` and rewrites the partitions of ``history/`` whose
    products it lists from all their listings, as a late one may divide a period. A batch that is
    repeated after a stop does the same again. Listings that cannot be parsed or have no time go to
    ``rejected/`` with the reason.
    """
    out = out_dir.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_product_text(batch).select(
            "listing_id",
            "listed_at",
            "value",
            "productID",
            F.col("price_exact").alias("price"),
            F.coalesce("reason", F.when(F.col("listed_at").isNull(), F.lit("no_time"))).alias("reason"),
            F.pmod(F.hash("productID"), F.lit(parts)).alias("part"),
        )
        with computed_once(parsed) as rows:
            rejected = rows.filter("reason IS NOT NULL")
            write_batch(
                rejected.select("listing_id", "listed_at", "value", "reason"), f"{out}/rejected", batch_id
            )
            accepted = rows.filter("reason IS NULL").select(
                "productID", "listed_at", "listing_id", "price", "part"
            )
            accepted.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(
                f"{out}/listings/batch={batch_id}"
            )
            touched = [r.part for r in accepted.select("part").distinct().collect()]  # at most ``parts``
        if not touched:
            return
        stored = batch.sparkSession.read.schema(f"{LISTED}, batch BIGINT, part INT").parquet(f"{out}/listings")
        history = price_history(stored.filter(F.col("part").isin(touched)))
        (
            history.withColumn("part", F.pmod(F.hash("productID"), F.lit(parts)))
            .hint("rebalance", "part")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part")
            .parquet(f"{out}/history")
        )

    return (
        listings.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger))
        .start()
    )


def current_price_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """``productID, valid_from, valid_to, price`` of all listings merged so far."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/history", HISTORY).drop("part")


def rejected_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Listings that were set aside, with the reason."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/rejected", REJECTED)
