"""Daily revenue kept current while item rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.dates import epoch_ms_to_date
from storelens.functions.money import MONEY, money
from storelens.streaming.batches import trigger_options

KEYS = ["order_date", "order_status"]


def start_daily_revenue(
    items: DataFrame,
    orders: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start keeping daily revenue per UTC day and status current.

    ``items`` is a streaming DataFrame of item rows, ``orders`` the static order export. Every
    item row adds its amount, and the first item of an order adds one order;
    ``dropDuplicates`` remembers the orders seen, also across restarts.

    Version ``v=<batch>`` of the table in ``out_dir/revenue`` is the version before plus the
    batch. It is written in full by a single action, so amounts and counts always stand at the
    same batch, and a replayed batch rebuilds the same version.
    """
    o = orders.select(
        "order_id", epoch_ms_to_date("order_date").alias("order_date"), "order_status"
    )
    joined = items.select("order_item_order_id", "order_item_subtotal").join(
        o, F.col("order_item_order_id") == F.col("order_id"), "inner"
    )
    amounts = joined.select(
        *KEYS,
        money("order_item_subtotal").cast(MONEY).alias("total_amount"),
        F.lit(0).cast("bigint").alias("total_orders"),
    )
    first_items = joined.select("order_id", *KEYS).dropDuplicates(["order_id"]).select(
        *KEYS,
        F.lit(None).cast(MONEY).alias("total_amount"),
        F.lit(1).cast("bigint").alias("total_orders"),
    )
    table = f"{out_dir.rstrip('/')}/revenue"

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            batch = batch.unionByName(batch.sparkSession.read.parquet(f"{table}/v={batch_id - 1}"))
        current = batch.groupBy(*KEYS).agg(
            F.sum("total_amount").cast(MONEY).alias("total_amount"),
            F.sum("total_orders").alias("total_orders"),
        )
        current.write.mode("overwrite").parquet(f"{table}/v={batch_id}")

    return (
        amounts.unionByName(first_items)
        .writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger))
        .start()
    )


def published_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current daily revenue: the newest version of the table."""
    versions = spark.read.parquet(f"{out_dir.rstrip('/')}/revenue")
    newest = versions.agg(F.max("v")).first()[0]
    return versions.filter(F.col("v") == newest).select(*KEYS, "total_amount", "total_orders")
