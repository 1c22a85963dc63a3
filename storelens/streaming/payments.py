"""When each order was paid, while orders and payment attempts both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.streaming.batches import read_batches, trigger_options, write_batch

HALF_AN_HOUR_MS = 30 * 60 * 1000
SEEN = "order_id BIGINT, order_date BIGINT, paid_at BIGINT"


def start_paid_orders(
    orders: DataFrame,
    attempts: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    within_ms: int = HALF_AN_HOUR_MS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start matching a stream of orders with a stream of payment attempts. An approved attempt
    pays its order if it was made at most ``within_ms`` after it.

    Either side may come first and however late, so both are remembered in full by the join: give
    a session with many orders the RocksDB state store. Of the attempts only approved ones are
    kept. Each batch writes the orders that arrived and the payments that were matched to a folder
    of its own, replaced as a whole if the batch is repeated; see ``paid_orders``.
    """
    dated = orders.filter("order_date IS NOT NULL").select("order_id", "order_date")
    approved = attempts.filter("result = 'APPROVED' AND attempted_at IS NOT NULL").select(
        "attempt_order_id", "attempted_at"
    )
    in_time = F.col("attempted_at").between(F.col("order_date"), F.col("order_date") + within_ms)
    paid = dated.join(approved, (F.col("order_id") == F.col("attempt_order_id")) & in_time).select(
        "order_id", "order_date", F.col("attempted_at").alias("paid_at")
    )
    arrived = dated.withColumn("paid_at", F.lit(None).cast("bigint"))
    table = f"{out_dir.rstrip('/')}/seen"
    return (
        arrived.unionByName(paid)
        .writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, table, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger))
        .start()
    )


def paid_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every dated order that has arrived: ``order_id, order_date, paid_at``, the time of the first
    attempt that paid it, null for orders still unpaid."""
    seen = read_batches(spark, f"{out_dir.rstrip('/')}/seen", SEEN)
    return seen.groupBy("order_id", "order_date").agg(F.min("paid_at").alias("paid_at"))
