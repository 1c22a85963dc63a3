"""Incremental ingest of the text order dump: each file landing in a folder is parsed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.sources.orders_text import accepted_orders, parse_order_text, rejected_orders
from storelens.sources.text import relative_path
from storelens.streaming.batches import (
    computed_once,
    read_batches,
    trigger_options,
    write_batch,
)

ORDERS_SCHEMA = "order_id BIGINT, order_date STRING, order_customer_id BIGINT, order_status STRING"
REJECTS_SCHEMA = "file STRING, value STRING, reason STRING"


def start_order_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting text order files from ``landing_dir`` (any depth).

    The file source records in the checkpoint which files it has taken, so after a stop and
    restart every file is parsed exactly once. Accepted orders go to ``out_dir/orders`` and
    rejected lines, with their file and reason, to ``out_dir/rejects``.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(landing_dir).select(
        relative_path(F.col("_metadata.file_path"), landing_dir).alias("file"), "value"
    )
    out = out_dir.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        with computed_once(parse_order_text(batch)) as parsed:
            write_batch(accepted_orders(parsed), f"{out}/orders", batch_id)
            write_batch(rejected_orders(parsed), f"{out}/rejects", batch_id)

    return (
        lines.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger))
        .start()
    )


def ingested_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The orders ingested so far."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/orders", ORDERS_SCHEMA)


def ingest_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines so far."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/rejects", REJECTS_SCHEMA)
