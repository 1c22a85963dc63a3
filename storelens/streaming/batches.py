"""Per-batch output folders: ``<table>/batch=<id>``, each replaced as a whole."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept by the executors for several actions: each action on a micro-batch would
    otherwise read its input, and run its stateful steps, again."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def write_batch(df: DataFrame, table_dir: str, batch_id: int, compression: str = "snappy"):
    """Write one micro-batch's rows for ``table_dir``, replacing an earlier attempt."""
    df.write.mode("overwrite").option("compression", compression).parquet(
        f"{table_dir.rstrip('/')}/batch={batch_id}"
    )


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batches written so far to ``table_dir``, without the batch column; empty (with
    ``schema``) before the first batch."""
    try:
        df = spark.read.parquet(table_dir)
    except Exception as err:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.drop("batch")


def trigger_options(trigger: dict | None) -> dict:
    """Trigger keywords for ``DataStreamWriter.trigger``; default: process what is there."""
    return trigger or {"availableNow": True}
