"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.workspace import fresh_dir

#: Folders that ``stored`` has written for the ``distilled`` table in the making.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    Later steps read the stored rows, so a lost executor costs no recomputation of what lies
    before, and a table used twice is computed once.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    return spark.read.schema(df.schema).parquet(path)


def distilled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build`` returns, stored; the tables that ``build`` stored on the way are removed, so
    nothing else may read them."""
    outer = _steps.set(steps := [])
    try:
        df = build()
    finally:
        _steps.reset(outer)
    result = stored(df, name)
    spark = df.sparkSession
    for path in steps:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result


#: A table of a few short columns is sent to every executor only up to this many rows.
MAX_BROADCAST_ROWS = 500_000


def sent_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df``, marked for broadcast when its counted ``rows`` stay within the bound; beyond it
    Spark plans a shuffled join."""
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_sample(key: Column, rows: int, wanted: int) -> Column:
    """True for slightly more than ``wanted`` of ``rows`` rows, chosen by a hash of their ``key``.
    Before a limit, this keeps tasks from sending rows that the limit drops."""
    if rows <= wanted:
        return F.lit(True)
    share = (1.1 * wanted + 50) / rows
    return F.xxhash64(key) <= min(int(share * 2**64), 2**64 - 1) - 2**63
