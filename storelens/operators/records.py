"""Operators on log records: a record line with its time stamp and level, and the lines that follow
it up to the next record."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.logs import (
    LEVEL_PATTERN,
    record_level,
    record_timestamp,
    service_of,
    stamp_to_ms,
)
from storelens.functions.text import parsed_once, strip_one_cr
from storelens.operators.ordered import DEFAULT_BUCKET, running_aggregate

RECORD_COLUMNS = ["file", "line_no", "ts", "level", "thread", "logger", "message", "detail", "lines"]
#: What most records say after their level.
SAID_PATTERN = r"(?s)^\[([^\]]*)\] (\S+) - (.*)$"


def log_records(lines: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """One row per log record: ``file, line_no, ts, level, thread, logger, message, detail,
    lines``. ``detail`` holds the lines that follow the record, such as its stack trace, joined by
    newlines. Lines before a file's first record make a row without a time stamp.

    Each line finds its record within its bucket of lines or, for the first ones, in the number
    carried over from the buckets before, so a large file is spread over many tasks."""
    text = lines.select("file", "line_no", strip_one_cr("line").alias("line"))
    starts = F.when(record_level("line").isNotNull(), F.col("line_no"))
    owned = running_aggregate(text, ["file"], "line_no", starts, "max", "record", bucket=bucket)
    is_start = F.col("line_no") == F.col("record")
    other = F.when(~F.coalesce(is_start, F.lit(False)), F.struct("line_no", "line"))
    records = owned.groupBy("file", "record").agg(
        F.min("line_no").alias("line_no"),
        F.max(F.when(is_start, F.col("line"))).alias("head"),
        F.sort_array(F.collect_list(other)).alias("others"),
        F.count(F.lit(1)).alias("lines"),
    )
    said = F.trim(F.regexp_extract("head", LEVEL_PATTERN + r"((?s:.*))", 3))
    parsed = parsed_once(
        records,
        "file",
        "line_no",
        record_timestamp("head").alias("ts"),
        F.upper(record_level("head")).alias("level"),
        said.alias("said"),
        F.when(F.size("others") > 0, F.array_join("others.line", "\n")).alias("detail"),
        "lines",
    )
    usual = F.col("said").rlike(SAID_PATTERN)
    part = lambda n: F.when(usual, F.regexp_extract("said", SAID_PATTERN, n))
    return parsed.select(
        "*",
        part(1).alias("thread"),
        part(2).alias("logger"),
        F.coalesce(part(3), F.col("said")).alias("message"),
    ).select(*RECORD_COLUMNS)


def order_log_trail(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order that a record mentions as ``order=<number>``, known to the shop or not:
    ``order_id, records, errors, services, first_ts, last_ts, order_status``. A record counts once
    for each order it mentions; numbers beyond 64 bits are ignored."""
    numbers = F.regexp_extract_all("line", F.lit("order=([0-9]+)"), F.lit(1))
    mentions = parsed_once(
        lines.filter(F.col("line").contains("order=")),
        F.array_distinct(F.transform(numbers, lambda n: n.try_cast("bigint"))).alias("ids"),
        service_of("file").alias("service"),
        record_timestamp("line").alias("ts"),
        F.upper(record_level("line")).alias("level"),
    ).filter("level IS NOT NULL")
    trail = (
        mentions.select("*", F.explode("ids").alias("order_id"))
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("level") == "ERROR").alias("errors"),
            F.sort_array(F.collect_set("service")).alias("services"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return trail.join(orders.select("order_id", "order_status"), "order_id", "left")


def steady_periods(records: np.ndarray, errors: np.ndarray, penalty: float) -> list[int]:
    """Where to divide days with ``records`` and ``errors`` so that the likelihood of one error
    rate per period, less ``penalty`` for each period, is greatest: the first day of each period
    and the number of days."""
    n, e = (np.concatenate([[0], np.cumsum(c)]).astype(float) for c in (records, errors))

    def times_log(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, whole, 1))

    best, came_from = np.zeros(len(n)), np.zeros(len(n), int)
    for end in range(1, len(n)):
        total, bad = n[end] - n[:end], e[end] - e[:end]
        value = best[:end] + times_log(bad, total) + times_log(total - bad, total) - penalty
        came_from[end] = np.argmax(value)
        best[end] = value[came_from[end]]
    edges = [len(records)]
    while edges[-1] > 0:
        edges.append(int(came_from[edges[-1]]))
    return edges[::-1]


def error_rate_shifts(lines: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Periods of steady error rate per service: ``service, first_day, last_day, records, errors,
    error_rate``. Each row after a service's first marks a lasting change. A greater ``penalty``
    asks for stronger evidence of one.

    The log is reduced to one row per service and day in Spark; only these rows of a service are
    divided together."""
    level, stamp = record_level("line"), record_timestamp("line")
    days = (
        parsed_once(
            lines,
            service_of("file").alias("service"),
            F.when(stamp_to_ms(stamp).isNotNull(), F.substring(stamp, 1, 10)).try_cast("date").alias("day"),
            F.upper(level).alias("level"),
        )
        .filter("day IS NOT NULL AND level IS NOT NULL")
        .groupBy("service", "day")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("level") == "ERROR").alias("errors"))
    )

    def divide(service: pd.DataFrame) -> pd.DataFrame:
        service = service.sort_values("day", ignore_index=True)
        edges = steady_periods(service["records"].to_numpy(), service["errors"].to_numpy(), penalty)
        period = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        found = service.groupby(period).agg(
            service=("service", "first"), first_day=("day", "first"), last_day=("day", "last"),
            records=("records", "sum"), errors=("errors", "sum"),
        )
        return found.assign(error_rate=found["errors"] / found["records"])

    return days.groupBy("service").applyInPandas(
        divide, "service string, first_day date, last_day date, records bigint, errors bigint, error_rate double"
    )
