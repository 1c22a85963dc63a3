"""Operators on payment attempts: how customers retry, and what errors in the services cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.logs import record_level, record_timestamp, service_of, stamp_to_ms
from storelens.functions.text import parsed_once
from storelens.operators.ordered import counts_within, gap_sessions

MINUTE_MS = 60 * 1000


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per ``attempt_id`` with a time; rows that share the id are copies."""
    return attempts.filter("attempted_at IS NOT NULL").dropDuplicates(["attempt_id"])


def payment_retry_sessions(attempts: DataFrame, gap_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """Each order's payment attempts in sittings: an attempt more than ``gap_ms`` after the one
    before starts a new one. ``order_id, started_at, ended_at, attempts, failed, last_result``;
    of attempts made at the same time the greatest id is the last."""
    tries = distinct_attempts(attempts).withColumnRenamed("attempt_order_id", "order_id")
    measures = {
        "attempts": F.count(F.lit(1)),
        "failed": F.count_if(F.col("result") != "APPROVED"),
        "last": F.max(F.struct("attempted_at", "attempt_id", "result")),
    }
    return gap_sessions(tries, ["order_id"], "attempted_at", gap_ms, measures).select(
        "order_id", "started_at", "ended_at", "attempts", "failed", F.col("last.result").alias("last_result")
    )


def incidents(lines: DataFrame, quiet_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Spells of errors per service, over all its hosts and files: ``service, started_at,
    ended_at, errors``. A spell ends once no error was logged for ``quiet_ms``, which belong to
    it. Errors whose time stamp is no real time are ignored."""
    errors = parsed_once(
        lines.filter(F.upper(record_level("line")) == "ERROR"),
        service_of("file").alias("service"),
        stamp_to_ms(record_timestamp("line")).alias("at"),
    )
    spells = gap_sessions(errors, ["service"], "at", quiet_ms, {"errors": F.count(F.lit(1))})
    return spells.withColumn("ended_at", F.col("ended_at") + quiet_ms)


def declines_during_incidents(
    lines: DataFrame, attempts: DataFrame, quiet_ms: int = 5 * MINUTE_MS, bucket_ms: int = 60 * MINUTE_MS
) -> DataFrame:
    """``incidents`` with the payment ``attempts`` made meanwhile and those ``declined``; an
    attempt counts in the incident of every service that has one at the time."""
    # Few rows next to the log, and used twice.
    spells = incidents(lines, quiet_ms).checkpoint()
    counts = counts_within(
        spells, ["service"], distinct_attempts(attempts), "attempted_at", F.col("result") == "DECLINED", bucket_ms
    )
    return spells.join(counts, ["service", "started_at"]).select(
        "service",
        "started_at",
        "ended_at",
        "errors",
        F.col("events").alias("attempts"),
        F.col("marked").alias("declined"),
    )
