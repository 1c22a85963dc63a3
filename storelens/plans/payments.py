"""Jobs over payment attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import payments as ops
from storelens.plans.inputs import log_lines
from storelens.sources.tables import read_table
from storelens.workspace import shared_dir


def payment_retry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's payment attempts in sittings, to see how often customers try again, come back
    later or give up."""
    return ops.payment_retry_sessions(read_table(spark, data_dir, "payment_attempts"))


def declines_during_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each spell of errors in a service, the payments tried and declined meanwhile, to see
    which incidents cost the shop sales."""
    shared_dir(spark)
    return ops.declines_during_incidents(
        log_lines(spark, data_dir), read_table(spark, data_dir, "payment_attempts")
    )


# --- DuckDB reference SQL ------------------------------------------------------------------

PAYMENT_RETRY_SESSIONS_SQL = """
WITH tries AS (SELECT DISTINCT * FROM payment_attempts WHERE attempted_at IS NOT NULL),
marked AS (
    SELECT *, coalesce(attempted_at - LAG(attempted_at) OVER w > 600000, true) AS starts
    FROM tries WINDOW w AS (PARTITION BY attempt_order_id ORDER BY attempted_at, attempt_id)
),
numbered AS (
    SELECT *, COUNT(*) FILTER (starts) OVER (
        PARTITION BY attempt_order_id ORDER BY attempted_at, attempt_id ROWS UNBOUNDED PRECEDING) AS n
    FROM marked
)
SELECT attempt_order_id AS order_id, MIN(attempted_at) AS started_at, MAX(attempted_at) AS ended_at,
       COUNT(*) AS attempts, COUNT(*) FILTER (result <> 'APPROVED') AS failed,
       arg_max(result, (attempted_at, attempt_id)) AS last_result
FROM numbered GROUP BY attempt_order_id, n
"""

DECLINES_DURING_INCIDENTS_SQL = r"""
WITH errors AS (
    SELECT regexp_extract(file, '([^/]*)/[^/]*$', 1) AS service,
           epoch_ms(try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g')) AS t
    FROM log_lines
    WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} (?i:error)(\s|$)')
),
marked AS (
    SELECT *, coalesce(t - LAG(t) OVER (PARTITION BY service ORDER BY t) > 300000, true) AS starts
    FROM errors WHERE t IS NOT NULL
),
numbered AS (
    SELECT *, COUNT(*) FILTER (starts) OVER (
        PARTITION BY service ORDER BY t, starts DESC ROWS UNBOUNDED PRECEDING) AS n
    FROM marked
),
incidents AS (
    SELECT service, MIN(t) AS started_at, MAX(t) + 300000 AS ended_at, COUNT(*) AS errors
    FROM numbered GROUP BY service, n
)
SELECT i.*, COUNT(a.attempt_id) AS attempts, COUNT(*) FILTER (a.result = 'DECLINED') AS declined
FROM incidents i LEFT JOIN (SELECT DISTINCT * FROM payment_attempts) a
  ON a.attempted_at BETWEEN i.started_at AND i.ended_at
GROUP BY ALL
"""
