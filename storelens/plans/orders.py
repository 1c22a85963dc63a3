"""Order count jobs over the text order dump and the typed order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates_text import date_text_to_epoch_ms
from storelens.operators import orders as ops
from storelens.plans.inputs import (
    ORDER_TEXT_CTE_SQL,
    parsed_order_text,
    shop_orders,
    text_orders,
)
from storelens.sinks.writers import sink_parquet
from storelens.sources.orders_text import accepted_orders, ingest_orders, rejected_orders
from storelens.workspace import fresh_dir


def order_ingest_text(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Parse the text order dump into typed orders. Accepted orders are written as a table
    (``orders/``) and rejected lines, with file and reason, to ``rejects/``; returns the
    written orders."""
    out = (out_dir or fresh_dir(spark, "order_ingest")).rstrip("/")
    parsed = parsed_order_text(spark, data_dir)
    sink_parquet(rejected_orders(parsed), f"{out}/rejects")
    sink_parquet(accepted_orders(parsed), f"{out}/orders")
    return spark.read.parquet(f"{out}/orders")


def order_text_to_export_format(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Convert accepted dump lines to the export layout (date as epoch ms, empty customer and
    status as null) and publish them as snappy Parquet; rejects go to ``rejects/``."""
    out = (out_dir or fresh_dir(spark, "orders_export_format")).rstrip("/")
    parsed = parsed_order_text(spark, data_dir, allow_empty_customer=True)
    converted = accepted_orders(parsed).select(
        "order_id",
        date_text_to_epoch_ms(F.col("order_date")).alias("order_date"),
        "order_customer_id",
        F.when(F.col("order_status") != "", F.col("order_status")).alias("order_status"),
    )
    sink_parquet(rejected_orders(parsed), f"{out}/rejects")
    sink_parquet(converted, f"{out}/orders", "snappy")
    return spark.read.parquet(f"{out}/orders")


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per status in the text dump."""
    return ops.order_status_counts(text_orders(spark, data_dir))


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per day of the text dump."""
    return ops.orders_per_period(text_orders(spark, data_dir), "day")


def orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month of the text dump."""
    return ops.orders_per_period(text_orders(spark, data_dir), "month")


def orders_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per year of the text dump."""
    return ops.orders_per_period(text_orders(spark, data_dir), "year")


def daily_status_breakdown(spark: SparkSession, data_dir: str, period: str = "2014-07"):
    """Per day whose text contains ``period``, and status: the day's and the status's orders."""
    return ops.status_breakdown(text_orders(spark, data_dir), "day", contains=period)


def orders_in_period(spark: SparkSession, data_dir: str, period: str = "2014-07"):
    """Accepted dump orders whose date text contains ``period``."""
    return ops.filter_period(text_orders(spark, data_dir), period)


def order_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order status job: per month and per year, totals, status breakdown and report
    text, from the text dump (malformed lines are skipped, not fatal)."""
    return ops.nested_status_report(text_orders(spark, data_dir))


def order_status_report_from_files(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """The order status job over the text dump files below ``folder``, at any depth. Malformed
    lines go with their file and reason to ``rejects/`` under ``out_dir``."""
    out = (out_dir or fresh_dir(spark, "order_status_report")).rstrip("/")
    parsed = ingest_orders(spark, folder)
    sink_parquet(rejected_orders(parsed), f"{out}/rejects")
    return ops.nested_status_report(accepted_orders(parsed))


def monthly_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month and status, from the typed export."""
    return ops.monthly_status_breakdown(shop_orders(spark, data_dir))


def order_dates_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's date in UTC, New York and Los Angeles."""
    return ops.order_dates_by_zone(shop_orders(spark, data_dir))


def status_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses written several ways."""
    return ops.status_spelling_variants(shop_orders(spark, data_dir))


def repeat_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning customers per UTC month."""
    return ops.repeat_customers_by_month(shop_orders(spark, data_dir))


def days_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside the export's range without any order."""
    return ops.days_without_orders(shop_orders(spark, data_dir))


def order_volume_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and customers per UTC weekday and hour."""
    return ops.order_volume_by_weekday_hour(shop_orders(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per UTC month."""
    return ops.approx_distinct_customers_by_month(shop_orders(spark, data_dir))


def _dump_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, order_status) of dump lines whose id parses; empty status read as null."""
    parsed = parsed_order_text(spark, data_dir)
    return parsed.filter(
        F.col("reason").isNull() | (F.col("reason") == "bad_customer")
    ).select(
        "order_id",
        F.when(F.col("order_status") != "", F.col("order_status")).alias("order_status"),
    )


def order_dump_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders missing from the dump or the export, or with differing statuses."""
    return ops.order_dump_reconciliation(
        _dump_statuses(spark, data_dir), shop_orders(spark, data_dir)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (dump status, export status) pairs over orders in both extracts."""
    return ops.order_status_transitions(
        _dump_statuses(spark, data_dir), shop_orders(spark, data_dir)
    )


# --- DuckDB reference SQL ------------------------------------------------------------------

ORDER_STATUS_COUNTS_SQL = f"""
WITH {ORDER_TEXT_CTE_SQL}
SELECT order_status, COUNT(*) AS total_orders FROM text_orders
GROUP BY 1 ORDER BY total_orders DESC, order_status
"""

_PERIOD_COUNTS = """
WITH {cte}
SELECT substr(order_date, 1, {n}) AS period, COUNT(*) AS total_orders FROM text_orders
WHERE regexp_matches(order_date, '{pattern}')
GROUP BY 1 ORDER BY period DESC
"""
_DAY = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MONTH = "^[0-9]{4}-[0-9]{2}"

ORDERS_PER_DAY_SQL = _PERIOD_COUNTS.format(cte=ORDER_TEXT_CTE_SQL, n=10, pattern=_DAY)
ORDERS_PER_MONTH_SQL = _PERIOD_COUNTS.format(cte=ORDER_TEXT_CTE_SQL, n=7, pattern=_MONTH)
ORDERS_PER_YEAR_SQL = _PERIOD_COUNTS.format(cte=ORDER_TEXT_CTE_SQL, n=4, pattern=_MONTH)

DAILY_STATUS_BREAKDOWN_SQL = f"""
WITH {ORDER_TEXT_CTE_SQL},
per AS (
    SELECT substr(order_date, 1, 10) AS period, order_status, COUNT(*) AS status_orders
    FROM text_orders
    WHERE regexp_matches(order_date, '{_DAY}') AND contains(substr(order_date, 1, 10), '2014-07')
    GROUP BY 1, 2
)
SELECT period, CAST(SUM(status_orders) OVER (PARTITION BY period) AS BIGINT) AS total_orders,
       order_status, status_orders
FROM per ORDER BY period DESC, status_orders DESC, order_status
"""

ORDERS_IN_PERIOD_SQL = f"""
WITH {ORDER_TEXT_CTE_SQL}
SELECT * FROM text_orders WHERE contains(order_date, '2014-07')
"""

ORDER_STATUS_REPORT_SQL = f"""
WITH {ORDER_TEXT_CTE_SQL},
periods AS (
    SELECT 'month' AS grain, substr(order_date, 1, 7) AS period, order_status FROM text_orders
    WHERE regexp_matches(order_date, '{_MONTH}')
    UNION ALL
    SELECT 'year', substr(order_date, 1, 4), order_status FROM text_orders
    WHERE regexp_matches(order_date, '{_MONTH}')
),
per AS (
    SELECT grain, period, order_status, COUNT(*) AS status_orders FROM periods GROUP BY 1, 2, 3
),
nested AS (
    SELECT grain, period, CAST(SUM(status_orders) AS BIGINT) AS total_orders,
           list({{'order_status': order_status, 'status_orders': status_orders}}
                ORDER BY status_orders DESC, order_status) AS statuses
    FROM per GROUP BY 1, 2
)
SELECT grain, period, total_orders, statuses,
       'Fecha ' || period || ', Total ' || total_orders || chr(10) ||
       array_to_string(list_transform(statuses,
           lambda s: chr(9) || chr(9) || ' ' || printf('%-20s', s.order_status) || ' ' || chr(9) || ' '
                || s.status_orders), chr(10))
       || chr(10) || repeat('-', 45) AS report
FROM nested ORDER BY grain, period DESC
"""

MONTHLY_STATUS_BREAKDOWN_SQL = """
WITH per AS (
    SELECT strftime(epoch_ms(order_date), '%Y-%m') AS period, order_status,
           COUNT(*) AS status_orders
    FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT period, CAST(SUM(status_orders) OVER (PARTITION BY period) AS BIGINT) AS total_orders,
       order_status, status_orders
FROM per ORDER BY period DESC, status_orders DESC, order_status NULLS LAST
"""

ORDER_DATES_BY_ZONE_SQL = """
SELECT order_id,
       CAST(epoch_ms(order_date) AS DATE) AS date_utc,
       CAST(timezone('America/New_York', timezone('UTC', epoch_ms(order_date))) AS DATE)
           AS date_new_york,
       CAST(timezone('America/Los_Angeles', timezone('UTC', epoch_ms(order_date))) AS DATE)
           AS date_los_angeles
FROM shop_orders
"""

STATUS_SPELLING_VARIANTS_SQL = """
WITH s AS (
    SELECT order_status, COUNT(*) AS orders, upper(trim(order_status)) AS normal_status
    FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status
)
SELECT normal_status, order_status, orders FROM s
WHERE normal_status IN (SELECT normal_status FROM s GROUP BY 1 HAVING COUNT(*) >= 2)
"""

REPEAT_CUSTOMERS_BY_MONTH_SQL = """
WITH a AS (
    SELECT DISTINCT order_customer_id AS c, strftime(epoch_ms(order_date), '%Y-%m') AS period
    FROM shop_orders WHERE order_customer_id IS NOT NULL AND order_date IS NOT NULL
), f AS (SELECT c, MIN(period) AS first_period FROM a GROUP BY c)
SELECT a.period, COUNT(*) AS active_customers,
       COUNT(*) FILTER (WHERE a.period = f.first_period) AS new_customers,
       COUNT(*) FILTER (WHERE a.period <> f.first_period) AS returning_customers
FROM a JOIN f USING (c) GROUP BY a.period
"""

DAYS_WITHOUT_ORDERS_SQL = """
WITH d AS (
    SELECT DISTINCT CAST(epoch_ms(order_date) AS DATE) AS d FROM shop_orders
    WHERE order_date IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(CAST(MIN(d) AS TIMESTAMP), CAST(MAX(d) AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM d
)
SELECT missing_date FROM days WHERE missing_date NOT IN (SELECT d FROM d)
"""

ORDER_VOLUME_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(epoch_ms(order_date)) AS INTEGER) AS weekday,
       CAST(hour(epoch_ms(order_date)) AS INTEGER) AS hour,
       COUNT(*) AS orders, COUNT(DISTINCT order_customer_id) AS customers
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

ORDER_DUMP_RECONCILIATION_SQL = f"""
WITH {ORDER_TEXT_CTE_SQL},
text_status AS (
    SELECT TRY_CAST(trim(f[1]) AS BIGINT) AS order_id, MIN(NULLIF(f[4], '')) AS text_status
    FROM order_text_split
    WHERE len(f) >= 4 AND coalesce(regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
                                  AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL, false)
    GROUP BY 1
)
SELECT COALESCE(t.order_id, o.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'text_only'
            WHEN t.order_id IS NULL THEN 'export_only'
            ELSE 'status_differs' END AS issue,
       t.text_status, o.order_status AS export_status
FROM text_status t FULL OUTER JOIN shop_orders o ON t.order_id = o.order_id
WHERE o.order_id IS NULL OR t.order_id IS NULL OR t.text_status IS DISTINCT FROM o.order_status
"""

ORDER_INGEST_TEXT_SQL = f"""
WITH {ORDER_TEXT_CTE_SQL}
SELECT * FROM text_orders
"""

ORDER_TEXT_TO_EXPORT_FORMAT_SQL = f"""
WITH {ORDER_TEXT_CTE_SQL}
SELECT TRY_CAST(trim(f[1]) AS BIGINT) AS order_id,
       CASE WHEN regexp_full_match(f[2],
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?')
            THEN epoch_ms(TRY_CAST(f[2] AS TIMESTAMP)) END AS order_date,
       TRY_CAST(trim(f[3]) AS BIGINT) AS order_customer_id,
       NULLIF(f[4], '') AS order_status
FROM order_text_split
WHERE len(f) >= 4
  AND coalesce(regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
               AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL, false)
  AND (trim(f[3]) = '' OR coalesce(regexp_full_match(trim(f[3]), '[+-]?[0-9]+')
                                   AND TRY_CAST(trim(f[3]) AS BIGINT) IS NOT NULL, false))
"""


def yearly_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of the text dump's dates and status: the year's and the status's orders."""
    return ops.status_breakdown(text_orders(spark, data_dir), "year")


YEARLY_STATUS_BREAKDOWN_SQL = f"""
WITH {ORDER_TEXT_CTE_SQL},
per AS (
    SELECT substr(order_date, 1, 4) AS period, order_status, COUNT(*) AS status_orders
    FROM text_orders
    WHERE regexp_matches(order_date, '{_MONTH}')
    GROUP BY 1, 2
)
SELECT period, CAST(SUM(status_orders) OVER (PARTITION BY period) AS BIGINT) AS total_orders,
       order_status, status_orders
FROM per ORDER BY period DESC, status_orders DESC, order_status
"""


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH {ORDER_TEXT_CTE_SQL},
text_status AS (
    SELECT TRY_CAST(trim(f[1]) AS BIGINT) AS order_id, MIN(NULLIF(f[4], '')) AS text_status
    FROM order_text_split
    WHERE len(f) >= 4 AND coalesce(regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
                                  AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL, false)
    GROUP BY 1
)
SELECT t.text_status, o.order_status AS export_status, COUNT(*) AS orders
FROM text_status t JOIN shop_orders o ON t.order_id = o.order_id
GROUP BY 1, 2
"""
