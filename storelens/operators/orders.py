"""Order counts and status breakdowns.

Two inputs feed these reports: the typed order export (``order_date`` in epoch milliseconds)
and the accepted lines of the text dump (``order_date`` as written). Every breakdown attaches
the period total to its per-status rows with a window over the already aggregated rows (one
row per period and status), which equals a join with the period totals but needs no second
scan or shuffle of the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.dates import (
    epoch_ms_to_date,
    epoch_ms_to_utc,
    year_month_key,
)
from storelens.functions.dates_text import date_text_prefix

ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]


# --- the text dump -------------------------------------------------------------------------


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status as written, largest count first, ties by status."""
    return (
        orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy(F.col("total_orders").desc(), F.col("order_status"))
    )


def orders_per_period(orders: DataFrame, grain: str) -> DataFrame:
    """Orders per ``day``, ``month`` or ``year`` of the date text, newest first."""
    period = date_text_prefix("order_date", grain)
    return (
        orders.select(period.alias("period"))
        .filter(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy(F.col("period").desc())
    )


def filter_period(orders: DataFrame, text: str = "2014-07") -> DataFrame:
    """Orders whose date text contains ``text`` as a plain substring."""
    return orders.filter(F.col("order_date").contains(text))


def _breakdown(per_status: DataFrame) -> DataFrame:
    """Attach each period's total to its (period, status, status_orders) rows and sort."""
    total = F.sum("status_orders").over(Window.partitionBy("period"))
    return per_status.select(
        "period", total.alias("total_orders"), "order_status", "status_orders"
    ).orderBy(
        F.col("period").desc(), F.col("status_orders").desc(), F.col("order_status").asc_nulls_last()
    )


def status_breakdown(orders: DataFrame, grain: str, contains: str | None = None) -> DataFrame:
    """Per period of the date text and status: the period's orders and the status's orders.

    With ``contains`` only periods containing that text are kept; the filter runs on the
    period before aggregating.
    """
    rows = orders.select(
        date_text_prefix("order_date", grain).alias("period"), "order_status"
    ).filter(F.col("period").isNotNull())
    if contains is not None:
        rows = rows.filter(F.col("period").contains(contains))
    per_status = rows.groupBy("period", "order_status").agg(
        F.count(F.lit(1)).alias("status_orders")
    )
    return _breakdown(per_status)


def status_report_text(period: Column, total: Column, statuses: Column) -> Column:
    """Report text of one period: a ``Fecha <period>, Total <n>`` header, one line per status
    (two tabs, a blank, the status padded to 20, a blank, a tab, a blank, the count) and a
    rule of 45 dashes, joined by newlines."""
    lines = F.transform(
        statuses,
        lambda s: F.format_string("\t\t %-20s \t %d", s["order_status"], s["status_orders"]),
    )
    return F.concat_ws(
        "\n",
        F.format_string("Fecha %s, Total %d", period, total),
        F.array_join(lines, "\n"),
        F.lit("-" * 45),
    )


def nested_status_report(
    orders: DataFrame, grains: tuple[str, ...] = ("month", "year")
) -> DataFrame:
    """One row per grain and period: total orders, the per-status counts as a sorted array
    (count descending, then status) and the printable report text."""
    # One pass over the orders: each order yields one (grain, period) row per grain.
    periods = F.array(*[
        F.struct(F.lit(g).alias("grain"), date_text_prefix("order_date", g).alias("period"))
        for g in grains
    ])
    per_status = (
        orders.select(F.explode(periods).alias("_p"), "order_status")
        .select("_p.grain", "_p.period", "order_status")
        .filter(F.col("period").isNotNull())
        .groupBy("grain", "period", "order_status")
        .agg(F.count(F.lit(1)).alias("status_orders"))
    )
    # Sorting (-count, status) pairs gives count descending, then status ascending.
    nested = per_status.groupBy("grain", "period").agg(
        F.sum("status_orders").alias("total_orders"),
        F.sort_array(
            F.collect_list(F.struct((-F.col("status_orders")).alias("k"), "order_status",
                                    "status_orders"))
        ).alias("_sorted"),
    )
    statuses = F.transform(
        "_sorted",
        lambda s: F.struct(
            s["order_status"].alias("order_status"), s["status_orders"].alias("status_orders")
        ),
    )
    nested = nested.select("grain", "period", "total_orders", statuses.alias("statuses"))
    report = status_report_text(F.col("period"), F.col("total_orders"), F.col("statuses"))
    return nested.select("*", report.alias("report")).orderBy("grain", F.col("period").desc())


# --- the typed export ----------------------------------------------------------------------


def monthly_status_breakdown(orders: DataFrame) -> DataFrame:
    """Per UTC month of ``order_date`` (epoch ms) and status as stored: the month's orders and
    the status's orders. Null dates are left out; a null status is its own group."""
    per_status = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(
            year_month_key(epoch_ms_to_date("order_date")).alias("period"), "order_status"
        )
        .agg(F.count(F.lit(1)).alias("status_orders"))
    )
    return _breakdown(per_status)


def order_dates_by_zone(
    orders: DataFrame, zones: tuple[str, ...] = ("America/New_York", "America/Los_Angeles")
) -> DataFrame:
    """Each order's calendar date in UTC and in each zone of ``zones``."""
    cols = [epoch_ms_to_date("order_date").alias("date_utc")]
    for z in zones:
        name = z.split("/")[-1].lower()
        cols.append(epoch_ms_to_date("order_date", z).alias(f"date_{name}"))
    return orders.select("order_id", *cols)


def status_spelling_variants(orders: DataFrame) -> DataFrame:
    """Statuses written in several ways that differ only in case or surrounding blanks."""
    spellings = (
        orders.filter(F.col("order_status").isNotNull())
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("normal_status", F.upper(F.trim("order_status")))
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("normal_status"))
    return (
        spellings.withColumn("_n", n)
        .filter(F.col("_n") >= 2)
        .select("normal_status", "order_status", "orders")
    )


def repeat_customers_by_month(orders: DataFrame) -> DataFrame:
    """Per UTC month: active customers, and how many of them are new or returning."""
    active = (
        orders.filter(F.col("order_customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select(
            "order_customer_id",
            year_month_key(epoch_ms_to_date("order_date")).alias("period"),
        )
        .distinct()
    )
    first = F.min("period").over(Window.partitionBy("order_customer_id"))
    flagged = active.withColumn("_new", (F.col("period") == first).cast("int"))
    return flagged.groupBy("period").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("_new").cast("bigint").alias("new_customers"),
        (F.count(F.lit(1)) - F.sum("_new")).cast("bigint").alias("returning_customers"),
    )


def days_without_orders(orders: DataFrame) -> DataFrame:
    """Calendar days between the first and last order day on which nobody ordered."""
    days = (
        orders.filter(F.col("order_date").isNotNull())
        .select(epoch_ms_to_date("order_date").alias("d"))
        .distinct()
    )
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(
        F.col("lo").isNotNull()
    )
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    return calendar.join(
        days.withColumnRenamed("d", "missing_date"), "missing_date", "left_anti"
    )


def order_volume_by_weekday_hour(orders: DataFrame) -> DataFrame:
    """Orders and distinct customers per UTC weekday (1 = Monday) and hour."""
    ts = epoch_ms_to_utc("order_date")
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(
            (F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour")
        )
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("order_customer_id").alias("customers"),
        )
    )


def approx_distinct_customers_by_month(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC month, distinct customers estimated by an HLL sketch (exact while a month is
    small, relative error about 1.04 / 2^(lg_k/2) beyond). Months without a customer are
    left out."""
    return (
        orders.filter(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull())
        .groupBy(year_month_key(epoch_ms_to_date("order_date")).alias("period"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("order_customer_id", lg_k))
            .cast("double")
            .alias("customers_estimate")
        )
    )


def order_dump_reconciliation(text_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders missing from the text dump or the export, or whose statuses differ.

    ``text_orders`` holds (order_id, order_status) of accepted dump lines, an empty status
    already read as null. An id repeated in the dump keeps its least non-null status.
    """
    text = text_orders.groupBy("order_id").agg(F.min("order_status").alias("text_status"))
    export = orders.select("order_id", F.col("order_status").alias("export_status")).withColumn(
        "_in_export", F.lit(True)
    )
    text = text.withColumn("_in_text", F.lit(True))
    both = text.join(export, "order_id", "full_outer")
    issue = (
        F.when(F.col("_in_export").isNull(), F.lit("text_only"))
        .when(F.col("_in_text").isNull(), F.lit("export_only"))
        .when(~F.col("text_status").eqNullSafe(F.col("export_status")), F.lit("status_differs"))
    )
    return both.select("order_id", issue.alias("issue"), "text_status", "export_status").filter(
        F.col("issue").isNotNull()
    )


def order_status_transitions(text_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """For orders present in both the text dump and the export: how many pass from each dump
    status to each export status (equal pairs included), to see how statuses moved between
    the two extracts. ``text_orders`` is as for ``order_dump_reconciliation``."""
    text = text_orders.groupBy("order_id").agg(F.min("order_status").alias("text_status"))
    export = orders.select("order_id", F.col("order_status").alias("export_status"))
    return (
        text.join(export, "order_id", "inner")
        .groupBy("text_status", "export_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
