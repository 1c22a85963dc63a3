"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from storelens.plans import logs, orders, payments, products, revenue, sales
from tests.oracle import assert_same

CASES = {
    "daily_revenue": (revenue.daily_revenue, revenue.DAILY_REVENUE_SQL),
    "daily_revenue_new_york": (revenue.daily_revenue_new_york, revenue.DAILY_REVENUE_NEW_YORK_SQL),
    "daily_revenue_lines": (revenue.daily_revenue_lines, revenue.DAILY_REVENUE_LINES_SQL),
    "daily_revenue_decimal": (revenue.daily_revenue_decimal, revenue.DAILY_REVENUE_DECIMAL_SQL),
    "revenue_preview": (revenue.revenue_preview, revenue.REVENUE_PREVIEW_SQL),
    "order_item_join": (revenue.order_item_join, revenue.ORDER_ITEM_JOIN_SQL),
    "orders_without_items": (revenue.orders_without_items, revenue.ORDERS_WITHOUT_ITEMS_SQL),
    "orphan_order_items": (revenue.orphan_order_items, revenue.ORPHAN_ORDER_ITEMS_SQL),
    "customer_order_summary": (
        revenue.customer_order_summary, revenue.CUSTOMER_ORDER_SUMMARY_SQL
    ),
    "top_products_by_month": (revenue.top_products_by_month, revenue.TOP_PRODUCTS_BY_MONTH_SQL),
    "items_per_order_histogram": (
        revenue.items_per_order_histogram, revenue.ITEMS_PER_ORDER_HISTOGRAM_SQL
    ),
    "status_revenue_share_by_month": (
        revenue.status_revenue_share_by_month, revenue.STATUS_REVENUE_SHARE_BY_MONTH_SQL
    ),
    "top_customers_by_revenue": (
        revenue.top_customers_by_revenue, revenue.TOP_CUSTOMERS_BY_REVENUE_SQL
    ),
    "daily_revenue_running_total": (
        revenue.daily_revenue_running_total, revenue.DAILY_REVENUE_RUNNING_TOTAL_SQL
    ),
    "average_order_value_by_day": (
        revenue.average_order_value_by_day, revenue.AVERAGE_ORDER_VALUE_BY_DAY_SQL
    ),
    "item_subtotal_mismatches": (
        revenue.item_subtotal_mismatches, revenue.ITEM_SUBTOTAL_MISMATCHES_SQL
    ),
    "monthly_revenue_by_category": (
        revenue.monthly_revenue_by_category, revenue.MONTHLY_REVENUE_BY_CATEGORY_SQL
    ),
    "yearly_revenue_by_department": (
        revenue.yearly_revenue_by_department, revenue.YEARLY_REVENUE_BY_DEPARTMENT_SQL
    ),
    "items_without_catalogue": (
        revenue.items_without_catalogue, revenue.ITEMS_WITHOUT_CATALOGUE_SQL
    ),
    "order_status_counts": (orders.order_status_counts, orders.ORDER_STATUS_COUNTS_SQL),
    "orders_per_day": (orders.orders_per_day, orders.ORDERS_PER_DAY_SQL),
    "orders_per_month": (orders.orders_per_month, orders.ORDERS_PER_MONTH_SQL),
    "orders_per_year": (orders.orders_per_year, orders.ORDERS_PER_YEAR_SQL),
    "daily_status_breakdown": (orders.daily_status_breakdown, orders.DAILY_STATUS_BREAKDOWN_SQL),
    "yearly_status_breakdown": (
        orders.yearly_status_breakdown, orders.YEARLY_STATUS_BREAKDOWN_SQL
    ),
    "orders_in_period": (orders.orders_in_period, orders.ORDERS_IN_PERIOD_SQL),
    "order_status_report": (orders.order_status_report, orders.ORDER_STATUS_REPORT_SQL),
    "monthly_status_breakdown": (
        orders.monthly_status_breakdown, orders.MONTHLY_STATUS_BREAKDOWN_SQL
    ),
    "order_dates_by_zone": (orders.order_dates_by_zone, orders.ORDER_DATES_BY_ZONE_SQL),
    "status_spelling_variants": (
        orders.status_spelling_variants, orders.STATUS_SPELLING_VARIANTS_SQL
    ),
    "repeat_customers_by_month": (
        orders.repeat_customers_by_month, orders.REPEAT_CUSTOMERS_BY_MONTH_SQL
    ),
    "days_without_orders": (orders.days_without_orders, orders.DAYS_WITHOUT_ORDERS_SQL),
    "order_volume_by_weekday_hour": (
        orders.order_volume_by_weekday_hour, orders.ORDER_VOLUME_BY_WEEKDAY_HOUR_SQL
    ),
    "order_dump_reconciliation": (
        orders.order_dump_reconciliation, orders.ORDER_DUMP_RECONCILIATION_SQL
    ),
    "order_status_transitions": (
        orders.order_status_transitions, orders.ORDER_STATUS_TRANSITIONS_SQL
    ),
    "category_price_stats_decimal": (
        products.category_price_stats_decimal, products.CATEGORY_PRICE_STATS_DECIMAL_SQL
    ),
    "category_price_stats_rows": (
        products.category_price_stats_rows, products.CATEGORY_PRICE_STATS_ROWS_SQL
    ),
    "products_below_price": (products.products_below_price, products.PRODUCTS_BELOW_PRICE_SQL),
    "product_ingest_rejects": (
        products.product_ingest_rejects, products.PRODUCT_INGEST_REJECTS_SQL
    ),
    "product_price_conflicts": (
        products.product_price_conflicts, products.PRODUCT_PRICE_CONFLICTS_SQL
    ),
    "log_grep": (logs.log_grep, logs.LOG_GREP_SQL),
    "log_highlight": (logs.log_highlight, logs.LOG_HIGHLIGHT_SQL),
    "log_exception_candidates": (logs.log_exception_candidates, logs.LOG_EXCEPTION_CANDIDATES_SQL),
    "log_exception_blocks": (logs.log_exception_blocks, logs.LOG_EXCEPTION_BLOCKS_SQL),
    "log_hits_by_file": (logs.log_hits_by_file, logs.LOG_HITS_BY_FILE_SQL),
    "log_hits_total": (logs.log_hits_total, logs.LOG_HITS_TOTAL_SQL),
    "log_hits_by_directory": (logs.log_hits_by_directory, logs.LOG_HITS_BY_DIRECTORY_SQL),
    "log_file_summary": (logs.log_file_summary, logs.LOG_FILE_SUMMARY_SQL),
    "exception_types_by_file": (logs.exception_types_by_file, logs.EXCEPTION_TYPES_BY_FILE_SQL),
    "log_errors_per_hour": (logs.log_errors_per_hour, logs.LOG_ERRORS_PER_HOUR_SQL),
    "log_late_lines": (logs.log_late_lines, logs.LOG_LATE_LINES_SQL),
    "log_error_groups": (logs.log_error_groups, logs.LOG_ERROR_GROUPS_SQL),
    "order_log_trail": (logs.order_log_trail, logs.ORDER_LOG_TRAIL_SQL),
    "revenue_rollup": (revenue.revenue_rollup, revenue.REVENUE_ROLLUP_SQL),
    "payment_retry_sessions": (
        payments.payment_retry_sessions, payments.PAYMENT_RETRY_SESSIONS_SQL
    ),
    "declines_during_incidents": (
        payments.declines_during_incidents, payments.DECLINES_DURING_INCIDENTS_SQL
    ),
    "products_bought_together": (
        sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL
    ),
    "customer_retention": (sales.customer_retention, sales.CUSTOMER_RETENTION_SQL),
}

# Jobs that publish files: compared on the rows they return.
PUBLISHING = {
    "daily_revenue_report": (revenue.daily_revenue_report, revenue.DAILY_REVENUE_SQL),
    "revenue_csv_export": (revenue.revenue_csv_export, revenue.REVENUE_CSV_EXPORT_SQL),
    "order_items_dedup": (revenue.order_items_dedup, revenue.ORDER_ITEMS_DEDUP_SQL),
    "category_price_report": (products.category_price_report, products.CATEGORY_PRICE_REPORT_SQL),
    "product_ingest_text": (products.product_ingest_text, products.PRODUCT_INGEST_TEXT_SQL),
    "order_ingest_text": (orders.order_ingest_text, orders.ORDER_INGEST_TEXT_SQL),
    "order_text_to_export_format": (
        orders.order_text_to_export_format, orders.ORDER_TEXT_TO_EXPORT_FORMAT_SQL
    ),
    "log_search": (logs.log_search, logs.LOG_SEARCH_SQL),
    "log_search_by_pattern": (logs.log_search_by_pattern, logs.LOG_SEARCH_BY_PATTERN_SQL),
    "log_records": (logs.log_records, logs.LOG_RECORDS_SQL),
    "sales_table": (sales.sales_table, sales.SALES_TABLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(PUBLISHING))
def test_published_rows_match_reference_sql(spark, sf001, scratch_dir, name):
    job, sql = PUBLISHING[name]
    assert_same(job(spark, sf001, out_dir=scratch_dir), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_reference_sql(spark, odd_dir, name):
    """The small tables with nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", ["log_search", "order_ingest_text", "category_price_report", "sales_table"])
def test_odd_rows_published(spark, odd_dir, scratch_dir, name):
    job, sql = PUBLISHING[name]
    assert_same(job(spark, odd_dir, out_dir=scratch_dir), sql, odd_dir)
