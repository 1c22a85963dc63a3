"""Rows that the shop's exports seldom hold. All values are made up for the tests."""

from __future__ import annotations

import datetime

from storelens.functions.dates_text import date_text_to_epoch_ms
from storelens.operators import models, revenue
from storelens.plans.revenue import revenue_csv_export
from storelens.sources.text import scan_text_tree
from tests.test_models import DAY_MS, ITEMS, ORDERS, START


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2014-01-01 10:00:60.0",), ("2014-01-01 10:00:59.0",)], "t string")
    assert [r[0] is None for r in df.select(date_text_to_epoch_ms("t")).collect()] == [True, False]


def test_status_with_a_line_break_is_one_row(spark, tmp_path):
    orders = [(1, START, 1, "ON\nHOLD"), (2, START, 1, "CLOSED")]
    items = [(1, 1, 7, 1, 5.0, 5.0), (2, 2, 7, 1, 6.0, 6.0)]
    spark.createDataFrame(orders, ORDERS).write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.createDataFrame(items, ITEMS).write.parquet(f"{tmp_path}/order_items.parquet")
    lines = [r.line for r in revenue_csv_export(spark, str(tmp_path)).collect()]
    assert len(lines) == 2 and any("ON\nHOLD" in line for line in lines)


def test_file_names_come_back_as_they_are(spark, tmp_path):
    folder = tmp_path / "a b+c"
    folder.mkdir()
    (folder / "é 100%.log").write_text("x\n")
    assert [r.file for r in scan_text_tree(spark, str(tmp_path)).collect()] == ["/a b+c/é 100%.log"]


def test_unknown_department_and_a_product_on_most_orders(spark):
    n = 2_000
    orders = spark.createDataFrame([(i, START, 1, "COMPLETE") for i in range(n)], ORDERS)
    items = [(i, i, 7 if i % 10 else 8, 1, 1.0, 1.0) for i in range(n)] + [(n, 1, 9, 1, 1.0, 1.0)]
    products = spark.createDataFrame([(7, 1), (8, 2)], "productID int, productCatID int")
    categories = spark.createDataFrame(
        [(1, 5, "c"), (2, 99, "d")], "category_id bigint, category_department_id bigint, category_name string"
    )
    departments = spark.createDataFrame([(5, "e")], "department_id bigint, department_name string")
    got = revenue.yearly_revenue_by_department(
        orders, spark.createDataFrame(items, ITEMS), products, categories, departments
    )
    rows = {r.department_id: (float(r.revenue), r.orders) for r in got.collect()}
    assert rows == {5: (1800.0, 1800), None: (201.0, 201)}


def test_forecast_reads_all_history(spark):
    days = 500  # a jump more than a year before the end still bends the line
    orders = [(i, START + i * DAY_MS, 1, "COMPLETE") for i in range(days)]
    items = [(i, i, 7, 1, 100.0 if i >= 100 else 1_000.0, 1.0) for i in range(days)]
    trend = models.daily_revenue_forecast(
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(items, ITEMS), horizon=1
    ).first()
    assert trend.forecast_date == datetime.date(2014, 1, 1) + datetime.timedelta(days=days)
    assert trend.trend < 50
