"""Error windows judge each file on its own, and the revenue table is whole after every batch."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from storelens.sources.tables import SCHEMAS
from storelens.streaming.logs import error_windows, start_error_windows
from storelens.streaming.revenue import published_revenue, start_daily_revenue


def deliver(spark, landing, name, columns, schema, start):
    """Lands one Parquet file, then runs the query until it has taken it."""
    pq.write_table(pa.table(columns), os.path.join(landing, name))
    query = start(spark.readStream.schema(schema).parquet(landing))
    query.awaitTermination()
    query.stop()


def test_error_windows_of_files_from_different_months(spark):
    landing, out, cp = (tempfile.mkdtemp(prefix="errors-") for _ in range(3))
    # Made-up records: a new file, then one a year older; in each, the last record is late.
    new = ["2014-12-01 10:00:00,000", "2014-12-01 10:09:59,999", "2014-12-01 12:00:00,000",
           "2014-12-01 10:30:00,000"]
    old = [stamp.replace("2014-12", "2013-07") for stamp in new]
    first = [("/new.log", i + 1, s) for i, s in enumerate(new[:2])]
    second = [("/new.log", i + 3, s) for i, s in enumerate(new[2:])]
    second += [("/old.log", i + 1, s) for i, s in enumerate(old)]
    for name, rows in (("a.parquet", first), ("b.parquet", second)):
        columns = {
            "file": [r[0] for r in rows],
            "line_no": pa.array([r[1] for r in rows], pa.int64()),
            "line": [f"{r[2]} ERROR made up" for r in rows],
        }
        deliver(spark, landing, name, columns, SCHEMAS["log_lines"],
                lambda stream: start_error_windows(stream, out, cp))
    shown = error_windows(spark, out).selectExpr("file", "unix_seconds(window_start) s", "errors")
    at = lambda *t: int(datetime.datetime(*t, tzinfo=datetime.timezone.utc).timestamp())
    assert sorted(tuple(r) for r in shown.collect()) == [
        ("/new.log", at(2014, 12, 1, 10), 2),
        ("/new.log", at(2014, 12, 1, 12), 1),
        ("/old.log", at(2013, 7, 1, 10), 2),
        ("/old.log", at(2013, 7, 1, 12), 1),
    ]


def test_revenue_is_whole_after_every_batch(spark):
    landing, out, cp = (tempfile.mkdtemp(prefix="revenue-") for _ in range(3))
    # Made-up orders of one day; one has no status, and item rows of order 9 match nothing.
    orders = spark.createDataFrame(
        [(1, 0, "CLOSED"), (2, 0, "CLOSED"), (3, 0, None)],
        "order_id long, order_date long, order_status string",
    )
    schema = "order_item_order_id long, order_item_subtotal double"
    batches = [[(1, 1.5), (1, 2.0), (9, 7.0)], [(1, 0.5), (2, 1.0), (3, None)], [(3, 4.0)]]
    wanted = [
        {"CLOSED": (Decimal("3.50"), 1)},
        {"CLOSED": (Decimal("5.00"), 2), None: (None, 1)},
        {"CLOSED": (Decimal("5.00"), 2), None: (Decimal("4.00"), 1)},
    ]
    for i, (rows, want) in enumerate(zip(batches, wanted, strict=True)):
        columns = {
            "order_item_order_id": pa.array([r[0] for r in rows], pa.int64()),
            "order_item_subtotal": pa.array([r[1] for r in rows], pa.float64()),
        }
        deliver(spark, landing, f"{i}.parquet", columns, schema,
                lambda stream: start_daily_revenue(stream, orders, out, cp))
        got = published_revenue(spark, out).collect()
        assert {r.order_status: (r.total_amount, r.total_orders) for r in got} == want
