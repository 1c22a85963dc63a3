"""Writers: codecs, single-file output, overwrite, delimited text rendering, Avro."""

from __future__ import annotations

import glob
import os
import tempfile

from decimal import Decimal

import pyarrow.parquet as pq

from storelens.sinks.writers import sink_delimited, sink_parquet
from storelens.sources.tables import AVRO_FORMAT, scan_avro

# Made-up report rows with values that need quoting.
ROWS = [
    (1, "plain", Decimal("10.50")),
    (2, "with, comma", Decimal("0.00")),
    (3, 'with "quote"', None),
    (4, " blanks ", Decimal("-1.25")),
    (5, None, Decimal("3.00")),
]
SCHEMA = "id int, status string, amount decimal(18,2)"


def parts(path, suffix):
    return sorted(glob.glob(os.path.join(path, f"*{suffix}")))


def test_parquet_codecs_single_file_and_overwrite(spark):
    out = tempfile.mkdtemp(prefix="sink-")
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    for codec in ("gzip", "snappy"):
        path = f"{out}/{codec}"
        sink_parquet(df, path, codec, single_file=True)
        sink_parquet(df, path, codec, single_file=True)
        files = parts(path, ".parquet")
        assert len(files) == 1
        meta = pq.ParquetFile(files[0]).metadata
        assert meta.row_group(0).column(0).compression.lower() == codec
        assert spark.read.parquet(path).count() == len(ROWS)


def test_delimited_text_quotes_only_when_needed(spark):
    out = tempfile.mkdtemp(prefix="sink-")
    df = spark.createDataFrame(ROWS, SCHEMA).orderBy("id")
    sink_delimited(df, f"{out}/csv", single_file=True)
    files = parts(f"{out}/csv", ".txt")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        assert f.read().split("\n") == [
            "1,plain,10.50",
            '2,"with, comma",0.00',
            '3,"with ""quote""",',
            "4, blanks ,-1.25",
            "5,,3.00",
            "",
        ]


def test_avro_round_trip(spark):
    out = tempfile.mkdtemp(prefix="avro-")
    df = spark.createDataFrame([(1, 1374710400000, 101, "CLOSED")],
                               "order_id long, order_date long, order_customer_id long, order_status string")
    df.write.format(AVRO_FORMAT).mode("overwrite").save(f"{out}/orders")
    back = scan_avro(spark, f"{out}/orders")
    assert [tuple(r) for r in back.collect()] == [(1, 1374710400000, 101, "CLOSED")]


def test_daily_revenue_report_from_avro_exports(spark, sf0001):
    from storelens.plans import revenue
    from storelens.plans.inputs import order_items, shop_orders

    exports = tempfile.mkdtemp(prefix="avro-exports-")
    shop_orders(spark, sf0001).write.format(AVRO_FORMAT).save(f"{exports}/shop_orders.avro")
    order_items(spark, sf0001).write.format(AVRO_FORMAT).save(f"{exports}/order_items.avro")
    from_avro = revenue.daily_revenue_report(
        spark, exports, out_dir=tempfile.mkdtemp(prefix="out-"), fmt="avro"
    )
    from_parquet = revenue.daily_revenue(spark, sf0001)
    assert [tuple(r) for r in from_avro.collect()] == [tuple(r) for r in from_parquet.collect()]
