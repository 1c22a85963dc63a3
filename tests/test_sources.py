"""Readers: numbered lines from directory trees, and the raw text parsers' accept/reject rules."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from storelens.sources.orders_text import accepted_orders, parse_order_text, rejected_orders
from storelens.sources.products_text import (
    accepted_products,
    parse_product_text,
    rejected_products,
)
from storelens.sources.text import scan_text_tree


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_tree_scan_numbers_lines_across_splits(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    big = "".join(f"line {i} payment\n" for i in range(1, 5001))
    write(root, "var/log/a/big.log", big)
    write(root, "var/log/a/b/nested.log", "one\ntwo")
    write(root, "var/log/empty.log", "")
    write(root, "var/log/crlf.log", "x\r\ny\r\n")
    write(root, "var/log/.hidden.log", "secret\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = scan_text_tree(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {(r.file, r.line_no): r.line for r in rows}
    expected = {("/var/log/a/big.log", i): f"line {i} payment" for i in range(1, 5001)}
    expected.update({
        ("/var/log/a/b/nested.log", 1): "one",
        ("/var/log/a/b/nested.log", 2): "two",
        ("/var/log/crlf.log", 1): "x\r",
        ("/var/log/crlf.log", 2): "y\r",
    })
    assert got == expected
    assert len(rows) == len(expected)


# Catalogue lines made up for the test, including broken ones.
PRODUCT_LINES = [
    "1|2|Ball||99.99|img/1",
    '2|2|Net, large|"outdoor|29.97|img/2',
    "3|2|Goal||100.00|img/3",
    "4|3|Sticker||0.00|img/4|extra",
    "5|3|Cap||10.01|img/5",
    "6|4|Bike||150.00|img/6",
    "7|5|Sock||20.00|img/7",
    "7|5|Sock||30.00|img/7",
    "8|6|Voucher||-5.00|img/8\r",
    " 9 |6|Spaced|| 1.50 |img/9",
    "10|x|Bad||1.00|img/10",
    "11|2",
    "",
    "12|2|NoPrice||N/A|img/12",
    "99999999999|2|Huge||1.00|img/13",
]


def test_product_parse_accepts_and_rejects(spark):
    lines = spark.createDataFrame([(v,) for v in PRODUCT_LINES], "value string")
    parsed = parse_product_text(lines)
    ok = {r.productID: r for r in accepted_products(parsed).collect()}
    assert set(ok) == {1, 2, 3, 4, 5, 6, 7, 8, 9}
    assert ok[2].productName == "Net, large" and ok[2].productDesc == '"outdoor'
    assert ok[1].productDesc == ""
    assert ok[4].productImage == "img/4"
    assert ok[8].productImage == "img/8" and str(ok[8].price_exact) == "-5.00"
    assert str(ok[9].price_exact) == "1.50"
    reasons = {r.value: r.reason for r in rejected_products(parsed).collect()}
    assert reasons == {
        "10|x|Bad||1.00|img/10": "bad_id",
        "11|2": "short",
        "": "short",
        "12|2|NoPrice||N/A|img/12": "bad_price",
        "99999999999|2|Huge||1.00|img/13": "bad_id",
    }
    assert accepted_products(parsed).count() == len(PRODUCT_LINES) - 5


# Order dump lines made up for the test, including broken ones.
ORDER_LINES = [
    "1,2013-07-25 00:00:00.0,101,CLOSED",
    " 2,2013-07-25,102,COMPLETE\r",
    "3,2013-07-25 00:00:00.0,,COMPLETE",
    "4,2013-07-29 04:00:00.0,12x,COMPLETE",
    "5,2014-07-01 00:00:00.0,104,PENDING,web",
    "6,2014-07-01 00:00:00.0,105",
    "order_id,order_date,order_customer_id,order_status",
    "7,2014-07-01 00:00:00.0,106,",
    "7,2014-07-01 00:00:00.0,106,",
]


def test_order_parse_accepts_and_rejects(spark):
    lines = spark.createDataFrame([("f", v) for v in ORDER_LINES], "file string, value string")
    parsed = parse_order_text(lines)
    ok = [tuple(r) for r in accepted_orders(parsed).orderBy("order_id").collect()]
    assert ok == [
        (1, "2013-07-25 00:00:00.0", 101, "CLOSED"),
        (2, "2013-07-25", 102, "COMPLETE"),
        (5, "2014-07-01 00:00:00.0", 104, "PENDING"),
        (7, "2014-07-01 00:00:00.0", 106, ""),
        (7, "2014-07-01 00:00:00.0", 106, ""),
    ]
    reasons = sorted((r.value, r.reason) for r in rejected_orders(parsed).collect())
    assert reasons == sorted([
        ("3,2013-07-25 00:00:00.0,,COMPLETE", "bad_customer"),
        ("4,2013-07-29 04:00:00.0,12x,COMPLETE", "bad_customer"),
        ("6,2014-07-01 00:00:00.0,105", "short"),
        ("order_id,order_date,order_customer_id,order_status", "bad_id"),
    ])
    relaxed = accepted_orders(parse_order_text(lines, allow_empty_customer=True))
    assert relaxed.filter(F.col("order_id") == 3).count() == 1


def test_ingest_from_text_files(spark):
    root = tempfile.mkdtemp(prefix="dump-")
    write(root, "orders/part-0", "\n".join(ORDER_LINES) + "\n")
    write(root, "products/part-0", "\n".join(PRODUCT_LINES[:9]) + "\r\n")
    from storelens.sources import ingest_orders, ingest_products

    orders = ingest_orders(spark, f"{root}/orders")
    assert accepted_orders(orders).count() == 5
    assert orders.filter(F.col("file").endswith("orders/part-0")).count() == len(ORDER_LINES)
    products = ingest_products(spark, f"{root}/products")
    assert accepted_products(products).count() == 9
