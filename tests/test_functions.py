"""Column helpers against plain Python on edge cases."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from storelens.functions.dates_text import date_text_prefix, date_text_to_epoch_ms
from storelens.functions.text import (
    csv_field,
    is_decimal_text,
    is_int32_text,
    is_int64_text,
    strip_one_cr,
)


def values(spark, items, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_integer_and_decimal_texts(spark):
    texts = ["7", " 7 ", "+5", "-0", "", " ", "1e3", "1.0", "12x",
             "9223372036854775807", "9223372036854775808", "2147483648", None]
    assert values(spark, texts, is_int64_text) == [
        True, True, True, True, False, False, False, False, False, True, False, True, False,
    ]
    assert values(spark, texts, is_int32_text) == [
        True, True, True, True, False, False, False, False, False, False, False, False, False,
    ]
    prices = ["5.41", " 0.00 ", "-5.00", "1.", ".5", "N/A", "1e5", "NaN", "Infinity", "", None]
    assert values(spark, prices, is_decimal_text) == [
        True, True, True, True, True, False, False, False, False, False, False,
    ]


def test_strip_one_cr_and_csv_field(spark):
    assert values(spark, ["a\r", "a\r\r", "a\rb", "a"], strip_one_cr) == ["a", "a\r", "a\rb", "a"]
    assert values(spark, ["x", "a,b", 'say "hi"', "two\nlines", " pad ", None], csv_field) == [
        "x", '"a,b"', '"say ""hi"""', '"two\nlines"', " pad ", "",
    ]


def test_date_text_to_epoch_ms(spark):
    texts = [
        "2013-07-25 00:00:00.0",
        "2013-07-25",
        "2013-07-29 04:00:00.123456",
        "2014-12-31 23:59:59",
        "2013-02-30",
        "2013-07-25 25:00:00.0",
        "2013-07-25T00:00:00",
        "",
        None,
    ]

    def expected(t):
        for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
            try:
                d = datetime.datetime.strptime(t, fmt).replace(tzinfo=datetime.timezone.utc)
            except (TypeError, ValueError):
                continue
            return int(d.replace(microsecond=0).timestamp()) * 1000 + d.microsecond // 1000
        return None

    assert values(spark, texts, date_text_to_epoch_ms) == [expected(t) for t in texts]
    days = values(spark, ["2014-07-01 x", "2014-7-01", "2014-07"], lambda c: date_text_prefix(c, "day"))
    assert days == ["2014-07-01", None, None]
