"""Log records, order trails and error rates on lines made up for these tests."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from storelens.operators.records import error_rate_shifts, log_records, order_log_trail, steady_periods

LINES = "file string, line_no long, line string"
AT = "2014-07-25 10:12:01,123"


@pytest.mark.parametrize("bucket", [2, 1 << 20])
def test_log_records(spark, bucket):
    """Stack traces run over several buckets of lines."""
    text = [
        "banner\r", "", f"{AT} info [t-1] shop.Cart - added - twice  \r", f"{AT} ERROR [t] l - boom",
        "\tat a", "", "\tat b", "\tat c\r", "\tat d", f"{AT} WARN", f"{AT}  odd", f"{AT} DEBUG [t] no dash",
    ]
    lines = [("/x/f.log", i, line) for i, line in enumerate(text, 1)] + [("g", 7, "alone")]
    got = log_records(spark.createDataFrame(lines, LINES), bucket).orderBy("file", "line_no").collect()
    assert [tuple(r)[1:] for r in got] == [
        (1, None, None, None, None, None, "banner\n", 2),
        (3, AT, "INFO", "t-1", "shop.Cart", "added - twice", None, 1),
        (4, AT, "ERROR", "t", "l", "boom", "\tat a\n\n\tat b\n\tat c\n\tat d", 6),
        (10, AT, "WARN", None, None, "", f"{AT}  odd", 2),
        (12, AT, "DEBUG", None, None, "[t] no dash", None, 1),
        (7, None, None, None, None, None, "alone", 1),
    ]
    assert log_records(spark.createDataFrame([], LINES)).count() == 0


def test_order_log_trail(spark):
    lines = [
        ("/h/pay/1.log", 1, f"{AT} ERROR order=007 order=7 reorder=8x Order=9"),
        ("/g/pay/1.log", 1, f"{AT[:-1]}0 INFO order=7"),
        ("/h/cart/1.log", 1, f"{AT[:-1]}9 error order=7, order=99999999999999999999 order="),
        ("/h/cart/1.log", 2, "\tat order=7"),
    ]
    orders = spark.createDataFrame([(7, "COMPLETE"), (1, "CLOSED")], "order_id long, order_status string")
    got = sorted(map(tuple, order_log_trail(spark.createDataFrame(lines, LINES), orders).collect()))
    assert got == [
        (7, 3, 2, ["cart", "pay"], f"{AT[:-1]}0", f"{AT[:-1]}9", "COMPLETE"),
        (8, 1, 1, ["pay"], AT, AT, None),
    ]


def worth(records, errors, edges, penalty):
    part = lambda k, n: k * math.log(k / n) if k else 0.0
    total = 0.0
    for a, b in itertools.pairwise(edges):
        n, e = sum(records[a:b]), sum(errors[a:b])
        total += part(e, n) + part(n - e, n) - penalty
    return total


def test_steady_periods_are_the_best_division():
    pick = random.Random(5)
    for _ in range(30):
        days = pick.randrange(1, 9)
        records = [pick.randrange(1, 60) for _ in range(days)]
        errors = [pick.choice([0, n, pick.randrange(n + 1)]) for n in records]
        divisions = [
            [0, *inner, days] for k in range(days) for inner in itertools.combinations(range(1, days), k)
        ]
        best = max(worth(records, errors, d, 3.0) for d in divisions)
        found = steady_periods(np.array(records), np.array(errors), 3.0)
        assert worth(records, errors, found, 3.0) == pytest.approx(best)


def test_error_rate_shifts(spark):
    """One service gets worse on the 11th; the other stays as it is."""
    lines = [
        (f"/{n % 3}/{service}/a.log", n, f"2014-01-{day:02} 00:00:00,000 {'error' if n < bad else 'INFO'} x")
        for service, later in (("web", 30), ("pay", 5))
        for day in range(1, 21)
        for n, bad in ((n, later if day > 10 else 5) for n in range(100))
    ]
    lines += [("/0/web/a.log", 0, "2014-02-31 00:00:00,000 ERROR x"), ("/0/web/a.log", 0, "ERROR")]
    got = error_rate_shifts(spark.createDataFrame(lines, LINES)).orderBy("service", "first_day").collect()
    assert [(r.service, r.first_day.day, r.last_day.day, r.records, r.errors, r.error_rate) for r in got] == [
        ("pay", 1, 20, 2000, 100, 0.05), ("web", 1, 10, 1000, 50, 0.05), ("web", 11, 20, 1000, 300, 0.3),
    ]
    assert error_rate_shifts(spark.createDataFrame([], LINES)).count() == 0
