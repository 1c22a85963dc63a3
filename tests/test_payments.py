"""Payment operators against sequential models, with hot keys, ties and missing values."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from storelens.operators.ordered import counts_within
from storelens.operators.payments import declines_during_incidents, payment_retry_sessions

ATTEMPTS = "attempt_id long, attempt_order_id long, attempted_at long, result string"


def sittings(rows, gap):
    found, by_order = [], {}
    for attempt, order, at, result in set(rows):
        if at is not None:
            by_order.setdefault(order, []).append((at, attempt, result))
    for order, tries in by_order.items():
        tries.sort()
        runs = [[tries[0]]]
        for before, now in zip(tries, tries[1:], strict=False):
            runs.append([now]) if now[0] - before[0] > gap else runs[-1].append(now)
        found += [
            (order, r[0][0], r[-1][0], len(r), sum(t[2] != "APPROVED" for t in r), r[-1][2]) for r in runs
        ]
    return sorted(found)


@pytest.mark.parametrize("gap", [1, 7, 10])
def test_payment_retry_sessions(spark, gap):
    """One order has most attempts; many lie exactly ``gap`` apart, some before 1970."""
    pick = random.Random(gap)
    rows = [
        (i, pick.choice([1, 1, 1, 2, 3]), pick.choice([None, *range(-200, 4000, gap if i % 2 else 3)]),
         pick.choice(["APPROVED", "DECLINED", "TIMEOUT"]))
        for i in range(500)
    ]
    rows += rows[:40]
    table = spark.createDataFrame(rows, ATTEMPTS)
    assert sorted(map(tuple, payment_retry_sessions(table, gap).collect())) == sittings(rows, gap)
    assert payment_retry_sessions(table.limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [3, 1_000])
def test_counts_within_spans(spark, bucket):
    """Overlapping, touching and empty spans against a comparison with every event."""
    pick = random.Random(bucket)
    events = [(pick.randrange(-50, 300), pick.choice([True, False, None])) for _ in range(400)] + [(None, True)]
    spans = [(i, s, s + pick.choice([0, 1, 5, 90])) for i, s in enumerate(pick.choices(range(-60, 320), k=60))]
    got = counts_within(
        spark.createDataFrame(spans, "span long, started_at long, ended_at long"), ["span"],
        spark.createDataFrame(events, "at long, bad boolean"), "at", F.col("bad"), bucket,
    )
    want = []
    for i, start, end in spans:
        held = [bad for at, bad in events if at is not None and start <= at <= end]
        want.append((i, start, len(held), sum(bad is True for bad in held)))
    assert sorted(map(tuple, got.collect())) == want


def test_incidents_span_hosts_and_end_after_quiet(spark):
    # Log lines and payments made up for this test.
    lines = [
        ("/a/pay/x.log", 1, "2014-01-01 00:00:00,000 ERROR [t] l - m"),
        ("/b/pay/y.log", 1, "2014-01-01 00:05:00,000 error"),
        ("/b/pay/y.log", 2, "2014-01-01 00:10:00,001 ERROR x"),
        ("/b/pay/y.log", 3, "2014-02-30 00:10:00,001 ERROR no such day"),
        ("/b/pay/y.log", 4, "2014-01-01 00:07:00,000 ERRORS x"),
        ("/b/web/y.log", 1, "2014-01-01 00:00:00,000 INFO ERROR"),
    ]
    start, minute = 1_388_534_400_000, 60_000
    attempts = [(1, 1, start, "DECLINED"), (1, 1, start, "DECLINED"), (2, 1, start + 10 * minute, "APPROVED"),
                (3, 1, start + 15 * minute + 2, "DECLINED"), (4, 1, start - 1, "DECLINED"), (5, 1, None, "DECLINED")]
    lines, attempts = spark.createDataFrame(lines, "file string, line_no long, line string"), spark.createDataFrame(attempts, ATTEMPTS)
    got = sorted(map(tuple, declines_during_incidents(lines, attempts).collect()))
    assert got == [
        ("pay", start, start + 10 * minute, 2, 2, 1),
        ("pay", start + 10 * minute + 1, start + 15 * minute + 1, 1, 0, 0),
    ]
    assert [tuple(r)[4:] for r in declines_during_incidents(lines, attempts.limit(0)).collect()] == [(0, 0)] * 2
    assert declines_during_incidents(lines.limit(0), attempts).count() == 0
