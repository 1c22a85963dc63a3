"""Price history and paid orders while rows arrive in any order, with restarts."""

from __future__ import annotations

import random

import pytest

from storelens.operators.products import price_history
from storelens.streaming.payments import paid_orders, start_paid_orders
from storelens.streaming.prices import current_price_history, rejected_listings, start_price_history

LISTINGS = "listing_id long, listed_at long, value string"


def periods(listed):
    """``listed``: rows of product, time, listing id and price."""
    found = []
    for product in {row[0] for row in listed}:
        newest = {at: price for p, at, _, price in sorted(listed) if p == product}
        changes = []
        for at in sorted(newest):
            if not changes or changes[-1][1] != newest[at]:
                changes.append((at, newest[at]))
        ends = [at for at, _ in changes[1:]] + [None]
        found += [(product, at, end, price) for (at, price), end in zip(changes, ends, strict=True)]
    return sorted(found, key=lambda row: row[:2])


@pytest.mark.parametrize("bucket", [5, 10_000])
def test_price_history(spark, bucket):
    """One product has most listings; prices repeat and times tie."""
    pick = random.Random(bucket)
    listed = [(pick.choice([1, 1, 1, 2, 3]), pick.randrange(-40, 200), i, pick.randrange(3)) for i in range(300)]
    table = spark.createDataFrame(listed, "productID int, listed_at long, listing_id long, price int")
    assert sorted(map(tuple, price_history(table, bucket).collect())) == periods(listed)


def test_late_listings_divide_stored_periods(spark, scratch_dir):
    pick = random.Random(3)
    listed = [(pick.randrange(1, 6), pick.randrange(50), i, pick.randrange(1, 4)) for i in range(60)]
    rows = [(i, at, f"{p}|1|name||{price}.00|image") for p, at, i, price in listed]
    rows += [(90, None, "1|1|n||5.00|i"), (91, 5, "1|1|n||N/A|i"), (92, 5, "short")]
    pick.shuffle(rows)
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    for wave in (rows[:20], rows[20:23], [], rows[23:]):
        spark.createDataFrame(wave, LISTINGS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(LISTINGS).option("maxFilesPerTrigger", 1).parquet(landing)
        start_price_history(stream, out, f"{scratch_dir}/checkpoint", parts=3).awaitTermination()
    assert sorted(map(tuple, current_price_history(spark, out).collect())) == periods(listed)
    reasons = {r.listing_id: r.reason for r in rejected_listings(spark, out).collect()}
    assert reasons == {90: "no_time", 91: "bad_price", 92: "short"}
    # A lost checkpoint repeats every batch, which changes nothing.
    stream = spark.readStream.schema(LISTINGS).option("maxFilesPerTrigger", 1).parquet(landing)
    start_price_history(stream, out, f"{scratch_dir}/again", parts=3).awaitTermination()
    assert sorted(map(tuple, current_price_history(spark, out).collect())) == periods(listed)


def test_paid_orders_in_any_order_of_arrival(spark, scratch_dir):
    orders_schema, attempts_schema = (
        "order_id long, order_date long", "attempt_order_id long, attempted_at long, result string"
    )
    orders = [[(1, 100), (2, 100)], [(3, 100), (4, None), (5, 100)]]
    attempts = [
        [(3, 110, "APPROVED"), (1, 111, "APPROVED"), (2, 99, "APPROVED"), (5, None, "APPROVED")],
        [(1, 110, "APPROVED"), (1, 100, "DECLINED"), (2, 111, "APPROVED"), (3, 110, "APPROVED"), (9, 100, "APPROVED")],
    ]
    for o, a in zip(orders, attempts, strict=True):
        streams = []
        for name, rows, schema in (("orders", o, orders_schema), ("attempts", a, attempts_schema)):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch_dir}/{name}")
            streams.append(
                spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/{name}")
            )
        start_paid_orders(*streams, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", within_ms=10).awaitTermination()
    got = sorted(map(tuple, paid_orders(spark, f"{scratch_dir}/out").collect()))
    assert got == [(1, 100, 110), (2, 100, None), (3, 100, 110), (5, 100, None)]
