"""Sales operators on small tables with hot keys, ties and missing values."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from storelens.operators.sales import customer_retention, listed_at_order_time, products_bought_together
from storelens.plans.sales import sales_table

LISTINGS = "listing_id long, listed_at long, product_id long, category_id long, list_price long"


def test_latest_listing_at_order_time(spark):
    """One product holds most orders; its listings lie many buckets apart."""
    pick = random.Random(2)
    listings = [(i, pick.randrange(0, 1000, 50), pick.choice([1, 1, 2]), i, i) for i in range(30)]
    listings += [(99, None, 1, 1, 1), (98, 5, None, 1, 1)]
    sold = [(i, pick.choice([1, 1, 1, 2, 3]), pick.choice([pick.randrange(0, 1100), 50, 100])) for i in range(300)]
    sold += [(900, 1, None), (901, None, 500), (902, None, None), (0, *sold[0][1:])]
    got = listed_at_order_time(
        spark.createDataFrame(sold, "item long, product_id long, order_date long"),
        spark.createDataFrame(listings, LISTINGS),
        bucket_ms=10,
    )
    want = []
    for item, product, at in sold:
        known = [(t, i) for i, t, p, *_ in listings if None not in (t, p, product, at) and p == product and t <= at]
        want.append((item, product, at, max(known)[1] if known else None))
    assert sorted(((*r[:3], r.category_id) for r in got.collect()), key=str) == sorted(want, key=str)


def test_sales_table_publishes_quarantines(spark, odd_dir, scratch_dir):
    sold = sales_table(spark, odd_dir, scratch_dir)
    count = sold.count()
    items = spark.read.parquet(f"{odd_dir}/order_items.parquet").dropDuplicates(["order_item_id"])
    unknown = spark.read.parquet(f"{scratch_dir}/unknown_orders")
    assert unknown.count() > 0 and unknown.count() + count == items.count()
    rejected = spark.read.parquet(f"{scratch_dir}/rejected_listings")
    assert {r.reason for r in rejected.select("reason").collect()} <= {"short", "bad_id", "bad_price"}
    assert rejected.filter("value IS NULL").count() == 0 < rejected.count()
    months = spark.read.parquet(f"{scratch_dir}/sales").filter("order_month = date_format(order_date, 'yyyy-MM')")
    assert months.count() == sold.filter("order_date IS NOT NULL").count()
    assert sales_table(spark, odd_dir, scratch_dir).count() == count


def pairs_plainly(items, k=5):
    baskets = defaultdict(set)
    for order, product in items:
        if order is not None:
            baskets[order].add(product)
    single = Counter(p for b in baskets.values() for p in b if p is not None)
    together = Counter(pair for b in baskets.values() for pair in itertools.permutations(b - {None}, 2))
    rows = []
    for p in single:
        ranked = sorted((-n, q) for (a, q), n in together.items() if a == p)[:k]
        rows += [
            (p, pos, q, -n, pytest.approx(-n * len(baskets) / (single[p] * single[q])))
            for pos, (n, q) in enumerate(ranked, 1)
        ]
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("large_order", [1_000, 7])
def test_products_bought_together(spark, large_order):
    """One order holds every product and one product is on every order."""
    pick = random.Random(4)
    items = [(o, pick.randrange(1, 40)) for o in range(60) for _ in range(3)]
    items += [(o, 1) for o in range(60)] + [(99, p) for p in range(1, 40)] * 2 + [(100, 77), (None, 1), (101, None), (5, None)]
    table = spark.createDataFrame(items, "order_item_order_id long, order_item_product_id long")
    got = products_bought_together(table, large_order=large_order)
    assert sorted(map(tuple, got.collect())) == pairs_plainly(items)
    assert products_bought_together(table.limit(0)).count() == 0


def test_customer_retention(spark):
    day = 86_400_000
    orders = [(1, 0), (1, 70 * day), (2, 0), (2, 1), (3, 40 * day), (None, 0), (4, None), (1, 70 * day), (5, -1)]
    table = spark.createDataFrame(orders, "order_customer_id long, order_date long")
    got = sorted(tuple(r)[:4] for r in customer_retention(table).collect())
    assert got == [
        ("1969-12", 0, 1, 1), ("1969-12", 1, 1, 0), ("1969-12", 2, 1, 0), ("1969-12", 3, 1, 0),
        ("1970-01", 0, 2, 2), ("1970-01", 1, 2, 0), ("1970-01", 2, 2, 1), ("1970-02", 0, 1, 1), ("1970-02", 1, 1, 0),
    ]
    assert customer_retention(table.limit(0)).count() == 0
