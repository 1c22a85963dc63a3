"""Report invariants: hand-made inputs, equivalent forms agreeing, results independent of
partitioning and session time zone, and approximate reports within their bounds."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens.operators import orders as order_ops
from storelens.operators import products as product_ops
from storelens.operators import revenue as rev
from storelens.plans import inputs
from storelens.plans import orders as order_jobs
from storelens.plans import products as product_jobs
from storelens.plans import revenue as revenue_jobs
from storelens.sources.products_text import accepted_products, parse_product_text

ORDERS = "order_id bigint, order_date bigint, order_customer_id bigint, order_status string"
ITEMS = (
    "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
    "order_item_quantity int, order_item_subtotal double, order_item_product_price float"
)

# Made-up orders and items; order 6 has no items and item 9 points to a missing order.
HAND_ORDERS = [
    (1, 1374710400000, 101, "CLOSED"),
    (2, 1374710400000, 102, "COMPLETE"),
    (3, 1374710400000, 101, "COMPLETE"),
    (4, 1375070400000, 103, "COMPLETE"),
    (5, 1404172800000, 104, "PENDING"),
    (6, 1404172800000, 105, "CLOSED"),
]
HAND_ITEMS = [
    (1, 1, 1, 1, 299.98, 299.98),
    (2, 2, 1, 1, 199.99, 199.99),
    (3, 2, 2, 1, 250.00, 250.00),
    (4, 3, 3, 1, 129.99, 129.99),
    (5, 4, 4, 2, 49.98, 24.99),
    (6, 4, 4, 2, 49.98, 24.99),
    (7, 5, 5, 1, 10.00, 10.00),
    (9, 99, 5, 1, 5.00, 5.00),
]


@pytest.fixture()
def hand(spark):
    return spark.createDataFrame(HAND_ORDERS, ORDERS), spark.createDataFrame(HAND_ITEMS, ITEMS)


def test_daily_revenue_hand_fixture(hand):
    o, i = hand
    got = [tuple(r) for r in rev.daily_revenue(o, i).collect()]
    day = __import__("datetime").date
    assert got == [
        (day(2014, 7, 1), "PENDING", Decimal("10.00"), 1),
        (day(2013, 7, 29), "COMPLETE", Decimal("99.96"), 1),
        (day(2013, 7, 25), "CLOSED", Decimal("299.98"), 1),
        (day(2013, 7, 25), "COMPLETE", Decimal("579.98"), 2),
    ]
    lines = [r.total_lines for r in rev.daily_revenue_lines(o, i).collect()]
    assert lines == [1, 2, 1, 3]


def test_zones_example(hand):
    o, _ = hand
    r = order_ops.order_dates_by_zone(o).filter("order_id = 4").first()
    assert (str(r.date_utc), str(r.date_new_york), str(r.date_los_angeles)) == (
        "2013-07-29", "2013-07-29", "2013-07-28"
    )


def test_monthly_breakdown_ties_and_totals(hand):
    o, _ = hand
    got = [tuple(r) for r in order_ops.monthly_status_breakdown(o).collect()]
    assert got == [
        ("2014-07", 2, "CLOSED", 1),
        ("2014-07", 2, "PENDING", 1),
        ("2013-07", 4, "COMPLETE", 3),
        ("2013-07", 4, "CLOSED", 1),
    ]


# Made-up catalogue lines.
CATALOGUE = [
    "1|2|Ball||99.99|img/1",
    '2|2|Net, large|"outdoor|29.97|img/2',
    "3|2|Goal||100.00|img/3",
    "4|3|Sticker||0.00|img/4|extra",
    "5|3|Cap||10.01|img/5",
    "6|4|Bike||150.00|img/6",
    "7|5|Sock||20.00|img/7",
    "7|5|Sock||30.00|img/7",
    "8|6|Voucher||-5.00|img/8",
]


def test_category_stats_hand_fixture(spark):
    lines = spark.createDataFrame([(v,) for v in CATALOGUE], "value string")
    products = accepted_products(parse_product_text(lines))
    got = {r.productCatID: r for r in product_ops.category_price_stats(products).collect()}
    assert sorted(got) == [2, 3, 5, 6]
    assert got[2].tot_products == 2 and got[2].avg_price == 64.98
    assert got[3].avg_price == 5.01 and got[3].min_price == 0.0
    assert got[5].tot_products == 1 and got[5].avg_price == 25.0
    assert got[6].max_price == -5.0 and got[6].min_price == -5.0
    rows = {r.productCatID: r for r in product_ops.category_price_stats_rows(products).collect()}
    assert rows[5].tot_products == 2 and rows[6].max_price == -5.0


def test_sql_forms_agree_with_dataframe_forms(spark, sf001):
    a = revenue_jobs.daily_revenue(spark, sf001)
    b = revenue_jobs.daily_revenue_decimal(spark, sf001)
    left = {(r[0], r[1]): (r[2], r[3]) for r in a.collect()}
    right = {(r[0], r[1]): (r[2], r[3]) for r in b.collect()}
    assert left == right
    c = product_jobs.category_price_report(spark, sf001, out_dir=None)
    d = product_jobs.category_price_stats_decimal(spark, sf001)
    cc = {r[0]: (r[1], r[2], Decimal(str(r[3])).quantize(Decimal("0.01")), r[4]) for r in c.collect()}
    dd = {r[0]: (r[1], r[2], r[3], r[4]) for r in d.collect()}
    assert cc == dd


def test_breakdowns_sum_to_totals(spark, sf001):
    counts = order_jobs.order_status_counts(spark, sf001).agg(F.sum("total_orders")).first()[0]
    assert counts == inputs.text_orders(spark, sf001).count()
    for df in (order_jobs.daily_status_breakdown(spark, sf001),
               order_jobs.monthly_status_breakdown(spark, sf001)):
        sums = df.groupBy("period", "total_orders").agg(F.sum("status_orders").alias("s"))
        assert sums.filter(F.col("s") != F.col("total_orders")).count() == 0
    hist = revenue_jobs.items_per_order_histogram(spark, sf001).agg(F.sum("orders")).first()[0]
    assert hist == inputs.shop_orders(spark, sf001).count()


def test_sorted_output_order(spark, sf001):
    rows = revenue_jobs.daily_revenue(spark, sf001).collect()
    keys = [(r.order_date, r.order_status or "") for r in rows if r.order_date]
    assert keys == sorted(keys, key=lambda k: (-k[0].toordinal(), k[1]))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    o, i = inputs.shop_orders(spark, sf001), inputs.order_items(spark, sf001)
    one = sorted((tuple(r) for r in rev.daily_revenue_lines(o.coalesce(1), i.coalesce(1)).collect()), key=repr)
    many = sorted((tuple(r) for r in rev.daily_revenue_lines(o.repartition(7), i.repartition(7)).collect()), key=repr)
    assert one == many
    p = inputs.products(spark, sf001)
    a = sorted((tuple(r) for r in product_ops.category_price_stats_rows(p.coalesce(1)).collect()), key=repr)
    b = sorted((tuple(r) for r in product_ops.category_price_stats_rows(p.repartition(7)).collect()), key=repr)
    assert a == b


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append((
                _rows(order_jobs.order_dates_by_zone(spark, sf001)),
                _rows(revenue_jobs.daily_revenue_new_york(spark, sf001)),
                _rows(order_jobs.monthly_status_breakdown(spark, sf001)),
                _rows(order_jobs.order_text_to_export_format(spark, sf001)),
            ))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def test_approximate_reports_within_bounds(spark, sf001):
    o, i = inputs.shop_orders(spark, sf001), inputs.order_items(spark, sf001)
    est = {r.period: r.customers_estimate for r in order_ops.approx_distinct_customers_by_month(o).collect()}
    exact = {
        r.period: r.n
        for r in o.filter(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull())
        .groupBy(F.date_format((F.col("order_date") / 1000).cast("timestamp"), "yyyy-MM").alias("period"))
        .agg(F.countDistinct("order_customer_id").alias("n"))
        .collect()
    } if spark.conf.get("spark.sql.session.timeZone") == "UTC" else None
    if exact is not None:
        assert set(est) == set(exact)
        assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    approx = {(r[0], r[1]): r[2] for r in rev.approx_daily_orders(o, i).collect()}
    real = {(r[0], r[1]): r[3] for r in rev.daily_revenue(o, i).collect()}
    assert set(approx) == set(real)
    assert all(abs(approx[k] - real[k]) <= 0.05 * real[k] for k in real)

    n = i.count()
    counts = {r[0]: r[1] for r in i.groupBy("order_item_product_id").count().collect()}
    top = {r[0]: r[1] for r in rev.approx_top_products(i).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[k] >= 0.009 * n and counts[k] - 0.001 * n <= v <= counts[k] for k, v in top.items())

    p = inputs.products(spark, sf001)
    prices = {}
    for r in p.select("productCatID", "productPrice").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in product_ops.approx_price_quantiles_by_category(p).collect():
        values = sorted(prices[r.productCatID])
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [k + 1 for k, x in enumerate(values) if x == v]
            assert any(abs(rank - q * r.n) <= 0.01 * r.n + 1 for rank in ranks)


def test_catalogue_latest_matches_last_listing(spark):
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    # A made-up catalogue: products listed again at new prices, plus broken lines.
    lines = [
        "1|2|Ball||10.00|img/1",
        "2|2|Net||20.00|img/2",
        "1|2|Ball||12.50|img/1",
        "3|4|Bad||N/A|img/3",
        "2|3|Net v2||19.99|img/2b",
        "3|4|Tent||99.00|img/3",
        "1|2|Ball||11.00|img/1",
        "",
    ]
    folder = tempfile.mkdtemp(prefix="catalogue-")
    pq.write_table(pa.table({"value": lines}), f"{folder}/product_text.parquet",
                   row_group_size=3)
    got = {r.productID: r for r in product_jobs.product_catalogue_latest(spark, folder).collect()}
    want = {}
    listings = {}
    for value in lines:
        f = value.split("|")
        if len(f) < 6 or not f[0].strip().isdigit() or not f[1].strip().isdigit():
            continue
        try:
            price = float(f[4])
        except ValueError:
            continue
        pid = int(f[0])
        want[pid] = (int(f[1]), f[2], price, f[5])
        listings[pid] = listings.get(pid, 0) + 1
    assert set(got) == set(want)
    for pid, (cat, name, price, image) in want.items():
        r = got[pid]
        assert (r.productCatID, r.productName, r.productImage) == (cat, name, image)
        assert abs(r.productPrice - price) < 1e-4
        assert r.listings == listings[pid]
