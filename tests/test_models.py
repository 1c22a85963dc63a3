"""The learned reports on made-up orders with a known pattern."""

from __future__ import annotations

import datetime
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from storelens.operators import models

ORDERS = "order_id bigint, order_date bigint, order_customer_id bigint, order_status string"
ITEMS = (
    "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
    "order_item_quantity int, order_item_subtotal double, order_item_product_price float"
)
DAY_MS = 86_400_000
START = int(datetime.datetime(2014, 1, 1, tzinfo=datetime.timezone.utc).timestamp() * 1000)


def test_forecast_continues_a_straight_line(spark):
    # Made-up history: one order per day whose revenue grows by 2.00 a day.
    days = 120
    orders = [(i, START + i * DAY_MS + 3_600_000, 1, "COMPLETE") for i in range(days)]
    items = [(i, i, 7, 1, 100.0 + 2 * i, 1.0) for i in range(days)]
    got = models.daily_revenue_forecast(
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(items, ITEMS), horizon=5
    ).orderBy("forecast_date").collect()
    last = datetime.date(2014, 1, 1) + datetime.timedelta(days=days - 1)
    assert [r.forecast_date for r in got] == [last + datetime.timedelta(days=k) for k in range(1, 6)]
    for k, r in enumerate(got, start=1):
        assert abs(float(r.revenue_forecast) - (100.0 + 2 * (days - 1 + k))) < 0.011
        assert abs(r.weekday_effect) < 1e-6


def test_fraud_model_separates_a_planted_pattern(spark):
    # Made-up orders: fraud ones are large night-time orders; the rest are small day orders.
    rnd = random.Random(3)
    orders, items, item_id = [], [], 0
    for oid in range(1, 1501):
        fraud = rnd.random() < 0.1
        hour = rnd.randint(0, 4) if fraud else rnd.randint(9, 21)
        n_items = rnd.randint(4, 7) if fraud else rnd.randint(1, 3)
        when = START + rnd.randint(0, 300) * DAY_MS + hour * 3_600_000
        orders.append((oid, when, rnd.randint(1, 300), "SUSPECTED_FRAUD" if fraud else "COMPLETE"))
        for _ in range(n_items):
            item_id += 1
            price = round(rnd.uniform(150, 400) if fraud else rnd.uniform(5, 60), 2)
            items.append((item_id, oid, rnd.randint(1, 50), 1, price, price))
    o = spark.createDataFrame(orders, ORDERS)
    i = spark.createDataFrame(items, ITEMS)
    features = models.with_class_weights(models.order_features(o, i))
    train = features.filter(F.col("order_id") % 5 != 0)
    held_out = features.filter(F.col("order_id") % 5 == 0)
    fitted = models.fraud_model(train).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(fitted.transform(held_out))
    assert auc > 0.95
    scores = models.fraud_risk_scores(o, i)
    assert scores.count() == sum(1 for r in orders if r[3] != "SUSPECTED_FRAUD")
    assert scores.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
