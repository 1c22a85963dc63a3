"""Learned reports: fraud risk of orders and a daily revenue forecast.

Both build their inputs with Spark aggregations over the exports, so the amount of work that
reaches a single task is bounded by the model size, not by the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.dates import epoch_ms_to_date, epoch_ms_to_utc
from storelens.functions.money import MONEY, money
from storelens.operators.ordered import running_aggregate
from storelens.workspace import shared_dir

FRAUD_STATUS = "SUSPECTED_FRAUD"
FRAUD_FEATURES = [
    "item_rows",
    "amount",
    "max_quantity",
    "products",
    "mean_unit_price",
    "hour",
    "weekday",
    "night",
    "prior_orders",
    "no_customer",
]


def order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order: its items (rows, amount, largest quantity, distinct products, mean
    unit price), its UTC timing, and the customer's number of earlier orders, plus ``label``
    (1.0 when the status reads SUSPECTED_FRAUD in any case or spacing)."""
    per_order = items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.coalesce(F.sum(money("order_item_subtotal")), F.lit(0)).cast("double").alias("amount"),
        F.max("order_item_quantity").cast("double").alias("max_quantity"),
        F.countDistinct("order_item_product_id").alias("products"),
        F.avg("order_item_product_price").alias("mean_unit_price"),
    )
    ts = epoch_ms_to_utc("order_date")
    base = orders.join(per_order, "order_id", "left").select(
        "order_id",
        "order_customer_id",
        F.coalesce("item_rows", F.lit(0)).cast("double").alias("item_rows"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("max_quantity", F.lit(0.0)).alias("max_quantity"),
        F.coalesce("products", F.lit(0)).cast("double").alias("products"),
        F.coalesce("mean_unit_price", F.lit(0.0)).alias("mean_unit_price"),
        F.coalesce(F.hour(ts), F.lit(12)).cast("double").alias("hour"),
        F.coalesce(F.weekday(ts), F.lit(3)).cast("double").alias("weekday"),
        F.coalesce((F.hour(ts) < 6).cast("double"), F.lit(0.0)).alias("night"),
        F.col("order_customer_id").isNull().cast("double").alias("no_customer"),
        (F.upper(F.trim("order_status")) == FRAUD_STATUS).cast("double").alias("label"),
    )
    # Earlier orders of the same customer, by order id (ids rise with time). Customers are
    # skewed, so the running count goes through the bucketed helper, not a per-customer window.
    known = base.filter(F.col("order_customer_id").isNotNull())
    counted = running_aggregate(
        known, ["order_customer_id"], "order_id", F.lit(1).cast("bigint"), "sum",
        "prior_orders", False,
    )
    unknown = base.filter(F.col("order_customer_id").isNull()).withColumn(
        "prior_orders", F.lit(0).cast("bigint")
    )
    return counted.unionByName(unknown).withColumn(
        "prior_orders", F.col("prior_orders").cast("double")
    ).withColumn("label", F.coalesce("label", F.lit(0.0)))


def fraud_model(features: DataFrame, max_iter: int = 25) -> Pipeline:
    """Standardised features into a logistic regression, fraud rows weighted up so the rare
    class counts as much as the rest."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FRAUD_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter,
            regParam=0.01,
        ),
    ])


def with_class_weights(features: DataFrame) -> DataFrame:
    """Weight each row by the inverse frequency of its class (one scalar aggregate)."""
    p = features.agg(F.avg("label")).first()[0] or 0.0
    fraud = 0.5 / max(p, 1e-9)
    other = 0.5 / max(1.0 - p, 1e-9)
    return features.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(fraud)).otherwise(F.lit(other))
    )


def fraud_risk_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Learn from orders marked SUSPECTED_FRAUD and score every other order: ``order_id,
    order_customer_id, fraud_score`` (probability of the fraud class)."""
    shared_dir(orders.sparkSession)
    # Written once to the shared checkpoint folder: the class share and the fit both read it.
    features = with_class_weights(order_features(orders, items).checkpoint(eager=True))
    fitted = fraud_model(features).fit(features)
    scored = fitted.transform(features.filter(F.col("label") == 0.0))
    return scored.select(
        "order_id",
        "order_customer_id",
        vector_to_array("probability")[1].alias("fraud_score"),
    )


def _join_on_status(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``order_status`` (a null status matching a null status) and ``keys``."""
    r = right.withColumnRenamed("order_status", "_rs")
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = left["order_status"].eqNullSafe(r["_rs"])
    for k in keys:
        cond = cond & (left[k] == r[f"_r_{k}"])
    joined = left.join(r, cond, how)
    return joined.drop("_rs", *[f"_r_{k}" for k in keys])


def daily_revenue_forecast(
    orders: DataFrame, items: DataFrame, horizon: int = 28
) -> DataFrame:
    """Forecast the next ``horizon`` days of revenue per order status.

    Per status, the whole daily revenue since its first day (missing days as 0) is
    fitted with a least-squares line over the day number, computed from five sums in one
    aggregation; the mean residual per weekday is added back as a weekly pattern. Forecasts
    start the day after the last day with any revenue and are never negative.
    """
    joined = orders.select("order_id", "order_date", "order_status").join(
        items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
            F.sum(money("order_item_subtotal")).alias("amount")
        ),
        "order_id",
    )
    shared_dir(orders.sparkSession)
    # One row per status and day, checkpointed: the last day and the fit both read it.
    daily = (
        joined.filter(F.col("order_date").isNotNull())
        .groupBy("order_status", epoch_ms_to_date("order_date").alias("day"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"))
        .checkpoint(eager=True)
    )
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return daily.sparkSession.createDataFrame(
            [], "order_status string, forecast_date date, revenue_forecast decimal(18,2), "
            "trend double, weekday_effect double"
        )
    span = daily.groupBy("order_status").agg(F.min("day").alias("_first")).withColumn(
        "_last", F.lit(last_day)
    )
    calendar = span.select(
        "order_status", "_last", F.explode(F.sequence("_first", "_last")).alias("day")
    )
    series = _join_on_status(calendar, daily, ["day"], "left").select(
        "order_status",
        "day",
        "_last",
        F.datediff("day", "_last").cast("double").alias("t"),
        F.coalesce("revenue", F.lit(0.0)).alias("y"),
        F.weekday("day").alias("wd"),
    )
    fit = series.groupBy("order_status", "_last").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom)
    fit = fit.withColumn("slope", F.coalesce(slope, F.lit(0.0))).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    line = F.col("intercept") + F.col("slope") * F.col("t")
    weekly = (
        _join_on_status(series, fit.select("order_status", "slope", "intercept"), [], "inner")
        .groupBy("order_status", "wd")
        .agg(F.avg(F.col("y") - line).alias("weekday_effect"))
    )
    future = fit.select(
        "order_status",
        "slope",
        "intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"),
        "_last",
    ).select(
        "order_status",
        F.date_add("_last", F.col("ahead")).alias("forecast_date"),
        F.col("ahead").cast("double").alias("t"),
        "slope",
        "intercept",
    ).withColumn("wd", F.weekday("forecast_date"))
    return _join_on_status(future, weekly, ["wd"], "left").select(
        "order_status",
        "forecast_date",
        F.greatest(
            line + F.coalesce(F.col("weekday_effect"), F.lit(0.0)), F.lit(0.0)
        ).cast(MONEY).alias("revenue_forecast"),
        line.alias("trend"),
        F.coalesce(F.col("weekday_effect"), F.lit(0.0)).alias("weekday_effect"),
    )


