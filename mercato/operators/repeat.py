"""Repeat-purchase model: how likely each one-time buyer is to place a second delivered order.

People are real persons (``customer_unique_id``) and only delivered orders
with a customer record count. A model learns from people whose first order is
at least ``window_days`` older than the dataset's last delivered purchase:
the label is whether a second delivered order followed within ``window_days``
of the first. Features describe the first order only, so nothing after it
leaks in:

* the smoothed repeat rate of the person's region and of the first order's
  dominant category (its most expensive unit's category);
* log price and log freight of the first order, its units, distinct products;
* calendar days from purchase to arrival and arrival minus promised date
  (positive when late), since a bad first delivery discourages a second.

Every person with exactly one delivered order is then scored. Orders are put in
sequence a day at a time, so a person with a huge number of orders is never one
oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.linear import logistic_probability
from mercato.functions.sequence import in_sequence
from mercato.functions.time import calendar_days
from mercato.operators.customers import PERSON, recency_anchor
from mercato.session import work_root
from mercato.sources.tables import Marketplace

FEATURES = (
    "region_rate",
    "category_rate",
    "log_price",
    "log_freight",
    "units",
    "distinct_products",
    "delivery_days",
    "days_late",
)


def first_orders(t: Marketplace) -> DataFrame:
    """Per person: ``orders``, ``first_order_id``, ``first_purchase`` and ``second_purchase`` (NULL if none)."""
    delivered = in_sequence(t.delivered_with_person("order_purchase_timestamp"), PERSON, "order_purchase_timestamp", "order_id")
    return delivered.where(F.col("position") == 1).select(
        PERSON,
        F.col("total").alias("orders"),
        F.col("order_id").alias("first_order_id"),
        F.col("order_purchase_timestamp").alias("first_purchase"),
        F.col("following.order_purchase_timestamp").alias("second_purchase"),
    )


def first_order_features(t: Marketplace) -> DataFrame:
    """Per person: the first-order description used as features, before encoding."""
    orders = t.delivered_orders(
        "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    ).join(t.customers("customer_state"), "customer_id")
    units = (
        t.purchase_units.select("order_id", "product_id", "price", "freight_value")
        .join(t.catalog.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("units"),
            F.countDistinct("product_id").cast("double").alias("distinct_products"),
            F.sum("price").cast("double").alias("price"),
            F.sum("freight_value").cast("double").alias("freight"),
            F.max_by("product_category_name", F.struct("price", "product_id")).alias("category"),
        )
    )
    described = orders.join(units, "order_id", "left").select(
        F.col("order_id").alias("first_order_id"),
        F.col("customer_state").alias("state"),
        F.coalesce("category", F.lit("")).alias("category"),
        F.log1p(F.coalesce("price", F.lit(0.0))).alias("log_price"),
        F.log1p(F.coalesce("freight", F.lit(0.0))).alias("log_freight"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.coalesce("distinct_products", F.lit(0.0)).alias("distinct_products"),
        calendar_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).cast("double").alias("delivery_days"),
        calendar_days(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")).cast("double").alias("days_late"),
    )
    return first_orders(t).join(described, "first_order_id")


def _rate(train: DataFrame, key: str, name: str, prior: float, smoothing: float) -> DataFrame:
    """Per key: people who came back and people in all, with ``smoothing`` average ones added."""
    return train.groupBy(key).agg(
        (F.sum("label") + F.lit(prior * smoothing)).alias(name), (F.count(F.lit(1)) + F.lit(smoothing)).alias(f"{name}_people")
    )


def repeat_purchase_model(
    t: Marketplace, window_days: int = 180, smoothing: float = 20.0, reg_param: float = 0.01
) -> DataFrame:
    """Per one-time buyer: first order, region, category and ``repeat_probability``.

    With no trainable person of both outcomes, the probability is the
    training repeat share (NULL when nobody is old enough to learn from).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    work_root(t.purchases.sparkSession)
    anchor = recency_anchor(t).scalar()
    window = F.make_dt_interval(F.lit(window_days))
    people = (
        first_order_features(t)
        .withColumn("_trainable", F.col("first_purchase") <= anchor - window)
        .withColumn(
            "label",
            (F.col("second_purchase").isNotNull() & (F.col("second_purchase") <= F.col("first_purchase") + window)).cast("double"),
        )
        .checkpoint()
    )
    train = people.where(F.col("_trainable"))
    single = people.where(F.col("orders") == 1)
    shown = ["customer_unique_id", "first_order_id", "first_purchase", F.col("state").alias("customer_state"), "category"]
    low, high, prior = train.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if low is None or low == high:
        return single.select(*shown, F.lit(prior).cast("double").alias("repeat_probability"))

    region_rate = _rate(train, "state", "region_rate", prior, smoothing)
    category_rate = _rate(train, "category", "category_rate", prior, smoothing)

    def encode(df: DataFrame) -> DataFrame:
        out = df.join(region_rate, "state", "left").join(category_rate, "category", "left")
        own = F.col("_trainable").cast("int")  # a person must not learn from their own return
        rates = [
            F.coalesce((F.col(c) - own * F.col("label")) / (F.col(f"{c}_people") - own), F.lit(prior)).alias(c)
            for c in ("region_rate", "category_rate")
        ]
        # an order without arrival date counts as neither slow nor late
        rest = [F.coalesce(c, F.lit(0.0)).alias(c) for c in FEATURES[2:]]
        return out.select("customer_unique_id", "first_order_id", "first_purchase", "state", "category", "label", *rates, *rest)

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param).fit(assembler.transform(encode(train)))
    return encode(single).select(*shown, logistic_probability(model, FEATURES).alias("repeat_probability"))
