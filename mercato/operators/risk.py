"""Cancellation risk of open orders, learnt from closed ones.

Closed orders teach the model: 'delivered' ones went through, 'canceled' and
'unavailable' ones did not. Open orders ('created', 'approved', 'invoiced',
'processing', 'shipped') are scored with the probability that they end the
second way. Orders whose status is NULL or any other text are neither.

Per order the features are

* the smoothed failure rate of its riskiest seller and of its riskiest product
  category (each seller's or category's failed share of closed orders, pulled
  toward the overall share by ``smoothing`` pseudo-orders, so a seller with one
  order is not scored as 0 % or 100 %);
* the smoothed failure rate of the customer's region;
* log total price, log total freight, unit count and distinct sellers (0 for
  orders without units, which are themselves a warning sign).

Rates come from grouped counts, joined back to unit rows and reduced to the
order with a maximum, so a seller with a third of all units is one hot key in
two aggregations with map-side combining and one join that adaptive execution
splits. A Spark ML logistic regression over standardised features turns them
into a probability, applied as a column expression from its coefficients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.linear import logistic_probability
from mercato.session import work_root
from mercato.sources.tables import Marketplace

FAILED = ("canceled", "unavailable")
OPEN = ("created", "approved", "invoiced", "processing", "shipped")
SUCCEEDED = ("delivered",)
FEATURES = ("seller_risk", "category_risk", "region_risk", "log_price", "log_freight", "units", "sellers")


def _closed(labelled: DataFrame, key: str) -> DataFrame:
    """Per key: distinct closed orders and how many of them failed."""
    per_order = labelled.select(key, "order_id", "failed").distinct()
    return per_order.groupBy(key).agg(F.sum("failed").alias(f"{key}_failed"), F.count(F.lit(1)).alias(f"{key}_closed"))


def _rate(key: str, prior: float, smoothing: float) -> Column:
    """The key's failed share among other closed orders than the row's own, smoothed toward ``prior``."""
    failed = F.col(f"{key}_failed") - F.coalesce("failed", F.lit(0))
    closed = F.col(f"{key}_closed") - F.col("failed").isNotNull().cast("int")
    return (failed + F.lit(prior * smoothing)) / (closed + F.lit(smoothing))


def order_risk_features(t: Marketplace, smoothing: float = 20.0) -> DataFrame:
    """Per closed or open order: ``order_id``, ``order_status``, ``failed`` (NULL when open) and the features."""
    orders = (
        t.orders("customer_id", "order_status", statuses=FAILED + OPEN + SUCCEEDED)
        .join(t.customers("customer_state"), "customer_id", "left")
        .withColumn("failed", F.when(F.col("order_status").isin(*OPEN), None).otherwise(F.col("order_status").isin(*FAILED).cast("int")))
    )
    units = t.purchase_units.select("order_id", "product_id", "seller_id", "price", "freight_value").join(
        t.catalog.select("product_id", F.coalesce("product_category_name", F.lit("")).alias("category")), "product_id", "left"
    )
    closed = orders.where(F.col("failed").isNotNull()).select("order_id", "customer_state", "failed")
    prior = closed.agg(F.avg("failed")).first()[0] or 0.0

    labelled_units = units.join(closed.select("order_id", "failed"), "order_id")
    own_outcome = closed.select("order_id", "failed")  # an order must not learn from its own outcome

    per_order = (
        units.join(_closed(labelled_units, "seller_id"), "seller_id", "left")
        .join(_closed(labelled_units, "category"), "category", "left")
        .join(own_outcome, "order_id", "left")
        .groupBy("order_id")
        .agg(
            F.max(_rate("seller_id", prior, smoothing)).alias("seller_risk"),
            F.max(_rate("category", prior, smoothing)).alias("category_risk"),
            F.sum("price").cast("double").alias("price"),
            F.sum("freight_value").cast("double").alias("freight"),
            F.count(F.lit(1)).cast("double").alias("units"),
            F.countDistinct("seller_id").cast("double").alias("sellers"),
        )
    )
    return (
        orders.join(per_order, "order_id", "left")
        .join(_closed(closed, "customer_state"), "customer_state", "left")
        .withColumn("region_risk", _rate("customer_state", prior, smoothing))
        .select(
            "order_id",
            "order_status",
            "failed",
            *[F.coalesce(F.col(c), F.lit(prior)).alias(c) for c in ("seller_risk", "category_risk", "region_risk")],
            F.log1p(F.coalesce("price", F.lit(0.0))).alias("log_price"),
            F.log1p(F.coalesce("freight", F.lit(0.0))).alias("log_freight"),
            F.coalesce("units", F.lit(0.0)).alias("units"),
            F.coalesce("sellers", F.lit(0.0)).alias("sellers"),
        )
    )


def cancellation_risk_model(t: Marketplace, smoothing: float = 20.0, reg_param: float = 0.01) -> DataFrame:
    """Per open order: status, the seller, category and region failure rates, and ``cancellation_risk``.

    ``cancellation_risk`` is the fitted probability of ending canceled or
    unavailable. With no closed order of both outcomes to learn from, it is the
    overall failed share (NULL when nothing is closed).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    work_root(t.purchases.sparkSession)
    features = order_risk_features(t, smoothing).checkpoint()
    closed = features.where(F.col("failed").isNotNull())
    open_orders = features.where(F.col("failed").isNull())
    shown = ["order_id", "order_status", "seller_risk", "category_risk", "region_risk"]
    outcomes = closed.agg(F.min("failed"), F.max("failed"), F.avg("failed")).first()
    if outcomes[0] is None or outcomes[0] == outcomes[1]:
        return open_orders.select(*shown, F.lit(outcomes[2]).cast("double").alias("cancellation_risk"))

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, standardization=True).fit(
        assembler.transform(closed.withColumn("label", F.col("failed").cast("double")))
    )
    return open_orders.select(*shown, logistic_probability(model, FEATURES).alias("cancellation_risk"))
