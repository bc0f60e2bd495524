"""Delivery-time model: learn calendar days from purchase to arrival and predict them for recent orders.

Every delivered order with an arrival date, a customer record and at least one
unit becomes one row of order-grain features, built with joins and partial
aggregations only (units are totalled per order before they meet the orders):

* region and dominant category (the category of the order's most expensive
  unit), each replaced by the smoothed mean delivery time of its training
  orders, so neither needs a vocabulary of bounded size;
* total weight, volume, price and freight, unit count and distinct products;
* purchase month, weekday and the promised delivery span (order attributes
  known at purchase time).

The three calendar months before the month of the last delivered purchase are
held out; earlier orders train the model. Two candidates compete: per-region
median delivery time (medians minimise absolute error, the error predictions
are judged by) and gradient-boosted trees with absolute loss over all
features. The trees are used only where a validation window inside the
training period shows they beat the medians by more than noise. Holdout labels
are joined back only after scoring, so no arrival date of a held-out order
reaches the model.

The feature table is checkpointed to the shared folder once; tree training
passes over it several times and the lineage above it (two shuffles) is never
recomputed, even after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.time import calendar_days, month_start
from mercato.operators.customers import recency_anchor
from mercato.session import work_root
from mercato.sources.tables import Marketplace

NUMERIC_FEATURES = (
    "promised_days",
    "purchase_month",
    "purchase_weekday",
    "units",
    "distinct_products",
    "price",
    "freight",
    "weight_g",
    "volume_cm3",
)
ENCODED_FEATURES = ("state_days", "category_days")


def delivery_order_features(t: Marketplace) -> DataFrame:
    """Per delivered order with arrival, customer record and units: features and ``actual_days``."""
    purchase = F.col("order_purchase_timestamp")
    orders = (
        t.delivered_orders(
            "customer_id",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            keep=F.col("order_delivered_customer_date").isNotNull(),
        )
        .join(t.customers("customer_state"), "customer_id")
    )
    catalog = t.catalog.select(
        "product_id",
        "product_category_name",
        F.col("product_weight_g").cast("double").alias("w"),
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).cast("double").alias("v"),
    )
    per_order = (
        t.purchase_units.select("order_id", "product_id", "price", "freight_value")
        .join(catalog, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.countDistinct("product_id").alias("distinct_products"),
            F.sum("price").cast("double").alias("price"),
            F.sum("freight_value").cast("double").alias("freight"),
            F.sum("w").alias("weight_g"),
            F.sum("v").alias("volume_cm3"),
            F.max_by("product_category_name", F.struct("price", "product_id")).alias("category"),
        )
    )
    return orders.join(per_order, "order_id").select(
        "order_id",
        purchase.alias("purchased_at"),
        F.col("customer_state").alias("state"),
        F.coalesce("category", F.lit("")).alias("category"),
        calendar_days(purchase, F.col("order_estimated_delivery_date")).cast("double").alias("promised_days"),
        F.month(purchase).cast("double").alias("purchase_month"),
        F.dayofweek(purchase).cast("double").alias("purchase_weekday"),
        F.col("units").cast("double").alias("units"),
        F.col("distinct_products").cast("double").alias("distinct_products"),
        "price",
        "freight",
        "weight_g",
        "volume_cm3",
        calendar_days(purchase, F.col("order_delivered_customer_date")).alias("actual_days"),
    )


def holdout_window(t: Marketplace, months: int = 3) -> tuple[Column, Column]:
    """(start, end) of the holdout: the ``months`` calendar months before the last delivered purchase's month."""
    end = month_start(recency_anchor(t).scalar())
    return F.add_months(end, -months), end


def _smoothed_means(train: DataFrame, key: str, name: str, prior: float, weight: float) -> DataFrame:
    """Per key: training mean of ``actual_days`` pulled toward ``prior`` by ``weight`` pseudo-orders."""
    return train.groupBy(key).agg(
        ((F.sum("actual_days") + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight))).alias(name)
    )


def _median(col: str) -> Column:
    # A bounded-size quantile sketch per group: a region holding a third of all
    # orders never has to be gathered into one task's memory.
    return F.percentile_approx(col, 0.5, 10000).cast("double")


def fit_region_medians(train: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Predict the training median of ``actual_days`` in the order's region.

    Every region has its own median, whatever its size; an unseen one takes the
    overall median. The median minimises absolute error within a group, where
    the skewed delivery times pull the mean away from it.
    """
    overall = train.agg(_median("actual_days")).first()[0]
    regions = train.groupBy("state").agg(_median("actual_days").alias("_m"))

    def predict(rows: DataFrame) -> DataFrame:
        return rows.join(regions, "state", "left").select(
            "order_id", F.coalesce(F.col("_m"), F.lit(overall)).alias("prediction")
        )

    return predict


def fit_boosted_trees(
    train: DataFrame,
    max_iter: int = 20,
    max_depth: int = 4,
    step_size: float = 0.2,
    smoothing: float = 20.0,
    seed: int = 7,
) -> Callable[[DataFrame], DataFrame]:
    """Gradient-boosted trees with absolute loss over the encoded and numeric features."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    prior = train.agg(F.avg("actual_days")).first()[0]
    state_days = _smoothed_means(train, "state", "state_days", prior, smoothing)
    category_days = _smoothed_means(train, "category", "category_days", prior, smoothing)

    def encode(df: DataFrame) -> DataFrame:
        out = df.join(state_days, "state", "left").join(category_days, "category", "left")
        filled = [F.coalesce(F.col(c), F.lit(prior)).alias(c) for c in ENCODED_FEATURES]
        numeric = [F.coalesce(F.col(c), F.lit(-1.0)).alias(c) for c in NUMERIC_FEATURES]
        label = [F.col("actual_days").cast("double").alias("label")] if "actual_days" in df.columns else []
        return assembler.transform(out.select("order_id", *label, *filled, *numeric))

    assembler = VectorAssembler(inputCols=list(ENCODED_FEATURES + NUMERIC_FEATURES), outputCol="features")
    model = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        lossType="absolute",
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        seed=seed,
    ).fit(encode(train))

    def predict(rows: DataFrame) -> DataFrame:
        return model.transform(encode(rows.drop("actual_days"))).select("order_id", "prediction")

    return predict


MODELS: dict[str, Callable[[DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "region_median": fit_region_medians,
    "boosted_trees": fit_boosted_trees,
}


def paired_gain(
    baseline: Callable[[DataFrame], DataFrame], candidate: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> tuple[float, float]:
    """Mean and standard error of |baseline error| - |candidate error| over labelled rows."""
    base = baseline(rows.drop("actual_days")).withColumnRenamed("prediction", "_b")
    cand = candidate(rows.drop("actual_days")).withColumnRenamed("prediction", "_c")
    gain = (
        rows.select("order_id", "actual_days")
        .join(base, "order_id")
        .join(cand, "order_id")
        .select((F.abs(F.col("actual_days") - F.col("_b")) - F.abs(F.col("actual_days") - F.col("_c"))).alias("g"))
    )
    mean, sd, n = gain.agg(F.avg("g"), F.stddev_samp("g"), F.count(F.lit(1))).first()
    return mean or 0.0, (sd or 0.0) / max(n, 1) ** 0.5


def delivery_days_model(t: Marketplace, holdout_months: int = 3, min_gain_stderrs: float = 2.0) -> DataFrame:
    """Per held-out order: ``order_id``, ``actual_days`` and ``predicted_days``.

    The region medians are the default. Every other candidate in
    :data:`MODELS` is fitted on training orders before a validation window
    (the last ``holdout_months`` training months) and compared with the
    medians order by order on that window; it replaces them only when its mean
    gain in absolute error exceeds ``min_gain_stderrs`` standard errors, so a
    richer model wins on signal rather than on noise. The chosen model is
    refitted on every training order and predicts the holdout.
    """
    work_root(t.purchases.sparkSession)
    start, end = holdout_window(t, holdout_months)
    day = F.to_date("purchased_at")
    features = (
        delivery_order_features(t)
        .where(day < end)
        .withColumn("_part", F.when(day >= start, 2).when(day >= F.add_months(start, -holdout_months), 1).otherwise(0))
        .checkpoint()
    )
    holdout = features.where(F.col("_part") == 2).drop("_part")
    train = features.where(F.col("_part") < 2)
    if holdout.limit(1).count() == 0 or train.limit(1).count() == 0:
        return holdout.select("order_id", "actual_days", F.lit(None).cast("double").alias("predicted_days"))

    chosen = "region_median"
    early, validation = train.where(F.col("_part") == 0).drop("_part"), train.where(F.col("_part") == 1).drop("_part")
    if early.limit(1).count() > 0 and validation.limit(1).count() > 0:
        baseline = fit_region_medians(early)
        best = 0.0
        for name, fit in MODELS.items():
            if name == "region_median":
                continue
            mean, stderr = paired_gain(baseline, fit(early), validation)
            if mean > min_gain_stderrs * stderr and mean > best:
                chosen, best = name, mean

    predict = MODELS[chosen](train.drop("_part"))
    return (
        predict(holdout.drop("actual_days"))
        .join(holdout.select("order_id", "actual_days"), "order_id")
        .select("order_id", "actual_days", F.col("prediction").alias("predicted_days"))
    )
