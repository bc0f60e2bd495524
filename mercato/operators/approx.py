"""Approximate aggregates for very large inputs, with stated error bounds.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, Apache
DataSketches) with 2^16 buckets: a relative standard error of about 0.4%, so
the 2% bound sits five errors out. Each sketch is one binary buffer that is
merged map-side, so cost per row stays constant, and neither repeated rows nor
input order moves the estimate beyond that error. (``approx_count_distinct``
keeps every register as its own buffer field, which makes each row's update
cost grow with the precision.) Quantiles use Spark's mergeable quantile summaries with rank error
at most n / 10000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.time import calendar_days
from mercato.sources.tables import DELIVERED, Marketplace, purchase_month

SKETCH_LG_K = 16
QUANTILE_ACCURACY = 10000


def _distinct(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("long")


def approx_identity_cardinality(t: Marketplace) -> DataFrame:
    """Estimated distinct per-order customer ids and distinct people over all buyers rows."""
    return t.buyers.agg(
        _distinct("customer_id").alias("unique_order_customer_ids"),
        _distinct("customer_unique_id").alias("unique_real_customers"),
    )


def approx_monthly_buyers(t: Marketplace) -> DataFrame:
    """Estimated distinct people ordering (any status) per purchase month."""
    orders = t.with_person(t.orders("customer_id", "order_purchase_timestamp"))
    return orders.groupBy(purchase_month().alias("month")).agg(
        _distinct("customer_unique_id").alias("buyers")
    )


def approx_delivery_days_quantiles(t: Marketplace) -> DataFrame:
    """Per category: exact count and approximate median, 90th and 99th percentile delivery days.

    One value per unit row of a delivered order with an arrival date.
    """
    arrived = F.col("order_delivered_customer_date").isNotNull()
    orders = t.delivered_orders("order_purchase_timestamp", "order_delivered_customer_date", keep=arrived).select("order_id", calendar_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias("days"))
    values = (
        t.purchase_units.select("order_id", "product_id")
        .join(orders, "order_id")
        .join(t.catalog.select("product_id", "product_category_name"), "product_id")
    )
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "product_category_name",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_products(t: Marketplace, share: float = 0.001, epsilon: float = 0.0001) -> DataFrame:
    """Products holding at least ``share`` of all unit rows, with their unit counts.

    Counts are exact per-product partial aggregates (each task keeps a
    spillable hash map, merged after the shuffle), which meets the bound with
    zero error: every product at or above ``share * N`` is returned with its
    true count and no product below it. ``epsilon`` is the error the caller
    tolerates; exact counts never use it.
    """
    units = t.purchase_units.select("product_id")
    total = units.select(F.count(F.lit(1))).scalar()
    counts = units.groupBy("product_id").agg(F.count(F.lit(1)).alias("units_estimate"))
    # Exact threshold: the share as a decimal literal times the row count.
    threshold = total.cast("decimal(38,0)") * F.lit(str(share)).cast("decimal(20,10)")
    return counts.withColumn("_threshold", threshold).where(F.col("units_estimate") >= F.col("_threshold")).drop("_threshold")
