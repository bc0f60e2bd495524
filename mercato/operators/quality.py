"""Data-quality reports run before any metric is trusted.

They show that ``customer_id`` is issued per order (so people must be counted
by ``customer_unique_id``), that the export ends before recent orders could
complete, and whether freight is charged per unit or duplicated per order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.exact import pct
from mercato.sources.tables import DELIVERED, Marketplace, purchase_month


def identity_cardinality(t: Marketplace) -> DataFrame:
    """Distinct per-order customer ids against distinct people, over all buyers rows.

    Clean tables have one row per customer id, so there ids need only be counted.
    """
    ids = F.count("customer_id") if t.clean else F.count_distinct("customer_id")
    return t.buyers.agg(
        ids.alias("unique_order_customer_ids"),
        F.count_distinct("customer_unique_id").alias("unique_real_customers"),
    )


def monthly_order_status(t: Marketplace) -> DataFrame:
    """Per purchase month with orders: total distinct orders and delivered ones."""
    orders = t.orders("order_status", "order_purchase_timestamp")
    return (
        orders.groupBy(purchase_month().alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("order_status") == DELIVERED).alias("delivered_orders"),
        )
        .withColumn("delivered_pct", pct(F.col("delivered_orders"), F.col("total_orders"), 1))
    )


def monthly_completeness(t: Marketplace, last_n: int = 6) -> DataFrame:
    """Delivered share in the ``last_n`` latest purchase months that have orders, newest first.

    A delivered share collapsing in the final months means the export was taken
    before those orders could complete. ``last_n=None`` returns every month.
    """
    monthly = monthly_order_status(t).select("month", "total_orders", "delivered_orders", "delivered_pct")
    if last_n is None:
        return monthly
    return monthly.orderBy(F.col("month").desc()).limit(last_n)


def analysis_cutoff_month(t: Marketplace, min_delivered_pct: float = 90) -> DataFrame:
    """The latest month whose unrounded delivered share reaches ``min_delivered_pct``.

    One row; both columns NULL when no month qualifies. The comparison is exact:
    ``100 * delivered >= threshold * total`` on integers and decimals.
    """
    monthly = monthly_order_status(t)
    threshold = F.lit(str(min_delivered_pct)).cast("decimal(20,6)")
    qualifying = monthly.where(F.col("delivered_orders").cast("decimal(38,6)") * 100 >= threshold * F.col("total_orders"))
    best = F.max_by(F.struct("month", "delivered_pct"), F.col("month"))
    return qualifying.agg(best.alias("b")).select(
        F.col("b.month").alias("through_month"), F.col("b.delivered_pct").alias("delivered_pct")
    )


def cutoff_month_value(t: Marketplace, min_delivered_pct: float = 90) -> date | None:
    """:func:`analysis_cutoff_month` as a Python date (one scalar to the driver)."""
    row = analysis_cutoff_month(t, min_delivered_pct).first()
    return None if row is None else row["through_month"]


def freight_consistency(t: Marketplace, top_n: int = 20) -> DataFrame:
    """Repeated units of one product from one seller in one order, and their freight values.

    Every unit row counts, whatever its order or references. Returns the
    ``top_n`` groups with the most units (ties by the keys ascending). Units are
    divided by group once, which serves both the distinct values and the counts.
    """
    group = ("order_id", "seller_id", "product_id")
    groups = (
        t.purchase_units.select(*group, "freight_value")
        .repartition(*group)
        .groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("units_of_this_product"),
            F.count_distinct("freight_value").alias("distinct_freight_per_product"),
        )
        .where(F.col("units_of_this_product") > 1)
    )
    return groups.orderBy(
        F.col("units_of_this_product").desc(), "order_id", "seller_id", "product_id"
    ).limit(top_n)


FREIGHT_GRAINS = {
    "order": ("order_id",),
    "order_seller": ("order_id", "seller_id"),
    "order_product": ("order_id", "product_id"),
}


def freight_audit_by_grain(t: Marketplace) -> DataFrame:
    """At order, order-seller and order-product grain: multi-unit groups and single-freight ones.

    A group has a single freight value when its non-NULL freight values are all
    equal and not all NULL, i.e. ``min = max`` (no distinct count needed). Units
    are read once and combined to one row per order, seller and product, which
    each grain then rolls up with the keys it lacks set to NULL.
    """
    names = ("order_id", "seller_id", "product_id")
    combined = t.purchase_units.groupBy(*names).agg(
        F.count(F.lit(1)).alias("n"), F.min("freight_value").alias("lo"), F.max("freight_value").alias("hi")
    )
    grains = [
        F.struct(F.lit(grain).alias("grain"), *((F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in names))
        for grain, keys in FREIGHT_GRAINS.items()
    ]
    groups = (
        combined.select(F.explode(F.array(*grains)).alias("g"), "n", "lo", "hi")
        .groupBy("g.grain", *(F.col(f"g.{k}").alias(k) for k in names))
        .agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        .where(F.col("n") > 1)
        .select("grain", (F.col("lo").isNotNull() & (F.col("lo") == F.col("hi"))).alias("single"))
    )
    counted = groups.groupBy("grain").agg(
        F.count(F.lit(1)).alias("multi_row_groups"),
        F.count_if("single").alias("single_freight_groups"),
    )
    # Every grain gets a row, even with no multi-unit group.
    names = t.purchase_units.sparkSession.createDataFrame([(g,) for g in FREIGHT_GRAINS], "grain string")
    return (
        names.join(counted, "grain", "left")
        .select(
            "grain",
            F.coalesce("multi_row_groups", F.lit(0)).alias("multi_row_groups"),
            F.coalesce("single_freight_groups", F.lit(0)).alias("single_freight_groups"),
        )
        .withColumn("share_pct", pct(F.col("single_freight_groups"), F.col("multi_row_groups"), 2))
    )
