"""Category economics and logistics: sales, freight burden, delivery time, cancellations.

Category is the product's label as exact text; products without one form a
NULL group of their own. Distinct order counts are taken by first reducing to
one row per (category, order), which avoids the row expansion Spark uses for
several distinct aggregates and keeps a dominant category partially
aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.exact import cents, pct, rounded_ratio
from mercato.functions.time import calendar_days
from mercato.sources.tables import CANCELED, DELIVERED, Marketplace

CATEGORY = "product_category_name"
MONEY = "decimal(38,2)"


def _units_with_category(t: Marketplace, *columns: str) -> DataFrame:
    return t.purchase_units.select("order_id", "product_id", *columns).join(
        t.catalog.select("product_id", CATEGORY), "product_id"
    )


def category_economics(t: Marketplace, min_orders: int = 30) -> DataFrame:
    """Per category over units of every order status: orders, sales, freight share, order value.

    ``purchases`` is not read: a unit counts even when its order is unknown. An
    order spanning two categories counts in both. Keeps categories with at
    least ``min_orders`` distinct orders, by sales descending.
    """
    per_order = _units_with_category(t, "price", "freight_value").groupBy(CATEGORY, "order_id").agg(
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight")
    )
    totals = per_order.groupBy(CATEGORY).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("price").cast(MONEY).alias("total_price"),
        F.sum("freight").cast(MONEY).alias("total_freight"),
    )
    return (
        totals.where(F.col("total_orders") >= min_orders)
        .withColumn("freight_pct", pct(cents(F.col("total_freight")), cents(F.col("total_price")), 2))
        .withColumn(
            "avg_order_value",
            rounded_ratio(cents(F.col("total_price")), F.col("total_orders") * 100, 2, factor=1),
        )
        .orderBy(F.col("total_price").desc(), CATEGORY)
    )


def _order_days(t: Marketplace, statuses: tuple[str, ...], keep: Column | None = None) -> DataFrame:
    return t.orders("customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                    "order_estimated_delivery_date", statuses=statuses, keep=keep).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        calendar_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias("days"),
    )


def delivery_sla(t: Marketplace, min_orders: int = 30) -> DataFrame:
    """Per category over delivered and canceled orders: orders, mean delivery days, cancellation rate.

    The mean is over unit rows (an order with three units weighs three), the
    rate over distinct orders; a canceled order with an arrival date counts in
    the mean. Each (category, order) carries its unit count, so the mean is
    rebuilt exactly from a sum of days and a count of days.
    """
    orders = _order_days(t, (DELIVERED, CANCELED))
    per_order = (
        orders.join(t.purchase_units.select("order_id", "product_id"), "order_id")
        .join(t.catalog.select("product_id", CATEGORY), "product_id")
        .groupBy(CATEGORY, "order_id")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.first("days").alias("days"),
            F.first("order_status").alias("order_status"),
        )
    )
    totals = per_order.groupBy(CATEGORY).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.col("days") * F.col("units")).alias("day_sum"),
        F.sum(F.when(F.col("days").isNotNull(), F.col("units"))).alias("day_count"),
        F.count_if(F.col("order_status") == CANCELED).alias("canceled"),
    )
    return (
        totals.where(F.col("total_orders") >= min_orders)
        .select(
            CATEGORY,
            "total_orders",
            rounded_ratio(F.col("day_sum"), F.col("day_count"), 1, factor=1).alias("avg_delivery_days"),
            pct(F.col("canceled"), F.col("total_orders"), 2).alias("cancellation_rate_pct"),
        )
        .orderBy(F.col("avg_delivery_days").desc_nulls_last(), CATEGORY)
    )


def category_freight_and_delivery(t: Marketplace, min_orders: int = 30) -> DataFrame:
    """Freight burden beside delivery time and cancellations, for categories in both reports."""
    econ = category_economics(t, min_orders).select(CATEGORY, "freight_pct", "avg_order_value")
    sla = delivery_sla(t, min_orders).select(
        F.col(CATEGORY).alias("_cat"), "avg_delivery_days", "cancellation_rate_pct"
    )
    return econ.join(sla, econ[CATEGORY].eqNullSafe(sla["_cat"])).select(
        CATEGORY, "freight_pct", "avg_order_value", "avg_delivery_days", "cancellation_rate_pct"
    )


def late_delivery_by_category(t: Marketplace, min_orders: int = 30) -> DataFrame:
    """Share of delivered orders arriving after the promised date, per category.

    Late means the arrival's calendar date is after the promised date's. An
    order counts once in each category among its units.
    """
    orders = _order_days(t, (DELIVERED,), F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"),
    )
    per_order = (
        _units_with_category(t)
        .join(orders, "order_id")
        .groupBy(CATEGORY, "order_id")
        .agg(F.first("late").alias("late"))
    )
    return (
        per_order.groupBy(CATEGORY)
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
        .where(F.col("delivered_orders") >= min_orders)
        .withColumn("late_pct", pct(F.col("late_orders"), F.col("delivered_orders"), 2))
    )


def delivery_sla_by_state(t: Marketplace, min_orders: int = 30) -> DataFrame:
    """Per customer region over delivered and canceled orders: orders, mean delivery days, cancellations.

    Each order counts once, whatever its units.
    """
    orders = _order_days(t, (DELIVERED, CANCELED)).join(t.customers("customer_state"), "customer_id")
    return (
        orders.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("days").alias("day_sum"),
            F.count("days").alias("day_count"),
            F.count_if(F.col("order_status") == CANCELED).alias("canceled"),
        )
        .where(F.col("total_orders") >= min_orders)
        .select(
            "customer_state",
            "total_orders",
            rounded_ratio(F.col("day_sum"), F.col("day_count"), 1, factor=1).alias("avg_delivery_days"),
            pct(F.col("canceled"), F.col("total_orders"), 2).alias("cancellation_rate_pct"),
        )
    )


def delivery_promise_slack(t: Marketplace) -> DataFrame:
    """Per customer region: delivered orders by days of slack between promise and arrival.

    Slack is calendar days from the arrival date to the promised date, so a
    positive value arrived early, 0 on the day and a negative value late. It
    shows how far promises miss, beyond the late/not-late share: a region can
    be rarely late but promise weeks too much. Orders count once; those
    without an arrival date or a customer record are left out. ``share_pct``
    is the bucket's share of the region's counted orders.

    The histogram has one row per distinct slack value, bounded by the spread
    of promises, so the per-region share runs over a handful of rows.
    """
    arrived = F.col("order_delivered_customer_date").isNotNull()
    orders = t.delivered_orders("customer_id", "order_delivered_customer_date", "order_estimated_delivery_date", keep=arrived)
    buckets = (
        orders.join(t.customers("customer_state"), "customer_id")
        .select(
            "customer_state",
            calendar_days(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias(
                "slack_days"
            ),
        )
        .groupBy("customer_state", "slack_days")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    state_total = F.sum("orders").over(Window.partitionBy("customer_state"))
    return buckets.select(
        "customer_state", "slack_days", "orders", pct(F.col("orders"), state_total, 2).alias("share_pct")
    )
