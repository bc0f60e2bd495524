"""Seller performance: cancellations, sales, running revenue, market share and concentration.

Units are joined to their orders at order grain, reduced to (order, seller)
inside that partitioning, then to sellers with partial aggregation, so the
seller holding a large share of units is combined map-side. ``merchants`` only
filters sellers, so it is joined after aggregation, on one row per seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.exact import cents, pct, rounded_ratio
from mercato.functions.time import calendar_days, months_between_starts
from mercato.operators.running import descending_running_total
from mercato.sources.tables import CANCELED, DELIVERED, Marketplace, purchase_month

MONEY = "decimal(38,2)"


def _known_sellers(t: Marketplace, per_seller: DataFrame) -> DataFrame:
    return per_seller.join(t.merchants.select("seller_id"), "seller_id")


def seller_base(t: Marketplace) -> DataFrame:
    """Per seller with a unit of a known order: distinct canceled and active orders, sales, mean unit price.

    Active is any non-NULL status other than canceled. Sales cover every
    matched unit, NULL-status orders included.
    """
    per_order = (
        t.purchase_units.select("order_id", "seller_id", "price")
        .join(t.orders("order_status"), "order_id")
        .groupBy("order_id", "seller_id")
        .agg(
            F.first("order_status").alias("order_status"),
            F.count(F.lit(1)).alias("units"),
            F.sum("price").alias("price"),
        )
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.count_if(F.col("order_status") == CANCELED).alias("canceled_orders"),
        F.count_if(F.col("order_status").isNotNull() & (F.col("order_status") != CANCELED)).alias("active_orders"),
        F.sum("price").cast(MONEY).alias("total_sells"),
        F.sum("units").alias("units"),
    )
    return _known_sellers(t, per_seller).select(
        "seller_id",
        "canceled_orders",
        "active_orders",
        "total_sells",
        (F.col("total_sells").cast("double") / F.col("units")).alias("avg_product_price"),
    )


def seller_performance(t: Marketplace, min_orders: int = 10) -> DataFrame:
    """Cancellation rate, running revenue and market share of sellers with enough orders.

    The floor applies first, so shares and running totals cover kept sellers
    only. Sellers are ranked by sales descending, then id; the running total
    is computed in value bands (:mod:`mercato.operators.running`).
    """
    kept = seller_base(t).where(F.col("canceled_orders") + F.col("active_orders") >= min_orders)
    total = kept.select(F.sum("total_sells")).scalar()
    ranked = descending_running_total(kept, "total_sells", "seller_id", "cumulative_revenue").withColumn("_total", total)
    return ranked.select(
        "seller_id",
        "canceled_orders",
        "active_orders",
        pct(F.col("canceled_orders"), F.col("canceled_orders") + F.col("active_orders"), 2).alias(
            "cancellation_rate_pct"
        ),
        "total_sells",
        "cumulative_revenue",
        pct(cents(F.col("total_sells")), cents(F.col("_total")), 2).alias("market_share_pct"),
        "avg_product_price",
    ).orderBy(F.col("total_sells").desc(), "seller_id")


def seller_concentration(t: Marketplace) -> DataFrame:
    """Sellers, total sales, largest share, top-ten share and Herfindahl index over all sellers with sales.

    The index is computed exactly from integer cents: 10000 * sum(s_i^2) / T^2.
    """
    base = seller_base(t).select("seller_id", "total_sells")
    top10 = base.orderBy(F.col("total_sells").desc(), "seller_id").limit(10).select(F.sum("total_sells")).scalar()
    totals = base.agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("total_sells").cast(MONEY).alias("total_sales"),
        F.max("total_sells").alias("top1"),
        F.sum(cents(F.col("total_sells")) * cents(F.col("total_sells"))).alias("squares"),
    )
    t_cents = cents(F.col("total_sales"))
    return totals.withColumn("_top10", top10).select(
        "sellers",
        "total_sales",
        pct(cents(F.col("top1")), t_cents, 2).alias("top1_share_pct"),
        pct(cents(F.col("_top10")), t_cents, 2).alias("top10_share_pct"),
        rounded_ratio(F.col("squares"), t_cents * t_cents, 2, factor=10000).alias("hhi"),
    )


def seller_delivery_profile(t: Marketplace) -> DataFrame:
    """Per seller: delivered orders with an arrival date and their mean calendar days to arrive.

    An order counts once for each known seller among its units.
    """
    arrived = F.col("order_delivered_customer_date").isNotNull()
    orders = t.delivered_orders("order_purchase_timestamp", "order_delivered_customer_date", keep=arrived).select("order_id", calendar_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias("days"))
    per_order = (
        t.purchase_units.select("order_id", "seller_id")
        .join(orders, "order_id")
        .groupBy("order_id", "seller_id")
        .agg(F.first("days").alias("days"))
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("days").alias("day_sum")
    )
    return _known_sellers(t, per_seller).select(
        "seller_id", "delivered_orders", (F.col("day_sum").cast("double") / F.col("delivered_orders")).alias("avg_delivery_days")
    )


def seller_speed_vs_volume(t: Marketplace, min_orders: int = 10) -> DataFrame:
    """Pearson correlation of sellers' mean delivery days with their delivered order volume.

    NULL with fewer than two sellers or when either figure does not vary.
    Negative means faster sellers get more orders.
    """
    profile = seller_delivery_profile(t).where(F.col("delivered_orders") >= min_orders)
    stats = profile.agg(
        F.count(F.lit(1)).alias("sellers"),
        F.corr("avg_delivery_days", F.col("delivered_orders").cast("double")).alias("r"),
        F.var_pop("avg_delivery_days").alias("vx"),
        F.var_pop(F.col("delivered_orders").cast("double")).alias("vy"),
    )
    ok = (F.col("sellers") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select("sellers", F.when(ok, F.col("r")).alias("correlation"))


def _seller_months(t: Marketplace, orders: DataFrame) -> DataFrame:
    # (order, seller) pairs reduced inside the order partitioning, so an order
    # or a seller with a large share of units is combined map-side.
    return (
        t.purchase_units.select("order_id", "seller_id")
        .join(orders, "order_id")
        .groupBy("order_id", "seller_id")
        .agg(*[F.first(c).alias(c) for c in orders.columns if c != "order_id"])
    )


def seller_cohort_retention(t: Marketplace) -> DataFrame:
    """Sellers still selling n months after their first delivered sale, per first-sale cohort.

    The supply-side twin of customer retention: a seller's cohort is the
    purchase month of its first delivered order, and it is active at offset n
    when it has a delivered order n calendar months later. Long form over
    every cohort and every offset reached; offset 0 is the cohort itself.
    Each seller's active months are a set bounded by the calendar, gathered
    with partial aggregation, so a dominant seller never lands whole in a task.
    """
    orders = t.delivered_orders("order_purchase_timestamp").select("order_id", purchase_month().alias("month"))
    per_seller = _seller_months(t, orders).groupBy("seller_id").agg(F.collect_set("month").alias("months"))
    months = _known_sellers(t, per_seller).select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    counts = months.groupBy(
        "cohort_month", months_between_starts(F.col("cohort_month"), F.col("month")).alias("month_number")
    ).agg(F.count(F.lit(1)).alias("active_sellers"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_sellers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "month_number",
        "active_sellers",
        size.alias("cohort_sellers"),
    ).withColumn("retention_pct", pct(F.col("active_sellers"), F.col("cohort_sellers"), 2))


def cancellation_trend_by_seller(t: Marketplace, min_orders: int = 10) -> DataFrame:
    """Monthly cancellation rate of each seller with at least ``min_orders`` orders overall.

    Shows whether cancellations concentrate in time (a bad month across
    sellers) or in sellers (the same few every month). Orders count once per
    known seller among their units, by purchase month; NULL-status orders are
    left out, as in :func:`seller_base`. The floor uses the seller's total over
    all months, taken over its monthly rows (one per month, a bounded window).
    """
    orders = t.orders("order_status", "order_purchase_timestamp").where(F.col("order_status").isNotNull()).select(
        "order_id", "order_status", purchase_month().alias("month")
    )
    monthly = _known_sellers(
        t,
        _seller_months(t, orders)
        .groupBy("seller_id", "month")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_status") == CANCELED).alias("canceled_orders")),
    )
    total = F.sum("orders").over(Window.partitionBy("seller_id"))
    return (
        monthly.withColumn("_total", total)
        .where(F.col("_total") >= min_orders)
        .select(
            "seller_id",
            "month",
            "orders",
            "canceled_orders",
            pct(F.col("canceled_orders"), F.col("orders"), 2).alias("cancellation_rate_pct"),
        )
    )
