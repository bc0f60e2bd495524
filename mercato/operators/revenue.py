"""Monthly delivered revenue on a gap-free calendar, and its growth.

The calendar is generated from two scalars (first and last delivered month)
with ``sequence``, so a month without sales still has a row and growth never
compares two months that are not adjacent. Series windows run over the
calendar, whose size is the number of months, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.exact import cents, pct
from mercato.functions.time import month_start
from mercato.sources.tables import DELIVERED, Marketplace, purchase_month

MONEY = "decimal(38,2)"


def _zero():
    return F.lit(0).cast(MONEY)


def month_spine(t: Marketplace) -> DataFrame:
    """Every month from the first delivered purchase to the last, ascending (none if nothing is delivered)."""
    bounds = t.purchases.where(F.lower("order_status") == DELIVERED).agg(
        month_start(F.min("order_purchase_timestamp")).alias("lo"),
        month_start(F.max("order_purchase_timestamp")).alias("hi"),
    )
    return (
        bounds.where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .orderBy("month")
    )


def monthly_revenue(t: Marketplace) -> DataFrame:
    """Per purchase month with sales: delivered orders with units and their revenue.

    Revenue is price + freight per unit row; a unit with NULL freight adds
    nothing. Units are totalled per order first, so the join is at order grain.
    """
    orders = t.delivered_orders("order_purchase_timestamp").join(t.unit_totals(), "order_id")
    return orders.groupBy(purchase_month().alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )


def gap_filled_revenue(t: Marketplace) -> DataFrame:
    """Monthly revenue on the calendar, 0 orders and 0.00 where a month has no sales."""
    return (
        month_spine(t)
        .join(monthly_revenue(t), "month", "left")
        .select(
            "month",
            F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
            F.coalesce("revenue", _zero()).alias("revenue"),
        )
    )


def _growth(current: str, previous: str):
    return pct(cents(F.col(current) - F.col(previous)), cents(F.col(previous)), 1)


def revenue_growth(t: Marketplace) -> DataFrame:
    """Month-over-month revenue change; NULL after an empty month, -100.0 into one.

    The lag runs over the calendar in one partition; the calendar has one row
    per month, so that partition stays small whatever the data size.
    """
    by_month = Window.orderBy("month")
    return (
        gap_filled_revenue(t)
        .withColumn("prev_month_revenue", F.lag("revenue").over(by_month))
        .withColumn("mom_growth_pct", _growth("revenue", "prev_month_revenue"))
        .orderBy("month")
    )


def yoy_revenue_growth(t: Marketplace) -> DataFrame:
    """Revenue against the same month a year earlier (NULL when that month is off the calendar)."""
    by_month = Window.orderBy("month")
    return (
        gap_filled_revenue(t)
        .withColumn("prev_year_revenue", F.lag("revenue", 12).over(by_month))
        .select("month", "revenue", "prev_year_revenue", _growth("revenue", "prev_year_revenue").alias("yoy_growth_pct"))
        .orderBy("month")
    )


def new_vs_returning_revenue(t: Marketplace) -> DataFrame:
    """Monthly delivered revenue split between first-month, returning and unattributed buyers.

    An order is new when its month is its person's cohort month, returning when
    later, unattributed without a customer record. Orders are reduced to
    (person, month) totals before the per-person window that finds the cohort.
    """
    orders = t.with_person(
        t.delivered_orders("customer_id", "order_purchase_timestamp"), how="left"
    ).join(t.unit_totals(), "order_id", "left")
    per_month = orders.groupBy("customer_unique_id", purchase_month().alias("month")).agg(
        F.sum("revenue").alias("revenue")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id"))
    classed = per_month.withColumn(
        "kind",
        F.when(F.col("customer_unique_id").isNull(), "unattributed")
        .when(F.col("month") == cohort, "new")
        .otherwise("returning"),
    )
    split = classed.groupBy("month").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("revenue"))).alias(k) for k in ("new", "returning", "unattributed")]
    )
    return (
        month_spine(t)
        .join(split, "month", "left")
        .select(
            "month",
            *[F.coalesce(F.col(k), _zero()).cast(MONEY).alias(f"{k}_revenue") for k in ("new", "returning", "unattributed")],
        )
        .orderBy("month")
    )


def revenue_growth_drivers(t: Marketplace) -> DataFrame:
    """Each month's revenue change split into more buyers, more orders per buyer and larger orders.

    Revenue is the product of those three factors, so the logarithm of its
    ratio to the month before is the sum of theirs. Each factor gets the share
    of the change that its logarithm has in that sum; the shares add up to the
    change. Only orders with units and a known person count. Orders are reduced
    to one row per person and month before people are counted.
    """
    orders = t.delivered_with_person("order_purchase_timestamp").join(t.unit_totals(), "order_id")
    monthly = (
        orders.groupBy(purchase_month().alias("month"), "customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    by_month = Window.orderBy("month")
    series = month_spine(t).join(monthly, "month", "left").select(
        "month",
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", _zero()).cast(MONEY).alias("revenue"),
    )
    change = (F.col("revenue") - F.lag("revenue").over(by_month)).cast(MONEY)
    now, before = F.col("revenue").cast("double"), F.lag("revenue").over(by_month).cast("double")
    weight = F.when(now == before, now).otherwise(change.cast("double") / F.ln(now / before))

    def effect(factor):
        value = weight * F.ln(factor / F.lag(factor).over(by_month))
        return F.when((now != 0) & (before != 0), F.round(value, 2))

    return series.select(
        "*",
        change.alias("revenue_change"),
        effect(F.col("buyers").cast("double")).alias("buyers_effect"),
        effect(F.try_divide(F.col("orders").cast("double"), F.col("buyers"))).alias("frequency_effect"),
        effect(F.try_divide(now, F.col("orders"))).alias("order_value_effect"),
    ).orderBy("month")


# ---- growth by segment -------------------------------------------------------


def _segment_growth(t: Marketplace, revenue_rows: DataFrame, segment: str) -> DataFrame:
    # ``revenue_rows``: (segment, month, order_id, revenue) for delivered units.
    # Each segment is expanded over the delivered calendar by a generator (no
    # join grid), then its months are lagged inside a partition per segment,
    # whose size is the number of calendar months.
    sums = (
        revenue_rows.groupBy(segment, "month", "order_id")
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy(segment, "month")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("revenue").alias("revenue"))
    )
    bounds = t.purchases.where(F.lower("order_status") == DELIVERED).agg(
        month_start(F.min("order_purchase_timestamp")).alias("lo"),
        month_start(F.max("order_purchase_timestamp")).alias("hi"),
    )
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    calendar = (
        sums.select(segment)
        .distinct()
        .withColumns({"_lo": lo, "_hi": hi})
        .select(segment, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    s = sums.withColumnRenamed(segment, "_segment").withColumnRenamed("month", "_month")
    filled = calendar.join(
        s, calendar[segment].eqNullSafe(s["_segment"]) & (calendar["month"] == s["_month"]), "left"
    ).select(
        segment,
        "month",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("revenue", _zero()).cast(MONEY).alias("revenue"),
    )
    by_month = Window.partitionBy(segment).orderBy("month")
    return filled.withColumn("prev_month_revenue", F.lag("revenue").over(by_month)).withColumn(
        "mom_growth_pct", _growth("revenue", "prev_month_revenue")
    )


def category_revenue_growth(t: Marketplace) -> DataFrame:
    """Month-over-month delivered revenue per product category on the delivered calendar.

    Shows which categories drive or drag growth. A unit adds price + freight
    to its product's category (NULL category is a group); an order spanning
    two categories counts in both; months without sales are 0.
    """
    rows = (
        t.delivered_orders("order_purchase_timestamp")
        .join(t.purchase_units.select("order_id", "product_id", (F.col("price") + F.col("freight_value")).alias("revenue")), "order_id")
        .join(t.catalog.select("product_id", "product_category_name"), "product_id")
        .select("product_category_name", purchase_month().alias("month"), "order_id", "revenue")
    )
    return _segment_growth(t, rows, "product_category_name")


def state_revenue_growth(t: Marketplace) -> DataFrame:
    """Month-over-month delivered revenue per customer region on the delivered calendar.

    Separates regional saturation from platform-wide decline. The region is the
    order's customer record's state; orders without a record are left out.
    """
    orders = t.delivered_orders("customer_id", "order_purchase_timestamp").join(t.unit_totals(), "order_id")
    rows = orders.join(t.customers("customer_state"), "customer_id").select(
        "customer_state", purchase_month().alias("month"), "order_id", "revenue"
    )
    return _segment_growth(t, rows, "customer_state")
