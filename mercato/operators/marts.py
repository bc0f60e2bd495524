"""Tables for analysts: one wide row per order, sales at every grain, and where people lived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.sequence import in_sequence
from mercato.functions.time import calendar_days
from mercato.operators.customers import PERSON
from mercato.session import work_root
from mercato.sources.tables import Marketplace, purchase_month

MONEY = "decimal(38,2)"


def order_mart(t: Marketplace, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order of any status, with its buyer, sales, payments, delivery and review.

    Units, payments and reviews are reduced to one row per order before they
    meet the orders, so no join multiplies rows. Amounts are 0 where an order has
    no units or payments. ``review_score`` is that of the earliest review with a score.
    """
    orders = t.orders(
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ).join(t.customers(PERSON, "customer_state"), "customer_id", "left")
    numbered = in_sequence(orders, PERSON, "order_purchase_timestamp", "order_id")
    sold = t.purchase_units.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").alias("sales"),
        F.sum(F.col("price") + F.col("freight_value")).alias("revenue"),
    )
    paid = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    reviewed = (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("created_at", "review_id", "review_score")).alias("review"))
    )
    arrival, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    return (
        numbered.join(sold, "order_id", "left")
        .join(paid, "order_id", "left")
        .join(reviewed, "order_id", "left")
        .select(
            "order_id",
            PERSON,
            "customer_state",
            "order_status",
            "order_purchase_timestamp",
            purchase_month().alias("purchase_month"),
            F.when(F.col(PERSON).isNotNull(), F.col("position")).alias("person_order_no"),
            F.coalesce("units", F.lit(0)).cast("long").alias("units"),
            *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("sales", "revenue", "paid")],
            calendar_days(F.col("order_purchase_timestamp"), arrival).alias("delivery_days"),
            (F.to_date(arrival) > F.to_date(promised)).alias("late"),
            F.col("review.review_score").alias("review_score"),
        )
    )


def customer_region_history(t: Marketplace) -> DataFrame:
    """The periods in which each person's successive orders went to one region.

    An order begins a period where its region differs from that of the person's
    order before it. The periods are then put in sequence themselves: the next
    one ends a period, and the places of both first orders give its size.
    """
    orders = t.orders("customer_id", "order_purchase_timestamp").join(
        t.customers(PERSON, "customer_state").withColumn("customer_state", F.upper("customer_state")), "customer_id"
    )
    placed = in_sequence(orders, PERSON, "order_purchase_timestamp", "order_id", "customer_state")
    starts = placed.where(
        F.col("previous").isNull() | (F.col("previous.customer_state") != F.col("customer_state"))
    ).select(
        PERSON,
        "order_id",
        "customer_state",
        F.col("order_purchase_timestamp").alias("valid_from"),
        F.col("position").alias("first_order"),
        F.col("total").alias("all_orders"),
    )
    return in_sequence(starts, PERSON, "valid_from", "order_id", "first_order").select(
        PERSON,
        F.col("position").alias("period_no"),
        "customer_state",
        "valid_from",
        F.col("following.valid_from").alias("valid_to"),
        (F.coalesce("following.first_order", F.col("all_orders") + 1) - F.col("first_order")).alias("orders"),
    )


#: What the rows of the sales cube are split by, finest first.
SPLITS = {"month": "month", "state": "customer_state", "category": "product_category_name"}
GRAINS = ("month,state,category", "month,state", "month,category", "state,category", "month", "state", "category", "all")


def sales_cube(t: Marketplace) -> DataFrame:
    """Delivered orders, buyers and revenue by month, region and category, with every subtotal.

    Units are first reduced to one row per order and category, of which one is
    marked. Orders are then sums at every grain: of all rows where categories are
    apart, of marked rows where they are not. Only people need telling apart;
    they are kept through one round of subtotals and counted in a second. Each
    grain is totalled by itself, so that no task holds the people of all grains.
    """
    per_category = (
        t.purchase_units.join(t.catalog.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("order_id", "product_category_name")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    )
    per_order = per_category.groupBy("order_id").agg(F.collect_list(F.struct("product_category_name", "revenue")).alias("parts"))
    sold = (
        t.delivered_orders("customer_id", "order_purchase_timestamp")
        .join(per_order, "order_id")
        .join(t.customers(PERSON, "customer_state"), "customer_id", "left")
        .select(purchase_month().alias("month"), "customer_state", PERSON, F.posexplode("parts").alias("place", "part"))
        .groupBy("month", "customer_state", "part.product_category_name", PERSON)
        .agg(
            F.count(F.lit(1)).alias("in_category"),
            F.count_if(F.col("place") == 0).alias("in_all"),
            F.sum("part.revenue").cast(MONEY).alias("revenue"),
        )
    )
    work_root(t.purchases.sparkSession)
    sold = sold.checkpoint()  # read once for each grain
    return reduce(DataFrame.unionByName, [_subtotals(sold, grain) for grain in GRAINS])


def _subtotals(sold: DataFrame, grain: str) -> DataFrame:
    # The grain is a key too, so that "all" has no row where nothing was sold.
    splits = [c for name, c in SPLITS.items() if name in grain.split(",")]
    orders = "in_category" if SPLITS["category"] in splits else "in_all"
    people = sold.groupBy(*splits, PERSON).agg(F.sum(orders).alias("orders"), F.sum("revenue").alias("revenue"))
    totals = people.groupBy(F.lit(grain).alias("grain"), *splits).agg(
        F.sum("orders").cast("long").alias("orders"),
        F.count(PERSON).alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    keys = [F.col(c) if c in splits else F.lit(None).cast(sold.schema[c].dataType).alias(c) for c in SPLITS.values()]
    return totals.select("grain", *keys, "orders", "buyers", "revenue")
