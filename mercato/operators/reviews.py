"""Reports that tie reviews to deliveries and to people coming back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.exact import pct, rounded_ratio
from mercato.functions.time import calendar_days
from mercato.operators.customers import PERSON, recency_anchor
from mercato.sources.tables import Marketplace

#: Delay groups: name and the most calendar days after the promised date that it holds.
DELAYS = (("on time", 0), ("1-3d", 3), ("4-7d", 7), ("8-14d", 14))


def review_score_by_delay(t: Marketplace, reviews: DataFrame) -> DataFrame:
    """Reviewed orders, reviews, mean score and share of scores 1 and 2 by days late.

    Reviews are totalled per order before they meet the orders, whatever their status.
    """
    scored = (
        reviews.where(F.col("review_score").isNotNull())
        .select("review_id", "order_id", "review_score")
        .dropDuplicates(["review_id"])
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("review_score").alias("score"),
            F.count_if(F.col("review_score") <= 2).alias("low"),
        )
    )
    late = calendar_days(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    delay = F.when(late.isNull(), "no arrival")
    for name, most in DELAYS:
        delay = delay.when(late <= most, name)
    orders = t.orders("order_estimated_delivery_date", "order_delivered_customer_date").join(scored, "order_id")
    return (
        orders.groupBy(delay.otherwise("15d+").alias("delay"))
        .agg(F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in ("reviews", "score", "low")])
        .select(
            "delay",
            "orders",
            "reviews",
            rounded_ratio(F.col("score"), F.col("reviews"), 2, factor=1).alias("avg_score"),
            pct(F.col("low"), F.col("reviews"), 2).alias("low_score_pct"),
        )
    )


def return_after_first_order(t: Marketplace, reviews: DataFrame, days: int = 90) -> DataFrame:
    """People who bought again within ``days`` of their first order's arrival, by its lateness and review.

    Only people whose first order arrived at least ``days`` before the last
    delivered purchase count, so everyone had the whole window to come back.
    Purchases are matched with windows by person and month: a window reaches
    over a few months, and a person with very many orders is spread over all
    of theirs.
    """
    orders = t.delivered_with_person(
        "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    ).withColumnsRenamed({
        "order_purchase_timestamp": "purchased",
        "order_delivered_customer_date": "arrived",
        "order_estimated_delivery_date": "promised",
    })
    window = F.make_dt_interval(F.lit(days))
    first = (
        orders.groupBy(PERSON)
        .agg(F.count(F.lit(1)).alias("orders"), F.min(F.struct("purchased", "order_id", "arrived", "promised")).alias("first"))
        .select(PERSON, "orders", "first.order_id", "first.arrived", "first.promised")
        .where(F.col("arrived") <= recency_anchor(t).scalar() - window)
    )
    month = F.trunc(F.to_date("purchased"), "month")
    months = F.sequence(
        F.trunc(F.to_date("arrived"), "month"), F.trunc(F.to_date(F.col("arrived") + window), "month"), F.expr("INTERVAL 1 MONTH")
    )
    open_windows = first.where(F.col("orders") > 1).select(
        PERSON, F.col("order_id").alias("first_order"), "arrived", F.explode(months).alias("month")
    )
    came_back = (
        orders.select(PERSON, "order_id", "purchased", month.alias("month"))
        .join(open_windows, [PERSON, "month"])
        .where(
            (F.col("order_id") != F.col("first_order"))
            & (F.col("purchased") > F.col("arrived"))
            & (F.col("purchased") <= F.col("arrived") + window)
        )
        .select(PERSON)
        .distinct()
        .withColumn("returned", F.lit(1))
    )
    earliest_review = (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("created_at", "review_id", "review_score")).alias("review"))
        .select("order_id", "review.review_score")
    )
    return (
        first.join(came_back, PERSON, "left")
        .join(earliest_review, "order_id", "left")
        .groupBy((F.to_date("arrived") > F.to_date("promised")).alias("late"), "review_score")
        .agg(F.count(F.lit(1)).alias("customers"), F.count("returned").alias("returned_customers"))
        .withColumn("returned_pct", pct(F.col("returned_customers"), F.col("customers"), 2))
    )


def seller_rating_at_purchase(t: Marketplace, reviews: DataFrame) -> DataFrame:
    """Per order and seller in it: the seller's reviews and mean score from before the day of purchase.

    Reviews and purchases are reduced to one row per seller and day. A running
    total over a seller's days, as many as the calendar has at most, tells what
    was known before each; orders then look up their day.
    """
    sellers = t.purchase_units.select("order_id", "seller_id").distinct()
    scored = (
        reviews.where(F.col("review_score").isNotNull())
        .select("review_id", "order_id", "review_score", "created_at")
        .dropDuplicates(["review_id"])
        .join(sellers, "order_id")
        .groupBy("seller_id", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score"))
    )
    sold = t.orders("order_purchase_timestamp").join(sellers, "order_id").select(
        "order_id", "seller_id", F.to_date("order_purchase_timestamp").alias("day")
    )
    # A day of sales without reviews adds nothing, but needs a row of its own to look up.
    days = scored.unionByName(
        sold.select("seller_id", "day", F.lit(0).cast("long").alias("reviews"), F.lit(0).cast("long").alias("score")).distinct()
    )
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = (
        days.groupBy("seller_id", "day")
        .agg(F.sum("reviews").alias("reviews"), F.sum("score").alias("score"))
        .select(
            "seller_id",
            "day",
            F.coalesce(F.sum("reviews").over(earlier), F.lit(0)).alias("prior_reviews"),
            F.sum("score").over(earlier).alias("prior_score"),
        )
    )
    return sold.join(known, ["seller_id", "day"]).select(
        "order_id",
        "seller_id",
        "prior_reviews",
        F.when(F.col("prior_reviews") > 0, F.col("prior_score") / F.col("prior_reviews")).alias("prior_avg_score"),
    )
