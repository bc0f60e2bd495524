"""Where customers are and whom to write to: sales per city and the re-engagement list."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercato.functions.sequence import in_sequence
from mercato.functions.time import elapsed_seconds
from mercato.operators.customers import PERSON, rfm_segments
from mercato.sources.tables import Marketplace

MONEY = "decimal(38,2)"


@F.pandas_udf(StringType())
def _without_accents(names: pd.Series) -> pd.Series:
    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = unicodedata.normalize("NFD", name)
        return " ".join("".join(c for c in letters if unicodedata.category(c) != "Mn").split())

    return names.map(plain)


def city_sales(t: Marketplace) -> DataFrame:
    """People, delivered orders and revenue per region and city, however the city was typed.

    A city is what stands before the first comma, lower-cased, without accents
    or extra spaces. Sales are first totalled per spelling and person, so names
    are cleaned once per such pair, not per order. ``spellings`` counts the
    different names as typed.
    """
    typed = (
        t.delivered_orders("customer_id")
        .join(t.unit_totals().select("order_id", "revenue"), "order_id", "left")
        .join(t.customers(PERSON, "customer_city", "customer_state"), "customer_id")
        .groupBy(F.upper("customer_state").alias("customer_state"), "customer_city", PERSON)
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    city = _without_accents(F.lower(F.substring_index("customer_city", ",", 1)))
    return (
        typed.withColumn("city", city)
        .groupBy("customer_state", "city")
        .agg(
            F.count_distinct(PERSON).alias("customers"),
            F.sum("orders").alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
            F.count_distinct("customer_city").alias("spellings"),
        )
    )


def reengagement_list(t: Marketplace, repeat_at: int = 2) -> DataFrame:
    """Repeat buyers with their grade, favourite category and whether their next order is overdue.

    The favourite category is in most of the person's orders; ties go to the
    higher sum of prices, then to the first name. An order is overdue when more
    days have passed than the median gap between the person's orders. Different
    gaps of one person add up to no more than the calendar, so they are few even
    for a person with very many orders, and the exact median stays small.
    """
    repeat = rfm_segments(t, repeat_at=repeat_at).where(F.col("frequency") >= repeat_at)
    per_category = (
        t.purchase_units.select("order_id", "product_id", "price")
        .join(t.catalog.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("order_id", "product_category_name")
        .agg(F.sum("price").alias("price"))
    )
    orders = t.delivered_with_person("order_purchase_timestamp")
    favourite = (
        orders.join(per_category.where(F.col("product_category_name").isNotNull()), "order_id")
        .groupBy(PERSON, "product_category_name")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("price"))
        .groupBy(PERSON)
        .agg(F.min(F.struct(-F.col("orders"), -F.col("price"), "product_category_name")).alias("best"))
        .select(PERSON, F.col("best.product_category_name").alias("favourite_category"))
    )
    with_units = orders.join(t.purchase_units.select("order_id"), "order_id", "left_semi")
    gap = elapsed_seconds(F.col("previous.order_purchase_timestamp"), F.col("order_purchase_timestamp"))
    gaps = (
        in_sequence(with_units, PERSON, "order_purchase_timestamp", "order_id")
        .where(F.col("previous").isNotNull())
        .groupBy(PERSON)
        .agg((F.median(gap) / 86400).alias("typical_gap_days"))
    )
    return (
        repeat.join(gaps, PERSON)
        .join(favourite, PERSON, "left")
        .select(
            PERSON,
            "customer_grade",
            "recency_days",
            "favourite_category",
            "typical_gap_days",
            (F.col("recency_days") > F.col("typical_gap_days")).alias("overdue"),
        )
    )
