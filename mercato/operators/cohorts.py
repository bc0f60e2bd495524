"""Cohort retention: who comes back, and how often, after their first purchase.

A person's cohort is the month of their first delivered purchase. Each
person's set of active months is bounded by the calendar, so it is gathered
per person with map-side partial aggregation: the minimum of the set is the
cohort, which removes the self-join and distinct count a direct SQL
formulation needs. Everything after that is at most (months x months) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.exact import pct, rounded_ratio, rounded_units
from mercato.functions.time import month_start, months_between_starts
from mercato.operators.revenue import month_spine
from mercato.sources.tables import Marketplace, purchase_month

PERSON = "customer_unique_id"


def first_purchase(t: Marketplace) -> DataFrame:
    """Per person: ``cohort_month``, the month of their earliest delivered purchase."""
    return (
        t.delivered_with_person("order_purchase_timestamp")
        .groupBy(PERSON)
        .agg(month_start(F.min("order_purchase_timestamp")).alias("cohort_month"))
    )


def customer_activity(t: Marketplace) -> DataFrame:
    """One row per delivered order with a person: order, person and purchase month."""
    return t.delivered_with_person("order_purchase_timestamp").select(
        "order_id", PERSON, purchase_month().alias("activity_month")
    )


def cohort_sizes(t: Marketplace, min_cohort: int = 50) -> DataFrame:
    """People per cohort month, keeping cohorts with at least ``min_cohort`` people."""
    return (
        first_purchase(t)
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_customers"))
        .where(F.col("cohort_customers") >= min_cohort)
    )


def _active_months(t: Marketplace) -> DataFrame:
    # One row per person: their distinct delivered purchase months (bounded by
    # the calendar) and the earliest of them, their cohort.
    return (
        customer_activity(t)
        .groupBy(PERSON)
        .agg(F.collect_set("activity_month").alias("months"))
        .select(PERSON, F.array_min("months").alias("cohort_month"), "months")
    )


def retention_matrix(t: Marketplace) -> DataFrame:
    """Active people per (cohort month, months since first purchase), all cohorts and offsets.

    Offsets count calendar months between month starts, so 31 January to
    1 February is 1; a second order in the cohort month is offset 0. At offset
    0 the count equals the cohort's size.
    """
    return (
        _active_months(t)
        .select("cohort_month", F.explode("months").alias("activity_month"))
        .groupBy("cohort_month", months_between_starts(F.col("cohort_month"), F.col("activity_month")).alias("month_number"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


def observed_offsets(t: Marketplace, max_offset: int = 12, matrix: DataFrame | None = None) -> DataFrame:
    """Offsets 1..``max_offset`` at which anyone, in any cohort, was active."""
    matrix = retention_matrix(t) if matrix is None else matrix
    return matrix.where(F.col("month_number").between(1, max_offset)).select("month_number").distinct()


def weighted_retention(t: Marketplace, min_cohort: int = 50, max_offset: int = 12) -> DataFrame:
    """Size-weighted retention per offset over cohorts of at least ``min_cohort`` people.

    Every eligible cohort is in the base at every observed offset, even one
    too young to have reached it (see :func:`mature_cohort_retention` for the
    corrected view); offsets come from all cohorts, eligible or not, and an
    offset nobody reached has no row. The base is one scalar, so no dense
    cohort-by-offset grid is built.
    """
    matrix = retention_matrix(t)
    eligible = cohort_sizes(t, min_cohort)
    cohorts = eligible.select(F.count(F.lit(1))).scalar()
    base = eligible.select(F.sum("cohort_customers").cast("long")).scalar()
    active = (
        matrix.join(eligible.select("cohort_month"), "cohort_month")
        .groupBy("month_number")
        .agg(F.sum("active_customers").alias("total_active"))
    )
    return (
        observed_offsets(t, max_offset, matrix)
        .join(active, "month_number", "left")
        .select(
            "month_number",
            cohorts.alias("cohorts_count"),
            base.alias("total_cohort_base"),
            F.coalesce(F.col("total_active"), F.lit(0)).cast("long").alias("total_active"),
        )
        .where(F.col("cohorts_count") > 0)
        .withColumn("weighted_retention_pct", pct(F.col("total_active"), F.col("total_cohort_base"), 3))
        .orderBy("month_number")
    )


def mature_cohort_retention(t: Marketplace, min_cohort: int = 50, max_offset: int = 12) -> DataFrame:
    """Weighted retention where offset n counts only cohorts old enough to have reached n.

    A cohort reaches n when cohort month + n months is not after the month of
    the latest delivered purchase with a person. Each eligible cohort is
    expanded to the offsets it reaches (at most ``max_offset`` rows each).
    """
    matrix = retention_matrix(t)
    last_month = customer_activity(t).select(F.max("activity_month")).scalar()
    reach = F.least(months_between_starts(F.col("cohort_month"), F.col("_last_month")), F.lit(max_offset))
    reached = cohort_sizes(t, min_cohort).withColumn("_last_month", last_month).where(reach >= 1).select(
        "cohort_month", "cohort_customers", F.explode(F.sequence(F.lit(1).cast("long"), reach)).alias("month_number")
    )
    return (
        reached.join(matrix, ["cohort_month", "month_number"], "left")
        .groupBy("month_number")
        .agg(
            F.count(F.lit(1)).alias("cohorts_count"),
            F.sum("cohort_customers").cast("long").alias("total_cohort_base"),
            F.coalesce(F.sum("active_customers"), F.lit(0)).cast("long").alias("total_active"),
        )
        .withColumn("weighted_retention_pct", pct(F.col("total_active"), F.col("total_cohort_base"), 3))
        .orderBy("month_number")
    )


def unweighted_retention(t: Marketplace, max_offset: int = 12) -> DataFrame:
    """Plain mean of per-cohort retention per offset, every cohort counted however small.

    Each cell's retention is rounded to six places first, as integer millionths,
    so the mean of those is exact before its own rounding to three places.
    """
    sizes = cohort_sizes(t, min_cohort=1)
    cells = (
        retention_matrix(t)
        .where(F.col("month_number").between(1, max_offset))
        .join(sizes, "cohort_month")
        .select("month_number", rounded_units(F.col("active_customers"), F.col("cohort_customers"), 6).alias("micro"))
    )
    return (
        cells.groupBy("month_number")
        .agg(F.count(F.lit(1)).alias("cohorts_count"), F.sum("micro").alias("micro_sum"))
        .select(
            "month_number",
            "cohorts_count",
            rounded_ratio(F.col("micro_sum"), F.col("cohorts_count") * 10**6, 3, factor=1).alias("avg_retention_pct"),
        )
        .orderBy("month_number")
    )


def new_customers_by_month(t: Marketplace) -> DataFrame:
    """First-time buyers per month on the gap-free delivered calendar (0 where none)."""
    new = first_purchase(t).groupBy(F.col("cohort_month").alias("month")).agg(F.count(F.lit(1)).alias("new_customers"))
    return (
        month_spine(t)
        .join(new, "month", "left")
        .select("month", F.coalesce("new_customers", F.lit(0)).alias("new_customers"))
        .orderBy("month")
    )


def cohort_revenue_matrix(t: Marketplace) -> DataFrame:
    """Delivered unit revenue and orders per (cohort month, months since first purchase).

    Units without freight add nothing, so revenue is 0.00 where all of them lack it.

    Orders are first reduced to (person, month) totals, so the cohort (the
    person's earliest month, orders without units included) comes from a
    window over at most one row per calendar month per person.
    """
    orders = t.delivered_with_person("order_purchase_timestamp").join(t.unit_totals(), "order_id", "left")
    per_month = orders.groupBy(PERSON, purchase_month().alias("month")).agg(
        F.count("units").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    cohort = F.min("month").over(Window.partitionBy(PERSON))
    return (
        per_month.withColumn("cohort_month", cohort)
        .where(F.col("orders") > 0)
        .groupBy("cohort_month", months_between_starts(F.col("cohort_month"), F.col("month")).alias("month_number"))
        .agg(
            F.sum("orders").cast("long").alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        )
    )
