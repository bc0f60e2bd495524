"""Customer reports: purchase frequency, repeat buyers by region, RFM segments.

People are counted by ``customer_unique_id``; ``customer_id`` is issued anew
on every order. Aggregations by person run with map-side partial aggregation,
so one person with a very large share of orders never lands whole in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.exact import pct, rounded_ratio
from mercato.functions.sequence import in_sequence
from mercato.functions.time import whole_days, whole_hours
from mercato.sources.tables import DELIVERED, Marketplace, purchase_month

PERSON = "customer_unique_id"


def customer_frequency(t: Marketplace) -> DataFrame:
    """Per person with a delivered order: ``frequency``, their distinct delivered orders.

    Orders count whether or not they have units; orders without a customer
    record are left out. Orders and customer records are unique after
    cleaning, so a row count per person is the distinct order count.
    """
    return t.delivered_with_person().groupBy(PERSON).agg(F.count(F.lit(1)).alias("frequency"))


def frequency_distribution(t: Marketplace) -> DataFrame:
    """How many people placed each number of delivered orders (no zero row)."""
    return (
        customer_frequency(t)
        .groupBy("frequency")
        .agg(F.count(F.lit(1)).alias("customers_count"))
        .orderBy("frequency")
    )


def _state_repeat_counts(t: Marketplace, repeat_at: int) -> DataFrame:
    # A person belongs to every state on any of their buyers rows. The pairs are
    # deduplicated map-side before the shuffle, so a person with many records
    # contributes one row per state.
    freq = customer_frequency(t)
    return (
        t.person_states()
        .join(freq, PERSON)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count_if(F.col("frequency") >= repeat_at).alias("repeat_customers"),
        )
    )


def repeat_rate_by_state(t: Marketplace, min_customers: int = 100, repeat_at: int = 2) -> DataFrame:
    """Share of repeat buyers among people with a delivered order, per region.

    People count in every region on any of their records, so regions can share
    people. Keeps regions with at least ``min_customers`` people, largest first.
    """
    return (
        _state_repeat_counts(t, repeat_at)
        .where(F.col("total_customers") >= min_customers)
        .withColumn("repeat_rate_pct", pct(F.col("repeat_customers"), F.col("total_customers"), 2))
        .orderBy(F.col("total_customers").desc(), "customer_state")
    )


def repeat_buyer_summary(t: Marketplace) -> DataFrame:
    """Platform totals: buyers, one-time and repeat buyers, repeat share, highest frequency."""
    return (
        customer_frequency(t)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("frequency") == 1).alias("one_time_customers"),
            F.count_if(F.col("frequency") >= 2).alias("repeat_customers"),
            F.max("frequency").cast("long").alias("max_frequency"),
        )
        .select(
            "customers",
            "one_time_customers",
            "repeat_customers",
            pct(F.col("repeat_customers"), F.col("customers"), 2).alias("repeat_pct"),
            "max_frequency",
        )
    )


def customer_share_by_state(t: Marketplace, repeat_at: int = 2) -> DataFrame:
    """Each region's share of all buyers and its repeat rate beside the platform rate.

    The platform figures are one-row aggregates attached as scalar subqueries,
    so no join multiplies the per-region rows.
    """
    freq = customer_frequency(t)
    people = freq.select(F.count(F.lit(1))).scalar()
    repeaters = freq.select(F.count_if(F.col("frequency") >= repeat_at)).scalar()
    # Scalars are attached once as columns; the rounding formula then reads the
    # column instead of repeating the subquery in each of its terms.
    return _state_repeat_counts(t, repeat_at).withColumns({"_people": people, "_repeaters": repeaters}).select(
        "customer_state",
        "total_customers",
        pct(F.col("total_customers"), F.col("_people"), 2).alias("customer_share_pct"),
        pct(F.col("repeat_customers"), F.col("total_customers"), 2).alias("repeat_rate_pct"),
        pct(F.col("_repeaters"), F.col("_people"), 2).alias("platform_repeat_rate_pct"),
    )


# ---- RFM ---------------------------------------------------------------


def customer_rfm_base(t: Marketplace) -> DataFrame:
    """Per person: last delivered purchase, delivered orders and spend, over orders with units.

    Units are totalled per order before the join, so the join with orders runs
    at order grain and reuses the ``order_id`` partitioning of both sides. People
    are attached last, unless they are stored with the orders.
    """
    if t.attributed is None:
        orders = t.with_person(t.delivered_orders("customer_id", "order_purchase_timestamp").join(t.unit_totals(), "order_id"))
    else:
        orders = t.attributed.join(t.unit_totals(), "order_id")
    return (
        orders.groupBy(PERSON)
        .agg(
            F.max("order_purchase_timestamp").alias("last_order_date"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("revenue").cast("decimal(38,2)").alias("monetary_value"),
        )
    )


def recency_anchor(t: Marketplace) -> DataFrame:
    """One row: the latest purchase timestamp of any delivered order (NULL if none).

    A maximum is unaffected by repeated rows, so raw purchases are read directly.
    """
    return (
        t.purchases.where(F.lower("order_status") == DELIVERED)
        .agg(F.max("order_purchase_timestamp").alias("global_last_date"))
    )


def rfm_segments(t: Marketplace, recent_days: int = 90, repeat_at: int = 2) -> DataFrame:
    """Recency, frequency, spend and a fixed-rule grade per person.

    Recency is whole 24-hour periods to the dataset's last delivered purchase,
    not to today. Grades ignore spend:

    ============================  ==========================  =========================
    \\                             recency < recent_days        otherwise
    ============================  ==========================  =========================
    frequency >= repeat_at        Champion                    Returning, inactive
    otherwise                     New / recent one-timer      Lost
    ============================  ==========================  =========================
    """
    anchor = recency_anchor(t).scalar()
    recency = whole_days(F.col("last_order_date"), anchor)
    repeat = F.col("frequency") >= repeat_at
    recent = F.col("recency_days") < recent_days
    grade = (
        F.when(repeat & recent, "Champion")
        .when(repeat, "Returning, inactive")
        .when(recent, "New / recent one-timer")
        .otherwise("Lost")
    )
    return (
        customer_rfm_base(t)
        .withColumn("recency_days", recency)
        .select(PERSON, "recency_days", "frequency", "monetary_value", grade.alias("customer_grade"))
    )


def rfm_grade_summary(t: Marketplace) -> DataFrame:
    """People, share of people, total spend and mean frequency per customer grade."""
    seg = rfm_segments(t)
    people = seg.select(F.count(F.lit(1))).scalar()
    grades = seg.groupBy("customer_grade").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary_value").cast("decimal(38,2)").alias("total_monetary"),
        F.sum("frequency").alias("_frequency_sum"),
    )
    return grades.withColumn("_people", people).select(
        "customer_grade",
        "customers",
        pct(F.col("customers"), F.col("_people"), 2).alias("customer_pct"),
        "total_monetary",
        rounded_ratio(F.col("_frequency_sum"), F.col("customers"), 2, factor=1).alias("avg_frequency"),
    )


def rfm_grade_by_state(t: Marketplace) -> DataFrame:
    """People per (region, customer grade); a person counts in each of their regions."""
    return (
        t.person_states()
        .join(rfm_segments(t).select(PERSON, "customer_grade"), PERSON)
        .groupBy("customer_state", "customer_grade")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


# ---- timing of repeat purchases ----------------------------------------

GAP_BUCKETS = (("0-72h", 0, 72), ("3-30d", 72, 720), ("30-180d", 720, 4320), ("180d+", 4320, None))


def second_purchase_gap(t: Marketplace) -> DataFrame:
    """Hours from each repeat buyer's first to second delivered purchase, in four buckets.

    A person's orders are put in sequence a day at a time, so one with very many
    orders is spread over the days of the calendar.
    """
    orders = in_sequence(t.delivered_with_person("order_purchase_timestamp"), PERSON, "order_purchase_timestamp", "order_id")
    second = orders.where(F.col("position") == 2).select(
        PERSON, whole_hours(F.col("previous.order_purchase_timestamp"), F.col("order_purchase_timestamp")).alias("gap")
    )
    bucket = F.lit(None).cast("string")
    for name, lo, hi in reversed(GAP_BUCKETS):
        cond = F.col("gap") >= lo if hi is None else (F.col("gap") >= lo) & (F.col("gap") < hi)
        bucket = F.when(cond, name).otherwise(bucket)
    counted = second.groupBy(bucket.alias("gap_bucket")).agg(F.count(F.lit(1)).alias("customers"))
    people = second.select(F.count(F.lit(1))).scalar()
    names = t.purchases.sparkSession.createDataFrame([(b[0], i) for i, b in enumerate(GAP_BUCKETS)], "gap_bucket string, pos int")
    return (
        names.join(counted, "gap_bucket", "left")
        .withColumns({"customers": F.coalesce("customers", F.lit(0)), "_people": people})
        .orderBy("pos")
        .select("gap_bucket", "customers", pct(F.col("customers"), F.col("_people"), 2).alias("customer_pct"))
    )


def monthly_active_buyers(t: Marketplace) -> DataFrame:
    """Per purchase month: distinct people ordering, distinct people with a delivered order, orders.

    Reduced to one row per (month, person) first, so each month needs no
    distinct-count expansion and a heavy buyer adds one row per month.
    """
    orders = t.with_person(t.orders("customer_id", "order_status", "order_purchase_timestamp"))
    per_person = orders.groupBy(purchase_month().alias("month"), PERSON).agg(
        F.count(F.lit(1)).alias("orders"),
        F.max((F.col("order_status") == DELIVERED).cast("int")).alias("delivered"),
    )
    return per_person.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("delivered") == 1).alias("delivered_buyers"),
        F.sum("orders").cast("long").alias("orders"),
    )
