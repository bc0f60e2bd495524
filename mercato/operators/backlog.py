"""Orders by status over time, from the history of status changes.

The status of an order at some moment is that of its highest ``change_no``
among the changes made by then; a change that arrives under a lower number
never takes over, whatever its time. Changes are first reduced to one row per
order and period, so an order with any number of changes holds at most one row
per period of the calendar when its history is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.exact import pct
from mercato.functions.time import month_start
from mercato.sources.tables import Marketplace, purchase_month

CLOSED = ("delivered", "canceled", "unavailable")


def status_spans(changes: DataFrame, period: Column, *measures: Column) -> DataFrame:
    """The spans of periods during which each order stands in one status.

    Per span: ``order_id``, ``order_status`` (lower-cased), ``changed_at`` of the
    change that began it, ``since`` (its first period) and ``until`` (the first
    period of the next span, NULL if none followed). Changes overtaken within
    their own period, or numbered below an earlier one, begin no span.
    ``measures`` are aggregates over each order and period, kept on the rows of
    all periods; those rows carry ``began`` = false where no span begins.
    """
    latest = F.max(F.struct("change_no", F.lower("order_status").alias("order_status"), "changed_at")).alias("latest")
    periods = changes.groupBy("order_id", period.alias("since")).agg(latest, *measures)
    history = Window.partitionBy("order_id").orderBy("since")
    before = F.max("latest.change_no").over(history.rowsBetween(Window.unboundedPreceding, -1))
    rows = periods.withColumn("began", F.coalesce(F.col("latest.change_no") > before, F.lit(True)))
    following = history.rowsBetween(1, Window.unboundedFollowing)
    until = F.min(F.when(F.col("began"), F.col("since"))).over(following)
    return rows.withColumn("until", until).select(
        "order_id", "latest.order_status", "latest.changed_at", "since", "until", "began", *[c for c in periods.columns[3:]]
    )


def daily_order_backlog(changes: DataFrame) -> DataFrame:
    """Per day and open status: ``orders`` standing in it at the end of the day.

    Each span adds one order on its first day and takes one away on the day the
    next begins. The sums of these steps per status and day are as small as the
    calendar; running totals over them, held until the next step, give every day.
    """
    spans = status_spans(changes, F.to_date("changed_at")).where(
        F.col("began") & ~F.col("order_status").isin(*CLOSED)
    )
    step = F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))))
    steps = (
        spans.select("order_status", step.alias("step"))
        .where(F.col("step.day").isNotNull())
        .groupBy("order_status", F.col("step.day").alias("day"))
        .agg(F.sum("step.n").alias("n"))
    )
    by_day = Window.partitionBy("order_status").orderBy("day")
    last_day = changes.agg(F.to_date(F.max("changed_at"))).scalar()
    held_until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day)
    return (
        steps.select("order_status", "day", F.sum("n").over(by_day).alias("orders"), held_until.alias("held_until"))
        .where(F.col("orders") > 0)
        .select(F.explode(F.sequence("day", "held_until")).alias("day"), "order_status", "orders")
    )


def completeness_by_export_date(t: Marketplace, changes: DataFrame) -> DataFrame:
    """Delivered share of every purchase month as an export at each later month's start would have shown it.

    An order stands in one status over a span of exports. Orders with the same
    purchase month, span and outcome are counted together first; only these
    counts, fewer than the cube of the calendar's months, are spread over exports.
    """
    spans = status_spans(changes, month_start(F.col("changed_at"))).where("began")
    last_export = changes.agg(month_start(F.max("changed_at"))).scalar()
    counted = (
        spans.join(t.orders("order_purchase_timestamp"), "order_id")
        .groupBy(
            purchase_month().alias("month"),
            F.add_months("since", 1).alias("first_seen"),
            F.col("until").alias("last_seen"),
            (F.col("order_status") == "delivered").alias("delivered"),
        )
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumns({
            "first_seen": F.greatest("first_seen", F.add_months("month", 1)),
            "last_seen": F.least("last_seen", last_export),
        })
        .where(F.col("first_seen") <= F.col("last_seen"))
    )
    exports = F.explode(F.sequence("first_seen", "last_seen", F.expr("INTERVAL 1 MONTH")))
    return (
        counted.select("month", exports.alias("export_date"), "delivered", "orders")
        .groupBy("month", "export_date")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.coalesce(F.sum(F.when(F.col("delivered"), F.col("orders"))), F.lit(0)).alias("delivered_orders"),
        )
        .withColumn("delivered_pct", pct(F.col("delivered_orders"), F.col("total_orders"), 1))
    )
