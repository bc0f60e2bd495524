"""Cancellation risk of orders as they stood at past dates, beside how they ended.

At the start of each month every order with an open status gets the share of
like orders that were canceled soon after an earlier month start. "Like" means
the same status held for about as long, and then also the same way of paying.
An earlier month start teaches only once its outcome window is over, so a risk
rests on nothing dated at or after its own snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.time import month_start
from mercato.operators.backlog import CLOSED, status_spans
from mercato.session import work_root
from mercato.sources.tables import CANCELED

#: Calendar days since an order's last change are told apart by powers of two up to 2^10.
LONGEST_WAIT = 10
#: Rows of a few dozen bytes that may be sent to every executor.
BROADCAST_KINDS = 100_000


def _month(ts, later: int = 0):
    return F.add_months(month_start(ts), later)


def open_orders_by_month(changes: DataFrame, last: Column, outcome_days: int) -> DataFrame:
    """Orders with an open status at each month start up to ``last``: one row per ``snapshot`` and order.

    Also gives ``waited`` (days since the change to that status) and ``canceled``,
    1 if the order is canceled within ``outcome_days`` of the snapshot. Changes
    are reduced to one row per order and month first; each month needs only the
    order's earliest cancellation, since the window starts with the month.
    """
    cancellation = F.min(F.when(F.lower("order_status") == CANCELED, F.col("changed_at"))).alias("canceled_at")
    spans = status_spans(changes, _month(F.col("changed_at"), 1), cancellation)
    whole = Window.partitionBy("order_id").orderBy("since").rowsBetween(0, Window.unboundedFollowing)
    spans = spans.withColumn("cancellations", F.collect_list("canceled_at").over(whole))
    spans = spans.where(F.col("began") & ~F.col("order_status").isin(*CLOSED) & (F.col("since") <= last))
    until = F.least(F.coalesce(F.add_months("until", -1), last), last)
    at = F.col("snapshot").cast("timestamp_ntz")
    soon = F.exists("cancellations", lambda t: (t >= at) & (t < at + F.make_dt_interval(F.lit(outcome_days))))
    return spans.select(
        "order_id", "order_status", "changed_at", "cancellations",
        F.explode(F.sequence("since", until, F.expr("INTERVAL 1 MONTH"))).alias("snapshot"),
    ).select(
        "snapshot", "order_id", "order_status",
        F.datediff("snapshot", F.to_date("changed_at")).alias("waited"),
        soon.cast("int").alias("canceled"),
    )


def _as_of(rows: DataFrame, keys: list[str], name: str, snapshots: int, last: Column) -> DataFrame:
    """Orders and cancellations per ``keys`` that were known at each scored snapshot."""
    scored = F.sequence(F.greatest("known", F.add_months(last, 1 - snapshots)), last, F.expr("INTERVAL 1 MONTH"))
    counts = rows.groupBy(*keys, "known").agg(F.count(F.lit(1)).alias("n"), F.sum("canceled").alias("c"))
    return (
        counts.where(F.col("known") <= last)
        .select(*keys, "n", "c", F.explode(scored).alias("snapshot"))
        .groupBy("snapshot", *keys)
        .agg(F.sum("n").alias(f"{name}_orders"), F.sum("c").alias(f"{name}_canceled"))
    )


def cancellation_risk_backtest(
    changes: DataFrame, payments: DataFrame, snapshots: int = 12, outcome_days: int = 60, weight: float = 20.0
) -> DataFrame:
    """``risk`` of each order open at the latest ``snapshots`` month starts, and whether it was ``canceled``.

    Snapshots end ``outcome_days`` before the last change, so every outcome is
    known. The share of canceled orders among those with the same status and
    wait is drawn toward the overall share by ``weight`` orders, and the share
    among those that also paid the same way toward that one, so groups with
    little history follow the wider group. An order with no earlier outcomes to
    learn from has risk 0. Payments count once they are made.
    """
    newest = changes.agg(F.max("changed_at").alias("t")).select(
        month_start(F.col("t") - F.make_dt_interval(F.lit(outcome_days)))
    )
    last = newest.scalar()
    orders = open_orders_by_month(changes, last, outcome_days).withColumn(
        "wait", F.least(F.floor(F.log2(1 + F.greatest("waited", F.lit(0)))), F.lit(LONGEST_WAIT)).cast("int")
    )
    paid = payments.groupBy("order_id", _month(F.col("paid_at"), 1).alias("paid_by")).agg(
        F.max(F.struct("amount", -F.col("payment_no"), "payment_type", "installments")).alias("largest")
    )
    way = (
        orders.select("snapshot", "order_id")
        .join(paid, "order_id")
        .where(F.col("paid_by") <= F.col("snapshot"))
        .groupBy("snapshot", "order_id")
        .agg(F.max("largest").alias("largest"))
        .select("snapshot", "order_id", "largest.payment_type", F.floor(F.log2("largest.installments")).cast("int").alias("parts"))
    )
    # Left without payment, the way of paying is a group of its own.
    orders = orders.join(way, ["snapshot", "order_id"], "left").withColumn(
        "way", F.concat_ws(" ", F.coalesce("payment_type", F.lit("-")), F.coalesce(F.col("parts").cast("string"), F.lit("-")))
    )
    work_root(changes.sparkSession)
    orders = orders.drop("payment_type", "parts").checkpoint()  # read once to learn and once to score
    known = F.date_add("snapshot", outcome_days)
    past = orders.withColumn("known", F.when(known == F.trunc(known, "month"), known).otherwise(_month(known, 1)))

    def drawn(name: str, toward):
        n, c = F.coalesce(f"{name}_orders", F.lit(0)), F.coalesce(f"{name}_canceled", F.lit(0))
        return (c + weight * toward) / (n + weight)

    overall = F.coalesce(F.col("all_canceled") / F.col("all_orders"), F.lit(0.0))
    alike = ["order_status", "wait"]
    scored = orders.where(F.col("snapshot") > F.add_months(last, -snapshots))
    kind = ["snapshot", *alike, "way"]
    # One risk for each kind of order: kinds are few, however many orders share one.
    risks = (
        scored.select(*kind)
        .distinct()
        .join(_as_of(past, [], "all", snapshots, last), ["snapshot"], "left")
        .join(_as_of(past, alike, "alike", snapshots, last), ["snapshot", *alike], "left")
        .join(_as_of(past, [*alike, "way"], "paid", snapshots, last), kind, "left")
        .select(*kind, drawn("paid", drawn("alike", overall)).alias("risk"))
        .checkpoint()
    )
    if risks.count() <= BROADCAST_KINDS:
        risks = F.broadcast(risks)
    return scored.join(risks, kind).select("snapshot", "order_id", "order_status", "canceled", "risk")
