"""Reports on payments: reconciliation with what units cost, and cancellations by way of paying."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.exact import pct
from mercato.sources.tables import CANCELED, Marketplace

MONEY = "decimal(38,2)"


def payment_reconciliation(payments: DataFrame, units: DataFrame) -> DataFrame:
    """Orders whose payments don't match their units: ``paid``, ``charged`` and the ``reason``.

    Both sides are totalled per order before they meet, so the full join is at
    order grain however many payments or units an order has. An order with a
    unit that lacks freight has no known charge.
    """
    paid = payments.groupBy("order_id").agg(F.sum("amount").cast(MONEY).alias("paid"))
    charged = units.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast(MONEY).alias("total"),
        F.bool_or(F.col("freight_value").isNull()).alias("lacks_freight"),
    )
    reason = (
        F.when(F.col("lacks_freight").isNull(), "no_units")
        .when(F.col("paid").isNull(), "no_payment")
        .when(F.col("lacks_freight"), "missing_freight")
        .when(F.col("paid") != F.col("total"), "amount_differs")
    )
    return (
        paid.join(charged, "order_id", "full")
        .select("order_id", "paid", F.when(~F.col("lacks_freight"), F.col("total")).alias("charged"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def cancellation_by_payment(t: Marketplace, payments: DataFrame, min_orders: int = 30) -> DataFrame:
    """Cancellation rate of orders by the type and instalments of their largest payment.

    Of equal payments the one with the lowest ``payment_no`` counts. Orders
    without status or payment are left out.
    """
    largest = payments.groupBy("order_id").agg(
        F.max_by(F.struct("payment_type", "installments"), F.struct("amount", -F.col("payment_no"))).alias("way")
    )
    orders = t.orders("order_status", keep=F.col("order_status").isNotNull()).join(largest, "order_id")
    return (
        orders.groupBy("way.payment_type", "way.installments")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.count_if(F.col("order_status") == CANCELED).alias("canceled_orders"))
        .where(F.col("total_orders") >= min_orders)
        .withColumn("cancellation_rate_pct", pct(F.col("canceled_orders"), F.col("total_orders"), 2))
    )
