"""Reports on what makes deliveries late and on how freight is charged."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.exact import pct
from mercato.sources.tables import Marketplace, purchase_month

SIZES = ("product_length_cm", "product_height_cm", "product_width_cm")


def late_delivery_causes(t: Marketplace) -> DataFrame:
    """Late orders per purchase month by cause, with their share of all orders that arrived.

    An order handed over by its sellers' last deadline was late in ``transit``.
    Otherwise the ``handover`` is to blame if the order would have been in time
    without that delay, and ``both`` if not. ``unknown``: no units, no date of
    handover, or one after the arrival.
    """
    deadline = t.purchase_units.groupBy("order_id").agg(F.max("shipping_limit_date").alias("deadline"))
    arrived, handed, due = (
        F.col(f"order_{c}") for c in ("delivered_customer_date", "delivered_carrier_date", "estimated_delivery_date")
    )
    cause = (
        F.when(F.col("deadline").isNull() | handed.isNull() | (handed > arrived), "unknown")
        .when(handed <= F.col("deadline"), "transit")
        .when(F.to_date(arrived - (handed - F.col("deadline"))) <= F.to_date(due), "handover")
        .otherwise("both")
    )
    orders = t.delivered_orders(
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_delivered_carrier_date",
        "order_estimated_delivery_date",
        keep=arrived.isNotNull(),
    ).join(deadline, "order_id", "left")
    counted = orders.groupBy(
        purchase_month().alias("month"), F.when(F.to_date(arrived) > F.to_date(due), cause).alias("cause")
    ).agg(F.count(F.lit(1)).alias("late_orders"))
    # At most five rows a month are left, so the month's total is a small window.
    arrivals = F.expr("sum(late_orders) OVER (PARTITION BY month)")
    return (
        counted.withColumn("arrivals", arrivals)
        .where(F.col("cause").isNotNull())
        .select("month", "cause", "late_orders", pct(F.col("late_orders"), F.col("arrivals"), 2).alias("late_pct"))
    )


def freight_rebalancing(t: Marketplace) -> DataFrame:
    """Freight charged per category beside what a common tariff by weight and volume would charge.

    The tariff is the least-squares fit over all units with freight and a product
    of known weight and size. One pass gathers means and covariances, and nine
    numbers reach the driver. Where weight and volume don't vary, or only
    together, any best fit charges the same.
    """
    weight, volume = F.col("product_weight_g"), F.lit(1.0)
    for side in SIZES:
        volume = volume * F.col(side)
    products = t.catalog.select(
        "product_id", "product_category_name", weight.cast("double").alias("weight"), volume.alias("volume")
    ).where(F.col("weight").isNotNull() & F.col("volume").isNotNull())
    units = (
        t.purchase_units.where(F.col("freight_value").isNotNull())
        .select("product_id", "freight_value", F.col("freight_value").cast("double").alias("freight"))
        .join(products, "product_id")
    )
    names = ("weight", "volume", "freight")
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    fit = units.agg(*[F.avg(n).alias(n) for n in names], *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs]).first()
    a, b, c = 0.0, 0.0, 0.0
    if fit["freight"] is not None:
        spread = np.array([[fit["weight_weight"], fit["weight_volume"]], [fit["weight_volume"], fit["volume_volume"]]])
        scale = np.sqrt(np.where(np.diag(spread) > 0, np.diag(spread), 1.0))
        against = np.array([fit["weight_freight"], fit["volume_freight"]])
        b, c = (np.linalg.pinv(spread / np.outer(scale, scale), rcond=1e-12) @ (against / scale) / scale).tolist()
        a = fit["freight"] - b * fit["weight"] - c * fit["volume"]
    return (
        units.groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum("freight_value").cast("decimal(38,2)").alias("charged"),
            F.sum(F.lit(a) + b * F.col("weight") + c * F.col("volume")).alias("expected"),
        )
        .withColumn(
            "difference_pct",
            F.when(F.col("expected") != 0, F.round(100 * (F.col("charged").cast("double") - F.col("expected")) / F.col("expected"), 2)),
        )
    )
