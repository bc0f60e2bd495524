"""The sanity checks run before any metric is trusted, as one row of headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators import customers, quality
from mercato.plans.publish import publish
from mercato.sources.tables import Marketplace, purchase_month


def validation_suite(t: Marketplace) -> DataFrame:
    """One row: identity counts, newest and last complete months, inconsistent freight groups,
    buyers and repeat buyers, and how many regions pass the repeat-rate floor."""
    latest = t.purchases.select(F.max(purchase_month())).scalar()
    through = quality.analysis_cutoff_month(t).select("through_month").scalar()
    inconsistent = (
        t.purchase_units.groupBy("order_id", "seller_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("freight_value").alias("k"))
        .where((F.col("n") > 1) & (F.col("k") > 1))
        .select(F.count(F.lit(1)))
        .scalar()
    )
    summary = customers.repeat_buyer_summary(t)
    states = customers.repeat_rate_by_state(t).select(F.count(F.lit(1))).scalar()
    return quality.identity_cardinality(t).select(
        "unique_order_customer_ids",
        "unique_real_customers",
        latest.alias("latest_month"),
        through.alias("through_month"),
        inconsistent.alias("inconsistent_freight_groups"),
        summary.select("customers").scalar().alias("customers"),
        summary.select("repeat_customers").scalar().alias("repeat_customers"),
        states.alias("states_with_min_customers"),
    )


CHECK_OUTPUTS = {
    "identity_cardinality": quality.identity_cardinality,
    "monthly_completeness": quality.monthly_completeness,
    "freight_consistency": quality.freight_consistency,
    "frequency_distribution": customers.frequency_distribution,
    "repeat_rate_by_state": customers.repeat_rate_by_state,
}


def run_validation_suite(t: Marketplace, folder: str) -> DataFrame:
    """Publish the five check outputs under ``folder`` and return the headline row."""
    folder = folder.rstrip("/")
    for name, check in CHECK_OUTPUTS.items():
        publish(check(t), f"{folder}/{name}", f"{folder}/_attempts")
    return validation_suite(t)
