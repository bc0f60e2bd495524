"""Every report as a job over a folder holding ``<table>.parquet`` for each table.

Each job takes a session and the folder and returns the report with its
default parameters, as a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import (
    approx,
    audits,
    backlog,
    baskets,
    categories,
    cohorts,
    customers,
    forecast,
    graph,
    logistics,
    marts,
    models,
    outreach,
    payments,
    quality,
    repeat,
    revenue,
    reviews,
    risk,
    risk_backtest,
    segments,
    sellers,
)
from mercato.plans.publish import publish
from mercato.session import scratch_folder
from mercato.sources import tables
from mercato.sources.tables import Marketplace


def _t(spark: SparkSession, folder: str) -> Marketplace:
    return Marketplace.from_folder(spark, folder)


def _report(build: Callable[..., DataFrame], *records: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job for a report over the marketplace tables and any named order-record tables."""

    @wraps(build)
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return build(_t(spark, folder), *[_records(spark, folder, name) for name in records])

    return job


def _records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_raw(spark, f"{folder.rstrip('/')}/{name}.parquet", name)


# ---- quality -----------------------------------------------------

identity_cardinality = _report(quality.identity_cardinality)
monthly_completeness = _report(quality.monthly_completeness)
freight_consistency = _report(quality.freight_consistency)
freight_audit_by_grain = _report(quality.freight_audit_by_grain)
analysis_cutoff_month = _report(quality.analysis_cutoff_month)

# ---- customers ---------------------------------------------------

customer_frequency = _report(customers.customer_frequency)
frequency_distribution = _report(customers.frequency_distribution)
repeat_rate_by_state = _report(customers.repeat_rate_by_state)
repeat_buyer_summary = _report(customers.repeat_buyer_summary)
customer_share_by_state = _report(customers.customer_share_by_state)
customer_rfm_base = _report(customers.customer_rfm_base)
recency_anchor = _report(customers.recency_anchor)
rfm_segments = _report(customers.rfm_segments)
rfm_grade_summary = _report(customers.rfm_grade_summary)
rfm_grade_by_state = _report(customers.rfm_grade_by_state)
second_purchase_gap = _report(customers.second_purchase_gap)
monthly_active_buyers = _report(customers.monthly_active_buyers)

# ---- cohorts -----------------------------------------------------

first_purchase = _report(cohorts.first_purchase)
customer_activity = _report(cohorts.customer_activity)
cohort_sizes = _report(cohorts.cohort_sizes)
retention_matrix = _report(cohorts.retention_matrix)
observed_offsets = _report(cohorts.observed_offsets)
weighted_retention = _report(cohorts.weighted_retention)
mature_cohort_retention = _report(cohorts.mature_cohort_retention)
unweighted_retention = _report(cohorts.unweighted_retention)
new_customers_by_month = _report(cohorts.new_customers_by_month)
cohort_revenue_matrix = _report(cohorts.cohort_revenue_matrix)

# ---- revenue -----------------------------------------------------

month_spine = _report(revenue.month_spine)
monthly_revenue = _report(revenue.monthly_revenue)
gap_filled_revenue = _report(revenue.gap_filled_revenue)
revenue_growth = _report(revenue.revenue_growth)
yoy_revenue_growth = _report(revenue.yoy_revenue_growth)
new_vs_returning_revenue = _report(revenue.new_vs_returning_revenue)
category_revenue_growth = _report(revenue.category_revenue_growth)
state_revenue_growth = _report(revenue.state_revenue_growth)
revenue_growth_drivers = _report(revenue.revenue_growth_drivers)

# ---- categories --------------------------------------------------

category_economics = _report(categories.category_economics)
delivery_sla = _report(categories.delivery_sla)
category_freight_and_delivery = _report(categories.category_freight_and_delivery)
late_delivery_by_category = _report(categories.late_delivery_by_category)
delivery_sla_by_state = _report(categories.delivery_sla_by_state)
delivery_promise_slack = _report(categories.delivery_promise_slack)

# ---- sellers -----------------------------------------------------

seller_base = _report(sellers.seller_base)
seller_performance = _report(sellers.seller_performance)
seller_concentration = _report(sellers.seller_concentration)
seller_delivery_profile = _report(sellers.seller_delivery_profile)
seller_speed_vs_volume = _report(sellers.seller_speed_vs_volume)
seller_cohort_retention = _report(sellers.seller_cohort_retention)
cancellation_trend_by_seller = _report(sellers.cancellation_trend_by_seller)


# ---- windowed reports ------------------------------------------------


def cap_analysis_window(spark: SparkSession, folder: str) -> DataFrame:
    """Orders up to the end of the last month the export covers completely."""
    t = _t(spark, folder)
    return tables.cap_analysis_window(t, quality.cutoff_month_value(t))


def capped_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue growth over the analysis window ending at the last complete month."""
    t = _t(spark, folder)
    return revenue.revenue_growth(tables.capped(t, quality.cutoff_month_value(t)))


def capped_weighted_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted retention over the analysis window ending at the last complete month."""
    t = _t(spark, folder)
    return cohorts.weighted_retention(tables.capped(t, quality.cutoff_month_value(t)))


# ---- clean tables --------------------------------------------------------


def _stored(df: DataFrame, name: str, divide_by: str | None = None) -> DataFrame:
    """Publish a table in a new folder under the session's work folder and read it back."""
    root = scratch_folder(df.sparkSession, f"load-{name}")
    publish(df, f"{root}/{name}", f"{root}/_attempts", divide_by)
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}").select(*df.columns)


def load_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table made by tables.clean_purchases to the work folder and return it."""
    return _stored(tables.clean_purchases(_t(spark, folder)), "purchases")


def load_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table made by tables.clean_buyers to the work folder and return it."""
    return _stored(tables.clean_buyers(_t(spark, folder)), "buyers")


def load_purchase_units(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table made by tables.clean_purchase_units to the work folder and return it."""
    return _stored(tables.clean_purchase_units(_t(spark, folder)), "purchase_units")


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table made by tables.clean_catalog to the work folder and return it."""
    return _stored(tables.clean_catalog(_t(spark, folder)), "catalog")


def load_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table made by tables.clean_merchants to the work folder and return it."""
    return _stored(tables.clean_merchants(_t(spark, folder)), "merchants")


# ---- audits ------------------------------------------------------

input_profile = _report(audits.input_profile)
referential_integrity_audit = _report(audits.referential_integrity_audit)


def orphan_unit_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write units with a dangling reference to a folder of their own and return them."""
    return _stored(audits.orphan_unit_quarantine(_t(spark, folder)), "orphan-units")


purchase_timeline_audit = _report(audits.purchase_timeline_audit)
status_vocabulary = _report(audits.status_vocabulary)


# ---- approx ------------------------------------------------------

approx_identity_cardinality = _report(approx.approx_identity_cardinality)
approx_monthly_buyers = _report(approx.approx_monthly_buyers)
approx_delivery_days_quantiles = _report(approx.approx_delivery_days_quantiles)
approx_top_products = _report(approx.approx_top_products)


# ---- batch and validation ------------------------------------------------


def marketplace_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the restartable report batch into a new folder under the session's work folder."""
    from mercato.plans.batch import run_report_batch

    return run_report_batch(spark, folder, scratch_folder(spark, "report-batch"))


def validation_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five sanity-check outputs under the work folder and return their headline row."""
    from mercato.plans.validation import run_validation_suite

    return run_validation_suite(_t(spark, folder), scratch_folder(spark, "validation"))


# ---- models, groups and baskets ------------------------------------------

buyer_seller_components = _report(graph.buyer_seller_components)
rfm_kmeans_segments = _report(segments.rfm_kmeans_segments)
delivery_days_model = _report(models.delivery_days_model)
category_demand_forecast = _report(forecast.category_demand_forecast)
category_forecast_backtest = _report(forecast.category_forecast_backtest)
cancellation_risk_model = _report(risk.cancellation_risk_model)
repeat_purchase_model = _report(repeat.repeat_purchase_model)
product_pair_counts = _report(baskets.product_pair_counts)
cross_sell_within_72h = _report(baskets.cross_sell_within)


# ---- order records: status changes, payments and reviews -------------------

cancellation_by_payment = _report(payments.cancellation_by_payment, "payments")
review_score_by_delay = _report(reviews.review_score_by_delay, "reviews")
return_after_first_order = _report(reviews.return_after_first_order, "reviews")
seller_rating_at_purchase = _report(reviews.seller_rating_at_purchase, "reviews")
completeness_by_export_date = _report(backlog.completeness_by_export_date, "status_changes")


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Orders standing in each open status at the end of every day."""
    return backlog.daily_order_backlog(_records(spark, folder, "status_changes"))


def cancellation_risk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation risk of the orders open at past month starts, beside how they ended."""
    return risk_backtest.cancellation_risk_backtest(
        _records(spark, folder, "status_changes"), _records(spark, folder, "payments")
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the orders whose payments don't match their units to a table of their own and return them."""
    mismatches = payments.payment_reconciliation(_records(spark, folder, "payments"), _t(spark, folder).purchase_units)
    return _stored(mismatches, "payment-mismatches")


# ---- tables for analysts, logistics and outreach ---------------------------


def order_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write one wide row per order, divided by purchase month, and return the table."""
    mart = marts.order_mart(_t(spark, folder), _records(spark, folder, "payments"), _records(spark, folder, "reviews"))
    return _stored(mart, "order-mart", divide_by="purchase_month")


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write delivered sales at every grain to a table of their own and return it."""
    return _stored(marts.sales_cube(_t(spark, folder)), "sales-cube")


def customer_region_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the periods that people spent in each region to a table of their own and return it."""
    return _stored(marts.customer_region_history(_t(spark, folder)), "region-history")


late_delivery_causes = _report(logistics.late_delivery_causes)
freight_rebalancing = _report(logistics.freight_rebalancing)
city_sales = _report(outreach.city_sales)
reengagement_list = _report(outreach.reengagement_list)
