"""Category demand forecast: orders per product category for the months after the analysis window.

Demand is the number of distinct orders, of any status, holding at least one
unit of the category (canceled orders were still asked for), counted per
purchase month up to the last month the export covers completely, so a cut-off
month never reads as a collapse in demand.

Two rules compete. The seasonal rule forecasts month ``m`` as the category's
orders in the same month a year earlier, scaled by its year-over-year growth
over the last ``recent_months`` months of history; where that year-ago history
is missing it falls back to the level. The level rule forecasts the mean of the
last ``recent_months`` months. One rule is chosen for all categories by a
backtest: both are made from history ending ``horizon`` months earlier and
compared with the orders that followed, and the one with the lower total
absolute error is used. A growing platform without stable seasons is better
served by the level, one with real seasonal peaks by the seasonal rule.

The monthly counts per category are tiny, but they come from a join of every
unit with its order and product. Everything after it is one conditional
aggregation per category: no calendar is crossed with the categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.quality import analysis_cutoff_month
from mercato.sources.tables import Marketplace, cap_analysis_window, purchase_month


def monthly_category_orders(t: Marketplace, through_month) -> DataFrame:
    """Distinct orders per (category, purchase month) up to ``through_month``; category may be NULL."""
    orders = cap_analysis_window(t, through_month).select("order_id", purchase_month().alias("month"))
    categories = t.catalog.select("product_id", F.col("product_category_name").alias("category"))
    return (
        t.purchase_units.select("order_id", "product_id")
        .join(orders, "order_id")
        .join(categories, "product_id", "left")
        .groupBy("category", "month")
        .agg(F.countDistinct("order_id").alias("orders"))
    )


def _shift(month, months: int):
    m = month.year * 12 + month.month - 1 + months
    return date(m // 12, m % 12 + 1, 1)


def forecast_candidates(t: Marketplace, through, horizon: int = 3, recent_months: int = 3) -> DataFrame:
    """Both forecasts per category and month after ``through``: ``seasonal`` (NULL without history) and ``level``."""
    monthly = monthly_category_orders(t, through)
    first = cap_analysis_window(t, through).agg(F.min(purchase_month())).first()[0]
    last = F.lit(through)
    recent_start = F.add_months(last, 1 - recent_months)
    m, n = F.col("month"), F.col("orders")
    in_recent = (m >= recent_start) & (m <= last)
    in_recent_ly = (m >= F.add_months(recent_start, -12)) & (m <= F.add_months(last, -12))
    same_month_ly = [
        F.sum(F.when(m == F.add_months(last, h - 12), n).otherwise(0)).alias(f"ly{h}") for h in range(1, horizon + 1)
    ]
    per_category = monthly.groupBy("category").agg(
        F.sum(F.when(in_recent, n).otherwise(0)).alias("recent"),
        F.sum(F.when(in_recent_ly, n).otherwise(0)).alias("recent_ly"),
        *same_month_ly,
    )
    growth = F.when(F.col("recent_ly") > 0, F.col("recent") / F.col("recent_ly"))
    steps = []
    for h in range(1, horizon + 1):
        target = F.add_months(last, h)
        covered = F.lit(first is not None) & (F.add_months(target, -12) >= F.lit(first))
        steps.append(
            F.struct(
                target.alias("forecast_month"),
                F.lit(h).alias("months_ahead"),
                F.when(covered & growth.isNotNull(), F.col(f"ly{h}") * growth).cast("double").alias("seasonal"),
                (F.col("recent") / F.lit(float(recent_months))).cast("double").alias("recent_level"),
                F.when(covered, F.col(f"ly{h}")).cast("long").alias("same_month_last_year"),
                growth.cast("double").alias("recent_growth"),
            )
        )
    return per_category.select("category", F.explode(F.array(*steps)).alias("f")).select("category", "f.*")


def choose_method(t: Marketplace, through, horizon: int = 3, recent_months: int = 3) -> str:
    """'seasonal' or 'level': whichever had the lower total absolute error over the ``horizon`` months to ``through``.

    The trial forecast is made from history ending ``horizon`` months before
    ``through`` and compared with the orders of the months after it, so the
    choice uses nothing after ``through``. Without any trial month, or on a
    tie, the level wins.
    """
    start = _shift(through, -horizon)
    trial = forecast_candidates(t, start, horizon, recent_months)
    actual = monthly_category_orders(t, through).where(F.col("month") > F.lit(start)).select(
        "category", F.col("month").alias("forecast_month"), F.col("orders").alias("actual")
    )
    joined = trial.join(
        actual, [trial.category.eqNullSafe(actual.category), trial.forecast_month == actual.forecast_month], "left"
    ).select("seasonal", "recent_level", F.coalesce(actual.actual, F.lit(0)).alias("actual"))
    seasonal = F.coalesce("seasonal", "recent_level")
    errors = joined.agg(
        F.sum(F.abs(seasonal - F.col("actual"))).alias("seasonal"), F.sum(F.abs(F.col("recent_level") - F.col("actual"))).alias("level")
    ).first()
    if errors["seasonal"] is None or errors["seasonal"] >= errors["level"]:
        return "level"
    return "seasonal"


def category_demand_forecast(
    t: Marketplace, horizon: int = 3, recent_months: int = 3, min_delivered_pct: float = 90, through_month=None, method: str = "auto"
) -> DataFrame:
    """Per category and each of the next ``horizon`` months: the forecast and what it was built from.

    Columns: category, forecast_month, months_ahead, forecast_orders,
    same_month_last_year, recent_growth, recent_level and method ('seasonal'
    or 'level', the one used for the row). ``method='auto'`` picks one rule for
    all categories by :func:`choose_method`; the seasonal rule falls back to
    the level where a category lacks year-ago history. Categories with no
    orders in the recent months are included with a level of 0. History ends
    at ``through_month`` when given, else at the last complete export month.
    """
    through = through_month or analysis_cutoff_month(t, min_delivered_pct).first()["through_month"]
    if through is None:
        return _empty(monthly_category_orders(t, None))
    if method == "auto":
        method = choose_method(t, through, horizon, recent_months)
    candidates = forecast_candidates(t, through, horizon, recent_months)
    use_seasonal = F.lit(method == "seasonal") & F.col("seasonal").isNotNull()
    return candidates.select(
        "category",
        "forecast_month",
        "months_ahead",
        F.when(use_seasonal, F.col("seasonal")).otherwise(F.col("recent_level")).alias("forecast_orders"),
        "same_month_last_year",
        "recent_growth",
        "recent_level",
        F.when(use_seasonal, F.lit("seasonal")).otherwise(F.lit("level")).alias("method"),
    )


def _empty(monthly: DataFrame) -> DataFrame:
    return monthly.limit(0).select(
        "category",
        F.lit(None).cast("date").alias("forecast_month"),
        F.lit(0).alias("months_ahead"),
        F.lit(None).cast("double").alias("forecast_orders"),
        F.lit(None).cast("long").alias("same_month_last_year"),
        F.lit(None).cast("double").alias("recent_growth"),
        F.lit(None).cast("double").alias("recent_level"),
        F.lit(None).cast("string").alias("method"),
    )


def category_forecast_backtest(t: Marketplace, horizon: int = 3, recent_months: int = 3, min_delivered_pct: float = 90) -> DataFrame:
    """The forecast made ``horizon`` months before the last complete month, beside what happened.

    Per category and month of those ``horizon`` months: forecast_orders,
    actual_orders (0 where the category sold nothing), abs_error and the
    method used. Categories first seen after the backtest's history are left
    out: no forecast could have named them.
    """
    through = analysis_cutoff_month(t, min_delivered_pct).first()["through_month"]
    if through is None:
        return _empty(monthly_category_orders(t, None)).select(
            "category", "forecast_month", "months_ahead", "forecast_orders",
            F.lit(None).cast("long").alias("actual_orders"), F.lit(None).cast("double").alias("abs_error"), "method",
        )
    start = _shift(through, -horizon)
    made = category_demand_forecast(t, horizon, recent_months, min_delivered_pct, through_month=start)
    actual = monthly_category_orders(t, through).where(F.col("month") > F.lit(start)).select(
        "category", F.col("month").alias("forecast_month"), F.col("orders").alias("actual_orders")
    )
    joined = made.join(actual, [made.category.eqNullSafe(actual.category), made.forecast_month == actual.forecast_month], "left")
    actual_orders = F.coalesce(actual.actual_orders, F.lit(0)).cast("long")
    return joined.select(
        made.category,
        made.forecast_month,
        "months_ahead",
        "forecast_orders",
        actual_orders.alias("actual_orders"),
        F.abs(F.col("forecast_orders") - actual_orders).alias("abs_error"),
        "method",
    )
