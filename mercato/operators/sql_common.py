"""Shared pieces of the reference SQL (DuckDB dialect) that the reports are tested against.

The reference statements restate each report's definition in plain SQL over
the five raw tables, registered under their own names. They are written
independently of the DataFrame code (distinct counts instead of pre-reduced
grains, window frames instead of value bands) so that agreement means
something. Rounded ratios use the same integer formula as
:mod:`mercato.functions.exact`, on HUGEINT.
"""

from __future__ import annotations

TS = "order_purchase_timestamp"
ARRIVAL = "order_delivered_customer_date"


def month_of(expr: str) -> str:
    """First day of the month of a timestamp, as DATE."""
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


def cents(expr: str) -> str:
    """Money as an integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def units(num: str, den: str, places: int, factor: int = 100) -> str:
    """factor * num / den rounded half away from zero, in units of 10^-places (integer)."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    m = factor * 10**places
    return (
        f"(CASE WHEN {d} IS NULL OR {n} IS NULL OR {d} = 0 THEN NULL "
        f"ELSE (CASE WHEN ({n} < 0) <> ({d} < 0) AND {n} <> 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs({n}) * {m} + abs({d})) // (2 * abs({d}))) END)"
    )


def ratio(num: str, den: str, places: int, factor: int = 100) -> str:
    """factor * num / den rounded half away from zero to ``places``, as DOUBLE."""
    return f"(CAST({units(num, den, places, factor)} AS DOUBLE) / {float(10**places)})"


def clean_ctes(capped: bool = False, min_delivered_pct: int = 90) -> str:
    """CTEs for deduplicated orders and customer records, delivered orders and their people.

    With ``capped`` the orders end at the last month whose delivered share
    reaches ``min_delivered_pct``.
    """
    all_orders = f"""
raw_orders AS (
  SELECT DISTINCT order_id, customer_id, lower(order_status) AS order_status, {TS},
         order_approved_at, order_delivered_carrier_date, {ARRIVAL}, order_estimated_delivery_date
  FROM purchases)"""
    if capped:
        orders = f"""{all_orders},
month_status AS (
  SELECT {month_of(TS)} AS month, count(*) AS total_orders,
         count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders
  FROM raw_orders GROUP BY 1),
cutoff AS (
  SELECT max(month) AS through_month FROM month_status
  WHERE 100 * delivered_orders >= {min_delivered_pct} * total_orders),
clean_orders AS (
  SELECT * FROM raw_orders
  WHERE {TS} < (SELECT through_month + INTERVAL 1 MONTH FROM cutoff))"""
    else:
        orders = f"""{all_orders},
clean_orders AS (SELECT * FROM raw_orders)"""
    return f"""{orders},
clean_buyers AS (
  SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM buyers),
delivered AS (SELECT * FROM clean_orders WHERE order_status = 'delivered'),
delivered_person AS (
  SELECT d.*, b.customer_unique_id
  FROM delivered d JOIN clean_buyers b ON b.customer_id = d.customer_id),
spine AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT {month_of(f"min({TS})")} AS lo, {month_of(f"max({TS})")} AS hi FROM delivered)
  WHERE lo IS NOT NULL)"""
