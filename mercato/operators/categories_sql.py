"""Reference SQL (DuckDB) for the category reports in :mod:`mercato.operators.categories`."""

from mercato.operators.sql_common import ARRIVAL, TS, cents, clean_ctes, ratio

_DAYS = f"date_diff('day', CAST(o.{TS} AS DATE), CAST(o.{ARRIVAL} AS DATE))"

_ECON = """
econ AS (
  SELECT c.product_category_name, count(DISTINCT u.order_id) AS total_orders,
         CAST(sum(u.price) AS DECIMAL(38,2)) AS total_price,
         CAST(sum(u.freight_value) AS DECIMAL(38,2)) AS total_freight
  FROM purchase_units u JOIN catalog c USING (product_id)
  GROUP BY 1 HAVING count(DISTINCT u.order_id) >= 30),
econ_out AS (
  SELECT product_category_name, CAST(total_orders AS BIGINT) AS total_orders, total_price, total_freight,
         {freight} AS freight_pct, {aov} AS avg_order_value
  FROM econ)""".format(
    freight=ratio(cents("total_freight"), cents("total_price"), 2),
    aov=ratio(cents("total_price"), "total_orders * 100", 2, 1),
)

_SLA = f"""
sla_rows AS (
  SELECT c.product_category_name, o.order_id, o.order_status, {_DAYS} AS days
  FROM clean_orders o JOIN purchase_units u ON u.order_id = o.order_id JOIN catalog c USING (product_id)
  WHERE o.order_status IN ('delivered', 'canceled')),
sla AS (
  SELECT product_category_name, count(DISTINCT order_id) AS total_orders, sum(days) AS day_sum,
         count(days) AS day_count,
         count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled') AS canceled
  FROM sla_rows GROUP BY 1 HAVING count(DISTINCT order_id) >= 30),
sla_out AS (
  SELECT product_category_name, CAST(total_orders AS BIGINT) AS total_orders,
         {ratio('day_sum', 'day_count', 1, 1)} AS avg_delivery_days,
         {ratio('canceled', 'total_orders', 2)} AS cancellation_rate_pct
  FROM sla)"""

CATEGORY_ECONOMICS_SQL = f"""
WITH {_ECON}
SELECT * FROM econ_out ORDER BY total_price DESC, product_category_name NULLS FIRST
"""

DELIVERY_SLA_SQL = f"""
WITH {clean_ctes()}, {_SLA}
SELECT * FROM sla_out ORDER BY avg_delivery_days DESC NULLS LAST, product_category_name NULLS FIRST
"""

CATEGORY_FREIGHT_AND_DELIVERY_SQL = f"""
WITH {clean_ctes()}, {_SLA}, {_ECON}
SELECT e.product_category_name, e.freight_pct, e.avg_order_value, s.avg_delivery_days, s.cancellation_rate_pct
FROM econ_out e JOIN sla_out s ON e.product_category_name IS NOT DISTINCT FROM s.product_category_name
"""

LATE_DELIVERY_BY_CATEGORY_SQL = f"""
WITH {clean_ctes()},
o AS (
  SELECT order_id, CAST({ARRIVAL} AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late
  FROM delivered WHERE {ARRIVAL} IS NOT NULL),
x AS (
  SELECT DISTINCT c.product_category_name, o.order_id, o.late
  FROM o JOIN purchase_units u ON u.order_id = o.order_id JOIN catalog c USING (product_id)),
a AS (
  SELECT product_category_name, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders
  FROM x GROUP BY 1 HAVING count(*) >= 30)
SELECT product_category_name, CAST(delivered_orders AS BIGINT) AS delivered_orders,
       CAST(late_orders AS BIGINT) AS late_orders, {ratio('late_orders', 'delivered_orders', 2)} AS late_pct
FROM a
"""

DELIVERY_SLA_BY_STATE_SQL = f"""
WITH {clean_ctes()},
a AS (
  SELECT b.customer_state, count(*) AS total_orders, sum({_DAYS}) AS day_sum, count({_DAYS}) AS day_count,
         count(*) FILTER (WHERE o.order_status = 'canceled') AS canceled
  FROM clean_orders o JOIN clean_buyers b USING (customer_id)
  WHERE o.order_status IN ('delivered', 'canceled')
  GROUP BY 1 HAVING count(*) >= 30)
SELECT customer_state, CAST(total_orders AS BIGINT) AS total_orders,
       {ratio('day_sum', 'day_count', 1, 1)} AS avg_delivery_days,
       {ratio('canceled', 'total_orders', 2)} AS cancellation_rate_pct
FROM a
"""

DELIVERY_PROMISE_SLACK_SQL = f"""
WITH {clean_ctes()},
h AS (
  SELECT b.customer_state,
         date_diff('day', CAST(o.{ARRIVAL} AS DATE), CAST(o.order_estimated_delivery_date AS DATE)) AS slack_days,
         count(*) AS orders
  FROM delivered o JOIN clean_buyers b USING (customer_id)
  WHERE o.{ARRIVAL} IS NOT NULL
  GROUP BY 1, 2)
SELECT customer_state, CAST(slack_days AS BIGINT) AS slack_days, CAST(orders AS BIGINT) AS orders,
       {ratio('orders', 'sum(orders) OVER (PARTITION BY customer_state)', 2)} AS share_pct
FROM h
"""
