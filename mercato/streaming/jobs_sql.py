"""Reference SQL (DuckDB) for the final results of the streaming jobs in :mod:`mercato.streaming.jobs`."""

from mercato.operators.sql_common import TS, clean_ctes, month_of, ratio

STREAMING_PURCHASE_SINK_SQL = """
SELECT DISTINCT order_id, customer_id, lower(order_status) AS order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM purchases
"""

STREAMING_MONTHLY_COMPLETENESS_SQL = f"""
WITH {clean_ctes()},
m AS (
  SELECT {month_of(TS)} AS month, count(*) AS total_orders,
         count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders
  FROM clean_orders GROUP BY 1)
SELECT month, CAST(total_orders AS BIGINT) AS total_orders, CAST(delivered_orders AS BIGINT) AS delivered_orders,
       {ratio('delivered_orders', 'total_orders', 1)} AS delivered_pct
FROM m
"""

STREAMING_MONTHLY_REVENUE_SQL = f"""
WITH {clean_ctes()}
SELECT {month_of('d.' + TS)} AS month, CAST(count(DISTINCT d.order_id) AS BIGINT) AS order_count,
       CAST(sum(u.price + u.freight_value) AS DECIMAL(38,2)) AS revenue
FROM delivered d JOIN purchase_units u ON u.order_id = d.order_id GROUP BY 1
"""

STREAMING_NEW_CUSTOMERS_BY_MONTH_SQL = f"""
WITH {clean_ctes()},
fp AS (SELECT customer_unique_id, {month_of(f"min({TS})")} AS month FROM delivered_person GROUP BY 1)
SELECT month, CAST(count(*) AS BIGINT) AS new_customers FROM fp GROUP BY 1
"""

STREAMING_SELLER_SALES_SQL = """
SELECT seller_id, CAST(count(*) AS BIGINT) AS units, CAST(sum(price) AS DECIMAL(38,2)) AS total_price
FROM purchase_units GROUP BY 1
"""

STREAMING_ORDER_STATUS_SQL = """
WITH c AS (SELECT DISTINCT order_id, change_no, lower(order_status) AS order_status, changed_at FROM status_changes)
SELECT order_id, max_by(order_status, change_no) AS order_status, max_by(changed_at, change_no) AS changed_at,
       CAST(count(DISTINCT change_no) AS BIGINT) AS changes
FROM c GROUP BY 1
"""

STREAMING_OVERDUE_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, CAST(order_estimated_delivery_date AS DATE) AS promised_day FROM purchases),
c AS (SELECT DISTINCT order_id, change_no, lower(order_status) AS order_status, changed_at FROM status_changes),
x AS (
  SELECT order_id, promised_day,
         max_by(order_status, change_no) FILTER (WHERE CAST(changed_at AS DATE) <= promised_day) AS order_status,
         min(changed_at) FILTER (WHERE CAST(changed_at AS DATE) > promised_day AND order_status = 'delivered') AS delivered_at
  FROM o JOIN c USING (order_id) GROUP BY 1, 2)
SELECT * FROM x
WHERE promised_day < (SELECT CAST(max(changed_at) AS DATE) FROM c)
  AND order_status NOT IN ('delivered', 'canceled', 'unavailable')
"""
