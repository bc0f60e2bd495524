"""Reference SQL (DuckDB) for the reports in :mod:`mercato.operators.payments`."""

from mercato.operators.sql_common import clean_ctes, ratio

PAYMENT_RECONCILIATION_SQL = """
WITH ids AS (SELECT order_id FROM payments UNION SELECT order_id FROM purchase_units),
x AS (
  SELECT order_id,
         (SELECT sum(amount) FROM payments p WHERE p.order_id = ids.order_id) AS paid,
         (SELECT sum(price + freight_value) FROM purchase_units u WHERE u.order_id = ids.order_id) AS total,
         (SELECT count(*) FROM purchase_units u WHERE u.order_id = ids.order_id) AS n_units,
         (SELECT count(*) FROM purchase_units u WHERE u.order_id = ids.order_id AND freight_value IS NULL) AS n_missing
  FROM ids),
r AS (
  SELECT order_id, CAST(paid AS DECIMAL(38,2)) AS paid,
         CAST(CASE WHEN n_missing = 0 THEN total END AS DECIMAL(38,2)) AS charged,
         CASE WHEN n_units = 0 THEN 'no_units' WHEN paid IS NULL THEN 'no_payment'
              WHEN n_missing > 0 THEN 'missing_freight' WHEN paid <> total THEN 'amount_differs' END AS reason
  FROM x)
SELECT order_id, paid, charged, reason FROM r WHERE reason IS NOT NULL
"""

CANCELLATION_BY_PAYMENT_SQL = f"""
WITH {clean_ctes()},
ranked AS (
  SELECT order_id, payment_type, installments,
         row_number() OVER (PARTITION BY order_id ORDER BY amount DESC, payment_no) AS pos
  FROM payments),
x AS (
  SELECT payment_type, installments, count(*) AS total_orders,
         count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders
  FROM clean_orders JOIN ranked USING (order_id)
  WHERE pos = 1 AND order_status IS NOT NULL GROUP BY 1, 2)
SELECT payment_type, installments, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(canceled_orders AS BIGINT) AS canceled_orders,
       {ratio('canceled_orders', 'total_orders', 2)} AS cancellation_rate_pct
FROM x WHERE total_orders >= 30
"""
