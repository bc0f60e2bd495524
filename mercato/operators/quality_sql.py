"""Reference SQL (DuckDB) for the data-quality reports in :mod:`mercato.operators.quality`."""

from mercato.operators.sql_common import TS, clean_ctes, month_of, ratio

IDENTITY_CARDINALITY_SQL = """
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_order_customer_ids,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS unique_real_customers
FROM buyers
"""

_MONTHLY = f"""
WITH {clean_ctes()},
m AS (
  SELECT {month_of(TS)} AS month, count(*) AS total_orders,
         count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders
  FROM clean_orders GROUP BY 1)"""

MONTHLY_COMPLETENESS_SQL = f"""{_MONTHLY}
SELECT month, CAST(total_orders AS BIGINT) AS total_orders, CAST(delivered_orders AS BIGINT) AS delivered_orders,
       {ratio('delivered_orders', 'total_orders', 1)} AS delivered_pct
FROM m ORDER BY month DESC LIMIT 6
"""

ANALYSIS_CUTOFF_MONTH_SQL = f"""{_MONTHLY},
q AS (SELECT * FROM m WHERE 100 * delivered_orders >= 90 * total_orders),
best AS (SELECT * FROM q WHERE month = (SELECT max(month) FROM q))
SELECT (SELECT max(month) FROM q) AS through_month,
       (SELECT {ratio('delivered_orders', 'total_orders', 1)} FROM best) AS delivered_pct
"""

FREIGHT_CONSISTENCY_SQL = """
SELECT order_id, seller_id, product_id,
       CAST(count(*) AS BIGINT) AS units_of_this_product,
       CAST(count(DISTINCT freight_value) AS BIGINT) AS distinct_freight_per_product
FROM purchase_units
GROUP BY order_id, seller_id, product_id
HAVING count(*) > 1
ORDER BY units_of_this_product DESC, order_id, seller_id, product_id
LIMIT 20
"""

FREIGHT_AUDIT_BY_GRAIN_SQL = f"""
WITH g AS (
  SELECT 'order' AS grain, count(*) AS n, count(DISTINCT freight_value) AS k FROM purchase_units GROUP BY order_id
  UNION ALL
  SELECT 'order_seller', count(*), count(DISTINCT freight_value) FROM purchase_units GROUP BY order_id, seller_id
  UNION ALL
  SELECT 'order_product', count(*), count(DISTINCT freight_value) FROM purchase_units GROUP BY order_id, product_id),
names AS (SELECT * FROM (VALUES ('order'), ('order_seller'), ('order_product')) AS v(grain)),
c AS (
  SELECT grain, count(*) FILTER (WHERE n > 1) AS multi, count(*) FILTER (WHERE n > 1 AND k = 1) AS single
  FROM g GROUP BY grain),
j AS (SELECT names.grain, coalesce(multi, 0) AS multi, coalesce(single, 0) AS single FROM names LEFT JOIN c USING (grain))
SELECT grain, CAST(multi AS BIGINT) AS multi_row_groups, CAST(single AS BIGINT) AS single_freight_groups,
       {ratio('single', 'multi', 2)} AS share_pct
FROM j
"""

CAP_ANALYSIS_WINDOW_SQL = f"""
WITH {clean_ctes(capped=True)}
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM clean_orders
"""
