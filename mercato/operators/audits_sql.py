"""Reference SQL (DuckDB) for the audits in :mod:`mercato.operators.audits` and exact top products."""

from mercato.operators.sql_common import ARRIVAL, TS, clean_ctes, ratio
from mercato.sources.schemas import RAW_SCHEMAS


def _profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        repeated = f"((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))"
        for field in schema.fields:
            c = field.name
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, "
                f"CAST({repeated} AS BIGINT) AS repeated_rows FROM {table} HAVING count(*) > 0"
            )
    return "\nUNION ALL\n".join(parts)


INPUT_PROFILE_SQL = _profile_sql()

REFERENTIAL_INTEGRITY_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id FROM purchases),
b AS (SELECT DISTINCT customer_id FROM buyers)
SELECT 'orders_without_buyer' AS check_name, CAST((SELECT count(DISTINCT order_id) FROM o) AS BIGINT) AS checked,
       CAST((SELECT count(DISTINCT order_id) FROM o WHERE customer_id NOT IN (SELECT customer_id FROM b)) AS BIGINT) AS violations
UNION ALL SELECT 'buyers_without_order', (SELECT count(*) FROM b),
       (SELECT count(*) FROM b WHERE customer_id NOT IN (SELECT customer_id FROM purchases))
UNION ALL SELECT 'units_without_order', (SELECT count(*) FROM purchase_units),
       (SELECT count(*) FROM purchase_units WHERE order_id NOT IN (SELECT order_id FROM purchases))
UNION ALL SELECT 'units_without_product', (SELECT count(*) FROM purchase_units),
       (SELECT count(*) FROM purchase_units WHERE product_id NOT IN (SELECT product_id FROM catalog))
UNION ALL SELECT 'units_without_seller', (SELECT count(*) FROM purchase_units),
       (SELECT count(*) FROM purchase_units WHERE seller_id NOT IN (SELECT seller_id FROM merchants))
UNION ALL SELECT 'orders_without_units', (SELECT count(DISTINCT order_id) FROM o),
       (SELECT count(DISTINCT order_id) FROM o WHERE order_id NOT IN (SELECT order_id FROM purchase_units))
UNION ALL SELECT 'products_never_sold', (SELECT count(DISTINCT product_id) FROM catalog),
       (SELECT count(DISTINCT product_id) FROM catalog WHERE product_id NOT IN (SELECT product_id FROM purchase_units))
UNION ALL SELECT 'sellers_never_sold', (SELECT count(DISTINCT seller_id) FROM merchants),
       (SELECT count(DISTINCT seller_id) FROM merchants WHERE seller_id NOT IN (SELECT seller_id FROM purchase_units))
"""

ORPHAN_UNIT_QUARANTINE_SQL = """
WITH r AS (
  SELECT u.*, concat_ws(',',
           CASE WHEN u.order_id NOT IN (SELECT order_id FROM purchases) THEN 'order' END,
           CASE WHEN u.product_id NOT IN (SELECT product_id FROM catalog) THEN 'product' END,
           CASE WHEN u.seller_id NOT IN (SELECT seller_id FROM merchants) THEN 'seller' END) AS reason
  FROM purchase_units u)
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, reason
FROM r WHERE reason <> ''
"""

PURCHASE_TIMELINE_AUDIT_SQL = f"""
WITH {clean_ctes()},
c AS (
  SELECT 'delivered_without_arrival' AS check_name, 0 AS pos,
         count(*) FILTER (WHERE order_status = 'delivered' AND {ARRIVAL} IS NULL) AS orders FROM clean_orders
  UNION ALL SELECT 'arrival_without_delivery', 1,
         count(*) FILTER (WHERE {ARRIVAL} IS NOT NULL AND (order_status IS NULL OR order_status <> 'delivered')) FROM clean_orders
  UNION ALL SELECT 'arrival_before_purchase', 2, count(*) FILTER (WHERE {ARRIVAL} < {TS}) FROM clean_orders
  UNION ALL SELECT 'approval_before_purchase', 3, count(*) FILTER (WHERE order_approved_at < {TS}) FROM clean_orders
  UNION ALL SELECT 'carrier_after_arrival', 4, count(*) FILTER (WHERE order_delivered_carrier_date > {ARRIVAL}) FROM clean_orders
  UNION ALL SELECT 'status_null', 5, count(*) FILTER (WHERE order_status IS NULL) FROM clean_orders)
SELECT check_name, CAST(orders AS BIGINT) AS orders,
       {ratio('orders', '(SELECT count(*) FROM clean_orders)', 3)} AS share_pct
FROM c ORDER BY pos
"""

STATUS_VOCABULARY_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status FROM purchases)
SELECT order_status AS raw_status, lower(order_status) AS normalised_status, CAST(count(*) AS BIGINT) AS orders
FROM o GROUP BY order_status
"""

APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS units_estimate
FROM purchase_units GROUP BY product_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM purchase_units)
"""
