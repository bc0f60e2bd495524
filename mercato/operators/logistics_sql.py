"""Reference SQL (DuckDB) for the reports in :mod:`mercato.operators.logistics`."""

from mercato.operators.sql_common import ARRIVAL, TS, clean_ctes, month_of, ratio

LATE_DELIVERY_CAUSES_SQL = f"""
WITH {clean_ctes()},
x AS (
  SELECT {month_of(TS)} AS month, {ARRIVAL} AS arrived, order_delivered_carrier_date AS handed,
         CAST(order_estimated_delivery_date AS DATE) AS due,
         (SELECT max(shipping_limit_date) FROM purchase_units u WHERE u.order_id = d.order_id) AS deadline
  FROM delivered d WHERE {ARRIVAL} IS NOT NULL),
m AS (SELECT month, count(*) AS arrivals FROM x GROUP BY 1),
c AS (
  SELECT month, CASE WHEN deadline IS NULL OR handed IS NULL OR handed > arrived THEN 'unknown'
                     WHEN handed <= deadline THEN 'transit'
                     WHEN CAST(arrived - (handed - deadline) AS DATE) <= due THEN 'handover' ELSE 'both' END AS cause,
         count(*) AS late_orders
  FROM x WHERE CAST(arrived AS DATE) > due GROUP BY 1, 2)
SELECT month, cause, late_orders, {ratio('late_orders', 'arrivals', 2)} AS late_pct FROM c JOIN m USING (month)
"""

# The two-variable least-squares fit by Cramer's rule on centred sums.
FREIGHT_REBALANCING_SQL = """
WITH x AS (
  SELECT product_category_name, freight_value, CAST(freight_value AS DOUBLE) AS y, CAST(product_weight_g AS DOUBLE) AS w,
         CAST(product_length_cm AS DOUBLE) * product_height_cm * product_width_cm AS v
  FROM purchase_units JOIN catalog USING (product_id)
  WHERE freight_value IS NOT NULL AND product_weight_g IS NOT NULL
    AND product_length_cm IS NOT NULL AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL),
s AS (SELECT avg(y) AS my, avg(w) AS mw, avg(v) AS mv, var_pop(w) AS ww, var_pop(v) AS vv, covar_pop(w, v) AS wv,
             covar_pop(y, w) AS yw, covar_pop(y, v) AS yv FROM x),
k AS (SELECT *, (yw * vv - yv * wv) / (ww * vv - wv * wv) AS b, (yv * ww - yw * wv) / (ww * vv - wv * wv) AS c FROM s),
g AS (
  SELECT product_category_name, count(*) AS units, CAST(sum(freight_value) AS DECIMAL(38,2)) AS charged,
         sum(my + b * (w - mw) + c * (v - mv)) AS expected
  FROM x, k GROUP BY 1)
SELECT product_category_name, units, charged, expected,
       round(100 * (CAST(charged AS DOUBLE) - expected) / nullif(expected, 0), 2) AS difference_pct
FROM g
"""
