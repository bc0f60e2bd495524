"""Reference SQL (DuckDB) for the seller reports in :mod:`mercato.operators.sellers`."""

from mercato.operators.sql_common import ARRIVAL, TS, cents, clean_ctes, month_of, ratio

_BASE = f"""
WITH {clean_ctes()},
x AS (
  SELECT u.seller_id, u.order_id, u.price, o.order_status
  FROM purchase_units u JOIN clean_orders o ON o.order_id = u.order_id JOIN merchants m ON m.seller_id = u.seller_id),
base AS (
  SELECT seller_id,
         CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS canceled_orders,
         CAST(count(DISTINCT order_id) FILTER (WHERE order_status <> 'canceled') AS BIGINT) AS active_orders,
         CAST(sum(price) AS DECIMAL(38,2)) AS total_sells,
         CAST(sum(price) AS DOUBLE) / count(*) AS avg_product_price
  FROM x GROUP BY 1)"""

SELLER_BASE_SQL = f"""{_BASE}
SELECT * FROM base
"""

SELLER_PERFORMANCE_SQL = f"""{_BASE},
kept AS (SELECT * FROM base WHERE canceled_orders + active_orders >= 10),
r AS (
  SELECT *, sum(total_sells) OVER (ORDER BY total_sells DESC, seller_id ROWS UNBOUNDED PRECEDING) AS cumulative_revenue,
         sum(total_sells) OVER () AS grand
  FROM kept)
SELECT seller_id, canceled_orders, active_orders,
       {ratio('canceled_orders', 'canceled_orders + active_orders', 2)} AS cancellation_rate_pct,
       total_sells, CAST(cumulative_revenue AS DECIMAL(38,2)) AS cumulative_revenue,
       {ratio(cents('total_sells'), cents('grand'), 2)} AS market_share_pct,
       avg_product_price
FROM r ORDER BY total_sells DESC, seller_id
"""

SELLER_CONCENTRATION_SQL = f"""{_BASE},
top AS (SELECT sum(total_sells) AS s FROM (SELECT total_sells FROM base ORDER BY total_sells DESC LIMIT 10)),
a AS (
  SELECT count(*) AS sellers, sum(total_sells) AS total_sales, max(total_sells) AS top1,
         sum({cents('total_sells')} * {cents('total_sells')}) AS squares
  FROM base)
SELECT CAST(sellers AS BIGINT) AS sellers, CAST(total_sales AS DECIMAL(38,2)) AS total_sales,
       {ratio(cents('top1'), cents('total_sales'), 2)} AS top1_share_pct,
       {ratio(cents('(SELECT s FROM top)'), cents('total_sales'), 2)} AS top10_share_pct,
       {ratio('squares', cents('total_sales') + ' * ' + cents('total_sales'), 2, 10000)} AS hhi
FROM a
"""

_PROFILE = f"""
WITH {clean_ctes()},
o AS (
  SELECT order_id, date_diff('day', CAST({TS} AS DATE), CAST({ARRIVAL} AS DATE)) AS days
  FROM delivered WHERE {ARRIVAL} IS NOT NULL),
x AS (
  SELECT DISTINCT u.seller_id, o.order_id, o.days
  FROM o JOIN purchase_units u ON u.order_id = o.order_id JOIN merchants m ON m.seller_id = u.seller_id),
profile AS (
  SELECT seller_id, CAST(count(*) AS BIGINT) AS delivered_orders, CAST(sum(days) AS DOUBLE) / count(*) AS avg_delivery_days
  FROM x GROUP BY 1)"""

SELLER_DELIVERY_PROFILE_SQL = f"""{_PROFILE}
SELECT * FROM profile
"""

SELLER_SPEED_VS_VOLUME_SQL = f"""{_PROFILE},
k AS (SELECT * FROM profile WHERE delivered_orders >= 10)
SELECT CAST(count(*) AS BIGINT) AS sellers,
       CASE WHEN count(*) >= 2 AND var_pop(avg_delivery_days) > 0 AND var_pop(delivered_orders) > 0
            THEN corr(avg_delivery_days, CAST(delivered_orders AS DOUBLE)) END AS correlation
FROM k
"""

SELLER_COHORT_RETENTION_SQL = f"""
WITH {clean_ctes()},
act AS (
  SELECT DISTINCT u.seller_id, {month_of('d.' + TS)} AS month
  FROM purchase_units u JOIN delivered d ON d.order_id = u.order_id JOIN merchants m ON m.seller_id = u.seller_id),
coh AS (SELECT seller_id, min(month) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_sellers FROM coh GROUP BY 1),
c AS (
  SELECT coh.cohort_month, date_diff('month', coh.cohort_month, act.month) AS month_number, count(*) AS active_sellers
  FROM act JOIN coh USING (seller_id) GROUP BY 1, 2)
SELECT c.cohort_month, CAST(c.month_number AS BIGINT) AS month_number, CAST(c.active_sellers AS BIGINT) AS active_sellers,
       CAST(s.cohort_sellers AS BIGINT) AS cohort_sellers,
       {ratio('c.active_sellers', 's.cohort_sellers', 2)} AS retention_pct
FROM c JOIN sizes s USING (cohort_month)
"""

CANCELLATION_TREND_BY_SELLER_SQL = f"""
WITH {clean_ctes()},
x AS (
  SELECT DISTINCT u.seller_id, o.order_id, o.order_status, {month_of('o.' + TS)} AS month
  FROM purchase_units u JOIN clean_orders o ON o.order_id = u.order_id JOIN merchants m ON m.seller_id = u.seller_id
  WHERE o.order_status IS NOT NULL),
a AS (
  SELECT seller_id, month, count(*) AS orders, count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders
  FROM x GROUP BY 1, 2),
k AS (SELECT seller_id FROM x GROUP BY 1 HAVING count(*) >= 10)
SELECT a.seller_id, a.month, CAST(a.orders AS BIGINT) AS orders, CAST(a.canceled_orders AS BIGINT) AS canceled_orders,
       {ratio('a.canceled_orders', 'a.orders', 2)} AS cancellation_rate_pct
FROM a JOIN k USING (seller_id)
"""
