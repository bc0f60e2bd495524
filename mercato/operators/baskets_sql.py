"""Reference SQL (DuckDB) for the reports in :mod:`mercato.operators.baskets`."""

from mercato.operators.sql_common import TS, clean_ctes, ratio

PRODUCT_PAIR_COUNTS_SQL = f"""
WITH {clean_ctes()},
lines AS (SELECT DISTINCT order_id, product_id FROM delivered JOIN purchase_units USING (order_id))
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

CROSS_SELL_WITHIN_72H_SQL = f"""
WITH {clean_ctes()},
oc AS (
  SELECT DISTINCT customer_unique_id AS person, order_id, {TS} AS ts, product_category_name AS category
  FROM delivered_person JOIN purchase_units USING (order_id) JOIN catalog USING (product_id)
  WHERE product_category_name IS NOT NULL),
f AS (
  SELECT a.category, b.category AS next_category, count(DISTINCT a.person) AS buyers
  FROM oc a JOIN oc b ON a.person = b.person AND b.ts > a.ts AND b.ts < a.ts + INTERVAL 72 HOUR
  GROUP BY 1, 2),
c AS (SELECT category, count(DISTINCT person) AS category_buyers FROM oc GROUP BY 1)
SELECT category, next_category, CAST(buyers AS BIGINT) AS buyers, CAST(category_buyers AS BIGINT) AS category_buyers,
       {ratio('buyers', 'category_buyers', 2)} AS follow_pct
FROM f JOIN c USING (category)
"""
