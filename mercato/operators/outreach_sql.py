"""Reference SQL (DuckDB) for the reports in :mod:`mercato.operators.outreach`."""

from mercato.operators import customers_sql
from mercato.operators.sql_common import TS, clean_ctes

CITY_SALES_SQL = f"""
WITH {clean_ctes()},
x AS (
  SELECT upper(customer_state) AS customer_state, b.customer_unique_id, order_id, customer_city,
         trim(regexp_replace(strip_accents(lower(split_part(customer_city, ',', 1))), '\\s+', ' ', 'g')) AS city,
         (SELECT sum(price + freight_value) FROM purchase_units u WHERE u.order_id = o.order_id) AS revenue
  FROM delivered o JOIN clean_buyers b USING (customer_id))
SELECT customer_state, city, count(DISTINCT customer_unique_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue, count(DISTINCT customer_city) AS spellings
FROM x GROUP BY 1, 2
"""

REENGAGEMENT_LIST_SQL = f"""
WITH {clean_ctes()},
seg AS ({customers_sql.RFM_SEGMENTS_SQL}),
o AS (SELECT * FROM delivered_person WHERE order_id IN (SELECT order_id FROM purchase_units)),
gaps AS (
  SELECT customer_unique_id,
         epoch_us({TS}) - lag(epoch_us({TS})) OVER (PARTITION BY customer_unique_id ORDER BY {TS}, order_id) AS gap
  FROM o),
typical AS (SELECT customer_unique_id, median(gap) / 86400000000.0 AS typical_gap_days FROM gaps GROUP BY 1),
liked AS (
  SELECT customer_unique_id, product_category_name,
         row_number() OVER (PARTITION BY customer_unique_id
                            ORDER BY count(DISTINCT order_id) DESC, sum(price) DESC, product_category_name) AS n
  FROM o JOIN purchase_units USING (order_id) JOIN catalog USING (product_id)
  WHERE product_category_name IS NOT NULL GROUP BY 1, 2)
SELECT seg.customer_unique_id, customer_grade, recency_days, product_category_name AS favourite_category,
       typical_gap_days, recency_days > typical_gap_days AS overdue
FROM seg JOIN typical USING (customer_unique_id)
LEFT JOIN liked ON liked.customer_unique_id = seg.customer_unique_id AND n = 1
WHERE frequency >= 2
"""
