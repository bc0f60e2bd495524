"""Reference SQL (DuckDB) for the reports in :mod:`mercato.operators.reviews`."""

from mercato.operators.sql_common import ARRIVAL, TS, clean_ctes, ratio

REVIEW_SCORE_BY_DELAY_SQL = f"""
WITH {clean_ctes()},
r AS (SELECT DISTINCT * FROM reviews WHERE review_score IS NOT NULL),
x AS (
  SELECT r.order_id, review_score,
         date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST({ARRIVAL} AS DATE)) AS late
  FROM r JOIN clean_orders USING (order_id)),
g AS (
  SELECT CASE WHEN late IS NULL THEN 'no arrival' WHEN late <= 0 THEN 'on time' WHEN late <= 3 THEN '1-3d'
              WHEN late <= 7 THEN '4-7d' WHEN late <= 14 THEN '8-14d' ELSE '15d+' END AS delay,
         count(DISTINCT order_id) AS orders, count(*) AS reviews, sum(review_score) AS score,
         count(*) FILTER (WHERE review_score IN (1, 2)) AS low
  FROM x GROUP BY 1)
SELECT delay, CAST(orders AS BIGINT) AS orders, CAST(reviews AS BIGINT) AS reviews,
       {ratio('score', 'reviews', 2, factor=1)} AS avg_score, {ratio('low', 'reviews', 2)} AS low_score_pct
FROM g
"""

RETURN_AFTER_FIRST_ORDER_SQL = f"""
WITH {clean_ctes()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY {TS}, order_id) AS pos
  FROM delivered_person),
f AS (
  SELECT customer_unique_id, order_id, {ARRIVAL} AS arrived, order_estimated_delivery_date AS promised
  FROM ranked
  WHERE pos = 1 AND {ARRIVAL} <= (SELECT max({TS}) FROM delivered) - INTERVAL 90 DAY),
r AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY created_at, review_id) AS pos
  FROM (SELECT DISTINCT * FROM reviews WHERE review_score IS NOT NULL)),
x AS (
  SELECT CAST(arrived AS DATE) > CAST(promised AS DATE) AS late, r.review_score,
         EXISTS (SELECT 1 FROM delivered_person o
                 WHERE o.customer_unique_id = f.customer_unique_id AND o.order_id <> f.order_id
                   AND o.{TS} > f.arrived AND o.{TS} <= f.arrived + INTERVAL 90 DAY) AS returned
  FROM f LEFT JOIN r ON r.order_id = f.order_id AND r.pos = 1),
g AS (
  SELECT late, review_score, count(*) AS customers, count(*) FILTER (WHERE returned) AS returned_customers
  FROM x GROUP BY 1, 2)
SELECT late, review_score, CAST(customers AS BIGINT) AS customers, CAST(returned_customers AS BIGINT) AS returned_customers,
       {ratio('returned_customers', 'customers', 2)} AS returned_pct
FROM g
"""

SELLER_RATING_AT_PURCHASE_SQL = f"""
WITH {clean_ctes()},
s AS (SELECT DISTINCT order_id, seller_id FROM purchase_units),
r AS (SELECT seller_id, review_score, CAST(created_at AS DATE) AS day
      FROM (SELECT DISTINCT * FROM reviews WHERE review_score IS NOT NULL) JOIN s USING (order_id))
SELECT o.order_id, s.seller_id, count(r.review_score) AS prior_reviews, avg(r.review_score) AS prior_avg_score
FROM clean_orders o JOIN s USING (order_id)
LEFT JOIN r ON r.seller_id = s.seller_id AND r.day < CAST({TS} AS DATE)
GROUP BY 1, 2
"""
