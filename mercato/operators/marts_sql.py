"""Reference SQL (DuckDB) for the tables in :mod:`mercato.operators.marts`."""

from mercato.operators.sql_common import ARRIVAL, TS, clean_ctes, month_of

ORDER_MART_SQL = f"""
WITH {clean_ctes()},
o AS (
  SELECT c.*, b.customer_unique_id, b.customer_state,
         row_number() OVER (PARTITION BY b.customer_unique_id ORDER BY {TS}, order_id) AS pos
  FROM clean_orders c LEFT JOIN clean_buyers b USING (customer_id)),
u AS (SELECT order_id, count(*) AS units, sum(price) AS sales, sum(price + freight_value) AS revenue
      FROM purchase_units GROUP BY 1),
p AS (SELECT order_id, sum(amount) AS paid FROM payments GROUP BY 1),
r AS (SELECT order_id, review_score, row_number() OVER (PARTITION BY order_id ORDER BY created_at, review_id) AS n
      FROM (SELECT DISTINCT * FROM reviews WHERE review_score IS NOT NULL))
SELECT o.order_id, customer_unique_id, customer_state, order_status, {TS}, {month_of(TS)} AS purchase_month,
       CASE WHEN customer_unique_id IS NOT NULL THEN pos END AS person_order_no,
       coalesce(units, 0) AS units, CAST(coalesce(sales, 0) AS DECIMAL(38,2)) AS sales,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue, CAST(coalesce(paid, 0) AS DECIMAL(38,2)) AS paid,
       date_diff('day', CAST({TS} AS DATE), CAST({ARRIVAL} AS DATE)) AS delivery_days,
       CAST({ARRIVAL} AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late, review_score
FROM o LEFT JOIN u USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r ON r.order_id = o.order_id AND r.n = 1
"""

CUSTOMER_REGION_HISTORY_SQL = f"""
WITH {clean_ctes()},
o AS (
  SELECT customer_unique_id, upper(customer_state) AS state, {TS} AS bought, order_id
  FROM clean_orders JOIN clean_buyers USING (customer_id)),
f AS (
  SELECT *, CASE WHEN lag(state) OVER w = state THEN 0 ELSE 1 END AS begins
  FROM o WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought, order_id)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY customer_unique_id ORDER BY bought, order_id) AS period_no FROM f),
g AS (SELECT customer_unique_id, period_no, min(state) AS customer_state, min(bought) AS valid_from, count(*) AS orders
      FROM n GROUP BY 1, 2)
SELECT customer_unique_id, CAST(period_no AS BIGINT) AS period_no, customer_state, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY period_no) AS valid_to, orders
FROM g
"""

SALES_CUBE_SQL = f"""
WITH {clean_ctes()},
x AS (
  SELECT {month_of(TS)} AS month, b.customer_state, c.product_category_name, o.order_id, b.customer_unique_id,
         u.price + u.freight_value AS revenue
  FROM delivered o JOIN purchase_units u USING (order_id)
  LEFT JOIN clean_buyers b USING (customer_id) LEFT JOIN catalog c USING (product_id))
SELECT CASE grouping(month, customer_state, product_category_name)
         WHEN 0 THEN 'month,state,category' WHEN 1 THEN 'month,state' WHEN 2 THEN 'month,category'
         WHEN 3 THEN 'month' WHEN 4 THEN 'state,category' WHEN 5 THEN 'state' WHEN 6 THEN 'category' ELSE 'all' END AS grain,
       month, customer_state, product_category_name, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS buyers, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM x GROUP BY CUBE (month, customer_state, product_category_name)
HAVING count(*) > 0
"""
