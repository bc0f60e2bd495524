"""Reference SQL (DuckDB) for the customer reports in :mod:`mercato.operators.customers`."""

from mercato.operators.sql_common import TS, clean_ctes, month_of, ratio

_FREQ = f"""
WITH {clean_ctes()},
freq AS (
  SELECT customer_unique_id, count(DISTINCT order_id) AS frequency
  FROM delivered_person GROUP BY 1),
ps AS (SELECT DISTINCT customer_unique_id, customer_state FROM buyers),
st AS (
  SELECT customer_state, count(*) AS total_customers,
         count(*) FILTER (WHERE frequency >= 2) AS repeat_customers
  FROM ps JOIN freq USING (customer_unique_id) GROUP BY 1)"""

CUSTOMER_FREQUENCY_SQL = f"""{_FREQ}
SELECT customer_unique_id, CAST(frequency AS BIGINT) AS frequency FROM freq
"""

FREQUENCY_DISTRIBUTION_SQL = f"""{_FREQ}
SELECT CAST(frequency AS BIGINT) AS frequency, CAST(count(*) AS BIGINT) AS customers_count
FROM freq GROUP BY 1 ORDER BY 1
"""

REPEAT_RATE_BY_STATE_SQL = f"""{_FREQ}
SELECT customer_state, CAST(total_customers AS BIGINT) AS total_customers,
       CAST(repeat_customers AS BIGINT) AS repeat_customers,
       {ratio('repeat_customers', 'total_customers', 2)} AS repeat_rate_pct
FROM st WHERE total_customers >= 100
ORDER BY total_customers DESC, customer_state
"""

REPEAT_BUYER_SUMMARY_SQL = f"""{_FREQ},
s AS (
  SELECT count(*) AS customers, count(*) FILTER (WHERE frequency = 1) AS one_time,
         count(*) FILTER (WHERE frequency >= 2) AS rep, max(frequency) AS mx
  FROM freq)
SELECT CAST(customers AS BIGINT) AS customers, CAST(one_time AS BIGINT) AS one_time_customers,
       CAST(rep AS BIGINT) AS repeat_customers, {ratio('rep', 'customers', 2)} AS repeat_pct,
       CAST(mx AS BIGINT) AS max_frequency
FROM s
"""

CUSTOMER_SHARE_BY_STATE_SQL = f"""{_FREQ},
p AS (SELECT count(*) AS people, count(*) FILTER (WHERE frequency >= 2) AS rep FROM freq)
SELECT customer_state, CAST(total_customers AS BIGINT) AS total_customers,
       {ratio('total_customers', '(SELECT people FROM p)', 2)} AS customer_share_pct,
       {ratio('repeat_customers', 'total_customers', 2)} AS repeat_rate_pct,
       {ratio('(SELECT rep FROM p)', '(SELECT people FROM p)', 2)} AS platform_repeat_rate_pct
FROM st
"""

_RFM = f"""
WITH {clean_ctes()},
base AS (
  SELECT d.customer_unique_id, max(d.{TS}) AS last_order_date, count(DISTINCT d.order_id) AS frequency,
         CAST(sum(u.price + u.freight_value) AS DECIMAL(38,2)) AS monetary_value
  FROM delivered_person d JOIN purchase_units u ON u.order_id = d.order_id
  GROUP BY 1),
anchor AS (SELECT max({TS}) AS g FROM purchases WHERE lower(order_status) = 'delivered'),
seg AS (
  SELECT customer_unique_id,
         CAST((epoch_us((SELECT g FROM anchor)) - epoch_us(last_order_date)) // 86400000000 AS BIGINT) AS recency_days,
         CAST(frequency AS BIGINT) AS frequency, monetary_value
  FROM base),
graded AS (
  SELECT *, CASE WHEN frequency >= 2 AND recency_days < 90 THEN 'Champion'
                 WHEN frequency >= 2 THEN 'Returning, inactive'
                 WHEN recency_days < 90 THEN 'New / recent one-timer'
                 ELSE 'Lost' END AS customer_grade
  FROM seg)"""

CUSTOMER_RFM_BASE_SQL = f"""{_RFM}
SELECT customer_unique_id, last_order_date, CAST(frequency AS BIGINT) AS frequency, monetary_value FROM base
"""

RECENCY_ANCHOR_SQL = f"""
SELECT max({TS}) AS global_last_date FROM purchases WHERE lower(order_status) = 'delivered'
"""

RFM_SEGMENTS_SQL = f"""{_RFM}
SELECT customer_unique_id, recency_days, frequency, monetary_value, customer_grade FROM graded
"""

RFM_GRADE_SUMMARY_SQL = f"""{_RFM},
s AS (
  SELECT customer_grade, count(*) AS customers, sum(monetary_value) AS total_monetary, sum(frequency) AS fsum
  FROM graded GROUP BY 1)
SELECT customer_grade, CAST(customers AS BIGINT) AS customers,
       {ratio('customers', '(SELECT count(*) FROM graded)', 2)} AS customer_pct,
       CAST(total_monetary AS DECIMAL(38,2)) AS total_monetary,
       {ratio('fsum', 'customers', 2, 1)} AS avg_frequency
FROM s
"""

RFM_GRADE_BY_STATE_SQL = f"""{_RFM},
ps AS (SELECT DISTINCT customer_unique_id, customer_state FROM buyers)
SELECT customer_state, customer_grade, CAST(count(*) AS BIGINT) AS customers
FROM ps JOIN graded USING (customer_unique_id) GROUP BY 1, 2
"""

SECOND_PURCHASE_GAP_SQL = f"""
WITH {clean_ctes()},
r AS (
  SELECT customer_unique_id, {TS} AS ts,
         row_number() OVER (PARTITION BY customer_unique_id ORDER BY {TS}, order_id) AS rn
  FROM delivered_person),
g AS (
  SELECT customer_unique_id,
         (epoch_us(max(ts) FILTER (WHERE rn = 2)) - epoch_us(max(ts) FILTER (WHERE rn = 1))) // 3600000000 AS gap
  FROM r WHERE rn <= 2 GROUP BY 1 HAVING count(*) = 2),
b AS (
  SELECT CASE WHEN gap < 72 THEN '0-72h' WHEN gap < 720 THEN '3-30d'
              WHEN gap < 4320 THEN '30-180d' ELSE '180d+' END AS gap_bucket
  FROM g),
names AS (SELECT * FROM (VALUES ('0-72h', 0), ('3-30d', 1), ('30-180d', 2), ('180d+', 3)) AS v(gap_bucket, pos)),
j AS (
  SELECT names.gap_bucket, names.pos, coalesce(c, 0) AS c
  FROM names LEFT JOIN (SELECT gap_bucket, count(*) AS c FROM b GROUP BY 1) x USING (gap_bucket))
SELECT gap_bucket, CAST(c AS BIGINT) AS customers, {ratio('c', '(SELECT count(*) FROM g)', 2)} AS customer_pct
FROM j ORDER BY pos
"""

MONTHLY_ACTIVE_BUYERS_SQL = f"""
WITH {clean_ctes()},
op AS (SELECT o.*, b.customer_unique_id FROM clean_orders o JOIN clean_buyers b USING (customer_id))
SELECT {month_of(TS)} AS month,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS buyers,
       CAST(count(DISTINCT customer_unique_id) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS delivered_buyers,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM op GROUP BY 1
"""
