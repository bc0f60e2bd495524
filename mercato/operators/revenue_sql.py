"""Reference SQL (DuckDB) for the revenue reports in :mod:`mercato.operators.revenue`."""

from mercato.operators.sql_common import TS, cents, clean_ctes, month_of, ratio


def _revenue_ctes(capped: bool = False) -> str:
    return f"""
WITH {clean_ctes(capped=capped)},
mr AS (
  SELECT {month_of('d.' + TS)} AS month, count(DISTINCT d.order_id) AS order_count,
         sum(u.price + u.freight_value) AS revenue
  FROM delivered d JOIN purchase_units u ON u.order_id = d.order_id GROUP BY 1),
gf AS (
  SELECT spine.month, CAST(coalesce(order_count, 0) AS BIGINT) AS order_count,
         CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue
  FROM spine LEFT JOIN mr USING (month))"""


MONTH_SPINE_SQL = f"""{_revenue_ctes()}
SELECT month FROM spine ORDER BY month
"""

MONTHLY_REVENUE_SQL = f"""{_revenue_ctes()}
SELECT month, CAST(order_count AS BIGINT) AS order_count, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM mr
"""

GAP_FILLED_REVENUE_SQL = f"""{_revenue_ctes()}
SELECT month, order_count, revenue FROM gf ORDER BY month
"""


def _growth(capped: bool) -> str:
    return f"""{_revenue_ctes(capped)},
g AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS prev_month_revenue FROM gf)
SELECT month, order_count, revenue, prev_month_revenue,
       {ratio(cents('revenue - prev_month_revenue'), cents('prev_month_revenue'), 1)} AS mom_growth_pct
FROM g ORDER BY month
"""


REVENUE_GROWTH_SQL = _growth(capped=False)
CAPPED_REVENUE_GROWTH_SQL = _growth(capped=True)

YOY_REVENUE_GROWTH_SQL = f"""{_revenue_ctes()},
y AS (
  SELECT gf.month, gf.revenue, p.revenue AS prev_year_revenue
  FROM gf LEFT JOIN gf p ON p.month = CAST(gf.month - INTERVAL 12 MONTH AS DATE))
SELECT month, revenue, prev_year_revenue,
       {ratio(cents('revenue - prev_year_revenue'), cents('prev_year_revenue'), 1)} AS yoy_growth_pct
FROM y ORDER BY month
"""

NEW_VS_RETURNING_REVENUE_SQL = f"""{_revenue_ctes()},
fp AS (SELECT customer_unique_id, {month_of(f"min({TS})")} AS cohort_month FROM delivered_person GROUP BY 1),
dp AS (SELECT d.order_id, d.{TS} AS ts, b.customer_unique_id FROM delivered d LEFT JOIN clean_buyers b USING (customer_id)),
x AS (
  SELECT {month_of('dp.ts')} AS month,
         CASE WHEN dp.customer_unique_id IS NULL THEN 'u'
              WHEN fp.cohort_month = {month_of('dp.ts')} THEN 'n' ELSE 'r' END AS kind,
         u.price + u.freight_value AS rev
  FROM dp JOIN purchase_units u ON u.order_id = dp.order_id
  LEFT JOIN fp ON fp.customer_unique_id = dp.customer_unique_id)
SELECT spine.month,
       CAST(coalesce(sum(rev) FILTER (WHERE kind = 'n'), 0) AS DECIMAL(38,2)) AS new_revenue,
       CAST(coalesce(sum(rev) FILTER (WHERE kind = 'r'), 0) AS DECIMAL(38,2)) AS returning_revenue,
       CAST(coalesce(sum(rev) FILTER (WHERE kind = 'u'), 0) AS DECIMAL(38,2)) AS unattributed_revenue
FROM spine LEFT JOIN x USING (month) GROUP BY 1 ORDER BY 1
"""


def _segment_growth_sql(rows_cte: str, segment: str) -> str:
    return f"""{_revenue_ctes()},
seg_rows AS ({rows_cte}),
sums AS (
  SELECT {segment}, month, count(DISTINCT order_id) AS order_count, sum(revenue) AS revenue
  FROM seg_rows GROUP BY 1, 2),
segs AS (SELECT DISTINCT {segment} FROM sums),
filled AS (
  SELECT segs.{segment}, spine.month, CAST(coalesce(s.order_count, 0) AS BIGINT) AS order_count,
         CAST(coalesce(s.revenue, 0) AS DECIMAL(38,2)) AS revenue
  FROM segs CROSS JOIN spine
  LEFT JOIN sums s ON s.{segment} IS NOT DISTINCT FROM segs.{segment} AND s.month = spine.month),
g AS (SELECT *, lag(revenue) OVER (PARTITION BY {segment} ORDER BY month) AS prev_month_revenue FROM filled)
SELECT {segment}, month, order_count, revenue, prev_month_revenue,
       {ratio(cents('revenue - prev_month_revenue'), cents('prev_month_revenue'), 1)} AS mom_growth_pct
FROM g
"""


CATEGORY_REVENUE_GROWTH_SQL = _segment_growth_sql(
    f"""SELECT c.product_category_name, {month_of('d.' + TS)} AS month, d.order_id, u.price + u.freight_value AS revenue
      FROM delivered d JOIN purchase_units u ON u.order_id = d.order_id JOIN catalog c ON c.product_id = u.product_id""",
    "product_category_name",
)

STATE_REVENUE_GROWTH_SQL = _segment_growth_sql(
    f"""SELECT b.customer_state, {month_of('d.' + TS)} AS month, d.order_id, u.price + u.freight_value AS revenue
      FROM delivered d JOIN clean_buyers b ON b.customer_id = d.customer_id
      JOIN purchase_units u ON u.order_id = d.order_id""",
    "customer_state",
)

REVENUE_GROWTH_DRIVERS_SQL = f"""
WITH {clean_ctes()},
u AS (SELECT order_id, sum(price + freight_value) AS revenue FROM purchase_units GROUP BY 1),
m AS (
  SELECT {month_of(TS)} AS month, count(DISTINCT customer_unique_id) AS buyers, count(*) AS orders, sum(revenue) AS revenue
  FROM delivered_person JOIN u USING (order_id) GROUP BY 1),
s AS (
  SELECT spine.month, coalesce(buyers, 0) AS buyers, coalesce(orders, 0) AS orders,
         CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue
  FROM spine LEFT JOIN m USING (month)),
l AS (
  SELECT *, lag(buyers) OVER w AS b0, lag(orders) OVER w AS o0, lag(revenue) OVER w AS r0
  FROM s WINDOW w AS (ORDER BY month)),
k AS (
  SELECT *, CASE WHEN revenue = r0 THEN CAST(revenue AS DOUBLE)
                 ELSE CAST(revenue - r0 AS DOUBLE) / ln(CAST(revenue AS DOUBLE) / CAST(r0 AS DOUBLE)) END AS weight
  FROM l WHERE revenue <> 0 AND r0 <> 0)
SELECT l.month, CAST(l.buyers AS BIGINT) AS buyers, CAST(l.orders AS BIGINT) AS orders, l.revenue,
       CAST(l.revenue - l.r0 AS DECIMAL(38,2)) AS revenue_change,
       round(weight * ln(CAST(l.buyers AS DOUBLE) / l.b0), 2) AS buyers_effect,
       round(weight * ln((CAST(l.orders AS DOUBLE) / l.buyers) / (CAST(l.o0 AS DOUBLE) / l.b0)), 2) AS frequency_effect,
       round(weight * ln((CAST(l.revenue AS DOUBLE) / l.orders) / (CAST(l.r0 AS DOUBLE) / l.o0)), 2) AS order_value_effect
FROM l LEFT JOIN k USING (month) ORDER BY month
"""
