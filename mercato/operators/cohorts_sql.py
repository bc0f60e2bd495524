"""Reference SQL (DuckDB) for the cohort reports in :mod:`mercato.operators.cohorts`."""

from mercato.operators.sql_common import TS, clean_ctes, month_of, ratio, units


def _cohort_ctes(capped: bool = False) -> str:
    return f"""
WITH {clean_ctes(capped=capped)},
fp AS (SELECT customer_unique_id, {month_of(f"min({TS})")} AS cohort_month FROM delivered_person GROUP BY 1),
act AS (SELECT order_id, customer_unique_id, {month_of(TS)} AS activity_month FROM delivered_person),
rm AS (
  SELECT fp.cohort_month, date_diff('month', fp.cohort_month, act.activity_month) AS month_number,
         count(DISTINCT act.customer_unique_id) AS active_customers
  FROM act JOIN fp USING (customer_unique_id) GROUP BY 1, 2),
cs AS (SELECT cohort_month, count(*) AS cohort_customers FROM fp GROUP BY 1 HAVING count(*) >= 50),
oo AS (SELECT DISTINCT month_number FROM rm WHERE month_number BETWEEN 1 AND 12)"""


FIRST_PURCHASE_SQL = f"""{_cohort_ctes()}
SELECT customer_unique_id, cohort_month FROM fp
"""

CUSTOMER_ACTIVITY_SQL = f"""{_cohort_ctes()}
SELECT order_id, customer_unique_id, activity_month FROM act
"""

COHORT_SIZES_SQL = f"""{_cohort_ctes()}
SELECT cohort_month, CAST(cohort_customers AS BIGINT) AS cohort_customers FROM cs
"""

RETENTION_MATRIX_SQL = f"""{_cohort_ctes()}
SELECT cohort_month, CAST(month_number AS BIGINT) AS month_number, CAST(active_customers AS BIGINT) AS active_customers
FROM rm
"""

OBSERVED_OFFSETS_SQL = f"""{_cohort_ctes()}
SELECT CAST(month_number AS BIGINT) AS month_number FROM oo
"""


def _weighted(capped: bool) -> str:
    return f"""{_cohort_ctes(capped)},
w AS (
  SELECT oo.month_number, count(*) AS cohorts_count, sum(cs.cohort_customers) AS base,
         coalesce(sum(rm.active_customers), 0) AS active
  FROM cs CROSS JOIN oo
  LEFT JOIN rm ON rm.cohort_month = cs.cohort_month AND rm.month_number = oo.month_number
  GROUP BY 1)
SELECT CAST(month_number AS BIGINT) AS month_number, CAST(cohorts_count AS BIGINT) AS cohorts_count,
       CAST(base AS BIGINT) AS total_cohort_base, CAST(active AS BIGINT) AS total_active,
       {ratio('active', 'base', 3)} AS weighted_retention_pct
FROM w ORDER BY month_number
"""


WEIGHTED_RETENTION_SQL = _weighted(capped=False)
CAPPED_WEIGHTED_RETENTION_SQL = _weighted(capped=True)

MATURE_COHORT_RETENTION_SQL = f"""{_cohort_ctes()},
n AS (SELECT range AS month_number FROM range(1, 13)),
reach AS (
  SELECT n.month_number, cs.cohort_month, cs.cohort_customers
  FROM cs JOIN n ON date_diff('month', cs.cohort_month, (SELECT max(activity_month) FROM act)) >= n.month_number),
w AS (
  SELECT reach.month_number, count(*) AS cohorts_count, sum(reach.cohort_customers) AS base,
         coalesce(sum(rm.active_customers), 0) AS active
  FROM reach LEFT JOIN rm ON rm.cohort_month = reach.cohort_month AND rm.month_number = reach.month_number
  GROUP BY 1)
SELECT CAST(month_number AS BIGINT) AS month_number, CAST(cohorts_count AS BIGINT) AS cohorts_count,
       CAST(base AS BIGINT) AS total_cohort_base, CAST(active AS BIGINT) AS total_active,
       {ratio('active', 'base', 3)} AS weighted_retention_pct
FROM w ORDER BY month_number
"""

UNWEIGHTED_RETENTION_SQL = f"""{_cohort_ctes()},
sizes AS (SELECT cohort_month, count(*) AS size FROM fp GROUP BY 1),
cells AS (
  SELECT rm.month_number, {units('rm.active_customers', 'sizes.size', 6)} AS micro
  FROM rm JOIN sizes USING (cohort_month) WHERE rm.month_number BETWEEN 1 AND 12),
a AS (SELECT month_number, count(*) AS c, sum(micro) AS s FROM cells GROUP BY 1)
SELECT CAST(month_number AS BIGINT) AS month_number, CAST(c AS BIGINT) AS cohorts_count,
       {ratio('s', 'c * 1000000', 3, 1)} AS avg_retention_pct
FROM a ORDER BY month_number
"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""{_cohort_ctes()}
SELECT spine.month, CAST(coalesce(n, 0) AS BIGINT) AS new_customers
FROM spine LEFT JOIN (SELECT cohort_month AS month, count(*) AS n FROM fp GROUP BY 1) x USING (month)
ORDER BY month
"""

COHORT_REVENUE_MATRIX_SQL = f"""{_cohort_ctes()}
SELECT fp.cohort_month, CAST(date_diff('month', fp.cohort_month, {month_of('d.' + TS)}) AS BIGINT) AS month_number,
       CAST(count(DISTINCT d.order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(u.price + u.freight_value), 0) AS DECIMAL(38,2)) AS revenue
FROM delivered_person d JOIN fp USING (customer_unique_id) JOIN purchase_units u ON u.order_id = d.order_id
GROUP BY 1, 2
"""
