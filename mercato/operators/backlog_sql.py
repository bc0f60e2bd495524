"""Reference SQL (DuckDB) for the reports in :mod:`mercato.operators.backlog`."""

from mercato.operators.sql_common import TS, clean_ctes, month_of, ratio

DAILY_ORDER_BACKLOG_SQL = """
WITH c AS (
  SELECT DISTINCT order_id, change_no, lower(order_status) AS order_status, CAST(changed_at AS DATE) AS d
  FROM status_changes),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT min(d) AS lo, max(d) AS hi FROM c)),
standing AS (
  SELECT days.day, c.order_id, max_by(c.order_status, c.change_no) AS order_status
  FROM days JOIN c ON c.d <= days.day GROUP BY 1, 2)
SELECT day, order_status, CAST(count(*) AS BIGINT) AS orders
FROM standing WHERE order_status NOT IN ('delivered', 'canceled', 'unavailable') GROUP BY 1, 2
"""

COMPLETENESS_BY_EXPORT_DATE_SQL = f"""
WITH {clean_ctes()},
exports AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min({TS}) FROM clean_orders)) + INTERVAL 1 MONTH,
                                (SELECT max(changed_at) FROM status_changes), INTERVAL 1 MONTH)) AS export),
then_status AS (
  SELECT export, order_id, max_by(lower(order_status), change_no) AS status
  FROM exports JOIN status_changes ON changed_at < export GROUP BY 1, 2),
x AS (
  SELECT {month_of(TS)} AS month, CAST(export AS DATE) AS export_date, count(*) AS total_orders,
         count(*) FILTER (WHERE status = 'delivered') AS delivered_orders
  FROM then_status JOIN clean_orders USING (order_id) WHERE export > date_trunc('month', {TS}) GROUP BY 1, 2)
SELECT *, {ratio('delivered_orders', 'total_orders', 1)} AS delivered_pct FROM x
"""
