"""DuckDB statements of the reports in ``plans.trends``."""

from deliverylens.plans.sql_common import (
    CURRENT_ORDERS_CTE,
    hundredths_sql,
    pct_sql,
    rate_sql,
    short_date_sql,
    standard_label_sql,
    utc,
)

_LANDING_MONTH = f"CAST(date_trunc('month', {utc('load_ts')}) AS DATE)"

SERVICE_LEVELS_AS_KNOWN = f"""WITH months AS (SELECT DISTINCT {_LANDING_MONTH} AS known_month FROM fact_orders_aggregate),
landed AS (
  SELECT order_id, {short_date_sql('order_placement_date')} AS day, on_time, in_full, otif, load_ts, {_LANDING_MONTH} AS landing_month
  FROM fact_orders_aggregate WHERE order_id IS NOT NULL),
known AS (
  SELECT m.known_month, l.*, max(load_ts) OVER (PARTITION BY m.known_month, order_id) AS newest
  FROM months m JOIN landed l ON l.landing_month <= m.known_month),
orders AS (
  SELECT known_month, order_id, max(day) AS day, max(on_time) AS on_time, max(in_full) AS in_full, max(otif) AS otif
  FROM known WHERE load_ts = newest GROUP BY known_month, order_id)
SELECT known_month, CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) AS total_orders,
       {rate_sql('on_time')} AS ot_pct, {rate_sql('in_full')} AS if_pct, {rate_sql('otif')} AS otif_pct
FROM orders WHERE day IS NOT NULL GROUP BY 1, 2"""

OTIF_CONTROL_CHART = f"""WITH {CURRENT_ORDERS_CTE},
monthly AS (
  SELECT customer_id, CAST(date_trunc('month', order_placement_date) AS DATE) AS month_start, count(*) AS n, sum(otif) AS good
  FROM current_orders WHERE order_placement_date IS NOT NULL AND otif IN (0, 1) GROUP BY 1, 2),
past AS (
  SELECT a.customer_id, a.month_start, a.n, a.good, coalesce(sum(b.n), 0) AS m, sum(b.good) AS earlier
  FROM monthly a LEFT JOIN monthly b ON a.customer_id = b.customer_id AND b.month_start < a.month_start
  GROUP BY a.customer_id, a.month_start, a.n, a.good),
rates AS (
  SELECT *, {pct_sql('good', 'n')} AS otif_pct, {pct_sql('earlier', 'm')} AS earlier_pct, {pct_sql('good + earlier', 'n + m')} AS q
  FROM past),
limits AS (
  SELECT *, CASE WHEN m > 0 THEN greatest(0.0, round(earlier_pct - 3 * sqrt(q * (100 - q) * (1.0 / n + 1.0 / m)), 2)) END AS lower_limit_pct
  FROM rates)
SELECT customer_id, month_start, n AS total_orders, otif_pct, CAST(m AS BIGINT) AS earlier_orders, earlier_pct, lower_limit_pct,
       coalesce(otif_pct < lower_limit_pct, false) AS alert
FROM limits"""

RETENTION_BY_SERVICE_LEVEL = f"""WITH {CURRENT_ORDERS_CTE},
dated AS (
  SELECT *, max(order_placement_date) OVER () AS last FROM current_orders),
sided AS (
  SELECT *, order_placement_date > last - INTERVAL 1 YEAR AS recent FROM dated WHERE order_placement_date > last - INTERVAL 2 YEAR),
customers AS (
  SELECT customer_id, count(*) FILTER (WHERE NOT recent) AS prior, count(*) FILTER (WHERE recent) AS recent_orders,
         {hundredths_sql('sum(on_time) FILTER (WHERE NOT recent)', 'count(on_time) FILTER (WHERE NOT recent)')} AS on_time,
         {hundredths_sql('sum(in_full) FILTER (WHERE NOT recent)', 'count(in_full) FILTER (WHERE NOT recent)')} AS in_full,
         {hundredths_sql('sum(otif) FILTER (WHERE NOT recent)', 'count(otif) FILTER (WHERE NOT recent)')} AS otif
  FROM sided GROUP BY customer_id),
measured AS (
  SELECT 'on_time' AS measure, on_time AS rate, prior, recent_orders FROM customers WHERE prior > 0
  UNION ALL SELECT 'in_full', in_full, prior, recent_orders FROM customers WHERE prior > 0
  UNION ALL SELECT 'otif', otif, prior, recent_orders FROM customers WHERE prior > 0)
SELECT measure, CAST(rate // 1000 * 10 AS INTEGER) AS band, count(*) AS customers,
       count(*) FILTER (WHERE recent_orders = 0) AS lapsed_customers, CAST(sum(prior) AS BIGINT) AS prior_orders,
       CAST(sum(recent_orders) AS BIGINT) AS recent_orders, {pct_sql('sum(recent_orders)', 'sum(prior)')} AS retained_pct
FROM measured GROUP BY 1, 2"""

TARGET_ATTAINMENT_BY_CHAIN = f"""WITH {CURRENT_ORDERS_CTE},
chains AS (SELECT customer_id, min({standard_label_sql('customer_name')}) AS chain_name FROM dim_customers GROUP BY 1),
targets AS (
  SELECT customer_id, max(ontime_target_pct) AS ot, max(infull_target_pct) AS inf, max(otif_target_pct) AS ft
  FROM dim_targets_orders GROUP BY 1),
rates AS (
  SELECT CAST(year(order_placement_date) AS INTEGER) AS year, customer_id, {hundredths_sql('sum(on_time)', 'count(on_time)')} AS on_time,
         {hundredths_sql('sum(in_full)', 'count(in_full)')} AS in_full, {hundredths_sql('sum(otif)', 'count(otif)')} AS otif
  FROM current_orders WHERE order_placement_date IS NOT NULL GROUP BY 1, 2),
gaps AS (
  SELECT year, chain_name, on_time - 100 * ot AS ot, in_full - 100 * inf AS inf, otif - 100 * ft AS ft
  FROM rates JOIN chains USING (customer_id) LEFT JOIN targets USING (customer_id)),
scored AS (
  SELECT year, chain_name, count(*) AS customers, {pct_sql('count(*) FILTER (WHERE ot >= 0)', 'count(ot)')} AS ot_attained_pct,
         {pct_sql('count(*) FILTER (WHERE inf >= 0)', 'count(inf)')} AS if_attained_pct,
         {pct_sql('count(*) FILTER (WHERE ft >= 0)', 'count(ft)')} AS otif_attained_pct,
         CAST({hundredths_sql('sum(ft)', 'count(ft)', 1)} AS DOUBLE) / 100 AS otif_gap
  FROM gaps GROUP BY year, chain_name)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY otif_attained_pct DESC NULLS LAST, otif_gap DESC NULLS LAST) AS INTEGER) AS chain_rank
FROM scored"""
