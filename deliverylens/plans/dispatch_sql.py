"""DuckDB statements of the reports in ``plans.dispatch``."""

from deliverylens.plans.sql_common import CURRENT_LINES_CTE, pct_sql, standard_label_sql

CITIES_CTE = f"""cities AS (
  SELECT customer_id, min({standard_label_sql('city')}) AS city FROM dim_customers GROUP BY customer_id)"""

OPEN_BACKLOG_BY_CITY = f"""WITH {CURRENT_LINES_CTE}, {CITIES_CTE},
days AS (
  SELECT CAST(unnest(generate_series(min(order_placement_date), max(order_placement_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM current_lines)
SELECT d.day, c.city, count(*) AS open_lines,
       count(*) FILTER (WHERE l.agreed_delivery_date < d.day) AS overdue_lines,
       CAST(sum(l.order_qty) AS BIGINT) AS open_units
FROM days d JOIN current_lines l ON l.order_placement_date <= d.day
  AND (l.actual_delivery_date > d.day OR (l.actual_delivery_date IS NULL AND l.delivery_qty IS NULL))
LEFT JOIN cities c ON l.customer_id = c.customer_id
GROUP BY d.day, c.city"""

OTIF_FAILURE_CAUSES = f"""WITH {CURRENT_LINES_CTE},
judged AS (
  SELECT *, otif = 0 AND (SELECT count(*) FROM current_lines o WHERE o.order_id = l.order_id AND o.otif = 0) = 1 AS sole
  FROM current_lines l)
SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE otif = 0) AS failed_lines,
       count(*) FILTER (WHERE sole) AS sole_failures, count(*) FILTER (WHERE sole AND on_time = 0) AS sole_late,
       count(*) FILTER (WHERE sole AND in_full = 0) AS sole_short,
       {pct_sql('count(*) FILTER (WHERE sole)', '(SELECT count(DISTINCT order_id) FROM current_lines)')} AS otif_gain_pct
FROM judged GROUP BY product_id"""

SUPPLIER_LEAD_TIME_BY_CITY = f"""WITH {CURRENT_LINES_CTE}, {CITIES_CTE},
categories AS (
  SELECT product_id, min({standard_label_sql('category')}) AS category FROM dim_products GROUP BY product_id),
spread AS (
  SELECT city, category, CAST(agreed_delivery_date - order_placement_date AS INTEGER) AS lead_days, count(*) AS line_count
  FROM current_lines LEFT JOIN cities USING (customer_id) LEFT JOIN categories USING (product_id)
  WHERE agreed_delivery_date - order_placement_date IS NOT NULL GROUP BY ALL)
SELECT city, category, lead_days, line_count,
       {pct_sql('sum(line_count) OVER (PARTITION BY city, category ORDER BY lead_days)',
                'sum(line_count) OVER (PARTITION BY city, category)')} AS cumulative_pct
FROM spread"""

LATENESS_BY_DELIVERY_LOAD = f"""WITH {CURRENT_LINES_CTE}, {CITIES_CTE},
days AS (
  SELECT city, agreed_delivery_date, count(*) AS lines, count(*) FILTER (WHERE on_time = 0) AS late
  FROM current_lines LEFT JOIN cities USING (customer_id) WHERE agreed_delivery_date IS NOT NULL GROUP BY ALL),
usual AS (SELECT city, count(*) AS days, sum(lines) AS lines FROM days GROUP BY city),
banded AS (
  SELECT d.*, CAST(4 * d.lines * u.days // u.lines * 25 AS INTEGER) AS load_band
  FROM days d JOIN usual u ON d.city IS NOT DISTINCT FROM u.city)
SELECT city, load_band, count(*) AS days, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(late) AS BIGINT) AS late_lines,
       {pct_sql('sum(late)', 'sum(lines)')} AS late_pct
FROM banded GROUP BY city, load_band"""

PRODUCTS_SHORT_TOGETHER = f"""WITH {CURRENT_LINES_CTE},
judged AS (
  SELECT order_id, product_id, in_full = 0 AS short FROM current_lines WHERE delivery_qty IS NOT NULL),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
         count(*) FILTER (WHERE a.short) AS a_short, count(*) FILTER (WHERE b.short) AS b_short,
         count(*) FILTER (WHERE a.short AND b.short) AS both_short
  FROM judged a JOIN judged b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id)
SELECT *, CASE WHEN a_short > 0 AND b_short > 0
               THEN CAST(both_short AS DOUBLE) * orders / (CAST(a_short AS DOUBLE) * b_short) END AS lift
FROM pairs"""
