"""DuckDB statements of the line-level reports in ``plans.lines`` and ``plans.categories``."""

from deliverylens.plans.sql_common import (
    CURRENT_LINES_CTE,
    ROLLED_UP_ORDERS_CTE,
    hundredths_sql,
    long_date_sql,
    pct_sql,
    utc,
    week_label_sql,
)

CURRENT_ORDER_LINES = f"""WITH {CURRENT_LINES_CTE}
SELECT order_id, product_id, customer_id, order_placement_date, agreed_delivery_date,
       actual_delivery_date, order_qty, delivery_qty, on_time, in_full, otif, {utc('load_ts')} AS load_ts
FROM current_lines"""

DERIVE_LINE_FLAGS = f"""WITH typed AS (
  SELECT order_id, product_id, customer_id,
         {long_date_sql('order_placement_date')} AS order_placement_date,
         {long_date_sql('agreed_delivery_date')} AS agreed_delivery_date,
         {long_date_sql('actual_delivery_date')} AS actual_delivery_date,
         order_qty, delivery_qty, load_ts
  FROM fact_order_lines)
SELECT order_id, product_id, customer_id, order_placement_date, agreed_delivery_date,
       actual_delivery_date, order_qty, delivery_qty,
       CAST(coalesce(actual_delivery_date <= agreed_delivery_date, false) AS INTEGER) AS on_time,
       CAST(coalesce(delivery_qty >= order_qty, false) AS INTEGER) AS in_full,
       CAST(coalesce(actual_delivery_date <= agreed_delivery_date, false)
            AND coalesce(delivery_qty >= order_qty, false) AS INTEGER) AS otif,
       {utc('load_ts')} AS load_ts
FROM typed"""

ROLLUP_ORDERS = f"""WITH {CURRENT_LINES_CTE}, {ROLLED_UP_ORDERS_CTE}
SELECT * FROM rolled_up"""

BUILD_CALENDAR = f"""WITH {CURRENT_LINES_CTE},
days AS (
  SELECT CAST(unnest(generate_series(min(order_placement_date), max(order_placement_date), INTERVAL 1 DAY))
              AS DATE) AS calendar_date
  FROM current_lines HAVING min(order_placement_date) IS NOT NULL)
SELECT calendar_date, CAST(month(calendar_date) AS INTEGER) AS month,
       {week_label_sql('calendar_date')} AS week_no
FROM days"""

DELIVERY_DELAY = f"""WITH {CURRENT_LINES_CTE}
SELECT order_id, product_id, agreed_delivery_date, actual_delivery_date,
       CAST(actual_delivery_date - agreed_delivery_date AS INTEGER) AS days_difference
FROM current_lines"""

EXACT_FILL_BY_CUSTOMER = f"""WITH {CURRENT_LINES_CTE}
SELECT customer_id, count(*) AS total_orders,
       count(*) FILTER (WHERE delivery_qty = order_qty) AS successful_orders,
       {pct_sql('count(*) FILTER (WHERE delivery_qty = order_qty)', 'count(*)')} AS success_percentage
FROM current_lines GROUP BY customer_id"""

CUSTOMERS_ABOVE_AVERAGE_QUANTITY = f"""WITH {CURRENT_LINES_CTE},
overall AS (SELECT sum(order_qty) AS s, count(order_qty) AS n FROM current_lines)
SELECT customer_id, CAST(sum(order_qty) AS BIGINT) AS total_quantity
FROM current_lines GROUP BY customer_id
HAVING sum(order_qty) * (SELECT n FROM overall) > (SELECT s FROM overall)
   AND (SELECT n FROM overall) > 0"""

CUSTOMERS_WITH_LARGE_ORDERS = f"""WITH {CURRENT_LINES_CTE},
orders AS (SELECT order_id, max(customer_id) AS customer_id, sum(order_qty) AS units
           FROM current_lines GROUP BY order_id),
overall AS (SELECT sum(units) AS s, count(units) AS n FROM orders)
SELECT customer_id, count(*) AS large_orders
FROM orders WHERE units * (SELECT n FROM overall) > (SELECT s FROM overall)
GROUP BY customer_id"""

PRODUCT_UNIT_FILL_RATE = f"""WITH {CURRENT_LINES_CTE}
SELECT product_id, count(*) AS lines, CAST(sum(order_qty) AS BIGINT) AS ordered_units,
       CAST(sum(coalesce(delivery_qty, 0)) AS BIGINT) AS delivered_units,
       {pct_sql('sum(coalesce(delivery_qty, 0))', 'sum(order_qty)')} AS unit_fill_pct
FROM current_lines GROUP BY product_id"""

PRODUCTS_PER_CATEGORY = """SELECT category, count(DISTINCT product_id) AS unique_products
FROM dim_products GROUP BY category"""

_JOINED = f"""WITH {CURRENT_LINES_CTE},
joined AS (SELECT l.*, p.category FROM current_lines l JOIN dim_products p ON l.product_id = p.product_id)"""

OTIF_BY_CATEGORY = f"""{_JOINED}
SELECT category, {pct_sql('sum(otif)', 'count(*)')} AS otif_performance
FROM joined GROUP BY category
ORDER BY otif_performance DESC NULLS LAST, category NULLS LAST"""

ON_TIME_BY_CATEGORY = f"""{_JOINED}
SELECT category, count(*) AS total_orders, CAST(sum(on_time) AS BIGINT) AS on_time_orders,
       {pct_sql('sum(on_time)', 'count(*)')} AS on_time_percentage
FROM joined GROUP BY category"""

CATEGORY_ON_TIME_RANKING = f"""{_JOINED}
SELECT category, {pct_sql('sum(on_time)', 'count(*)')} AS on_time_pct, count(*) AS total_orders
FROM joined GROUP BY category HAVING count(*) > 200
ORDER BY on_time_pct DESC NULLS LAST, category NULLS LAST"""

TOP_CATEGORY_BY_QUANTITY = f"""{_JOINED}
SELECT category, CAST(sum(order_qty) AS BIGINT) AS total_qty
FROM joined GROUP BY category
ORDER BY sum(order_qty) DESC NULLS LAST, category NULLS LAST
LIMIT 1"""

CATEGORY_OTIF_VS_TARGET = f"""WITH {CURRENT_LINES_CTE},
joined AS (
  SELECT l.otif, p.category, t.otif_target_pct
  FROM current_lines l
  JOIN dim_products p ON l.product_id = p.product_id
  JOIN dim_targets_orders t ON l.customer_id = t.customer_id),
cats AS (
  SELECT category, {hundredths_sql('sum(otif)', 'count(*)')} AS otif_h,
         {hundredths_sql('sum(otif_target_pct)', 'count(otif_target_pct)', 100)} AS target_h
  FROM joined GROUP BY category)
SELECT category, CAST(otif_h AS DOUBLE) / 100.0 AS otif_pct, CAST(target_h AS DOUBLE) / 100.0 AS target_pct,
       CAST(otif_h - target_h AS DOUBLE) / 100.0 AS gap
FROM cats"""

CATEGORY_ON_TIME_EXTREMES = f"""WITH {CURRENT_LINES_CTE},
bounds AS (SELECT max(order_placement_date) AS as_of FROM current_lines),
recent AS (
  SELECT l.*, p.category FROM current_lines l JOIN dim_products p ON l.product_id = p.product_id, bounds
  WHERE l.order_placement_date > CAST(bounds.as_of - INTERVAL 12 MONTH AS DATE)
    AND l.order_placement_date <= bounds.as_of),
cats AS (
  SELECT category, count(DISTINCT order_id) AS total_orders,
         {hundredths_sql('sum(on_time)', 'count(*)')} AS h
  FROM recent GROUP BY category HAVING count(DISTINCT order_id) >= 200),
ranked AS (
  SELECT 'highest' AS extreme, category, h, total_orders,
         row_number() OVER (ORDER BY h DESC, category NULLS LAST) AS r FROM cats
  UNION ALL
  SELECT 'lowest' AS extreme, category, h, total_orders,
         row_number() OVER (ORDER BY h ASC, category NULLS LAST) AS r FROM cats)
SELECT extreme, category, CAST(h AS DOUBLE) / 100.0 AS on_time_pct, total_orders
FROM ranked WHERE r = 1"""

CITY_CATEGORY_OTIF = f"""WITH {CURRENT_LINES_CTE}
SELECT c.city, p.category, count(*) AS lines, {pct_sql('sum(l.otif)', 'count(*)')} AS otif_pct
FROM current_lines l
JOIN dim_customers c ON l.customer_id = c.customer_id
JOIN dim_products p ON l.product_id = p.product_id
GROUP BY c.city, p.category"""

DELAY_DISTRIBUTION_BY_CATEGORY = f"""{_JOINED}
SELECT category, CAST(actual_delivery_date - agreed_delivery_date AS INTEGER) AS days_difference,
       count(*) AS line_count
FROM joined
WHERE agreed_delivery_date IS NOT NULL AND actual_delivery_date IS NOT NULL
GROUP BY 1, 2"""

APPROX_TOP_PRODUCTS_BY_UNITS = f"""WITH {CURRENT_LINES_CTE}
SELECT product_id, CAST(sum(order_qty) AS BIGINT) AS est_units
FROM current_lines GROUP BY product_id HAVING sum(order_qty) IS NOT NULL
ORDER BY sum(order_qty) DESC, product_id LIMIT 20"""

LATE_LINE_ALERTS = f"""WITH alerting AS (
  SELECT order_id, customer_id,
         CAST({long_date_sql('actual_delivery_date')} - {long_date_sql('agreed_delivery_date')} AS INTEGER) AS days_late,
         load_ts
  FROM fact_order_lines WHERE order_id IS NOT NULL)
SELECT order_id, max(customer_id) AS customer_id, max(days_late) AS max_days_late,
       {utc('min(load_ts)')} AS first_alert_ts
FROM alerting WHERE days_late > 0 GROUP BY order_id"""

LEAD_TIME_BY_CITY = f"""WITH {CURRENT_LINES_CTE}
SELECT c.city, count(*) AS lines,
       CAST({hundredths_sql('sum(l.agreed_delivery_date - l.order_placement_date)',
                            'count(l.agreed_delivery_date - l.order_placement_date)', 100)} AS DOUBLE) / 100.0
         AS mean_lead_days,
       {pct_sql('sum(l.on_time)', 'count(*)')} AS on_time_pct,
       count(*) FILTER (WHERE l.actual_delivery_date > l.agreed_delivery_date) AS late_lines
FROM current_lines l JOIN (
  SELECT customer_id, min(city) AS city FROM dim_customers GROUP BY customer_id) c ON l.customer_id = c.customer_id
GROUP BY c.city"""
