"""DuckDB statements of the order-level reports in ``plans.orders``."""

from deliverylens.plans.sql_common import (
    CALENDAR_CTE,
    CURRENT_ORDERS_CTE,
    hundredths_sql,
    pct_sql,
    rate_sql,
)

ORDERS_BY_MONTH = f"""WITH {CURRENT_ORDERS_CTE}, {CALENDAR_CTE}
SELECT c.month, count(*) AS total_orders
FROM current_orders o JOIN calendar c ON o.order_placement_date = c.calendar_date
GROUP BY c.month"""

LATE_ORDERS_BY_WEEK = f"""WITH {CURRENT_ORDERS_CTE}, {CALENDAR_CTE}
SELECT c.week_no, count(*) AS late_deliveries
FROM current_orders o JOIN calendar c ON o.order_placement_date = c.calendar_date
WHERE o.on_time = 0
GROUP BY c.week_no
ORDER BY CAST(regexp_extract(c.week_no, '(\\d+)', 1) AS INTEGER), c.week_no"""

WORST_IN_FULL_MONTH = f"""WITH {CURRENT_ORDERS_CTE}, {CALENDAR_CTE}
SELECT c.month, count(*) AS not_in_full_orders
FROM current_orders o JOIN calendar c ON o.order_placement_date = c.calendar_date
WHERE o.in_full = 0
GROUP BY c.month
ORDER BY not_in_full_orders DESC, c.month
LIMIT 1"""

BUSIEST_WEEK = f"""WITH {CURRENT_ORDERS_CTE}, {CALENDAR_CTE}
SELECT c.week_no, count(*) AS order_count
FROM current_orders o JOIN calendar c ON o.order_placement_date = c.calendar_date
GROUP BY c.week_no
ORDER BY order_count DESC, CAST(regexp_extract(c.week_no, '(\\d+)', 1) AS INTEGER), c.week_no
LIMIT 1"""

WEEKEND_VS_WEEKDAY = f"""WITH {CURRENT_ORDERS_CTE}
SELECT CASE WHEN dayofweek(order_placement_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS order_count
FROM current_orders GROUP BY 1"""

LATE_ORDER_COUNT = f"""WITH {CURRENT_ORDERS_CTE}
SELECT count(*) FILTER (WHERE on_time = 0) AS late_orders FROM current_orders"""

ON_TIME_NOT_IN_FULL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT count(*) FILTER (WHERE on_time = 1 AND in_full = 0) AS order_count FROM current_orders"""

OVERALL_OTIF = f"""WITH {CURRENT_ORDERS_CTE}
SELECT {rate_sql('otif')} AS total_otif_pct FROM current_orders"""

OTIF_BY_CITY = f"""WITH {CURRENT_ORDERS_CTE}
SELECT c.city, {rate_sql('otif', 'o')} AS otif_pct
FROM current_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
GROUP BY c.city"""

ON_TIME_BY_CUSTOMER = f"""WITH {CURRENT_ORDERS_CTE}
SELECT customer_id, count(*) AS total_orders, CAST(sum(on_time) AS BIGINT) AS on_time_orders,
       {pct_sql('sum(on_time)', 'count(*)')} AS on_time_percentage
FROM current_orders GROUP BY customer_id"""

CUSTOMERS_BELOW_THRESHOLD = f"""WITH {CURRENT_ORDERS_CTE}
SELECT customer_id, {rate_sql('on_time')} AS on_time_percentage, {rate_sql('in_full')} AS in_full_percentage
FROM current_orders GROUP BY customer_id
HAVING {hundredths_sql('sum(on_time)', 'count(on_time)')} < 8000
   AND {hundredths_sql('sum(in_full)', 'count(in_full)')} < 8000"""

SERVICE_LEVELS_DAILY = f"""WITH {CURRENT_ORDERS_CTE}
SELECT order_placement_date, count(*) AS total_orders, {rate_sql('on_time')} AS ot_pct,
       {rate_sql('in_full')} AS if_pct, {rate_sql('otif')} AS otif_pct
FROM current_orders GROUP BY order_placement_date"""

MONTHLY_SERVICE_LEVELS = f"""WITH {CURRENT_ORDERS_CTE}
SELECT CAST(date_trunc('month', order_placement_date) AS DATE) AS month_start, count(*) AS total_orders,
       {rate_sql('on_time')} AS ot_pct, {rate_sql('in_full')} AS if_pct, {rate_sql('otif')} AS otif_pct
FROM current_orders WHERE order_placement_date IS NOT NULL GROUP BY 1"""

WEEKLY_OTIF_TREND = f"""WITH {CURRENT_ORDERS_CTE},
weekly AS (
  SELECT CAST(order_placement_date - CAST(dayofweek(order_placement_date) AS INTEGER) AS DATE) AS week_start,
         count(*) AS orders, sum(otif) AS s, count(otif) AS n
  FROM current_orders WHERE order_placement_date IS NOT NULL GROUP BY 1),
weeks AS (
  SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM weekly)
SELECT w.week_start, coalesce(k.orders, 0) AS total_orders, {pct_sql('k.s', 'k.n')} AS otif_pct,
       (SELECT {pct_sql('sum(r.s)', 'sum(r.n)')} FROM weekly r
        WHERE r.week_start BETWEEN w.week_start - INTERVAL 21 DAY AND w.week_start) AS rolling_otif_pct
FROM weeks w LEFT JOIN weekly k ON w.week_start = k.week_start"""

CUSTOMER_OTIF_RANK_IN_CITY = f"""WITH {CURRENT_ORDERS_CTE},
per_customer AS (
  SELECT c.city, o.customer_id, count(*) AS total_orders,
         {hundredths_sql('sum(o.otif)', 'count(o.otif)')} AS h
  FROM current_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
  GROUP BY c.city, o.customer_id)
SELECT city, customer_id, total_orders, CAST(h AS DOUBLE) / 100.0 AS otif_pct,
       CAST(rank() OVER (PARTITION BY city ORDER BY h DESC NULLS LAST) AS INTEGER) AS city_rank
FROM per_customer"""

TARGET_ATTAINMENT_TREND = f"""WITH {CURRENT_ORDERS_CTE},
monthly AS (
  SELECT CAST(date_trunc('month', order_placement_date) AS DATE) AS month_start, customer_id,
         {hundredths_sql('sum(on_time)', 'count(on_time)')} AS ot_h,
         {hundredths_sql('sum(in_full)', 'count(in_full)')} AS if_h,
         {hundredths_sql('sum(otif)', 'count(otif)')} AS otif_h
  FROM current_orders WHERE order_placement_date IS NOT NULL GROUP BY 1, 2),
targets AS (SELECT DISTINCT customer_id, ontime_target_pct, infull_target_pct, otif_target_pct
            FROM dim_targets_orders),
scored AS (SELECT * FROM monthly m JOIN targets t USING (customer_id))
SELECT month_start, count(*) AS scored,
       {pct_sql('count(*) FILTER (WHERE ot_h >= 100 * ontime_target_pct)',
                'count(*) FILTER (WHERE ot_h IS NOT NULL AND ontime_target_pct IS NOT NULL)')} AS ot_met_pct,
       {pct_sql('count(*) FILTER (WHERE if_h >= 100 * infull_target_pct)',
                'count(*) FILTER (WHERE if_h IS NOT NULL AND infull_target_pct IS NOT NULL)')} AS if_met_pct,
       {pct_sql('count(*) FILTER (WHERE otif_h >= 100 * otif_target_pct)',
                'count(*) FILTER (WHERE otif_h IS NOT NULL AND otif_target_pct IS NOT NULL)')} AS otif_met_pct
FROM scored GROUP BY month_start"""
