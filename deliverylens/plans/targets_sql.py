"""DuckDB statements of the target reports in ``plans.targets``."""

from deliverylens.plans.sql_common import (
    CALENDAR_CTE,
    CURRENT_ORDERS_CTE,
    hundredths_sql,
    rate_sql,
)


def _gap(flag: str, target: str) -> str:
    h = hundredths_sql(f"sum({flag})", f"count({flag})")
    return f"CAST({h} - 100 * CAST({target} AS HUGEINT) AS DOUBLE) / 100.0"


ON_TIME_TARGET_GAP = f"""WITH {CURRENT_ORDERS_CTE}
SELECT c.customer_name, {rate_sql('on_time', 'o')} AS actual_ot, t.ontime_target_pct,
       {_gap('o.on_time', 't.ontime_target_pct')} AS gap
FROM current_orders o
JOIN dim_targets_orders t ON o.customer_id = t.customer_id
JOIN dim_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_name, t.ontime_target_pct"""

CUSTOMERS_EXCEEDING_TARGET = f"""WITH {CURRENT_ORDERS_CTE}
SELECT o.customer_id, {rate_sql('on_time', 'o')} AS actual_ot, t.ontime_target_pct,
       {_gap('o.on_time', 't.ontime_target_pct')} AS gap
FROM current_orders o JOIN dim_targets_orders t ON o.customer_id = t.customer_id
GROUP BY o.customer_id, t.ontime_target_pct
HAVING {_gap('o.on_time', 't.ontime_target_pct')} > 0"""

CUSTOMERS_BELOW_BOTH_TARGETS = f"""WITH {CURRENT_ORDERS_CTE}
SELECT o.customer_id,
       CAST({hundredths_sql('sum(o.on_time)', 'count(o.on_time)', 1_000_000)} AS DOUBLE) / 10000.0 AS actual_ot,
       CAST({hundredths_sql('sum(o.in_full)', 'count(o.in_full)', 1_000_000)} AS DOUBLE) / 10000.0 AS actual_if,
       t.ontime_target_pct, t.infull_target_pct
FROM current_orders o JOIN dim_targets_orders t ON o.customer_id = t.customer_id
GROUP BY o.customer_id, t.ontime_target_pct, t.infull_target_pct
HAVING count(o.on_time) > 0 AND count(o.in_full) > 0
   AND 100 * sum(o.on_time) < t.ontime_target_pct * count(o.on_time)
   AND 100 * sum(o.in_full) < t.infull_target_pct * count(o.in_full)"""

MONTHLY_CUSTOMER_SCORECARD = f"""WITH {CURRENT_ORDERS_CTE}, {CALENDAR_CTE}
SELECT d.month, c.customer_name, {rate_sql('on_time', 'o')} AS monthly_ot_pct, t.ontime_target_pct,
       {rate_sql('in_full', 'o')} AS monthly_if_pct, t.infull_target_pct
FROM current_orders o
JOIN calendar d ON o.order_placement_date = d.calendar_date
JOIN dim_customers c ON o.customer_id = c.customer_id
JOIN dim_targets_orders t ON o.customer_id = t.customer_id
GROUP BY d.month, c.customer_name, t.ontime_target_pct, t.infull_target_pct"""

MONTHLY_UNDERPERFORMERS = f"""WITH {CURRENT_ORDERS_CTE}, {CALENDAR_CTE},
grouped AS (
  SELECT d.month, o.customer_id, t.ontime_target_pct, t.infull_target_pct,
         {hundredths_sql('sum(o.on_time)', 'count(o.on_time)')} AS ot_h,
         {hundredths_sql('sum(o.in_full)', 'count(o.in_full)')} AS if_h
  FROM current_orders o
  JOIN calendar d ON o.order_placement_date = d.calendar_date
  JOIN dim_targets_orders t ON o.customer_id = t.customer_id
  GROUP BY d.month, o.customer_id, t.ontime_target_pct, t.infull_target_pct),
flagged AS (
  SELECT *, coalesce(ot_h < 100 * ontime_target_pct, false) AS below_ot,
            coalesce(if_h < 100 * infull_target_pct, false) AS below_if
  FROM grouped)
SELECT month, customer_id, CAST(ot_h AS DOUBLE) / 100.0 AS monthly_ot_pct, ontime_target_pct,
       CAST(if_h AS DOUBLE) / 100.0 AS monthly_if_pct, infull_target_pct, below_ot, below_if
FROM flagged WHERE below_ot OR below_if"""

CUSTOMER_SERVICE_SCORECARD = f"""WITH {CURRENT_ORDERS_CTE},
per_customer AS (
  SELECT customer_id, count(*) AS total_orders,
         {hundredths_sql('sum(on_time)', 'count(on_time)')} AS ot_h,
         {hundredths_sql('sum(in_full)', 'count(in_full)')} AS if_h,
         {hundredths_sql('sum(otif)', 'count(otif)')} AS otif_h
  FROM current_orders GROUP BY customer_id),
targets AS (SELECT DISTINCT customer_id, ontime_target_pct, infull_target_pct, otif_target_pct
            FROM dim_targets_orders)
SELECT p.customer_id, p.total_orders,
       CAST(ot_h AS DOUBLE) / 100.0 AS ot_pct, CAST(if_h AS DOUBLE) / 100.0 AS if_pct,
       CAST(otif_h AS DOUBLE) / 100.0 AS otif_pct,
       t.ontime_target_pct, t.infull_target_pct, t.otif_target_pct,
       CAST(ot_h - 100 * t.ontime_target_pct AS DOUBLE) / 100.0 AS ot_gap,
       CAST(if_h - 100 * t.infull_target_pct AS DOUBLE) / 100.0 AS if_gap,
       CAST(otif_h - 100 * t.otif_target_pct AS DOUBLE) / 100.0 AS otif_gap
FROM per_customer p LEFT JOIN targets t ON p.customer_id = t.customer_id"""
