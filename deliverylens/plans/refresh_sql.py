"""DuckDB statement of the landing log that ``plans.refresh`` keeps."""

from deliverylens.plans.quality_sql import QUARANTINE_ORDER_LINES, QUARANTINE_ORDERS_AGGREGATE
from deliverylens.plans.sql_common import utc


def _landings(table: str, quarantine: str, keys: str) -> str:
    known = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"""(SELECT * FROM (
  SELECT day, count(*) AS landed, count(DISTINCT key) FILTER (WHERE day = first) AS new,
         count(DISTINCT key) FILTER (WHERE day > first) AS resent
  FROM (SELECT *, min(day) OVER (PARTITION BY key) AS first
        FROM (SELECT CAST({utc('load_ts')} AS DATE) AS day, CASE WHEN {known} THEN ROW({keys}) END AS key FROM {table}))
  GROUP BY day)
LEFT JOIN (SELECT CAST(load_ts AS DATE) AS day, count(*) AS quarantined FROM ({quarantine}) GROUP BY 1) USING (day))"""


DAILY_WAREHOUSE_REFRESH = f"""SELECT coalesce(l.day, o.day) AS landing_date,
  coalesce(l.landed, 0) AS line_rows, coalesce(l.quarantined, 0) AS quarantined_lines, coalesce(l.new, 0) AS new_lines,
  coalesce(l.resent, 0) AS resent_lines, coalesce(o.landed, 0) AS order_rows, coalesce(o.quarantined, 0) AS quarantined_orders,
  coalesce(o.new, 0) AS new_orders, coalesce(o.resent, 0) AS resent_orders
FROM {_landings('fact_order_lines', QUARANTINE_ORDER_LINES, 'order_id, product_id')} l
FULL JOIN {_landings('fact_orders_aggregate', QUARANTINE_ORDERS_AGGREGATE, 'order_id')} o ON l.day = o.day"""
