"""DuckDB statements of the tables in ``plans.records``."""

from deliverylens.plans.sql_common import CURRENT_LINES_CTE, CURRENT_ORDERS_CTE, standard_label_sql, utc

_SETTLED = ["customer_name", "city", "ontime_target_pct", "infull_target_pct", "otif_target_pct"]
_CONFLICTS = ", ".join(f"CASE WHEN {c}_values > 1 THEN '{c}' END" for c in _SETTLED)

BUILD_CUSTOMER_MASTER = f"""WITH ids AS (
  SELECT customer_id FROM dim_customers UNION SELECT customer_id FROM dim_targets_orders
  UNION SELECT customer_id FROM fact_order_lines UNION SELECT customer_id FROM fact_orders_aggregate),
labelled AS (
  SELECT customer_id, {standard_label_sql('customer_name')} AS customer_name, {standard_label_sql('city')} AS city
  FROM dim_customers),
names AS (
  SELECT customer_id, min(customer_name) AS customer_name, min(city) AS city,
         count(DISTINCT customer_name) AS customer_name_values, count(DISTINCT city) AS city_values
  FROM labelled GROUP BY customer_id),
aims AS (
  SELECT customer_id, {', '.join(f'max({c}) AS {c}, count(DISTINCT {c}) AS {c}_values' for c in _SETTLED[2:])}
  FROM dim_targets_orders GROUP BY customer_id)
SELECT customer_id, {', '.join(_SETTLED)}, [x for x in [{_CONFLICTS}] if x IS NOT NULL] AS conflicts,
       customer_id IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL) AS in_customers,
       customer_id IN (SELECT customer_id FROM dim_targets_orders WHERE customer_id IS NOT NULL) AS in_targets,
       customer_id IN (SELECT customer_id FROM fact_order_lines WHERE customer_id IS NOT NULL) AS in_lines,
       customer_id IN (SELECT customer_id FROM fact_orders_aggregate WHERE customer_id IS NOT NULL) AS in_orders
FROM ids LEFT JOIN names USING (customer_id) LEFT JOIN aims USING (customer_id)
WHERE customer_id IS NOT NULL"""


def _usual(column: str) -> str:
    return f"""(SELECT order_id, {column} FROM (
    SELECT order_id, {column}, row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, {column}) AS place
    FROM current_lines WHERE {column} IS NOT NULL GROUP BY order_id, {column}) WHERE place = 1)"""


def _source(column: str, usual: str) -> str:
    return (f"CASE WHEN l.{column} IS NOT NULL THEN 'own' WHEN {usual}.{column} IS NOT NULL THEN 'lines' "
            f"WHEN o.{column} IS NOT NULL THEN 'feed' END")


REPAIR_ORDER_LINES = f"""WITH {CURRENT_LINES_CTE}, {CURRENT_ORDERS_CTE}
SELECT l.order_id, l.product_id, coalesce(l.customer_id, c.customer_id, o.customer_id) AS customer_id,
       coalesce(l.order_placement_date, p.order_placement_date, o.order_placement_date) AS order_placement_date,
       l.agreed_delivery_date, l.actual_delivery_date, l.order_qty, l.delivery_qty, l.on_time, l.in_full, l.otif,
       {utc('l.load_ts')} AS load_ts, {_source('customer_id', 'c')} AS customer_source,
       {_source('order_placement_date', 'p')} AS placement_source
FROM current_lines l
LEFT JOIN {_usual('customer_id')} c ON c.order_id = l.order_id
LEFT JOIN {_usual('order_placement_date')} p ON p.order_id = l.order_id
LEFT JOIN current_orders o ON o.order_id = l.order_id"""
