"""DuckDB statements of the audits in ``plans.quality`` and the cleaning reports."""

from deliverylens.plans.sql_common import (
    CURRENT_LINES_CTE,
    CURRENT_ORDERS_CTE,
    ROLLED_UP_ORDERS_CTE,
    long_date_sql,
    short_date_sql,
    standard_label_sql,
    strip_sql,
    utc,
    weekday_sql,
)


def _nulls(table: str, columns: list[str], source: str | None = None) -> str:
    counts = ", ".join(f"sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS {c}_nulls" for c in columns)
    casts = ", ".join(f"CAST({c}_nulls AS BIGINT) AS {c}_nulls" for c in columns)
    return (f"SELECT total_rows, {casts} FROM (SELECT count(*) AS total_rows, {counts} "
            f"FROM {source or table})")


NULLS_CUSTOMERS = _nulls("dim_customers", ["customer_id", "customer_name", "city"])
NULLS_PRODUCTS = _nulls("dim_products", ["product_name", "product_id", "category"])
NULLS_TARGETS = _nulls("dim_targets_orders",
                       ["customer_id", "ontime_target_pct", "infull_target_pct", "otif_target_pct"])
NULLS_ORDER_LINES = _nulls("fact_order_lines", [
    "order_id", "order_placement_date", "customer_id", "product_id", "order_qty",
    "agreed_delivery_date", "actual_delivery_date", "delivery_qty", "load_ts"])
NULLS_ORDERS = _nulls("fact_orders_aggregate", [
    "order_id", "customer_id", "order_placement_date", "on_time", "in_full", "otif", "load_ts"])
NULLS_DATE = _nulls("dim_date", ["calendar_date", "month", "week_no"], source=(
    f"(SELECT {short_date_sql('date')} AS calendar_date, month({short_date_sql('mmm_yy')}) AS month, "
    f"week_no FROM dim_date)"))


def _dup(name: str, table: str, key: str) -> str:
    return (f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM "
            f"(SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")


def _orphan(name: str, fact: str, key: str, dim: str) -> str:
    return (f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM {fact} f "
            f"WHERE f.{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})")


KEY_AUDIT = "\nUNION ALL\n".join([
    _dup("customers_duplicate_ids", "dim_customers", "customer_id"),
    _dup("products_duplicate_ids", "dim_products", "product_id"),
    _dup("targets_duplicate_ids", "dim_targets_orders", "customer_id"),
    _dup("calendar_duplicate_dates", "dim_date", "date"),
    _dup("orders_duplicate_ids", "fact_orders_aggregate", "order_id"),
    _orphan("lines_unknown_customer", "fact_order_lines", "customer_id", "dim_customers"),
    _orphan("lines_unknown_product", "fact_order_lines", "product_id", "dim_products"),
    _orphan("orders_unknown_customer", "fact_orders_aggregate", "customer_id", "dim_customers"),
    _orphan("orders_without_target", "fact_orders_aggregate", "customer_id", "dim_targets_orders"),
    (f"SELECT 'orders_unknown_date' AS check_name, CAST(count(*) AS BIGINT) AS violations "
     f"FROM fact_orders_aggregate f WHERE {short_date_sql('f.order_placement_date')} IS NULL "
     f"OR {short_date_sql('f.order_placement_date')} NOT IN "
     f"(SELECT {short_date_sql('date')} FROM dim_date WHERE {short_date_sql('date')} IS NOT NULL)"),
    ("SELECT 'lines_without_order' AS check_name, CAST(count(DISTINCT order_id) AS BIGINT) AS violations "
     "FROM fact_order_lines l WHERE order_id IS NOT NULL AND NOT EXISTS "
     "(SELECT 1 FROM fact_orders_aggregate o WHERE o.order_id = l.order_id)"),
])

DUPLICATE_LINE_AUDIT = """WITH keyed AS (
  SELECT order_id, product_id, load_ts, count(*) AS rows
  FROM fact_order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY order_id, product_id, load_ts),
per_key AS (
  SELECT order_id, product_id, count(*) AS versions, sum(rows) AS rows, arg_max(rows, load_ts) AS newest_rows
  FROM keyed GROUP BY order_id, product_id)
SELECT (SELECT count(*) FROM fact_order_lines) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_order_lines)) AS distinct_rows,
       (SELECT count(*) FROM fact_order_lines WHERE order_id IS NULL OR product_id IS NULL) AS unkeyed_rows,
       (SELECT count(*) FROM per_key) AS current_lines,
       (SELECT CAST(coalesce(sum(rows - newest_rows), 0) AS BIGINT) FROM per_key) AS superseded_rows,
       (SELECT count(*) FROM per_key WHERE versions > 1) AS multi_version_lines"""


def _date_audit(column: str) -> str:
    parsed = long_date_sql(column)
    return (f"SELECT '{column}' AS column_name, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS null_rows, "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND {parsed} IS NULL) AS unreadable_rows, "
            f"count(*) FILTER (WHERE {parsed} IS NOT NULL AND lower({weekday_sql(column)}) "
            f"<> lower(dayname({parsed}))) AS weekday_mismatch_rows FROM fact_order_lines")


DATE_TEXT_AUDIT = "\nUNION ALL\n".join(
    _date_audit(c) for c in ("order_placement_date", "agreed_delivery_date", "actual_delivery_date"))

QUARANTINE_ORDER_LINES = f"""SELECT order_id, order_placement_date, customer_id, product_id, order_qty,
       agreed_delivery_date, actual_delivery_date, delivery_qty, {utc('load_ts')} AS load_ts, reason
FROM (SELECT *, CASE
    WHEN order_id IS NULL THEN 'missing_order_id'
    WHEN customer_id IS NULL THEN 'missing_customer_id'
    WHEN product_id IS NULL THEN 'missing_product_id'
    WHEN order_qty IS NULL OR order_qty <= 0 THEN 'bad_order_qty'
    WHEN {long_date_sql('order_placement_date')} IS NULL THEN 'bad_placement_date'
    WHEN {long_date_sql('agreed_delivery_date')} IS NULL THEN 'bad_agreed_date'
    WHEN actual_delivery_date IS NOT NULL AND {long_date_sql('actual_delivery_date')} IS NULL
      THEN 'bad_actual_date'
    WHEN delivery_qty < 0 THEN 'negative_delivery_qty'
  END AS reason FROM fact_order_lines)
WHERE reason IS NOT NULL"""

QUARANTINE_ORDERS_AGGREGATE = f"""SELECT order_id, customer_id, order_placement_date, on_time, in_full, otif,
       {utc('load_ts')} AS load_ts, reason
FROM (SELECT *, CASE
    WHEN order_id IS NULL THEN 'missing_order_id'
    WHEN customer_id IS NULL THEN 'missing_customer_id'
    WHEN {short_date_sql('order_placement_date')} IS NULL THEN 'bad_placement_date'
    WHEN on_time IS NULL OR in_full IS NULL OR otif IS NULL THEN 'missing_flag'
    WHEN on_time NOT IN (0, 1) OR in_full NOT IN (0, 1) OR otif NOT IN (0, 1) THEN 'bad_flag'
    WHEN otif <> CASE WHEN on_time = 1 AND in_full = 1 THEN 1 ELSE 0 END THEN 'inconsistent_otif'
  END AS reason FROM fact_orders_aggregate)
WHERE reason IS NOT NULL"""

RECONCILE_ORDER_ROLLUP = f"""WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}, {ROLLED_UP_ORDERS_CTE}
SELECT coalesce(f.order_id, r.order_id) AS order_id,
       f.order_id IS NOT NULL AS in_feed, r.order_id IS NOT NULL AS in_lines,
       f.on_time AS feed_on_time, f.in_full AS feed_in_full, f.otif AS feed_otif,
       r.on_time AS lines_on_time, r.in_full AS lines_in_full, r.otif AS lines_otif
FROM current_orders f FULL OUTER JOIN rolled_up r ON f.order_id = r.order_id
WHERE f.order_id IS NULL OR r.order_id IS NULL
   OR coalesce(f.on_time <> r.on_time, true) OR coalesce(f.in_full <> r.in_full, true)
   OR coalesce(f.otif <> r.otif, true)"""

CLEAN_CALENDAR = f"""SELECT {short_date_sql('date')} AS calendar_date,
       CAST(month({short_date_sql('mmm_yy')}) AS INTEGER) AS month, week_no
FROM dim_date"""

CLEAN_TARGETS = """SELECT customer_id, ontime_target_pct, infull_target_pct, otif_target_pct
FROM dim_targets_orders"""

CLEAN_ORDER_LINES = f"""SELECT order_id,
       {weekday_sql('order_placement_date')} AS order_placement_day,
       {long_date_sql('order_placement_date')} AS order_placement_date,
       customer_id, product_id, order_qty,
       {weekday_sql('agreed_delivery_date')} AS agreed_delivery_day,
       {long_date_sql('agreed_delivery_date')} AS agreed_delivery_date,
       {weekday_sql('actual_delivery_date')} AS actual_delivery_day,
       {long_date_sql('actual_delivery_date')} AS actual_delivery_date,
       delivery_qty, {utc('load_ts')} AS load_ts
FROM fact_order_lines"""

CLEAN_ORDERS_AGGREGATE = f"""SELECT order_id, customer_id, {short_date_sql('order_placement_date')} AS order_placement_date,
       on_time, in_full, otif, {utc('load_ts')} AS load_ts
FROM fact_orders_aggregate"""

CURRENT_ORDERS = f"""WITH {CURRENT_ORDERS_CTE}
SELECT order_id, customer_id, order_placement_date, on_time, in_full, otif, {utc('load_ts')} AS load_ts
FROM current_orders"""


STANDARDIZE_PRODUCT_LABELS = f"""SELECT {standard_label_sql('product_name')} AS product_name, product_id,
       {standard_label_sql('category')} AS category
FROM dim_products"""

STANDARDIZE_CUSTOMER_LABELS = f"""SELECT customer_id, {standard_label_sql('customer_name')} AS customer_name,
       {standard_label_sql('city')} AS city
FROM dim_customers"""
