"""SQL fragments (DuckDB dialect) that state the reports' results declaratively.

The reports' SQL twins read the raw tables as views under their own names.
These helpers spell out the shared definitions once: strict date parsing,
exact percentages, and the current state of orders and lines.
"""

from __future__ import annotations

from deliverylens.functions.dates import CENTURY_PIVOT, MONTH_ABBREVIATIONS, MONTH_NAMES

_ABBREVIATIONS = "[" + ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS) + "]"
_NAMES = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def short_date_sql(expr: str) -> str:
    """Strict ``d-Mmm-yy`` text to DATE (NULL when unreadable)."""
    t = f"lower({strip_sql(expr)})"
    yy = f"CAST(regexp_extract({t}, '-(\\d{{2}})$', 1) AS INTEGER)"
    month = f"list_position({_ABBREVIATIONS}, regexp_extract({t}, '^\\d{{1,2}}-([a-z]{{3}})-', 1))"
    day = f"CAST(regexp_extract({t}, '^(\\d{{1,2}})-', 1) AS INTEGER)"
    year = f"(CASE WHEN {yy} < {CENTURY_PIVOT} THEN 2000 ELSE 1900 END + {yy})"
    return (f"(CASE WHEN regexp_full_match({t}, '\\d{{1,2}}-[a-z]{{3}}-\\d{{2}}') "
            f"AND {month} > 0 THEN try_cast(printf('%04d-%02d-%02d', {year}, {month}, {day}) AS DATE) END)")


def long_date_sql(expr: str) -> str:
    """Strict ``Weekday, Month d, yyyy`` text to DATE (only the part after the first comma)."""
    after_comma = f"regexp_extract({expr}, '(?s)^[^,]*,(.*)$', 1)"
    single_spaced = f"regexp_replace({after_comma}, '\\s+', ' ', 'g')"
    body = f"lower({strip_sql(single_spaced)})"
    month = f"list_position({_NAMES}, regexp_extract({body}, '^([a-z]+) ', 1))"
    day = f"CAST(regexp_extract({body}, ' (\\d{{1,2}}),', 1) AS INTEGER)"
    year = f"CAST(regexp_extract({body}, ', (\\d{{4}})$', 1) AS INTEGER)"
    return (f"(CASE WHEN strpos({expr}, ',') > 0 AND regexp_full_match({body}, '[a-z]+ \\d{{1,2}}, \\d{{4}}') "
            f"AND {month} > 0 THEN try_cast(printf('%04d-%02d-%02d', {year}, {month}, {day}) AS DATE) END)")


def weekday_sql(expr: str) -> str:
    """Text before the first comma, trimmed."""
    return strip_sql(f"split_part({expr}, ',', 1)")


def hundredths_sql(num: str, den: str, factor: int = 10_000) -> str:
    """``round(factor * num / den)`` half away from zero, as an exact integer."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    magnitude = f"((2 * {factor} * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
            f"WHEN ({n} < 0) <> ({d} < 0) AND {n} <> 0 THEN -{magnitude} ELSE {magnitude} END)")


def pct_sql(num: str, den: str) -> str:
    """``100 * num / den`` rounded half away from zero to 2 places, as DOUBLE."""
    return f"(CAST({hundredths_sql(num, den)} AS DOUBLE) / 100.0)"


def _label(expr: str) -> str:
    single = f"regexp_replace({strip_sql(expr)}, '\\s+', ' ', 'g')"
    return (f"(SELECT string_agg(upper(left(w, 1)) || lower(substr(w, 2)), ' ') "
            f"FROM unnest(string_split({single}, ' ')) AS t(w))")


def standard_label_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN NULL WHEN {strip_sql(expr)} = '' THEN '' ELSE {_label(expr)} END"


def week_label_sql(expr: str) -> str:
    week = f"((dayofyear({expr}) + dayofweek(date_trunc('year', {expr})) + 1 - 2) // 7 + 1)"
    return f"('W ' || CAST({week} AS VARCHAR))"


CALENDAR_CTE = f"""calendar AS (
  SELECT {short_date_sql('date')} AS calendar_date,
         CAST(month({short_date_sql('mmm_yy')}) AS INTEGER) AS month,
         week_no
  FROM dim_date)"""

CURRENT_ORDERS_CTE = f"""typed_orders AS (
  SELECT order_id, customer_id, {short_date_sql('order_placement_date')} AS order_placement_date,
         on_time, in_full, otif, load_ts
  FROM fact_orders_aggregate WHERE order_id IS NOT NULL),
newest_orders AS (
  SELECT *, max(load_ts) OVER (PARTITION BY order_id) AS newest FROM typed_orders),
current_orders AS (
  SELECT order_id, max(customer_id) AS customer_id, max(order_placement_date) AS order_placement_date,
         max(on_time) AS on_time, max(in_full) AS in_full, max(otif) AS otif, max(load_ts) AS load_ts
  FROM newest_orders WHERE load_ts = newest GROUP BY order_id)"""

CURRENT_LINES_CTE = f"""typed_lines AS (
  SELECT order_id, product_id, customer_id,
         {long_date_sql('order_placement_date')} AS order_placement_date,
         {long_date_sql('agreed_delivery_date')} AS agreed_delivery_date,
         {long_date_sql('actual_delivery_date')} AS actual_delivery_date,
         order_qty, delivery_qty, load_ts
  FROM fact_order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
newest_lines AS (
  SELECT *, max(load_ts) OVER (PARTITION BY order_id, product_id) AS newest FROM typed_lines),
merged_lines AS (
  SELECT order_id, product_id, max(customer_id) AS customer_id,
         max(order_placement_date) AS order_placement_date,
         max(agreed_delivery_date) AS agreed_delivery_date,
         max(actual_delivery_date) AS actual_delivery_date,
         max(order_qty) AS order_qty, max(delivery_qty) AS delivery_qty, max(load_ts) AS load_ts
  FROM newest_lines WHERE load_ts = newest GROUP BY order_id, product_id),
current_lines AS (
  SELECT order_id, product_id, customer_id, order_placement_date, agreed_delivery_date,
         actual_delivery_date, order_qty, delivery_qty,
         CAST(coalesce(actual_delivery_date <= agreed_delivery_date, false) AS INTEGER) AS on_time,
         CAST(coalesce(delivery_qty >= order_qty, false) AS INTEGER) AS in_full,
         CAST(coalesce(actual_delivery_date <= agreed_delivery_date, false)
              AND coalesce(delivery_qty >= order_qty, false) AS INTEGER) AS otif,
         load_ts
  FROM merged_lines)"""

ROLLED_UP_ORDERS_CTE = """rolled_up AS (
  SELECT order_id, max(customer_id) AS customer_id, min(order_placement_date) AS order_placement_date,
         count(*) AS line_count, min(on_time) AS on_time, min(in_full) AS in_full, min(otif) AS otif
  FROM current_lines GROUP BY order_id)"""


def utc(expr: str) -> str:
    """A TIMESTAMPTZ shown as the UTC wall-clock TIMESTAMP Spark returns."""
    return f"timezone('UTC', {expr})"


def rate_sql(flag: str, table: str = "") -> str:
    prefix = f"{table}." if table else ""
    return pct_sql(f"sum({prefix}{flag})", f"count({prefix}{flag})")
