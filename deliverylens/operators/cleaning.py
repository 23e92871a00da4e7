"""Row-preserving cleaning of the raw tables.

Each function is one projection over its raw table: no shuffle, no row is
dropped, repeats stay repeated.  Text dates become typed dates; the calendar
additionally enforces the week label width and readable dates by failing the
job (``raise_error``), because a calendar with holes would silently drop
orders from every report that joins it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.dates import parse_long_date, parse_short_date, weekday_text
from deliverylens.functions.labels import standard_label
from deliverylens.sources.schemas import RAW_SCHEMAS, WEEK_LABEL_MAX_LENGTH
from deliverylens.sources.tables import conform

LONG_DATE_COLUMNS = ("order_placement_date", "agreed_delivery_date", "actual_delivery_date")


def _checked_date(text: F.Column, what: str) -> F.Column:
    parsed = parse_short_date(text)
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unreadable {what} in dim_date: "), text))
                  ).otherwise(parsed)


def bound_string(df: DataFrame, col: str, max_len: int) -> DataFrame:
    """Fail the job if any value of ``col`` is longer than ``max_len`` characters.

    The check runs inside the projection (``raise_error``), so it costs no
    extra scan and fires before anything downstream is written.
    """
    value = F.col(col)
    checked = F.when(
        F.length(value) > max_len,
        F.raise_error(F.concat(F.lit(f"{col} longer than {max_len} characters: "), value)),
    ).otherwise(value)
    return df.withColumn(col, checked.cast("string"))


def clean_calendar(dim_date: DataFrame) -> DataFrame:
    """Typed calendar: ``calendar_date``, ``month`` (1..12), ``week_no``.

    ``date`` and ``mmm_yy`` are read as short dates; the month keeps no year,
    as the source model defines it.  The job fails if a date cannot be read
    or a week label is wider than five characters.
    """
    bounded = bound_string(dim_date, "week_no", WEEK_LABEL_MAX_LENGTH)
    return bounded.select(
        _checked_date(F.col("date"), "date").alias("calendar_date"),
        F.month(_checked_date(F.col("mmm_yy"), "mmm_yy")).alias("month"),
        "week_no",
    )


def clean_targets(dim_targets_orders: DataFrame) -> DataFrame:
    """Targets with checked names and types; rows kept exactly as stored."""
    return conform(dim_targets_orders, "dim_targets_orders")


def clean_order_lines(fact_order_lines: DataFrame) -> DataFrame:
    """Split each long text date into ``X_day`` (weekday text) and ``X_date``.

    The weekday label is copied from the text, never recomputed, even when it
    disagrees with the date.  Unreadable text gives a NULL date.
    """
    cols = {}
    for name in LONG_DATE_COLUMNS:
        stem = name[: -len("_date")]
        cols[f"{stem}_day"] = weekday_text(name)
        cols[f"{stem}_date"] = parse_long_date(name)
    return fact_order_lines.select(
        "order_id",
        cols["order_placement_day"].alias("order_placement_day"),
        cols["order_placement_date"].alias("order_placement_date"),
        "customer_id", "product_id", "order_qty",
        cols["agreed_delivery_day"].alias("agreed_delivery_day"),
        cols["agreed_delivery_date"].alias("agreed_delivery_date"),
        cols["actual_delivery_day"].alias("actual_delivery_day"),
        cols["actual_delivery_date"].alias("actual_delivery_date"),
        "delivery_qty", "load_ts",
    )


def clean_orders_aggregate(fact_orders_aggregate: DataFrame) -> DataFrame:
    """Parse the roll-up feed's short placement date; every row kept."""
    return fact_orders_aggregate.select(
        "order_id", "customer_id",
        parse_short_date("order_placement_date").alias("order_placement_date"),
        "on_time", "in_full", "otif", "load_ts",
    )


def standardize_labels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Apply :func:`standard_label` to ``columns``; other columns untouched."""
    return df.withColumns({c: standard_label(c) for c in columns})


def standardize_product_labels(dim_products: DataFrame) -> DataFrame:
    return standardize_labels(dim_products, ["product_name", "category"]).select(
        *RAW_SCHEMAS["dim_products"].fieldNames())


def standardize_customer_labels(dim_customers: DataFrame) -> DataFrame:
    return standardize_labels(dim_customers, ["customer_name", "city"]).select(
        *RAW_SCHEMAS["dim_customers"].fieldNames())
