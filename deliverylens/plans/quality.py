"""Data-quality reports: null audits, key audits, repeats, dates, quarantines.

Audits read the tables as stored (every row, repeats included); they never
modify or drop data.  The quarantine reports list failing rows with the
first failed check; ``deliverylens.plans.jobs`` writes them to tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.dates import parse_short_date
from deliverylens.operators.cleaning import LONG_DATE_COLUMNS
from deliverylens.operators.quality import (
    duplicated_keys,
    labelled,
    long_date_audit,
    null_profile,
    orphan_rows,
)
from deliverylens.plans.star import Star
from deliverylens.sources.warehouse import store
from deliverylens.sources.tables import RawTables


def nulls_customers(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULLs per column of ``dim_customers``."""
    return null_profile(RawTables(spark, root).dim_customers)


def nulls_products(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULLs per column of ``dim_products``."""
    return null_profile(RawTables(spark, root).dim_products)


def nulls_date(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULLs per column of the calendar, its dates read leniently."""
    dim_date = RawTables(spark, root).dim_date
    parsed = dim_date.select(
        parse_short_date("date").alias("calendar_date"),
        F.month(parse_short_date("mmm_yy")).alias("month"),
        "week_no")
    return null_profile(parsed)


def nulls_targets(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULLs per column of ``dim_targets_orders``."""
    return null_profile(RawTables(spark, root).dim_targets_orders)


def nulls_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULLs per column of ``fact_order_lines``, dates as stored text."""
    return null_profile(RawTables(spark, root).fact_order_lines)


def nulls_orders(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULLs per column of ``fact_orders_aggregate``, dates as stored text."""
    return null_profile(RawTables(spark, root).fact_orders_aggregate)


def key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Eleven key checks: duplicated dimension keys and facts that find no dimension row."""
    raw = RawTables(spark, root)
    lines, orders = raw.fact_order_lines, raw.fact_orders_aggregate
    calendar_days = raw.dim_date.select(parse_short_date("date").alias("d"))
    order_days = orders.select(parse_short_date("order_placement_date").alias("d"))
    per_day = order_days.groupBy("d").agg(F.count(F.lit(1)).alias("n"))
    known_days = calendar_days.where(F.col("d").isNotNull()).distinct()
    unknown_days = per_day.join(known_days, per_day.d.eqNullSafe(known_days.d), "left_anti")
    line_orders = lines.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    feed_orders = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    checks = [
        labelled("customers_duplicate_ids", duplicated_keys(raw.dim_customers, "customer_id")),
        labelled("products_duplicate_ids", duplicated_keys(raw.dim_products, "product_id")),
        labelled("targets_duplicate_ids", duplicated_keys(raw.dim_targets_orders, "customer_id")),
        labelled("calendar_duplicate_dates", duplicated_keys(raw.dim_date, "date")),
        labelled("orders_duplicate_ids", duplicated_keys(orders, "order_id")),
        labelled("lines_unknown_customer", orphan_rows(lines, "customer_id", raw.dim_customers)),
        labelled("lines_unknown_product", orphan_rows(lines, "product_id", raw.dim_products)),
        labelled("orders_unknown_customer", orphan_rows(orders, "customer_id", raw.dim_customers)),
        labelled("orders_without_target", orphan_rows(orders, "customer_id", raw.dim_targets_orders)),
        labelled("orders_unknown_date", unknown_days.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))),
        labelled("lines_without_order", line_orders.join(feed_orders, "order_id", "left_anti").agg(
            F.count(F.lit(1)).alias("violations"))),
    ]
    return reduce(DataFrame.unionByName, checks)


def duplicate_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeats and superseded versions in the landed order lines.

    Three grouping levels, each combined map-side before its shuffle:
    identical rows (so copies collapse before they move), then (key,
    load_ts) versions, then keys.
    """
    lines = RawTables(spark, root).fact_order_lines
    identical = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = identical.groupBy("order_id", "product_id", "load_ts").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    per_key = versions.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.max_by("rows", "load_ts").alias("newest_rows"))
    keyed = F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    totals = per_key.agg(
        F.sum("rows").alias("raw_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum(F.when(~keyed, F.col("rows")).otherwise(0)).alias("unkeyed_rows"),
        F.count(F.when(keyed, 1)).alias("current_lines"),
        F.sum(F.when(keyed, F.col("rows") - F.col("newest_rows")).otherwise(0)).alias("superseded_rows"),
        F.count(F.when(keyed & (F.col("versions") > 1), 1)).alias("multi_version_lines"))
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "raw_rows", "distinct_rows", "unkeyed_rows", "current_lines", "superseded_rows",
        "multi_version_lines")])


def date_text_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per long-date column of the order lines: NULL, unreadable and weekday-mismatch counts."""
    return long_date_audit(RawTables(spark, root).fact_order_lines, list(LONG_DATE_COLUMNS))


def quarantine_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of the line extracts: failing rows, each with its first failed check.

    It grows with the lasting tables; rows that pass are kept in the current lines.
    """
    return Star(spark, root).line_tables.quarantine()


def quarantine_orders_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of the roll-up feed: failing rows, each with its first failed check."""
    return Star(spark, root).order_tables.quarantine()


def reconcile_order_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Orders where the source's roll-up and the roll-up of current lines disagree.

    Both sides come out of aggregates keyed by ``order_id``, so the full outer
    join reuses their partitioning and adds no shuffle.
    """
    star = Star(spark, root)
    feed = star.current_orders.select(
        "order_id", F.lit(True).alias("in_feed"), F.col("on_time").alias("feed_on_time"),
        F.col("in_full").alias("feed_in_full"), F.col("otif").alias("feed_otif"))
    rebuilt = star.rolled_up_orders.select(
        "order_id", F.lit(True).alias("in_lines"), F.col("on_time").alias("lines_on_time"),
        F.col("in_full").alias("lines_in_full"), F.col("otif").alias("lines_otif"))
    both = feed.join(rebuilt, "order_id", "full_outer")
    differs = [F.coalesce(F.col(f"feed_{f}") != F.col(f"lines_{f}"), F.lit(True))
               for f in ("on_time", "in_full", "otif")]
    return store("order_rollup_mismatches", both.select(
        "order_id",
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
        F.coalesce("in_lines", F.lit(False)).alias("in_lines"),
        "feed_on_time", "feed_in_full", "feed_otif",
        "lines_on_time", "lines_in_full", "lines_otif",
    ).where(reduce(lambda a, b: a | b, differs)))
