"""Current state of every order and order line from re-sent, versioned feeds.

The order system re-sends rows: exact repeats, a first version without
delivery data followed by a delivered one, corrected quantities, and rows
landing months late.  The current version of a key is the one with the latest
``load_ts``; when several differing rows share that instant each column takes
its greatest non-null value.  The result is a pure function of the set of
landed rows, so any arrival order or batching gives the same table.

Plan shape (two aggregations, each combined map-side before its shuffle):

* dates are parsed *before* any shuffle, so exchanges carry 4-byte dates
  instead of long strings;
* first, rows are grouped by (key, load_ts): exact repeats and differing rows
  of the same instant merge column by column in the map-side partial
  aggregate, so a flood of copies never reaches one task;
* then the newest instant per key is picked with ``max_by(column, load_ts)``
  (instants are unique per key after the first step, so this is exact); its
  partial aggregate sends at most one row per key from every map task, so
  even a key holding a large share of all versions arrives pre-reduced.

Both steps keep fixed-width buffers, so Spark runs them as hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.dates import parse_long_date, parse_short_date


def line_flags(actual: Column, agreed: Column, delivered: Column, ordered: Column) -> dict[str, Column]:
    """On-time, in-full and OTIF flags of a line; a NULL input gives 0.

    Early delivery counts as on time and over-delivery as in full.
    """
    on_time = F.coalesce((actual <= agreed).cast("int"), F.lit(0))
    in_full = F.coalesce((delivered >= ordered).cast("int"), F.lit(0))
    return {"on_time": on_time, "in_full": in_full, "otif": on_time * in_full}


def derive_line_flags(fact_order_lines: DataFrame) -> DataFrame:
    """Every landed line (repeats and old versions kept) with typed dates and flags."""
    typed = fact_order_lines.select(
        "order_id", "product_id", "customer_id",
        parse_long_date("order_placement_date").alias("order_placement_date"),
        parse_long_date("agreed_delivery_date").alias("agreed_delivery_date"),
        parse_long_date("actual_delivery_date").alias("actual_delivery_date"),
        "order_qty", "delivery_qty", "load_ts",
    )
    flags = line_flags(F.col("actual_delivery_date"), F.col("agreed_delivery_date"),
                       F.col("delivery_qty"), F.col("order_qty"))
    return typed.select(
        "order_id", "product_id", "customer_id", "order_placement_date",
        "agreed_delivery_date", "actual_delivery_date", "order_qty", "delivery_qty",
        flags["on_time"].alias("on_time"), flags["in_full"].alias("in_full"),
        flags["otif"].alias("otif"), "load_ts",
    )


def typed_order_lines(fact_order_lines: DataFrame) -> DataFrame:
    """Landed lines that name an order and a product, with typed dates."""
    return fact_order_lines.where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    ).select(
        "order_id", "product_id", "customer_id",
        parse_long_date("order_placement_date").alias("order_placement_date"),
        parse_long_date("agreed_delivery_date").alias("agreed_delivery_date"),
        parse_long_date("actual_delivery_date").alias("actual_delivery_date"),
        "order_qty", "delivery_qty", "load_ts",
    )


def typed_orders(fact_orders_aggregate: DataFrame) -> DataFrame:
    """Landed rows of the roll-up feed that name an order, with a typed placement date."""
    return fact_orders_aggregate.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id",
        parse_short_date("order_placement_date").alias("order_placement_date"),
        "on_time", "in_full", "otif", "load_ts",
    )


def with_line_flags(lines: DataFrame) -> DataFrame:
    """Typed lines with their on-time, in-full and OTIF flags."""
    flags = line_flags(F.col("actual_delivery_date"), F.col("agreed_delivery_date"),
                       F.col("delivery_qty"), F.col("order_qty"))
    return lines.select(
        "order_id", "product_id", "customer_id", "order_placement_date",
        "agreed_delivery_date", "actual_delivery_date", "order_qty", "delivery_qty",
        flags["on_time"].alias("on_time"), flags["in_full"].alias("in_full"),
        flags["otif"].alias("otif"), "load_ts",
    )


def latest_versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the newest ``load_ts`` per key, merging equal-instant rows column by column."""
    values = [c for c in rows.columns if c not in keys and c != "load_ts"]
    instants = rows.groupBy(*keys, "load_ts").agg(*[F.max(c).alias(c) for c in values])
    newest = instants.groupBy(*keys).agg(
        F.max("load_ts").alias("load_ts"), *[F.max_by(c, "load_ts").alias(c) for c in values])
    return newest.select(*rows.columns)


def current_order_lines(fact_order_lines: DataFrame) -> DataFrame:
    """One row per (order_id, product_id): its current version, typed, with flags.

    Rows without an order or product id are left out.  Flags are recomputed
    from the merged version, so they are never NULL.
    """
    typed = typed_order_lines(fact_order_lines)
    current = latest_versions(typed, ["order_id", "product_id"])
    return with_line_flags(current)


def current_orders(fact_orders_aggregate: DataFrame) -> DataFrame:
    """One row per order_id of the roll-up feed: its current version.

    The short placement date is parsed; NULL flags stay NULL.  Rows without
    an order id are left out.
    """
    typed = typed_orders(fact_orders_aggregate)
    return latest_versions(typed, ["order_id"])
