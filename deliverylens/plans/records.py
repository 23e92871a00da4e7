"""Agreed records: one row per customer, and order lines with their gaps filled.

Both are stored as tables that reports can join; a rerun replaces them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.labels import standard_label
from deliverylens.plans.star import Star
from deliverylens.sources.tables import RawTables
from deliverylens.sources.warehouse import store

LABELS = ["customer_name", "city"]
TARGETS = ["ontime_target_pct", "infull_target_pct", "otif_target_pct"]


def build_customer_master(spark: SparkSession, root: str) -> DataFrame:
    """One record per customer found in any table, with the values that contradict each other named.

    Of several labels the first by code point counts, of several targets the
    greatest; each column is settled on its own.  The fact tables only tell which
    customers they hold, so they shrink to their ids before they move.
    """
    raw = RawTables(spark, root)
    sources = {
        "in_customers": raw.dim_customers.select("customer_id", *[standard_label(c).alias(c) for c in LABELS]),
        "in_targets": raw.dim_targets_orders.select("customer_id", *TARGETS),
        "in_lines": raw.fact_order_lines.select("customer_id").distinct(),
        "in_orders": raw.fact_orders_aggregate.select("customer_id").distinct(),
    }
    seen = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [rows.withColumn(flag, F.lit(True)) for flag, rows in sources.items()])
    differs = {c: F.min(c) != F.max(c) for c in LABELS + TARGETS}
    return store("customer_master", seen.where("customer_id is not null").groupBy("customer_id").agg(
        *[F.min(c).alias(c) for c in LABELS], *[F.max(c).alias(c) for c in TARGETS],
        F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in differs.items()])).alias("conflicts"),
        *[F.coalesce(F.max(flag), F.lit(False)).alias(flag) for flag in sources]))


def commonest(rows: DataFrame, key: str, value: str, order: Column) -> DataFrame:
    """The value that most rows of each key have; of equally frequent ones that with the smallest ``order``."""
    counted = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("n"))
    return counted.groupBy(key).agg(F.max_by(value, F.struct("n", -order)).alias(f"usual_{value}"))


def repair_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines whose missing customer or placement date is taken from the rest of their order.

    The order's other lines come first, then the order feed; ``customer_source``
    and ``placement_source`` name the origin.  Only lines with a gap are joined,
    and only their orders are counted, so the cost grows with what is missing.
    """
    star = Star(spark, root)
    lines = star.current_lines
    filled = {"customer_id": "customer_source", "order_placement_date": "placement_source"}
    gap = F.col("customer_id").isNull() | F.col("order_placement_date").isNull()
    broken = lines.where(gap)
    affected = broken.select("order_id").distinct()
    others = lines.join(affected, "order_id", "left_semi")
    feed = star.current_orders.join(affected, "order_id", "left_semi").select(
        "order_id", *[F.col(c).alias(f"feed_{c}") for c in filled])
    known = (broken.join(commonest(others, "order_id", "customer_id", F.col("customer_id")), "order_id", "left")
             .join(commonest(others, "order_id", "order_placement_date", F.unix_date("order_placement_date")),
                   "order_id", "left")
             .join(feed, "order_id", "left"))
    repaired = known.withColumns(
        {c: F.coalesce(c, f"usual_{c}", f"feed_{c}") for c in filled}
        | {source: F.when(F.col(c).isNotNull(), "own").when(F.col(f"usual_{c}").isNotNull(), "lines")
           .when(F.col(f"feed_{c}").isNotNull(), "feed") for c, source in filled.items()})
    whole = lines.where(~gap).withColumns({source: F.lit("own") for source in filled.values()})
    return store("repaired_order_lines", whole.unionByName(repaired.select(*whole.columns)))
