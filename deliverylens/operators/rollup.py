"""Order-level facts rebuilt from current order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rollup_orders(current_lines: DataFrame) -> DataFrame:
    """One row per order: on time, in full or OTIF only if every line is.

    ``customer_id`` is the greatest non-null id of its lines and the placement
    date the earliest; ``line_count`` counts current lines.  The aggregate is
    combined per map task first, so the shuffle carries one row per order and
    task.
    """
    return current_lines.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.min("order_placement_date").alias("order_placement_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("on_time").alias("on_time"),
        F.min("in_full").alias("in_full"),
        F.min("otif").alias("otif"),
    )


def order_totals(current_lines: DataFrame) -> DataFrame:
    """Units per order (sum of non-null ``order_qty``) beside its customer."""
    return current_lines.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.sum("order_qty").alias("order_units"),
    )
