"""Calendar dimension built from the facts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.dates import week_label


def build_calendar(df: DataFrame, date_col: str = "order_placement_date") -> DataFrame:
    """One row per day from the earliest to the latest non-null ``date_col``.

    Days without orders are included.  ``month`` is 1..12 and ``week_no`` the
    Sunday-start ``W n`` label.  The span is found by one global aggregate
    (partial per task, a single row merged); the day rows are generated from
    it, so their number depends on the time span, not on the data volume.
    """
    span = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("calendar_date"))
    return days.select(
        "calendar_date",
        F.month("calendar_date").alias("month"),
        week_label("calendar_date").alias("week_no"),
    )
