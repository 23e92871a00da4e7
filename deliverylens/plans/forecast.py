"""Weekly demand forecast per product category, as demand-planning input.

For each category the ordered units of all complete Sunday-start weeks are fitted with a least-squares line and projected
``horizon_weeks`` ahead (never below zero).  Weeks without orders count as
zero units.  The fit needs only five sums per category, and weeks without
orders add nothing to them, so the sums come straight from a
(category, week) aggregate: no dense week-by-category grid is materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.dates import sunday_week_start
from deliverylens.functions.labels import standard_label
from deliverylens.plans.star import Star
from deliverylens.sources.warehouse import cut_lineage


#: Quantities above so many times their product's median are typing errors.
MOST_TIMES_USUAL = 100


def daily_product_units(star: Star) -> DataFrame:
    """Number of current lines per (product, placement day, ordered quantity)."""
    lines = star.current_lines.where(F.col("order_placement_date").isNotNull() & (F.col("order_qty") > 0))
    return lines.groupBy("product_id", "order_placement_date", "order_qty").agg(F.count("*").alias("lines"))


def weekly_product_units(daily: DataFrame) -> DataFrame:
    """Ordered units per (product_id, week_start).

    A quantity over a hundred times its product's median is a typing error and
    counts as that much.
    """
    most = daily.groupBy("product_id").agg(
        (F.percentile("order_qty", 0.5, F.col("lines")) * MOST_TIMES_USUAL).cast("long").alias("most"))
    return daily.groupBy(
        "product_id", sunday_week_start("order_placement_date").alias("week_start"), "order_qty"
    ).agg(F.sum("lines").alias("lines")).join(most, "product_id").groupBy("product_id", "week_start").agg(
        F.sum(F.least("order_qty", "most") * F.col("lines")).alias("units"))


def weekly_category_units(star: Star, daily: DataFrame | None = None) -> DataFrame:
    """Ordered units per (category, week_start) of current lines.

    A product listed twice counts once, under the alphabetically first of its
    categories in standard spelling.
    """
    per_product = weekly_product_units(daily if daily is not None else cut_lineage(daily_product_units(star)))
    products = star.products.groupBy("product_id").agg(F.min(standard_label("category")).alias("category"))
    return per_product.join(products, "product_id").groupBy("category", "week_start").agg(F.sum("units").alias("units"))


def weekly_demand_forecast(spark: SparkSession, root: str, history_weeks: int | None = None,
                           horizon_weeks: int = 4) -> DataFrame:
    """Forecast units per category for each of the next ``horizon_weeks`` weeks.

    The trend is fitted over the whole history unless ``history_weeks`` is given.
    """
    star = Star(spark, root)
    daily = cut_lineage(daily_product_units(star))
    weekly = weekly_category_units(star, daily)
    first_day, last_day = daily.agg(F.min("order_placement_date"), F.max("order_placement_date")).first()
    if history_weeks is None:
        history_weeks = max(2, (last_day - first_day).days // 7) if first_day else 2
    # The last complete week ends on the Saturday on or before the last order day.
    last_week = F.date_sub(sunday_week_start(F.date_add(F.lit(last_day).cast("date"), 1)), 7)
    offset = (F.datediff(F.col("week_start"), last_week) / 7).cast("long")
    window = weekly.withColumn("x", offset).where(
        (F.col("x") > -history_weeks) & (F.col("x") <= 0))
    n = float(history_weeks)
    recent = min(12, history_weeks)
    sum_x = -(n - 1) * n / 2
    sum_xx = (n - 1) * n * (2 * n - 1) / 6
    sums = window.groupBy("category").agg(
        F.sum(F.col("units").cast("double")).alias("sy"),
        F.sum(F.when(F.col("x") > -recent, F.col("units")).otherwise(0).cast("double")).alias("recent"),
        F.sum(F.col("x") * F.col("units").cast("double")).alias("sxy"))
    slope = (F.lit(n) * F.col("sxy") - F.lit(sum_x) * F.col("sy")) / F.lit(n * sum_xx - sum_x * sum_x)
    fitted = sums.select(
        "category", (F.col("recent") / recent).alias("recent_weekly_mean"), slope.alias("trend_per_week"),
        ((F.col("sy") - slope * F.lit(sum_x)) / n).alias("intercept"))
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("horizon_weeks"))
    return ahead.select(
        "category",
        F.date_add(last_week, F.col("horizon_weeks") * 7).alias("week_start"),
        "horizon_weeks",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("trend_per_week") * F.col("horizon_weeks"))
        .alias("forecast_units"),
        "recent_weekly_mean", "trend_per_week")
