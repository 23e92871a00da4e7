"""Weekly stock levels per product that cover demand as often as promised."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.dates import sunday_week_start
from deliverylens.plans.forecast import daily_product_units, weekly_product_units
from deliverylens.plans.star import Star
from deliverylens.sources.warehouse import cut_lineage


def product_stock_plan(spark: SparkSession, root: str, service_level: float = 0.95, history_weeks: int = 52,
                       horizon_weeks: int = 4, as_of: dt.date | None = None) -> DataFrame:
    """Units of each product to have in stock in each of the next ``horizon_weeks`` weeks.

    A product's demand is taken from its complete Sunday-start weeks, weeks
    without orders included, since it was first ordered within ``history_weeks``.
    ``stock_units`` is the level that next week's demand stays within with
    probability ``service_level`` if it is like one of those weeks; a product too
    new for that promise gets its largest week, and ``covered`` says so by being
    false.  ``expected_units`` is the mean.  Orders placed after ``as_of`` (default:
    the latest placement date) are left out.
    """
    daily = daily_product_units(Star(spark, root))
    daily = cut_lineage(daily if as_of is None else daily.where(F.col("order_placement_date") <= F.lit(as_of)))
    last_day = F.lit(as_of) if as_of else daily.agg(F.max("order_placement_date")).scalar()
    # the first week to plan for is the one after the last complete week
    next_week = sunday_week_start(F.date_add(last_day, 1))
    back = F.floor(F.datediff(next_week, "week_start") / 7)
    weekly = weekly_product_units(daily).where((back >= 1) & (back <= history_weeks))
    demand = weekly.groupBy("product_id").agg(
        F.max(back).alias("weeks"), F.sum("units").alias("units"), F.sort_array(F.collect_list("units"), False).alias("largest"))
    # of n past weeks and the next one, each is equally likely to be the k-th largest
    above = F.floor((F.col("weeks") + 1) * (1 - service_level) + 1e-9).cast("int")
    stock = F.coalesce(F.try_element_at("largest", F.greatest(above, F.lit(1))), F.lit(0))
    return demand.select(
        "product_id", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("ahead"),
        stock.alias("stock_units"), (F.col("units") / F.col("weeks")).alias("expected_units"), (above > 0).alias("covered"),
    ).select("product_id", F.date_add(next_week, (F.col("ahead") - 1) * 7).alias("week_start"),
             "stock_units", "expected_units", "covered")
