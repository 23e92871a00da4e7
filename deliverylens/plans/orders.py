"""Order-level reports over the current order roll-up feed.

Counts and service levels of current orders by placement month, week, day
type, day, city and customer.  Calendar-based reports first count orders per
placement day (one row per day, whatever the volume) and join the calendar
to those counts, never to the orders themselves.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.functions.dates import sunday_week_start, week_label_number
from deliverylens.functions.metrics import as_pct, pct
from deliverylens.operators.current import current_orders as resolve_current_orders
from deliverylens.plans.rates import flag_parts, merge_parts, rate, rate_hundredths
from deliverylens.plans.star import Star


def _daily_counts(orders: DataFrame, condition=None) -> DataFrame:
    if condition is not None:
        orders = orders.where(condition)
    return orders.groupBy("order_placement_date").agg(F.count(F.lit(1)).alias("orders"))


def _on_calendar(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach month and week label; days missing from the calendar drop out."""
    return daily.join(calendar, daily.order_placement_date == calendar.calendar_date, "inner")


def count_by_calendar(orders: DataFrame, calendar: DataFrame, by: str, condition=None) -> DataFrame:
    daily = _daily_counts(orders, condition)
    return _on_calendar(daily, calendar).groupBy(by).agg(F.sum("orders").alias("orders"))


def orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Current orders per placement month number (years merged, as the calendar's month)."""
    star = Star(spark, root)
    counts = count_by_calendar(star.current_orders, star.calendar, "month")
    return counts.select("month", F.col("orders").alias("total_orders"))


def late_orders_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Late current orders (``on_time = 0``) per placement week label, in week order."""
    star = Star(spark, root)
    counts = count_by_calendar(star.current_orders, star.calendar, "week_no",
                               F.col("on_time") == 0)
    return counts.orderBy(week_label_number("week_no"), "week_no").select(
        "week_no", F.col("orders").alias("late_deliveries"))


def worst_in_full_month(spark: SparkSession, root: str) -> DataFrame:
    """The month number with the most orders not delivered in full; ties to the smaller month."""
    star = Star(spark, root)
    counts = count_by_calendar(star.current_orders, star.calendar, "month",
                               F.col("in_full") == 0)
    return counts.orderBy(F.desc("orders"), F.asc("month")).limit(1).select(
        "month", F.col("orders").alias("not_in_full_orders"))


def busiest_week(spark: SparkSession, root: str) -> DataFrame:
    """The week label with the most orders placed; ties to the smaller week number."""
    star = Star(spark, root)
    counts = count_by_calendar(star.current_orders, star.calendar, "week_no")
    return counts.orderBy(F.desc("orders"), week_label_number("week_no"), "week_no").limit(1).select(
        "week_no", F.col("orders").alias("order_count"))


def weekend_vs_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed on Saturday or Sunday versus other days (a NULL date is a weekday)."""
    orders = Star(spark, root).current_orders
    day_type = F.when(F.dayofweek("order_placement_date").isin(1, 7), "Weekend").otherwise("Weekday")
    return orders.groupBy(day_type.alias("day_type")).agg(F.count(F.lit(1)).alias("order_count"))


def late_order_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of current orders with ``on_time = 0``; no dimension is joined."""
    orders = Star(spark, root).current_orders
    return orders.agg(F.count(F.when(F.col("on_time") == 0, 1)).alias("late_orders"))


def on_time_not_in_full(spark: SparkSession, root: str) -> DataFrame:
    """Orders that arrived on time but short."""
    orders = Star(spark, root).current_orders
    short_but_punctual = (F.col("on_time") == 1) & (F.col("in_full") == 0)
    return orders.agg(F.count(F.when(short_but_punctual, 1)).alias("order_count"))


def overall_otif(spark: SparkSession, root: str) -> DataFrame:
    """OTIF rate over all current orders."""
    orders = Star(spark, root).current_orders
    return orders.agg(*flag_parts(["otif"])).select(rate("otif").alias("total_otif_pct"))


def customer_parts(orders: DataFrame, flags=("on_time", "in_full", "otif")) -> DataFrame:
    """Rate parts per customer: the pre-aggregate every customer join starts from."""
    return orders.groupBy("customer_id").agg(*flag_parts(flags))


def otif_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Order OTIF rate per customer city."""
    star = Star(spark, root)
    parts = customer_parts(star.current_orders, ["otif"])
    joined = parts.join(star.customers.select("customer_id", "city"), "customer_id")
    return joined.groupBy("city").agg(*merge_parts(["otif"])).select(
        "city", rate("otif").alias("otif_pct"))


def on_time_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Orders, on-time orders and on-time percentage per customer.

    The denominator is every order, so a NULL flag counts as a miss.
    """
    orders = Star(spark, root).current_orders
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.col("on_time").cast("long")).alias("on_time_orders"))
    return per_customer.select(
        "customer_id", "total_orders", "on_time_orders",
        pct("on_time_orders", "total_orders").alias("on_time_percentage"))


def customers_below_threshold(spark: SparkSession, root: str, threshold: float = 80) -> DataFrame:
    """Customers whose rounded on-time and in-full rates are both under ``threshold``."""
    parts = customer_parts(Star(spark, root).current_orders, ["on_time", "in_full"])
    limit = F.lit(100 * Decimal(str(threshold)))  # exact: 100 * 73.51 is over 7351 in floating point
    return parts.where(
        (rate_hundredths("on_time") < limit) & (rate_hundredths("in_full") < limit)
    ).select("customer_id", rate("on_time").alias("on_time_percentage"),
             rate("in_full").alias("in_full_percentage"))


def _levels(grouped_parts: DataFrame, *keys: str) -> DataFrame:
    return grouped_parts.select(
        *keys, F.col("orders").alias("total_orders"),
        rate("on_time").alias("ot_pct"), rate("in_full").alias("if_pct"),
        rate("otif").alias("otif_pct"))


def service_levels(orders: DataFrame, *by) -> DataFrame:
    """Orders and the three headline rates at any grain (``by`` columns or expressions)."""
    grouped = orders.groupBy(*by).agg(*flag_parts())
    return _levels(grouped, *grouped.columns[: len(by)])


def service_levels_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders and OT / IF / OTIF rates per placement day (a NULL date is its own group)."""
    return Star(spark, root).order_tables.levels()


def monthly_service_levels(spark: SparkSession, root: str) -> DataFrame:
    """Orders and OT / IF / OTIF rates per calendar month, years kept apart."""
    orders = Star(spark, root).current_orders.where(F.col("order_placement_date").isNotNull())
    return service_levels(orders, F.trunc("order_placement_date", "month").alias("month_start"))


def weekly_otif_trend(spark: SparkSession, root: str, window_weeks: int = 4) -> DataFrame:
    """Weekly OTIF beside the OTIF of the trailing ``window_weeks`` weeks.

    Weeks start on Sunday; every week from the first to the last week with
    orders is reported, empty weeks included.  The trailing rate is computed
    without a global window: each week's parts are copied forward to the
    ``window_weeks`` weeks whose window contains it and summed per week, so
    the work stays partitioned by week.
    """
    orders = Star(spark, root).current_orders.where(F.col("order_placement_date").isNotNull())
    weekly = orders.groupBy(sunday_week_start("order_placement_date").alias("week_start")).agg(
        *flag_parts(["otif"]))
    span = weekly.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 7 days"))).alias("week_start"))
    shifted = weekly.select(
        F.explode(F.sequence(F.lit(0), F.lit(window_weeks - 1))).alias("ahead"),
        "week_start", "otif_sum", "otif_n",
    ).select(F.date_add("week_start", F.col("ahead") * 7).alias("week_start"),
             "otif_sum", "otif_n")
    rolling = shifted.groupBy("week_start").agg(
        F.sum("otif_sum").alias("roll_sum"), F.sum("otif_n").alias("roll_n"))
    return (weeks.join(weekly, "week_start", "left")
            .join(rolling, "week_start", "left")
            .select("week_start",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("total_orders"),
                    rate("otif").alias("otif_pct"),
                    pct("roll_sum", "roll_n").alias("rolling_otif_pct")))


def customer_otif_rank_in_city(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked within their city by order OTIF rate.

    ``city_rank`` is one plus the number of customers of the city with a
    strictly higher rate (ties share a rank, NULL rates rank last).  The rank
    is computed on a per-(city, rate) histogram, at most 10,002 rows per city,
    so no window has to hold all customers of a big city.
    """
    star = Star(spark, root)
    parts = customer_parts(star.current_orders, ["otif"])
    joined = parts.join(star.customers.select("customer_id", "city"), "customer_id")
    per_customer = joined.groupBy("city", "customer_id").agg(*merge_parts(["otif"])).select(
        "city", "customer_id", F.col("orders").alias("total_orders"),
        rate_hundredths("otif").alias("otif_h"))
    histogram = per_customer.groupBy("city", "otif_h").agg(F.count(F.lit(1)).alias("n"))
    better = Window.partitionBy("city").orderBy(F.desc_nulls_last("otif_h")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = histogram.select(
        "city", "otif_h",
        (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).cast("int").alias("city_rank"))
    c, r = per_customer.alias("c"), ranks.alias("r")
    ranked = c.join(
        r,
        F.col("c.city").eqNullSafe(F.col("r.city")) & F.col("c.otif_h").eqNullSafe(F.col("r.otif_h")),
        "inner",
    )
    return ranked.select(F.col("c.city").alias("city"), "customer_id", "total_orders",
                         as_pct(F.col("c.otif_h")).alias("otif_pct"), "city_rank")


def sampled_service_levels(spark: SparkSession, root: str, fraction: float = 0.01,
                           seed: int = 17) -> DataFrame:
    """OT / IF / OTIF rates estimated from a Bernoulli sample of current orders.

    Each order enters the sample with probability ``fraction``, decided by a
    seeded hash of its id.  Because the decision depends only on the order id,
    it is taken *before* resolving versions: all versions of a sampled order
    are kept and all others dropped, so only the sampled fraction of the feed
    is shuffled.
    """
    raw = Star(spark, root).raw.fact_orders_aggregate
    unit = F.pmod(F.xxhash64(F.lit(seed), "order_id"), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    sample = resolve_current_orders(raw.where(F.col("order_id").isNotNull() & (unit < F.lit(fraction))))
    levels = sample.agg(*flag_parts())
    return levels.select(F.col("orders").alias("sampled_orders"),
                         rate("on_time").alias("ot_pct"), rate("in_full").alias("if_pct"),
                         rate("otif").alias("otif_pct"))


__all__ = [
    "busiest_week", "customer_otif_rank_in_city", "customers_below_threshold",
    "late_order_count", "late_orders_by_week", "monthly_service_levels",
    "on_time_by_customer", "on_time_not_in_full", "orders_by_month", "otif_by_city",
    "overall_otif", "sampled_service_levels", "service_levels", "service_levels_daily",
    "weekend_vs_weekday", "weekly_otif_trend", "worst_in_full_month",
]


def target_attainment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month (years apart), the share of customers meeting each of their targets.

    Each customer-month is scored against every distinct target row of the
    customer: a target is met when the rounded monthly rate is at least the
    target.  ``scored`` counts customer-month-target combinations with a
    rate and a target; the three shares are percentages of those.
    """
    star = Star(spark, root)
    orders = star.current_orders.where(F.col("order_placement_date").isNotNull())
    monthly = orders.groupBy(
        F.trunc("order_placement_date", "month").alias("month_start"), "customer_id"
    ).agg(*flag_parts())
    targets = star.targets.select(
        "customer_id", "ontime_target_pct", "infull_target_pct", "otif_target_pct").distinct()
    scored = monthly.join(targets, "customer_id")
    pairs = (("on_time", "ontime_target_pct"), ("in_full", "infull_target_pct"),
             ("otif", "otif_target_pct"))
    aggs = [F.count(F.lit(1)).alias("scored")]
    for flag, target in pairs:
        judged = rate_hundredths(flag).isNotNull() & F.col(target).isNotNull()
        met = judged & (rate_hundredths(flag) >= F.col(target) * 100)
        aggs += [F.count(F.when(met, 1)).alias(f"{flag}_met"),
                 F.count(F.when(judged, 1)).alias(f"{flag}_judged")]
    per_month = scored.groupBy("month_start").agg(*aggs)
    return per_month.select(
        "month_start", "scored",
        pct("on_time_met", "on_time_judged").alias("ot_met_pct"),
        pct("in_full_met", "in_full_judged").alias("if_met_pct"),
        pct("otif_met", "otif_judged").alias("otif_met_pct"))
