"""Customer service levels against each customer's own targets.

Targets are per customer id and may be repeated or conflicting; joins are
inner and keep every match, so a customer listed twice is counted twice,
exactly as a plain star join would.  Orders are reduced to rate parts per
customer (or per customer and placement day) before any dimension join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.metrics import as_pct, gap_hundredths, scaled_ratio
from deliverylens.plans.orders import customer_parts
from deliverylens.plans.rates import flag_parts, merge_parts, rate, rate_hundredths
from deliverylens.plans.star import Star


def _gap(pct_h: F.Column, target: str) -> F.Column:
    return as_pct(gap_hundredths(pct_h, target))


def on_time_target_gap(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate of each (chain name, on-time target) beside the target, as a signed gap.

    Ids that share a chain name and a target merge into one row.  The gap is
    taken on the rounded rate.
    """
    star = Star(spark, root)
    parts = customer_parts(star.current_orders, ["on_time"])
    joined = (parts.join(star.targets.select("customer_id", "ontime_target_pct"), "customer_id")
              .join(star.customers.select("customer_id", "customer_name"), "customer_id"))
    grouped = joined.groupBy("customer_name", "ontime_target_pct").agg(*merge_parts(["on_time"]))
    return grouped.select(
        "customer_name", rate("on_time").alias("actual_ot"), "ontime_target_pct",
        _gap(rate_hundredths("on_time"), "ontime_target_pct").alias("gap"))


def customers_exceeding_target(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose rounded on-time rate is above their own on-time target."""
    star = Star(spark, root)
    parts = customer_parts(star.current_orders, ["on_time"])
    joined = parts.join(star.targets.select("customer_id", "ontime_target_pct"), "customer_id")
    grouped = joined.groupBy("customer_id", "ontime_target_pct").agg(*merge_parts(["on_time"]))
    gap_h = gap_hundredths(rate_hundredths("on_time"), "ontime_target_pct")
    return grouped.where(gap_h > 0).select(
        "customer_id", rate("on_time").alias("actual_ot"), "ontime_target_pct",
        as_pct(gap_h).alias("gap"))


def customers_below_both_targets(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose unrounded on-time and in-full rates are both under their targets.

    The comparison is exact (``100 * sum < target * count``); the reported
    rates are rounded to four decimals.
    """
    star = Star(spark, root)
    parts = customer_parts(star.current_orders, ["on_time", "in_full"])
    targets = star.targets.select("customer_id", "ontime_target_pct", "infull_target_pct")
    grouped = parts.join(targets, "customer_id").groupBy(
        "customer_id", "ontime_target_pct", "infull_target_pct").agg(
        *merge_parts(["on_time", "in_full"]))

    def below(flag: str, target: str) -> F.Column:
        n, d = F.col(f"{flag}_sum").cast("decimal(38,0)"), F.col(f"{flag}_n").cast("decimal(38,0)")
        return (d > 0) & (n * 100 < F.col(target).cast("decimal(38,0)") * d)

    def four_places(flag: str) -> F.Column:
        return as_pct(scaled_ratio(f"{flag}_sum", f"{flag}_n", 100 * 10_000), 4)

    return grouped.where(
        below("on_time", "ontime_target_pct") & below("in_full", "infull_target_pct")
    ).select("customer_id", four_places("on_time").alias("actual_ot"),
             four_places("in_full").alias("actual_if"), "ontime_target_pct", "infull_target_pct")


def _monthly_customer_parts(star: Star) -> DataFrame:
    """Rate parts per (month number, customer) over orders with a calendar day."""
    daily = star.current_orders.groupBy("order_placement_date", "customer_id").agg(
        *flag_parts(["on_time", "in_full"]))
    on_calendar = daily.join(star.calendar.select("calendar_date", "month"),
                             daily.order_placement_date == F.col("calendar_date"))
    return on_calendar.groupBy("month", "customer_id").agg(*merge_parts(["on_time", "in_full"]))


def monthly_customer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Monthly on-time and in-full rates of each chain beside its targets, without judging them.

    Months are numbers 1..12 with years merged; chains are grouped by name
    together with their two targets.
    """
    star = Star(spark, root)
    monthly = _monthly_customer_parts(star)
    targets = star.targets.select("customer_id", "ontime_target_pct", "infull_target_pct")
    joined = (monthly.join(star.customers.select("customer_id", "customer_name"), "customer_id")
              .join(targets, "customer_id"))
    grouped = joined.groupBy("month", "customer_name", "ontime_target_pct", "infull_target_pct").agg(
        *merge_parts(["on_time", "in_full"]))
    return grouped.select(
        "month", "customer_name", rate("on_time").alias("monthly_ot_pct"), "ontime_target_pct",
        rate("in_full").alias("monthly_if_pct"), "infull_target_pct")


def monthly_underperformers(spark: SparkSession, root: str) -> DataFrame:
    """Customer-months whose rounded on-time or in-full rate fell under the customer's target."""
    star = Star(spark, root)
    monthly = _monthly_customer_parts(star)
    targets = star.targets.select("customer_id", "ontime_target_pct", "infull_target_pct")
    grouped = monthly.join(targets, "customer_id").groupBy(
        "month", "customer_id", "ontime_target_pct", "infull_target_pct").agg(
        *merge_parts(["on_time", "in_full"]))
    below_ot = F.coalesce(rate_hundredths("on_time") < F.col("ontime_target_pct") * 100, F.lit(False))
    below_if = F.coalesce(rate_hundredths("in_full") < F.col("infull_target_pct") * 100, F.lit(False))
    return grouped.select(
        "month", "customer_id", rate("on_time").alias("monthly_ot_pct"), "ontime_target_pct",
        rate("in_full").alias("monthly_if_pct"), "infull_target_pct",
        below_ot.alias("below_ot"), below_if.alias("below_if"),
    ).where(F.col("below_ot") | F.col("below_if"))


def customer_service_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Every ordering customer: orders, OT / IF / OTIF rates, its targets and the gaps.

    One row per customer and distinct target row; a customer without targets
    gets one row with NULL targets and gaps.
    """
    star = Star(spark, root)
    parts = customer_parts(star.current_orders)
    targets = star.targets.select(
        "customer_id", "ontime_target_pct", "infull_target_pct", "otif_target_pct").distinct()
    joined = parts.join(targets, "customer_id", "left")
    return joined.select(
        "customer_id", F.col("orders").alias("total_orders"),
        rate("on_time").alias("ot_pct"), rate("in_full").alias("if_pct"),
        rate("otif").alias("otif_pct"),
        "ontime_target_pct", "infull_target_pct", "otif_target_pct",
        _gap(rate_hundredths("on_time"), "ontime_target_pct").alias("ot_gap"),
        _gap(rate_hundredths("in_full"), "infull_target_pct").alias("if_gap"),
        _gap(rate_hundredths("otif"), "otif_target_pct").alias("otif_gap"),
    )
