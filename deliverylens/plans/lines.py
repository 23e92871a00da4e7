"""Line-level reports and the modelling steps that derive order facts from lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.metrics import pct, rounded_ratio
from deliverylens.operators.calendar import build_calendar as calendar_from
from deliverylens.operators.current import derive_line_flags as flags_of
from deliverylens.operators.rollup import order_totals
from deliverylens.plans.star import Star
from deliverylens.sources.warehouse import cut_lineage


def current_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every (order, product) line, with typed dates and flags."""
    return Star(spark, root).current_lines


def derive_line_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line, repeats and old versions kept, with on-time / in-full / OTIF flags."""
    return flags_of(Star(spark, root).raw.fact_order_lines)


def rollup_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders rebuilt from current lines: a flag is 1 only when every line has it."""
    return Star(spark, root).rolled_up_orders


def build_calendar(spark: SparkSession, root: str) -> DataFrame:
    """A day-by-day calendar from the first to the last placement date of current lines."""
    return calendar_from(Star(spark, root).current_lines, "order_placement_date")


def delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Days between agreed and actual delivery for every current line; negative is early."""
    lines = Star(spark, root).current_lines
    return lines.select(
        "order_id", "product_id", "agreed_delivery_date", "actual_delivery_date",
        F.datediff("actual_delivery_date", "agreed_delivery_date").alias("days_difference"))


def exact_fill_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Share of each customer's current lines delivered in exactly the ordered quantity.

    Over-delivery and undelivered lines both fail.  ``total_orders`` counts
    lines, a name kept from the source report.
    """
    lines = Star(spark, root).current_lines
    exact = F.coalesce(F.col("delivery_qty") == F.col("order_qty"), F.lit(False))
    per_customer = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(exact, 1)).alias("successful_orders"))
    return per_customer.select(
        "customer_id", "total_orders", "successful_orders",
        pct("successful_orders", "total_orders").alias("success_percentage"))


def customers_above_average_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose total ordered quantity exceeds the mean quantity of one line.

    The comparison ``total > sum / count`` is done exactly as
    ``total * count > sum`` against a one-row scalar subquery.
    """
    lines = Star(spark, root).current_lines
    per_customer = cut_lineage(lines.groupBy("customer_id").agg(
        F.sum("order_qty").alias("total_quantity"), F.count("order_qty").alias("quantities")))
    overall = per_customer.agg(F.sum("total_quantity").cast("decimal(38,0)").alias("s"),
                               F.sum("quantities").cast("decimal(38,0)").alias("n"))
    mean_parts = overall.select(F.struct("s", "n")).scalar()
    s, n = mean_parts.getField("s"), mean_parts.getField("n")
    return per_customer.where(
        (n > 0) & (F.col("total_quantity").cast("decimal(38,0)") * n > s)
    ).select("customer_id", "total_quantity")


def customers_with_large_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the orders whose unit total exceeds the mean order total."""
    star = Star(spark, root)
    orders = cut_lineage(order_totals(star.current_lines))
    overall = orders.agg(F.sum("order_units").cast("decimal(38,0)").alias("s"),
                         F.count("order_units").cast("decimal(38,0)").alias("n"))
    mean_parts = overall.select(F.struct("s", "n")).scalar()
    s, n = mean_parts.getField("s"), mean_parts.getField("n")
    large = orders.where((n > 0) & (F.col("order_units").cast("decimal(38,0)") * n > s))
    return large.groupBy("customer_id").agg(F.count(F.lit(1)).alias("large_orders"))


def product_unit_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Ordered and delivered units per product and the delivered share of ordered units."""
    lines = Star(spark, root).current_lines
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").alias("ordered_units"),
        F.sum(F.coalesce(F.col("delivery_qty"), F.lit(0))).alias("delivered_units"))
    return per_product.select(
        "product_id", "lines", "ordered_units", "delivered_units",
        pct("delivered_units", "ordered_units").alias("unit_fill_pct"))


def lead_time_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Promised lead time and punctuality of current lines per customer city.

    ``mean_lead_days`` is the mean of agreed minus placement date over lines
    with both dates, rounded to two places; ``late_lines`` counts delivered
    lines that arrived after the agreed date.  Lines are reduced per customer
    before the join to the customer table.
    """
    star = Star(spark, root)
    lead = F.datediff("agreed_delivery_date", "order_placement_date")
    late = F.col("actual_delivery_date") > F.col("agreed_delivery_date")
    per_customer = star.current_lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(lead).alias("lead_sum"), F.count(lead).alias("lead_n"),
        F.sum(F.col("on_time").cast("long")).alias("on_time_lines"),
        F.count(F.when(late, 1)).alias("late_lines"))
    # a customer listed twice counts once, under its capitalised city
    cities = star.customers.groupBy("customer_id").agg(F.min("city").alias("city"))
    per_city = per_customer.join(cities, "customer_id").groupBy("city").agg(
        *[F.sum(c).alias(c) for c in ("lines", "lead_sum", "lead_n", "on_time_lines", "late_lines")])
    return per_city.select(
        "city", "lines", rounded_ratio("lead_sum", "lead_n").alias("mean_lead_days"),
        pct("on_time_lines", "lines").alias("on_time_pct"), "late_lines")
