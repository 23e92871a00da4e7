"""Reports for dispatch: backlogs, busy days, promised lead times and products that spoil orders.

All read current order lines and reduce them per customer or order before they
meet any other table, so a very large store or order costs no more than its
share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.functions.labels import standard_label
from deliverylens.functions.metrics import pct
from deliverylens.plans.star import Star


def agreed_labels(table: DataFrame, key: str, label: str) -> DataFrame:
    """One standard label per key: of several the first by code point, null if there is none."""
    return table.groupBy(key).agg(F.min(standard_label(label)).alias(label))


def _with_label(rows: DataFrame, table: DataFrame, key: str, label: str) -> DataFrame:
    return rows.join(agreed_labels(table.where(F.col(key).isNotNull()), key, label), key, "left")


def open_backlog_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Lines and units waiting for delivery, and overdue lines, per day and customer city.

    A line waits from its placement day to the day before its delivery, or to the
    end if it was never delivered.  Each line only says on which day it starts and
    stops to count; running sums over those changes give the days between.
    """
    star = Star(spark, root)
    lines = star.current_lines.where("order_placement_date is not null")
    last = lines.agg(F.max("order_placement_date")).scalar()
    placed, delivered = F.col("order_placement_date"), F.col("actual_delivery_date")
    waiting = lines.where(delivered.isNotNull() | F.col("delivery_qty").isNull())
    overdue = F.greatest(placed, F.date_add("agreed_delivery_date", 1))
    overdue = F.when(F.col("agreed_delivery_date").isNotNull(), overdue)
    qty = F.coalesce("order_qty", F.lit(0))

    def change(day: Column, lines_: int, overdue_: int, units: Column) -> Column:
        return F.struct(day.alias("day"), F.lit(lines_).alias("open_lines"), F.lit(overdue_).alias("overdue_lines"),
                        units.cast("long").alias("open_units"))

    none = F.lit(0)
    counts = delivered.isNull() | (delivered > placed)
    late = delivered.isNull() | (delivered > overdue)
    changes = F.array(
        F.when(counts, change(placed, 1, 0, qty)), F.when(counts, change(delivered, -1, 0, -qty)),
        F.when(late, change(overdue, 0, 1, none)), F.when(late, change(delivered, 0, -1, none)))
    figures = ("open_lines", "overdue_lines", "open_units")
    per_customer = waiting.select("customer_id", F.inline(F.filter(changes, lambda c: c.day.isNotNull()))).groupBy(
        "customer_id", "day").agg(*[F.sum(c).alias(c) for c in figures])
    per_city = _with_label(per_customer, star.customers, "customer_id", "city").groupBy("city", "day").agg(
        *[F.sum(c).alias(c) for c in figures])
    by_day = Window.partitionBy("city").orderBy("day")
    running = per_city.select(
        "city", "day", F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
        *[F.sum(c).over(by_day).cast("long").alias(c) for c in figures])
    until = F.least(F.coalesce("until", last), last)
    return running.where((F.col("open_lines") > 0) & (F.col("day") <= until)).select(
        F.explode(F.sequence("day", until)).alias("day"), "city", *figures)


def otif_failure_causes(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the orders that would have been on time in full but for this one product."""
    lines = Star(spark, root).current_lines
    failed = F.col("otif") == 0
    orders = lines.groupBy("order_id").agg(
        F.count(F.when(failed, 1)).alias("failures"),
        *[F.max(F.when(failed, F.col(c))).alias(c) for c in ("product_id", "on_time", "in_full")])
    total = orders.agg(F.count("*")).scalar()
    own = lines.groupBy("product_id").agg(F.count("*").alias("lines"), F.count(F.when(failed, 1)).alias("failed_lines"))
    sole = orders.where("failures = 1").groupBy("product_id").agg(
        F.count("*").alias("sole_failures"), F.count(F.when(F.col("on_time") == 0, 1)).alias("sole_late"),
        F.count(F.when(F.col("in_full") == 0, 1)).alias("sole_short"))
    both = own.join(sole, "product_id", "left").na.fill(0, ["sole_failures", "sole_late", "sole_short"])
    return both.select("product_id", "lines", "failed_lines", "sole_failures", "sole_late", "sole_short",
                       pct(F.col("sole_failures"), total).alias("otif_gain_pct"))


def supplier_lead_time_by_city(spark: SparkSession, root: str) -> DataFrame:
    """How many days ahead deliveries are promised: a distribution per customer city and category."""
    star = Star(spark, root)
    lead = F.datediff("agreed_delivery_date", "order_placement_date")
    counted = star.current_lines.where(lead.isNotNull()).groupBy(
        "customer_id", "product_id", lead.alias("lead_days")).agg(F.count("*").alias("n"))
    counted = _with_label(counted, star.customers, "customer_id", "city").groupBy("city", "product_id", "lead_days").agg(
        F.sum("n").alias("n"))
    spread = _with_label(counted, star.products, "product_id", "category").groupBy("city", "category", "lead_days").agg(
        F.sum("n").alias("line_count"))
    group = Window.partitionBy("city", "category")
    return spread.select(
        "city", "category", "lead_days", "line_count",
        pct(F.sum("line_count").over(group.orderBy("lead_days")), F.sum("line_count").over(group)).alias("cumulative_pct"))


def lateness_by_delivery_load(spark: SparkSession, root: str) -> DataFrame:
    """Late lines by how busy a city's delivery day was, in percent of its usual number of lines."""
    star = Star(spark, root)
    per_customer = star.current_lines.where("agreed_delivery_date is not null").groupBy(
        "customer_id", "agreed_delivery_date").agg(
        F.count("*").alias("lines"), F.count(F.when(F.col("on_time") == 0, 1)).alias("late_lines"))
    days = _with_label(per_customer, star.customers, "customer_id", "city").groupBy("city", "agreed_delivery_date").agg(
        F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))
    city = Window.partitionBy("city")
    # 100 * lines / (all lines / days), rounded down to a multiple of 25
    band = F.call_function("div", F.col("lines") * 4 * F.count("*").over(city), F.sum("lines").over(city)) * 25
    return days.withColumn("load_band", band.cast("int")).groupBy("city", "load_band").agg(
        F.count("*").alias("days"), F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines")
    ).withColumn("late_pct", pct("late_lines", "lines"))


def products_short_together(spark: SparkSession, root: str) -> DataFrame:
    """How often two products of one order run short together, compared with chance.

    Each pair of products that share an order is one row; ``lift`` above 1 points
    to a shared supply problem.  Pairs are counted before they are shuffled, and a
    very large order is split between tasks like any skewed join key.
    """
    lines = Star(spark, root).current_lines.where("delivery_qty is not null").select(
        "order_id", "product_id", (F.col("in_full") == 0).cast("long").alias("short"))
    a, b = (lines.toDF("order_id", f"product_{side}", side) for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders"), F.sum("a").alias("a_short"), F.sum("b").alias("b_short"),
        F.sum(F.col("a") * F.col("b")).alias("both_short"))
    chance = F.col("a_short").cast("double") * F.col("b_short")
    return pairs.withColumn("lift", F.when(chance > 0, F.col("both_short").cast("double") * F.col("orders") / chance))
