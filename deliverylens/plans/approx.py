"""Estimates with stated error bounds, built on Spark's mergeable sketches.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, comfortably inside a 5% per-row bound;
* quantiles use ``percentile_approx`` with accuracy 10,000 (rank error about
  0.01% of n, inside a 1% rank bound);
* top products by units are computed exactly: a per-product sum is a small
  mergeable aggregate, so no approximation is needed for the stated bound.

All sketches are partial aggregates: each task builds one per group and the
shuffle moves sketches, not rows, so a customer with a tenth of all orders
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.operators.rollup import order_totals
from deliverylens.plans.star import Star

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Current orders and estimated distinct ordering customers per calendar month."""
    orders = Star(spark, root).current_orders.where(F.col("order_placement_date").isNotNull())
    return orders.groupBy(F.trunc("order_placement_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("est_customers"))


def approx_distinct_products_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Current lines and estimated distinct products per customer."""
    lines = Star(spark, root).current_lines.where(F.col("customer_id").isNotNull())
    return lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("product_id", DISTINCT_RSD).alias("est_products"))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile delivery delay (days) per category."""
    star = Star(spark, root)
    delivered = star.current_lines.where(
        F.col("agreed_delivery_date").isNotNull() & F.col("actual_delivery_date").isNotNull()
    ).select("product_id",
             F.datediff("actual_delivery_date", "agreed_delivery_date").alias("delay"))
    joined = delivered.join(star.products.select("product_id", "category"), "product_id")
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_cat = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("delivered_lines"), q.alias("q"))
    return per_cat.select(
        "category", "delivered_lines",
        F.col("q")[0].cast("int").alias("p50_delay"),
        F.col("q")[1].cast("int").alias("p90_delay"),
        F.col("q")[2].cast("int").alias("p99_delay"))


def approx_order_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile order size in units per customer."""
    orders = order_totals(Star(spark, root).current_lines).where(F.col("customer_id").isNotNull())
    q = F.percentile_approx("order_units", [0.5, 0.95], QUANTILE_ACCURACY)
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return per_customer.select(
        "customer_id", "orders",
        F.col("q")[0].cast("long").alias("p50_units"),
        F.col("q")[1].cast("long").alias("p95_units"))


def approx_top_products_by_units(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the most ordered units (exact totals, ties by product id)."""
    lines = Star(spark, root).current_lines
    totals = lines.groupBy("product_id").agg(F.sum("order_qty").alias("est_units"))
    return totals.where(F.col("est_units").isNotNull()).orderBy(
        F.desc("est_units"), F.asc("product_id")).limit(k)
