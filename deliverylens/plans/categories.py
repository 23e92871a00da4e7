"""Product-category reports over current order lines.

Lines are first reduced per ``product_id`` (or per customer and product when
a customer attribute is needed), so the join to the catalogue touches one
row per product instead of one per line.  Category labels group exactly as
stored: case and spacing variants stay apart (see ``standardize_product_labels``
to merge them), and a NULL category is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.metrics import as_pct, pct, pct_hundredths, scaled_ratio
from deliverylens.plans.star import Star
from deliverylens.sources.warehouse import cut_lineage


def _line_parts(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines and flag sums per key; current-line flags are never NULL."""
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("on_time").cast("long")).alias("on_time_lines"),
        F.sum(F.col("otif").cast("long")).alias("otif_lines"),
        F.sum("order_qty").alias("units"),
    )


def _by_category(star: Star) -> DataFrame:
    parts = _line_parts(star.current_lines, "product_id")
    joined = parts.join(star.products.select("product_id", "category"), "product_id")
    return joined.groupBy("category").agg(
        F.sum("lines").alias("lines"), F.sum("on_time_lines").alias("on_time_lines"),
        F.sum("otif_lines").alias("otif_lines"), F.sum("units").alias("units"))


def products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalogue products per category, ordered or not."""
    products = Star(spark, root).raw.dim_products
    return products.groupBy("category").agg(F.count_distinct("product_id").alias("unique_products"))


def otif_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Line OTIF rate per category, best first."""
    cats = _by_category(Star(spark, root))
    return cats.select("category", pct("otif_lines", "lines").alias("otif_performance")).orderBy(
        F.desc_nulls_last("otif_performance"), F.asc_nulls_last("category"))


def on_time_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Lines, on-time lines and line on-time rate per category."""
    cats = _by_category(Star(spark, root))
    return cats.select(
        "category", F.col("lines").alias("total_orders"),
        F.col("on_time_lines").alias("on_time_orders"),
        pct("on_time_lines", "lines").alias("on_time_percentage"))


def category_on_time_ranking(spark: SparkSession, root: str, more_than: int = 200) -> DataFrame:
    """Categories with more than ``more_than`` lines, ranked by line on-time rate."""
    cats = _by_category(Star(spark, root)).where(F.col("lines") > more_than)
    return cats.select(
        "category", pct("on_time_lines", "lines").alias("on_time_pct"),
        F.col("lines").alias("total_orders"),
    ).orderBy(F.desc_nulls_last("on_time_pct"), F.asc_nulls_last("category"))


def top_category_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    """The category with the largest ordered quantity; ties to the first label by code point."""
    cats = _by_category(Star(spark, root))
    return cats.orderBy(F.desc_nulls_last("units"), F.asc_nulls_last("category")).limit(1).select(
        "category", F.col("units").alias("total_qty"))


def category_otif_vs_target(spark: SparkSession, root: str) -> DataFrame:
    """Line OTIF per category against the line-weighted mean OTIF target of its customers.

    Lines join both the catalogue and the targets; the mean target counts the
    lines whose customer has a non-null OTIF target.
    """
    star = Star(spark, root)
    parts = star.current_lines.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("otif").cast("long")).alias("otif_lines"))
    with_target = parts.join(star.targets.select("customer_id", "otif_target_pct"), "customer_id")
    joined = with_target.join(star.products.select("product_id", "category"), "product_id")
    has_target = F.col("otif_target_pct").isNotNull()
    cats = joined.groupBy("category").agg(
        F.sum("lines").alias("lines"), F.sum("otif_lines").alias("otif_lines"),
        F.sum(F.when(has_target, F.col("lines") * F.col("otif_target_pct"))).alias("target_sum"),
        F.sum(F.when(has_target, F.col("lines"))).alias("target_lines"))
    otif_h = pct_hundredths("otif_lines", "lines")
    target_h = scaled_ratio("target_sum", "target_lines", 100)
    return cats.select(
        "category", as_pct(otif_h).alias("otif_pct"), as_pct(target_h).alias("target_pct"),
        as_pct(otif_h - target_h).alias("gap"))


def category_on_time_extremes(spark: SparkSession, root: str, as_of=None,
                              min_orders: int = 200) -> DataFrame:
    """Highest and lowest line on-time rate over the twelve months up to ``as_of``.

    Only categories with at least ``min_orders`` distinct orders in the window
    compete; ties go to the label first by code point.  ``as_of`` defaults to
    the latest placement date of current lines (a scalar subquery).
    """
    star = Star(spark, root)
    # Lines and on-time lines per (product, order, placement day): the only
    # input both the default as_of and the report need, checkpointed once.
    per_line_day = cut_lineage(star.current_lines.groupBy(
        "product_id", "order_id", "order_placement_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("on_time").cast("long")).alias("on_time_lines")))
    end = F.lit(as_of).cast("date") if as_of is not None else per_line_day.agg(
        F.max("order_placement_date")).scalar()
    recent = per_line_day.where((F.col("order_placement_date") > F.add_months(end, -12))
                                & (F.col("order_placement_date") <= end))
    per_product_order = recent.groupBy("product_id", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("on_time_lines").alias("on_time_lines"))
    joined = per_product_order.join(star.products.select("product_id", "category"), "product_id")
    per_order = joined.groupBy("category", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("on_time_lines").alias("on_time_lines"))
    cats = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("lines").alias("lines"),
        F.sum("on_time_lines").alias("on_time_lines"),
    ).where(F.col("total_orders") >= min_orders).select(
        "category", "total_orders", pct_hundredths("on_time_lines", "lines").alias("k"))
    null_last = F.col("category").isNull()
    best = F.min(F.struct((-F.col("k")).alias("o"), null_last.alias("n"),
                          F.col("category").alias("category"), F.col("k").alias("k"),
                          F.col("total_orders").alias("total_orders")))
    worst = F.min(F.struct(F.col("k").alias("o"), null_last.alias("n"),
                           F.col("category").alias("category"), F.col("k").alias("k"),
                           F.col("total_orders").alias("total_orders")))
    picked = cats.agg(best.alias("highest"), worst.alias("lowest"))
    rows = picked.select(F.explode(F.array(
        F.struct(F.lit("highest").alias("extreme"), F.col("highest").alias("pick")),
        F.struct(F.lit("lowest").alias("extreme"), F.col("lowest").alias("pick")),
    )).alias("r")).where(F.col("r.pick").isNotNull())
    return rows.select(
        F.col("r.extreme").alias("extreme"), F.col("r.pick.category").alias("category"),
        as_pct(F.col("r.pick.k")).alias("on_time_pct"),
        F.col("r.pick.total_orders").alias("total_orders"))


def city_category_otif(spark: SparkSession, root: str) -> DataFrame:
    """Line OTIF rate for every (customer city, product category) pair."""
    star = Star(spark, root)
    parts = star.current_lines.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("otif").cast("long")).alias("otif_lines"))
    joined = (parts.join(star.customers.select("customer_id", "city"), "customer_id")
              .join(star.products.select("product_id", "category"), "product_id"))
    pairs = joined.groupBy("city", "category").agg(
        F.sum("lines").alias("lines"), F.sum("otif_lines").alias("otif_lines"))
    return pairs.select("city", "category", "lines", pct("otif_lines", "lines").alias("otif_pct"))


def delay_distribution_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category, how many delivered lines arrived each number of days early or late."""
    star = Star(spark, root)
    delivered = star.current_lines.where(
        F.col("agreed_delivery_date").isNotNull() & F.col("actual_delivery_date").isNotNull())
    delays = delivered.groupBy(
        "product_id",
        F.datediff("actual_delivery_date", "agreed_delivery_date").alias("days_difference"),
    ).agg(F.count(F.lit(1)).alias("lines"))
    joined = delays.join(star.products.select("product_id", "category"), "product_id")
    return joined.groupBy("category", "days_difference").agg(
        F.sum("lines").alias("line_count"))
