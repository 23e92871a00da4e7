"""Jobs that store cleaned tables and return them: typed calendar, targets, lines, roll-up, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deliverylens.operators import cleaning as ops
from deliverylens.plans.star import Star
from deliverylens.sources.warehouse import store
from deliverylens.sources.tables import RawTables


def clean_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar with typed date, month number and week label; fails on bad rows."""
    return store("calendar", ops.clean_calendar(RawTables(spark, root).dim_date))


def clean_targets(spark: SparkSession, root: str) -> DataFrame:
    """Customer targets with checked names and types, every row kept."""
    return store("targets", ops.clean_targets(RawTables(spark, root).dim_targets_orders))


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed order line with weekday labels and typed dates."""
    return store("order_lines", ops.clean_order_lines(RawTables(spark, root).fact_order_lines))


def clean_orders_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Every roll-up feed row with a typed placement date."""
    return store("orders_aggregate", ops.clean_orders_aggregate(RawTables(spark, root).fact_orders_aggregate))


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every reported order."""
    return Star(spark, root).current_orders


def standardize_product_labels(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows with canonical product names and categories."""
    return ops.standardize_product_labels(RawTables(spark, root).dim_products)


def standardize_customer_labels(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows with canonical chain names and cities."""
    return ops.standardize_customer_labels(RawTables(spark, root).dim_customers)
