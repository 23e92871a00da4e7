"""The star schema a report reads: raw tables plus their derived current forms.

Reports never read the raw facts directly: the order feed and the line
extracts carry repeats and superseded versions, so every report starts from
the stored current state of each order or line (see ``plans.refresh``).  A
``Star`` first takes in what has landed since the last run, if anything, and
only for the feed that a report needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deliverylens.operators.cleaning import clean_calendar, clean_targets
from deliverylens.operators.merging import ORDER_LINES, ORDERS, FeedTables
from deliverylens.operators.rollup import rollup_orders
from deliverylens.plans.refresh import refreshed
from deliverylens.sources.tables import RawTables


class Star:
    """Lazily derived tables of one source folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = RawTables(spark, root)

    @cached_property
    def order_tables(self) -> FeedTables:
        """The lasting tables of the order roll-up feed."""
        return refreshed(self.spark, self.root, ORDERS)

    @cached_property
    def line_tables(self) -> FeedTables:
        """The lasting tables of the line extracts."""
        return refreshed(self.spark, self.root, ORDER_LINES)

    @cached_property
    def current_orders(self) -> DataFrame:
        return self.order_tables.current()

    @cached_property
    def current_lines(self) -> DataFrame:
        return self.line_tables.current()

    @cached_property
    def rolled_up_orders(self) -> DataFrame:
        return rollup_orders(self.current_lines)

    @cached_property
    def calendar(self) -> DataFrame:
        """The clean calendar."""
        return clean_calendar(self.raw.dim_date)

    @cached_property
    def products(self) -> DataFrame:
        """The product catalogue."""
        return self.raw.dim_products

    @property
    def customers(self) -> DataFrame:
        return self.raw.dim_customers

    @cached_property
    def targets(self) -> DataFrame:
        return clean_targets(self.raw.dim_targets_orders)
