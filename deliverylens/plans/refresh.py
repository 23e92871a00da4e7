"""Keeping the lasting tables up to date: the daily load that all reports read from."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.operators.merging import ORDER_LINES, ORDERS, Feed, FeedTables
from deliverylens.sources.commits import changed_between, landed_files
from deliverylens.sources.tables import conform, table_path
from deliverylens.sources.warehouse import shared_root


def refreshed(spark: SparkSession, root: str, feed: Feed) -> FeedTables:
    """The lasting tables of ``feed``, after taking in what landed in ``root`` since the last run.

    Only new files are read, and none if nothing landed.  A feed that lost or
    replaced files it had before, such as a table stored as one file, is taken in
    from the start.
    """
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    tables = FeedTables(spark, f"{shared_root(spark)}/feeds/{feed.name}/{source}", feed)
    path = table_path(root, feed.table)
    while True:
        taken = tables.record.get("taken")
        files = landed_files(spark, path, taken and taken["changed"])
        if files["all"] == taken:
            return tables
        grown = taken is not None and files["known"] == taken
        rows = changed_between(spark.read.parquet(path), taken["changed"] if grown else None, files["all"]["changed"])
        tables.take(conform(rows, feed.table), files["all"], afresh=not grown)


def daily_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Take landed extracts into the lasting tables and return the landing log.

    One row per UTC day on which rows of either feed landed: all rows, those set
    aside by validation, and the lines or orders seen for the first time or again.
    """
    def log(feed: Feed, rows: str, name: str) -> DataFrame:
        return refreshed(spark, root, feed).landings().select(
            "landing_date", F.col("rows").alias(rows), F.col("quarantined").alias(f"quarantined_{name}"),
            F.col("new").alias(f"new_{name}"), F.col("resent").alias(f"resent_{name}"))

    both = log(ORDER_LINES, "line_rows", "lines").join(log(ORDERS, "order_rows", "orders"), "landing_date", "full")
    return both.select("landing_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in both.columns[1:]])
