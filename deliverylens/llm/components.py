"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.llm.corpus import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, root.

    ``links`` has two columns of node ids, in any order and with repeats.
    Every round hangs each node's larger neighbours, then its smaller ones, on
    the smallest neighbour, which shortens long chains by half or more.  A node
    with millions of links costs no more than its links do: minima are combined
    before any shuffle.
    """
    a, b = links.columns
    edges = written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where("u <> v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u")
        edges = written(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
            .union(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
