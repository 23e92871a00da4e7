"""Which customers are about to stop ordering, learned from how earlier ones behaved.

History is looked at from several days, one horizon apart, back from the day of
the forecast.  On each of them every customer active in the year before has a
standing: how often and how lately it ordered and how well it was served.
Whether it ordered again within the horizon is known for all but the last of
these days, and a logistic regression learns from that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.plans.star import Star
from deliverylens.sources.warehouse import cut_lineage

YEAR = 365
FLAGS = ["on_time", "in_full", "otif"]
FEATURES = ["log_year", "log_recent", "idle", *FLAGS]


def standings(orders: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """One row per customer and day looked at: its ordering habits, service levels and whether it then lapsed.

    ``back`` counts horizons before ``as_of``; where it is 0 nothing is known yet
    of ``lapsed``.  Orders are summed per customer and day before they are dealt
    to the days that look back on them, so a very busy customer stays small.
    """
    age = F.datediff(F.lit(as_of), "order_placement_date")
    daily = orders.where((age >= 0) & F.col("customer_id").isNotNull()).groupBy("customer_id", age.alias("age")).agg(
        F.count("*").alias("orders"), *[F.sum(f).alias(f) for f in FLAGS], *[F.count(f).alias(f"{f}_n") for f in FLAGS])
    first = F.greatest(F.lit(0), F.ceil((F.col("age") - YEAR + 1) / horizon)).cast("int")
    last = F.floor(F.col("age") / horizon).cast("int") + 1
    seen = daily.withColumn("back", F.explode(F.sequence(first, last))).withColumn(
        "days", F.col("age") - F.col("back") * horizon)  # below 0: ordered after the day looked at
    past = F.col("days") >= 0

    def level(flag: str):
        # one average order more keeps customers with few orders near the middle
        return (F.coalesce(F.sum(F.when(past, F.col(flag))), F.lit(0)) + 0.5) / (F.sum(F.when(past, F.col(f"{flag}_n"))) + 1)

    return seen.groupBy("customer_id", "back").agg(
        F.min(F.when(past, F.col("days"))).alias("days"),
        F.log1p(F.sum(F.when(past, F.col("orders")))).alias("log_year"),
        F.log1p(F.sum(F.when(past & (F.col("days") < horizon), F.col("orders")).otherwise(0))).alias("log_recent"),
        *[level(f).alias(f) for f in FLAGS],
        F.min(past.cast("int")).cast("double").alias("lapsed"),
    ).where("days is not null").withColumn("idle", F.col("days") / horizon)


def lapse_risks(orders: DataFrame, as_of: dt.date | None = None, horizon: int = 90) -> DataFrame:
    """Customers of the last year with the probability that they place no order in the next ``horizon`` days.

    Orders without customer or placement date, and those after ``as_of`` (default:
    the latest placement date), don't count.  Where history holds no lapse, or
    nothing but lapses, all customers get the same risk, near what was seen; without
    any history it is one half.
    """
    as_of = as_of or orders.agg(F.max("order_placement_date")).first()[0] or dt.date.today()
    known = cut_lineage(standings(orders, as_of, horizon))
    now = known.where("back = 0")
    examples = known.where("back > 0")
    n, lapses = examples.agg(F.count("*"), F.coalesce(F.sum("lapsed"), F.lit(0.0))).first()
    if 0 < lapses < n:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LogisticRegression(labelCol="lapsed", regParam=1e-3).fit(assembler.transform(examples))
        now = model.transform(assembler.transform(now))
        risk = vector_to_array("probability")[1]
    else:
        risk = F.lit((lapses + 0.5) / (n + 1))
    return now.select("customer_id", F.date_sub(F.lit(as_of), F.col("days")).alias("last_order_date"),
                      risk.alias("lapse_risk"))


def customer_lapse_risk(spark: SparkSession, root: str) -> DataFrame:
    """Lapse risk of every customer of the last year, as of the latest order."""
    return lapse_risks(Star(spark, root).current_orders)
