"""Lateness risk of open order lines, learned from delivered lines.

Delivered current lines (those with an actual delivery date) teach the model:
the label is 1 when the line arrived after its agreed date.  The older ones give
the late rates below, the newer ones are the training set.
Features are the smoothed historical late rates of the line's customer, its
product category and its customer city (target encoding computed by grouped
aggregates, so each is one small table per key), the promised lead time in
days, the placement weekday and the log of the ordered quantity.  A
logistic regression (Spark MLlib, distributed L-BFGS) is fitted on the
delivered lines and scores every open line (no actual date yet) with a
lateness probability.  The feature table is checkpointed once, so the
iterative fit and the scoring never replay version resolution.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.labels import standard_label
from deliverylens.plans.star import Star
from deliverylens.sources.warehouse import cut_lineage

# Pseudo-count that pulls the late rate of a rarely seen key towards the overall rate.
SMOOTHING = 20.0
KEYS = {"customer_id": "customer_late_rate", "category": "category_late_rate", "city": "city_late_rate"}
FEATURES = [*KEYS.values(), "lead_days", "log_qty"]


def _features(lines: DataFrame) -> DataFrame:
    return lines.select(
        "*",
        F.coalesce(F.datediff("agreed_delivery_date", "order_placement_date"), F.lit(0))
        .cast("double").alias("lead_days"),
        F.log1p(F.greatest(F.coalesce(F.col("order_qty"), F.lit(0)), F.lit(0)).cast("double"))
        .alias("log_qty"),
        F.coalesce(F.dayofweek("order_placement_date"), F.lit(0)).alias("weekday"))


def _rates(history: DataFrame) -> dict[str, DataFrame]:
    """Late and all delivered lines per customer, category and city of ``history``."""
    return {key: cut_lineage(history.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("late").alias("late_n"), F.count("*").alias("seen"))) for key in KEYS}


def _encoded(lines: DataFrame, rates: dict[str, DataFrame], prior: float) -> DataFrame:
    """``lines`` with the smoothed late rates of their customer, category and city."""
    for key, name in KEYS.items():
        smoothed = (F.coalesce("late_n", F.lit(0)) + SMOOTHING * prior) / (F.coalesce("seen", F.lit(0)) + SMOOTHING)
        lines = lines.join(rates[key], key, "left").withColumn(name, smoothed.cast("double")).drop("late_n", "seen")
    return lines


def split_by_placement(delivered: DataFrame, older: float = 0.6) -> tuple[DataFrame, DataFrame]:
    """The older share of the lines by placement day, and the newer lines, which are never left empty."""
    day = F.coalesce(F.unix_date("order_placement_date"), F.lit(0))
    cut = delivered.agg(F.percentile_approx(day, older, 10_000)).first()[0]
    return delivered.where(day < F.lit(cut)), delivered.where(day >= F.lit(cut))


def scored_lines(lines: DataFrame, products: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(newer delivered lines with features and label, undelivered lines with features).

    The late rates that a delivered line gets come from older lines only, so its
    own outcome never tells on itself; those of open lines come from all delivered ones.
    """
    # ids that are listed twice get the first of their labels in alphabetical order
    categories = products.groupBy("product_id").agg(F.min(standard_label("category")).alias("category"))
    cities = customers.groupBy("customer_id").agg(F.min(standard_label("city")).alias("city"))
    # Every later step (prior, encodings, training, scoring) reads this table.
    lines = cut_lineage(_features(lines.join(categories, "product_id", "left").join(cities, "customer_id", "left")))
    delivered = lines.where(
        F.col("actual_delivery_date").isNotNull() & F.col("agreed_delivery_date").isNotNull()
    ).withColumn("late", (F.col("actual_delivery_date") > F.col("agreed_delivery_date")).cast("int"))
    # a delivered quantity without a readable date is a delivery too
    open_lines = lines.where(F.col("actual_delivery_date").isNull() & F.col("delivery_qty").isNull())
    older, newer = split_by_placement(delivered)
    encoded = [_encoded(rows, _rates(history), history.agg(F.avg("late")).first()[0] or 0.0)
               for rows, history in ((newer, older), (open_lines, delivered))]
    return encoded[0], encoded[1]


def late_risk_model(max_iter: int = 50) -> Pipeline:
    weekday = OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES + ["weekday_vec"], outputCol="features",
                                handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="late", maxIter=max_iter,
                               regParam=0.01)
    return Pipeline(stages=[weekday, assembler, model])


def late_delivery_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Open order lines with their predicted probability of arriving late, null before any line was delivered."""
    star = Star(spark, root)
    delivered, open_lines = scored_lines(star.current_lines, star.products, star.customers)
    columns = ["order_id", "product_id", "customer_id", "agreed_delivery_date"]
    if delivered.isEmpty():
        return open_lines.select(*columns, F.lit(None).cast("double").alias("late_probability"))
    scored = late_risk_model().fit(delivered).transform(open_lines)
    return scored.select(*columns, vector_to_array("probability")[1].alias("late_probability"))
