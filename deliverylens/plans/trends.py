"""How service levels develop: as known over time, against a customer's own past, and what follows from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.functions.metrics import pct, rounded_ratio
from deliverylens.operators.current import latest_versions, typed_orders
from deliverylens.operators.merging import landing_day
from deliverylens.plans.dispatch import agreed_labels
from deliverylens.plans.rates import FLAGS, flag_parts, rate, rate_hundredths
from deliverylens.plans.star import Star

TARGETS = {"on_time": "ontime_target_pct", "in_full": "infull_target_pct", "otif": "otif_target_pct"}


def service_levels_as_known(spark: SparkSession, root: str) -> DataFrame:
    """The monthly service levels as they stood at the end of every month in which orders landed.

    The feed is read once.  A version of an order counts from the month in which
    it landed until a newer one landed; each month only stores what changed, and
    running sums over those changes give the levels known at its end.
    """
    raw = Star(spark, root).raw.fact_orders_aggregate
    month = F.trunc(landing_day("load_ts"), "month")
    known = raw.select(month.alias("known_month")).distinct()
    versions = latest_versions(typed_orders(raw).withColumn("known_month", month), ["order_id", "known_month"])
    # a version of an earlier month never replaces a newer one, as load_ts decides both
    by_order = Window.partitionBy("order_id").orderBy("known_month")
    state = F.struct(F.trunc("order_placement_date", "month").alias("month_start"), *FLAGS)
    steps = versions.select("known_month", state.alias("new"), F.lag(state).over(by_order).alias("old"))

    def share(version: str, sign: int):
        flags = [F.col(f"{version}.{flag}") for flag in FLAGS]
        parts = [p for f, v in zip(FLAGS, flags) for p in (
            (F.coalesce(v, F.lit(0)) * sign).alias(f"{f}_sum"), (v.isNotNull().cast("int") * sign).alias(f"{f}_n"))]
        return F.struct(F.col(f"{version}.month_start").alias("month_start"), F.lit(sign).alias("orders"), *parts)

    figures = ["orders", *(f"{f}_{part}" for f in FLAGS for part in ("sum", "n"))]
    changes = steps.select("known_month", F.inline(F.array(share("new", 1), share("old", -1)))).where(
        "month_start is not null").groupBy("month_start", "known_month").agg(*[F.sum(c).alias(c) for c in figures])
    by_month = Window.partitionBy("month_start").orderBy("known_month")
    last = known.agg(F.max("known_month")).scalar()
    until = F.coalesce(F.add_months(F.lead("known_month").over(by_month), -1), last)
    running = changes.select("month_start", "known_month", until.alias("until"), *[F.sum(c).over(by_month).alias(c) for c in figures])
    levels = running.where("orders > 0").withColumn(
        "known_month", F.explode(F.sequence("known_month", "until", F.expr("interval 1 month"))))
    return levels.join(known, "known_month", "left_semi").select(
        "known_month", "month_start", F.col("orders").alias("total_orders"),
        rate("on_time").alias("ot_pct"), rate("in_full").alias("if_pct"), rate("otif").alias("otif_pct"))


def otif_control_chart(spark: SparkSession, root: str, sigmas: float = 3) -> DataFrame:
    """Each customer's monthly OTIF against the level of its earlier months.

    ``alert`` marks months that lie more than ``sigmas`` standard errors below it.
    """
    orders = Star(spark, root).current_orders.where("order_placement_date is not null and otif in (0, 1)")
    monthly = orders.groupBy("customer_id", F.trunc("order_placement_date", "month").alias("month_start")).agg(
        F.count("*").alias("n"), F.sum("otif").alias("good"))
    earlier = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    chart = monthly.select("*", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("m"), F.sum("good").over(earlier).alias("earlier_good"))
    chart = chart.withColumns({
        "otif_pct": pct("good", "n"), "earlier_pct": pct("earlier_good", "m"),
        "q": pct(F.col("good") + F.col("earlier_good"), F.col("n") + F.col("m"))})
    spread = F.sqrt(F.col("q") * (100 - F.col("q")) * (1 / F.col("n") + F.try_divide(F.lit(1), "m")))
    limit = F.when(F.col("m") > 0, F.greatest(F.lit(0.0), F.round(F.col("earlier_pct") - sigmas * spread, 2)))
    return chart.withColumn("lower_limit_pct", limit).select(
        "customer_id", "month_start", F.col("n").alias("total_orders"), "otif_pct", F.col("m").alias("earlier_orders"),
        "earlier_pct", "lower_limit_pct", F.coalesce(F.col("otif_pct") < F.col("lower_limit_pct"), F.lit(False)).alias("alert"))


def retention_by_service_level(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """What customers of each service level ordered in the year after they received it.

    Customers are put into bands of ten percentage points by the rates of their
    orders of the year before last; ``as_of`` ends the last year (default: the
    latest placement date).
    """
    orders = Star(spark, root).current_orders
    end = F.lit(as_of) if as_of else orders.agg(F.max("order_placement_date")).scalar()
    day = F.col("order_placement_date")
    recent = (day > F.add_months(end, -12)) & (day <= end)
    prior = (day > F.add_months(end, -24)) & (day <= F.add_months(end, -12))
    parts = [F.count(F.when(prior, 1)).alias("prior"), F.count(F.when(recent, 1)).alias("recent")]
    for flag in FLAGS:
        parts += [F.sum(F.when(prior, F.col(flag))).alias(f"{flag}_sum"), F.count(F.when(prior, F.col(flag))).alias(f"{flag}_n")]
    customers = orders.where(recent | prior).groupBy("customer_id").agg(*parts).where("prior > 0")
    bands = F.array(*[F.struct(F.lit(flag).alias("measure"), (F.floor(rate_hundredths(flag) / 1000) * 10).cast("int").alias("band"))
                      for flag in FLAGS])
    return customers.select("prior", "recent", F.inline(bands)).groupBy("measure", "band").agg(
        F.count("*").alias("customers"), F.count(F.when(F.col("recent") == 0, 1)).alias("lapsed_customers"),
        F.sum("prior").alias("prior_orders"), F.sum("recent").alias("recent_orders")
    ).withColumn("retained_pct", pct("recent_orders", "prior_orders"))


def target_attainment_by_chain(spark: SparkSession, root: str) -> DataFrame:
    """Per year and customer chain, the share of customers that met their targets, with the chains' rank."""
    star = Star(spark, root)
    orders = star.current_orders.where("order_placement_date is not null")
    yearly = orders.groupBy(F.year("order_placement_date").alias("year"), "customer_id").agg(*flag_parts())
    chains = agreed_labels(star.customers, "customer_id", "customer_name").withColumnRenamed("customer_name", "chain_name")
    targets = star.targets.groupBy("customer_id").agg(*[F.max(t).alias(t) for t in TARGETS.values()])
    judged = yearly.join(chains, "customer_id").join(targets, "customer_id", "left")
    figures = [F.count("*").alias("customers")]
    for flag, target in TARGETS.items():
        gap = rate_hundredths(flag) - F.col(target) * 100
        figures += [F.count(F.when(gap >= 0, 1)).alias(f"{flag}_met"), F.count(gap).alias(f"{flag}_judged")]
    gap = rate_hundredths("otif") - F.col("otif_target_pct") * 100
    per_chain = judged.groupBy("year", "chain_name").agg(*figures, F.sum(gap).alias("gap")).select(
        "year", "chain_name", "customers", *[pct(f"{flag}_met", f"{flag}_judged").alias(name) for flag, name in zip(
            TARGETS, ("ot_attained_pct", "if_attained_pct", "otif_attained_pct"))],
        rounded_ratio("gap", F.col("otif_judged") * 100).alias("otif_gap"))
    best = Window.partitionBy("year").orderBy(F.desc_nulls_last("otif_attained_pct"), F.desc_nulls_last("otif_gap"))
    return per_chain.withColumn("chain_rank", F.rank().over(best))
