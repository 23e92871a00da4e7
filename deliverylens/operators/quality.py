"""Data-quality operators: null profiles, key audits, validation with reasons.

Every audit is a distributed aggregate: tasks compute partial counts and a
single small exchange merges them.  Validation tags each row with the first
check it fails, so passing and failing rows come from one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.dates import parse_long_date, parse_short_date


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: ``total_rows`` and ``<col>_nulls`` per column.

    Empty strings are not NULL.  On an empty table every ``_nulls`` value is
    NULL (a sum over no rows), while ``total_rows`` is 0.
    """
    columns = columns or df.columns
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"{c}_nulls") for c in columns])


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition holds, else NULL."""
    reason = None
    for name, failed in checks:
        failed = F.coalesce(failed, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def order_line_failures(fact_order_lines: DataFrame) -> Column:
    """First failed check of a raw order line, in a fixed order."""
    def unreadable(c: str) -> Column:
        return F.col(c).isNotNull() & parse_long_date(c).isNull()
    return first_failure([
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_product_id", F.col("product_id").isNull()),
        ("bad_order_qty", F.col("order_qty").isNull() | (F.col("order_qty") <= 0)),
        ("bad_placement_date", parse_long_date("order_placement_date").isNull()),
        ("bad_agreed_date", parse_long_date("agreed_delivery_date").isNull()),
        ("bad_actual_date", unreadable("actual_delivery_date")),
        ("negative_delivery_qty", F.col("delivery_qty") < 0),
    ])


def order_rollup_failures(fact_orders_aggregate: DataFrame) -> Column:
    """First failed check of a raw order roll-up row, in a fixed order."""
    flags = [F.col(c) for c in ("on_time", "in_full", "otif")]
    any_null = flags[0].isNull() | flags[1].isNull() | flags[2].isNull()
    bad = ~flags[0].isin(0, 1) | ~flags[1].isin(0, 1) | ~flags[2].isin(0, 1)
    expected_otif = F.when((flags[0] == 1) & (flags[1] == 1), 1).otherwise(0)
    return first_failure([
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("bad_placement_date", parse_short_date("order_placement_date").isNull()),
        ("missing_flag", any_null),
        ("bad_flag", bad),
        ("inconsistent_otif", flags[2] != expected_otif),
    ])


def with_reason(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason)


def quarantine(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing, failing-with-reason) from one tagged projection."""
    tagged = with_reason(df, reason)
    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    failing = tagged.where(F.col("reason").isNotNull())
    return passing, failing


def duplicated_keys(df: DataFrame, key: Column | str) -> DataFrame:
    """Distinct non-null key values held by more than one row (one-row count)."""
    key = F.col(key) if isinstance(key, str) else key
    per_key = df.where(key.isNotNull()).groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count(F.when(F.col("n") > 1, 1)).alias("violations"))


def orphan_rows(fact: DataFrame, key: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose non-null key has no dimension row (one-row count).

    Facts are first counted per key value, so the anti-join compares distinct
    keys on both sides instead of every fact row.
    """
    dim_key = dim_key or key
    per_key = fact.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("k")).agg(
        F.count(F.lit(1)).alias("n"))
    keys = dim.where(F.col(dim_key).isNotNull()).select(F.col(dim_key).alias("k")).distinct()
    missing = per_key.join(keys, "k", "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))


def labelled(check_name: str, one_row: DataFrame) -> DataFrame:
    return one_row.select(F.lit(check_name).alias("check_name"),
                          F.col("violations").cast("long").alias("violations"))


def long_date_audit(fact_order_lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per long-date column: NULL text, unreadable text, weekday text contradicting the date."""
    aggs = []
    for c in columns:
        parsed = parse_long_date(c)
        stated = F.lower(F.regexp_replace(F.substring_index(F.col(c), ",", 1), r"^\s+|\s+$", ""))
        actual = F.lower(F.date_format(parsed, "EEEE"))
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
            F.count(F.when(F.col(c).isNotNull() & parsed.isNull(), 1)).alias(f"{c}__unreadable"),
            F.count(F.when(parsed.isNotNull() & (stated != actual), 1)).alias(f"{c}__weekday"),
        ]
    totals = fact_order_lines.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__null").alias("null_rows"),
                 F.col(f"{c}__unreadable").alias("unreadable_rows"),
                 F.col(f"{c}__weekday").alias("weekday_mismatch_rows"))
        for c in columns])
    return totals.select(F.inline(rows))
