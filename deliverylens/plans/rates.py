"""Additive building blocks for service-level rates.

A rate is ``pct(sum of the flag, number of non-null flags)``.  Both parts are
additive, so facts are first reduced to (sum, count) pairs at the grain of a
join key and only then joined to a dimension and re-aggregated.  That keeps
every dimension join small and lets partial aggregation absorb hot keys (one
customer may place a tenth of all orders).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deliverylens.functions.metrics import flag_count, flag_sum, pct, pct_hundredths

FLAGS = ("on_time", "in_full", "otif")


def flag_parts(flags=FLAGS) -> list[Column]:
    """Per-flag ``<f>_sum`` and ``<f>_n`` plus ``orders`` (row count)."""
    parts = [F.count(F.lit(1)).alias("orders")]
    for f in flags:
        parts += [flag_sum(f).alias(f"{f}_sum"), flag_count(f).alias(f"{f}_n")]
    return parts


def merge_parts(flags=FLAGS, weight: Column | None = None) -> list[Column]:
    """Re-aggregate parts produced by :func:`flag_parts`.

    ``weight`` multiplies every part (a pre-aggregated row joined to a
    dimension row stands for ``weight`` original rows).
    """
    def w(c: str) -> Column:
        return F.col(c) if weight is None else F.col(c) * weight
    parts = [F.sum(w("orders")).alias("orders")]
    for f in flags:
        parts += [F.sum(w(f"{f}_sum")).alias(f"{f}_sum"), F.sum(w(f"{f}_n")).alias(f"{f}_n")]
    return parts


def rate(flag: str) -> Column:
    """Published rate of ``flag`` from merged parts, as double."""
    return pct(F.col(f"{flag}_sum"), F.col(f"{flag}_n"))


def rate_hundredths(flag: str) -> Column:
    """Rate of ``flag`` from merged parts, in exact hundredths."""
    return pct_hundredths(F.col(f"{flag}_sum"), F.col(f"{flag}_n"))
