"""Exact percentages and rates.

Service levels are published with two decimals, rounded half away from zero.
Doing that in floating point misrounds ratios such as 23/160 (14.375 becomes
14.37), and Spark's decimal division trims the scale of large quotients, so
every ratio here is computed in integer arithmetic on ``decimal(38,0)``:

    hundredths = (2 * m * |n| + |d|) div (2 * |d|),   sign of n*d applied

which is ``round(m * n / d)`` exactly.  Comparisons against targets and
thresholds use those integers; conversion to ``double`` happens last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_ratio(num: Column | str, den: Column | str, factor: int) -> Column:
    """``round(factor * num / den)`` as a long, half away from zero.

    NULL when either side is NULL or ``den`` is 0.
    """
    n = _col(num).cast(_EXACT)
    d = _col(den).cast(_EXACT)
    magnitude = F.call_function(
        "div", F.abs(n) * F.lit(2 * factor) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed)


def pct_hundredths(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` in hundredths of a percent (an exact long)."""
    return scaled_ratio(num, den, 100 * 100)


def as_pct(hundredths: Column | str, places: int = 2) -> Column:
    """Turn an exact scaled long into the published ``double``."""
    return (_col(hundredths) / F.lit(float(10 ** places))).cast("double")


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half away from zero to 2 places, as double."""
    return as_pct(pct_hundredths(num, den))


def rounded_ratio(num: Column | str, den: Column | str, places: int = 2,
                  scale: int = 1) -> Column:
    """``round(scale * num / den, places)`` exactly, as double."""
    return as_pct(scaled_ratio(num, den, scale * 10 ** places), places)


def flag_sum(flag: Column | str) -> Column:
    """Sum of the non-null values of a 0/1 flag (NULL if all are NULL)."""
    return F.sum(_col(flag).cast("long"))


def flag_count(flag: Column | str) -> Column:
    """Number of non-null values of a flag, the denominator of its rate."""
    return F.count(_col(flag))


def gap_hundredths(pct_hundredths_col: Column | str, target: Column | str) -> Column:
    """Rounded percentage minus an integer target, in hundredths."""
    return _col(pct_hundredths_col) - _col(target).cast("long") * 100
