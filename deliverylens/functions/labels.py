"""Canonical spelling for categorical text (chains, cities, categories)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deliverylens.functions.dates import strip_text


def standard_label(col: Column | str) -> Column:
    """Trim, make white space runs one space, capitalise every word.

    Each space-separated word gets an upper-case first letter and lower-case
    rest, so ``' dairy'``, ``'DAIRY '`` and ``'Dairy'`` all become ``'Dairy'``
    and ``'Personal  Care'`` becomes ``'Personal Care'``.  NULL stays NULL.
    Applying it twice changes nothing.
    """
    col = F.col(col) if isinstance(col, str) else col
    single_spaced = F.regexp_replace(strip_text(col), r"\s+", " ")
    return F.initcap(single_spaced)
