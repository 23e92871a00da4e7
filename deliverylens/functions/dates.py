"""Date parsing and calendar labels as pure Spark column expressions.

The source systems export dates as text in two shapes:

* short dates such as ``07-Mar-23`` (dimension calendar, order roll-up feed);
* long dates such as ``Friday, March 3, 2023`` (order line extracts).

Both parsers are strict: anything that is not exactly the documented shape,
or names an impossible day (``February 30``), yields NULL instead of failing,
so one bad row never stops a job.  Everything stays inside the JVM
(regular expressions, ``try_to_date``), so the expressions join whole-stage
code generation and run before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations and names, in calendar order (January first).
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]

# Two-digit years below this pivot belong to the 2000s, the rest to the 1900s.
CENTURY_PIVOT = 70

# Whole-value shapes: optional surrounding white space, then the date itself.
_SHORT_DATE = r"^\s*(\d{1,2}-[A-Za-z]{3}-\d{2})\s*$"
_LONG_DATE_BODY = r"^[^,]*,\s*([A-Za-z]+\s+\d{1,2},\s+\d{4})\s*$"


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_short_date(col: Column | str) -> Column:
    """Read trimmed ``d-Mmm-yy`` / ``dd-Mmm-yy`` text as a DATE.

    The month abbreviation may be in any case.  Years 00-69 map to 20yy and
    70-99 to 19yy.  Any other shape, or an impossible day, gives NULL.  One
    anchored regular expression checks the shape; Spark's strict,
    case-insensitive date parser does the rest.
    """
    col = F.col(col) if isinstance(col, str) else col
    core = F.regexp_extract(col, _SHORT_DATE, 1)
    parsed = F.try_to_date(core, "d-MMM-yy")
    # The two-digit pattern reads 00-99 as 2000-2099; move 70-99 back a century.
    return F.when(F.year(parsed) >= 2000 + CENTURY_PIVOT, F.add_months(parsed, -1200)).otherwise(parsed)


def parse_long_date(col: Column | str) -> Column:
    """Read ``Weekday, Month d, yyyy`` text as a DATE.

    Only the part after the first comma is read: an English month name in
    any case, the day and a four-digit year, white space runs read as one.
    The weekday text is ignored.  Any other shape, or an impossible day,
    gives NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    body = F.regexp_extract(col, _LONG_DATE_BODY, 1)
    single_spaced = F.regexp_replace(body, r"\s+", " ")
    return F.try_to_date(single_spaced, "MMMM d, yyyy")


def weekday_text(col: Column | str) -> Column:
    """The weekday label of a long date: text before the first comma, trimmed.

    The whole trimmed text when there is no comma; NULL stays NULL.  The label
    is copied as the source wrote it, never recomputed from the date.
    """
    col = F.col(col) if isinstance(col, str) else col
    return strip_text(F.substring_index(col, ",", 1))


def week_number(date: Column | str) -> Column:
    """Week of the year with Sunday-start weeks; week 1 holds 1 January.

    ``(day of year + weekday of 1 January - 2) div 7 + 1`` with Sunday as
    weekday 1, so values run 1..54.  ISO ``weekofyear`` differs and is not used.
    """
    date = F.col(date) if isinstance(date, str) else date
    jan_first_weekday = F.dayofweek(F.trunc(date, "year"))
    return (F.floor((F.dayofyear(date) + jan_first_weekday - 2) / 7) + 1).cast("int")


def week_label(date: Column | str) -> Column:
    """``W n`` week label, unpadded, as the calendar dimension stores it."""
    return F.concat(F.lit("W "), week_number(date).cast("string"))


def week_label_number(label: Column | str) -> Column:
    """The number inside a ``W n`` label, for sorting labels numerically."""
    label = F.col(label) if isinstance(label, str) else label
    return F.regexp_extract(label, r"(\d+)", 1).try_cast("int")


def sunday_week_start(date: Column | str) -> Column:
    """The Sunday on or before the date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_sub(date, F.dayofweek(date) - 1)
