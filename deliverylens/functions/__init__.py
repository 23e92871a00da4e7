"""Column expressions shared by every job: date parsing, rates, labels."""

from deliverylens.functions.dates import (
    parse_long_date,
    parse_short_date,
    sunday_week_start,
    week_label,
    week_number,
    weekday_text,
)
from deliverylens.functions.labels import standard_label
from deliverylens.functions.metrics import (
    as_pct,
    flag_count,
    flag_sum,
    pct,
    rounded_ratio,
    scaled_ratio,
)

__all__ = [
    "as_pct",
    "flag_count",
    "flag_sum",
    "parse_long_date",
    "parse_short_date",
    "pct",
    "rounded_ratio",
    "scaled_ratio",
    "standard_label",
    "sunday_week_start",
    "week_label",
    "week_number",
    "weekday_text",
]
