"""Column expressions shared by the operators: text, calendar, labels and statistics."""

from tidemark.functions.text import normalise
from tidemark.functions.dates import (
    day_lag,
    hour_lag,
    month_lag,
    month_start,
    quarter_start,
    week_start,
)

__all__ = [
    "normalise",
    "day_lag",
    "hour_lag",
    "month_lag",
    "month_start",
    "quarter_start",
    "week_start",
]
