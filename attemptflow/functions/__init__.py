"""Column expressions and small value helpers used by every job."""

from attemptflow.functions.coercion import coerce_correctness, indicator, trim_blanks, true_count
from attemptflow.functions.dates import (
    as_date,
    date_text,
    monday_of,
    sunday_of,
    week_end,
    week_params,
    week_start,
)
from attemptflow.functions.timestamps import created_at_status, days_between, parse_created_at
from attemptflow.functions.truth import is_truthy

__all__ = [
    "as_date", "coerce_correctness", "created_at_status", "date_text", "days_between",
    "indicator", "is_truthy", "monday_of", "parse_created_at", "sunday_of", "trim_blanks",
    "true_count", "week_end", "week_params", "week_start",
]
