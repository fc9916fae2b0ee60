"""Parsing the API's ``created_at`` text.

Accepted: 'YYYY-MM-DD HH:MM:SS' with a blank or 'T' between date and time and
an optional fraction of one to six digits, a valid calendar date and time, no
zone and no surrounding blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted created_at text; calendar validity is checked by the cast.
CREATED_AT_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_created_at(text: Column | str) -> Column:
    """The timestamp (no zone, microseconds) or NULL when the text is not accepted."""
    text = F.col(text) if isinstance(text, str) else text
    normalized = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(CREATED_AT_PATTERN), normalized.try_cast("timestamp_ntz"))


def created_at_status(text: Column | str) -> Column:
    """'ok' when parsed, 'missing' for absent, NULL or empty text, else 'invalid'."""
    text = F.col(text) if isinstance(text, str) else text
    return (
        F.when(text.isNull() | (text == ""), F.lit("missing"))
        .when(parse_created_at(text).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def days_between(start_date: Column | str, ts: Column | str) -> Column:
    """Whole days from a date to the date of a timestamp (negative when earlier)."""
    return F.datediff(F.to_date(ts), F.to_date(start_date))
