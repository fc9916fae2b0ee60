"""Turning the API's loosely typed ``is_correct`` into a boolean.

A load stores each record's value on its own, never looking at other records
of the batch:

* JSON ``true``/``false`` stay as they are;
* a number is true when it is not zero;
* text is trimmed; numeric text is true when not zero, otherwise 'true' and
  'false' in any letter case, otherwise any non-empty text is true and the
  empty text false;
* JSON ``null`` or a missing key gives ``null_as`` (true by default: an
  ungraded attempt counts as passed, as the weekly reports have always done).

Records are parsed with every value kept as its JSON text, so JSON booleans
and numbers arrive as 'true', '0', '1.0' and the same text rules cover all
three kinds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Text that reads as a number; a cast alone would also take suffixes such as 0f.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def trim_blanks(c: Column) -> Column:
    """Strip leading and trailing white space (blanks, tabs, line ends)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def coerce_correctness(text: Column | str, null_as: bool = True) -> Column:
    """Boolean value of one ``is_correct`` JSON value given as text."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = trim_blanks(text)
    number = F.when(trimmed.rlike(NUMBER), trimmed.try_cast("double"))
    lowered = F.lower(trimmed)
    return (
        F.when(text.isNull(), F.lit(null_as))
        .when(number.isNotNull(), number != 0)
        .when(lowered == "true", F.lit(True))
        .when(lowered == "false", F.lit(False))
        .otherwise(trimmed != "")
    )


def indicator(flag: Column | str) -> Column:
    """1.0 when true, 0.0 when false or NULL, as a double.

    Averaging it gives the share of true rows over all rows, NULL counting in
    the denominator as not true.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.when(flag, F.lit(1.0)).otherwise(F.lit(0.0))


def true_count(flag: Column | str) -> Column:
    """Aggregate: number of rows where the flag is true."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.count(F.when(flag, F.lit(1)))
