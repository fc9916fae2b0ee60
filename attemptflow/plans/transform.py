"""Running user-supplied Spark SQL for its effect on tables.

The text comes inline or from a ``.sql`` file on any file system Spark can
read. Several statements run as one SQL script (``BEGIN ... END``), with the
named parameters ``:ds``, ``:week_start`` and ``:week_end`` bound to the run
date and its week. A script is not atomic: each statement commits on its own.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

from attemptflow.functions.dates import week_params
from attemptflow.session import sql_conf

# A transform that rebuilds the summary row of the run's week from the raw
# table; with dynamic partition overwrite only that period is replaced, and an
# empty week changes nothing.
WEEK_SUMMARY_SCRIPT = """
INSERT OVERWRITE TABLE agg_stats PARTITION (period)
SELECT CAST(count(*) AS INT) AS total_attempts,
       avg(CASE WHEN is_correct THEN 1.0D ELSE 0.0D END) AS correct_ratio,
       localtimestamp() AS last_updated,
       upload_period AS period
FROM raw_stats
WHERE upload_period = :week_start
GROUP BY upload_period
"""


def read_sql_text(spark: SparkSession, path: str) -> str:
    """The whole text of a SQL file, read through Spark's file systems."""
    rows = spark.read.text(path, wholetext=True).collect()
    return "".join(r.value for r in rows)


# Comments, quoted text or names, and single characters other than blanks.
_SQL_TOKEN = re.compile(r"""--[^\n]*|/\*.*?\*/|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|\S""", re.DOTALL)


def as_script(sql: str) -> str:
    """Wrap statements in a SQL script block unless they already form one.

    Comments and semicolons after the last statement are left out, as are comments before the first.
    """
    code = [t.span() for t in _SQL_TOKEN.finditer(sql) if not t[0].startswith(("--", "/*"))]
    while code and sql[slice(*code[-1])] == ";":
        code.pop()
    if not code:
        raise ValueError("the SQL text has no statement")
    body = sql[code[0][0]:code[-1][1]]
    return body if re.match(r"(?i)begin\b", body) else f"BEGIN\n{body};\nEND"


def sql_transform(spark: SparkSession, sql: str | None = None, path: str | None = None,
                  ds: str | dt.date | None = None) -> DataFrame:
    """Run a SQL script for its side effects; returns the last statement's result.

    Runs with dynamic partition overwrite, so ``INSERT OVERWRITE`` replaces
    only the partitions the statement writes, never a whole table.
    """
    if (sql is None) == (path is None):
        raise ValueError("give exactly one of sql or path")
    text = sql if sql is not None else read_sql_text(spark, path)
    args = week_params(ds) if ds is not None else {}
    with sql_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        return spark.sql(as_script(text), args=args)
