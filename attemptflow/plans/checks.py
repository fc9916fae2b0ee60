"""Readiness checks: ordered SQL probes that must all pass before publishing.

A check passes when the first cell of its first row is truthy (see
``functions.truth``); a query error counts as not ready. Checks run in
position order and stop at the first failure. Each check is a ``limit(1)``
query, so only one row per check reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from attemptflow.functions.dates import week_params
from attemptflow.functions.truth import is_truthy

RESULT_SCHEMA = "position int, check_name string, passed boolean, reason string"


def run_checks(spark: SparkSession, checks: list[tuple[int, str, str]], ds: str | dt.date
               ) -> tuple[bool, list[tuple[int, str, bool, str]]]:
    """Evaluate (position, name, sql) checks in order; returns (ready, rows run)."""
    params = week_params(ds)
    rows = []
    for position, name, sql in sorted(checks, key=lambda c: c[0]):
        try:
            first = spark.sql(sql, args=params).limit(1).collect()
        except Exception:
            rows.append((position, name, False, "error"))
            return False, rows
        if not first:
            rows.append((position, name, False, "no rows"))
            return False, rows
        if not is_truthy(first[0][0]):
            rows.append((position, name, False, "falsy value"))
            return False, rows
        rows.append((position, name, True, "ok"))
    return True, rows


def readiness_checks(spark: SparkSession, check_table: DataFrame, check_set: str,
                     ds: str | dt.date) -> tuple[bool, DataFrame]:
    """Run one set of the stored checks; returns (ready, one row per check run)."""
    checks = [(r.position, r.check_name, r.sql_text) for r in
              check_table.where(check_table.check_set == check_set)
              .select("position", "check_name", "sql_text").distinct().collect()]
    ready, rows = run_checks(spark, checks, ds)
    return ready, spark.createDataFrame(rows, RESULT_SCHEMA)
