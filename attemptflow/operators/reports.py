"""The reports kept by the attempts store.

Each function takes the raw attempts (``raw_stats`` rows) and returns the
report as a DataFrame. Week filters compare the partition column with a
literal Monday, so the Parquet scan reads only that week's partition; the
aggregates run as a partial (map-side) and a final hash aggregate, which also
absorbs a learner or type that holds a large share of the rows.

Groups are compared exactly (case and blanks matter) and a NULL key forms a
group of its own; the table writers reject such rows before writing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attemptflow.functions.coercion import indicator, true_count
from attemptflow.functions.dates import as_date, clock_column, monday_of


def in_week(ds: str | dt.date) -> Column:
    """Rows loaded under the week of ``ds``."""
    return F.col("upload_period") == F.lit(monday_of(ds))


def correct_ratio() -> Column:
    """Share of rows with is_correct true over all rows, NULL counting as not true."""
    return F.avg(indicator("is_correct")).cast("double")


def user_attempts(raw: DataFrame, ds: str | dt.date) -> DataFrame:
    """Attempts per learner in the week of ``ds``, stamped with ``ds`` itself.

    Columns: report_date, lti_user_id, attempts_count. All attempt types and
    repeated rows count. A week without rows gives no rows.
    """
    return (
        raw.where(in_week(ds))
        .groupBy("lti_user_id")
        .agg(F.count(F.lit(1)).cast("int").alias("attempts_count"))
        .select(F.lit(as_date(ds)).alias("report_date"), "lti_user_id", "attempts_count")
    )


def type_metrics(raw: DataFrame, ds: str | dt.date) -> DataFrame:
    """Share of correct attempts per attempt type over all loaded history.

    Columns: report_date, attempt_type, correct_ratio. Only report_date
    depends on ``ds``; re-running an old date after later weeks were loaded
    changes its snapshot (see ``type_metrics_as_of`` for a stable variant).
    """
    return (
        raw.groupBy("attempt_type")
        .agg(correct_ratio().alias("correct_ratio"))
        .select(F.lit(as_date(ds)).alias("report_date"), "attempt_type", "correct_ratio")
    )


def type_metrics_as_of(raw: DataFrame, ds: str | dt.date) -> DataFrame:
    """Per-type correct ratio over the weeks up to and including the week of ``ds``.

    Columns: report_date, attempt_type, attempts, correct_ratio. Re-running an
    old date gives the same answer whatever was loaded later.
    """
    return (
        raw.where(F.col("upload_period") <= F.lit(monday_of(ds)))
        .groupBy("attempt_type")
        .agg(F.count(F.lit(1)).alias("attempts"), correct_ratio().alias("correct_ratio"))
        .select(F.lit(as_date(ds)).alias("report_date"), "attempt_type", "attempts",
                "correct_ratio")
    )


def weekly_type_counts(raw: DataFrame, ds: str | dt.date) -> DataFrame:
    """Attempts and distinct learners per attempt type in the week of ``ds``.

    Columns: report_date, attempt_type, attempts, learners. Learners are
    distinct non-NULL ids.
    """
    return (
        raw.where(in_week(ds))
        .groupBy("attempt_type")
        .agg(F.count(F.lit(1)).cast("int").alias("attempts"),
             F.countDistinct("lti_user_id").cast("int").alias("learners"))
        .select(F.lit(as_date(ds)).alias("report_date"), "attempt_type", "attempts", "learners")
    )


def period_summary_all(raw: DataFrame, clock: dt.datetime) -> DataFrame:
    """The weekly summary for every loaded week.

    Columns: period, total_attempts, correct_ratio, last_updated (the run's
    clock, one value for the whole run).
    """
    return (
        raw.groupBy(F.col("upload_period").alias("period"))
        .agg(F.count(F.lit(1)).cast("int").alias("total_attempts"),
             correct_ratio().alias("correct_ratio"))
        .withColumn("last_updated", clock_column(clock))
    )


def period_summary(raw: DataFrame, ds: str | dt.date, clock: dt.datetime) -> DataFrame:
    """The summary row of the week of ``ds``; no row when the week is empty."""
    return period_summary_all(raw.where(in_week(ds)), clock)


def type_partials(raw: DataFrame) -> DataFrame:
    """Per (week, attempt type): rows and true rows, the additive state of type metrics.

    Columns: week, attempt_type, attempts, correct.
    """
    return (
        raw.groupBy(F.col("upload_period").alias("week"), "attempt_type")
        .agg(F.count(F.lit(1)).alias("attempts"), true_count("is_correct").alias("correct"))
    )


def combine_type_partials(partials: DataFrame, ds: str | dt.date) -> DataFrame:
    """All-time per-type ratio from per-week partial counts.

    Columns: report_date, attempt_type, attempts, correct_ratio. Equal to
    ``type_metrics`` over the same rows, without rescanning them.
    """
    return (
        partials.groupBy("attempt_type")
        .agg(F.sum("attempts").cast("bigint").alias("attempts"),
             F.sum("correct").cast("bigint").alias("correct"))
        .select(F.lit(as_date(ds)).alias("report_date"), "attempt_type", "attempts",
                (F.col("correct") / F.col("attempts")).cast("double").alias("correct_ratio"))
    )
