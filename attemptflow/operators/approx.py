"""Approximate summaries for very large raw tables.

They use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), so each task keeps a
bounded buffer and only sketches cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attemptflow.operators.activity import learner_week_counts

# Quantiles of attempts per learner reported for each week.
ATTEMPT_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_learners(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct learners per week, plus a NULL-week row for all history.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps estimates
    well inside a 5% error. ``attempts`` is exact.
    """
    return (
        raw.rollup(F.col("upload_period").alias("week"))
        .agg(F.approx_count_distinct("lti_user_id", rsd).cast("bigint").alias("learners_est"),
             F.count(F.lit(1)).alias("attempts"))
    )


def approx_attempt_quantiles(raw: DataFrame, quantiles: tuple[float, ...] = ATTEMPT_QUANTILES,
                             accuracy: int = 10000) -> DataFrame:
    """Per week and quantile q: a learner attempt count at rank about q.

    Rank error is at most ``1 / accuracy`` of the week's learners.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_week = learner_week_counts(raw).groupBy("week").agg(
        F.percentile_approx("attempts", qs, accuracy).alias("values"))
    return per_week.select(
        "week",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("v"))).alias("z"),
    ).select("week", F.col("z.q").alias("q"), F.col("z.v").cast("bigint").alias("attempts_at_q"))


def heavy_learners(raw: DataFrame, support: float = 0.01) -> DataFrame:
    """Learners holding at least ``support`` of a week's attempts of known learners.

    Counts are exact (error 0, within any error bound): the per-learner
    partial aggregate already collapses each task's rows to one counter per
    learner, and the week totals are a handful of rows joined back.
    """
    counts = learner_week_counts(raw)
    totals = counts.groupBy("week").agg(F.sum("attempts").alias("n"))
    return (
        counts.join(totals, "week")
        .where(F.col("attempts") >= F.lit(support) * F.col("n"))
        .select("week", "lti_user_id",
                F.col("attempts").cast("bigint").alias("attempts_est"),
                (F.col("attempts") / F.col("n")).cast("double").alias("share_est"))
    )
