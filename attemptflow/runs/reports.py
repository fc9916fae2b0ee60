"""Reports over the loaded attempts, runnable against a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attemptflow.operators import activity, approx, reports
from attemptflow.runs._common import folder_table, run_clock


# Reference SQL (DuckDB) for user_attempts at its default date.
USER_ATTEMPTS_SQL = """
SELECT DATE '2026-03-08' AS report_date, lti_user_id, CAST(count(*) AS INTEGER) AS attempts_count
FROM raw_stats
WHERE upload_period = DATE '2026-03-02'
GROUP BY lti_user_id
"""


def user_attempts(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08") -> DataFrame:
    """Attempts per learner in the week of ``ds``."""
    return reports.user_attempts(folder_table(spark, tables_dir, "raw_stats"), ds)


# Reference SQL (DuckDB) for type_metrics at its default date.
TYPE_METRICS_SQL = """
SELECT DATE '2026-03-08' AS report_date, attempt_type,
       avg(CASE WHEN is_correct THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS correct_ratio
FROM raw_stats
GROUP BY attempt_type
"""


def type_metrics(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08") -> DataFrame:
    """Correct ratio per attempt type over all loaded history."""
    return reports.type_metrics(folder_table(spark, tables_dir, "raw_stats"), ds)


# Reference SQL (DuckDB) for type_metrics_as_of at its default date.
TYPE_METRICS_AS_OF_SQL = """
SELECT DATE '2026-02-15' AS report_date, attempt_type, count(*) AS attempts,
       avg(CASE WHEN is_correct THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS correct_ratio
FROM raw_stats
WHERE upload_period <= DATE '2026-02-09'
GROUP BY attempt_type
"""


def type_metrics_as_of(spark: SparkSession, tables_dir: str, ds: str = "2026-02-15"
                       ) -> DataFrame:
    """Correct ratio per attempt type over the weeks up to the week of ``ds``."""
    return reports.type_metrics_as_of(folder_table(spark, tables_dir, "raw_stats"), ds)


# Reference SQL (DuckDB) for weekly_type_counts at its default date.
WEEKLY_TYPE_COUNTS_SQL = """
SELECT DATE '2026-03-08' AS report_date, attempt_type, CAST(count(*) AS INTEGER) AS attempts,
       CAST(count(DISTINCT lti_user_id) AS INTEGER) AS learners
FROM raw_stats
WHERE upload_period = DATE '2026-03-02'
GROUP BY attempt_type
"""


def weekly_type_counts(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08") -> DataFrame:
    """Attempts and learners per attempt type in the week of ``ds``."""
    return reports.weekly_type_counts(folder_table(spark, tables_dir, "raw_stats"), ds)


def period_summary(spark: SparkSession, tables_dir: str, ds: str = "2026-03-01") -> DataFrame:
    """The summary row of the week of ``ds``."""
    return reports.period_summary(folder_table(spark, tables_dir, "raw_stats"), ds, run_clock())


def period_summary_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary rows of every loaded week."""
    return reports.period_summary_all(folder_table(spark, tables_dir, "raw_stats"), run_clock())


# Reference SQL (DuckDB) for weekly_active_learners.
WEEKLY_ACTIVE_LEARNERS_SQL = """
SELECT upload_period AS week, count(*) AS attempts, count(DISTINCT lti_user_id) AS learners,
       count(*) FILTER (WHERE attempt_type = 'submit') AS submit_attempts,
       count(*) FILTER (WHERE attempt_type = 'run') AS run_attempts
FROM raw_stats
GROUP BY upload_period
"""


def weekly_active_learners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded week: attempts, distinct learners, submit and run attempts."""
    return activity.weekly_active_learners(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for learner_week_matrix.
LEARNER_WEEK_MATRIX_SQL = """
SELECT upload_period AS week, lti_user_id, CAST(count(*) AS INTEGER) AS attempts,
       CAST(count(*) FILTER (WHERE is_correct) AS INTEGER) AS correct
FROM raw_stats
GROUP BY upload_period, lti_user_id
"""


def learner_week_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and correct attempts per week and learner over all history."""
    return activity.learner_week_matrix(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for type_ratio_by_week.
TYPE_RATIO_BY_WEEK_SQL = """
SELECT upload_period AS week, attempt_type, count(*) AS attempts,
       avg(CASE WHEN is_correct THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS correct_ratio
FROM raw_stats
GROUP BY upload_period, attempt_type
"""


def type_ratio_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct ratio per attempt type, week by week."""
    return activity.type_ratio_by_week(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for top_learners_by_week with k = 10.
TOP_LEARNERS_BY_WEEK_SQL = """
WITH counts AS (
  SELECT upload_period AS week, lti_user_id, count(*) AS attempts
  FROM raw_stats WHERE lti_user_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY attempts DESC, lti_user_id) AS r
  FROM counts
)
SELECT week, CAST(r AS INTEGER) AS rank_in_week, lti_user_id, attempts
FROM ranked WHERE r <= 10
"""


def top_learners_by_week(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most active learners of each week."""
    return activity.top_learners_by_week(folder_table(spark, tables_dir, "raw_stats"), k)


# Reference SQL (DuckDB) for new_vs_returning.
NEW_VS_RETURNING_SQL = """
WITH lw AS (
  SELECT DISTINCT upload_period AS week, lti_user_id FROM raw_stats WHERE lti_user_id IS NOT NULL
), firsts AS (
  SELECT lti_user_id, min(week) AS first_week FROM lw GROUP BY 1
)
SELECT week, count(lti_user_id) AS active,
       count(*) FILTER (WHERE week = first_week) AS new_learners,
       count(*) FILTER (WHERE week <> first_week) AS returning_learners
FROM (SELECT DISTINCT upload_period AS week FROM raw_stats) LEFT JOIN lw USING (week)
LEFT JOIN firsts USING (lti_user_id)
GROUP BY week
"""


def new_vs_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: active learners, first-time learners and returning learners."""
    return activity.new_vs_returning(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for cohort_retention.
COHORT_RETENTION_SQL = """
WITH lw AS (
  SELECT DISTINCT upload_period AS week, lti_user_id FROM raw_stats WHERE lti_user_id IS NOT NULL
), firsts AS (
  SELECT lti_user_id, min(week) AS first_week FROM lw GROUP BY 1
), weeks AS (
  SELECT DISTINCT upload_period AS week FROM raw_stats
), sizes AS (
  SELECT first_week AS cohort, count(*) AS cohort_size FROM firsts GROUP BY 1
), act AS (
  SELECT f.first_week AS cohort, lw.week, count(*) AS active
  FROM lw JOIN firsts f USING (lti_user_id) GROUP BY 1, 2
)
SELECT s.cohort, CAST((w.week - s.cohort) / 7 AS INTEGER) AS weeks_after, s.cohort_size,
       coalesce(a.active, 0) AS active,
       CAST(coalesce(a.active, 0) AS DOUBLE) / s.cohort_size AS share
FROM sizes s
JOIN weeks w ON w.week >= s.cohort AND (w.week - s.cohort) % 7 = 0
LEFT JOIN act a ON a.cohort = s.cohort AND a.week = w.week
"""


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the learners first seen in a week, how many are active n weeks later."""
    return activity.cohort_retention(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for learner_correct_ratio.
LEARNER_CORRECT_RATIO_SQL = """
SELECT lti_user_id, count(*) AS attempts,
       count(*) FILTER (WHERE attempt_type = 'submit') AS submits,
       count(*) FILTER (WHERE attempt_type = 'submit' AND is_correct) AS correct_submits,
       CASE WHEN count(*) FILTER (WHERE attempt_type = 'submit') > 0
            THEN CAST(count(*) FILTER (WHERE attempt_type = 'submit' AND is_correct) AS DOUBLE)
                 / count(*) FILTER (WHERE attempt_type = 'submit') END AS submit_ratio,
       min(created_at) AS first_at, max(created_at) AS last_at,
       CAST(count(DISTINCT upload_period) AS INTEGER) AS weeks
FROM raw_stats
WHERE lti_user_id IS NOT NULL
GROUP BY lti_user_id
"""


def learner_correct_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner over all history: submits, correct submits, ratio, first and last attempt."""
    return activity.learner_correct_ratio(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for attempts_per_day.
ATTEMPTS_PER_DAY_SQL = """
SELECT upload_period AS week, CAST(created_at AS DATE) AS day, count(*) AS attempts,
       CAST(created_at AS DATE) BETWEEN upload_period AND upload_period + 6 AS in_week
FROM raw_stats
WHERE created_at IS NOT NULL
GROUP BY 1, 2, 4
"""


def attempts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts per calendar day of created_at within each loaded week."""
    return activity.attempts_per_day(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for learner_share_skew.
LEARNER_SHARE_SKEW_SQL = """
WITH counts AS (
  SELECT upload_period AS week, lti_user_id, count(*) AS n
  FROM raw_stats WHERE lti_user_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY week ORDER BY n DESC, lti_user_id) AS rk,
         sum(n) OVER (PARTITION BY week ORDER BY n DESC, lti_user_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS covered,
         sum(n) OVER (PARTITION BY week) AS total
  FROM counts
)
SELECT week, CAST(max(total) AS BIGINT) AS total,
       max(lti_user_id) FILTER (WHERE rk = 1) AS top_learner,
       CAST(max(n) FILTER (WHERE rk = 1) AS DOUBLE) / max(total) AS top_share,
       CAST(min(rk) FILTER (WHERE 2 * covered >= total) AS INTEGER) AS half_learners
FROM ranked
GROUP BY week
"""


def learner_share_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: the busiest learner's share and the fewest learners covering half the attempts."""
    return activity.learner_share_skew(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for learner_streaks.
LEARNER_STREAKS_SQL = """
WITH lw AS (
  SELECT DISTINCT lti_user_id, upload_period AS week FROM raw_stats WHERE lti_user_id IS NOT NULL
), islands AS (
  SELECT lti_user_id, week,
         (week - DATE '1970-01-05') // 7
           - row_number() OVER (PARTITION BY lti_user_id ORDER BY week) AS island
  FROM lw
), runs AS (
  SELECT lti_user_id, island, count(*) AS length, min(week) AS start, max(week) AS stop
  FROM islands GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lti_user_id ORDER BY length DESC, start) AS r,
         sum(length) OVER (PARTITION BY lti_user_id) AS active_weeks,
         max(stop) OVER (PARTITION BY lti_user_id) AS last_week
  FROM runs
)
SELECT lti_user_id, CAST(active_weeks AS INTEGER) AS active_weeks,
       CAST(length AS INTEGER) AS longest_streak, start AS streak_start, last_week
FROM ranked WHERE r = 1
"""


def learner_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner: active weeks and the longest run of consecutive active weeks."""
    return activity.learner_streaks(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for week_over_week_change.
WEEK_OVER_WEEK_CHANGE_SQL = """
WITH w AS (
  SELECT upload_period AS week, attempt_type, count(*) AS attempts,
         avg(CASE WHEN is_correct THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS correct_ratio
  FROM raw_stats GROUP BY 1, 2
)
SELECT c.week, c.attempt_type, c.attempts, c.correct_ratio,
       p.attempts AS prev_attempts, p.correct_ratio AS prev_ratio,
       c.attempts - p.attempts AS attempts_delta, c.correct_ratio - p.correct_ratio AS ratio_delta
FROM w c
LEFT JOIN w p ON p.week = c.week - 7 AND p.attempt_type IS NOT DISTINCT FROM c.attempt_type
"""


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and attempt type: attempts and correct ratio against the week before."""
    return activity.week_over_week_change(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for attempts_by_weekday_hour.
ATTEMPTS_BY_WEEKDAY_HOUR_SQL = """
SELECT upload_period AS week, CAST(isodow(created_at) AS INTEGER) AS weekday,
       CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS attempts,
       count(DISTINCT lti_user_id) AS learners
FROM raw_stats
WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
"""


def attempts_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: attempts and learners by day of week and hour of the attempt."""
    return activity.attempts_by_weekday_hour(folder_table(spark, tables_dir, "raw_stats"))


def approx_distinct_learners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct learners per week and over all history."""
    return approx.approx_distinct_learners(folder_table(spark, tables_dir, "raw_stats"))


def approx_attempt_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: approximate median, 90th and 99th percentile of attempts per learner."""
    return approx.approx_attempt_quantiles(folder_table(spark, tables_dir, "raw_stats"))


def approx_heavy_learners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learners holding at least 1% of a week's attempts."""
    return approx.heavy_learners(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for exercise_difficulty.
EXERCISE_DIFFICULTY_SQL = """
WITH s AS (
  SELECT CASE WHEN json_valid(passback_params)
               AND json_type(passback_params, '$.lis_outcome_service_url') = 'VARCHAR'
              THEN json_extract_string(passback_params, '$.lis_outcome_service_url') END AS exercise,
         lti_user_id, coalesce(is_correct, false) AS solved, created_at, id
  FROM raw_stats WHERE attempt_type = 'submit' AND lti_user_id IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY exercise, lti_user_id ORDER BY created_at NULLS LAST, id) AS n FROM s
), learners AS (
  SELECT exercise, lti_user_id, count(*) AS submits, min(n) FILTER (WHERE solved) AS tries
  FROM numbered GROUP BY 1, 2
)
SELECT exercise, CAST(sum(submits) AS BIGINT) AS submits, count(*) AS learners, count(tries) AS solvers,
       count(*) FILTER (WHERE tries = 1) AS first_try_solvers, avg(tries) AS avg_tries
FROM learners GROUP BY 1
"""


def exercise_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exercise, how many learners try and solve it and how many submits that takes."""
    return activity.exercise_difficulty(folder_table(spark, tables_dir, "raw_stats"))
