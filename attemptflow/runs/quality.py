"""Data-quality reports, runnable against a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptflow.operators import quality, reports
from attemptflow.runs._common import folder_table
from attemptflow.runs._sql import API_RECORDS_CTE
from attemptflow.sinks.constraints import violations
from attemptflow.sinks.warehouse import AGG_TYPE_METRICS, AGG_USER_ATTEMPTS
from attemptflow.sources.api import api_records


# Reference SQL (DuckDB) for late_rows.
LATE_ROWS_SQL = """
SELECT id, upload_period, created_at,
       CAST(date_trunc('week', created_at) AS DATE) AS created_week,
       CAST(CAST(created_at AS DATE) - upload_period AS INTEGER) AS days_off
FROM raw_stats
WHERE created_at IS NOT NULL
  AND (created_at < CAST(upload_period AS TIMESTAMP)
       OR created_at >= CAST(upload_period + 7 AS TIMESTAMP))
"""


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded attempts created outside the week they were loaded under."""
    return quality.late_rows(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for duplicate_rows.
DUPLICATE_ROWS_SQL = """
SELECT lti_user_id, passback_params, is_correct, attempt_type, created_at, upload_period,
       CAST(count(*) AS INTEGER) AS copies, min(id) AS first_id
FROM raw_stats
GROUP BY lti_user_id, passback_params, is_correct, attempt_type, created_at, upload_period
HAVING count(*) > 1
"""


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of loaded attempts equal in every column but id."""
    return quality.duplicate_rows(folder_table(spark, tables_dir, "raw_stats"))


# Reference SQL (DuckDB) for attempt_type_profile.
ATTEMPT_TYPE_PROFILE_SQL = f"""
WITH {API_RECORDS_CTE}, both_sources AS (
  SELECT 'raw' AS source, attempt_type FROM raw_stats
  UNION ALL SELECT 'api', attempt_type FROM api_records
)
SELECT source, attempt_type, count(*) AS rows, CAST(length(attempt_type) AS INTEGER) AS chars,
       length(attempt_type) > 50 AS over_limit,
       coalesce(lower(trim(attempt_type)) IN ('submit', 'run')
                AND lower(trim(attempt_type)) <> attempt_type, false) AS canonical
FROM both_sources
GROUP BY 1, 2
"""


def attempt_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and exact attempt_type: counts, length and spelling flags."""
    return quality.attempt_type_profile(folder_table(spark, tables_dir, "raw_stats"),
                                        api_records(folder_table(spark, tables_dir, "api_responses")))


# Reference SQL (DuckDB) for learner_id_variants.
LEARNER_ID_VARIANTS_SQL = f"""
WITH {API_RECORDS_CTE}, ids AS (
  SELECT lti_user_id, 1 AS raw_row, 0 AS api_record FROM raw_stats WHERE lti_user_id IS NOT NULL
  UNION ALL
  SELECT lti_user_id, 0, 1 FROM api_records WHERE lti_user_id IS NOT NULL
), grouped AS (
  SELECT lower(trim(lti_user_id)) AS norm, list_sort(list_distinct(list(lti_user_id))) AS variants,
         CAST(sum(raw_row) AS BIGINT) AS raw_rows, CAST(sum(api_record) AS BIGINT) AS api_records
  FROM ids GROUP BY 1
)
SELECT * FROM grouped WHERE len(variants) >= 2
"""


def learner_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learner ids that differ only in letter case or surrounding blanks."""
    return quality.learner_id_variants(folder_table(spark, tables_dir, "raw_stats"),
                                       api_records(folder_table(spark, tables_dir, "api_responses")))


# Reference SQL (DuckDB) for constraint_violations at its default date.
CONSTRAINT_VIOLATIONS_SQL = """
WITH ua AS (
  SELECT lti_user_id AS k FROM raw_stats WHERE upload_period = DATE '2026-01-19' GROUP BY 1
), tm AS (
  SELECT attempt_type AS k FROM raw_stats GROUP BY 1
)
SELECT 'user_attempts' AS report, 'null_key' AS kind, CAST(NULL AS VARCHAR) AS key_value
FROM ua WHERE k IS NULL
UNION ALL SELECT 'user_attempts', 'too_long', k FROM ua WHERE length(k) > 255
UNION ALL SELECT 'type_metrics', 'null_key', NULL FROM tm WHERE k IS NULL
UNION ALL SELECT 'type_metrics', 'too_long', k FROM tm WHERE length(k) > 50
"""


def constraint_violations(spark: SparkSession, tables_dir: str, ds: str = "2026-01-21"
                          ) -> DataFrame:
    """Rows of user_attempts and type_metrics for ``ds`` that their tables would reject."""
    raw = folder_table(spark, tables_dir, "raw_stats")
    parts = []
    for report, rows, spec in (("user_attempts", reports.user_attempts(raw, ds), AGG_USER_ATTEMPTS),
                               ("type_metrics", reports.type_metrics(raw, ds), AGG_TYPE_METRICS)):
        key = [k for k in spec.key if k != "report_date"]
        found = violations(rows, key, spec.schema).where(F.col("kind") != "overflow")
        parts.append(found.select(F.lit(report).alias("report"), "kind",
                                  F.col("value").alias("key_value")))
    return parts[0].unionByName(parts[1])
