"""Views over landed API responses, runnable against a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attemptflow.operators import api_quality
from attemptflow.runs._common import folder_responses, folder_table
from attemptflow.runs._sql import API_RECORDS_CTE, KNOWN_KEYS_SQL, coerced_sql, timestamp_sql
from attemptflow.sinks.warehouse import with_new_ids



# Reference SQL (DuckDB) for parse_api_records.
PARSE_API_RECORDS_SQL = f"""
WITH {API_RECORDS_CTE}
SELECT response_id, requested_start, page, position, lti_user_id, passback_params,
       is_correct_text, attempt_type, created_at_text
FROM api_records
"""


def parse_api_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of each page's chosen response, with raw field values."""
    return api_quality.parse_api_records(folder_responses(spark, tables_dir))


# Reference SQL (DuckDB) for select_latest_responses.
SELECT_LATEST_RESPONSES_SQL = """
WITH good AS (
  SELECT *, row_number() OVER (PARTITION BY requested_start, page
                               ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM api_responses WHERE status_code = 200
), pages AS (
  SELECT requested_start, page, CAST(count(*) AS INTEGER) AS fetches,
         CAST(count(*) FILTER (WHERE status_code <> 200) AS INTEGER) AS failed
  FROM api_responses GROUP BY 1, 2
)
SELECT p.requested_start, p.page, g.response_id AS chosen_response_id,
       g.fetched_at AS chosen_fetched_at, p.fetches, p.failed
FROM pages p
LEFT JOIN good g ON g.requested_start = p.requested_start AND g.page = p.page AND g.rn = 1
"""


def select_latest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and page: the response a load uses and the fetches it supersedes."""
    return api_quality.select_latest_responses(folder_responses(spark, tables_dir))


# Reference SQL (DuckDB) for fetch_failures.
FETCH_FAILURES_SQL = f"""
WITH {API_RECORDS_CTE}
SELECT w.week AS requested_start, CAST(w.pages AS INTEGER) AS pages,
       CAST(f.failed AS INTEGER) AS failed_responses,
       CAST(w.without_success AS INTEGER) AS pages_without_success,
       CAST(w.unreadable AS INTEGER) AS pages_unreadable, w.loadable
FROM weeks_api w
JOIN (SELECT requested_start, count(*) FILTER (WHERE status_code <> 200) AS failed
      FROM api_responses GROUP BY 1) f ON f.requested_start = w.week
"""


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested week: failed fetches, pages never fetched well, unreadable pages."""
    return api_quality.fetch_failures(folder_responses(spark, tables_dir))


# Reference SQL (DuckDB) for malformed_bodies.
MALFORMED_BODIES_SQL = f"""
WITH {API_RECORDS_CTE}
SELECT a.response_id, a.requested_start, a.page, CAST(length(a.body) AS INTEGER) AS body_chars,
       c.response_id IS NOT NULL AS chosen
FROM api_responses a
LEFT JOIN chosen c ON c.response_id = a.response_id
WHERE a.status_code = 200
  AND NOT CASE WHEN a.body IS NOT NULL AND json_valid(a.body) AND json_type(a.body) = 'ARRAY'
               THEN list_bool_and(list_transform(json_extract(a.body, '$[*]'),
                                                 lambda x: json_type(x) = 'OBJECT')) IS NOT FALSE
               ELSE false END
"""


def malformed_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-200 responses whose body is not a JSON array of objects."""
    return api_quality.malformed_bodies(folder_responses(spark, tables_dir))


# Reference SQL (DuckDB) for coerce_correctness.
COERCE_CORRECTNESS_SQL = f"""
WITH {API_RECORDS_CTE}
SELECT response_id, position, {coerced_sql("is_correct_text")} AS is_correct
FROM api_records
"""


def coerce_correctness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: is_correct as a load stores it."""
    return api_quality.coerce_correctness_view(folder_responses(spark, tables_dir))


# Reference SQL (DuckDB) for parse_created_at.
PARSE_CREATED_AT_SQL = f"""
WITH {API_RECORDS_CTE}
SELECT response_id, position, {timestamp_sql("created_at_text")} AS created_at,
       CASE WHEN created_at_text IS NULL OR created_at_text = '' THEN 'missing'
            WHEN {timestamp_sql("created_at_text")} IS NOT NULL THEN 'ok'
            ELSE 'invalid' END AS status
FROM api_records
"""


def parse_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: created_at parsed, with status ok, missing or invalid."""
    return api_quality.parse_created_at_view(folder_responses(spark, tables_dir))


# Reference SQL (DuckDB) for unknown_field_report.
UNKNOWN_FIELD_REPORT_SQL = f"""
WITH {API_RECORDS_CTE}, keyed AS (
  SELECT response_id, position,
         list_sort(list_distinct(list_filter(record_keys,
                                             lambda k: NOT list_contains({KNOWN_KEYS_SQL}, k)))) AS unknown_keys,
         list_sort(list_filter({KNOWN_KEYS_SQL}, lambda k: NOT list_contains(record_keys, k))) AS missing_keys
  FROM api_records
)
SELECT * FROM keyed WHERE len(unknown_keys) > 0 OR len(missing_keys) > 0
"""


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with keys outside the API schema or lacking some of its keys."""
    return api_quality.unknown_field_report(folder_responses(spark, tables_dir))


# Reference SQL (DuckDB) for invalid_record_counts.
INVALID_RECORD_COUNTS_SQL = f"""
WITH {API_RECORDS_CTE}, reasons AS (
  SELECT requested_start, 'unknown_key' AS reason FROM api_records
  WHERE len(list_filter(record_keys, lambda k: NOT list_contains({KNOWN_KEYS_SQL}, k))) > 0
  UNION ALL
  SELECT requested_start, 'bad_created_at' FROM api_records
  WHERE created_at_text <> '' AND {timestamp_sql("created_at_text")} IS NULL
  UNION ALL
  SELECT requested_start, 'long_attempt_type' FROM api_records WHERE length(attempt_type) > 50
)
SELECT requested_start, reason, count(*) AS records FROM reasons GROUP BY 1, 2
"""


def invalid_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested week and reason: records a strict load would reject."""
    return api_quality.invalid_record_counts(folder_responses(spark, tables_dir))


# Reference SQL (DuckDB) for late_api_records.
LATE_API_RECORDS_SQL = f"""
WITH {API_RECORDS_CTE}, parsed AS (
  SELECT response_id, position, requested_start, {timestamp_sql("created_at_text")} AS created_at
  FROM api_records
)
SELECT response_id, position, requested_start, created_at,
       CAST(CAST(created_at AS DATE) - requested_start AS INTEGER) AS days_off
FROM parsed
WHERE created_at < CAST(requested_start AS TIMESTAMP)
   OR created_at >= CAST(requested_start + 7 AS TIMESTAMP)
"""


def late_api_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records created outside the week they were requested for."""
    return api_quality.late_api_records(folder_responses(spark, tables_dir))


# Reference SQL (DuckDB) for load_counts.
LOAD_COUNTS_SQL = f"""
WITH {API_RECORDS_CTE}
SELECT week AS upload_period, CAST(pages AS INTEGER) AS pages,
       CASE WHEN loadable THEN CAST(records AS BIGINT) END AS records, loadable AS readable
FROM weeks_api
"""


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested week: pages, records delivered and whether the week is readable."""
    return api_quality.load_counts(folder_responses(spark, tables_dir))


# Reference SQL (DuckDB) for null_correctness_impact.
NULL_CORRECTNESS_IMPACT_SQL = f"""
WITH {API_RECORDS_CTE}
SELECT requested_start, attempt_type, count(*) AS records,
       count(*) FILTER (WHERE is_correct_text IS NULL) AS unset,
       avg(CASE WHEN {coerced_sql("is_correct_text", "true")} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
         AS ratio_null_true,
       avg(CASE WHEN {coerced_sql("is_correct_text", "false")} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
         AS ratio_null_false
FROM api_records
GROUP BY 1, 2
"""


def null_correctness_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and attempt type: how far counting unset is_correct as true moves the ratio."""
    return api_quality.null_correctness_impact(folder_responses(spark, tables_dir))


# Reference SQL (DuckDB) for stage_week_batch at its default date.
STAGE_WEEK_BATCH_SQL = f"""
WITH {API_RECORDS_CTE}
SELECT lti_user_id, passback_params, {coerced_sql("is_correct_text")} AS is_correct,
       attempt_type, {timestamp_sql("created_at_text")} AS created_at,
       requested_start AS upload_period
FROM api_records
WHERE requested_start = DATE '2026-03-09'
"""


def stage_week_batch(spark: SparkSession, tables_dir: str, ds: str = "2026-03-15") -> DataFrame:
    """The raw rows a load of the week of ``ds`` would store, without writing."""
    return api_quality.stage_week_batch(folder_responses(spark, tables_dir), ds)


def assign_surrogate_ids(spark: SparkSession, tables_dir: str, ds: str = "2026-03-15"
                         ) -> DataFrame:
    """The staged rows of the week of ``ds`` with new ids above all stored ids."""
    staged = api_quality.stage_week_batch(folder_responses(spark, tables_dir), ds)
    return with_new_ids(staged, folder_table(spark, tables_dir, "raw_stats"))


def week_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, how complete each requested week was in the log of small pages."""
    return api_quality.week_completeness(folder_table(spark, tables_dir, "api_page_responses"))
