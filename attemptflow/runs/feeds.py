"""Landing what the attempts API offers, with a stored response log in the API's place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptflow.runs._common import folder_responses, folder_table, store_copy
from attemptflow.sinks.warehouse import API_RESPONSES
from attemptflow.streaming import answers, api_feed, inactivity


def _log(rows: DataFrame, column: str) -> answers.Log:
    """A table as a log that can be asked for windows of time."""
    def entries(after: dt.datetime, before: dt.datetime) -> DataFrame:
        return rows.where((F.col(column) >= after) & (F.col(column) < before))

    return entries


def fetch_api_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every response of the log unchanged, failed and superseded ones included."""
    wh, _ = store_copy(spark, tables_dir, ())
    wh.ensure(API_RESPONSES)
    wh.append(API_RESPONSES.name, folder_responses(spark, tables_dir), id_column="response_id")
    return wh.table(API_RESPONSES.name)


def stream_api_pages(spark: SparkSession, tables_dir: str, step: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Follow the log of page responses from its first to its last one; returns all that was landed."""
    wh, run_dir = store_copy(spark, tables_dir, ())
    log = folder_table(spark, tables_dir, "api_page_responses")
    first, last = log.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    if first is not None:
        api_feed.stream_api_pages(wh, _log(log, "fetched_at"), f"{run_dir}/checkpoints/api_pages", first,
                                  last + dt.timedelta(microseconds=1), step)
    return wh.table(wh.ensure(api_feed.API_PAGES).name)


# Reference SQL (DuckDB) for inactive_learners with its default pause.
INACTIVE_LEARNERS_SQL = """
WITH used AS (
  SELECT DISTINCT lti_user_id, created_at FROM raw_stats WHERE lti_user_id IS NOT NULL AND created_at IS NOT NULL
), following AS (
  SELECT lti_user_id, created_at AS last_attempt_at,
         lead(created_at) OVER (PARTITION BY lti_user_id ORDER BY created_at) AS returned_at
  FROM used
)
SELECT lti_user_id, last_attempt_at, returned_at FROM following
WHERE coalesce(returned_at, (SELECT max(created_at) FROM used)) - last_attempt_at >= INTERVAL 336 HOUR
"""


def inactive_learners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks of two weeks or more in each learner's practice, found while one week after the other is read."""
    wh, run_dir = store_copy(spark, tables_dir, ())
    raw = folder_table(spark, tables_dir, "raw_stats")
    first, last = raw.agg(F.min("upload_period"), F.max("upload_period")).first()

    def attempts(start: dt.date, end: dt.date) -> DataFrame:
        return raw.where((F.col("upload_period") >= start) & (F.col("upload_period") < end))

    if first is not None:
        inactivity.stream_inactive_learners(wh, attempts, f"{run_dir}/checkpoints/inactivity", first, last)
    return inactivity.inactive_learners(wh)


# Reference SQL (DuckDB) for match_requests_to_responses with its default limit.
MATCH_REQUESTS_TO_RESPONSES_SQL = """
SELECT q.run_id, r.response_id, r.status_code,
       CAST(floor(epoch(r.fetched_at - q.requested_at)) AS BIGINT) AS wait_seconds
FROM run_requests q
LEFT JOIN api_page_responses r ON r.requested_start = date_trunc('week', q.ds)
  AND r.fetched_at BETWEEN q.requested_at AND q.requested_at + INTERVAL 24 HOUR
WHERE q.job_name IN ('weekly_load', 'gated_weekly_load')
"""


def match_requests_to_responses(spark: SparkSession, tables_dir: str, limit: dt.timedelta = dt.timedelta(hours=24),
                                step: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
    """Load requests with the page responses that followed them in time, both logs read as they grew."""
    wh, run_dir = store_copy(spark, tables_dir, ())
    requests = folder_table(spark, tables_dir, "run_requests")
    responses = folder_table(spark, tables_dir, "api_page_responses")
    first, last = requests.agg(F.min("requested_at"), F.max("requested_at")).first()
    if first is not None:
        answers.stream_request_answers(
            wh, _log(requests, "requested_at"), _log(responses, "fetched_at"), f"{run_dir}/checkpoints/answers",
            first + limit, last + limit + dt.timedelta(microseconds=1), limit, step)
    return wh.table(wh.ensure(answers.REQUEST_ANSWERS).name).drop("batch")
