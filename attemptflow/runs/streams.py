"""Streaming jobs fed from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attemptflow.runs._common import store_copy
from attemptflow.runs._sql import API_RECORDS_CTE
from attemptflow.session import new_run_dir
from attemptflow.sinks.warehouse import AGG_STATS, Warehouse
from attemptflow.streaming import aggregates as stream_aggregates
from attemptflow.streaming import ingest as stream_ingest
from attemptflow.streaming.common import table_stream


def _stream_store(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = ()
                  ) -> tuple[Warehouse, str]:
    if names:
        return store_copy(spark, tables_dir, names)
    run_dir = new_run_dir(spark, "stream")
    return Warehouse(spark, "attemptflow_" + run_dir.rsplit("-", 1)[-1], f"{run_dir}/tables"), run_dir


# Reference SQL (DuckDB) for stream_weekly_type_counts' final rows.
STREAM_WEEKLY_TYPE_COUNTS_SQL = """
SELECT upload_period AS week, attempt_type, count(*) AS attempts,
       count(*) FILTER (WHERE is_correct) AS correct
FROM raw_stats GROUP BY 1, 2
"""


def stream_weekly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts per (week, attempt type) over raw rows read as a stream."""
    wh, run_dir = _stream_store(spark, tables_dir)
    stream_aggregates.stream_weekly_type_counts(
        wh, table_stream(spark, tables_dir, "raw_stats"), f"{run_dir}/checkpoints/type_counts")
    return wh.table(stream_aggregates.WEEKLY_TYPE_COUNTS.name)


# Reference SQL (DuckDB) for stream_user_attempts' final rows.
STREAM_USER_ATTEMPTS_SQL = """
SELECT upload_period AS week, lti_user_id, count(*) AS attempts FROM raw_stats GROUP BY 1, 2
"""


def stream_user_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-learner weekly counts kept current from raw rows read as a stream."""
    wh, run_dir = _stream_store(spark, tables_dir)
    stream_aggregates.stream_user_attempts(
        wh, table_stream(spark, tables_dir, "raw_stats"), f"{run_dir}/checkpoints/user_attempts")
    return wh.table(stream_aggregates.LEARNER_WEEK_COUNTS.name)


def stream_summary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly summary maintained from raw rows read as a stream."""
    wh, run_dir = _stream_store(spark, tables_dir, ("agg_stats",))
    stream_aggregates.stream_summary_upsert(
        wh, table_stream(spark, tables_dir, "raw_stats"), f"{run_dir}/checkpoints/summary")
    return wh.table(AGG_STATS.name)


# Reference SQL (DuckDB) for stream_ingest_responses' final rows.
STREAM_INGEST_RESPONSES_SQL = f"""
WITH {API_RECORDS_CTE}
SELECT response_id, requested_start, page, position, lti_user_id, passback_params,
       is_correct_text, attempt_type, created_at_text
FROM api_records
"""


def stream_ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API responses ingested as a stream; returns the kept records."""
    wh, run_dir = _stream_store(spark, tables_dir)
    stream_ingest.stream_ingest_responses(
        wh, table_stream(spark, tables_dir, "api_responses"), f"{run_dir}/checkpoints/ingest")
    return wh.table(stream_ingest.INGEST_RECORDS.name)
