"""Every job and report, runnable against a folder of Parquet tables.

Each function takes a session and the folder holding the stored tables
(``raw_stats.parquet``, ``api_responses.parquet``, ...) and returns a
DataFrame. Read-only reports read the folder directly. Jobs that write work
on a fresh copy of the store made under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so they never change the folder they read, and
return the tables or files they produced, read back.

The default dates are the logical run dates the bundled examples use; pass
another ``ds`` to report on another week.
"""

from attemptflow.runs._common import folder_table, store_copy
from attemptflow.runs.reports import (
    ATTEMPTS_BY_WEEKDAY_HOUR_SQL,
    ATTEMPTS_PER_DAY_SQL,
    COHORT_RETENTION_SQL,
    EXERCISE_DIFFICULTY_SQL,
    LEARNER_CORRECT_RATIO_SQL,
    LEARNER_SHARE_SKEW_SQL,
    LEARNER_STREAKS_SQL,
    LEARNER_WEEK_MATRIX_SQL,
    NEW_VS_RETURNING_SQL,
    TOP_LEARNERS_BY_WEEK_SQL,
    TYPE_METRICS_AS_OF_SQL,
    TYPE_METRICS_SQL,
    TYPE_RATIO_BY_WEEK_SQL,
    USER_ATTEMPTS_SQL,
    WEEKLY_ACTIVE_LEARNERS_SQL,
    WEEKLY_TYPE_COUNTS_SQL,
    WEEK_OVER_WEEK_CHANGE_SQL,
    approx_attempt_quantiles,
    approx_distinct_learners,
    approx_heavy_learners,
    attempts_by_weekday_hour,
    attempts_per_day,
    cohort_retention,
    exercise_difficulty,
    learner_correct_ratio,
    learner_share_skew,
    learner_streaks,
    learner_week_matrix,
    new_vs_returning,
    period_summary,
    period_summary_all,
    top_learners_by_week,
    type_metrics,
    type_metrics_as_of,
    type_ratio_by_week,
    user_attempts,
    week_over_week_change,
    weekly_active_learners,
    weekly_type_counts,
)
from attemptflow.runs.quality import (
    ATTEMPT_TYPE_PROFILE_SQL,
    CONSTRAINT_VIOLATIONS_SQL,
    DUPLICATE_ROWS_SQL,
    LATE_ROWS_SQL,
    LEARNER_ID_VARIANTS_SQL,
    attempt_type_profile,
    constraint_violations,
    duplicate_rows,
    late_rows,
    learner_id_variants,
)
from attemptflow.runs.api import (
    COERCE_CORRECTNESS_SQL,
    FETCH_FAILURES_SQL,
    INVALID_RECORD_COUNTS_SQL,
    LATE_API_RECORDS_SQL,
    LOAD_COUNTS_SQL,
    MALFORMED_BODIES_SQL,
    NULL_CORRECTNESS_IMPACT_SQL,
    PARSE_API_RECORDS_SQL,
    PARSE_CREATED_AT_SQL,
    SELECT_LATEST_RESPONSES_SQL,
    STAGE_WEEK_BATCH_SQL,
    UNKNOWN_FIELD_REPORT_SQL,
    assign_surrogate_ids,
    coerce_correctness,
    fetch_failures,
    invalid_record_counts,
    late_api_records,
    load_counts,
    malformed_bodies,
    null_correctness_impact,
    parse_api_records,
    parse_created_at,
    select_latest_responses,
    stage_week_batch,
    unknown_field_report,
    week_completeness,
)
from attemptflow.runs.jobs import (
    REPORT_BACKFILL_SQL,
    EXPORT_SUMMARY_CSV_SQL,
    EXPORT_TYPE_METRICS_CSV_SQL,
    EXPORT_USER_ATTEMPTS_CSV_SQL,
    INCREMENTAL_TYPE_METRICS_SQL,
    TYPE_METRICS_SNAPSHOT_SQL,
    USER_ATTEMPTS_SNAPSHOT_SQL,
    EXPORT_SNAPSHOT_BACKFILL_SQL,
    configured_reports,
    export_manifest,
    export_snapshot_parts,
    export_summary_csv,
    export_snapshot_backfill,
    export_type_metrics_csv,
    export_user_attempts_csv,
    gated_weekly_load,
    incremental_type_metrics,
    load_changed_weeks,
    report_backfill,
    rerun_backlog,
    sql_transform,
    summary_backfill,
    summary_refresh,
    type_metrics_snapshot,
    user_attempts_snapshot,
    validate_report_specs,
    weekly_backfill,
    weekly_load,
    weekly_load_with_quarantine,
)
from attemptflow.runs.streams import (
    STREAM_INGEST_RESPONSES_SQL,
    STREAM_USER_ATTEMPTS_SQL,
    STREAM_WEEKLY_TYPE_COUNTS_SQL,
    stream_ingest_responses,
    stream_summary_upsert,
    stream_user_attempts,
    stream_weekly_type_counts,
)

__all__ = [
    "export_manifest",
    "export_snapshot_parts",
    "load_changed_weeks",
    "rerun_backlog",
    "ATTEMPTS_BY_WEEKDAY_HOUR_SQL",
    "attempts_by_weekday_hour",
    "REPORT_BACKFILL_SQL",
    "EXPORT_SUMMARY_CSV_SQL",
    "EXPORT_TYPE_METRICS_CSV_SQL",
    "EXPORT_USER_ATTEMPTS_CSV_SQL",
    "INCREMENTAL_TYPE_METRICS_SQL",
    "TYPE_METRICS_SNAPSHOT_SQL",
    "USER_ATTEMPTS_SNAPSHOT_SQL",
    "STREAM_INGEST_RESPONSES_SQL",
    "STREAM_USER_ATTEMPTS_SQL",
    "STREAM_WEEKLY_TYPE_COUNTS_SQL",
    "EXPORT_SNAPSHOT_BACKFILL_SQL",
    "ATTEMPTS_PER_DAY_SQL",
    "ATTEMPT_TYPE_PROFILE_SQL",
    "COERCE_CORRECTNESS_SQL",
    "COHORT_RETENTION_SQL",
    "CONSTRAINT_VIOLATIONS_SQL",
    "DUPLICATE_ROWS_SQL",
    "FETCH_FAILURES_SQL",
    "INVALID_RECORD_COUNTS_SQL",
    "LATE_API_RECORDS_SQL",
    "LATE_ROWS_SQL",
    "LEARNER_CORRECT_RATIO_SQL",
    "LEARNER_ID_VARIANTS_SQL",
    "LEARNER_SHARE_SKEW_SQL",
    "LEARNER_STREAKS_SQL",
    "LEARNER_WEEK_MATRIX_SQL",
    "LOAD_COUNTS_SQL",
    "MALFORMED_BODIES_SQL",
    "NEW_VS_RETURNING_SQL",
    "NULL_CORRECTNESS_IMPACT_SQL",
    "PARSE_API_RECORDS_SQL",
    "PARSE_CREATED_AT_SQL",
    "SELECT_LATEST_RESPONSES_SQL",
    "STAGE_WEEK_BATCH_SQL",
    "TOP_LEARNERS_BY_WEEK_SQL",
    "TYPE_METRICS_AS_OF_SQL",
    "TYPE_METRICS_SQL",
    "TYPE_RATIO_BY_WEEK_SQL",
    "UNKNOWN_FIELD_REPORT_SQL",
    "USER_ATTEMPTS_SQL",
    "WEEKLY_ACTIVE_LEARNERS_SQL",
    "WEEKLY_TYPE_COUNTS_SQL",
    "WEEK_OVER_WEEK_CHANGE_SQL",
    "approx_attempt_quantiles",
    "approx_distinct_learners",
    "approx_heavy_learners",
    "assign_surrogate_ids",
    "attempt_type_profile",
    "attempts_per_day",
    "coerce_correctness",
    "cohort_retention",
    "configured_reports",
    "constraint_violations",
    "duplicate_rows",
    "export_summary_csv",
    "export_snapshot_backfill",
    "export_type_metrics_csv",
    "export_user_attempts_csv",
    "fetch_failures",
    "folder_table",
    "gated_weekly_load",
    "incremental_type_metrics",
    "invalid_record_counts",
    "late_api_records",
    "late_rows",
    "learner_correct_ratio",
    "learner_id_variants",
    "learner_share_skew",
    "learner_streaks",
    "learner_week_matrix",
    "load_counts",
    "malformed_bodies",
    "new_vs_returning",
    "null_correctness_impact",
    "parse_api_records",
    "parse_created_at",
    "period_summary",
    "period_summary_all",
    "report_backfill",
    "select_latest_responses",
    "sql_transform",
    "stage_week_batch",
    "store_copy",
    "EXERCISE_DIFFICULTY_SQL",
    "exercise_difficulty",
    "week_completeness",
    "stream_ingest_responses",
    "stream_summary_upsert",
    "stream_user_attempts",
    "stream_weekly_type_counts",
    "summary_backfill",
    "summary_refresh",
    "top_learners_by_week",
    "type_metrics",
    "type_metrics_as_of",
    "type_metrics_snapshot",
    "type_ratio_by_week",
    "unknown_field_report",
    "user_attempts",
    "user_attempts_snapshot",
    "validate_report_specs",
    "week_over_week_change",
    "weekly_active_learners",
    "weekly_backfill",
    "weekly_load",
    "weekly_load_with_quarantine",
    "weekly_type_counts",
]
