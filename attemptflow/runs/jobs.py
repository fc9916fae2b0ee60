"""Writing jobs run on a fresh copy of the store made from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attemptflow.functions.dates import as_date, monday_of
from attemptflow.plans import backlog, loading, reporting, transform
from attemptflow.runs._common import (
    folder_responses,
    folder_table,
    raw_after_load,
    requested_weeks,
    run_clock,
    store_copy,
    week_store,
)
from attemptflow.session import new_run_dir
from attemptflow.sinks.constraints import ConstraintError
from attemptflow.sinks.export import (
    export_manifest as list_exports,
    read_csv,
    read_csv_parts,
    snapshot_export_path,
    snapshot_parts_path,
    summary_export_path,
    write_csv_parts,
    write_single_csv,
)
from attemptflow.sinks.warehouse import AGG_STATS, AGG_TYPE_METRICS, AGG_USER_ATTEMPTS, RAW_STATS


def weekly_load(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08") -> DataFrame:
    """Strict weekly load of ``ds``; returns raw_stats after the run.

    A rejected week leaves every table unchanged, so the unchanged table is
    returned in that case.
    """
    wh, run_dir = week_store(spark, tables_dir, [monday_of(ds)])
    try:
        loading.weekly_load(wh, folder_responses(spark, tables_dir), ds, f"{run_dir}/exports")
    except loading.LoadRejected:
        pass
    return raw_after_load(wh, tables_dir, [monday_of(ds)])


def weekly_load_with_quarantine(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08"
                                ) -> DataFrame:
    """Weekly load of ``ds`` setting invalid records aside; returns raw_stats."""
    wh, run_dir = week_store(spark, tables_dir, [monday_of(ds)])
    loading.weekly_load(wh, folder_responses(spark, tables_dir), ds, f"{run_dir}/exports", strict=False)
    return raw_after_load(wh, tables_dir, [monday_of(ds)])


def weekly_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every week the API holds in one job; returns raw_stats."""
    responses = folder_responses(spark, tables_dir)
    weeks = requested_weeks(responses)
    wh, _ = week_store(spark, tables_dir, weeks)
    loading.weekly_backfill(wh, responses)
    return raw_after_load(wh, tables_dir, weeks)


def load_changed_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the weeks whose API pages changed since their summary; one row per week."""
    responses = folder_table(spark, tables_dir, "api_page_responses")
    wh, _ = week_store(spark, tables_dir, requested_weeks(responses))
    return loading.load_changed_weeks(wh, responses)


def rerun_backlog(spark: SparkSession, tables_dir: str,
                  also: tuple[tuple[str, str], ...] = (("weekly_load", "2026-04-05"),)) -> DataFrame:
    """Rerun all unfinished job runs, and those in ``also``; one row per job and date."""
    wh, run_dir = store_copy(spark, tables_dir, ("raw_stats", "agg_stats", "agg_user_attempts",
                                                 "agg_type_metrics", "run_requests"))
    specs = reporting.load_specs(folder_table(spark, tables_dir, "report_specs"))
    return backlog.rerun_backlog(wh, folder_responses(spark, tables_dir), specs, f"{run_dir}/exports", also)


def gated_weekly_load(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08") -> DataFrame:
    """Load, summarise and export the week of ``ds`` behind the presence gate."""
    wh, run_dir = week_store(spark, tables_dir, [monday_of(ds)])
    return loading.gated_weekly_load(wh, folder_responses(spark, tables_dir), ds, f"{run_dir}/exports")


def summary_refresh(spark: SparkSession, tables_dir: str, ds: str = "2026-03-01") -> DataFrame:
    """Upsert the recomputed summary row of the week of ``ds``; returns agg_stats."""
    wh, _ = store_copy(spark, tables_dir, ("agg_stats",),
                             attached=("raw_stats",))
    loading.refresh_summary(wh, [monday_of(ds)], run_clock())
    return wh.table(AGG_STATS.name)


def summary_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the recomputed summary rows of every loaded week; returns agg_stats."""
    wh, _ = store_copy(spark, tables_dir, ("agg_stats",),
                             attached=("raw_stats",))
    loading.refresh_summary(wh, None, run_clock())
    return wh.table(AGG_STATS.name)


# Reference SQL (DuckDB) for user_attempts_snapshot at its default date: other dates kept,
# 2026-03-01 replaced by user_attempts for it unless a NULL learner rejects the write.
USER_ATTEMPTS_SNAPSHOT_SQL = """
WITH fresh AS (
  SELECT DATE '2026-03-01' AS report_date, lti_user_id, CAST(count(*) AS INTEGER) AS attempts_count
  FROM raw_stats WHERE upload_period = DATE '2026-02-23' GROUP BY lti_user_id
), rejected AS (
  SELECT count(*) FILTER (WHERE lti_user_id IS NULL OR length(lti_user_id) > 255) > 0 AS r FROM fresh
)
SELECT report_date, lti_user_id, attempts_count FROM agg_user_attempts
WHERE report_date <> DATE '2026-03-01' OR (SELECT r FROM rejected)
UNION ALL
SELECT * FROM fresh WHERE NOT (SELECT r FROM rejected)
"""


def user_attempts_snapshot(spark: SparkSession, tables_dir: str, ds: str = "2026-03-01"
                           ) -> DataFrame:
    """Replace the per-learner snapshot of ``ds``; returns agg_user_attempts."""
    wh, _ = store_copy(spark, tables_dir, ("agg_user_attempts",),
                             attached=("raw_stats",))
    try:
        reporting.user_attempts_snapshot(wh, ds)
    except ConstraintError:
        pass
    return wh.table(AGG_USER_ATTEMPTS.name)


# Reference SQL (DuckDB) for type_metrics_snapshot at its default date.
TYPE_METRICS_SNAPSHOT_SQL = """
WITH fresh AS (
  SELECT DATE '2026-03-08' AS report_date, attempt_type,
         avg(CASE WHEN is_correct THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS correct_ratio
  FROM raw_stats GROUP BY attempt_type
), rejected AS (
  SELECT count(*) FILTER (WHERE attempt_type IS NULL OR length(attempt_type) > 50) > 0 AS r FROM fresh
)
SELECT report_date, attempt_type, correct_ratio FROM agg_type_metrics
WHERE report_date <> DATE '2026-03-08' OR (SELECT r FROM rejected)
UNION ALL
SELECT * FROM fresh WHERE NOT (SELECT r FROM rejected)
"""


def type_metrics_snapshot(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08"
                          ) -> DataFrame:
    """Replace the per-type snapshot of ``ds``; returns agg_type_metrics."""
    wh, _ = store_copy(spark, tables_dir, ("agg_type_metrics",),
                             attached=("raw_stats",))
    try:
        reporting.type_metrics_snapshot(wh, ds)
    except ConstraintError:
        pass
    return wh.table(AGG_TYPE_METRICS.name)


def configured_reports(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08") -> DataFrame:
    """Run every configured report spec for ``ds``; returns one status row per spec."""
    wh, run_dir = store_copy(spark, tables_dir, ("agg_user_attempts", "agg_type_metrics"),
                             attached=("raw_stats",))
    specs = reporting.load_specs(folder_table(spark, tables_dir, "report_specs"))
    return reporting.configured_reports(wh, specs, ds, f"{run_dir}/exports",
                                        raise_on_failure=False)


def validate_report_specs(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08"
                          ) -> DataFrame:
    """Per configured spec: declaration, keys and query checked without writing."""
    wh, _ = store_copy(spark, tables_dir, (),
                             attached=("raw_stats",))
    return reporting.validate_report_specs(wh, folder_table(spark, tables_dir, "report_specs"), ds)


# Reference SQL (DuckDB) for report_backfill: every requested configured-reports date is
# replaced by user_attempts for it, unless a NULL or over-long learner id rejects that date.
REPORT_BACKFILL_SQL = """
WITH dates AS (
  SELECT DISTINCT ds AS d, CAST(date_trunc('week', ds) AS DATE) AS w
  FROM run_requests WHERE job_name = 'configured_reports'
), fresh AS (
  SELECT dates.d AS report_date, r.lti_user_id, CAST(count(*) AS INTEGER) AS attempts_count
  FROM dates JOIN raw_stats r ON r.upload_period = dates.w
  GROUP BY 1, 2
), rejected AS (
  SELECT DISTINCT report_date FROM fresh WHERE lti_user_id IS NULL OR length(lti_user_id) > 255
)
SELECT report_date, lti_user_id, attempts_count FROM agg_user_attempts
WHERE report_date NOT IN (SELECT d FROM dates) OR report_date IN (SELECT report_date FROM rejected)
UNION ALL
SELECT * FROM fresh WHERE report_date NOT IN (SELECT report_date FROM rejected)
"""


def report_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-run snapshots for every date configured reports were requested for."""
    wh, _ = store_copy(spark, tables_dir, ("agg_user_attempts", "agg_type_metrics"),
                             attached=("raw_stats",))
    requests = folder_table(spark, tables_dir, "run_requests")
    dates = [r.ds for r in requests.where(F.col("job_name") == "configured_reports")
             .select("ds").distinct().collect()]
    reporting.report_backfill(wh, dates)
    return wh.table(AGG_USER_ATTEMPTS.name)


# Reference SQL (DuckDB) for incremental_type_metrics at its default date.
INCREMENTAL_TYPE_METRICS_SQL = """
SELECT DATE '2026-03-08' AS report_date, attempt_type, count(*) AS attempts,
       avg(CASE WHEN is_correct THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS correct_ratio
FROM raw_stats GROUP BY attempt_type
"""


def incremental_type_metrics(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08"
                             ) -> DataFrame:
    """Per-type ratio from per-week partials, after refreshing the week of ``ds``."""
    wh, _ = store_copy(spark, tables_dir, (),
                             attached=("raw_stats",))
    reporting.refresh_type_partials(wh)
    reporting.refresh_type_partials(wh, [monday_of(ds)])
    return reporting.incremental_type_metrics(wh, ds)


# Reference SQL (DuckDB) for export_user_attempts_csv at its default date.
EXPORT_USER_ATTEMPTS_CSV_SQL = """
SELECT report_date, lti_user_id, attempts_count FROM agg_user_attempts
WHERE report_date = DATE '2026-03-01'
"""


def export_user_attempts_csv(spark: SparkSession, tables_dir: str, ds: str = "2026-03-01"
                             ) -> DataFrame:
    """Export one date's per-learner snapshot as CSV; returns the file read back."""
    return _export_snapshot(spark, tables_dir, AGG_USER_ATTEMPTS, ds)


# Reference SQL (DuckDB) for export_type_metrics_csv at its default date.
EXPORT_TYPE_METRICS_CSV_SQL = """
SELECT report_date, attempt_type, correct_ratio FROM agg_type_metrics
WHERE report_date = DATE '2026-03-01'
"""


def export_type_metrics_csv(spark: SparkSession, tables_dir: str, ds: str = "2026-03-01"
                            ) -> DataFrame:
    """Export one date's per-type snapshot as CSV; returns the file read back."""
    return _export_snapshot(spark, tables_dir, AGG_TYPE_METRICS, ds)


def _export_snapshot(spark, tables_dir, spec, ds) -> DataFrame:
    d = as_date(ds)
    run_dir = new_run_dir(spark, "export")
    rows = folder_table(spark, tables_dir, spec.name).where(F.col("report_date") == F.lit(d))
    target = snapshot_export_path(f"{run_dir}/exports", spec.name, d.isoformat())
    n = write_single_csv(rows.select(*spec.names), target, list(spec.key))
    if n == 0:
        return spark.createDataFrame([], spec.schema)
    return read_csv(spark, target, _plain(spec.schema))


# Reference SQL (DuckDB) for export_snapshot_backfill's manifest.
EXPORT_SNAPSHOT_BACKFILL_SQL = """
SELECT 'agg_user_attempts' AS table_name, report_date,
       'reports/dynamic/agg_user_attempts_' || strftime(report_date, '%Y-%m-%d') || '.csv' AS file,
       count(*) AS rows
FROM agg_user_attempts GROUP BY report_date
UNION ALL
SELECT 'agg_type_metrics', report_date,
       'reports/dynamic/agg_type_metrics_' || strftime(report_date, '%Y-%m-%d') || '.csv',
       count(*)
FROM agg_type_metrics GROUP BY report_date
"""


def export_snapshot_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-export every stored date of both snapshot tables; one manifest row per file."""
    run_dir = new_run_dir(spark, "export")
    parts = [reporting.export_all_dates(folder_table(spark, tables_dir, spec.name), spec,
                                        f"{run_dir}/exports")
             for spec in (AGG_USER_ATTEMPTS, AGG_TYPE_METRICS)]
    return parts[0].unionByName(parts[1])


def export_snapshot_parts(spark: SparkSession, tables_dir: str, ds: str = "2026-03-01",
                          max_rows: int = 250) -> DataFrame:
    """Export one date's per-learner snapshot as several ordered CSV files; returns them read back."""
    d = as_date(ds)
    rows = (folder_table(spark, tables_dir, AGG_USER_ATTEMPTS.name)
            .where(F.col("report_date") == F.lit(d)).select(*AGG_USER_ATTEMPTS.names))
    folder = snapshot_parts_path(f"{new_run_dir(spark, 'export')}/exports", AGG_USER_ATTEMPTS.name, d.isoformat())
    if write_csv_parts(rows, folder, "lti_user_id", max_rows) == 0:
        return rows.withColumn("part", F.lit(None).cast("int"))
    return read_csv_parts(spark, folder, _plain(AGG_USER_ATTEMPTS.schema), "lti_user_id")


def export_manifest(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08") -> DataFrame:
    """Export every stored snapshot and the summary, then list the files that landed."""
    root = f"{new_run_dir(spark, 'export')}/exports"
    for spec in (AGG_USER_ATTEMPTS, AGG_TYPE_METRICS):
        reporting.export_all_dates(folder_table(spark, tables_dir, spec.name), spec, root)
    write_single_csv(folder_table(spark, tables_dir, AGG_STATS.name).select(*AGG_STATS.names),
                     summary_export_path(root, as_date(ds).isoformat()), ["period"])
    return list_exports(spark, root)


# Reference SQL (DuckDB) for export_summary_csv: the whole summary table.
EXPORT_SUMMARY_CSV_SQL = """
SELECT period, total_attempts, correct_ratio, last_updated FROM agg_stats
"""


def export_summary_csv(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08") -> DataFrame:
    """Export the whole summary table as CSV named by ``ds``; returns the file read back."""
    d = as_date(ds)
    run_dir = new_run_dir(spark, "export")
    target = summary_export_path(f"{run_dir}/exports", d.isoformat())
    n = write_single_csv(folder_table(spark, tables_dir, "agg_stats").select(*AGG_STATS.names), target,
                         ["period"])
    if n == 0:
        return spark.createDataFrame([], AGG_STATS.schema)
    return read_csv(spark, target, AGG_STATS.schema)


def _plain(schema: T.StructType) -> T.StructType:
    """The schema with VARCHAR columns read as plain text."""
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(
        f.dataType, (T.VarcharType, T.CharType)) else f.dataType, f.nullable) for f in schema.fields])


def sql_transform(spark: SparkSession, tables_dir: str, ds: str = "2026-03-08") -> DataFrame:
    """Run an example transform script against a copy of the store.

    The script rebuilds the week's summary row in SQL: it deletes nothing,
    overwrites the period's partition of agg_stats with a recomputation from
    raw_stats, and the function returns agg_stats afterwards.
    """
    wh, _ = store_copy(spark, tables_dir, ("agg_stats",), attached=("raw_stats",))
    with wh.using():
        transform.sql_transform(spark, sql=transform.WEEK_SUMMARY_SCRIPT, ds=ds)
    return wh.table(AGG_STATS.name)
