"""Weekly loads from landed API responses into the raw table and the summary.

A load takes the responses already landed in ``api_responses`` (see
``sources.http_source`` for fetching them), picks per page the status-200
response fetched last, parses its records, coerces them to raw rows stamped
with the requested Monday, gives them new ids and replaces the week's
partition of ``raw_stats``. It then upserts the week's row of ``agg_stats``
and exports the whole summary table as a dated CSV.

Checks run before anything is written, so a rejected week leaves every table
as it was. Several weeks load in one job: one parse, one id assignment, one
dynamic partition overwrite, one summary upsert - the same tables as loading
them one at a time, in any order.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attemptflow.functions.dates import as_date, monday_of, utc_clock
from attemptflow.operators.reconcile import period_ready
from attemptflow.operators.reports import correct_ratio, period_summary_all
from attemptflow.sinks.export import read_csv, summary_export_path, write_single_csv
from attemptflow.sinks.warehouse import (
    AGG_STATS,
    LOAD_QUARANTINE,
    RAW_STATS,
    Warehouse,
)
from attemptflow.sources.api import (
    chosen_responses,
    explode_records,
    page_choices,
    rejection_reasons,
    staged_rows,
    week_readiness,
)


class LoadRejected(RuntimeError):
    """A strict load found missing pages, unreadable bodies or invalid records."""


class GateFailed(RuntimeError):
    """The week did not reach both the raw table and the summary."""


@dataclasses.dataclass
class LoadReport:
    """What a load did, per requested week."""

    loaded: dict[dt.date, int]        # rows written per replaced week
    skipped: dict[dt.date, str]       # weeks left unchanged, with the reason
    quarantined: dict[dt.date, int]   # invalid records set aside per week


def _week_list(values) -> list[dt.date]:
    return sorted({as_date(v) for v in values})


def load_weeks(wh: Warehouse, responses: DataFrame, weeks: list[dt.date] | None = None,
               strict: bool = False, clock: dt.datetime | None = None,
               null_as: bool = True) -> LoadReport:
    """Load the given requested weeks (all weeks in the responses when None).

    ``strict`` fails the job, before any write, on a week that was never
    fetched, on a missing or unreadable page or on any invalid record. Otherwise a week with a missing or
    unreadable page is skipped and invalid records are quarantined.
    """
    clock = clock or utc_clock()
    wh.ensure(RAW_STATS)
    wh.ensure(AGG_STATS)
    wh.ensure(LOAD_QUARANTINE)
    if weeks is not None:
        responses = responses.where(F.col("requested_start").isin(_week_list(weeks)))

    parsed = chosen_responses(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        readiness = week_readiness(responses, parsed).select(
            "requested_start", "loadable", "pages_without_success", "pages_unreadable").collect()
        skipped = {r.requested_start: (f"{r.pages_without_success} pages without a good response, "
                                       f"{r.pages_unreadable} unreadable")
                   for r in readiness if not r.loadable}
        for week in set(_week_list(weeks or [])) - {r.requested_start for r in readiness}:
            skipped[week] = "never fetched"
        if strict and skipped:
            raise LoadRejected(f"weeks not loadable: {skipped}")
        loadable = [r.requested_start for r in readiness if r.loadable]
        if not loadable:
            return LoadReport({}, skipped, {})
        bad_counts, loaded = _write_batch(
            wh, parsed.where(F.col("requested_start").isin(loadable)), loadable, strict, null_as)
    finally:
        parsed.unpersist()
    refresh_summary(wh, sorted(loaded), clock)
    return LoadReport(loaded, skipped, bad_counts)


def _write_batch(wh: Warehouse, parsed: DataFrame, weeks: list[dt.date], strict: bool,
                 null_as: bool) -> tuple[dict[dt.date, int], dict[dt.date, int]]:
    """Check the parsed records of loadable weeks, quarantine or reject, then write.

    Returns (invalid records per week, rows written per replaced week). Weeks
    without a valid record keep their old rows. Nothing is written when a
    strict load finds invalid records.
    """
    records = rejection_reasons(explode_records(parsed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_week = (records.groupBy("requested_start")
                    .agg(F.count(F.when(F.size("reasons") > 0, F.lit(1))).alias("bad"),
                         F.count(F.when(F.size("reasons") == 0, F.lit(1))).alias("good"))
                    .collect())
        bad_counts = {r.requested_start: r.bad for r in per_week if r.bad}
        loaded = {r.requested_start: r.good for r in per_week if r.good}
        invalid = records.where(F.size("reasons") > 0)
        if strict and bad_counts:
            raise LoadRejected(f"invalid records per week: {bad_counts}")
        if not strict:
            wh.replace_partitions(LOAD_QUARANTINE.name, invalid.select(
                "response_id", "position", F.array_join("reasons", ";").alias("reason"),
                F.to_json("record").alias("record"), "requested_start"))
            # weeks now free of invalid records drop what an earlier run set aside
            clean = [w for w in weeks if w not in bad_counts]
            stale = (wh.table(LOAD_QUARANTINE.name)
                     .where(F.col("requested_start").isin(clean))
                     .select("requested_start").distinct().collect()) if clean else []
            for r in stale:
                wh.clear_partition(LOAD_QUARANTINE.name, r.requested_start)
        valid = staged_rows(records.where(F.size("reasons") == 0), null_as)
        wh.replace_partitions(RAW_STATS.name, wh.with_new_ids(RAW_STATS.name, valid), id_column="id")
    finally:
        records.unpersist()
    return bad_counts, loaded


def refresh_summary(wh: Warehouse, weeks: list[dt.date] | None, clock: dt.datetime) -> int:
    """Recompute the summary rows of ``weeks`` (all loaded weeks when None) and upsert them.

    The summary is keyed and partitioned by period, so the upsert is a
    dynamic overwrite of the touched periods; an empty week writes nothing.
    """
    wh.ensure(RAW_STATS)
    wh.ensure(AGG_STATS)
    raw = wh.table(RAW_STATS.name)
    if weeks is not None:
        if not weeks:
            return 0
        raw = raw.where(F.col("upload_period").isin(_week_list(weeks)))
    return wh.upsert(AGG_STATS.name, period_summary_all(raw, clock))


def export_summary(wh: Warehouse, export_root: str, ds: str | dt.date) -> bool:
    """Export the whole summary table as ``reports/agg_results_{ds}.csv``; False when empty."""
    target = summary_export_path(export_root, as_date(ds).isoformat())
    return write_single_csv(wh.table(AGG_STATS.name), target, ["period"]) > 0


def weekly_load(wh: Warehouse, responses: DataFrame, ds: str | dt.date, export_root: str,
                clock: dt.datetime | None = None, strict: bool = True) -> LoadReport:
    """Load the week of ``ds``, refresh its summary row and export the summary table."""
    clock = clock or utc_clock()
    report = load_weeks(wh, responses, [monday_of(ds)], strict=strict, clock=clock)
    if not report.loaded:
        refresh_summary(wh, [monday_of(ds)], clock)
    export_summary(wh, export_root, ds)
    return report


def gated_weekly_load(wh: Warehouse, responses: DataFrame, ds: str | dt.date, export_root: str,
                      clock: dt.datetime | None = None) -> DataFrame:
    """Load and summarise the week of ``ds``; export only when it reached both tables.

    Raises ``GateFailed`` without exporting when the raw table or the summary
    lacks the week afterwards. Returns the exported rows read back.
    """
    clock = clock or utc_clock()
    report = load_weeks(wh, responses, [monday_of(ds)], strict=False, clock=clock)
    if not report.loaded:
        refresh_summary(wh, [monday_of(ds)], clock)
    gate = period_ready(wh.table(RAW_STATS.name), wh.table(AGG_STATS.name), ds).first()
    if not gate.ready:
        raise GateFailed(f"week {gate.week}: in raw {gate.in_raw}, in summary {gate.in_summary}")
    export_summary(wh, export_root, ds)
    target = summary_export_path(export_root, as_date(ds).isoformat())
    return read_csv(wh.spark, target, AGG_STATS.schema)


def weekly_backfill(wh: Warehouse, responses: DataFrame, clock: dt.datetime | None = None
                    ) -> LoadReport:
    """Load every week the responses hold in one job, quarantining invalid records."""
    return load_weeks(wh, responses, None, strict=False, clock=clock)


def load_changed_weeks(wh: Warehouse, responses: DataFrame, clock: dt.datetime | None = None
                       ) -> DataFrame:
    """Load only the weeks whose API data is newer than their summary.

    Returns one row per week of the responses: week, reason ('new' without a
    summary row, 'changed' when a response to load was fetched after the
    summary was written, else 'unchanged'), loaded (its raw rows were
    replaced), and the week's total_attempts and correct_ratio afterwards.
    """
    fetched = page_choices(responses).groupBy(F.col("requested_start").alias("week")).agg(
        F.max("chosen_fetched_at").alias("fetched_at"))
    written = wh.table(AGG_STATS.name).select(
        F.col("period").alias("week"), "last_updated", F.lit(True).alias("summarised"))
    reason = (F.when(F.col("summarised").isNull(), "new")
              .when(F.col("last_updated").isNull() | (F.col("last_updated") < F.col("fetched_at")), "changed")
              .otherwise("unchanged"))
    reasons = {r.week: r.reason for r in
               fetched.join(written, "week", "left").select("week", reason.alias("reason")).collect()}
    due = [w for w, why in reasons.items() if w is not None and why != "unchanged"]
    loaded = load_weeks(wh, responses, due, clock=clock).loaded if due else {}
    totals = (wh.table(RAW_STATS.name)
              .where(F.col("upload_period").isin([w for w in reasons if w is not None]))
              .groupBy(F.col("upload_period").alias("week"))
              .agg(F.count(F.lit(1)).alias("total_attempts"), correct_ratio().alias("correct_ratio")))
    outcome = wh.spark.createDataFrame(
        [(w, why, w in loaded) for w, why in reasons.items()], "week date, reason string, loaded boolean")
    return outcome.join(totals, "week", "left").select(
        "week", "reason", "loaded",
        F.coalesce("total_attempts", F.lit(0)).cast("bigint").alias("total_attempts"), "correct_ratio")
