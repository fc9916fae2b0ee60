"""Finishing a stopped schedule: rerun the jobs whose latest request did not succeed."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attemptflow.functions.dates import as_date, monday_of, utc_clock
from attemptflow.operators.reconcile import restart_unfinished_runs
from attemptflow.plans import loading, reporting
from attemptflow.sinks.warehouse import RAW_STATS, RUN_REQUESTS, Warehouse

LOG = logging.getLogger(__name__)

# Jobs that can be rerun, in their order within a date: reports need the loaded week.
JOBS = ("weekly_load", "gated_weekly_load", "configured_reports")


def rerun_backlog(wh: Warehouse, responses: DataFrame, specs: list[reporting.ReportSpec],
                  export_root: str, also: Iterable[tuple[str, str | dt.date]] = ()) -> DataFrame:
    """Rerun every unfinished (job, date) of the store's request log, oldest date first.

    ``also`` names further pairs to run. A failed rerun changes only what its
    job had finished and doesn't stop later ones; an unknown job fails. Each
    outcome is added to the log at once, so a further start repeats only
    failures. Returns job_name, ds, outcome ('success' or 'failed') and
    week_rows, the raw rows of the date's week right after the rerun.
    """
    log = wh.table(RUN_REQUESTS.name)
    pairs = {(r.job_name, r.ds) for r in restart_unfinished_runs(log).collect()}
    pairs |= {(job, as_date(ds)) for job, ds in also}
    last = log.agg(F.max("run_id").alias("run_id"), F.max("requested_at").alias("requested_at")).first()
    run_id = last.run_id or 0
    outcomes = []
    for job, ds in sorted(pairs, key=_run_order):
        # A log written by a clock ahead of this one must not hide the new entry.
        started = max(utc_clock(), last.requested_at or dt.datetime.min)
        outcome = "success"
        try:
            _run(wh, responses, specs, export_root, job, ds)
        except Exception as error:  # the log keeps the outcome, later runs go on
            LOG.warning("%s for %s failed: %s", job, ds, error)
            outcome = "failed"
        run_id += 1
        wh.append(RUN_REQUESTS.name, wh.spark.createDataFrame(
            [(run_id, job, ds, started, outcome, max(utc_clock(), started))], RUN_REQUESTS.columns))
        rows = 0 if ds is None else wh.table(RAW_STATS.name).where(
            F.col("upload_period") == F.lit(monday_of(ds))).count()
        outcomes.append((job, ds, outcome, rows))
    return wh.spark.createDataFrame(
        outcomes, "job_name string, ds date, outcome string, week_rows bigint")


def _run_order(pair: tuple[str | None, dt.date | None]) -> tuple:
    job, ds = pair
    return ds or dt.date.min, JOBS.index(job) if job in JOBS else len(JOBS), job or ""


def _run(wh: Warehouse, responses: DataFrame, specs: list[reporting.ReportSpec], export_root: str,
         job: str | None, ds: dt.date | None) -> None:
    if ds is None or job not in JOBS:
        raise ValueError("no such job or no date")
    if job == "weekly_load":
        loading.weekly_load(wh, responses, ds, export_root)
    elif job == "gated_weekly_load":
        loading.gated_weekly_load(wh, responses, ds, export_root)
    else:
        reporting.configured_reports(wh, specs, ds, export_root)
