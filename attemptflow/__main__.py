"""Command line for the store's jobs, for ``spark-submit`` or ``python -m attemptflow``.

Every command works on one store (a Spark database of Parquet tables at a
location) and takes the logical run date where it needs one; scheduling and
retries stay with whatever runs the command. Exit status is 0 on success and
1 when a load is rejected, a gate or a check fails, or a report spec fails.

    python -m attemptflow --database attempts --location s3a://bucket/attempts \\
        load --ds 2026-03-08 --export-root s3a://bucket/exports
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from attemptflow.functions.dates import as_date, monday_of, utc_clock
from attemptflow.plans import backlog, checks, loading, reporting, transform
from attemptflow.sinks.warehouse import Warehouse
from attemptflow.sources.http_source import fetch_weeks, land_responses


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="attemptflow", description=__doc__.split("\n")[0])
    p.add_argument("--database", required=True, help="Spark database of the store")
    p.add_argument("--location", required=True, help="folder (any Hadoop URI) holding its tables")
    sub = p.add_subparsers(dest="command", required=True)

    f = sub.add_parser("fetch", help="fetch API weeks and land the responses unchanged")
    f.add_argument("--url", required=True)
    f.add_argument("--weeks", required=True, help="comma-separated dates; each names its week")
    f.add_argument("--pages", type=int, default=1)
    f.add_argument("--client")
    f.add_argument("--client-key-conf",
                   help="name of a Spark setting holding the client key, so it stays off the command line")

    for name, text in (("load", "load one week strictly, refresh its summary, export"),
                       ("load-quarantine", "load one week, setting invalid records aside"),
                       ("gated-load", "load, summarise and export only if the week is in both tables")):
        c = sub.add_parser(name, help=text)
        c.add_argument("--ds", required=True)
        c.add_argument("--export-root", required=True)

    sub.add_parser("backfill", help="load every week the landed responses hold")
    sub.add_parser("load-changed", help="load the weeks whose responses are newer than their summary")
    b = sub.add_parser("rerun-backlog", help="rerun the jobs whose latest request did not succeed")
    b.add_argument("--specs", required=True, help="Parquet table of report specs")
    b.add_argument("--export-root", required=True)
    r = sub.add_parser("summary-refresh", help="recompute and upsert summary rows")
    r.add_argument("--ds", help="one week (default: every loaded week)")

    rep = sub.add_parser("reports", help="run the configured report specs for a date")
    rep.add_argument("--specs", required=True, help="Parquet table of report specs")
    rep.add_argument("--ds", required=True)
    rep.add_argument("--export-root", required=True)

    rb = sub.add_parser("report-backfill", help="re-run the per-learner and per-type snapshots")
    rb.add_argument("--dates", required=True, help="comma-separated run dates")

    ck = sub.add_parser("checks", help="run a stored check set; exit 1 when not ready")
    ck.add_argument("--checks", required=True, help="Parquet table of readiness checks")
    ck.add_argument("--set", required=True, dest="check_set")
    ck.add_argument("--ds", required=True)

    t = sub.add_parser("transform", help="run a SQL script with :ds, :week_start, :week_end")
    t.add_argument("--sql-file", required=True)
    t.add_argument("--ds", required=True)
    return p


def run(args: list[str], spark: SparkSession | None = None) -> int:
    """Run one command; returns the exit status."""
    opts = _parser().parse_args(args)
    spark = spark or SparkSession.builder.appName(f"attemptflow-{opts.command}").getOrCreate()
    wh = Warehouse(spark, opts.database, opts.location)
    cmd = opts.command
    try:
        if cmd == "fetch":
            weeks = [w.strip() for w in opts.weeks.split(",") if w.strip()]
            key = spark.conf.get(opts.client_key_conf) if opts.client_key_conf else None
            n = land_responses(wh, fetch_weeks(spark, opts.url, weeks, opts.pages, opts.client, key))
            print(f"landed {n} responses")
        elif cmd in ("load", "load-quarantine"):
            report = loading.weekly_load(wh, wh.table("api_responses"), opts.ds, opts.export_root,
                                         strict=cmd == "load")
            print(f"loaded {report.loaded}, skipped {report.skipped}, quarantined {report.quarantined}")
        elif cmd == "gated-load":
            loading.gated_weekly_load(wh, wh.table("api_responses"), opts.ds, opts.export_root)
        elif cmd == "backfill":
            report = loading.weekly_backfill(wh, wh.table("api_responses"))
            print(f"loaded {report.loaded}, skipped {report.skipped}, quarantined {report.quarantined}")
        elif cmd == "load-changed":
            loading.load_changed_weeks(wh, wh.table("api_responses")).show(truncate=False)
        elif cmd == "rerun-backlog":
            specs = reporting.load_specs(spark.read.parquet(opts.specs))
            outcomes = backlog.rerun_backlog(wh, wh.table("api_responses"), specs, opts.export_root)
            outcomes.show(truncate=False)
            return 0 if outcomes.where("outcome = 'failed'").isEmpty() else 1
        elif cmd == "summary-refresh":
            weeks = None if opts.ds is None else [monday_of(opts.ds)]
            print(f"summary rows written: {loading.refresh_summary(wh, weeks, utc_clock())}")
        elif cmd == "reports":
            specs = reporting.load_specs(spark.read.parquet(opts.specs))
            reporting.configured_reports(wh, specs, opts.ds, opts.export_root).show(truncate=False)
        elif cmd == "report-backfill":
            dates = [as_date(d) for d in opts.dates.split(",") if d.strip()]
            outcome = reporting.report_backfill(wh, dates)
            for d, status in sorted(outcome.items()):
                print(d, status)
            if any(s != "ok" for s in outcome.values()):
                return 1
        elif cmd == "checks":
            with wh.using():
                ready, rows = checks.readiness_checks(spark, spark.read.parquet(opts.checks),
                                                      opts.check_set, opts.ds)
                rows.show(truncate=False)
            return 0 if ready else 1
        elif cmd == "transform":
            with wh.using():
                transform.sql_transform(spark, path=opts.sql_file, ds=opts.ds)
    except (loading.LoadRejected, loading.GateFailed, reporting.ReportsFailed) as error:
        print(f"{cmd} failed: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(run(sys.argv[1:]))
