"""Publishing the CSV exports of a run as a whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptflow.functions.dates import as_date
from attemptflow.plans.reporting import SNAPSHOT_COLUMN
from attemptflow.sinks.export import export_manifest, snapshot_export_path, summary_export_path, write_csvs_together
from attemptflow.sinks.warehouse import AGG_STATS, AGG_TYPE_METRICS, AGG_USER_ATTEMPTS

SNAPSHOTS = (AGG_USER_ATTEMPTS, AGG_TYPE_METRICS)


def publish_run(tables: dict[str, DataFrame], ds: str | dt.date, export_root: str) -> dict[str, int]:
    """Export both snapshots of ``ds`` and the whole weekly summary, all three or none.

    ``tables`` holds the rows of the three tables by name. Returns the rows
    exported by file; a table without rows gets no file. When an export fails,
    the error is raised and the folder is as it was before.
    """
    day = as_date(ds)
    files = [(tables[t.name].where(F.col(SNAPSHOT_COLUMN) == F.lit(day)).select(*t.names),
              snapshot_export_path(export_root, t.name, day.isoformat()), list(t.key)) for t in SNAPSHOTS]
    summary = tables[AGG_STATS.name].select(*AGG_STATS.names)
    files.append((summary, summary_export_path(export_root, day.isoformat()), list(AGG_STATS.key)))
    return write_csvs_together(summary.sparkSession, export_root, files)


def published_runs(spark: SparkSession, export_root: str, dates: list[str]) -> DataFrame:
    """Which exports of each date readers can see: ``ds``, ``table_name``, ``published`` and ``rows``."""
    names = {t.name: t.name for t in SNAPSHOTS} | {"agg_results": AGG_STATS.name}
    wanted = spark.createDataFrame([(as_date(d), file, table) for d in dates for file, table in names.items()],
                                   "ds date, file string, table_name string")
    found = export_manifest(spark, export_root).select(
        F.col("file_date").alias("ds"), F.col("table_name").alias("file"), "rows")
    return wanted.join(found, ["ds", "file"], "left").select(
        "ds", "table_name", F.col("rows").isNotNull().alias("published"), F.coalesce("rows", F.lit(0)).alias("rows"))
