"""Shared helpers of the runnable jobs: reading a table folder and copying it into a store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptflow.functions.dates import utc_clock
from attemptflow.session import new_run_dir
from attemptflow.sinks.warehouse import RAW_STATS, Warehouse
from attemptflow.sources.tables import read_table, table_path


def folder_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def store_copy(spark: SparkSession, tables_dir: str,
               names: tuple[str, ...] = ("raw_stats", "agg_stats", "agg_user_attempts",
                                         "agg_type_metrics"),
               attached: tuple[str, ...] = ()) -> tuple[Warehouse, str]:
    """A fresh store under the shared folder, filled from the folder's tables.

    Tables in ``attached`` are read in place and can't be written to.
    Returns the store and the run folder (exports go to ``<run>/exports``).
    """
    run_dir = new_run_dir(spark, "store")
    database = "attemptflow_" + run_dir.rsplit("-", 1)[-1]
    wh = Warehouse(spark, database, f"{run_dir}/tables")
    for name in names:
        spec = wh.ensure(name)
        wh.replace_partitions(spec.name, folder_table(spark, tables_dir, name))
    for name in attached:
        wh.attach(name, table_path(tables_dir, name))
    return wh, run_dir


def week_store(spark: SparkSession, tables_dir: str, weeks: list[dt.date]) -> tuple[Warehouse, str]:
    """A fresh store for loads of ``weeks``: it holds the summary and only these weeks' raw rows.

    New ids start above those of all raw rows. ``raw_after_load`` adds the other weeks.
    """
    wh, run_dir = store_copy(spark, tables_dir, ("agg_stats",))
    raw = folder_table(spark, tables_dir, "raw_stats")
    wh.replace_partitions(RAW_STATS.name, raw.where(F.col("upload_period").isin(weeks)))
    wh.record_id_high(RAW_STATS.name, raw.agg(F.max("id")).first()[0] or 0)
    return wh, run_dir


def raw_after_load(wh: Warehouse, tables_dir: str, weeks: list[dt.date]) -> DataFrame:
    """All raw rows after a load: the loaded weeks from the store, the others read in place."""
    others = folder_table(wh.spark, tables_dir, "raw_stats").where(
        ~F.coalesce(F.col("upload_period").isin(weeks), F.lit(False)))
    return others.select(*RAW_STATS.names).unionByName(wh.table(RAW_STATS.name))


def requested_weeks(responses: DataFrame) -> list[dt.date]:
    return [r[0] for r in responses.select("requested_start").distinct().collect() if r[0]]


def run_clock() -> dt.datetime:
    return utc_clock().replace(microsecond=0)

def folder_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folder_table(spark, tables_dir, "api_responses")
