"""Running weekly counts over raw rows read as a stream.

The counts are Spark's stateful streaming aggregates in update mode: each
micro-batch emits the current totals of the keys it touched, and the sink
upserts them into a keyed table, so a replayed batch writes the same values
again. No watermark is used: a row counts toward its upload_period however
late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attemptflow.functions.coercion import true_count
from attemptflow.functions.dates import clock_column, utc_clock
from attemptflow.sinks.warehouse import AGG_STATS, TableSpec, Warehouse
from attemptflow.streaming.common import run_batches

WEEKLY_TYPE_COUNTS = TableSpec(
    "stream_weekly_type_counts",
    "week DATE, attempt_type STRING, attempts BIGINT, correct BIGINT",
    "week", ("week", "attempt_type"))
LEARNER_WEEK_COUNTS = TableSpec(
    "stream_learner_week_counts",
    "week DATE, lti_user_id STRING, attempts BIGINT",
    "week", ("week", "lti_user_id"))


def stream_weekly_type_counts(wh: Warehouse, raw_stream: DataFrame, checkpoint: str,
                              once: bool = True):
    """Keep attempts and correct attempts per (week, attempt type) current."""
    wh.ensure(WEEKLY_TYPE_COUNTS)
    counts = (raw_stream.groupBy(F.col("upload_period").alias("week"), "attempt_type")
              .agg(F.count(F.lit(1)).alias("attempts"), true_count("is_correct").alias("correct")))
    return run_batches(counts, lambda batch, _: wh.upsert(WEEKLY_TYPE_COUNTS.name, batch),
                       checkpoint, once=once)


def stream_user_attempts(wh: Warehouse, raw_stream: DataFrame, checkpoint: str,
                         once: bool = True):
    """Keep attempts per (week, learner) current in a keyed table.

    The state holds one counter per (week, learner); it is kept in RocksDB so
    it can outgrow executor memory.
    """
    wh.ensure(LEARNER_WEEK_COUNTS)
    counts = (raw_stream.groupBy(F.col("upload_period").alias("week"), "lti_user_id")
              .agg(F.count(F.lit(1)).alias("attempts")))
    return run_batches(counts, lambda batch, _: wh.upsert(LEARNER_WEEK_COUNTS.name, batch),
                       checkpoint, once=once, rocksdb=True)


def stream_summary_upsert(wh: Warehouse, raw_stream: DataFrame, checkpoint: str,
                          once: bool = True):
    """Maintain the weekly summary table from raw rows, one upserted row per week.

    ``last_updated`` is the time the micro-batch that last changed the week
    was written; periods never seen in the stream keep their stored rows.
    """
    wh.ensure(AGG_STATS)
    totals = (raw_stream.groupBy(F.col("upload_period").alias("period"))
              .agg(F.count(F.lit(1)).alias("n"), true_count("is_correct").alias("c")))

    def write(batch: DataFrame, _epoch: int) -> None:
        clock = utc_clock()
        rows = batch.select(
            "period", F.col("n").cast("int").alias("total_attempts"),
            (F.col("c") / F.col("n")).cast("double").alias("correct_ratio"),
            clock_column(clock).alias("last_updated"))
        wh.upsert(AGG_STATS.name, rows)

    return run_batches(totals, write, checkpoint, once=once)
