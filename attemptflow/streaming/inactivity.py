"""Learners who stop practising, reported while attempts are being loaded.

Only each learner's spans of steady practice are kept. New attempts join,
lengthen or add spans, and late ones close a break that was none. Joining the
same attempts again changes nothing, so a repeated micro-batch does no harm.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attemptflow.operators.learners import joined_spans, learner_breaks, merge_spans
from attemptflow.sinks.warehouse import TableSpec, Warehouse
from attemptflow.streaming.clock import follow_clock

# ``through`` names the weeks read so far: attempts loaded for weeks before that day.
PRACTICE_SPANS = TableSpec(
    "practice_spans",
    "lti_user_id STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, through DATE",
    "through", ("through", "lti_user_id", "started_at"))
PAUSE = dt.timedelta(days=14)


def stream_inactive_learners(wh: Warehouse, attempts: Callable[[dt.date, dt.date], DataFrame], checkpoint: str,
                             first_week: dt.date, last_week: dt.date | None = None,
                             pause: dt.timedelta = PAUSE) -> StreamingQuery:
    """Keep the store's ``practice_spans`` current, which ``inactive_learners`` reads.

    ``attempts(start, end)`` gives the attempts loaded for the weeks from
    ``start`` until before ``end``; every week is read once.
    """
    wh.ensure(PRACTICE_SPANS)

    def add(after: dt.datetime, before: dt.datetime) -> None:
        spans = wh.table(PRACTICE_SPANS.name)
        known = spans.where(F.col("through") == after.date()).drop("through")
        fresh = joined_spans(attempts(after.date(), before.date()), pause)
        wh.replace_partitions(PRACTICE_SPANS.name, merge_spans(known.union(fresh), pause).withColumn(
            "through", F.lit(before.date())))
        # Only the batch just done can be repeated, and it needs no older spans than those it started from.
        for row in spans.where(F.col("through") < after.date()).select("through").distinct().collect():
            wh.clear_partition(PRACTICE_SPANS.name, row.through)

    def midnight(day: dt.date) -> dt.datetime:
        return dt.datetime.combine(day, dt.time())

    until = None if last_week is None else midnight(last_week + dt.timedelta(days=7))
    return follow_clock(wh.spark, add, checkpoint, midnight(first_week), until, dt.timedelta(days=7))


def inactive_learners(wh: Warehouse, pause: dt.timedelta = PAUSE) -> DataFrame:
    """One row per learner and break of at least ``pause``, as far as the stream has come.

    ``returned_at`` is NULL for learners who are still away at the latest
    attempt of all, so a tutor can write to them before they are back.
    """
    spans = wh.table(PRACTICE_SPANS.name)
    latest = spans.agg(F.max("through")).first()[0]
    return learner_breaks(spans.where(F.col("through") == F.lit(latest)).drop("through"), pause)
