"""Matching load requests with the API responses that follow them, to find loads left without data.

Requests and responses are logs that grow. A request is reported once, when its
time limit has passed, with every response that answered it. So each micro-batch
looks back by no more than the limit, and older entries are never read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attemptflow.functions.dates import week_start
from attemptflow.sinks.warehouse import TableSpec, Warehouse
from attemptflow.streaming.clock import follow_clock

REQUEST_ANSWERS = TableSpec(
    "request_answers",
    "run_id BIGINT, response_id BIGINT, status_code INT, wait_seconds BIGINT, batch STRING",
    "batch", ("run_id", "response_id"))
LOADS = ("weekly_load", "gated_weekly_load")

Log = Callable[[dt.datetime, dt.datetime], DataFrame]


def request_answers(requests: DataFrame, responses: DataFrame, limit: dt.timedelta) -> DataFrame:
    """Each load request with the responses for its week that came within ``limit``, or one row without any."""
    wait = F.col("fetched_at") - F.col("requested_at")
    answers = (week_start("ds") == F.col("requested_start")) & (wait >= F.lit(dt.timedelta(0))) & (wait <= F.lit(limit))
    loads = requests.where(F.col("job_name").isin(*LOADS))
    return loads.join(responses, answers, "left").withColumn("_second", F.lit(dt.timedelta(seconds=1))).select(
        "run_id", "response_id", "status_code", F.expr("(fetched_at - requested_at) DIV _second").alias("wait_seconds"))


def stream_request_answers(wh: Warehouse, requests: Log, responses: Log, checkpoint: str, begin: dt.datetime,
                           until: dt.datetime | None = None, limit: dt.timedelta = dt.timedelta(hours=24),
                           step: dt.timedelta = dt.timedelta(hours=1), delay: dt.timedelta = dt.timedelta(0)
                           ) -> StreamingQuery:
    """Add requests whose ``limit`` has passed to the store's ``request_answers``, with their responses.

    ``requests(after, before)`` and ``responses(after, before)`` give the log
    entries of a window of time, from ``after`` until before ``before``. Let
    ``delay`` cover the time by which the slower log may lag behind. See
    ``follow_clock`` for the other parameters.
    """
    wh.ensure(REQUEST_ANSWERS)

    def decide(after: dt.datetime, before: dt.datetime) -> None:
        decided = request_answers(requests(after - limit, before - limit), responses(after - limit, before), limit)
        # A repeated window replaces what it had written.
        wh.replace_partitions(REQUEST_ANSWERS.name, decided.withColumn("batch", F.lit(after.strftime("%Y%m%dT%H%M%S%f"))))

    return follow_clock(wh.spark, decide, checkpoint, begin, until, step, delay)
