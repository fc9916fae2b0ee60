"""Following the attempts API: every new response is landed once.

Each micro-batch asks for the responses of one window of time (``clock``), so a
load never fetches whole weeks again. After a stop within a window, only what
it hadn't landed yet is added.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attemptflow.sinks.warehouse import TableSpec, Warehouse
from attemptflow.streaming.clock import follow_clock

API_PAGES = TableSpec(
    "api_page_responses",
    "response_id BIGINT, client STRING, requested_start DATE, requested_end DATE, page BIGINT, "
    "fetched_at TIMESTAMP_NTZ, status_code INT, body STRING",
    "requested_start", ("response_id",))


def stream_api_pages(wh: Warehouse, fetch: Callable[[dt.datetime, dt.datetime], DataFrame], checkpoint: str,
                     begin: dt.datetime, until: dt.datetime | None = None,
                     step: dt.timedelta = dt.timedelta(hours=1), delay: dt.timedelta = dt.timedelta(0)
                     ) -> StreamingQuery:
    """Land the responses that ``fetch(after, before)`` gives for every window of time since ``begin``.

    Responses go to the store's ``api_page_responses`` unchanged, with the ids
    the API gave them. ``delay`` is for an API that shows new responses late;
    see ``follow_clock`` for the other parameters.
    """
    wh.ensure(API_PAGES)

    def land(after: dt.datetime, before: dt.datetime) -> None:
        landed = wh.table(API_PAGES.name).where(F.col("fetched_at").between(after, before)).select("response_id")
        wh.append(API_PAGES.name, fetch(after, before).join(landed, "response_id", "left_anti"))

    return follow_clock(wh.spark, land, checkpoint, begin, until, step, delay)
