"""A clock as a stream: windows of time, each read once.

Many sources can't be read as a stream but can be asked for a window of time:
an API, a database, a table whose partitions get replaced. The offsets of this
stream, kept in the checkpoint, say up to when such a source was read. A window
that was finished is never given again, and one that was interrupted comes
again with the same bounds.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.streaming import StreamingQuery

from attemptflow.streaming.common import run_batches


class ClockReader(SimpleDataSourceStreamReader):
    """Windows of ``step`` seconds from ``begin`` on, none of them past ``until`` or the present."""

    def __init__(self, options: dict[str, str]):
        self.begin = options["begin"]
        self.step = dt.timedelta(seconds=float(options["step"]))
        self.until = options.get("until")
        self.delay = dt.timedelta(seconds=float(options.get("delay", "0")))

    def initialOffset(self) -> dict:
        return {"at": self.begin}

    def _end(self) -> dt.datetime:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - self.delay
        return dt.datetime.fromisoformat(self.until) if self.until else now

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        after = dt.datetime.fromisoformat(start["at"])
        end = {"at": max(after, min(after + self.step, self._end())).isoformat()}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        window = tuple(dt.datetime.fromisoformat(o["at"]) for o in (start, end))
        return iter([window] if window[0] < window[1] else [])


class ClockSource(DataSource):
    """Windows of time as a stream: ``after`` (included) and ``before`` (excluded)."""

    @classmethod
    def name(cls) -> str:
        return "clock_windows"

    def schema(self) -> str:
        return "after timestamp_ntz, before timestamp_ntz"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return ClockReader(self.options)


def follow_clock(spark: SparkSession, handle: Callable[[dt.datetime, dt.datetime], None], checkpoint: str,
                 begin: dt.datetime, until: dt.datetime | None = None, step: dt.timedelta = dt.timedelta(hours=1),
                 delay: dt.timedelta = dt.timedelta(0)) -> StreamingQuery:
    """Call ``handle(after, before)`` for every window of ``step`` since ``begin``, one micro-batch each.

    With ``until`` the job ends there; without it, it follows the present at a
    distance of ``delay``, until the caller stops the returned query. ``handle``
    must be able to repeat the window that was interrupted.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ClockSource)
    clock = spark.readStream.format(ClockSource.name()).option("begin", begin.isoformat()).option(
        "step", str(step.total_seconds())).option("delay", str(delay.total_seconds()))
    if until is not None:
        clock = clock.option("until", until.isoformat())

    def handled(windows, _batch: int) -> None:
        for after, before in windows.collect():  # one window
            handle(after, before)

    query = run_batches(clock.load(), handled, checkpoint, output_mode="append", once=False)
    if until is not None:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query
