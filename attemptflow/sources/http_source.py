"""Fetching weeks of the attempts API with a Python data source.

``spark.read.format("attempts_api")`` returns one row per HTTP response:
client, requested_start, requested_end, page, fetched_at, status_code, body.
Each (week, page) is its own input partition, so executors fetch pages in
parallel and a lost task simply fetches its page again. Nothing is parsed
here: responses are landed unchanged (``land_responses``) and every later
step reads the landed copy, so a second action never calls the API again.

Options:

* ``url`` - the endpoint. Plain URLs get the query parameters ``client``,
  ``client_key``, ``start``, ``end`` and ``page``; a URL containing
  ``{client}``, ``{start}``, ``{end}`` or ``{page}`` is filled in instead,
  which also serves a static mirror (``file://`` URLs; a folder URL reads
  the files inside it).
* ``weeks`` - comma-separated Mondays (or any dates; each is rounded down to
  its Monday).
* ``pages`` - pages per week (default 1); ``client``, ``client_key``,
  ``timeout`` seconds (default 60).
"""

from __future__ import annotations

import datetime as dt
import http.client
import os
import sys
import urllib.error
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = ("client string, requested_start date, requested_end date, page int, "
                   "fetched_at timestamp_ntz, status_code int, body string")


def _monday(text: str) -> dt.date:
    d = dt.date.fromisoformat(text.strip())
    return d - dt.timedelta(days=d.weekday())


def request_url(url: str, params: dict[str, str]) -> str:
    """The URL of one page request."""
    if "{" in url:
        return url.format(**params)
    query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
    return url + ("&" if "?" in url else "?") + query


def fetch(url: str, timeout: float) -> tuple[int, str | None]:
    """GET one URL; returns (status, body text).

    Failures keep their status and body. No answer at all, or one that breaks off, gives 599 and no body.
    """
    parsed = urllib.parse.urlparse(url)
    if parsed.scheme == "file":
        path = urllib.request.url2pathname(parsed.path)
        if os.path.isdir(path):
            names = sorted(n for n in os.listdir(path) if not n.startswith((".", "_")))
            if not names:
                return 404, None
            return 200, "".join(open(os.path.join(path, n), encoding="utf-8", newline="").read() for n in names)
        if not os.path.exists(path):
            return 404, None
        return 200, open(path, encoding="utf-8", newline="").read()
    try:
        try:
            reply = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as error:  # an answer, too
            reply = error
        with reply:
            return reply.status, reply.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):  # timeouts and refused connections are OSErrors
        return 599, None


class ApiPage(InputPartition):
    def __init__(self, week: dt.date, page: int):
        super().__init__((week.isoformat(), page))
        self.week = week
        self.page = page


class AttemptsApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.client = options.get("client")
        self.client_key = options.get("client_key")
        self.weeks = sorted({_monday(w) for w in options.get("weeks", "").split(",") if w.strip()})
        self.pages = int(options.get("pages", "1"))
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        return [ApiPage(w, p) for w in self.weeks for p in range(self.pages)]

    def read(self, partition: ApiPage):
        end = partition.week + dt.timedelta(days=6)
        params = {"client": self.client, "client_key": self.client_key,
                  "start": partition.week.isoformat(), "end": end.isoformat(),
                  "page": str(partition.page)}
        status, body = fetch(request_url(self.url, params), self.timeout)
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield (self.client, partition.week, end, partition.page, fetched_at, status, body)


class AttemptsApiSource(DataSource):
    """The attempts API as a batch source: one row per page response."""

    @classmethod
    def name(cls) -> str:
        return "attempts_api"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return AttemptsApiReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source; its code travels with the plan to the Python workers."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(AttemptsApiSource)


def fetch_weeks(spark: SparkSession, url: str, weeks: list[str | dt.date], pages: int = 1,
                client: str | None = None, client_key: str | None = None,
                timeout: float = 60.0) -> DataFrame:
    """The responses of every page of the given weeks (lazy: each action fetches)."""
    register(spark)
    reader = (spark.read.format(AttemptsApiSource.name())
              .option("url", url).option("pages", str(pages)).option("timeout", str(timeout))
              .option("weeks", ",".join(str(w) for w in weeks)))
    if client is not None:
        reader = reader.option("client", client)
    if client_key is not None:
        reader = reader.option("client_key", client_key)
    return reader.load()


def land_responses(wh, fetched: DataFrame) -> int:
    """Append fetched responses to the store's ``api_responses`` with new ids.

    This is the only action on the fetched DataFrame, so every page is
    requested once; later steps read the landed rows.
    """
    spec = wh.ensure("api_responses")
    rows = wh.with_new_ids(spec.name, fetched, "response_id")
    return wh.append(spec.name, rows.select(*spec.names), id_column="response_id")
