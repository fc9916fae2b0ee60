"""Fetching and following the attempts API; all responses are made up."""

import datetime as dt
import http.client
import io
import urllib.error

import pytest
from pyspark.sql import functions as F

from attemptflow.sources import http_source
from attemptflow.streaming.api_feed import API_PAGES, stream_api_pages
from store_helpers import RESP_DDL, new_store, response

START = dt.datetime(2026, 3, 9)
WEEK = dt.date(2026, 3, 2)


class Answer(io.BytesIO):
    status = 200


def failure(code, body):
    return urllib.error.HTTPError("https://api.example.org", code, "", {}, io.BytesIO(body) if body else None)


@pytest.mark.parametrize("answer, status, body", [
    (Answer('[{"lti_user_id": "ü"}]'.encode()), 200, '[{"lti_user_id": "ü"}]'),
    (failure(429, b"slow down"), 429, "slow down"), (failure(503, None), 503, ""),
    (TimeoutError(), 599, None), (urllib.error.URLError("no route"), 599, None),
    (http.client.IncompleteRead(b"[{"), 599, None)])
def test_a_page_request_keeps_what_the_api_answered(monkeypatch, answer, status, body):
    asked = []

    def urlopen(url, timeout):
        asked.append((url, timeout))
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(http_source.urllib.request, "urlopen", urlopen)
    reader = http_source.AttemptsApiReader({"url": "https://api.example.org/stats", "client": "school", "timeout": "5",
                                            "weeks": "2026-03-04, 2026-03-02", "pages": "2"})
    parts = reader.partitions()
    assert [(p.week, p.page) for p in parts] == [(WEEK, 0), (WEEK, 1)]
    (client, start, end, page, _, got_status, got_body), = reader.read(parts[1])
    assert (client, start, end, page) == ("school", WEEK, dt.date(2026, 3, 8), 1)
    assert (got_status, got_body) == (status, body)
    assert asked == [("https://api.example.org/stats?client=school&start=2026-03-02&end=2026-03-08&page=1", 5.0)]


class Api:
    """A log of responses that answers for windows of time, and breaks where it is told to."""

    def __init__(self, spark, rows):
        self.spark, self.rows, self.asked, self.breaks_at = spark, rows, [], None

    def fetch(self, after, before):
        self.asked.append(after)
        found = [r for r in self.rows if after <= r[5] < before]
        log = self.spark.createDataFrame(found, RESP_DDL)
        if after == self.breaks_at:
            return log.withColumn("body", F.raise_error(F.lit("connection lost")).cast("string"))
        return log


def test_every_response_is_landed_once_across_restarts(spark, tmp_path):
    rows = [response(i, WEEK, None, page=i % 3, status=200 if i % 4 else 503, body=None if i % 4 == 0 else f" [{i}]\n",
                     fetched=START + dt.timedelta(hours=i // 2)) for i in range(12)]
    api, wh = Api(spark, rows), new_store(spark, tmp_path)

    def follow(hours):
        stream_api_pages(wh, api.fetch, str(tmp_path / "progress"), START, START + dt.timedelta(hours=hours),
                         step=dt.timedelta(hours=2))

    def landed():
        return sorted(tuple(r) for r in wh.table(API_PAGES.name).collect())

    follow(2)
    assert landed() == rows[:4] and api.asked == [START]
    api.breaks_at = START + dt.timedelta(hours=2)
    with pytest.raises(Exception, match="connection lost"):
        follow(6)
    # The broken window had landed some of its responses before it stopped.
    wh.append(API_PAGES.name, spark.createDataFrame(rows[4:6], RESP_DDL))
    api.breaks_at, api.asked = None, []
    api.rows = rows + [response(50, WEEK, [], fetched=START + dt.timedelta(hours=5, minutes=59))]
    follow(6)
    assert landed() == sorted(api.rows)
    assert api.asked == [START + dt.timedelta(hours=h) for h in (2, 4)]
    follow(6)  # nothing new: nothing is asked for
    assert len(api.asked) == 2 and len(landed()) == 13
