"""Load requests matched with the responses that follow them; both logs are made up."""

import datetime as dt

import pytest
from attemptflow.sinks.warehouse import RUN_REQUESTS
from attemptflow.streaming.answers import REQUEST_ANSWERS, stream_request_answers
from store_helpers import RESP_DDL, new_store, response

WEEK = dt.date(2026, 3, 2)
START = dt.datetime(2026, 3, 9)
DAY = dt.timedelta(days=1)


def test_requests_are_reported_once_their_limit_has_passed(spark, tmp_path):
    def request(i, hours, job="weekly_load", ds=dt.date(2026, 3, 8)):
        return (i, job, ds, START + dt.timedelta(hours=hours), None, None)

    requests = [request(1, 0), request(2, 1, "gated_weekly_load"), request(3, 2, "configured_reports"),
                request(4, 3, ds=dt.date(2026, 3, 9)), request(5, 30)]
    responses = [response(i, WEEK, None, status=503, fetched=START + wait) for i, wait in enumerate(
        [dt.timedelta(0), dt.timedelta(seconds=3600.5), DAY, DAY + dt.timedelta(microseconds=1)])]
    wh = new_store(spark, tmp_path)
    broken = False

    def log(rows, ddl, time):
        def entries(after, before):
            if broken and before > START + 2 * DAY:
                raise OSError("log is away")
            return spark.createDataFrame([r for r in rows if after <= r[time] < before], ddl)
        return entries

    def follow(days):
        stream_request_answers(wh, log(requests, RUN_REQUESTS.columns, 3), log(responses, RESP_DDL, 5),
                               str(tmp_path / "progress"), START, START + days * DAY, step=DAY)
        return sorted((r.run_id, r.response_id, r.wait_seconds) for r in wh.table(REQUEST_ANSWERS.name).collect())

    assert follow(1) == []
    decided = [(1, 0, 0), (1, 1, 3600), (1, 2, 86400), (2, 1, 0), (2, 2, 82800), (2, 3, 82800), (4, None, None)]
    assert follow(2) == decided
    broken = True
    with pytest.raises(Exception, match="log is away"):
        follow(3)
    broken = False
    assert follow(3) == decided + [(5, None, None)]
