"""The attempts API data source: one partition per page, failures kept as rows."""

import datetime as dt
import json

from attemptflow.sources.http_source import fetch_weeks, land_responses, request_url
from store_helpers import new_store


def test_request_url_fills_template_or_adds_query():
    params = {"client": "school", "client_key": "k", "start": "2026-03-02",
              "end": "2026-03-08", "page": "1"}
    assert request_url("https://api.example.org/stats", params) == (
        "https://api.example.org/stats?client=school&client_key=k&start=2026-03-02"
        "&end=2026-03-08&page=1")
    assert request_url("file:///m/{client}/{start}/{page}.json", params) == \
        "file:///m/school/2026-03-02/1.json"


def test_fetch_pages_from_a_mirror_and_land_them(spark, tmp_path):
    mirror = tmp_path / "mirror" / "school"
    # made-up API answers: page 0 of one week, page 1 missing (answers 404)
    (mirror / "2026-03-02").mkdir(parents=True)
    body = json.dumps([{"lti_user_id": "u1", "is_correct": 1}])
    (mirror / "2026-03-02" / "0.json").write_text(body)
    url = f"file://{tmp_path}/mirror/{{client}}/{{start}}/{{page}}.json"
    fetched = fetch_weeks(spark, url, ["2026-03-04"], pages=2, client="school")
    assert fetched.rdd.getNumPartitions() == 2
    wh = new_store(spark, tmp_path)
    assert land_responses(wh, fetched) == 2
    rows = sorted(wh.table("api_responses").collect(), key=lambda r: r.page)
    assert [(r.requested_start, r.requested_end, r.page, r.status_code, r.body) for r in rows] == [
        (dt.date(2026, 3, 2), dt.date(2026, 3, 8), 0, 200, body),
        (dt.date(2026, 3, 2), dt.date(2026, 3, 8), 1, 404, None)]
    first_ids = {r.response_id for r in rows}
    assert len(first_ids) == 2
    # a second landing appends with new, larger ids
    land_responses(wh, fetch_weeks(spark, url, ["2026-03-02"], pages=1, client="school"))
    ids = [r.response_id for r in wh.table("api_responses").collect()]
    assert len(ids) == 3 and len(set(ids)) == 3 and max(ids) > max(first_ids)
