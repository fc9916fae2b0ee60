"""Small made-up tables for write-sequence tests."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from attemptflow.sinks.warehouse import Warehouse

RAW_DDL = ("id bigint, lti_user_id string, passback_params string, is_correct boolean, "
           "attempt_type string, created_at timestamp_ntz, upload_period date")
RESP_DDL = ("response_id bigint, client string, requested_start date, requested_end date, "
            "page int, fetched_at timestamp_ntz, status_code int, body string")


def new_store(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, "t_" + uuid.uuid4().hex[:10], str(tmp_path / "store"))


def raw_row(i, user, week, correct=True, kind="submit", created=None):
    created = created or dt.datetime.combine(week, dt.time(10, 0))
    return (i, user, "{}", correct, kind, created, week)


def response(rid, week, records, page=0, status=200, fetched=None, body=None):
    fetched = fetched or dt.datetime.combine(week + dt.timedelta(days=7), dt.time(1, 0)) \
        + dt.timedelta(minutes=rid)
    if body is None and records is not None:
        body = json.dumps(records)
    return (rid, "demo", week, week + dt.timedelta(days=6), page, fetched, status, body)


def record(user="u1", correct=1, kind="submit", created="2026-03-03 10:00:00", **extra):
    rec = {"lti_user_id": user, "passback_params": "{}", "is_correct": correct,
           "attempt_type": kind, "created_at": created}
    rec.update(extra)
    return rec
