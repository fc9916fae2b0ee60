"""Brute-force reference of the API views, in plain Python over small tables.

Bodies are decoded with the standard json module, numbers kept as the text
they were written with, so the expected rows follow the stated rules one
record at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from pathlib import Path

import pyarrow.parquet as pq

KEYS = ("lti_user_id", "passback_params", "is_correct", "attempt_type", "created_at")
TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(tables_dir) / f"{name}.parquet").to_pylist()


def decode(body):
    """The list of records, or None when the body is not a JSON array of objects."""
    if body is None:
        return None
    try:
        value = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None
    if not isinstance(value, list) or not all(isinstance(x, dict) for x in value):
        return None
    return value


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def chosen(responses: list[dict]) -> dict[tuple, dict | None]:
    pages: dict[tuple, dict | None] = {}
    for r in responses:
        key = (r["requested_start"], r["page"])
        pages.setdefault(key, None)
        if r["status_code"] == 200:
            best = pages[key]
            if best is None or (r["fetched_at"], r["response_id"]) > (best["fetched_at"], best["response_id"]):
                pages[key] = r
    return pages


def records(responses: list[dict]) -> list[dict]:
    out = []
    for (start, page), r in chosen(responses).items():
        if r is None:
            continue
        recs = decode(r["body"])
        if recs is None:
            continue
        for i, rec in enumerate(recs, start=1):
            out.append({"response_id": r["response_id"], "requested_start": start, "page": page,
                        "position": i, "record": rec,
                        **{k: as_text(rec.get(k)) for k in KEYS}})
    return out


def coerce(text, null_as=True):
    if text is None:
        return null_as
    t = text.strip()
    try:
        return float(t) != 0
    except ValueError:
        pass
    if t.lower() == "true":
        return True
    if t.lower() == "false":
        return False
    return t != ""


def parse_ts(text):
    if text is None or not TS.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("T", " "))
    except ValueError:
        return None


def ts_status(text):
    if text is None or text == "":
        return "missing"
    return "ok" if parse_ts(text) is not None else "invalid"


def reasons(rec: dict) -> list[str]:
    out = []
    if set(rec["record"]) - set(KEYS):
        out.append("unknown_key")
    t = rec["created_at"]
    if t not in (None, "") and parse_ts(t) is None:
        out.append("bad_created_at")
    if rec["attempt_type"] is not None and len(rec["attempt_type"]) > 50:
        out.append("long_attempt_type")
    return out


def week_state(responses: list[dict]) -> dict:
    """Per requested week: loadable flag and records in the chosen bodies."""
    state: dict = {}
    for (start, _page), r in chosen(responses).items():
        s = state.setdefault(start, {"loadable": True, "records": 0})
        recs = decode(r["body"]) if r is not None else None
        if recs is None:
            s["loadable"] = False
        else:
            s["records"] += len(recs)
    return state
