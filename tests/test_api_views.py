"""API response views against a brute-force Python reading of the same responses."""

import datetime as dt
import math

import pytest

from attemptflow import runs
from api_reference import (
    KEYS,
    chosen,
    coerce,
    decode,
    parse_ts,
    reasons,
    records,
    table,
    ts_status,
    week_state,
)

SCALES = ["sf0.01", "odd", "sf0.001"]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    d = str(data_root / request.param)
    return d, table(d, "api_responses")


def test_parse_api_records(spark, folder):
    d, responses = folder
    want = sorted((r["response_id"], r["requested_start"], r["page"], r["position"],
                   r["lti_user_id"], r["passback_params"], r["is_correct"], r["attempt_type"],
                   r["created_at"]) for r in records(responses))
    got = sorted(rows(runs.parse_api_records(spark, d)))
    assert got == want


def test_coerce_and_parse_created_at(spark, folder):
    d, responses = folder
    recs = records(responses)
    want = sorted((r["response_id"], r["position"], coerce(r["is_correct"])) for r in recs)
    assert sorted(rows(runs.coerce_correctness(spark, d))) == want
    want = sorted((r["response_id"], r["position"], parse_ts(r["created_at"]),
                   ts_status(r["created_at"])) for r in recs)
    assert sorted(rows(runs.parse_created_at(spark, d))) == want


def test_unknown_fields_and_invalid_counts(spark, folder):
    d, responses = folder
    recs = records(responses)
    want = []
    for r in recs:
        unknown = sorted(set(r["record"]) - set(KEYS))
        missing = sorted(set(KEYS) - set(r["record"]))
        if unknown or missing:
            want.append((r["response_id"], r["position"], unknown, missing))
    got = [(a, b, list(c), list(e)) for a, b, c, e in rows(runs.unknown_field_report(spark, d))]
    assert sorted(got) == sorted(want)
    counts = {}
    for r in recs:
        for reason in reasons(r):
            counts[(r["requested_start"], reason)] = counts.get((r["requested_start"], reason), 0) + 1
    assert sorted(rows(runs.invalid_record_counts(spark, d))) == sorted(
        (w, reason, n) for (w, reason), n in counts.items())


def test_fetch_failures_and_load_counts(spark, folder):
    d, responses = folder
    picks = chosen(responses)
    weeks = sorted({r["requested_start"] for r in responses})
    want_ff, want_lc = [], []
    state = week_state(responses)
    for w in weeks:
        pages = {p for (s, p) in picks if s == w}
        failed = sum(1 for r in responses if r["requested_start"] == w and r["status_code"] != 200)
        without = sum(1 for (s, p), r in picks.items() if s == w and r is None)
        unreadable = sum(1 for (s, p), r in picks.items()
                         if s == w and r is not None and decode(r["body"]) is None)
        loadable = without == 0 and unreadable == 0
        want_ff.append((w, len(pages), failed, without, unreadable, loadable))
        want_lc.append((w, len(pages), state[w]["records"] if loadable else None, loadable))
    assert sorted(rows(runs.fetch_failures(spark, d))) == want_ff
    assert sorted(rows(runs.load_counts(spark, d))) == want_lc


def test_malformed_bodies(spark, folder):
    d, responses = folder
    picks = {r["response_id"] for r in chosen(responses).values() if r is not None}
    want = sorted((r["response_id"], r["requested_start"], r["page"],
                   None if r["body"] is None else len(r["body"]), r["response_id"] in picks)
                  for r in responses if r["status_code"] == 200 and decode(r["body"]) is None)
    assert sorted(rows(runs.malformed_bodies(spark, d))) == want


def test_late_api_records(spark, folder):
    d, responses = folder
    want = []
    for r in records(responses):
        ts = parse_ts(r["created_at"])
        start = dt.datetime.combine(r["requested_start"], dt.time())
        if ts is not None and (ts < start or ts >= start + dt.timedelta(days=7)):
            want.append((r["response_id"], r["position"], r["requested_start"], ts,
                         (ts.date() - r["requested_start"]).days))
    assert sorted(rows(runs.late_api_records(spark, d))) == sorted(want)


def test_null_correctness_impact(spark, folder):
    d, responses = folder
    groups = {}
    for r in records(responses):
        groups.setdefault((r["requested_start"], r["attempt_type"]), []).append(r["is_correct"])
    want = []
    for (w, t), values in groups.items():
        n = len(values)
        want.append((w, t, n, sum(v is None for v in values),
                     sum(coerce(v, True) for v in values) / n,
                     sum(coerce(v, False) for v in values) / n))
    got = rows(runs.null_correctness_impact(spark, d))
    key = lambda x: (x[0], x[1] is None, x[1] or "")
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert g[:4] == w[:4]
        assert math.isclose(g[4], w[4]) and math.isclose(g[5], w[5])
    assert len(got) == len(want)


def test_stage_week_batch(spark, folder):
    d, responses = folder
    week = dt.date(2026, 3, 9)
    want = sorted(((r["lti_user_id"], r["passback_params"], coerce(r["is_correct"]),
                    r["attempt_type"], parse_ts(r["created_at"]), week)
                   for r in records(responses) if r["requested_start"] == week),
                  key=repr)
    got = sorted(rows(runs.stage_week_batch(spark, d, "2026-03-15")), key=repr)
    assert got == want


def test_assign_surrogate_ids(spark, folder):
    d, responses = folder
    top = max(r["id"] for r in table(d, "raw_stats"))
    got = rows(runs.assign_surrogate_ids(spark, d, "2026-03-15"))
    ids = [g[0] for g in got]
    assert len(ids) == len(set(ids)) and all(i > top for i in ids)
    staged = sorted(rows(runs.stage_week_batch(spark, d, "2026-03-15")), key=repr)
    assert sorted((g[1:] for g in got), key=repr) == staged


def test_attempt_type_profile_and_id_variants(spark, folder):
    d, responses = folder
    raw = table(d, "raw_stats")
    recs = records(responses)
    counts = {}
    for src, values in (("raw", [r["attempt_type"] for r in raw]),
                        ("api", [r["attempt_type"] for r in recs])):
        for v in values:
            counts[(src, v)] = counts.get((src, v), 0) + 1
    want = []
    for (src, v), n in counts.items():
        norm = v.strip().lower() if v is not None else None
        want.append((src, v, n, None if v is None else len(v), None if v is None else len(v) > 50,
                     bool(v is not None and norm in ("submit", "run") and norm != v)))
    assert sorted(rows(runs.attempt_type_profile(spark, d)), key=repr) == sorted(want, key=repr)
    ids = {}
    for src, values in (("raw", [r["lti_user_id"] for r in raw]),
                        ("api", [r["lti_user_id"] for r in recs])):
        for v in values:
            if v is None:
                continue
            e = ids.setdefault(v.strip().lower(), [set(), 0, 0])
            e[0].add(v)
            e[1 if src == "raw" else 2] += 1
    want = sorted((k, sorted(e[0]), e[1], e[2]) for k, e in ids.items() if len(e[0]) >= 2)
    got = sorted((a, list(b), c, e) for a, b, c, e in rows(runs.learner_id_variants(spark, d)))
    assert got == want
