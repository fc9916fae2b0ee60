"""Composite jobs on small made-up stores and API responses."""

import dataclasses
import datetime as dt
import os

import pytest
from attemptflow.plans import checks, loading, transform
from attemptflow.sinks.export import summary_export_path
from attemptflow.sinks.warehouse import AGG_STATS, RAW_STATS
from store_helpers import RAW_DDL, RESP_DDL, new_store, raw_row, record, response

W1, W2 = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
CLOCK = dt.datetime(2026, 3, 16, 12, 0, 0)


def responses(spark, rows):
    return spark.createDataFrame(rows, RESP_DDL)


def seeded(spark, tmp_path, rows):
    wh = new_store(spark, tmp_path)
    wh.ensure(RAW_STATS)
    wh.ensure(AGG_STATS)
    wh.replace_partitions("raw_stats", spark.createDataFrame(rows, RAW_DDL))
    return wh


def raw_rows(wh, week=None):
    df = wh.table("raw_stats")
    if week:
        df = df.where(df.upload_period == week)
    return df.collect()


def test_weekly_load_stamps_request_and_keeps_repeats(spark, tmp_path):
    wh = seeded(spark, tmp_path, [raw_row(10, "old", W1), raw_row(11, "keep", W2)])
    late = record("u1", created="2026-02-27 23:00:00")           # created before the week
    repeat = record("u2", correct=None, kind="run")              # null is_correct counts as true
    body = [late, repeat, repeat, record("u3", correct="0", created="2026-03-04T08:30:00.25")]
    report = loading.weekly_load(wh, responses(spark, [response(1, W1, body)]), "2026-03-08",
                                 str(tmp_path / "exports"), clock=CLOCK)
    assert report.loaded == {W1: 4}
    rows = raw_rows(wh, W1)
    assert sorted(r.lti_user_id for r in rows) == ["u1", "u2", "u2", "u3"]
    assert {r.upload_period for r in rows} == {W1}
    assert len({r.id for r in rows}) == 4 and min(r.id for r in rows) > 11
    assert {r.lti_user_id: r.is_correct for r in rows} == {"u1": True, "u2": True, "u3": False}
    assert [r.id for r in raw_rows(wh, W2)] == [11]
    summary = {r.period: r for r in wh.table("agg_stats").collect()}
    assert summary[W1].total_attempts == 4 and summary[W1].correct_ratio == 0.75
    assert summary[W1].last_updated == CLOCK
    assert os.path.exists(summary_export_path(str(tmp_path / "exports"), "2026-03-08"))


def test_strict_load_rejects_and_changes_nothing(spark, tmp_path):
    wh = seeded(spark, tmp_path, [raw_row(10, "old", W1)])
    bad = [record("u1"), record("u2", client_ts="1")]            # unknown key
    with pytest.raises(loading.LoadRejected):
        loading.weekly_load(wh, responses(spark, [response(1, W1, bad)]), "2026-03-08",
                            str(tmp_path / "exports"), clock=CLOCK)
    assert [r.id for r in raw_rows(wh)] == [10]
    assert wh.table("agg_stats").count() == 0
    assert not os.path.exists(str(tmp_path / "exports"))


def test_quarantine_load_sets_invalid_records_aside(spark, tmp_path):
    wh = seeded(spark, tmp_path, [raw_row(10, "old", W1)])
    body = [record("u1"), record("u2", client_ts="1"), record("u3", created="soon"),
            record("u4", kind="x" * 51), record("u5", created="")]
    loading.weekly_load(wh, responses(spark, [response(1, W1, body)]), "2026-03-08",
                        str(tmp_path / "exports"), clock=CLOCK, strict=False)
    rows = raw_rows(wh)
    assert sorted(r.lti_user_id for r in rows) == ["u1", "u5"]
    assert [r.created_at for r in rows if r.lti_user_id == "u5"] == [None]
    quarantine = sorted((r.position, r.reason) for r in wh.table("load_quarantine").collect())
    assert quarantine == [(2, "unknown_key"), (3, "bad_created_at"), (4, "long_attempt_type")]


def test_latest_good_response_wins_and_bad_pages_skip(spark, tmp_path):
    wh = seeded(spark, tmp_path, [raw_row(10, "old", W1), raw_row(11, "old", W2)])
    rows = [
        response(1, W1, [record("first")]),
        response(2, W1, None, status=429),
        response(3, W1, [record("second"), record("second")]),
        response(4, W2, [record("x")], page=0),
        response(5, W2, None, page=1, body='[{"lti_user_id": "trunc'),   # made-up truncated body
    ]
    report = loading.weekly_backfill(wh, responses(spark, rows), clock=CLOCK)
    assert report.loaded == {W1: 2} and W2 in report.skipped
    assert sorted(r.lti_user_id for r in raw_rows(wh, W1)) == ["second", "second"]
    assert [r.lti_user_id for r in raw_rows(wh, W2)] == ["old"]


def test_empty_batch_keeps_old_rows(spark, tmp_path):
    wh = seeded(spark, tmp_path, [raw_row(10, "old", W1)])
    loading.weekly_load(wh, responses(spark, [response(1, W1, [])]), "2026-03-08",
                        str(tmp_path / "exports"), clock=CLOCK)
    assert [r.id for r in raw_rows(wh)] == [10]
    assert [r.total_attempts for r in wh.table("agg_stats").collect()] == [1]


def test_backfill_equals_week_by_week(spark, tmp_path):
    rows = [response(1, W1, [record("a"), record("b", correct=0)]),
            response(2, W2, [record("a", kind="run", correct=None), record("c")])]
    one = seeded(spark, tmp_path / "one", [raw_row(1, "z", W1)])
    loading.weekly_backfill(one, responses(spark, rows), clock=CLOCK)
    two = seeded(spark, tmp_path / "two", [raw_row(1, "z", W1)])
    for ds in ("2026-03-15", "2026-03-08"):
        loading.weekly_load(two, responses(spark, rows), ds, str(tmp_path / "exp"), clock=CLOCK)
    strip = lambda wh: sorted(tuple(r)[1:] for r in wh.table("raw_stats").collect())
    assert strip(one) == strip(two)
    assert sorted(one.table("agg_stats").collect()) == sorted(two.table("agg_stats").collect())
    # rerunning finished weeks gives the same rows
    loading.weekly_backfill(one, responses(spark, rows), clock=CLOCK)
    assert strip(one) == strip(two)


def test_gated_load_fails_without_export_for_empty_week(spark, tmp_path):
    wh = seeded(spark, tmp_path, [raw_row(10, "old", W1)])
    exports = str(tmp_path / "exports")
    with pytest.raises(loading.GateFailed):
        loading.gated_weekly_load(wh, responses(spark, [response(1, W1, [record("a")])]),
                                  "2026-03-15", exports, clock=CLOCK)
    assert not os.path.exists(summary_export_path(exports, "2026-03-15"))
    out = loading.gated_weekly_load(wh, responses(spark, [response(1, W1, [record("a")])]),
                                    "2026-03-08", exports, clock=CLOCK)
    assert [(r.period, r.total_attempts) for r in out.collect()] == [(W1, 1)]


def test_readiness_checks_stop_at_first_failure(spark, tmp_path):
    wh = seeded(spark, tmp_path, [raw_row(1, "a", W1)])
    check_list = [(1, "has_week", "SELECT 1 FROM raw_stats WHERE upload_period = CAST(:week_start AS DATE) LIMIT 1"),
                  (2, "text_false", "SELECT 'false'"),
                  (3, "zero", "SELECT 0.0D"),
                  (4, "never_run", "SELECT 1")]
    with wh.using():
        ready, rows = checks.run_checks(spark, check_list, "2026-03-08")
        assert not ready
        assert rows == [(1, "has_week", True, "ok"), (2, "text_false", True, "ok"),
                        (3, "zero", False, "falsy value")]
        ready, rows = checks.run_checks(spark, [(1, "gone", "SELECT 1 FROM no_such_table")], "2026-03-08")
        assert not ready and rows == [(1, "gone", False, "error")]
        ready, rows = checks.run_checks(spark, [(1, "empty", "SELECT 1 FROM raw_stats WHERE false")], "2026-03-08")
        assert rows == [(1, "empty", False, "no rows")]
        assert checks.run_checks(spark, [], "2026-03-08") == (True, [])


def test_sql_transform_rebuilds_week_summary(spark, tmp_path):
    wh = seeded(spark, tmp_path, [raw_row(1, "a", W1), raw_row(2, "b", W1, correct=False),
                                  raw_row(3, "c", W2)])
    with wh.using():
        transform.sql_transform(spark, sql=transform.WEEK_SUMMARY_SCRIPT, ds="2026-03-08")
        script = tmp_path / "again.sql"
        script.write_text(transform.WEEK_SUMMARY_SCRIPT)
        transform.sql_transform(spark, path=str(script), ds="2026-03-15")
    got = sorted((r.period, r.total_attempts, r.correct_ratio) for r in wh.table("agg_stats").collect())
    assert got == [(W1, 2, 0.5), (W2, 1, 1.0)]


@pytest.mark.parametrize("sql, value", [
    ("SELECT 1 AS x -- done", 1), ("SELECT 1 AS x; -- done;", 1), ("SELECT '-- x;' AS x ;; /* all\n; */ ", "-- x;"),
    ("-- first\nSELECT 1 AS x; SELECT 2 AS x;", 2), ("/* a */ BEGIN SELECT 3 AS x; END -- done", 3),
    ("SELECT 'it\\'s -- ' AS x", "it's -- ")])
def test_sql_transform_takes_comments_anywhere(spark, sql, value):
    assert transform.sql_transform(spark, sql=sql).first().x == value


def test_sql_transform_needs_a_statement(spark):
    with pytest.raises(ValueError):
        transform.sql_transform(spark, sql=" ; -- nothing")


def test_reload_without_invalid_records_clears_old_quarantine(spark, tmp_path):
    wh = seeded(spark, tmp_path, [raw_row(10, "old", W1)])
    exports = str(tmp_path / "exports")
    bad = [record("u1"), record("u2", client_ts="1")]
    loading.weekly_load(wh, responses(spark, [response(1, W1, bad)]), "2026-03-08", exports,
                        clock=CLOCK, strict=False)
    assert wh.table("load_quarantine").count() == 1
    loading.weekly_load(wh, responses(spark, [response(2, W1, [record("u1")])]), "2026-03-08",
                        exports, clock=CLOCK, strict=False)
    assert wh.table("load_quarantine").count() == 0
    assert [r.lti_user_id for r in raw_rows(wh)] == ["u1"]
