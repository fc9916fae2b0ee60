"""Reruns of unfinished jobs, loads of changed weeks, and exports in several files."""

import datetime as dt

import pytest
from pyspark.sql import Row

from attemptflow import runs
from attemptflow.plans import backlog, loading
from attemptflow.sinks import export
from attemptflow.sinks.constraints import violations
from attemptflow.sinks.warehouse import AGG_STATS, AGG_USER_ATTEMPTS, RUN_REQUESTS
from attemptflow.streaming.common import file_stream, run_batches
from store_helpers import RESP_DDL, new_store, record, response

W1, W2, W3 = dt.date(2026, 2, 23), dt.date(2026, 3, 2), dt.date(2026, 3, 9)


def test_backlog_runs_unfinished_dates_in_order(spark, tmp_path):
    """The API records and the request log are made up for the test."""
    wh = new_store(spark, tmp_path)
    asked = dt.datetime(2026, 3, 20)
    log = [(1, "weekly_load", W2, asked, "failed", None), (2, "weekly_load", W1, asked, None, None),
           (3, "weekly_load", W3, asked, "success", asked), (4, "unknown_job", W1, asked, "queued", None)]
    wh.replace_partitions(RUN_REQUESTS.name, spark.createDataFrame(log, RUN_REQUESTS.columns))
    responses = spark.createDataFrame(
        [response(1, W1, [record()]), response(2, W2, [record(), record("u2")])], RESP_DDL)
    root = str(tmp_path / "exports")
    got = backlog.rerun_backlog(wh, responses, [], root, [("weekly_load", W3)]).collect()
    assert [tuple(r) for r in got] == [
        ("weekly_load", W1, "success", 1), ("unknown_job", W1, "failed", 0 + 1),
        ("weekly_load", W2, "success", 2), ("weekly_load", W3, "failed", 0)]
    again = backlog.rerun_backlog(wh, responses, [], root).collect()
    assert [(r.job_name, r.ds) for r in again] == [("unknown_job", W1), ("weekly_load", W3)]


def test_only_changed_weeks_are_loaded(spark, tmp_path):
    """The API records are made up for the test."""
    wh = new_store(spark, tmp_path)
    responses = [response(1, W1, [record()]), response(2, W2, [record()])]
    first = loading.load_changed_weeks(wh, spark.createDataFrame(responses, RESP_DDL))
    assert {(r.week, r.reason, r.loaded, r.total_attempts) for r in first.collect()} == {
        (W1, "new", True, 1), (W2, "new", True, 1)}
    later = dt.datetime(2100, 1, 1)
    responses += [response(3, W2, [record(), record(correct=0)], fetched=later), response(4, W3, None, body="[")]
    second = loading.load_changed_weeks(wh, spark.createDataFrame(responses, RESP_DDL))
    assert {tuple(r) for r in second.collect()} == {
        (W1, "unchanged", False, 1, 1.0), (W2, "changed", True, 2, 0.5), (W3, "new", False, 0, None)}


@pytest.mark.parametrize("max_rows", [1, 3, 100])
def test_parts_continue_each_other(spark, tmp_path, max_rows):
    day = dt.date(2026, 3, 1)
    rows = [(day, name, n) for n, name in enumerate(["", "b", "a", 'q"x', "c,d", "line\nbreak", "é", "Z", " s "])]
    rows[3] = (day, 'q"x', None)
    df = spark.createDataFrame(rows, "report_date date, lti_user_id string, attempts_count int")
    folder = str(tmp_path / "parts")
    export.write_csv_parts(spark.createDataFrame([(day, "old", 1)] * 5, df.schema), folder, "lti_user_id", 1)
    assert export.write_csv_parts(df, folder, "lti_user_id", max_rows) == len(rows)
    assert export.write_csv_parts(df.limit(0), folder, "lti_user_id", max_rows) == 0
    back = export.read_csv_parts(spark, folder, df.schema, "lti_user_id").collect()
    assert sorted(tuple(r)[:3] for r in back if r[2] is not None) == sorted(r for r in rows if r[2] is not None)
    assert len(back) == len(rows)
    parts = {}
    for r in back:
        parts.setdefault(r.part, []).append(r.lti_user_id.encode())
    assert sorted(parts) == list(range(1, len(parts) + 1))
    assert all(len(ids) <= max_rows for ids in parts.values())
    assert [i for p in sorted(parts) for i in sorted(parts[p])] == sorted(r[1].encode() for r in rows)


def test_manifest_lists_each_file(spark, tmp_path):
    (tmp_path / "deep" / "er").mkdir(parents=True)
    (tmp_path / "deep" / "er" / "a_b_2026-03-01.csv").write_text('x,y\n1,"two\nlines"\n2,\n')
    (tmp_path / "plain.csv").write_text("x,y\n")
    (tmp_path / "t_2026-13-01.csv").write_text("")
    (tmp_path / "note.txt").write_text("x")
    (tmp_path / "a b%20é.csv").write_text("x,y\n1,2\n")
    got = {tuple(r) for r in export.export_manifest(spark, str(tmp_path)).collect()}
    assert got == {("deep/er/a_b_2026-03-01.csv", "a_b", dt.date(2026, 3, 1), 2, 21),
                   ("plain.csv", "plain", None, 0, 4), ("a b%20é.csv", "a b%20é", None, 1, 8),
                   ("t_2026-13-01.csv", "t_2026-13-01", None, 0, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_over_a_table_folder(spark, data_root, folder):
    d = str(data_root / folder)
    stored = {name: spark.read.parquet(f"{d}/{name}.parquet") for name in
              ("agg_user_attempts", "agg_type_metrics", "agg_stats", "raw_stats", "api_page_responses")}
    day = stored["agg_user_attempts"].where("report_date = date'2026-03-01'").select(*AGG_USER_ATTEMPTS.names)
    assert sorted(map(str, runs.export_snapshot_parts(spark, d).drop("part").collect())) == \
        sorted(map(str, day.collect()))
    manifest = runs.export_manifest(spark, d).collect()
    for table, name in (("agg_user_attempts",) * 2, ("agg_type_metrics",) * 2, ("agg_stats", "agg_results")):
        assert sum(r.rows for r in manifest if r.table_name == name) == stored[table].count()
    weeks = {r.week: r for r in runs.load_changed_weeks(spark, d).collect()}
    assert set(weeks) == {r[0] for r in stored["api_page_responses"].select("requested_start").distinct().collect()}
    before = {r.upload_period: r["count"] for r in stored["raw_stats"].groupBy("upload_period").count().collect()}
    assert all(r.total_attempts == before.get(w, 0) for w, r in weeks.items() if not r.loaded)


def test_staged_copies_go_after_an_upsert(spark, tmp_path):
    wh = new_store(spark, tmp_path)
    wh.ensure(AGG_USER_ATTEMPTS)
    for n in (1, 2):
        wh.upsert(AGG_USER_ATTEMPTS.name, spark.createDataFrame([(W1, "u", n)], AGG_USER_ATTEMPTS.columns.replace(
            "VARCHAR(255)", "STRING")))
    assert [r.attempts_count for r in wh.table(AGG_USER_ATTEMPTS.name).collect()] == [2]
    assert not list((tmp_path / "store").glob("_staged-*"))


def test_violations_are_listed_once_each(spark):
    rows = spark.createDataFrame([Row(period=W1, total_attempts=1), Row(period=W1, total_attempts=2**40),
                                  Row(period=None, total_attempts=3)])
    got = {tuple(r) for r in violations(rows, ["period"], AGG_STATS.schema).collect()}
    assert got == {("duplicate_key", "period", str(W1)), ("null_key", "period", None),
                   ("overflow", "total_attempts", str(2**40))}


def test_a_backlog_of_files_is_read_in_steps(spark, tmp_path):
    spark.range(30).repartition(3).write.parquet(str(tmp_path / "in"))
    seen = []
    run_batches(file_stream(spark, str(tmp_path / "in"), "id bigint", max_files_per_trigger=1),
                lambda batch, _: seen.append(batch.count()), str(tmp_path / "cp"), output_mode="append")
    assert len(seen) == 3 and sum(seen) == 30
