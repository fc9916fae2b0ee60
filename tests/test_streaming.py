"""Streams restarted from their checkpoints end with the same rows as batch reports."""

import datetime as dt

from attemptflow.operators import activity, api_quality
from attemptflow.sinks.warehouse import AGG_STATS
from attemptflow.streaming import aggregates, ingest
from attemptflow.streaming.common import file_stream
from store_helpers import RAW_DDL, RESP_DDL, new_store, raw_row, record, response

W1, W2 = dt.date(2026, 3, 2), dt.date(2026, 3, 9)


def land(spark, folder, rows, ddl, name):
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{folder}/{name}")


def raw_batches():
    # made-up attempts; the late row of W1 arrives with the second file
    first = [raw_row(1, "a", W1), raw_row(2, "a", W1, correct=None), raw_row(3, "b", W2, kind="run")]
    second = [raw_row(4, "a", W1, created=dt.datetime(2026, 2, 20)), raw_row(5, None, W2, kind=None),
              raw_row(6, "b", W2, correct=False)]
    return first, second


def test_type_counts_and_learner_counts_survive_restart(spark, tmp_path):
    wh = new_store(spark, tmp_path)
    first, second = raw_batches()
    landing = str(tmp_path / "landing")
    land(spark, landing, first, RAW_DDL, "part1")
    schema = spark.createDataFrame([], RAW_DDL).schema
    stream = lambda: file_stream(spark, landing + "/*", schema, max_files_per_trigger=1)
    aggregates.stream_weekly_type_counts(wh, stream(), str(tmp_path / "ck1"))
    aggregates.stream_user_attempts(wh, stream(), str(tmp_path / "ck2"))
    land(spark, landing, second, RAW_DDL, "part2")
    for _ in range(2):  # the second restart finds nothing new and changes nothing
        aggregates.stream_weekly_type_counts(wh, stream(), str(tmp_path / "ck1"))
        aggregates.stream_user_attempts(wh, stream(), str(tmp_path / "ck2"))
    raw = spark.createDataFrame(first + second, RAW_DDL)
    want = sorted((tuple(r) for r in activity.type_ratio_by_week(raw).select("week", "attempt_type", "attempts").collect()), key=repr)
    got = sorted((tuple(r) for r in wh.table("stream_weekly_type_counts").select("week", "attempt_type", "attempts").collect()), key=repr)
    assert got == want
    want = sorted((tuple(r) for r in activity.learner_week_matrix(raw).select("week", "lti_user_id", "attempts").collect()), key=repr)
    got = sorted((tuple(r) for r in wh.table("stream_learner_week_counts").collect()), key=repr)
    assert got == want


def test_summary_stream_upserts_and_keeps_other_periods(spark, tmp_path):
    wh = new_store(spark, tmp_path)
    wh.ensure(AGG_STATS)
    old = dt.date(2026, 1, 5)
    wh.upsert("agg_stats", spark.createDataFrame(
        [(old, 9, 0.5, dt.datetime(2026, 1, 12)), (W1, 1, 0.0, dt.datetime(2026, 3, 9))],
        "period date, total_attempts int, correct_ratio double, last_updated timestamp_ntz"))
    first, second = raw_batches()
    landing = str(tmp_path / "landing")
    schema = spark.createDataFrame([], RAW_DDL).schema
    land(spark, landing, first, RAW_DDL, "part1")
    aggregates.stream_summary_upsert(wh, file_stream(spark, landing + "/*", schema), str(tmp_path / "ck"))
    land(spark, landing, second, RAW_DDL, "part2")
    aggregates.stream_summary_upsert(wh, file_stream(spark, landing + "/*", schema), str(tmp_path / "ck"))
    got = {r.period: (r.total_attempts, r.correct_ratio) for r in wh.table("agg_stats").collect()}
    assert got == {old: (9, 0.5), W1: (3, 2 / 3), W2: (3, 2 / 3)}


def test_ingest_keeps_latest_good_response_in_any_order(spark, tmp_path):
    wh = new_store(spark, tmp_path)
    rows = [
        response(3, W1, [record("newest"), record("newest")], fetched=dt.datetime(2026, 3, 10, 5)),
        response(1, W1, [record("old")], fetched=dt.datetime(2026, 3, 10, 1)),
        response(2, W1, None, status=500, fetched=dt.datetime(2026, 3, 10, 3)),
        response(4, W2, [record("w2")], fetched=dt.datetime(2026, 3, 17, 1)),
        response(5, W2, None, body='[{"lti_user_id": "tr',          # made-up truncated body
                 fetched=dt.datetime(2026, 3, 17, 2)),
    ]
    landing = str(tmp_path / "landing")
    schema = spark.createDataFrame([], RESP_DDL).schema
    # arrival order: the unreadable W2 body first, the newest W1 response before older ones
    for i, idx in enumerate([4, 3, 1, 0, 2]):
        land(spark, landing, [rows[idx]], RESP_DDL, f"part{i}")
        if i in (1, 3):
            ingest.stream_ingest_responses(
                wh, file_stream(spark, landing + "/*", schema, max_files_per_trigger=1),
                str(tmp_path / "ck"))
    ingest.stream_ingest_responses(wh, file_stream(spark, landing + "/*", schema), str(tmp_path / "ck"))
    want = sorted((tuple(r) for r in api_quality.parse_api_records(
        spark.createDataFrame(rows, RESP_DDL)).collect()), key=repr)
    got = sorted((tuple(r) for r in wh.table("ingest_records").collect()), key=repr)
    assert got == want
    assert [r.response_id for r in wh.table("ingest_quarantine").collect()] == [5]


def test_ingest_stages_records_and_never_whole_bodies(spark, tmp_path, monkeypatch):
    """A page may be a body of megabytes, so no stored or cached row may hold one."""
    wh = new_store(spark, tmp_path)
    columns, cached, read_at_once = set(), [], []
    staged, apply = wh.staged, ingest.apply_responses

    def watched(wh, batch):
        cached.append(batch.is_cached)
        read_at_once.append(int(batch.sparkSession.conf.get("spark.sql.parquet.columnarReaderBatchSize")))
        apply(wh, batch)

    monkeypatch.setattr(wh, "staged", lambda rows: columns.update(rows.columns) or staged(rows))
    monkeypatch.setattr(ingest, "apply_responses", watched)
    rows = [response(1, W1, [record("a"), record("b")]), response(2, W2, []),
            response(3, W1, None, page=1, body="no JSON")]  # made-up unreadable body
    landing = str(tmp_path / "landing")
    land(spark, landing, rows, RESP_DDL, "part")
    ingest.stream_ingest_responses(
        wh, file_stream(spark, landing + "/*", spark.createDataFrame([], RESP_DDL).schema), str(tmp_path / "ck"))
    assert columns and not columns & {"body", "records"}
    assert cached == [False] and read_at_once[0] <= 64
    assert sorted((r.response_id, r.position) for r in wh.table("ingest_records").collect()) == [(1, 1), (1, 2)]
    assert {r.response_id: r.readable for r in wh.table("ingest_pages").collect()} == {1: True, 2: True, 3: False}
    assert [(r.response_id, r.body_chars) for r in wh.table("ingest_quarantine").collect()] == [(3, 7)]
