"""CSV exports: format, ordering, skipping empty results and replacing old files."""

import datetime as dt

from attemptflow.sinks.export import read_csv, write_single_csv
from attemptflow.sinks.warehouse import AGG_STATS


def test_csv_text_rules(spark, tmp_path):
    # made-up values exercising quoting, padding, empty text, NULL and microseconds
    rows = [("b", 'say "hi", twice', 1.0, dt.datetime(2026, 3, 2, 10, 0, 0, 123456)),
            ("a", "  padded  ", 0.4002324680356451, None),
            ("c", "", None, dt.datetime(2026, 3, 2))]
    df = spark.createDataFrame(rows, "k string, text string, ratio double, at timestamp_ntz")
    target = str(tmp_path / "out" / "report_2026-03-08.csv")
    assert write_single_csv(df, target, ["k"]) == 3
    lines = open(target, encoding="utf-8").read().split("\n")
    assert lines[0] == "k,text,ratio,at"
    assert lines[1] == "a,  padded  ,0.4002324680356451,"
    assert lines[2] == 'b,"say ""hi"", twice",1.0,2026-03-02 10:00:00.123456'
    assert lines[3] == "c,,,2026-03-02 00:00:00.000000"
    assert lines[4] == ""
    visible = [p.name for p in (tmp_path / "out").iterdir() if not p.name.startswith(".")]
    assert visible == ["report_2026-03-08.csv"]


def test_empty_export_keeps_older_file_and_rerun_replaces(spark, tmp_path):
    ddl = "period date, total_attempts int, correct_ratio double, last_updated timestamp_ntz"
    target = str(tmp_path / "reports" / "agg_results_2026-03-08.csv")
    first = spark.createDataFrame([(dt.date(2026, 3, 2), 3, 0.5, dt.datetime(2026, 3, 9))], ddl)
    assert write_single_csv(first, target, ["period"]) == 1
    assert write_single_csv(spark.createDataFrame([], ddl), target, ["period"]) == 0
    assert read_csv(spark, target, AGG_STATS.schema).count() == 1
    second = spark.createDataFrame([(dt.date(2026, 3, 9), 4, 0.25, dt.datetime(2026, 3, 16)),
                                    (dt.date(2026, 3, 2), 3, 0.5, dt.datetime(2026, 3, 9))], ddl)
    assert write_single_csv(second, target, ["period"]) == 2
    back = [tuple(r) for r in read_csv(spark, target, AGG_STATS.schema).collect()]
    assert back == [(dt.date(2026, 3, 2), 3, 0.5, dt.datetime(2026, 3, 9)),
                    (dt.date(2026, 3, 9), 4, 0.25, dt.datetime(2026, 3, 16))]


def test_single_file_is_sorted_across_input_partitions(spark, tmp_path):
    df = spark.range(0, 2000, numPartitions=8).selectExpr(
        "format_string('u%05d', (id * 7919) % 2000) AS k", "id AS n")
    target = str(tmp_path / "sorted.csv")
    assert write_single_csv(df, target, ["k"]) == 2000
    keys = [line.split(",")[0] for line in open(target).read().splitlines()[1:]]
    assert keys == sorted(keys) and len(set(keys)) == 2000


def test_ratio_keeps_full_double_precision_through_export(spark, tmp_path):
    from attemptflow.operators.reports import type_metrics
    week = dt.date(2026, 5, 4)
    # 1,033 correct attempts out of 2,581, NULL counting as not correct
    rows = [(i, "u", "{}", True if i < 1033 else (None if i % 2 else False), "submit",
             dt.datetime(2026, 5, 5), week) for i in range(2581)]
    raw = spark.createDataFrame(rows, "id bigint, lti_user_id string, passback_params string, "
                                      "is_correct boolean, attempt_type string, "
                                      "created_at timestamp_ntz, upload_period date")
    snapshot = type_metrics(raw, "2026-05-10")
    assert snapshot.first().correct_ratio == 0.4002324680356451
    target = str(tmp_path / "agg_type_metrics_2026-05-10.csv")
    write_single_csv(snapshot, target, ["attempt_type"])
    assert open(target).read().splitlines()[1] == "2026-05-10,submit,0.4002324680356451"
