"""Publishing a run's exports together, and running reports in the order of their needs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from attemptflow.plans.dependencies import  find_cycles, tables_read
from attemptflow.plans.publishing import publish_run, published_runs
from attemptflow.sinks import export
from attemptflow.sinks.warehouse import AGG_STATS, AGG_TYPE_METRICS, AGG_USER_ATTEMPTS

DAY = dt.date(2026, 3, 1)


def contents(root) -> dict:
    return {os.path.relpath(os.path.join(folder, f), root): open(os.path.join(folder, f)).read()
            for folder, _, files in os.walk(root) for f in files if not f.startswith(".")}


def made_up_tables(spark, learners):
    return {AGG_USER_ATTEMPTS.name: spark.createDataFrame([(DAY, name, 1) for name in learners],
                                                          "report_date date, lti_user_id string, attempts_count int"),
            AGG_TYPE_METRICS.name: spark.createDataFrame([(DAY, "run", 0.5)],
                                                         "report_date date, attempt_type string, correct_ratio double"),
            AGG_STATS.name: spark.createDataFrame([(DAY, 3, 1 / 3, dt.datetime(2026, 3, 2))], AGG_STATS.columns)}


def test_a_run_is_published_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    root, tables = str(tmp_path / "exports"), made_up_tables(spark, ["b", "a"])
    assert list(publish_run(tables, DAY, root).values()) == [2, 1, 1]
    first = contents(root)
    assert sorted(first) == ["reports/agg_results_2026-03-01.csv", "reports/dynamic/agg_type_metrics_2026-03-01.csv",
                             "reports/dynamic/agg_user_attempts_2026-03-01.csv"]
    # A later day has no snapshots, so only the summary is published.
    publish_run(tables, "2026-03-08", root)
    second = contents(root)
    assert set(second) - set(first) == {"reports/agg_results_2026-03-08.csv"}

    more = made_up_tables(spark, ["a", "b", "c"])
    broken = more | {AGG_STATS.name: more[AGG_STATS.name].withColumn(
        "total_attempts", F.raise_error(F.lit("no more")).cast("int"))}
    with pytest.raises(Exception, match="no more"):
        publish_run(broken, DAY, root)
    assert contents(root) == second

    # The last rename fails, after the other files have replaced older ones.
    for day in (DAY, dt.date(2026, 3, 15)):
        def refuse(spark, source, target, move=export._move_over):
            if target.endswith(f"agg_results_{day}.csv") and "/old-" not in source:
                raise OSError("no space left")
            move(spark, source, target)

        monkeypatch.setattr(export, "_move_over", refuse)
        with pytest.raises(OSError):
            publish_run(more, day, root)
        monkeypatch.undo()
        assert contents(root) == second
        assert not [d for d in os.listdir(root) if d.startswith("_")]

    publish_run(more, DAY, root)
    seen = {(r.ds, r.table_name): (r.published, r["rows"]) for r in
            published_runs(spark, root, ["2026-03-01", "2026-03-08"]).collect()}
    later = dt.date(2026, 3, 8)
    assert seen == {(DAY, "agg_user_attempts"): (True, 3), (DAY, "agg_type_metrics"): (True, 1),
                    (DAY, "agg_stats"): (True, 1), (later, "agg_user_attempts"): (False, 0),
                    (later, "agg_type_metrics"): (False, 0), (later, "agg_stats"): (True, 1)}


@pytest.mark.parametrize("sql, tables", [
    ("SELECT * FROM A JOIN b USING (x) -- FROM c", {"a", "b"}),
    ("SELECT 'FROM c', (SELECT max(x) FROM d.E) FROM `a` WHERE x IN (SELECT x FROM b) AND EXISTS (SELECT 1 FROM f)",
     {"a", "b", "d.e", "f"}),
    ("WITH a AS (SELECT * FROM a), b AS (SELECT * FROM A) SELECT * FROM b, c", {"a", "c"}),
    ("WITH a AS (SELECT 1) SELECT * FROM (WITH b AS (SELECT * FROM a) SELECT * FROM b) UNION ALL SELECT * FROM b", {"b"}),
    ("SELECT :ds", set())])
def test_tables_read(spark, sql, tables):
    assert tables_read(spark, sql) == tables


def test_cycles_are_told_apart():
    needs = {"a": ["b"], "b": ["c"], "c": ["b"], "d": ["e"], "e": ["f"], "f": ["d"], "g": []}
    assert find_cycles(needs) == [["b", "c"], ["d", "e", "f"]]
