"""Write sequences on the partitioned store: replace, clear, upsert, reject."""

import datetime as dt

import pytest

from attemptflow.sinks.constraints import ConstraintError, enforce
from attemptflow.sinks.warehouse import AGG_STATS, AGG_USER_ATTEMPTS, RAW_STATS
from store_helpers import RAW_DDL, new_store, raw_row

W1, W2, W3 = dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 3, 16)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


def ids(wh, week=None):
    df = wh.table("raw_stats")
    if week:
        df = df.where(df.upload_period == week)
    return sorted(r.id for r in df.collect())


def test_replace_partitions_keeps_other_weeks(spark, tmp_path):
    wh = new_store(spark, tmp_path)
    wh.ensure(RAW_STATS)
    wh.replace_partitions("raw_stats", raw_df(spark, [raw_row(1, "a", W1), raw_row(2, "b", W1),
                                                       raw_row(3, "c", W1), raw_row(4, "a", W2)]))
    # a smaller reload of W1 replaces it and leaves W2 alone
    wh.replace_partitions("raw_stats", raw_df(spark, [raw_row(5, "a", W1), raw_row(6, "b", W1)]))
    assert ids(wh, W1) == [5, 6] and ids(wh, W2) == [4]
    # an empty reload changes nothing
    wh.replace_partitions("raw_stats", raw_df(spark, []))
    assert ids(wh) == [4, 5, 6]
    # running the same reload twice gives the same table
    wh.replace_partitions("raw_stats", raw_df(spark, [raw_row(5, "a", W1), raw_row(6, "b", W1)]))
    assert ids(wh) == [4, 5, 6]


def test_failed_write_leaves_partition_intact(spark, tmp_path):
    wh = new_store(spark, tmp_path)
    wh.ensure(RAW_STATS)
    wh.replace_partitions("raw_stats", raw_df(spark, [raw_row(1, "a", W1)]))
    too_long = raw_row(2, "a", W1, kind="x" * 51)
    with pytest.raises(Exception):
        wh.replace_partitions("raw_stats", raw_df(spark, [too_long]))
    assert ids(wh) == [1]


def test_replace_snapshot_clears_on_empty(spark, tmp_path):
    wh = new_store(spark, tmp_path)
    wh.ensure(AGG_USER_ATTEMPTS)
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 8)
    ddl = "report_date date, lti_user_id string, attempts_count int"
    wh.replace_snapshot("agg_user_attempts",
                        spark.createDataFrame([(d1, "a", 3), (d1, "b", 1)], ddl), d1)
    wh.replace_snapshot("agg_user_attempts", spark.createDataFrame([(d2, "a", 7)], ddl), d2)
    n = wh.replace_snapshot("agg_user_attempts", spark.createDataFrame([], ddl), d1)
    assert n == 0
    assert [tuple(r) for r in wh.table("agg_user_attempts").collect()] == [(d2, "a", 7)]
    # columns come back in declared order, partition column first
    assert wh.table("agg_user_attempts").columns == ["report_date", "lti_user_id", "attempts_count"]


def test_upsert_by_period(spark, tmp_path):
    wh = new_store(spark, tmp_path)
    wh.ensure(AGG_STATS)
    ddl = "period date, total_attempts int, correct_ratio double, last_updated timestamp_ntz"
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 9)
    wh.upsert("agg_stats", spark.createDataFrame([(W1, 10, 0.5, t0), (W2, 20, 0.25, t0)], ddl))
    wh.upsert("agg_stats", spark.createDataFrame([(W2, 21, 0.75, t1), (W3, 5, 1.0, t1)], ddl))
    got = sorted(tuple(r) for r in wh.table("agg_stats").collect())
    assert got == [(W1, 10, 0.5, t0), (W2, 21, 0.75, t1), (W3, 5, 1.0, t1)]


def test_upsert_by_composite_key(spark, tmp_path):
    wh = new_store(spark, tmp_path)
    wh.ensure(AGG_USER_ATTEMPTS)
    d = dt.date(2026, 3, 1)
    ddl = "report_date date, lti_user_id string, attempts_count int"
    wh.upsert("agg_user_attempts", spark.createDataFrame([(d, "a", 1), (d, "b", 2)], ddl))
    wh.upsert("agg_user_attempts", spark.createDataFrame([(d, "b", 5), (d, "c", 1)], ddl))
    got = sorted(tuple(r) for r in wh.table("agg_user_attempts").collect())
    assert got == [(d, "a", 1), (d, "b", 5), (d, "c", 1)]


@pytest.mark.parametrize("rows,kind", [
    ([("a", 1), (None, 2)], "null_key"),
    ([("a", 1), ("a", 2)], "duplicate_key"),
    ([("x" * 256, 1)], "too_long"),
    ([("a", 2 ** 40)], "overflow"),
])
def test_enforce_rejects(spark, rows, kind):
    df = spark.createDataFrame(rows, "lti_user_id string, attempts_count bigint")
    schema = AGG_USER_ATTEMPTS.schema
    with pytest.raises(ConstraintError) as err:
        enforce(df, "agg_user_attempts", ["lti_user_id"], schema)
    assert kind in [v[0] for v in err.value.violations]


def test_enforce_accepts_clean_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "lti_user_id string, attempts_count bigint")
    enforce(df, "agg_user_attempts", ["lti_user_id"], AGG_USER_ATTEMPTS.schema)


def test_store_reattaches_in_a_new_database(spark, tmp_path):
    from attemptflow.sinks.warehouse import Warehouse
    wh = new_store(spark, tmp_path)
    wh.ensure(RAW_STATS)
    wh.replace_partitions("raw_stats", raw_df(spark, [raw_row(1, "a", W1), raw_row(2, "a", W2)]))
    again = Warehouse(spark, wh.database + "_again", wh.location)
    again.ensure(RAW_STATS)
    assert ids(again) == [1, 2]


def test_id_high_water_mark_survives_reloads(spark, tmp_path):
    wh = new_store(spark, tmp_path)
    wh.ensure(RAW_STATS)
    wh.replace_partitions("raw_stats", raw_df(spark, [raw_row(40, "a", W1), raw_row(7, "b", W2)]))
    assert wh.id_high("raw_stats") == 40            # no mark yet: one scan
    rows = wh.with_new_ids("raw_stats", raw_df(spark, [raw_row(0, "c", W1)]).drop("id"))
    wh.replace_partitions("raw_stats", rows, id_column="id")
    high = wh.id_high("raw_stats")
    assert high > 40 and ids(wh, W1) == [high]
    # reloading W1 drops its rows, yet new ids still go above every id ever given
    again = wh.with_new_ids("raw_stats", raw_df(spark, [raw_row(0, "d", W1)]).drop("id"))
    assert again.first().id > high


def test_new_session_store_attaches_on_first_use(spark, tmp_path):
    from attemptflow.sinks.warehouse import Warehouse
    wh = new_store(spark, tmp_path)
    wh.replace_partitions("raw_stats", raw_df(spark, [raw_row(1, "a", W1)]))
    again = Warehouse(spark, wh.database + "_b", wh.location)
    again.replace_partitions("raw_stats", raw_df(spark, [raw_row(2, "b", W2)]))
    assert ids(again) == [1, 2]
