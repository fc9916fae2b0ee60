"""Column functions and value helpers on hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attemptflow.functions import (
    coerce_correctness,
    created_at_status,
    is_truthy,
    monday_of,
    parse_created_at,
    sunday_of,
    week_end,
    week_start,
)

WEEKS = [
    (dt.date(2026, 5, 10), dt.date(2026, 5, 4), dt.date(2026, 5, 10)),   # Sunday
    (dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 7)),     # Monday
    (dt.date(2025, 1, 1), dt.date(2024, 12, 30), dt.date(2025, 1, 5)),   # year boundary
    (dt.date(2024, 2, 29), dt.date(2024, 2, 26), dt.date(2024, 3, 3)),   # leap day
]


@pytest.mark.parametrize("d,monday,sunday", WEEKS)
def test_week_bounds_python(d, monday, sunday):
    assert monday_of(d) == monday and sunday_of(d) == sunday
    assert monday_of(d) <= d <= sunday_of(d)


def test_week_bounds_columns(spark):
    df = spark.createDataFrame([(w[0],) for w in WEEKS], "d date")
    got = df.select("d", week_start("d"), week_end("d")).collect()
    assert sorted(tuple(r) for r in got) == sorted(WEEKS)


def test_week_bounds_every_day_of_two_years(spark):
    df = spark.range(0, 731).select(F.date_add(F.lit(dt.date(2023, 12, 25)), F.col("id").cast("int")).alias("d"))
    for d, s, e in df.select("d", week_start("d"), week_end("d")).collect():
        assert s == monday_of(d) and e == sunday_of(d) and s.weekday() == 0


COERCE = [
    ("1", True), ("0", False), ("1.0", True), ("0.0", False), ("true", True), ("false", False),
    ("TRUE", True), ("False", False), (" 0 ", False), ("2", True), ("-1", True), ("", False),
    ("  ", False), ("yes", True), ("no", True), (None, None),
]


@pytest.mark.parametrize("null_as", [True, False])
def test_coerce_correctness(spark, null_as):
    df = spark.createDataFrame([(t,) for t, _ in COERCE], "t string")
    got = [r[0] for r in df.select(coerce_correctness("t", null_as)).collect()]
    assert got == [null_as if want is None else want for _, want in COERCE]


CREATED = [
    ("2026-03-02 10:00:00", dt.datetime(2026, 3, 2, 10), "ok"),
    ("2026-03-02T10:00:00", dt.datetime(2026, 3, 2, 10), "ok"),
    ("2026-03-02 10:00:00.123456", dt.datetime(2026, 3, 2, 10, 0, 0, 123456), "ok"),
    ("2026-03-02 10:00:00.5", dt.datetime(2026, 3, 2, 10, 0, 0, 500000), "ok"),
    ("2026-02-30 10:00:00", None, "invalid"),
    ("2026-03-02 24:00:00", None, "invalid"),
    ("2026-03-02 10:00:00.1234567", None, "invalid"),
    (" 2026-03-02 10:00:00", None, "invalid"),
    ("2026-03-02 10:00:00Z", None, "invalid"),
    ("2026-03-02", None, "invalid"),
    ("yesterday", None, "invalid"),
    ("", None, "missing"),
    (None, None, "missing"),
]


def test_parse_created_at(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CREATED], "t string")
    got = df.select(parse_created_at("t"), created_at_status("t")).collect()
    assert [tuple(r) for r in got] == [(ts, st) for _, ts, st in CREATED]


@pytest.mark.parametrize("value", [None, 0, 0.0, False, "", [], "0", "False", "None"])
def test_not_ready_values(value):
    assert not is_truthy(value)


@pytest.mark.parametrize("value", [1, -1, True, "false", "0.0", float("nan"), "x", [0],
                                   dt.date(2026, 1, 1)])
def test_ready_values(value):
    assert is_truthy(value)
