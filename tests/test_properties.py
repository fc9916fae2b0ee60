"""Properties over generated inputs: week bounds, coercion, and report totals."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from api_reference import coerce
from attemptflow import runs
from attemptflow.functions import coerce_correctness, monday_of, sunday_of, week_end, week_start

DATES = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2100, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(DATES, min_size=1, max_size=200))
def test_week_bounds_match_python(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    for d, start, end in df.select("d", week_start("d"), week_end("d")).collect():
        assert start == monday_of(d) and end == sunday_of(d)
        assert start <= d <= end and start.weekday() == 0 and (end - start).days == 6


TEXTS = st.one_of(
    st.none(),
    st.sampled_from(["true", "false", "TRUE", "False", "1", "0", "1.0", "0.0", "-0", "", " ",
                     " 1 ", "\t0\n", "yes", "null"]),
    st.integers(min_value=-5, max_value=5).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.text(alphabet="01tfrueals .", max_size=6),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=100), st.booleans())
def test_coercion_matches_the_rules(spark, texts, null_as):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_correctness("t", null_as)).collect()]
    assert got == [coerce(t, null_as) for t in texts]


def test_user_attempts_add_up_to_the_week_total(spark, sf001):
    summary = {r.period: r.total_attempts for r in runs.period_summary_all(spark, sf001).collect()}
    for week in sorted(summary):
        for offset in (0, 3, 6):
            ds = week + dt.timedelta(days=offset)
            total = runs.user_attempts(spark, sf001, ds.isoformat()).agg(
                F.sum("attempts_count")).first()[0]
            assert total == summary[week]
