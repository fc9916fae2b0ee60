"""Activity reports on tiny made-up weeks with ties, NULL learners and gaps."""

import datetime as dt

from attemptflow.operators import activity
from store_helpers import RAW_DDL, raw_row

W1, W2, W3 = dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 3, 16)


def raw(spark, spec):
    rows, i = [], 0
    for week, user, n in spec:
        for _ in range(n):
            i += 1
            rows.append(raw_row(i, user, week))
    return spark.createDataFrame(rows, RAW_DDL)


def test_share_skew_ties_and_half(spark):
    df = raw(spark, [(W1, "b", 3), (W1, "a", 3), (W1, "c", 2), (W1, None, 9), (W2, "z", 1)])
    got = {r.week: tuple(r)[1:] for r in activity.learner_share_skew(df).collect()}
    assert got[W1] == (8, "a", 3 / 8, 2)     # tie at 3 goes to "a"; 3 + 3 >= 8 / 2
    assert got[W2] == (1, "z", 1.0, 1)


def test_top_learners_ties_and_short_weeks(spark):
    df = raw(spark, [(W1, "b", 2), (W1, "a", 2), (W1, "c", 5), (W2, "z", 1), (W2, None, 4)])
    got = sorted(tuple(r) for r in activity.top_learners_by_week(df, 2).collect())
    assert got == [(W1, 1, "c", 5), (W1, 2, "a", 2), (W2, 1, "z", 1)]


def test_cohorts_keep_weeks_without_returns(spark):
    df = raw(spark, [(W1, "a", 1), (W1, "b", 1), (W2, "c", 1), (W3, "a", 1)])
    got = sorted(tuple(r) for r in activity.cohort_retention(df).collect())
    assert got == [(W1, 0, 2, 2, 1.0), (W1, 1, 2, 0, 0.0), (W1, 2, 2, 1, 0.5),
                   (W2, 0, 1, 1, 1.0), (W2, 1, 1, 0, 0.0)]


def test_streaks_prefer_the_longest_then_earliest_run(spark):
    w = [W1 + dt.timedelta(days=7 * k) for k in range(7)]
    df = raw(spark, [(w[0], "a", 1), (w[1], "a", 1), (w[3], "a", 1), (w[4], "a", 1),
                     (w[6], "a", 1), (w[2], "b", 3)])
    got = {r.lti_user_id: tuple(r)[1:] for r in activity.learner_streaks(df).collect()}
    assert got == {"a": (5, 2, w[0], w[6]), "b": (1, 1, w[2], w[2])}
