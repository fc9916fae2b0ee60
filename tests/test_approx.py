"""Approximate reports stay within their stated error bounds of exact counts."""

import pytest

from api_reference import table
from attemptflow import runs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    d = str(data_root / request.param)
    per_week = {}
    for r in table(d, "raw_stats"):
        if r["lti_user_id"] is not None:
            learners = per_week.setdefault(r["upload_period"], {})
            learners[r["lti_user_id"]] = learners.get(r["lti_user_id"], 0) + 1
    return d, per_week


def test_distinct_learners_within_five_percent(spark, folder):
    d, per_week = folder
    exact = {w: len(learners) for w, learners in per_week.items()}
    exact[None] = len({u for learners in per_week.values() for u in learners})
    est = {r.week: r.learners_est for r in runs.approx_distinct_learners(spark, d).collect()}
    assert set(est) == set(exact)
    for week, n in exact.items():
        assert abs(est[week] - n) <= 0.05 * n


def test_quantiles_within_one_percent_rank(spark, folder):
    d, per_week = folder
    got = runs.approx_attempt_quantiles(spark, d).collect()
    assert len(got) == 3 * len(per_week)
    for r in got:
        counts = list(per_week[r.week].values())
        n = len(counts)
        below = sum(c < r.attempts_at_q for c in counts)
        at_most = sum(c <= r.attempts_at_q for c in counts)
        assert r.attempts_at_q in counts
        assert below <= (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n


def test_heavy_learners_bounds(spark, folder):
    d, per_week = folder
    heavy = {(r.week, r.lti_user_id): r for r in runs.approx_heavy_learners(spark, d).collect()}
    for week, learners in per_week.items():
        total = sum(learners.values())
        for user, count in learners.items():
            if count >= 0.01 * total:
                assert (week, user) in heavy
                assert abs(heavy[(week, user)].attempts_est - count) <= 0.005 * total
            if count < 0.005 * total:
                assert (week, user) not in heavy
