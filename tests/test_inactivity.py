"""Breaks in practice, found while weeks are read one after the other; all attempts are made up."""

import datetime as dt

import pytest
from attemptflow.streaming.inactivity import inactive_learners, stream_inactive_learners
from store_helpers import RAW_DDL, new_store, raw_row

MONDAY = dt.date(2026, 1, 5)


def test_breaks_are_reported_early_and_mended_by_late_rows(spark, tmp_path):
    wh = new_store(spark, tmp_path)

    def at(day):
        return dt.datetime(2026, 1, 5, 12) + dt.timedelta(days=day)

    def row(i, learner, week, day):
        return raw_row(i, learner, MONDAY + dt.timedelta(weeks=week), created=at(day))

    rows = [row(1, "a", 0, 0), row(2, "b", 0, 0), row(3, "b", 1, 8), row(4, "b", 2, 15), row(5, "b", 3, 22),
            row(6, "a", 4, 30), row(7, "a", 4, 10), row(8, None, 4, 60), row(9, "b", 4, 22)]
    asked = []

    def attempts(start, end):
        asked.append(start)
        if broken and start == MONDAY + dt.timedelta(weeks=4):
            raise OSError("storage is away")
        return spark.createDataFrame([r for r in rows if start <= r[-1] < end], RAW_DDL)

    def follow(weeks):
        stream_inactive_learners(wh, attempts, str(tmp_path / "progress"), MONDAY, MONDAY + dt.timedelta(weeks=weeks))
        return sorted(tuple(r) for r in inactive_learners(wh).collect())

    broken = False
    assert follow(1) == []
    assert follow(3) == [("a", at(0), None)]  # still away
    broken = True
    with pytest.raises(Exception, match="storage is away"):
        follow(4)
    broken = False
    # The late attempt on day 10 ends the first break and starts a later one.
    assert follow(4) == [("a", at(10), at(30))]
    assert asked == [MONDAY + dt.timedelta(weeks=w) for w in (0, 1, 2, 3, 4, 4)]
