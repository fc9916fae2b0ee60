"""Each report against its reference SQL, run by DuckDB over the same tables."""

import pytest


def test_top_learners_bucketed_path_matches(spark, data_root):
    from attemptflow.operators import activity
    from attemptflow.sources.tables import read_table
    from attemptflow.session import sql_conf
    raw = read_table(spark, str(data_root / "odd"), "raw_stats")
    plain = sorted(tuple(r) for r in activity.top_learners_by_week(raw, 3).collect())
    with sql_conf(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        bucketed = sorted(tuple(r) for r in activity.top_learners_by_week(raw, 3, buckets=5).collect())
    assert plain == bucketed


# Summary rows without the run's clock column, in DuckDB.
SUMMARY_WITHOUT_CLOCK_SQL = """
SELECT upload_period AS period, CAST(count(*) AS INTEGER) AS total_attempts,
       avg(CASE WHEN is_correct THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS correct_ratio
FROM raw_stats GROUP BY upload_period
"""
