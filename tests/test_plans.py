"""Physical plans: partition pruning, column pruning, and no Python in report plans."""

import datetime as dt
import inspect

import pytest
from attemptflow.operators import reports
from attemptflow.sinks.warehouse import AGG_STATS, RAW_STATS
from attemptflow.sources.tables import read_table
from store_helpers import new_store


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, sf001):
    wh = new_store(spark, tmp_path_factory.mktemp("plans"))
    wh.ensure(RAW_STATS)
    wh.ensure(AGG_STATS)
    wh.replace_partitions("raw_stats", read_table(spark, sf001, "raw_stats"))
    wh.replace_partitions("agg_stats", read_table(spark, sf001, "agg_stats"))
    return wh


def test_week_reports_prune_partitions_and_columns(store):
    raw = store.table("raw_stats")
    for df in (reports.user_attempts(raw, "2026-03-08"),
               reports.period_summary(raw, "2026-03-08", dt.datetime(2026, 3, 9))):
        text = plan_text(df)
        assert "PartitionFilters: [isnotnull(upload_period" in text and "2026-03-02" in text
        assert "passback_params" not in text.split("ReadSchema:")[1].split("\n")[0]
