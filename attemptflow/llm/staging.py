"""Cutting lineage with tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from attemptflow.session import new_run_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then start from files that any executor can read, so a lost
    executor costs only the tasks it was running, and the optimizer knows the
    table's real size when it chooses joins.
    """
    path = f"{new_run_dir(df.sparkSession, purpose)}/rows.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
