"""Reading stored tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` file or directory per table. Reads are
lazy; Catalyst prunes the columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the attempts store and what each holds.
TABLE_NAMES = (
    "raw_stats",          # one row per loaded attempt, partitioned by upload_period
    "api_responses",      # one row per HTTP response of the attempts API
    "agg_stats",          # weekly summary, one row per period
    "agg_user_attempts",  # per-learner snapshots by report_date
    "agg_type_metrics",   # per-type snapshots by report_date
    "report_specs",       # configured reports
    "readiness_checks",   # ordered SQL checks
    "run_requests",       # log of requested job runs
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 8) -> DataFrame:
    """A table of a relational database, read in parallel ranges of a numeric column.

    Useful to move tables such as the raw attempts out of an existing
    database: with ``partition_column`` (an increasing id) the read is split
    into ``partitions`` range queries that executors run side by side.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=properties)


class TableFolder:
    """The tables of one folder, read on demand."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    def register_views(self, names: tuple[str, ...] = TABLE_NAMES) -> None:
        """Register the tables as temporary views so SQL text can name them."""
        for name in names:
            read_table(self.spark, self.tables_dir, name).createOrReplaceTempView(name)
