"""The attempts store: partitioned Parquet tables in a Spark database.

Every table is partitioned by its date column (the raw table by
``upload_period``, snapshots by ``report_date``, the summary by ``period``),
and every write replaces whole partitions:

* ``replace_partitions`` - dynamic partition overwrite: the partitions present
  in the new rows are swapped in at commit, all others stay. A failed job
  leaves the old files in place, and empty input changes nothing.
* ``replace_snapshot`` - one date of a snapshot table becomes exactly the new
  rows; empty new rows clear that date.
* ``upsert`` - insert new keys and overwrite existing ones, rewriting only
  the partitions the new rows touch.

Tables are external (their files live under the store's location), so a new
session re-attaches them with ``CREATE TABLE IF NOT EXISTS`` and recovers
their partitions. Parquet tables have no transactions: assume one writer per
table at a time.
"""

from __future__ import annotations

import contextlib
import dataclasses
import datetime as dt
import functools
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attemptflow.session import sql_conf

DYNAMIC = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


@dataclasses.dataclass(frozen=True)
class TableSpec:
    """Declared columns (in export order), partition column and primary key."""

    name: str
    columns: str
    partition: str
    key: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.columns)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Tables of the attempts store, with declared column order, partition column and key.
RAW_STATS = TableSpec(
    "raw_stats",
    "id BIGINT, lti_user_id VARCHAR(255), passback_params STRING, is_correct BOOLEAN, "
    "attempt_type VARCHAR(50), created_at TIMESTAMP_NTZ, upload_period DATE",
    "upload_period", ("id",))
AGG_STATS = TableSpec(
    "agg_stats",
    "period DATE, total_attempts INT, correct_ratio DOUBLE, last_updated TIMESTAMP_NTZ",
    "period", ("period",))
AGG_USER_ATTEMPTS = TableSpec(
    "agg_user_attempts",
    "report_date DATE, lti_user_id VARCHAR(255), attempts_count INT",
    "report_date", ("report_date", "lti_user_id"))
AGG_TYPE_METRICS = TableSpec(
    "agg_type_metrics",
    "report_date DATE, attempt_type VARCHAR(50), correct_ratio DOUBLE",
    "report_date", ("report_date", "attempt_type"))
API_RESPONSES = TableSpec(
    "api_responses",
    "response_id BIGINT, client STRING, requested_start DATE, requested_end DATE, page INT, "
    "fetched_at TIMESTAMP_NTZ, status_code INT, body STRING",
    "requested_start", ("response_id",))

LOAD_QUARANTINE = TableSpec(
    "load_quarantine",
    "response_id BIGINT, position INT, reason STRING, record STRING, requested_start DATE",
    "requested_start", ("response_id", "position"))
TYPE_PARTIALS = TableSpec(
    "type_partials",
    "week DATE, attempt_type STRING, attempts BIGINT, correct BIGINT",
    "week", ("week", "attempt_type"))
LEARNER_SKETCHES = TableSpec(
    "learner_sketches",
    "week DATE, attempts BIGINT, learners BINARY",
    "week", ("week",))

ID_SEQUENCES = TableSpec(
    "id_sequences",
    "high BIGINT, sequence STRING",
    "sequence", ("sequence",))

RUN_REQUESTS = TableSpec(
    "run_requests",
    "run_id BIGINT, job_name STRING, ds DATE, requested_at TIMESTAMP_NTZ, state STRING, "
    "finished_at TIMESTAMP_NTZ",
    "ds", ("run_id",))

STORE_TABLES = {t.name: t for t in (RAW_STATS, AGG_STATS, AGG_USER_ATTEMPTS, AGG_TYPE_METRICS,
                                    API_RESPONSES, LOAD_QUARANTINE, TYPE_PARTIALS, LEARNER_SKETCHES,
                                    ID_SEQUENCES, RUN_REQUESTS)}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A Spark database whose tables live under one location (any Hadoop URI)."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{self.location}'")
        self.specs: dict[str, TableSpec] = dict(STORE_TABLES)

    # -- naming -------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def table_location(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def spec(self, name: str) -> TableSpec:
        return self.specs[name]

    @contextlib.contextmanager
    def using(self) -> Iterator["Warehouse"]:
        """Make this database the current one, so SQL text can name tables bare."""
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            yield self
        finally:
            self.spark.catalog.setCurrentDatabase(previous)

    # -- create ---------------------------------------------------------------
    def ensure(self, spec: TableSpec | str) -> TableSpec:
        """Create the table if absent; an existing table is left alone.

        A table created over a location that already holds files gets its
        partitions recovered, so a new session sees earlier runs' data.
        """
        spec = self.specs[spec] if isinstance(spec, str) else spec
        self.specs[spec.name] = spec
        if not self.exists(spec.name):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({spec.columns}) "
                f"USING parquet PARTITIONED BY ({_quote(spec.partition)}) "
                f"LOCATION '{self.table_location(spec.name)}'")
            if self._path_exists(self.table_location(spec.name)):
                self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} RECOVER PARTITIONS")
        return spec

    def _path_exists(self, location: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def table(self, name: str) -> DataFrame:
        """The table's rows, columns in declared (export) order.

        A known table not yet attached in this session is attached first.
        """
        spec = self.specs[name]
        if not self.exists(name):
            self.ensure(spec)
        return self.spark.table(self.qualified(name)).select(*spec.names)

    def attach(self, name: str, path: str) -> None:
        """Give Parquet files that lie elsewhere a name in this store, for reading only."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS SELECT * FROM parquet.`{path}`")

    # -- writes ---------------------------------------------------------------
    def _in_table_order(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows matched by name and cast to the table's columns, in its stored order.

        A catalog table lists its partition column last and inserts by
        position, so the rows are reordered explicitly.
        """
        if not self.exists(name):
            self.ensure(self.specs[name])
        target = self.spark.table(self.qualified(name)).schema
        declared = {f.name: f.dataType for f in self.specs[name].schema.fields}
        unknown = set(rows.columns) - set(target.names)
        if unknown:
            raise ValueError(f"{name}: unknown columns {sorted(unknown)}")
        cols = []
        for field in target.fields:
            dtype = declared.get(field.name, field.dataType)
            if isinstance(dtype, (T.VarcharType, T.CharType)):
                dtype = T.StringType()
            if field.name in rows.columns:
                cols.append(F.col(field.name).cast(dtype).alias(field.name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(field.name))
        return rows.select(*cols)

    def replace_partitions(self, name: str, rows: DataFrame, id_column: str | None = None) -> int:
        """Swap in the partitions present in ``rows``; returns the rows written.

        Runs with dynamic partition overwrite set on the session for the write
        only (the writer option is ignored by ``insertInto``). With
        ``id_column``, the largest id written is recorded as the table's id
        high-water mark (see ``id_high``), observed during the same pass.
        """
        floor = self._open_sequence(name, id_column) if id_column else 0
        observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("n")]
        if id_column:
            metrics.append(F.max(id_column).alias("high"))
        ordered = self._in_table_order(name, rows).observe(observation, *metrics)
        # The write runs in the rows' own session (a stream's micro-batch has a
        # session of its own), so that is where the mode must be set.
        with sql_conf(ordered.sparkSession, DYNAMIC):
            ordered.write.insertInto(self.qualified(name), overwrite=True)
        result = observation.get
        if id_column:
            self._write_sequence(name, max(floor, int(result.get("high") or 0)))
        return int(result.get("n", 0))

    @contextlib.contextmanager
    def staged(self, rows: DataFrame) -> Iterator[DataFrame]:
        """The rows read from files of their own, which are removed after the block.

        Rows that derive from a table must be staged before they replace its files.
        """
        folder = f"{self.location}/_staged-{uuid.uuid4().hex}"
        try:
            rows.write.mode("errorifexists").parquet(folder)
            yield rows.sparkSession.read.schema(rows.schema).parquet(folder)
        finally:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    # -- id sequences ---------------------------------------------------------
    def id_high(self, name: str, column: str = "id") -> int:
        """The largest id given out for a table (0 when it has none).

        Read from the one-row-per-table sequence table. A table without an
        entry, or whose last write didn't finish, is scanned once for the
        maximum of its id column.
        """
        self.ensure(ID_SEQUENCES)
        row = (self.spark.table(self.qualified(ID_SEQUENCES.name))
               .where(F.col("sequence") == name).select("high").limit(1).collect())
        recorded = int(row[0][0]) if row else -1
        if recorded >= 0:
            return recorded
        top = self.spark.table(self.qualified(name)).agg(F.max(column)).first()[0]
        return max(int(top or 0), -recorded - 1)

    def _open_sequence(self, name: str, column: str) -> int:
        """Mark a write of new ids as begun; returns the high-water mark before it.

        An open sequence holds ``-high - 1``. A write that fails leaves it open,
        and the next load then looks for ids that the failed one stored.
        """
        high = self.id_high(name, column)
        self._write_sequence(name, -high - 1)
        return high

    def _write_sequence(self, name: str, high: int) -> None:
        self.replace_partitions(ID_SEQUENCES.name, self.spark.createDataFrame(
            [(high, name)], "high bigint, sequence string"))

    def record_id_high(self, name: str, high: int, column: str = "id") -> None:
        """Raise a table's recorded id high-water mark to ``high``."""
        self._write_sequence(name, max(high, self.id_high(name, column)))

    def with_new_ids(self, name: str, rows: DataFrame, column: str = "id") -> DataFrame:
        """Prefix rows with ids above every id the table has ever been given."""
        return with_ids_above(rows, self.id_high(name, column), column)

    def append(self, name: str, rows: DataFrame, id_column: str | None = None) -> int:
        """Append rows to a table; returns the rows written (see ``replace_partitions``)."""
        floor = self._open_sequence(name, id_column) if id_column else 0
        observation = Observation(f"append_{name}_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("n")]
        if id_column:
            metrics.append(F.max(id_column).alias("high"))
        ordered = self._in_table_order(name, rows).observe(observation, *metrics)
        ordered.write.insertInto(self.qualified(name), overwrite=False)
        result = observation.get
        if id_column:
            self._write_sequence(name, max(floor, int(result.get("high") or 0)))
        return int(result.get("n", 0))

    def clear_partition(self, name: str, value: dt.date) -> None:
        """Make one partition empty with a static overwrite by no rows."""
        spec = self.specs[name]
        target = self.spark.table(self.qualified(name)).schema
        data_cols = [f for f in target.fields if f.name != spec.partition]
        empty = self.spark.createDataFrame([], T.StructType(data_cols))
        view = f"_empty_{name}_{uuid.uuid4().hex[:8]}"
        empty.createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(name)} "
                f"PARTITION ({_quote(spec.partition)} = DATE'{value.isoformat()}') "
                f"SELECT * FROM {_quote(view)}")
        finally:
            self.spark.catalog.dropTempView(view)

    def replace_snapshot(self, name: str, rows: DataFrame, value: dt.date) -> int:
        """Date ``value`` of a snapshot table becomes exactly ``rows``.

        Rows must all carry that date. Non-empty rows go through a dynamic
        overwrite (old files survive a failed job); empty rows clear the date.
        """
        n = self.replace_partitions(name, rows)
        if n == 0:
            self.clear_partition(name, value)
        return n

    def upsert(self, name: str, rows: DataFrame, key: tuple[str, ...] | None = None) -> int:
        """Insert new keys and overwrite the non-key columns of existing keys.

        When the key is the partition column, overwriting the touched
        partitions is the whole upsert. Otherwise the touched partitions'
        current rows are anti-joined with the new keys (NULL equal to NULL),
        unioned with the new rows and staged, which cuts the lineage to the
        files about to be replaced.
        """
        spec = self.specs[name]
        key = tuple(key or spec.key)
        if key == (spec.partition,):
            return self.replace_partitions(name, rows)
        # Partition values are few, and naming them keeps other partitions unread.
        touched = [r[0] for r in rows.select(spec.partition).distinct().collect()]
        current = self.table(name).where(F.col(spec.partition).isin([t for t in touched if t is not None]))
        new_keys = rows.select(*[F.col(k).alias(f"_k_{k}") for k in key])
        match = functools.reduce(lambda a, b: a & b,
                                 [current[k].eqNullSafe(new_keys[f"_k_{k}"]) for k in key])
        kept = current.join(new_keys, match, "left_anti")
        merged = kept.unionByName(self._in_table_order(name, rows).select(*spec.names))
        with self.staged(merged) as rows:
            return self.replace_partitions(name, rows)


def with_ids_above(rows: DataFrame, top: int, column: str = "id") -> DataFrame:
    """Prefix rows with a ``column`` of unique ids above ``top``.

    ``monotonically_increasing_id`` puts each partition in its own id range,
    so ids stay unique even if a task is re-run; they are not dense.
    """
    return rows.select((F.lit(int(top) + 1) + F.monotonically_increasing_id()).alias(column), "*")


def with_new_ids(rows: DataFrame, existing: DataFrame, column: str = "id") -> DataFrame:
    """Prefix rows with ids above every id in ``existing`` (one max scan)."""
    top = existing.agg(F.max(column)).first()[0] or 0
    return with_ids_above(rows, int(top), column)
