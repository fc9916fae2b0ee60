"""Dated CSV exports to any file system Spark can reach.

A report is written as one CSV file with a header: comma separated, LF line
ends, ISO dates, timestamps with six fraction digits, doubles as Java prints
them (they read back to the same double), NULL as an empty field and quotes
doubled inside quoted text. A single file has a single writer: the rows are
gathered into one partition, sorted by the key there (spilling to disk when
large) and written in that order; the part file is then renamed over the
target name, replacing an older file. Nothing is written when there are no
rows, so an older file stays. Exports of many dates at once write one file per
date in parallel (``write_csv_per_value``). A snapshot too large for one writer
goes out as several ordered files instead (``write_csv_parts``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV writer settings of every export.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Tasks number their files up to 999 and Spark its tasks up to 99999 in names that sort.
MAX_PART_TASKS = 10_000


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def _move_over(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, replacing a file already there."""
    jvm, conf = _hadoop(spark)
    path = jvm.org.apache.hadoop.fs.Path
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(target).toUri(), conf)
    ctx.mkdir(path(target).getParent(), None, True)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    ctx.rename(path(source), path(target), options)


def write_single_csv(df: DataFrame, target: str, order_by: list[str]) -> int:
    """Write ``df`` as the one CSV file ``target``; returns the rows written.

    The rows pass once: they are counted by an observation while written to
    a staging folder next to the target, and the staging folder (made by this
    call) is removed afterwards. With no rows, the target is left untouched.
    """
    spark = df.sparkSession
    parent = target.rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    observation = Observation(f"csv_rows_{uuid.uuid4().hex[:8]}")
    ordered = (df.repartition(1).sortWithinPartitions(*order_by)
               .observe(observation, F.count(F.lit(1)).alias("n")))
    ordered.write.options(**CSV_OPTIONS).mode("errorifexists").csv(staging)
    n = int(observation.get.get("n", 0))
    jvm, conf = _hadoop(spark)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    try:
        if n > 0:
            parts = [s.getPath() for s in fs.listStatus(staging_path)
                     if s.getPath().getName().startswith("part-")]
            if len(parts) != 1:
                raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
            _move_over(spark, parts[0].toString(), target)
    finally:
        fs.delete(staging_path, True)
    return n


def write_csvs_together(spark: SparkSession, root: str, files: list[tuple[DataFrame, str, list[str]]]) -> dict[str, int]:
    """Write several CSV files under ``root`` so that all of them appear or none; returns the rows by target.

    ``files`` holds the rows, the target and the order of each file, as in
    ``write_single_csv``. Readers see nothing until every file is written. A
    failure, also one between the final renames, puts older files back and
    leaves no trace of this call. Only a stop of the calling process between
    the renames can leave some of them undone.
    """
    jvm, conf = _hadoop(spark)
    path = jvm.org.apache.hadoop.fs.Path
    staging = f"{root.rstrip('/')}/_run-{uuid.uuid4().hex}"
    fs = path(staging).getFileSystem(conf)
    moved: list[tuple[str, str, bool]] = []
    try:
        written = {target: write_single_csv(rows, f"{staging}/{i}.csv", order)
                   for i, (rows, target, order) in enumerate(files)}
        for i, (target, n) in enumerate(written.items()):
            if n:
                replaced = fs.exists(path(target))
                if replaced:
                    _move_over(spark, target, f"{staging}/old-{i}.csv")
                moved.append((target, f"{staging}/old-{i}.csv", replaced))
                _move_over(spark, f"{staging}/{i}.csv", target)
        return written
    except BaseException:
        for target, old, replaced in moved:
            if replaced:
                _move_over(spark, old, target)
            else:
                fs.delete(path(target), False)  # written by this call, if at all
        raise
    finally:
        fs.delete(path(staging), True)


def write_csv_per_value(df: DataFrame, column: str, order_by: list[str], target_for
                        ) -> dict:
    """Write one CSV file per distinct value of ``column``; returns {value: target path}.

    All values go out in one job: rows are hash-partitioned by the value, so
    each value's rows land in exactly one task and one part file, sorted by
    ``order_by`` inside it. Each part file is then renamed over the name
    ``target_for(value)`` gives, replacing an older file. The value column is
    kept in the files. Values with no rows produce no file.
    """
    spark = df.sparkSession
    first = target_for("x")
    parent = first.rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (df.withColumn("_part", F.col(column))
     .repartition(partitions, "_part")
     .sortWithinPartitions("_part", *order_by)
     .write.partitionBy("_part").options(**CSV_OPTIONS).mode("errorifexists").csv(staging))
    jvm, conf = _hadoop(spark)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    written = {}
    try:
        for status in fs.listStatus(staging_path):
            name = status.getPath().getName()
            if not status.isDirectory() or not name.startswith("_part="):
                continue
            value = jvm.org.apache.hadoop.fs.Path(name).getName().split("=", 1)[1]
            value = jvm.java.net.URLDecoder.decode(value, "UTF-8")
            parts = [p.getPath() for p in fs.listStatus(status.getPath())
                     if p.getPath().getName().startswith("part-")]
            if len(parts) != 1:
                raise RuntimeError(f"expected one CSV part for {value}, found {len(parts)}")
            target = target_for(value)
            _move_over(spark, parts[0].toString(), target)
            written[value] = target
    finally:
        fs.delete(staging_path, True)
    return written


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("mode", "FAILFAST").option("multiLine", "true").csv(path))


def write_csv_parts(df: DataFrame, folder: str, order_by: str, max_rows: int) -> int:
    """Write ``df`` as several CSV files in ``folder``; returns the rows written.

    The rows are split into ranges of ``order_by`` and written side by side, at
    most ``max_rows`` to a file. Taken by name, the files continue one another's
    order. They replace all files of an older export in that folder; with no
    rows, the folder is left untouched.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    n = df.count()
    if n:
        tasks = min(-(-n // max_rows), MAX_PART_TASKS)
        (df.repartitionByRange(tasks, order_by).sortWithinPartitions(order_by)
         .write.options(**CSV_OPTIONS).option("maxRecordsPerFile", max_rows)
         .mode("overwrite").csv(folder))
    return n


def read_csv_parts(spark: SparkSession, folder: str, schema: T.StructType, key: str) -> DataFrame:
    """The rows of ``write_csv_parts`` with ``part``, their file's number by name from 1.

    ``key`` is a text column without NULL, so an empty field of it is empty text.
    """
    rows = (read_csv(spark, folder, schema).select("*", F.col("_metadata.file_name").alias("_file"))
            .withColumn(key, F.coalesce(key, F.lit(""))))
    numbers = rows.select("_file").distinct().withColumn(
        "part", F.row_number().over(Window.orderBy("_file")))  # one row per file
    return rows.join(numbers, "_file").drop("_file")


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per CSV file at any depth of ``folder``, to check that a run's exports landed.

    Columns: path (below the folder), table_name and file_date (from names like
    ``<table>_<date>.csv``; other names give their stem and NULL), rows (records
    after the header; a line break inside quotes starts none) and bytes. Files
    and folders whose names start with ``_`` or ``.`` are unfinished writes and
    give no row.
    """
    jvm, conf = _hadoop(spark)
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    cut = len(fs.makeQualified(root).toString().rstrip("/")) + 1
    listed = []  # one entry per file, empty files included, which Spark's readers pass over
    statuses = fs.listFiles(root, True)
    while statuses.hasNext():
        status = statuses.next()
        path = status.getPath().toString()[cut:]
        if path.endswith(".csv") and not any(p.startswith(("_", ".")) for p in path.split("/")):
            listed.append((status.getPath().toUri().getRawPath(), path, status.getLen()))
    files = spark.createDataFrame(listed, "file string, path string, bytes bigint")
    if not any(size for *_, size in listed):
        records = spark.createDataFrame([], "file string, rows bigint")
    else:
        records = (spark.read.schema("field string").options(**CSV_OPTIONS)
                   .options(multiLine="true", pathGlobFilter="*.csv", recursiveFileLookup="true").csv(folder)
                   .groupBy(F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "").alias("file"))
                   .agg(F.count(F.lit(1)).alias("rows")))
    stem = F.regexp_extract("path", r"([^/]*)\.csv\z", 1)
    dated = r"(?s)\A(.+)_(\d{4}-\d{2}-\d{2})\z"
    date = F.regexp_extract(stem, dated, 2).try_cast("date")
    return files.join(records, "file", "left").select(
        "path",
        F.when(date.isNotNull(), F.regexp_extract(stem, dated, 1)).otherwise(stem).alias("table_name"),
        date.alias("file_date"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "bytes")


def snapshot_export_path(root: str, table: str, ds: str) -> str:
    """Where a snapshot of one date is exported: ``reports/dynamic/{table}_{ds}.csv``."""
    return f"{root.rstrip('/')}/reports/dynamic/{table}_{ds}.csv"


def snapshot_parts_path(root: str, table: str, ds: str) -> str:
    """The folder for a snapshot in several files: ``reports/dynamic/{table}_{ds}/``."""
    return f"{root.rstrip('/')}/reports/dynamic/{table}_{ds}"


def summary_export_path(root: str, ds: str) -> str:
    """Where the whole weekly summary is exported: ``reports/agg_results_{ds}.csv``."""
    return f"{root.rstrip('/')}/reports/agg_results_{ds}.csv"
