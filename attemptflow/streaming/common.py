"""Shared stream plumbing: file sources and the keyed-upsert sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from attemptflow.session import sql_conf

# State store for large keyed state (per-learner counts): RocksDB keeps state
# on local disk instead of the executor heap.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Files in one micro-batch, so that a long backlog is worked off in steps.
FILES_PER_TRIGGER = 1000

# Rows that the Parquet reader decodes at once where a row may take megabytes; Spark's default is 4096.
LARGE_ROWS_AT_ONCE = 16


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Parquet files arriving in ``folder``, read as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stored table of a folder (``<name>.parquet`` file or directory) read as a stream."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, tables_dir, schema, file_glob=f"{name}.parquet",
                       max_files_per_trigger=max_files_per_trigger)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "update", once: bool = True, rocksdb: bool = False,
                large_rows: bool = False) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and a checkpoint.

    ``once`` processes everything available and stops (``availableNow``);
    otherwise the query keeps running and the caller owns it. Batches are
    cached while they are handled. With ``large_rows``, for rows of megabytes,
    they are read anew instead, a few rows at a time.
    """
    def persisted(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            handle(batch, epoch)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handle if large_rows else persisted))
    writer = writer.trigger(availableNow=True) if once else writer
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB} if rocksdb else {}
    if large_rows:
        settings["spark.sql.parquet.columnarReaderBatchSize"] = str(LARGE_ROWS_AT_ONCE)
    with sql_conf(stream.sparkSession, settings):
        query = writer.start()
    if once:
        query.awaitTermination()
    return query
