"""Data-quality views over loaded attempts and API records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attemptflow.functions.coercion import trim_blanks
from attemptflow.functions.dates import week_start
from attemptflow.functions.timestamps import days_between
from attemptflow.sources.api import ATTEMPT_TYPE_LIMIT

# Columns that make two raw rows the same attempt (everything but the id).
ATTEMPT_COLUMNS = ("lti_user_id", "passback_params", "is_correct", "attempt_type",
                   "created_at", "upload_period")


def late_rows(raw: DataFrame) -> DataFrame:
    """Rows whose created_at lies outside the week they were loaded under."""
    start = F.col("upload_period").cast("timestamp_ntz")
    end = F.date_add("upload_period", 7).cast("timestamp_ntz")
    ts = F.col("created_at")
    return (
        raw.where(ts.isNotNull() & ((ts < start) | (ts >= end)))
        .select("id", "upload_period", "created_at",
                week_start("created_at").alias("created_week"),
                days_between("upload_period", "created_at").alias("days_off"))
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in every column but id, with NULL equal to NULL.

    Repeats are rare, so rows are first counted by a 64-bit hash of the six
    columns; only rows whose hash occurs more than once are compared exactly.
    The first pass shuffles a hash and a counter per row instead of the
    several-kilobyte ``passback_params`` text.
    """
    cols = list(ATTEMPT_COLUMNS)
    hashed = raw.withColumn("h", F.xxhash64(*cols))
    repeated = (hashed.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("h"))
    candidates = hashed.join(repeated, "h", "left_semi")
    return (
        candidates.groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("int").alias("copies"), F.min("id").alias("first_id"))
        .where(F.col("copies") > 1)
    )


def attempt_type_profile(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Per source ('raw' or 'api') and exact attempt_type: rows and spelling flags."""
    both = (raw.select(F.lit("raw").alias("source"), "attempt_type")
            .unionByName(records.select(F.lit("api").alias("source"), "attempt_type")))
    normal = F.lower(trim_blanks(F.col("attempt_type")))
    return (
        both.groupBy("source", "attempt_type").agg(F.count(F.lit(1)).alias("rows"))
        .select("source", "attempt_type", "rows",
                F.length("attempt_type").alias("chars"),
                (F.length("attempt_type") > ATTEMPT_TYPE_LIMIT).alias("over_limit"),
                F.coalesce(normal.isin("submit", "run") & (normal != F.col("attempt_type")),
                           F.lit(False)).alias("canonical"))
    )


def learner_id_variants(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Learner ids that differ only in letter case or surrounding blanks.

    Rows are first counted per exact id and source, so the grouping by
    normalized id sees one row per spelling.
    """
    per_id = (raw.where(F.col("lti_user_id").isNotNull())
              .groupBy("lti_user_id").agg(F.count(F.lit(1)).alias("raw_rows"),
                                          F.lit(0).cast("bigint").alias("api_records"))
              .unionByName(records.where(F.col("lti_user_id").isNotNull())
                           .groupBy("lti_user_id")
                           .agg(F.lit(0).cast("bigint").alias("raw_rows"),
                                F.count(F.lit(1)).alias("api_records"))))
    return (
        per_id.groupBy(F.lower(trim_blanks(F.col("lti_user_id"))).alias("norm"))
        .agg(F.array_sort(F.collect_set("lti_user_id")).alias("variants"),
             F.sum("raw_rows").cast("bigint").alias("raw_rows"),
             F.sum("api_records").cast("bigint").alias("api_records"))
        .where(F.size("variants") >= 2)
    )
