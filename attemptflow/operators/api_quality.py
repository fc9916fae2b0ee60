"""Views over landed API responses: which fetch a load uses, and what it holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attemptflow.functions.coercion import coerce_correctness
from attemptflow.functions.dates import monday_of
from attemptflow.functions.timestamps import created_at_status, days_between, parse_created_at
from attemptflow.sources.api import (
    api_records,
    missing_keys,
    page_choices,
    parse_body,
    rejection_reasons,
    staged_rows,
    unknown_keys,
    week_readiness,
)

RECORD_COLUMNS = ("response_id", "requested_start", "page", "position", "lti_user_id",
                  "passback_params", "is_correct_text", "attempt_type", "created_at_text")


def parse_api_records(responses: DataFrame) -> DataFrame:
    """One row per record of the chosen bodies, with raw field values."""
    return api_records(responses).select(*RECORD_COLUMNS)


def select_latest_responses(responses: DataFrame) -> DataFrame:
    """Per (week, page): the response a load uses and how many fetches it supersedes."""
    return page_choices(responses)


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Per requested week: failed fetches, pages never fetched well, unreadable pages."""
    failed = (responses.groupBy("requested_start")
              .agg(F.count(F.when(F.col("status_code") != 200, F.lit(1)))
                   .cast("int").alias("failed_responses")))
    return (
        week_readiness(responses).join(failed, "requested_start")
        .select("requested_start", "pages", "failed_responses", "pages_without_success",
                "pages_unreadable", "loadable")
    )


def malformed_bodies(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is not a JSON array of objects."""
    chosen = page_choices(responses).select(F.col("chosen_response_id").alias("response_id"),
                                            F.lit(True).alias("chosen"))
    bad = (responses.where((F.col("status_code") == 200) & parse_body("body").isNull())
           .select("response_id", "requested_start", "page",
                   F.length("body").cast("int").alias("body_chars")))
    return (bad.join(chosen, "response_id", "left")
            .withColumn("chosen", F.coalesce("chosen", F.lit(False))))


def coerce_correctness_view(responses: DataFrame, null_as: bool = True) -> DataFrame:
    """Per record: is_correct as the load stores it."""
    return api_records(responses).select(
        "response_id", "position",
        coerce_correctness("is_correct_text", null_as).alias("is_correct"))


def parse_created_at_view(responses: DataFrame) -> DataFrame:
    """Per record: created_at parsed, with status 'ok', 'missing' or 'invalid'."""
    return api_records(responses).select(
        "response_id", "position",
        parse_created_at("created_at_text").alias("created_at"),
        created_at_status("created_at_text").alias("status"))


def unknown_field_report(responses: DataFrame) -> DataFrame:
    """Records with keys outside the API schema or lacking some of its keys."""
    return (
        api_records(responses)
        .select("response_id", "position",
                unknown_keys("record").alias("unknown_keys"),
                missing_keys("record").alias("missing_keys"))
        .where((F.size("unknown_keys") > 0) | (F.size("missing_keys") > 0))
    )


def invalid_record_counts(responses: DataFrame) -> DataFrame:
    """Per requested week and reason: records a strict load would reject."""
    return (
        rejection_reasons(api_records(responses))
        .select("requested_start", F.explode("reasons").alias("reason"))
        .groupBy("requested_start", "reason").agg(F.count(F.lit(1)).alias("records"))
    )


def late_api_records(responses: DataFrame) -> DataFrame:
    """Records created outside the week they were requested for."""
    ts = parse_created_at("created_at_text")
    start = F.col("requested_start").cast("timestamp_ntz")
    end = F.date_add("requested_start", 7).cast("timestamp_ntz")
    return (
        api_records(responses).withColumn("created_at", ts)
        .where(F.col("created_at").isNotNull()
               & ((F.col("created_at") < start) | (F.col("created_at") >= end)))
        .select("response_id", "position", "requested_start", "created_at",
                days_between("requested_start", "created_at").alias("days_off"))
    )


def load_counts(responses: DataFrame) -> DataFrame:
    """Per requested week: pages, records delivered, and whether the week is readable."""
    return week_readiness(responses).select(
        F.col("requested_start").alias("upload_period"), "pages",
        F.when(F.col("loadable"), F.col("records")).alias("records"),
        F.col("loadable").alias("readable"))


def null_correctness_impact(responses: DataFrame) -> DataFrame:
    """Per requested week and attempt type: how far the null-as-true rule moves the ratio."""
    recs = api_records(responses)
    as_true = coerce_correctness("is_correct_text", True)
    as_false = coerce_correctness("is_correct_text", False)
    return (
        recs.groupBy("requested_start", "attempt_type")
        .agg(F.count(F.lit(1)).alias("records"),
             F.count(F.when(F.col("is_correct_text").isNull(), F.lit(1))).alias("unset"),
             F.avg(F.when(as_true, 1.0).otherwise(0.0)).alias("ratio_null_true"),
             F.avg(F.when(as_false, 1.0).otherwise(0.0)).alias("ratio_null_false"))
    )


def stage_week_batch(responses: DataFrame, ds: str | dt.date, null_as: bool = True) -> DataFrame:
    """The raw_stats rows a load of the week of ``ds`` would store, without ids."""
    week = responses.where(F.col("requested_start") == F.lit(monday_of(ds)))
    return staged_rows(api_records(week), null_as)



def week_completeness(responses: DataFrame) -> DataFrame:
    """How each requested week's records grew from day to day as its pages were fetched again.

    One row per week and day on which a response arrived: what a load at the end
    of that day finds. Columns: requested_start, day, days_after (the week's
    end), pages_ready, records, loadable, share (of the records on the last such
    day). Every good body is parsed once; a page then adds only the change that
    each day brings, so a week's running totals sum a few rows per day.
    """
    day = F.to_date("fetched_at").alias("day")
    days = responses.groupBy("requested_start", "requested_end", day).agg(F.lit(1).alias("seen"))
    pages = responses.groupBy("requested_start").agg(F.countDistinct("page").alias("pages"))
    good = responses.where(F.col("status_code") == 200).select(
        "requested_start", "page", day, "fetched_at", "response_id", F.size(parse_body("body")).alias("n"))
    last = good.groupBy("requested_start", "page", "day").agg(
        F.max_by("n", F.struct("fetched_at", "response_id")).alias("n"))
    before = F.lag("n").over(Window.partitionBy("requested_start", "page").orderBy("day"))
    changes = last.select(
        "requested_start", "day", F.coalesce("n", F.lit(-1)).alias("n"), F.coalesce(before, F.lit(-1)).alias("old"))
    changes = changes.groupBy("requested_start", "day").agg(
        F.sum((F.col("n") >= 0).cast("long") - (F.col("old") >= 0).cast("long")).alias("ready"),
        F.sum(F.greatest("n", F.lit(0)).cast("long") - F.greatest("old", F.lit(0))).alias("more"))
    so_far = Window.partitionBy("requested_start").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("requested_start").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        days.join(changes, ["requested_start", "day"], "left").join(pages, "requested_start")
        .withColumn("pages_ready", F.coalesce(F.sum("ready").over(so_far), F.lit(0)))
        .withColumn("records", F.coalesce(F.sum("more").over(so_far), F.lit(0)))
        .withColumn("final", F.last("records").over(whole))
        .select("requested_start", "day", F.datediff("day", "requested_end").alias("days_after"), "pages_ready",
                "records", (F.col("pages_ready") == F.col("pages")).alias("loadable"),
                F.when(F.col("final") != 0, F.col("records") / F.col("final")).alias("share"))
    )
