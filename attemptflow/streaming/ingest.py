"""Ingesting API responses as they land, keeping only each page's chosen records.

Responses may arrive in any order. For every (requested_start, page) the
sink keeps the records of the status-200 response with the latest
fetched_at (ties to the larger response_id): a newer good response replaces
the page's records, an older one arriving late changes nothing, and a chosen
body that is not a JSON array leaves the page without records and is put in
the quarantine table. A small page table remembers each page's chosen
response, so every micro-batch compares its candidates with what is stored.
Each step rewrites whole week partitions, so a replayed batch gives the same
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attemptflow.operators.api_quality import RECORD_COLUMNS
from attemptflow.sinks.warehouse import TableSpec, Warehouse
from attemptflow.sources.api import PAGE_KEY, explode_records, page_choices, parse_body
from attemptflow.streaming.common import run_batches

INGEST_PAGES = TableSpec(
    "ingest_pages",
    "page INT, response_id BIGINT, fetched_at TIMESTAMP_NTZ, readable BOOLEAN, requested_start DATE",
    "requested_start", ("requested_start", "page"))
INGEST_RECORDS = TableSpec(
    "ingest_records",
    "response_id BIGINT, requested_start DATE, page INT, position INT, lti_user_id STRING, "
    "passback_params STRING, is_correct_text STRING, attempt_type STRING, created_at_text STRING",
    "requested_start", ("response_id", "position"))
INGEST_QUARANTINE = TableSpec(
    "ingest_quarantine",
    "response_id BIGINT, page INT, body_chars INT, requested_start DATE",
    "requested_start", ("response_id",))


def apply_responses(wh: Warehouse, batch: DataFrame) -> None:
    """Fold one batch of landed responses into the page, record and quarantine tables."""
    candidates = (page_choices(batch).where(F.col("chosen_response_id").isNotNull())
                  .select(*PAGE_KEY, F.col("chosen_response_id").alias("response_id"),
                          F.col("chosen_fetched_at").alias("fetched_at")))
    stored = wh.table(INGEST_PAGES.name).select(
        *PAGE_KEY, F.col("response_id").alias("s_id"), F.col("fetched_at").alias("s_at"))
    newer = (candidates.join(stored, list(PAGE_KEY), "left")
             .where(F.col("s_id").isNull()
                    | (F.struct("fetched_at", "response_id") > F.struct("s_at", "s_id")))
             .select("response_id"))
    with wh.staged(newer) as newer:
        if newer.isEmpty():
            return
        # Parsing is the expensive step, and a landed file may hold many bodies in one split.
        won = (batch.join(newer, "response_id", "left_semi").repartition("response_id")
               .select("response_id", *PAGE_KEY, "fetched_at", F.length("body").cast("int").alias("body_chars"),
                       parse_body("body").alias("records"))
               .withColumn("readable", F.col("records").isNotNull()))
        # Staged as one row per record, since a row with a whole body can have any size.
        records = explode_records(won, ("fetched_at", "body_chars", "readable"), outer=True).drop("record")
        with wh.staged(records) as winners:
            _store_winners(wh, winners)


def _store_winners(wh: Warehouse, winners: DataFrame) -> None:
    """Replace the records of the pages that ``winners`` are the chosen responses' records of."""
    # Every response has one row that is its first record or stands for having none.
    responses = winners.where(F.coalesce("position", F.lit(1)) == 1)
    weeks = [r.requested_start for r in responses.select("requested_start").distinct().collect()]
    kept = (wh.table(INGEST_RECORDS.name).where(F.col("requested_start").isin(weeks))
            .join(responses.select(*PAGE_KEY), list(PAGE_KEY), "left_anti"))
    fresh = winners.where(F.col("position").isNotNull()).select(*RECORD_COLUMNS)
    with wh.staged(kept) as kept:
        merged = kept.unionByName(fresh)
        wh.replace_partitions(INGEST_RECORDS.name, merged)
        present = {r.requested_start for r in merged.select("requested_start").distinct().collect()}
    for week in weeks:
        if week not in present:
            wh.clear_partition(INGEST_RECORDS.name, week)
    wh.upsert(INGEST_QUARANTINE.name, responses.where(~F.col("readable")).select(
        "response_id", "page", "body_chars", "requested_start"))
    wh.upsert(INGEST_PAGES.name, responses.select(
        "page", "response_id", "fetched_at", "readable", "requested_start"))


def stream_ingest_responses(wh: Warehouse, responses_stream: DataFrame, checkpoint: str,
                            once: bool = True):
    """Run the ingest over a stream of landed responses."""
    for spec in (INGEST_PAGES, INGEST_RECORDS, INGEST_QUARANTINE):
        wh.ensure(spec)
    return run_batches(responses_stream, lambda batch, _: apply_responses(wh, batch), checkpoint,
                       output_mode="append", once=once, large_rows=True)
