"""The attempts API's responses, as landed in ``api_responses``.

One row per HTTP response: ``response_id, client, requested_start,
requested_end, page, fetched_at, status_code, body``. A requested week is the
union of its pages. For each (requested_start, page) the load uses the
status-200 response fetched last (ties to the larger response_id); earlier
fetches of the page are superseded.

Bodies are parsed once with a declared schema - an array of objects whose
values are all kept as JSON text - so a record keeps exactly what was sent
and unknown keys stay visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attemptflow.functions.coercion import coerce_correctness
from attemptflow.functions.timestamps import parse_created_at

# Keys of an API record, in the order of the raw table's columns.
RECORD_KEYS = ("lti_user_id", "passback_params", "is_correct", "attempt_type", "created_at")

# Longest attempt_type the raw table accepts.
ATTEMPT_TYPE_LIMIT = 50

# A body read as an array of objects; every value kept as its JSON text.
BODY_SCHEMA = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

PAGE_KEY = ("requested_start", "page")

# A JSON number with a fraction or an exponent, and all that may stand before the next one: whole strings,
# whole numbers and other characters. \G continues from the match before, so that text inside strings never counts.
_FRACTION = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)(?=\s*+[,}\]])"
_UP_TO_FRACTION = r"""\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9]++(?![0-9.eE]))*+)"""


def page_choices(responses: DataFrame) -> DataFrame:
    """Per (requested_start, page): the chosen response and its fetch counts.

    Columns: requested_start, page, chosen_response_id, chosen_fetched_at,
    fetches, failed. The body column is never read here, so the scan and the
    shuffle carry only a few small columns; the partial aggregate collapses
    repeated fetches before the exchange.
    """
    good = F.col("status_code") == 200
    best = F.max(F.when(good, F.struct("fetched_at", "response_id"))).alias("best")
    return (
        responses.groupBy(*PAGE_KEY)
        .agg(best,
             F.count(F.lit(1)).cast("int").alias("fetches"),
             F.count(F.when(~good, F.lit(1))).cast("int").alias("failed"))
        .select(*PAGE_KEY,
                F.col("best.response_id").alias("chosen_response_id"),
                F.col("best.fetched_at").alias("chosen_fetched_at"),
                "fetches", "failed")
    )


def parse_body(body: Column | str) -> Column:
    """The body as an array of records, NULL when it is not a JSON array of objects.

    The body is read as the only element of an enclosing array, so text after
    it makes it unreadable, as do single quotes and elements that aren't objects.
    Numbers with a fraction or an exponent are quoted first, since the JSON
    reader would print 1.50 as 1.5.
    """
    body = F.col(body) if isinstance(body, str) else body
    exact = F.regexp_replace(body, f"{_UP_TO_FRACTION}({_FRACTION})", '$1"$2"')
    wrapped = F.from_json(F.concat(F.lit("["), exact, F.lit("]")), T.ArrayType(BODY_SCHEMA),
                          {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    def readable(found: Column) -> Column:
        return F.when((F.size(found) == 1) & ~F.exists(found[0], lambda r: r.isNull()), found[0])

    # A lambda's argument is evaluated once, however often it is used.
    return F.transform(F.array(wrapped), readable)[0]


def chosen_responses(responses: DataFrame) -> DataFrame:
    """The responses a load uses, with their bodies parsed.

    Columns: response_id, requested_start, requested_end, page, fetched_at,
    records (NULL when the body is unreadable), readable. The chosen ids are
    found without touching bodies and then semi-joined back; the id list is
    broadcast only when its estimated or measured size is under the broadcast
    threshold.
    Parsing is the expensive step and a landed file may hold many bodies in
    one split, so the chosen bodies are spread by response id.
    """
    chosen_ids = (page_choices(responses)
                  .where(F.col("chosen_response_id").isNotNull())
                  .select(F.col("chosen_response_id").alias("response_id")))
    chosen = responses.join(chosen_ids, "response_id", "left_semi").repartition("response_id")
    return chosen.select(
        "response_id", "requested_start", "requested_end", "page", "fetched_at",
        parse_body("body").alias("records"),
    ).withColumn("readable", F.col("records").isNotNull())


def explode_records(parsed: DataFrame, also: tuple[str, ...] = (), outer: bool = False) -> DataFrame:
    """One row per record of parsed responses, position counting from 1.

    Keeps ``record`` (the map of key to JSON text) next to the named fields,
    and the response's columns in ``also``. With ``outer``, a response without
    records has one row, whose position is NULL.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = parsed.select(
        "response_id", "requested_start", "page", *also,
        explode("records").alias("pos", "record"))
    r = F.col("record")
    return exploded.select(
        "response_id", "requested_start", "page", *also,
        (F.col("pos") + 1).cast("int").alias("position"),
        r["lti_user_id"].alias("lti_user_id"),
        r["passback_params"].alias("passback_params"),
        r["is_correct"].alias("is_correct_text"),
        r["attempt_type"].alias("attempt_type"),
        r["created_at"].alias("created_at_text"),
        r.alias("record"),
    )


def api_records(responses: DataFrame) -> DataFrame:
    """Records of the chosen, readable bodies with their raw field values.

    Columns: response_id, requested_start, page, position, lti_user_id,
    passback_params, is_correct_text, attempt_type, created_at_text, record.
    """
    return explode_records(chosen_responses(responses))


def unknown_keys(record: Column | str = "record") -> Column:
    """Sorted, distinct keys of a record that the API schema does not have."""
    keys = F.map_keys(F.col(record) if isinstance(record, str) else record)
    known = F.array(*[F.lit(k) for k in RECORD_KEYS])
    return F.array_sort(F.array_distinct(F.array_except(keys, known)))


def missing_keys(record: Column | str = "record") -> Column:
    """Sorted schema keys absent from a record (a key holding null is present)."""
    keys = F.map_keys(F.col(record) if isinstance(record, str) else record)
    known = F.array(*[F.lit(k) for k in RECORD_KEYS])
    return F.array_sort(F.array_except(known, keys))


def rejection_reasons(records: DataFrame) -> DataFrame:
    """Adds ``reasons``: why a strict load rejects each record (empty when valid).

    'unknown_key' - a key outside the API schema; 'bad_created_at' - non-empty
    created_at text that is not an accepted timestamp; 'long_attempt_type' -
    attempt_type over the raw table's limit.
    """
    text = F.col("created_at_text")
    bad_ts = text.isNotNull() & (text != "") & parse_created_at(text).isNull()
    too_long = F.length("attempt_type") > ATTEMPT_TYPE_LIMIT
    reasons = F.filter(
        F.array(
            F.when(F.size(unknown_keys("record")) > 0, F.lit("unknown_key")),
            F.when(bad_ts, F.lit("bad_created_at")),
            F.when(too_long, F.lit("long_attempt_type")),
        ),
        lambda x: x.isNotNull(),
    )
    return records.withColumn("reasons", reasons)


def staged_rows(records: DataFrame, null_as: bool = True) -> DataFrame:
    """Records shaped as raw_stats rows, stamped with the requested Monday.

    The period comes from the request, never from ``created_at``: a record
    created outside the requested week is still stored under that week.
    """
    return records.select(
        "lti_user_id", "passback_params",
        coerce_correctness("is_correct_text", null_as).alias("is_correct"),
        "attempt_type",
        parse_created_at("created_at_text").alias("created_at"),
        F.col("requested_start").alias("upload_period"),
    )


def week_readiness(responses: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per requested week: pages, whether every page is loadable, and records.

    Columns: requested_start, pages, pages_without_success, pages_unreadable,
    records (objects in the chosen bodies), loadable. Only the chosen bodies
    are parsed, once each; pass ``parsed`` (from ``chosen_responses``) to
    reuse bodies parsed already.
    """
    choices = page_choices(responses)
    parsed = parsed if parsed is not None else chosen_responses(responses)
    chosen = parsed.select(*PAGE_KEY, "readable", F.size("records").alias("n"))
    per_page = choices.join(chosen, list(PAGE_KEY), "left")
    return (
        per_page.groupBy("requested_start")
        .agg(
            F.countDistinct("page").cast("int").alias("pages"),
            F.count(F.when(F.col("chosen_response_id").isNull(), F.lit(1)))
            .cast("int").alias("pages_without_success"),
            F.count(F.when(F.col("chosen_response_id").isNotNull() & ~F.col("readable"), F.lit(1)))
            .cast("int").alias("pages_unreadable"),
            F.sum(F.when(F.col("readable"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("records"),
        )
        .withColumn("loadable",
                    (F.col("pages_without_success") == 0) & (F.col("pages_unreadable") == 0))
    )
