"""Reference SQL (DuckDB) building blocks shared by the API views' reference queries."""

from __future__ import annotations


# Reference SQL (DuckDB) building blocks for the API views: the chosen response
# of each page, its records as JSON objects, and their raw field values.
API_RECORDS_CTE = """
chosen AS (
  SELECT response_id, requested_start, page, body
  FROM (SELECT *, row_number() OVER (PARTITION BY requested_start, page
                                     ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM api_responses WHERE status_code = 200)
  WHERE rn = 1
), readable AS (
  SELECT response_id, requested_start, page, json_extract(body, '$[*]') AS objs
  FROM chosen
  WHERE CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
             THEN list_bool_and(list_transform(json_extract(body, '$[*]'),
                                               lambda x: json_type(x) = 'OBJECT')) IS NOT FALSE
             ELSE false END
), exploded AS (
  SELECT response_id, requested_start, page,
         CAST(generate_subscripts(objs, 1) AS INTEGER) AS position, unnest(objs) AS obj
  FROM readable
), api_records AS (
  SELECT response_id, requested_start, page, position,
         json_extract_string(obj, '$.lti_user_id') AS lti_user_id,
         json_extract_string(obj, '$.passback_params') AS passback_params,
         json_extract_string(obj, '$.is_correct') AS is_correct_text,
         json_extract_string(obj, '$.attempt_type') AS attempt_type,
         json_extract_string(obj, '$.created_at') AS created_at_text,
         json_keys(obj) AS record_keys
  FROM exploded
), pages AS (
  SELECT a.requested_start, a.page, c.response_id AS chosen_id,
         c.response_id IS NOT NULL AND r.response_id IS NULL AS unreadable,
         coalesce(len(r.objs), 0) AS n
  FROM (SELECT DISTINCT requested_start, page FROM api_responses) a
  LEFT JOIN chosen c ON c.requested_start = a.requested_start AND c.page = a.page
  LEFT JOIN readable r ON r.response_id = c.response_id
), weeks_api AS (
  SELECT requested_start AS week, count(*) AS pages,
         count(*) FILTER (WHERE chosen_id IS NULL) AS without_success,
         count(*) FILTER (WHERE unreadable) AS unreadable,
         sum(n) AS records,
         count(*) FILTER (WHERE chosen_id IS NULL OR unreadable) = 0 AS loadable
  FROM pages GROUP BY 1
)
"""


def coerced_sql(text: str, null_as: str = "true") -> str:
    t = f"trim({text})"
    return (f"CASE WHEN {text} IS NULL THEN {null_as} "
            f"WHEN TRY_CAST({t} AS DOUBLE) IS NOT NULL THEN TRY_CAST({t} AS DOUBLE) <> 0 "
            f"WHEN lower({t}) = 'true' THEN true WHEN lower({t}) = 'false' THEN false "
            f"ELSE {t} <> '' END")


def timestamp_sql(text: str) -> str:
    shape = r"\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return (f"CASE WHEN regexp_full_match({text}, '{shape}') "
            f"THEN TRY_CAST(replace({text}, 'T', ' ') AS TIMESTAMP) END")


KNOWN_KEYS_SQL = "['lti_user_id', 'passback_params', 'is_correct', 'attempt_type', 'created_at']"
