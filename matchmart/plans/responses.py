"""Jobs over captured responses (the raw landing table).

A raw row is one captured HTTP response with its provenance: feed name,
URL, request parameters (JSON text), capture time (naive UTC), status,
headers and body.  Redelivered rows are exact copies with the same
``response_id``.  A *request* is a feed name plus its parameters compared
as JSON values; a *capture day* is the UTC date of the capture time.

None of these jobs moves response bodies through a shuffle unless the
result needs them: validation, dates, paths and capture choice read only
metadata columns, and distinct bodies are compared by their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions import (
    canonical_json,
    capture_date,
    header_lookup,
    is_complete_json,
    json_whole_number,
    raw_path,
    raw_path_date,
    reject_reason,
    staging_path,
    utc_date,
)
from matchmart.operators.dedup import newest_per_group
from matchmart.schemas import BOOTSTRAP_SECTIONS, BOOTSTRAP_SOURCE, LIVE_SOURCE, LIVE_STATS_FIELDS
from matchmart.tables import load


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "raw_responses")


def parameters_variant(raw: DataFrame) -> Column:
    """The request parameters as a variant, null unless they are a JSON object."""
    params = F.try_parse_json(F.col("source_parameters"))
    return F.when(F.schema_of_variant(params).startswith("OBJECT"), params)


def event_id_param(raw: DataFrame) -> Column:
    """The gameweek number of a request (the ``event_id`` parameter)."""
    return json_whole_number(parameters_variant(raw), "$.event_id")


# --------------------------------------------------------------------------
# Per-response columns


def response_validate(raw: DataFrame) -> DataFrame:
    """Accepted or rejected, with the first rule that rejects."""
    reason = reject_reason(F.col("response_code"), F.col("response_headers"))
    return raw.select(
        "response_id",
        "source_name",
        "response_code",
        header_lookup(F.col("response_headers"), "content-type").alias("content_type"),
        reason.alias("reject_reason"),
        reason.isNull().alias("accepted"),
    )


def header_content_type(raw: DataFrame) -> DataFrame:
    return raw.select("response_id", header_lookup(F.col("response_headers"), "content-type").alias("content_type"))


def json_param_extract(raw: DataFrame) -> DataFrame:
    """Gameweek and page numbers of live responses, from their JSON parameters."""
    live = raw.where(F.col("source_name") == LIVE_SOURCE)
    params = parameters_variant(live)
    return live.select(
        "response_id",
        json_whole_number(params, "$.event_id").alias("event_id"),
        json_whole_number(params, "$.page").alias("page"),
    )


def capture_dates(raw: DataFrame) -> DataFrame:
    """Snapshot date and day stamp of each capture, and whether it landed after that day."""
    day = capture_date(F.col("source_datetime"))
    return raw.select(
        "response_id",
        "source_datetime",
        day.alias("source_date"),
        F.date_format(day, "yyyy-MM-dd").alias("source_day"),
        (utc_date(F.col("landed_at")) > day).alias("landed_late"),
    )


def partition_paths(raw: DataFrame) -> DataFrame:
    """Raw and staging locations of each document, and the date parsed back from the raw path."""
    day_text = F.date_format(capture_date(F.col("source_datetime")), "yyyy-MM-dd")
    is_live = F.col("source_name") == LIVE_SOURCE
    event_id = F.when(is_live, event_id_param(raw))
    path = raw_path(F.col("source_name"), day_text, event_id)
    return raw.select(
        "response_id",
        path.alias("raw_path"),
        staging_path(F.col("source_name"), day_text, event_id, is_live).alias("staging_path"),
        raw_path_date(path).alias("parsed_date"),
    )


def route_by_source(raw: DataFrame, feeds: DataFrame, source_name: str | None = None) -> DataFrame:
    """Raw documents each staging job is triggered for.

    A document is routed to a feed's job when its raw path contains the
    feed's trigger folder.  ``source_name`` restricts to one feed; by
    default every feed is a trigger.  The feed list is a configuration
    table of a few rows, joined by broadcast.
    """
    if source_name is not None:
        feeds = feeds.where(F.col("source_name") == source_name)
    triggers = F.broadcast(feeds.select(F.col("source_name").alias("trigger_source"), "trigger_folder"))
    docs = raw.select(
        "response_id",
        "source_name",
        capture_date(F.col("source_datetime")).alias("source_date"),
        raw_path(
            F.col("source_name"),
            F.date_format(capture_date(F.col("source_datetime")), "yyyy-MM-dd"),
            F.when(F.col("source_name") == LIVE_SOURCE, event_id_param(raw)),
        ).alias("raw_path"),
    )
    routed = docs.join(triggers, F.col("raw_path").contains(F.col("trigger_folder")))
    return routed.select("trigger_source", "response_id", "source_name", "source_date")


# --------------------------------------------------------------------------
# Body checks


def accepted(raw: DataFrame) -> DataFrame:
    return raw.where(reject_reason(F.col("response_code"), F.col("response_headers")).isNull())


def malformed_bodies(raw: DataFrame) -> DataFrame:
    """Accepted responses whose body is not exactly one JSON value."""
    return (
        accepted(raw)
        .where(~is_complete_json(F.col("body")))
        .select(
            "response_id",
            "source_name",
            capture_date(F.col("source_datetime")).alias("source_date"),
            F.coalesce(F.char_length("body"), F.lit(0)).cast("bigint").alias("body_chars"),
        )
    )


def _object_documents(raw: DataFrame, source_name: str) -> DataFrame:
    """Accepted documents of one feed whose body is one JSON object; a response delivered several times comes several times."""
    docs = accepted(raw).where((F.col("source_name") == source_name) & is_complete_json(F.col("body")))
    docs = docs.where(F.col("body").rlike(r"^[ \t\r\n]*\{"))
    return docs.withColumn("__doc", F.try_parse_json("body"))


def section_select(raw: DataFrame, allowed: tuple[str, ...] = BOOTSTRAP_SECTIONS) -> DataFrame:
    """Top-level sections of each bootstrap document and whether staging keeps them."""
    docs = _object_documents(raw, BOOTSTRAP_SOURCE)
    sections = docs.select(
        "response_id", F.explode(F.try_variant_get("__doc", "$", "map<string,variant>")).alias("section", "value")
    )
    # A cast to a list or an object succeeds only for that JSON type, which
    # classifies a section without building its schema.
    as_array = F.try_variant_get("value", "$", "array<variant>")
    as_map = F.try_variant_get("value", "$", "map<string,variant>")
    return sections.select(
        "response_id",
        "section",
        F.col("section").isin(*allowed).alias("kept"),
        F.when(as_array.isNotNull(), "list").when(as_map.isNotNull(), "object").otherwise("scalar").alias("kind"),
        F.when(as_array.isNotNull(), F.size(as_array)).when(as_map.isNotNull(), F.size(as_map)).otherwise(1).cast("bigint").alias("items"),
    ).dropDuplicates(["response_id", "section"])


def _keys(variant: Column) -> Column:
    return F.coalesce(F.map_keys(F.try_variant_get(variant, "$", "map<string,variant>")), F.array().cast("array<string>"))


def missing_contract_columns(docs: DataFrame) -> Column:
    """Contract columns absent from every element of a live document (``__doc`` variant)."""
    elements = F.try_variant_get("__doc", "$.elements", "array<variant>")
    element_keys = F.array_distinct(F.flatten(F.transform(elements, _keys)))
    stats_keys = F.array_distinct(F.flatten(F.transform(elements, lambda e: _keys(F.try_variant_get(e, "$.stats", "variant")))))
    return F.concat(
        F.array_except(F.array(F.lit("id")), element_keys),
        F.array_except(F.array(*[F.lit(c) for c in LIVE_STATS_FIELDS]), stats_keys),
    )


def column_contract(raw: DataFrame) -> DataFrame:
    """Per live document, each contract column that no element carries."""
    docs = _object_documents(raw, LIVE_SOURCE)
    elements = F.try_variant_get("__doc", "$.elements", "array<variant>")
    docs = docs.where(F.size(elements) > 0)
    return docs.select(
        "response_id",
        event_id_param(docs).alias("event_id"),
        F.explode(missing_contract_columns(docs)).alias("missing_column"),
    ).dropDuplicates(["response_id", "missing_column"])


# --------------------------------------------------------------------------
# Repeats and capture choice


def request_key(raw: DataFrame) -> list[Column]:
    """Feed name, canonical parameters and capture day: the identity of a request-day."""
    return [
        F.col("source_name"),
        canonical_json(F.col("source_parameters")).alias("source_parameters"),
        capture_date(F.col("source_datetime")).alias("source_date"),
    ]


def duplicate_responses(raw: DataFrame) -> DataFrame:
    """Request-days delivered or captured more than once."""
    is_accepted = reject_reason(F.col("response_code"), F.col("response_headers")).isNull()
    rows = raw.select(*request_key(raw), "response_id", is_accepted.alias("__ok"), F.sha2("body", 256).alias("__body"))
    grouped = rows.groupBy("source_name", "source_parameters", "source_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("response_id").alias("distinct_responses"),
        F.countDistinct(F.when(F.col("__ok"), F.col("__body"))).alias("distinct_bodies"),
        F.count(F.when(F.col("__ok"), F.lit(1))).alias("accepted"),
    )
    return grouped.where(F.col("deliveries") > 1)


def latest_capture_per_request(raw: DataFrame) -> DataFrame:
    """The accepted capture staging uses for each request-day (newest capture time, then id)."""
    meta = accepted(raw).select(*request_key(raw), "response_id", "source_datetime").dropDuplicates(["response_id"])
    return newest_per_group(
        meta,
        ["source_name", "source_parameters", "source_date"],
        ["source_datetime", "response_id"],
        keep=["response_id", "source_datetime"],
        count_as="captures",
    )


# --------------------------------------------------------------------------
# Entry points


def response_validate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_validate(_raw(spark, tables_dir))


def header_content_type_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_content_type(_raw(spark, tables_dir))


def json_param_extract_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_param_extract(_raw(spark, tables_dir))


def capture_date_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture_dates(_raw(spark, tables_dir))


def partition_path_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_paths(_raw(spark, tables_dir))


def route_by_source_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_by_source(_raw(spark, tables_dir), load(spark, tables_dir, "feed_sources"))


def malformed_bodies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_bodies(_raw(spark, tables_dir))


def section_select_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return section_select(_raw(spark, tables_dir))


def column_contract_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_contract(_raw(spark, tables_dir))


def duplicate_responses_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_responses(_raw(spark, tables_dir))


def latest_capture_per_request_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_capture_per_request(_raw(spark, tables_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result SQL states directly

_CONTENT_TYPE_SQL = """
  (SELECT e.value FROM (SELECT unnest(map_entries(response_headers)) AS e) t
   WHERE lower(e.key) = 'content-type'
   ORDER BY CASE WHEN e.key = 'content-type' THEN 0 ELSE 1 END, e.key LIMIT 1)
"""

HEADER_CONTENT_TYPE_SQL = f"SELECT response_id, {_CONTENT_TYPE_SQL} AS content_type FROM raw_responses"

RESPONSE_VALIDATION_SQL = f"""
WITH r AS (SELECT response_id, source_name, response_code, {_CONTENT_TYPE_SQL} AS content_type FROM raw_responses),
v AS (
  SELECT *, CASE
    WHEN response_code IS NULL OR response_code >= 400 THEN 'http_error'
    WHEN response_code <> 200 THEN 'bad_status'
    WHEN content_type IS DISTINCT FROM 'application/json' THEN 'bad_content_type'
  END AS reject_reason FROM r)
SELECT *, reject_reason IS NULL AS accepted FROM v
"""

CAPTURE_DATES_SQL = """
SELECT response_id, source_datetime, CAST(source_datetime AS DATE) AS source_date,
  strftime(CAST(source_datetime AS DATE), '%Y-%m-%d') AS source_day,
  CAST(timezone('UTC', landed_at) AS DATE) > CAST(source_datetime AS DATE) AS landed_late
FROM raw_responses
"""

DUPLICATE_RESPONSES_SQL = f"""
WITH v AS ({RESPONSE_VALIDATION_SQL}),
r AS (
  SELECT r.source_name, CAST(json(r.source_parameters) AS VARCHAR) AS p, CAST(r.source_datetime AS DATE) AS source_date,
         r.response_id, r.body, v.accepted
  FROM raw_responses r JOIN (SELECT DISTINCT response_id, accepted FROM v) v USING (response_id))
SELECT source_name, p AS source_parameters, source_date, count(*) AS deliveries,
  count(DISTINCT response_id) AS distinct_responses,
  count(DISTINCT CASE WHEN accepted THEN body END) AS distinct_bodies,
  count(*) FILTER (WHERE accepted) AS accepted
FROM r GROUP BY ALL HAVING count(*) > 1
"""

_EVENT_ID_SQL = """CASE
    WHEN json_type(try_cast(source_parameters AS JSON)) <> 'OBJECT' THEN NULL
    WHEN json_type(source_parameters, '$.{member}') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(source_parameters, '$.{member}') AS BIGINT)
    WHEN json_type(source_parameters, '$.{member}') = 'DOUBLE'
         AND CAST(json_extract(source_parameters, '$.{member}') AS DOUBLE) = floor(CAST(json_extract(source_parameters, '$.{member}') AS DOUBLE))
      THEN CAST(CAST(json_extract(source_parameters, '$.{member}') AS DOUBLE) AS BIGINT)
    WHEN json_type(source_parameters, '$.{member}') = 'VARCHAR'
         AND regexp_matches(trim(json_extract_string(source_parameters, '$.{member}')), '^[+-]?[0-9]+$')
      THEN CAST(trim(json_extract_string(source_parameters, '$.{member}')) AS BIGINT)
  END"""

JSON_PARAM_EXTRACT_SQL = f"""
SELECT response_id, {_EVENT_ID_SQL.format(member="event_id")} AS event_id, {_EVENT_ID_SQL.format(member="page")} AS page
FROM raw_responses WHERE source_name = 'league_gameweek_live'
"""

PARTITION_PATH_SQL = f"""
WITH r AS (
  SELECT response_id, source_name, strftime(CAST(source_datetime AS DATE), '%Y-%m-%d') AS d,
    CASE WHEN source_name = 'league_gameweek_live' THEN {_EVENT_ID_SQL.format(member="event_id")} END AS n,
    source_name = 'league_gameweek_live' AS live, CAST(source_datetime AS DATE) AS day
  FROM raw_responses)
SELECT response_id,
  CASE WHEN n IS NOT NULL THEN 'raw/source_name:' || source_name || '/event_id:' || n || '/source_date:' || d || '/data001.json'
       ELSE 'raw/source_name:' || source_name || '/source_date:' || d || '/data001.json' END AS raw_path,
  CASE WHEN live THEN 'staging/source_name=' || source_name || '/element=stats/event_id=' || coalesce(CAST(n AS VARCHAR), 'null')
                      || '/source_date=' || d || '/'
       ELSE 'staging/source_name=' || source_name || '/source_date=' || d || '/' END AS staging_path,
  day AS parsed_date
FROM r
"""

ROUTE_BY_SOURCE_SQL = f"""
WITH r AS (
  SELECT response_id, source_name, CAST(source_datetime AS DATE) AS source_date,
    CASE WHEN source_name = 'league_gameweek_live' AND {_EVENT_ID_SQL.format(member="event_id")} IS NOT NULL
         THEN 'raw/source_name:' || source_name || '/event_id:' || {_EVENT_ID_SQL.format(member="event_id")}
              || '/source_date:' || strftime(CAST(source_datetime AS DATE), '%Y-%m-%d') || '/data001.json'
         ELSE 'raw/source_name:' || source_name || '/source_date:' || strftime(CAST(source_datetime AS DATE), '%Y-%m-%d')
              || '/data001.json' END AS raw_path
  FROM raw_responses)
SELECT f.source_name AS trigger_source, r.response_id, r.source_name, r.source_date
FROM r JOIN feed_sources f ON contains(r.raw_path, f.trigger_folder)
"""

LATEST_CAPTURE_PER_REQUEST_SQL = f"""
WITH v AS ({RESPONSE_VALIDATION_SQL}),
a AS (
  SELECT DISTINCT r.response_id, r.source_name, CAST(json(r.source_parameters) AS VARCHAR) AS source_parameters,
    CAST(r.source_datetime AS DATE) AS source_date, r.source_datetime
  FROM raw_responses r JOIN (SELECT DISTINCT response_id, accepted FROM v) v USING (response_id) WHERE v.accepted)
SELECT source_name, source_parameters, source_date, response_id, source_datetime,
  count(*) OVER (PARTITION BY source_name, source_parameters, source_date) AS captures
FROM a
QUALIFY row_number() OVER (PARTITION BY source_name, source_parameters, source_date
                           ORDER BY source_datetime DESC, response_id DESC) = 1
"""

MALFORMED_BODIES_SQL = f"""
WITH v AS ({RESPONSE_VALIDATION_SQL})
SELECT r.response_id, r.source_name, CAST(r.source_datetime AS DATE) AS source_date,
  coalesce(length(r.body), 0) AS body_chars
FROM raw_responses r
JOIN (SELECT DISTINCT response_id, accepted FROM v) v USING (response_id)
WHERE v.accepted AND (r.body IS NULL OR NOT coalesce(json_valid(r.body), false))
"""
