"""Capturing a day of the feeds, and the daily rebuild of the mart.

``ingest_sources`` expands every feed's requests, fetches them in
parallel, stamps provenance (feed, URL, parameters, API version, an
explicit capture time, status, headers) and lands every response -- with
its validation mark -- in the landing table.  The capture time is an
argument of the run, never the time a process happened to start.

``refresh_mart`` is the daily job: stage the captured documents, register
the staged tables, republish the four dimension views over them and rebuild
the stored fact from them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions import canonical_json, capture_date, header_lookup, reject_reason
from matchmart.operators.dedup import newest_per_group
from matchmart.plans import document_mart, staging, storage
from matchmart.plans.reports import request_fanout
from matchmart.session import new_run_dir, saved
from matchmart.sources.fetch import Transport, fetch_responses, replay_transport
from matchmart.tables import load


def stamp_provenance(fetched: DataFrame, feeds: DataFrame, captured_at: dt.datetime) -> DataFrame:
    """Landing rows with provenance; the response id is derived from request and capture time.

    Deriving the id (rather than numbering rows) keeps a retried task from
    landing the same response under a new id.
    """
    versions = feeds.select("source_name", F.col("api_version").alias("source_api_version"))
    captured = F.lit(captured_at).cast("timestamp_ntz")
    rows = fetched.join(versions, "source_name", "left")
    return rows.select(
        F.xxhash64("source_name", canonical_json(F.col("source_parameters")), captured).alias("response_id"),
        "source_name",
        F.col("request_url").alias("source_url"),
        "source_parameters",
        "source_api_version",
        captured.alias("source_datetime"),
        "response_code",
        "response_headers",
        F.lit(None).cast("string").alias("schema"),
        "body",
        F.current_timestamp().alias("landed_at"),
        "fetch_error",
    )


def ingest_sources(
    spark: SparkSession,
    feeds: DataFrame,
    transport: Transport,
    captured_at: dt.datetime,
    landing_root: str,
    partitions: int = 8,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Fetch one day of every feed and land it; returns the landed rows with validation marks."""
    requests = requests if requests is not None else request_fanout(feeds)
    fetched = fetch_responses(requests, transport, partitions)
    # Stored, so that nothing is fetched twice.
    fetched = saved(stamp_provenance(fetched, feeds, captured_at), "fetched")
    landed = storage.land_responses(spark, fetched, landing_root)
    reason = reject_reason(F.col("response_code"), F.col("response_headers"))
    return spark.read.parquet(landing_root).join(landed.select("response_id"), "response_id").select(
        "response_id",
        "source_name",
        "source_url",
        "source_parameters",
        "source_datetime",
        "response_code",
        header_lookup(F.col("response_headers"), "content-type").alias("content_type"),
        reason.alias("reject_reason"),
        reason.isNull().alias("accepted"),
        F.coalesce(F.length("body"), F.lit(0)).alias("body_chars"),
    )


# --------------------------------------------------------------------------
# Replaying an earlier capture through the fetch path


def requests_with_replay(feeds: DataFrame, raw: DataFrame) -> DataFrame:
    """Every request of the newest capture day, each with its captured response for replay.

    A request of the feeds' list stands for all its captured pages: their
    parameters hold the request's own one, and others such as the page.  Each is
    answered by its newest capture of the day.  A request without a capture
    stays, without a response.
    """
    placed = staging.with_places(raw)
    newest = placed.select(F.max(capture_date(F.col("source_datetime")))).scalar()
    on_newest = placed.where(capture_date(F.col("source_datetime")) == newest)
    listed = request_fanout(feeds).select(
        "source_name",
        F.col("parameter_value").cast("string").alias("value"),
        F.col("request_url").alias("listed_url"),
        F.col("source_parameters").alias("listed_parameters"),
    ).distinct()
    names = feeds.select("source_name", F.when(F.size("parameter_values") > 0, F.col("parameter_name")).alias("name"))
    members = F.try_variant_get(F.try_parse_json("source_parameters"), "$", "map<string,string>")
    place = ["__file", "__row"]
    captures = on_newest.join(names.distinct(), "source_name").select(
        "source_name",
        F.get(F.map_values(F.map_filter(members, lambda k, v: k == F.col("name"))), 0).alias("value"),
        canonical_json(F.col("source_parameters")).alias("source_parameters"),
        "source_datetime",
        "response_id",
        "source_url",
        *place,
    )
    answers = newest_per_group(
        captures, ["source_name", "source_parameters"], ["source_datetime", "response_id"], keep=["value", "source_url", *place]
    )
    same = (listed["source_name"] == answers["source_name"]) & listed["value"].eqNullSafe(answers["value"])
    requests = listed.join(answers, same, "left").select(
        listed["source_name"],
        F.coalesce("source_url", "listed_url").alias("request_url"),
        F.coalesce("source_parameters", "listed_parameters").alias("source_parameters"),
        *place,
    )
    bodies = on_newest.select(
        *place,
        F.col("response_code").alias("replay_code"),
        F.col("response_headers").alias("replay_headers"),
        F.col("body").alias("replay_body"),
    )
    # The requests are the small side: bodies are dealt out to tasks, never broadcast or sorted.
    return bodies.join(requests.hint("shuffle_hash"), place, "right").drop(*place)


def _replay_capture_time(raw: DataFrame) -> dt.datetime:
    newest = raw.agg(F.max("source_datetime")).first()[0]
    return newest or dt.datetime(1970, 1, 1)


def fetch_responses_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every request of the feeds, answered from the newest captured responses."""
    feeds = load(spark, tables_dir, "feed_sources")
    raw = load(spark, tables_dir, "raw_responses")
    partitions = spark.sparkContext.defaultParallelism
    fetched = fetch_responses(requests_with_replay(feeds, raw), replay_transport(), partitions)
    return fetched.withColumnRenamed("request_url", "source_url").drop("fetch_error").select(
        "source_name", "source_parameters", "source_url", "response_code", "response_headers", "body"
    )


def ingest_sources_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture one day of the three feeds (replayed from the newest captures) and land it."""
    feeds = load(spark, tables_dir, "feed_sources")
    raw = load(spark, tables_dir, "raw_responses")
    return ingest_sources(
        spark,
        feeds,
        replay_transport(),
        _replay_capture_time(raw),
        new_run_dir(spark, "ingest"),
        partitions=spark.sparkContext.defaultParallelism,
        requests=requests_with_replay(feeds, raw),
    )


# --------------------------------------------------------------------------
# Daily rebuild


def refresh_mart(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Rebuild the mart from the captured documents; returns one summary row per object produced."""
    database, result, stored = document_mart.build_mart(spark, raw, root)
    staged = staging.read_manifest(spark, result.layout).groupBy(F.col("staged_table").alias("object_name"))
    views = storage.view_row_counts(spark, database).withColumnRenamed("view_name", "object_name")
    counted = {
        "staged": staged.agg(F.sum("row_count").alias("row_count")),
        "view": views,
        "table": stored.agg(F.count(F.lit(1)).alias("row_count")).withColumn("object_name", F.lit(storage.FACT_TABLE_NAME)),
        "rejected": result.rejected.agg(F.count(F.lit(1)).alias("row_count")).withColumn("object_name", F.lit("raw_responses")),
    }
    steps = [rows.select(F.lit(step).alias("step"), "object_name", "row_count") for step, rows in counted.items()]
    return reduce(DataFrame.unionByName, steps)


def refresh_mart_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_mart(spark, load(spark, tables_dir, "raw_responses"), new_run_dir(spark, "refresh"))
