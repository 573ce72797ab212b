"""Audits of the captured documents: what to fetch again, and whether they rebuild the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from matchmart.functions import canonical_json, capture_date, is_complete_json, json_whole_number, parse_fraction, reject_reason
from matchmart.plans import reports, responses, staging
from matchmart.schemas import BOOTSTRAP_SOURCE, FIXTURES_SOURCE, LIVE_FRACTION_FIELDS, LIVE_SOURCE
from matchmart.session import saved
from matchmart.tables import load


def refetch_list(raw: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Requests of each capture day that left no usable document, with the reason of the last attempt.

    That is every request captured that day in vain, and every request of the
    feed list that was not captured at all (no attempts, ``never_captured``).
    """
    reason = F.coalesce(
        reject_reason(F.col("response_code"), F.col("response_headers")),
        F.when(~is_complete_json(F.col("body")), "malformed_body"),
    )
    captures = raw.select(
        capture_date(F.col("source_datetime")).alias("source_date"),
        "source_name",
        canonical_json(F.col("source_parameters")).alias("source_parameters"),
        "response_id",
        F.struct("source_datetime", "response_id").alias("at"),
        F.struct(F.col("source_url").alias("request_url"), reason.alias("last_reason")).alias("last"),
    )
    failed = (
        captures.groupBy("source_date", "source_name", "source_parameters")
        .agg(
            F.max_by("last", "at").alias("last"),
            F.countDistinct("response_id").alias("attempts"),
            F.count_if(F.col("last.last_reason").isNull()).alias("usable"),
        )
        .where("usable = 0")
        .select("source_date", "source_name", "source_parameters", "last.request_url", "attempts", "last.last_reason")
    )

    # A capture answers the request with its value of the feed's parameter, whatever else it asks for.
    names = F.broadcast(feed_sources.select("source_name", "parameter_name").distinct())
    given = F.try_variant_get(responses.parameters_variant(raw), "$", "map<string,variant>")
    value = json_whole_number(F.try_element_at(given, F.col("parameter_name")), "$")
    asked = F.when(value.isNotNull(), F.to_json(F.create_map("parameter_name", value)))
    answered = raw.join(names, "source_name").select(
        capture_date(F.col("source_datetime")).alias("source_date"),
        "source_name",
        F.explode(F.array_compact(F.array(F.lit("{}"), asked))).alias("source_parameters"),
    )
    # Both sides are small whatever the size of the data: days, and the feed list's requests.
    days = captures.select("source_date").dropna().distinct()
    requests = F.broadcast(reports.request_fanout(feed_sources).select("source_name", "source_parameters", "request_url").distinct())
    missing = days.join(requests).join(answered.distinct(), ["source_date", "source_name", "source_parameters"], "left_anti")
    return failed.unionByName(missing.withColumn("attempts", F.lit(0).cast("bigint")).withColumn("last_reason", F.lit("never_captured")))


REFETCH_LIST_SQL = f"""
WITH v AS ({responses.RESPONSE_VALIDATION_SQL}),
m AS ({responses.MALFORMED_BODIES_SQL}),
r AS (
  SELECT DISTINCT CAST(source_datetime AS DATE) AS source_date, r.source_name, CAST(json(source_parameters) AS VARCHAR) AS source_parameters,
    source_url, source_datetime, response_id,
    coalesce(v.reject_reason, CASE WHEN response_id IN (SELECT response_id FROM m) THEN 'malformed_body' END) AS reason
  FROM raw_responses r JOIN (SELECT DISTINCT response_id, reject_reason FROM v) v USING (response_id)),
q AS ({reports.REQUEST_FANOUT_SQL}),
d AS (SELECT DISTINCT source_date FROM r)
SELECT source_date, source_name, source_parameters, arg_max(source_url, (source_datetime, response_id)) AS request_url,
  count(DISTINCT response_id) AS attempts, arg_max(reason, (source_datetime, response_id)) AS last_reason
FROM r GROUP BY source_date, source_name, source_parameters HAVING count(*) = count(reason)
UNION ALL
SELECT DISTINCT d.source_date, q.source_name, q.source_parameters, q.request_url, 0, 'never_captured' FROM d, q
WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.source_date = d.source_date AND r.source_name = q.source_name
    AND (q.parameter_value IS NULL OR json_extract(r.source_parameters, '$.event_id') = CAST(q.parameter_value AS JSON)))
"""


def _items_like(items: DataFrame, stored: DataFrame) -> DataFrame:
    """Staged JSON items with the columns and types of a stored table."""
    fields = [field for field in stored.schema if field.name != "source_date"]
    is_time = {field.name: isinstance(field.dataType, TimestampType) for field in fields}
    schema = ", ".join(f"`{f.name}` {'string' if is_time[f.name] else f.dataType.simpleString()}" for f in fields)
    parsed = items.select("source_date", F.from_json("item", schema).alias("f"))
    return parsed.select(
        "source_date", *[F.col(f"f.{name}").try_cast("timestamp").alias(name) if time else F.col(f"f.{name}") for name, time in is_time.items()]
    )


def one_sided_rows(table_name: str, stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct rows that only one of two tables with the same columns holds, on the days that ``staged`` has.

    Rows are compared by a digest of all their values, so nothing wide is shuffled.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        row = F.to_json(F.struct(*sorted(staged.columns)), {"ignoreNullFields": "false"})
        event_id = F.col("event_id") if "event_id" in staged.columns else F.lit(None).cast("bigint")
        return df.select("source_date", event_id.alias("event_id"), "id", F.sha2(row, 256).alias("row"), F.lit(name).alias("side"))

    found = saved(side(staged, "staged"), f"staged-{table_name}")
    days = F.broadcast(found.select("source_date").distinct())
    rows = side(stored.join(days, "source_date", "left_semi"), "stored").unionByName(found)
    sides = rows.groupBy("source_date", "event_id", "id", "row").agg(F.min("side").alias("side"), F.max("side").alias("other"))
    return sides.where("side = other").select(F.lit(table_name).alias("table_name"), "source_date", "event_id", "id", "side")


def restage_audit(
    raw: DataFrame,
    fixture_snapshots: DataFrame,
    player_snapshots: DataFrame,
    team_snapshots: DataFrame,
    gameweek_snapshots: DataFrame,
    player_gameweek_stats: DataFrame,
) -> DataFrame:
    """Rows in which the stored snapshot tables and the captured documents differ.

    A row that changed is listed once per side.  Days without documents of a
    table do not count.
    """
    # A stored fixture goes through JSON too, so that its nested fields are read by name.
    fixture = F.to_json(F.struct(*[name for name in fixture_snapshots.columns if name != "source_date"]))
    stored_fixtures = staging.typed_fixtures(fixture_snapshots.select("source_date", fixture.alias("item")))
    fixtures = staging.typed_fixtures(staging.fixture_items(staging.chosen_documents(raw, FIXTURES_SOURCE)))

    stats = staging.gameweek_stats_rows(staging.live_elements(staging.chosen_documents(raw, LIVE_SOURCE))).drop("response_id")
    stored_stats = player_gameweek_stats.withColumns({name: parse_fraction(F.col(name)) for name in LIVE_FRACTION_FIELDS})

    sections = {"elements": player_snapshots, "teams": team_snapshots, "events": gameweek_snapshots}
    items = saved(staging.bootstrap_items(staging.chosen_documents(raw, BOOTSTRAP_SOURCE), tuple(sections)), "bootstrap-items")
    found = one_sided_rows("fixture_snapshots", stored_fixtures, fixtures)
    found = found.unionByName(one_sided_rows("player_gameweek_stats", stored_stats, stats))
    for (section, stored), name in zip(sections.items(), ("player_snapshots", "team_snapshots", "gameweek_snapshots"), strict=True):
        found = found.unionByName(one_sided_rows(name, stored, _items_like(items.where(F.col("section") == section), stored)))
    return found


def refetch_list_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refetch_list(load(spark, tables_dir, "raw_responses"), load(spark, tables_dir, "feed_sources"))


def restage_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("raw_responses", "fixture_snapshots", "player_snapshots", "team_snapshots", "gameweek_snapshots", "player_gameweek_stats")
    return restage_audit(*(load(spark, tables_dir, name) for name in names))
