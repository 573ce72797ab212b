"""The season from the players' side: what each did match by match, and which coming matches absent ones miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions import utc_date
from matchmart.operators.snapshots import latest_snapshot, latest_snapshot_per
from matchmart.tables import load

MATCH_COUNTS = ("minutes", "goals_scored", "assists", "clean_sheets", "saves", "bonus")


def player_match_log(player_point_items: DataFrame, fixture_snapshots: DataFrame) -> DataFrame:
    """Minutes, counts and points of every player in every match, also within double gameweeks.

    Each gameweek counts at its own newest day, so one that the newest day lacks
    is not lost.  A player's side is the one whose stat lists name the player; it
    is unknown if none or both do.
    """
    items = latest_snapshot_per(player_point_items, ["event_id"], few_groups=True).where("fixture IS NOT NULL").distinct()
    own = items.groupBy(F.col("id").alias("player_id"), F.col("event_id").alias("gameweek_id"), F.col("fixture").alias("fixture_id")).agg(
        *[F.coalesce(F.sum(F.when(F.col("identifier") == name, F.col("value"))), F.lit(0)).alias(name) for name in MATCH_COUNTS],
        F.coalesce(F.sum("points"), F.lit(0)).alias("points"),
    )
    fixtures = latest_snapshot(fixture_snapshots)
    matches = fixtures.select(F.col("id").alias("fixture_id"), "kickoff_time", "team_h", "team_a").distinct()
    listed = fixtures.select(F.col("id").alias("fixture_id"), F.explode("stats").alias("stat"))
    sides = [listed.select("fixture_id", F.explode(f"stat.{side}.element").alias("player_id"), F.lit(side).alias("side")) for side in "ha"]
    side = sides[0].union(sides[1]).groupBy("fixture_id", "player_id").agg(F.min("side").alias("first"), F.max("side").alias("last"))
    side = side.where("first = last").select("fixture_id", "player_id", F.col("first").alias("side"))
    at_home = F.when(F.col("side") == "h", True).when(F.col("side") == "a", False)
    return (
        own.join(matches, "fixture_id", "left")
        .join(side, ["fixture_id", "player_id"], "left")
        .select(
            "player_id",
            "gameweek_id",
            "fixture_id",
            "kickoff_time",
            F.when(at_home, F.col("team_h")).when(~at_home, F.col("team_a")).alias("team_id"),
            F.when(at_home, F.col("team_a")).when(~at_home, F.col("team_h")).alias("opponent_id"),
            *MATCH_COUNTS,
            "points",
        )
    )


def player_match_log_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_match_log(load(spark, tables_dir, "player_point_items"), load(spark, tables_dir, "fixture_snapshots"))


PLAYER_MATCH_LOG_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM player_point_items p WHERE fixture IS NOT NULL
  AND source_date = (SELECT max(source_date) FROM player_point_items q WHERE q.event_id = p.event_id)),
f AS (SELECT DISTINCT * FROM fixture_snapshots WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots)),
s AS (SELECT id, unnest(stats) AS stat FROM f),
e AS (SELECT id, unnest(stat.h).element AS player, 1 AS home FROM s UNION SELECT id, unnest(stat.a).element, 0 FROM s),
side AS (SELECT id, player, max(home) AS home FROM e GROUP BY ALL HAVING count(*) = 1),
own AS (SELECT id AS player_id, event_id AS gameweek_id, fixture AS fixture_id,
  {", ".join(f"coalesce(sum(value) FILTER (identifier = '{name}'), 0) AS {name}" for name in MATCH_COUNTS)},
  coalesce(sum(points), 0) AS points FROM i GROUP BY ALL)
SELECT player_id, gameweek_id, fixture_id, kickoff_time,
  CASE home WHEN 1 THEN team_h WHEN 0 THEN team_a END AS team_id, CASE home WHEN 1 THEN team_a WHEN 0 THEN team_h END AS opponent_id,
  {", ".join(MATCH_COUNTS)}, points
FROM own LEFT JOIN (SELECT DISTINCT id, kickoff_time, team_h, team_a FROM f) m ON m.id = fixture_id
LEFT JOIN side ON side.id = fixture_id AND side.player = player_id
"""

#: How news texts announce a return, with its day and month.
RETURN_NEWS = r"(?i)\b(?:expected\s+back|suspended\s+until)\s+([0-9]{1,2}\s+(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))\b"


def missed_fixtures(player_snapshots: DataFrame, fixture_snapshots: DataFrame) -> DataFrame:
    """Coming matches that kick off before a player's announced return.

    The news give no year: it is the one that brings the date nearest to the
    newest player snapshot, on a tie the later.  Of several dates the latest counts.
    """
    players = latest_snapshot(player_snapshots).where(F.col("news").rlike(RETURN_NEWS))
    day = F.initcap(F.regexp_replace("day", r"\s+", " "))
    dates = players.select("id", "team", "source_date", F.explode(F.regexp_extract_all("news", F.lit(RETURN_NEWS), F.lit(1))).alias("day"))
    dates = dates.select(
        "*", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda n: F.try_to_date(F.concat_ws(" ", day, F.year("source_date") + n), "d MMM yyyy"))).alias("date")
    ).where("date IS NOT NULL")
    nearest = F.min_by("date", F.struct(F.abs(F.date_diff("date", "source_date")), -F.unix_date("date")))
    returns = dates.groupBy("id", "team", "day").agg(nearest.alias("date")).groupBy("id", "team").agg(F.max("date").alias("return_date"))
    coming = latest_snapshot(fixture_snapshots).where("NOT finished AND kickoff_time IS NOT NULL")
    coming = coming.select(F.col("id").alias("fixture_id"), F.col("event").alias("gameweek_id"), "kickoff_time", F.explode(F.array("team_h", "team_a")).alias("team"))
    missed = coming.join(returns, "team").where(utc_date(F.col("kickoff_time")) < F.col("return_date"))
    return missed.select(F.col("id").alias("player_id"), "fixture_id", "gameweek_id", "kickoff_time", "return_date").distinct()


def missed_fixtures_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_fixtures(load(spark, tables_dir, "player_snapshots"), load(spark, tables_dir, "fixture_snapshots"))


MISSED_FIXTURES_SQL = r"""
WITH p AS (SELECT id, team, source_date, unnest(regexp_extract_all(news,
    '\b(?:expected\s+back|suspended\s+until)\s+([0-9]{1,2}\s+(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))\b', 1, 'i')) AS day
  FROM player_snapshots WHERE source_date = (SELECT max(source_date) FROM player_snapshots)),
c AS (SELECT p.*, CAST(try_strptime(regexp_replace(day, '\s+', ' ', 'g') || ' ' || (year(source_date) + y), '%d %b %Y') AS DATE) AS date
  FROM p, (VALUES (-1), (0), (1)) AS years(y)),
n AS (SELECT * FROM c WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, team, day ORDER BY abs(date - source_date), date DESC) = 1),
r AS (SELECT id, team, max(date) AS return_date FROM n GROUP BY ALL)
SELECT DISTINCT r.id AS player_id, f.id AS fixture_id, event AS gameweek_id, kickoff_time, return_date
FROM fixture_snapshots f JOIN r ON r.team IN (f.team_h, f.team_a)
WHERE f.source_date = (SELECT max(source_date) FROM fixture_snapshots) AND NOT finished
  AND CAST(kickoff_time AT TIME ZONE 'UTC' AS DATE) < return_date
"""
