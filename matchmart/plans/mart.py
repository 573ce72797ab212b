"""The star schema: four dimensions and the player-by-fixture fact.

All models read the newest snapshot of their inputs (``latest_snapshot``),
keep repeated input rows, and carry no history.

The fact (``player_fixture_fact``) is built as:

1. newest fixtures -> one row per fixture, stats item and side entry
   (``side_entries``; null or empty lists give nothing);
2. conditional sums of ``value`` per identifier, grouped by player, team,
   fixture, gameweek, both teams, both difficulties and both scores;
3. left join of the newest live gameweek stats on (player, gameweek), which
   adds minutes, starts and the four expected-goal fractions;
4. every measure null becomes 0.

Two properties of the grain are kept on purpose.  The join is by gameweek
while the grain is by fixture, so a player with two fixtures in a gameweek
gets the whole gameweek's minutes, starts and expected values on both rows.
And the two inputs choose their newest day independently, so a gameweek
missing from the newest live day has zeros in those six measures.

The join side grows with players, so no broadcast is forced: adaptive
execution picks broadcast or sort-merge from runtime sizes, and splits a
skewed (hot player) partition of the left side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions import parse_fraction
from matchmart.operators.nested import side_entries
from matchmart.operators.pivot import pivot_sums, zero_fill
from matchmart.operators.snapshots import latest_snapshot
from matchmart.schemas import (
    FACT_COLUMNS,
    FACT_CONTEXT_COLUMNS,
    FACT_EXPECTED_COLUMNS,
    FACT_IDENTIFIER_COLUMNS,
    FACT_IDENTIFIERS,
)
from matchmart.tables import load

# --------------------------------------------------------------------------
# Dimensions


def dim_player(player_snapshots: DataFrame) -> DataFrame:
    """Players of the newest bootstrap snapshot; names verbatim."""
    return latest_snapshot(player_snapshots).select(
        F.col("id").alias("player_id"), "first_name", F.col("second_name").alias("last_name")
    )


def dim_team(team_snapshots: DataFrame) -> DataFrame:
    """Teams of the newest bootstrap snapshot."""
    return latest_snapshot(team_snapshots).select(
        F.col("id").alias("team_id"), F.col("name").alias("team_name"), "short_name"
    )


def dim_gameweek(gameweek_snapshots: DataFrame) -> DataFrame:
    """Gameweeks of the newest bootstrap snapshot."""
    return latest_snapshot(gameweek_snapshots).select(F.col("id").alias("gameweek_id"), "name", "deadline_time")


def dim_fixture(fixture_snapshots: DataFrame) -> DataFrame:
    """Fixtures of the newest fixtures snapshot; a postponed fixture has no gameweek."""
    return latest_snapshot(fixture_snapshots).select(
        F.col("id").alias("fixture_id"),
        F.col("event").alias("gameweek_id"),
        F.col("team_h").alias("home_team_id"),
        F.col("team_a").alias("away_team_id"),
        "kickoff_time",
    )


def dim_player_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_player(load(spark, tables_dir, "player_snapshots"))


def dim_team_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_team(load(spark, tables_dir, "team_snapshots"))


def dim_gameweek_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_gameweek(load(spark, tables_dir, "gameweek_snapshots"))


def dim_fixture_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_fixture(load(spark, tables_dir, "fixture_snapshots"))


PLAYER_DIMENSION_SQL = """
SELECT id AS player_id, first_name, second_name AS last_name
FROM player_snapshots WHERE source_date = (SELECT max(source_date) FROM player_snapshots)
"""

TEAM_DIMENSION_SQL = """
SELECT id AS team_id, name AS team_name, short_name
FROM team_snapshots WHERE source_date = (SELECT max(source_date) FROM team_snapshots)
"""

GAMEWEEK_DIMENSION_SQL = """
SELECT id AS gameweek_id, name, deadline_time
FROM gameweek_snapshots WHERE source_date = (SELECT max(source_date) FROM gameweek_snapshots)
"""

FIXTURE_DIMENSION_SQL = """
SELECT id AS fixture_id, event AS gameweek_id, team_h AS home_team_id, team_a AS away_team_id, kickoff_time
FROM fixture_snapshots WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots)
"""

# --------------------------------------------------------------------------
# Fixture stat entries and the pivot


def fixture_stat_entries(fixture_snapshots: DataFrame) -> DataFrame:
    """Long table of the newest fixtures' stat entries, one row per side entry."""
    fixtures = latest_snapshot(fixture_snapshots)
    entries = side_entries(fixtures, carry=[F.col("id").alias("fixture_id"), F.col("event").alias("gameweek_id")])
    return entries.select("fixture_id", "gameweek_id", "side", "team_id", "identifier", "player_id", "value")


def fixture_stat_entries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixture_stat_entries(load(spark, tables_dir, "fixture_snapshots"))


_NEWEST_ENTRIES_SQL = """
WITH f AS (
  SELECT * FROM fixture_snapshots WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots)
), items AS (
  SELECT *, unnest(stats) AS item FROM f
), sides AS (
  SELECT *, 'h' AS side, team_h AS team_id, unnest(item.h) AS entry FROM items
  UNION ALL
  SELECT *, 'a' AS side, team_a AS team_id, unnest(item.a) AS entry FROM items
)
"""

FIXTURE_STAT_ENTRIES_SQL = (
    _NEWEST_ENTRIES_SQL
    + """
SELECT id AS fixture_id, event AS gameweek_id, side, team_id, item.identifier AS identifier,
       entry.element AS player_id, entry.value AS value
FROM sides
"""
)


def pivot_fixture_stats(fixture_snapshots: DataFrame) -> DataFrame:
    """Per player, team and fixture: the twelve identifier sums from the fixtures feed alone."""
    entries = fixture_stat_entries(fixture_snapshots)
    return pivot_sums(
        entries,
        ["player_id", "team_id", "fixture_id", "gameweek_id"],
        "identifier",
        "value",
        {i: i for i in FACT_IDENTIFIERS},
    )


def pivot_fixture_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivot_fixture_stats(load(spark, tables_dir, "fixture_snapshots"))


def _identifier_sums_sql(names: dict[str, str]) -> str:
    return ",\n  ".join(
        f"CAST(coalesce(sum(CASE WHEN item.identifier = '{i}' THEN entry.value END), 0) AS BIGINT) AS {n}"
        for i, n in names.items()
    )


PIVOT_FIXTURE_STATS_SQL = (
    _NEWEST_ENTRIES_SQL
    + f"""
SELECT entry.element AS player_id, team_id, id AS fixture_id, event AS gameweek_id,
  {_identifier_sums_sql({i: i for i in FACT_IDENTIFIERS})}
FROM sides
GROUP BY entry.element, team_id, id, event
"""
)

# --------------------------------------------------------------------------
# The fact


def gameweek_measures(player_gameweek_stats: DataFrame) -> DataFrame:
    """Newest live day: minutes, starts and the expected-goal fractions per player and gameweek."""
    stats = latest_snapshot(player_gameweek_stats)
    return stats.select(
        F.col("id").alias("player_id"),
        F.col("event_id").alias("gameweek_id"),
        F.col("minutes").cast("bigint").alias("minutes"),
        F.col("starts").cast("bigint").alias("starts"),
        *[parse_fraction(F.col(c).cast("string")).alias(c) for c in FACT_EXPECTED_COLUMNS],
    )


def player_fixture_fact(fixture_snapshots: DataFrame, player_gameweek_stats: DataFrame) -> DataFrame:
    """Match context and 18 measures per player, team and fixture (28 columns)."""
    fixtures = latest_snapshot(fixture_snapshots)
    entries = side_entries(
        fixtures,
        carry=[
            F.col("id").alias("fixture_id"),
            F.col("event").alias("gameweek_id"),
            F.col("team_h").alias("home_team_id"),
            F.col("team_a").alias("away_team_id"),
            F.col("team_h_difficulty").alias("home_team_difficulty"),
            F.col("team_a_difficulty").alias("away_team_difficulty"),
            F.col("team_h_score").alias("home_team_score"),
            F.col("team_a_score").alias("away_team_score"),
        ],
    )
    pivoted = pivot_sums(entries, FACT_CONTEXT_COLUMNS, "identifier", "value", FACT_IDENTIFIER_COLUMNS, fill=False)
    joined = pivoted.join(gameweek_measures(player_gameweek_stats), ["player_id", "gameweek_id"], "left")
    measures = [c for c in FACT_COLUMNS if c not in FACT_CONTEXT_COLUMNS]
    return zero_fill(joined.select(*FACT_COLUMNS), measures)


def fct_player_fixture_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_fixture_fact(load(spark, tables_dir, "fixture_snapshots"), load(spark, tables_dir, "player_gameweek_stats"))


_FACT_SQL_MEASURES = ",\n  ".join(
    ["coalesce(s.minutes, 0) AS minutes"]
    + [f"coalesce(p.{FACT_IDENTIFIER_COLUMNS[i]}, 0) AS {FACT_IDENTIFIER_COLUMNS[i]}" for i in FACT_IDENTIFIERS]
    + ["coalesce(s.starts, 0) AS starts"]
    + [f"coalesce(s.{c}, 0.0) AS {c}" for c in FACT_EXPECTED_COLUMNS]
)

PLAYER_FIXTURE_FACT_SQL = (
    _NEWEST_ENTRIES_SQL
    + f""", p AS (
  SELECT entry.element AS player_id, team_id, id AS fixture_id, event AS gameweek_id,
    team_h AS home_team_id, team_a AS away_team_id,
    team_h_difficulty AS home_team_difficulty, team_a_difficulty AS away_team_difficulty,
    team_h_score AS home_team_score, team_a_score AS away_team_score,
    {_identifier_sums_sql(FACT_IDENTIFIER_COLUMNS)}
  FROM sides
  GROUP BY ALL
), s AS (
  SELECT id, event_id, minutes, starts,
    {", ".join(f"TRY_CAST(trim({c}) AS DOUBLE) AS {c}" for c in FACT_EXPECTED_COLUMNS)}
  FROM player_gameweek_stats
  WHERE source_date = (SELECT max(source_date) FROM player_gameweek_stats)
)
SELECT p.player_id, p.team_id, p.fixture_id, p.gameweek_id, p.home_team_id, p.away_team_id,
  p.home_team_difficulty, p.away_team_difficulty, p.home_team_score, p.away_team_score,
  {_FACT_SQL_MEASURES}
FROM p LEFT JOIN s ON p.player_id = s.id AND p.gameweek_id = s.event_id
"""
)
