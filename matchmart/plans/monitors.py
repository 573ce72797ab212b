"""Data-quality monitors over the staged snapshot tables.

They watch what the mart silently depends on: which day every model
filters on, daily volumes and repeats, gameweeks lost from the newest live
day, and references that point nowhere.  Per-day work is grouped by
``source_date`` (or table and day), so the heavy part is a partial
aggregation over the rows; windows only ever run over one row per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.operators.snapshots import latest_snapshot
from matchmart.plans.mart import fixture_stat_entries
from matchmart.tables import SNAPSHOT_TABLES, load


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def newest_dates(table_name: str, df: DataFrame) -> DataFrame:
    """One row: the table's newest day, its number of days and the newest day's rows."""
    per_day = df.groupBy("source_date").agg(F.count(F.lit(1)).alias("__rows"))
    return per_day.agg(
        F.max("source_date").alias("newest_date"),
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.max_by("__rows", "source_date"), F.lit(0)).cast("bigint").alias("rows_newest"),
    ).select(F.lit(table_name).alias("table_name"), "newest_date", "days", "rows_newest")


def max_snapshot_date(tables: dict[str, DataFrame]) -> DataFrame:
    """Newest snapshot date, day count and newest-day rows of every table."""
    return _union([newest_dates(name, df) for name, df in tables.items()])


def max_snapshot_date_sql(names: tuple[str, ...] = SNAPSHOT_TABLES) -> str:
    """Reference SQL of ``max_snapshot_date`` over the named tables."""
    parts = [
        f"""SELECT '{n}' AS table_name, max(source_date) AS newest_date, count(DISTINCT source_date) AS days,
  (SELECT count(*) FROM {n} WHERE source_date = (SELECT max(source_date) FROM {n})) AS rows_newest FROM {n}"""
        for n in names
    ]
    return "\nUNION ALL\n".join(parts)


MAX_SNAPSHOT_DATE_SQL = max_snapshot_date_sql()


def missing_gameweeks(player_gameweek_stats: DataFrame) -> DataFrame:
    """Gameweeks with rows on an older day but none on the newest live day."""
    newest = player_gameweek_stats.select(F.max("source_date")).scalar()
    per_day = player_gameweek_stats.groupBy("event_id", "source_date").agg(F.count(F.lit(1)).alias("rows"))
    per_week = per_day.groupBy("event_id").agg(
        F.max("source_date").alias("last_date"), F.max_by("rows", "source_date").alias("last_rows")
    )
    return per_week.where(F.col("last_date") < newest).select(
        F.col("event_id").alias("gameweek_id"), "last_date", "last_rows"
    )


MISSING_GAMEWEEKS_SQL = """
WITH d AS (SELECT event_id, source_date, count(*) AS n FROM player_gameweek_stats GROUP BY ALL),
w AS (SELECT event_id, max(source_date) AS last_date, arg_max(n, source_date) AS last_rows FROM d GROUP BY event_id)
SELECT event_id AS gameweek_id, last_date, last_rows FROM w
WHERE last_date < (SELECT max(source_date) FROM player_gameweek_stats)
"""

#: Tables the volume monitor watches.
VOLUME_TABLES = (
    "fixture_snapshots",
    "player_snapshots",
    "team_snapshots",
    "gameweek_snapshots",
    "player_gameweek_stats",
    "player_point_items",
)


#: Writes nulls and whole timestamps, so that different rows have different texts.
_EXACT_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def daily_volume(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct ids and exact repeats of one table per day.

    Whole rows are told apart by a 16-byte digest of all their values, and only
    the day and the digest of each are shuffled.  Ids are counted by a read of
    their own, where a day's rows of one id collapse before the shuffle.
    """
    row = F.to_json(F.struct(*df.columns), _EXACT_JSON)
    ids = df.groupBy("source_date", "id").agg(F.count(F.lit(1)).alias("__rows"))
    distinct_rows = df.select("source_date", F.unhex(F.md5(row)).alias("__row")).distinct()
    # Each side lacks the other's columns and is null there, which sums and counts pass over.
    per_day = ids.unionByName(distinct_rows, allowMissingColumns=True).groupBy("source_date").agg(
        F.sum("__rows").alias("row_count"),
        F.count("id").alias("distinct_ids"),
        F.count("__row").alias("__distinct_rows"),
    )
    return per_day.select(
        F.lit(table_name).alias("table_name"),
        "source_date",
        "row_count",
        "distinct_ids",
        (F.col("row_count") - F.col("__distinct_rows")).alias("exact_repeats"),
    )


def snapshot_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Daily volume per table with the change against the table's previous day."""
    volumes = _union([daily_volume(name, df) for name, df in tables.items()])
    # One row per table and day: the window's groups are tiny.
    previous = F.lag("row_count").over(Window.partitionBy("table_name").orderBy("source_date"))
    return volumes.withColumn(
        "change_pct", F.lit(100.0) * (F.col("row_count") - previous) / previous
    )


def snapshot_row_counts_sql(names: tuple[str, ...] = VOLUME_TABLES) -> str:
    parts = [
        f"""SELECT '{n}' AS table_name, a.source_date, a.row_count, a.distinct_ids, a.row_count - b.d AS exact_repeats
FROM (SELECT source_date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM {n} GROUP BY 1) a
JOIN (SELECT source_date, count(*) AS d FROM (SELECT DISTINCT * FROM {n}) GROUP BY 1) b USING (source_date)"""
        for n in names
    ]
    union = "\nUNION ALL\n".join(parts)
    return f"""WITH v AS ({union})
SELECT *, 100.0 * (row_count - lag(row_count) OVER w) / lag(row_count) OVER w AS change_pct
FROM v WINDOW w AS (PARTITION BY table_name ORDER BY source_date)"""


SNAPSHOT_ROW_COUNTS_SQL = snapshot_row_counts_sql()


def orphan_references(
    fixture_snapshots: DataFrame,
    player_snapshots: DataFrame,
    team_snapshots: DataFrame,
    player_point_items: DataFrame,
) -> DataFrame:
    """References on each table's newest day that match no player, team or fixture.

    Each check first counts references per id (a partial aggregate, so a
    hot player's many rows collapse before the shuffle), then anti-joins
    the distinct ids against the referenced table's newest ids.
    """
    fixtures = latest_snapshot(fixture_snapshots)
    players = latest_snapshot(player_snapshots)
    teams = latest_snapshot(team_snapshots).select(F.col("id").alias("ref")).distinct()
    items = latest_snapshot(player_point_items)
    player_ids = players.select(F.col("id").alias("ref")).distinct()
    fixture_ids = fixtures.select(F.col("id").alias("ref")).distinct()

    checks = [
        ("fixture_team", fixtures.select(F.explode(F.array("team_h", "team_a")).alias("ref")), teams),
        ("fixture_player", fixture_stat_entries(fixture_snapshots).select(F.col("player_id").alias("ref")), player_ids),
        ("item_player", items.select(F.col("id").alias("ref")), player_ids),
        ("item_fixture", items.select(F.col("fixture").alias("ref")), fixture_ids),
        ("player_team", players.select(F.col("team").alias("ref")), teams),
    ]
    found = [
        refs.where(F.col("ref").isNotNull())
        .groupBy("ref")
        .agg(F.count(F.lit(1)).alias("references"))
        .join(targets, "ref", "left_anti")
        .select(F.lit(name).alias("check_name"), F.col("ref").alias("missing_id"), "references")
        for name, refs, targets in checks
    ]
    return _union(found)


ORPHAN_REFERENCES_SQL = """
WITH f AS (SELECT * FROM fixture_snapshots WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots)),
p AS (SELECT * FROM player_snapshots WHERE source_date = (SELECT max(source_date) FROM player_snapshots)),
t AS (SELECT * FROM team_snapshots WHERE source_date = (SELECT max(source_date) FROM team_snapshots)),
i AS (SELECT * FROM player_point_items WHERE source_date = (SELECT max(source_date) FROM player_point_items)),
items AS (SELECT unnest(stats) AS item FROM f),
entries AS (SELECT unnest(item.h) AS e FROM items UNION ALL SELECT unnest(item.a) FROM items),
refs AS (
  SELECT 'fixture_team' AS check_name, team_h AS ref FROM f WHERE team_h NOT IN (SELECT id FROM t)
  UNION ALL SELECT 'fixture_team', team_a FROM f WHERE team_a NOT IN (SELECT id FROM t)
  UNION ALL SELECT 'fixture_player', e.element FROM entries WHERE e.element NOT IN (SELECT id FROM p)
  UNION ALL SELECT 'item_player', id FROM i WHERE id NOT IN (SELECT id FROM p)
  UNION ALL SELECT 'item_fixture', fixture FROM i WHERE fixture IS NOT NULL AND fixture NOT IN (SELECT id FROM f)
  UNION ALL SELECT 'player_team', team FROM p WHERE team IS NOT NULL AND team NOT IN (SELECT id FROM t))
SELECT check_name, ref AS missing_id, count(*) AS references FROM refs WHERE ref IS NOT NULL GROUP BY ALL
"""


def total_players_growth(total_players_daily: DataFrame) -> DataFrame:
    """Day-over-day growth of the entrant count (one row per day, so one small window)."""
    by_day = Window.orderBy("source_date")
    previous_date = F.lag("source_date").over(by_day)
    added = F.col("total_players") - F.lag("total_players").over(by_day)
    rows = total_players_daily.select(
        "source_date", "total_players", previous_date.alias("previous_date"), added.alias("added")
    )
    return rows.withColumn("per_day", F.col("added") / F.datediff("source_date", "previous_date"))


TOTAL_PLAYERS_GROWTH_SQL = """
WITH r AS (SELECT source_date, total_players, lag(source_date) OVER (ORDER BY source_date) AS previous_date,
             total_players - lag(total_players) OVER (ORDER BY source_date) AS added FROM total_players_daily)
SELECT *, added / (source_date - previous_date) AS per_day FROM r
"""

# --------------------------------------------------------------------------
# Entry points


def max_snapshot_date_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_snapshot_date({n: load(spark, tables_dir, n) for n in SNAPSHOT_TABLES})


def missing_gameweeks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_gameweeks(load(spark, tables_dir, "player_gameweek_stats"))


def snapshot_row_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_row_counts({n: load(spark, tables_dir, n) for n in VOLUME_TABLES})


def orphan_references_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_references(
        load(spark, tables_dir, "fixture_snapshots"),
        load(spark, tables_dir, "player_snapshots"),
        load(spark, tables_dir, "team_snapshots"),
        load(spark, tables_dir, "player_point_items"),
    )


def total_players_growth_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_players_growth(load(spark, tables_dir, "total_players_daily"))
