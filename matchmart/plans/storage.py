"""Storage jobs: landing, staged round trips, registration, views and the stored fact.

Each ``*_from_tables`` entry point works in a fresh folder under the
session's work root (``spark.checkpoint.dir`` on a cluster), writes, and
returns what a reader then sees: the rows read back, or counts taken
through the registered names.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions import capture_date
from matchmart.plans import mart
from matchmart.schemas import LIVE_STATS_FIELDS
from matchmart.session import new_run_dir, work_root
from matchmart.sources import catalog, staging_io
from matchmart.tables import SNAPSHOT_TABLES, load

# Timestamps are written with their offset and microseconds, so a reader in
# any session time zone gets the same instants back.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# --------------------------------------------------------------------------
# Landing


LANDED_COLUMNS = (
    "response_id",
    "source_name",
    "source_url",
    "source_parameters",
    "source_datetime",
    "response_code",
    "response_headers",
    "body",
    "landed_at",
)


def in_partitions_of(rows: DataFrame) -> Column:
    """Whether a landed row lies in a feed and on a capture day that ``rows`` have.

    Both are partition columns of the landing table, so a filter by this reads no other folders.
    """
    # Feeds and capture days of one batch: a short list.
    keys = rows.select("source_name", "source_date").distinct().collect()
    conditions = []
    for i, name in enumerate(("source_name", "source_date")):
        values = sorted({key[i] for key in keys if key[i] is not None})
        conditions.append(F.col(name).isin(values) | F.col(name).isNull())
    return conditions[0] & conditions[1]


def land_responses(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Append a batch of captured responses to the landing table at ``root``.

    Idempotent: responses whose id is already landed for their feed and
    capture day, and repeats inside the batch, are skipped, so replaying a
    batch changes nothing.  Landed rows are never rewritten.  The table is
    partitioned by feed and capture day.  ``batch`` is read more than once and
    must give the same rows each time.  Returns the ids this call appended.
    """
    work_root(spark)
    rows = batch.withColumn("source_date", capture_date(F.col("source_datetime")))
    ids = rows.groupBy(F.col("response_id").alias("new_id")).agg(F.count(F.lit(1)).alias("copies"))
    if staging_io.path_exists(spark, root):
        landed = spark.read.parquet(root).where(in_partitions_of(rows)).select("response_id")
        ids = ids.join(landed, F.col("new_id").eqNullSafe(F.col("response_id")), "left_anti")
    # Only the ids are fixed before the write; bodies are written once, and only repeated ones are shuffled.
    ids = ids.checkpoint(eager=True)
    if not ids.isEmpty():
        same = F.col("response_id").eqNullSafe(F.col("new_id"))
        once = rows.join(ids.where("copies = 1"), same, "left_semi")
        repeated = rows.join(ids.where("copies > 1"), same, "left_semi").dropDuplicates(["response_id"])
        once.unionByName(repeated).write.mode("append").partitionBy("source_name", "source_date").parquet(root)
    return ids.select(F.col("new_id").alias("response_id"))


def land_raw_responses_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the landing table's rows in arrival-day batches, replaying every batch once."""
    work_root(spark)
    raw = load(spark, tables_dir, "raw_responses")
    root = new_run_dir(spark, "landing")
    arrival_day = F.to_date(F.col("landed_at"))
    # The batch keys are arrival days: one value per day.
    days = sorted(r[0] for r in raw.select(arrival_day).distinct().collect() if r[0] is not None)
    for day in days:
        batch = raw.where(arrival_day == F.lit(day))
        land_responses(spark, batch, root)
        land_responses(spark, batch, root)
    late = raw.where(arrival_day.isNull())
    land_responses(spark, late, root)
    return spark.read.parquet(root).select(*LANDED_COLUMNS, "source_date")


LANDED_RESPONSES_SQL = f"""
SELECT DISTINCT {', '.join(LANDED_COLUMNS)}, CAST(source_datetime AS DATE) AS source_date FROM raw_responses
"""

# --------------------------------------------------------------------------
# Staged round trips

WRITTEN_FIXTURE_COLUMNS = (
    "id",
    "source_date",
    "event",
    "kickoff_time",
    "team_h",
    "team_a",
    "team_h_score",
    "team_a_score",
    "stats",
)


def fixtures_jsonl_round_trip(spark: SparkSession, fixtures: DataFrame, root: str) -> DataFrame:
    """Write fixtures as JSON lines under ``source_date`` folders and read them back."""
    (
        fixtures.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", False)
        .option("timestampFormat", _TIMESTAMP_FORMAT)
        .partitionBy("source_date")
        .json(root)
    )
    schema = fixtures.schema
    back = spark.read.schema(schema).option("timestampFormat", _TIMESTAMP_FORMAT).json(root)
    return back.select(*WRITTEN_FIXTURE_COLUMNS)


def write_staging_jsonl_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixtures_jsonl_round_trip(spark, load(spark, tables_dir, "fixture_snapshots"), new_run_dir(spark, "jsonl"))


WRITE_STAGING_JSONL_SQL = f"SELECT {', '.join(WRITTEN_FIXTURE_COLUMNS)} FROM fixture_snapshots"

_FRACTIONS = ("influence", "creativity", "threat", "ict_index", "expected_goals", "expected_assists",
              "expected_goal_involvements", "expected_goals_conceded")


def live_stats_csv_round_trip(spark: SparkSession, stats: DataFrame, root: str) -> DataFrame:
    """Write live stats as headed CSV under ``event_id``/``source_date`` folders and read them back typed."""
    columns = ["id", *LIVE_STATS_FIELDS]
    staging_io.write_csv(stats, root, columns, ["event_id", "source_date"])
    types = dict(stats.dtypes)
    schema = ", ".join(
        [f"{c} {'double' if c in _FRACTIONS else types[c]}" for c in columns] + ["event_id bigint", "source_date date"]
    )
    return staging_io.read_csv(spark, root, schema)


def write_staging_csv_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    back = live_stats_csv_round_trip(spark, load(spark, tables_dir, "player_gameweek_stats"), new_run_dir(spark, "csv"))
    return back.select(
        "id", "source_date", "event_id", "minutes", "bps", "influence", "expected_goals", "total_points", "in_dreamteam"
    )


WRITE_STAGING_CSV_SQL = """
SELECT id, source_date, event_id, minutes, bps, TRY_CAST(trim(influence) AS DOUBLE) AS influence,
  TRY_CAST(trim(expected_goals) AS DOUBLE) AS expected_goals, total_points, in_dreamteam
FROM player_gameweek_stats
"""


def rewrite_day(spark: SparkSession, root: str, rows: DataFrame, day: dt.date) -> None:
    """Replace the ``source_date = day`` partition of the table at ``root`` with ``rows``.

    Other days are untouched (dynamic partition overwrite).  An empty
    ``rows`` still empties the day.
    """
    relabelled = rows.withColumn("source_date", F.lit(day))
    relabelled = relabelled.checkpoint(eager=True)
    if relabelled.isEmpty():
        staging_io.clear_partitions(spark, root, [{"source_date": day.isoformat()}], "parquet")
        return
    relabelled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_date").parquet(root)


SNAPSHOT_OVERWRITE_COLUMNS = ("id", "source_date", "first_name", "second_name", "team", "now_cost")


def snapshot_overwrite(spark: SparkSession, players: DataFrame, root: str, day: dt.date) -> DataFrame:
    """Store the players table, rerun day ``day`` with the newest day's rows, and read the table back."""
    work_root(spark)
    table = players.select(*SNAPSHOT_OVERWRITE_COLUMNS)
    table.write.mode("overwrite").partitionBy("source_date").parquet(root)
    newest = table.where(F.col("source_date") == table.select(F.max("source_date")).scalar())
    rewrite_day(spark, root, newest.drop("source_date"), day)
    return spark.read.parquet(root).select(*SNAPSHOT_OVERWRITE_COLUMNS)


def snapshot_overwrite_from_tables(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """``day`` defaults to the earliest stored day, so an existing day is replaced."""
    players = load(spark, tables_dir, "player_snapshots")
    if day is None:
        day = players.agg(F.min("source_date")).first()[0] or dt.date.today()
    return snapshot_overwrite(spark, players, new_run_dir(spark, "snapshot_overwrite"), day)


SNAPSHOT_OVERWRITE_SQL = """
WITH x AS (SELECT min(source_date) AS d FROM player_snapshots)
SELECT id, source_date, first_name, second_name, team, now_cost FROM player_snapshots
WHERE source_date <> (SELECT d FROM x)
UNION ALL
SELECT id, (SELECT d FROM x), first_name, second_name, team, now_cost FROM player_snapshots
WHERE source_date = (SELECT max(source_date) FROM player_snapshots)
"""


def scalar_series_round_trip(spark: SparkSession, series: DataFrame, root: str) -> DataFrame:
    """Write one bare number per ``source_date`` folder and read the typed series back."""
    staging_io.write_scalar_series(series, "total_players", root, ["source_date"])
    back = staging_io.read_scalar_series(spark, root, "total_players bigint, source_date date")
    return back.select("source_date", "total_players")


def scalar_series_scan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scalar_series_round_trip(spark, load(spark, tables_dir, "total_players_daily"), new_run_dir(spark, "series"))


SCALAR_SERIES_SCAN_SQL = "SELECT source_date, total_players FROM total_players_daily"

# --------------------------------------------------------------------------
# Registration, views and the stored fact


def _run_database(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_run_dir(spark, name)
    database = f"{name}_{uuid.uuid4().hex[:12]}"
    catalog.ensure_database(spark, database, f"{root}/_database")
    return database, root


def stage_snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, database: str) -> None:
    """Write each table partitioned by ``source_date`` under ``root`` and register it by name."""
    for name, df in tables.items():
        location = f"{root}/{name}"
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_date").parquet(location)
        catalog.register_table(spark, f"{database}.{name}", location)


def registered_day_counts(spark: SparkSession, database: str, names: tuple[str, ...]) -> DataFrame:
    """Rows per table and day, counted through the registered names."""
    counts = [
        spark.table(f"{database}.{n}")
        .groupBy("source_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "source_date", "row_count")
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def register_staging_tables_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, root = _run_database(spark, "staging")
    stage_snapshot_tables(spark, {n: load(spark, tables_dir, n) for n in SNAPSHOT_TABLES}, root, database)
    return registered_day_counts(spark, database, SNAPSHOT_TABLES)


REGISTER_STAGING_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, source_date, count(*) AS row_count FROM {n} GROUP BY source_date"
    for n in SNAPSHOT_TABLES
)

#: The dimension views as SQL over the registered snapshot tables.
DIMENSION_VIEWS = {
    "dim_player": ("player_snapshots", "SELECT id AS player_id, first_name, second_name AS last_name"),
    "dim_team": ("team_snapshots", "SELECT id AS team_id, name AS team_name, short_name"),
    "dim_gameweek": ("gameweek_snapshots", "SELECT id AS gameweek_id, name, deadline_time"),
    "dim_fixture": (
        "fixture_snapshots",
        "SELECT id AS fixture_id, event AS gameweek_id, team_h AS home_team_id, team_a AS away_team_id, kickoff_time",
    ),
}


def dimension_view_sql(database: str, view: str) -> str:
    table, projection = DIMENSION_VIEWS[view]
    source = f"{catalog.quote(database)}.{catalog.quote(table)}"
    return f"{projection} FROM {source} WHERE source_date = (SELECT max(source_date) FROM {source})"


def publish_dimension_views(spark: SparkSession, database: str) -> None:
    """Create or replace the four dimension views over the registered snapshot tables."""
    for view in DIMENSION_VIEWS:
        catalog.publish_view(spark, f"{database}.{view}", dimension_view_sql(database, view))


def view_row_counts(spark: SparkSession, database: str) -> DataFrame:
    counts = [
        spark.table(f"{database}.{v}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
        for v in DIMENSION_VIEWS
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def publish_dimension_views_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, root = _run_database(spark, "mart")
    tables = {t: load(spark, tables_dir, t) for t, _ in DIMENSION_VIEWS.values()}
    stage_snapshot_tables(spark, tables, root, database)
    publish_dimension_views(spark, database)
    return view_row_counts(spark, database)


PUBLISH_DIMENSION_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{v}' AS view_name, count(*) AS row_count FROM ({sql})"
    for v, sql in (
        ("dim_player", mart.PLAYER_DIMENSION_SQL),
        ("dim_team", mart.TEAM_DIMENSION_SQL),
        ("dim_gameweek", mart.GAMEWEEK_DIMENSION_SQL),
        ("dim_fixture", mart.FIXTURE_DIMENSION_SQL),
    )
)

FACT_TABLE_NAME = "fct_player_fixture"


def materialize_fact(spark: SparkSession, fact: DataFrame, database: str, root: str) -> DataFrame:
    """Store the fact under ``database.fct_player_fixture`` rebuilt in full; return the stored table."""
    name = f"{database}.{FACT_TABLE_NAME}"
    catalog.replace_table(fact, name, f"{root}/{FACT_TABLE_NAME}")
    return spark.table(name)


def materialize_fact_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, root = _run_database(spark, "mart")
    fact = mart.fct_player_fixture_from_tables(spark, tables_dir)
    # Built twice: the second build must replace the first completely.
    materialize_fact(spark, fact, database, root)
    stored = materialize_fact(spark, fact, database, root)
    return stored.select("player_id", "team_id", "fixture_id", "gameweek_id", "minutes", "bonus_points_system", "expected_goals")


MATERIALIZE_FACT_TABLE_SQL = f"""
SELECT player_id, team_id, fixture_id, gameweek_id, minutes, bonus_points_system, expected_goals
FROM ({mart.PLAYER_FIXTURE_FACT_SQL})
"""
