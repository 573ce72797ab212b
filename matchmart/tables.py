"""Loading the league tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``.  Snapshot tables carry a ``source_date`` column; every
day is a full copy of the feed, not a delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.session import document_reader

SNAPSHOT_TABLES = (
    "fixture_snapshots",
    "player_snapshots",
    "team_snapshots",
    "gameweek_snapshots",
    "total_players_daily",
    "player_gameweek_stats",
    "player_point_items",
)

SOURCE_TABLES = SNAPSHOT_TABLES + ("raw_responses", "feed_sources")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    spark = document_reader(spark) if name == "raw_responses" else spark
    return spark.read.parquet(table_path(tables_dir, name))
