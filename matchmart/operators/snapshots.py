"""Snapshot selection.

Every staged table holds one full copy of the feed per ``source_date``.
Models read the newest copy: the rows whose date equals the **table-wide**
greatest date.  The date is a scalar subquery rather than a value collected
to the driver, so a view built on ``latest_snapshot`` follows new days
without being recreated.  On date-partitioned storage the filter prunes
partitions; on other storage only the date column is read by the subquery.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def max_snapshot_date(df: DataFrame, date_col: str = "source_date") -> DataFrame:
    """One row: the greatest date (null for an empty table)."""
    return df.agg(F.max(date_col).alias(date_col))


def latest_snapshot(df: DataFrame, date_col: str = "source_date") -> DataFrame:
    """Rows of the newest snapshot; nothing when the table is empty."""
    newest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == newest)


def newest_partition_day(spark: SparkSession, table: str, date_col: str = "source_date") -> date | None:
    """Newest day of a partitioned table that has rows, from its list of partitions.

    Only partitions of the newest day, and of days after it that are empty, are opened.
    """
    folders = [row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    days = {date.fromisoformat(part.removeprefix(f"{date_col}=")) for folder in folders for part in folder.split("/") if part.startswith(f"{date_col}=")}
    rows = spark.table(table)
    return next((day for day in sorted(days, reverse=True) if not rows.where(F.col(date_col) == F.lit(day)).isEmpty()), None)


def latest_snapshot_per(df: DataFrame, keys: Sequence[str], date_col: str = "source_date", few_groups: bool = False) -> DataFrame:
    """Rows whose date is the greatest date among rows with the same ``keys``.

    A group missing from the newest day falls back to its own newest day.
    The newest date per group is a small aggregate (one row per group),
    joined back on the keys.  ``few_groups`` says that the number of groups is
    bounded whatever the size of the data; they are then broadcast, so the rows
    are not shuffled onto a few keys.
    """
    newest = df.groupBy(*keys).agg(F.max(date_col).alias("__newest"))
    newest = F.broadcast(newest) if few_groups else newest
    return df.join(newest, list(keys)).where(F.col(date_col) == F.col("__newest")).drop("__newest")
