"""Unnesting of nested feed records.

Fixture stats are two levels deep: a fixture has ``stats`` items, one per
identifier, each with home (``h``) and away (``a``) entry lists.  The long
table has one row per fixture, item and side entry.  Both sides are tagged
and concatenated before a single explode, so the fixture rows are read and
exploded once rather than once per side.  Null and empty lists give no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ENTRY_TYPE = "array<struct<side: string, player_id: bigint, value: bigint>>"


def _tagged(entries: Column, side: str) -> Column:
    tagged = F.transform(
        entries,
        lambda e: F.struct(
            F.lit(side).alias("side"),
            e["element"].cast("bigint").alias("player_id"),
            e["value"].cast("bigint").alias("value"),
        ),
    )
    return F.coalesce(tagged, F.array().cast(_ENTRY_TYPE))


def side_entries(
    fixtures: DataFrame,
    carry: Sequence[Column | str] = (),
    stats_col: str = "stats",
    home_team_col: str = "team_h",
    away_team_col: str = "team_a",
) -> DataFrame:
    """One row per fixture row, stats item and side entry.

    Output: the ``carry`` columns, then ``side`` ('h' or 'a'), ``team_id``
    (home team for 'h', away team for 'a'), ``identifier``, ``player_id`` and
    ``value``.  Repeated fixture rows and repeated entries stay repeated.
    """
    carry = [F.col(c) if isinstance(c, str) else c for c in carry]
    items = fixtures.select(
        *carry,
        F.col(home_team_col).alias("__home"),
        F.col(away_team_col).alias("__away"),
        F.explode(stats_col).alias("__item"),
    )
    entries = items.select(
        *[F.col(c) for c in items.columns if not c.startswith("__")],
        F.col("__home"),
        F.col("__away"),
        F.col("__item.identifier").alias("identifier"),
        F.explode(F.concat(_tagged(F.col("__item.h"), "h"), _tagged(F.col("__item.a"), "a"))).alias("__entry"),
    )
    keep = [c for c in entries.columns if not c.startswith("__") and c != "identifier"]
    return entries.select(
        *keep,
        F.col("__entry.side").alias("side"),
        F.when(F.col("__entry.side") == "h", F.col("__home")).otherwise(F.col("__away")).alias("team_id"),
        "identifier",
        F.col("__entry.player_id").alias("player_id"),
        F.col("__entry.value").alias("value"),
    )
