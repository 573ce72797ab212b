"""Approximate summaries with bounded memory per task.

* distinct players per day and gameweek: HyperLogLog++ (``approx_count_distinct``);
* bonus-point quantiles per position: Greenwald-Khanna (``percentile_approx``);
* heavy players: the frequent-items summary (``freqItems``, Karp et al.),
  which keeps at most ``1 / support`` counters per task and returns a
  superset of every id above the support; only those candidates -- a list
  whose length the support bounds -- are then counted exactly.

All three are partial aggregates: each task summarises its rows and only
the summaries cross the shuffle, so a hot player never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.snapshots import latest_snapshot
from matchmart.tables import load


def approx_distinct_players(player_point_items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players with scoring items, and exact rows, per day and gameweek."""
    return player_point_items.groupBy("source_date", F.col("event_id").alias("gameweek_id")).agg(
        F.approx_count_distinct(F.when(F.col("identifier").isNotNull(), F.col("id")), rsd).alias("players"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_bps_quantiles(
    player_gameweek_stats: DataFrame, player_snapshots: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of bonus-point scores per position on the newest live day.

    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    played = (
        latest_snapshot(player_gameweek_stats)
        .where((F.col("minutes") > 0) & F.col("bps").isNotNull())
        .distinct()
        .select("id", "bps")
    )
    positions = latest_snapshot(player_snapshots).select("id", "element_type").distinct()
    rows = played.join(positions, "id")
    quantiles = F.percentile_approx("bps", [0.5, 0.9, 0.99], accuracy)
    summary = rows.groupBy("element_type").agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
    return summary.select(
        "element_type",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_heavy_players(player_point_items: DataFrame, min_share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Players holding at least ``min_share`` of all scoring-item rows, with exact counts.

    ``support`` must not exceed ``min_share``; the frequent-items pass then
    cannot miss a heavy player.
    """
    ids = player_point_items.select("id")
    candidates = ids.freqItems(["id"], support).select(F.explode("id_freqItems").alias("id"))
    total = ids.select(F.count(F.lit(1))).scalar()
    # At most 1 / support candidates: a size bound known before the join.
    counted = ids.join(F.broadcast(candidates), "id").groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    share = F.lit(100.0) * F.col("rows") / total
    return counted.select(F.col("id").alias("player_id"), "rows", share.alias("share_est")).where(
        F.col("share_est") >= F.lit(100.0 * min_share)
    )


def approx_distinct_players_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_players(load(spark, tables_dir, "player_point_items"))


def approx_bps_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_bps_quantiles(load(spark, tables_dir, "player_gameweek_stats"), load(spark, tables_dir, "player_snapshots"))


def approx_heavy_players_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_players(load(spark, tables_dir, "player_point_items"))
