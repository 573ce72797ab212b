"""Planning a squad: transfer suggestions, captains for coming gameweeks and the best squad for a budget.

Every job reads the newest day of each of its tables.  Players compete over
the whole table, so none of the jobs compares players pairwise: each first
reduces them to the few that can still win at their price.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.ranking import rank_in_large_groups, top_k_per_group
from matchmart.operators.snapshots import latest_snapshot
from matchmart.tables import load

#: Hash slices that the players of one position and price are ranked in first.
SALT_BUCKETS = 32

#: Players of each position (goalkeepers, defenders, midfielders, forwards) in a squad.
SQUAD = {1: 2, 2: 5, 3: 5, 4: 3}
BUDGET = 1000


def season_points(player_gameweek_stats: DataFrame) -> DataFrame:
    """Total points of every player on the newest live day: (id, season_points)."""
    rows = latest_snapshot(player_gameweek_stats).distinct()
    return rows.groupBy("id").agg(F.coalesce(F.sum("total_points"), F.lit(0)).cast("bigint").alias("season_points"))


def priced_players(player_snapshots: DataFrame, player_gameweek_stats: DataFrame) -> DataFrame:
    """Players with a position and a price: (id, element_type, now_cost, season_points)."""
    players = latest_snapshot(player_snapshots).where("element_type IS NOT NULL AND now_cost IS NOT NULL")
    players = players.select("id", "element_type", "now_cost").distinct()
    joined = players.join(season_points(player_gameweek_stats), "id", "left")
    return joined.withColumn("season_points", F.coalesce("season_points", F.lit(0)))


def _best_first() -> list:
    return [F.desc("season_points"), F.asc("id")]


def transfer_targets(player_snapshots: DataFrame, player_gameweek_stats: DataFrame, k: int = 5) -> DataFrame:
    """For every player the ``k`` best players of the position who cost no more and have more points.

    The best players up to a price are the same for everyone at that price, so
    they are listed once per position and price, from the ``k`` best of every
    price, and joined with the players; those with no more points than the
    player then go.
    """
    players = priced_players(player_snapshots, player_gameweek_stats)
    best = top_k_per_group(players, ["element_type", "now_cost"], _best_first(), k, salt_buckets=SALT_BUCKETS, salt_cols=["id"])

    def up_to_each_price(rows: pd.DataFrame) -> pd.DataFrame:
        leaders, out = [], []
        for price, here in rows.groupby("now_cost"):  # in order of price
            own = zip(-here["season_points"], here["now_cost"], here["id"], strict=True)
            leaders = heapq.nsmallest(k, [*leaders, *own])
            out += [(here["element_type"].iloc[0], price, rank, player, cost, -points) for rank, (points, cost, player) in enumerate(leaders, 1)]
        return pd.DataFrame(out, columns=["element_type", "now_cost", "rank", "target_id", "target_cost", "target_points"])

    # A group holds k rows for each price of a position.
    targets = best.groupBy("element_type").applyInPandas(
        up_to_each_price, "element_type long, now_cost long, rank long, target_id long, target_cost long, target_points long"
    )
    return (
        players.join(targets, ["element_type", "now_cost"])
        .where("target_points > season_points")
        .select(
            F.col("id").alias("player_id"),
            "rank",
            "target_id",
            (F.col("target_points") - F.col("season_points")).alias("points_gain"),
            (F.col("now_cost") - F.col("target_cost")).alias("cost_saved"),
        )
    )


_PRICED_PLAYERS_SQL = """
s AS (SELECT id, coalesce(sum(total_points), 0) AS season_points FROM (
        SELECT DISTINCT * FROM player_gameweek_stats WHERE source_date = (SELECT max(source_date) FROM player_gameweek_stats))
      GROUP BY id),
p AS (SELECT DISTINCT id, element_type, now_cost, coalesce(season_points, 0) AS season_points
      FROM player_snapshots LEFT JOIN s USING (id)
      WHERE source_date = (SELECT max(source_date) FROM player_snapshots) AND element_type IS NOT NULL AND now_cost IS NOT NULL)
"""

TRANSFER_TARGETS_SQL = f"""
WITH {_PRICED_PLAYERS_SQL}
SELECT p.id AS player_id,
  row_number() OVER (PARTITION BY p.id ORDER BY t.season_points DESC, t.now_cost, t.id) AS rank,
  t.id AS target_id, t.season_points - p.season_points AS points_gain, p.now_cost - t.now_cost AS cost_saved
FROM p JOIN p t ON t.element_type = p.element_type AND t.now_cost <= p.now_cost AND t.season_points > p.season_points
QUALIFY rank <= 5
"""


def captaincy_candidates(
    player_gameweek_stats: DataFrame, player_snapshots: DataFrame, fixture_snapshots: DataFrame, gameweeks: int = 5
) -> DataFrame:
    """Players of every coming gameweek, ranked by recent points over the difficulty of their fixtures.

    Recent points are those of the last ``gameweeks`` gameweeks with live data.
    A player with two fixtures in a gameweek scores for both.
    """
    stats = latest_snapshot(player_gameweek_stats)
    recent = stats.where(F.col("event_id") > stats.select(F.max("event_id")).scalar() - gameweeks).distinct()
    form = recent.groupBy("id").agg(F.sum("total_points").alias("form_points"))
    players = latest_snapshot(player_snapshots).select("id", "team").distinct().join(form, "id", "left")

    coming = latest_snapshot(fixture_snapshots).where("NOT finished AND event IS NOT NULL").distinct()
    sides = F.array(*[F.struct(F.col(side).alias("team"), F.col(f"{side}_difficulty").alias("difficulty")) for side in ("team_h", "team_a")])
    coming = coming.select(F.col("event").alias("gameweek_id"), F.inline(sides)).where("difficulty >= 1")

    points = F.coalesce("form_points", F.lit(0)).cast("bigint")
    scored = (
        coming.join(players, "team")
        .groupBy("gameweek_id", F.col("id").alias("player_id"))
        .agg(
            F.max(points).alias("form_points"),
            F.count(F.lit(1)).alias("fixtures"),
            F.round(F.sum(points / F.col("difficulty")), 6).alias("score"),
        )
    )
    ranked = rank_in_large_groups(scored, "gameweek_id", [F.desc("score"), F.asc("player_id")])
    return ranked.select("gameweek_id", "player_id", "rank", "form_points", "fixtures", "score")


CAPTAINCY_CANDIDATES_SQL = """
WITH s AS (SELECT DISTINCT * FROM player_gameweek_stats WHERE source_date = (SELECT max(source_date) FROM player_gameweek_stats)),
f AS (SELECT id, sum(total_points) AS points FROM s WHERE event_id >= (SELECT max(event_id) - 4 FROM s) GROUP BY id),
p AS (SELECT DISTINCT id, team, CAST(coalesce(points, 0) AS BIGINT) AS points FROM player_snapshots LEFT JOIN f USING (id)
      WHERE source_date = (SELECT max(source_date) FROM player_snapshots)),
x AS (SELECT DISTINCT * FROM fixture_snapshots
      WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots) AND NOT finished AND event IS NOT NULL),
d AS (SELECT event, team_h AS team, team_h_difficulty AS difficulty FROM x
      UNION ALL SELECT event, team_a, team_a_difficulty FROM x),
c AS (SELECT event AS gameweek_id, p.id AS player_id, max(points) AS form_points, count(*) AS fixtures,
        round(sum(points / difficulty), 6) AS score
      FROM d JOIN p USING (team) WHERE difficulty >= 1 GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY gameweek_id ORDER BY score DESC, player_id) AS rank FROM c
"""


def choose_squad(players: pd.DataFrame, squad: dict[int, int] = SQUAD, budget: int = BUDGET) -> pd.DataFrame:
    """The rows of a squad with the most points that ``budget`` buys; no rows if none can be bought.

    ``best[b]`` is the most points of the places filled so far for at most
    ``b``.  The places of a position are filled player by player, each taken at
    most once, and the marks of who was taken lead back to the squad.
    """
    # Prices count from the lowest one, if that is negative.
    base = min(0, int(players["now_cost"].min())) if len(players) else 0
    room = budget - base * sum(squad.values())
    best, steps = np.zeros(room + 1), []
    for kind, places in squad.items():
        filled = [best, *np.full((places, room + 1), -np.inf)]
        for row in players[players["element_type"] == kind].itertuples():
            cost = row.now_cost - base
            if cost > room:
                continue
            taken = np.zeros((places + 1, room + 1), bool)
            for n in range(places, 0, -1):
                offer = np.full(room + 1, -np.inf)
                offer[cost:] = filled[n - 1][: room + 1 - cost] + row.season_points
                taken[n] = offer > filled[n]
                filled[n] = np.maximum(offer, filled[n])
            steps.append((kind, row.Index, cost, taken))
        best = filled[places]
    chosen, missing = [], dict(squad)
    if best[room] > -np.inf:
        for kind, index, cost, taken in reversed(steps):
            if taken[missing[kind]][room]:
                chosen.append(index)
                missing[kind] -= 1
                room -= cost
    return players.loc[chosen]


def best_squad(player_snapshots: DataFrame, player_gameweek_stats: DataFrame) -> DataFrame:
    """The squad of 15 with the most season points within the budget.

    No squad needs more players of one position and price than it has places
    for the position, so only the best of each reach the search: their number
    is bounded by the prices within the budget, however many players there are.
    """
    players = priced_players(player_snapshots, player_gameweek_stats)
    players = players.where(F.col("element_type").isin(*SQUAD) & (F.col("now_cost") <= BUDGET))
    most = max(SQUAD.values())
    able = top_k_per_group(players, ["element_type", "now_cost"], _best_first(), most, salt_buckets=SALT_BUCKETS, salt_cols=["id"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        squad = choose_squad(rows.reset_index(drop=True))
        return squad.rename(columns={"id": "player_id"}).drop(columns="rank").assign(squad_points=squad["season_points"].sum())

    return able.groupBy().applyInPandas(search, "player_id long, element_type long, now_cost long, season_points long, squad_points long")


def transfer_targets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfer_targets(load(spark, tables_dir, "player_snapshots"), load(spark, tables_dir, "player_gameweek_stats"))


def captaincy_candidates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captaincy_candidates(*(load(spark, tables_dir, name) for name in ("player_gameweek_stats", "player_snapshots", "fixture_snapshots")))


def best_squad_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_squad(load(spark, tables_dir, "player_snapshots"), load(spark, tables_dir, "player_gameweek_stats"))
