"""Reports over the staged snapshots and the mart.

Each report is a DataFrame function over the staged tables (or the fact),
followed by an entry point that reads a tables folder.  They follow the
mart's conventions: "newest" means the table-wide greatest ``source_date``;
"exact repeats once" means whole repeated rows are collapsed first.

Ranking never moves a large group into one task: per-group ranks run over
windows whose groups are bounded by the season (a player's gameweeks, a
team's fixtures), large groups go through ``top_k_per_group`` with salted
slices, and whole-table orders use ``global_rank`` or ``orderBy().limit``
(which keeps only the top rows of every partition).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.functions import iso_utc_text, parse_fraction
from matchmart.operators.ranking import global_rank, rank_in_large_groups, top_k_per_group
from matchmart.operators.snapshots import latest_snapshot, latest_snapshot_per
from matchmart.plans.mart import (
    GAMEWEEK_DIMENSION_SQL,
    PLAYER_DIMENSION_SQL,
    PLAYER_FIXTURE_FACT_SQL,
    TEAM_DIMENSION_SQL,
    dim_gameweek,
    dim_player,
    dim_team,
    fixture_stat_entries,
    player_fixture_fact,
)
from matchmart.tables import load

# --------------------------------------------------------------------------
# Scoring items and reconciliation


def player_gameweek_points(player_point_items: DataFrame) -> DataFrame:
    """Points and scoring-item count per player, gameweek and fixture on the newest day."""
    items = latest_snapshot(player_point_items).where(F.col("fixture").isNotNull())
    return items.groupBy(
        F.col("id").alias("player_id"), F.col("event_id").alias("gameweek_id"), F.col("fixture").alias("fixture_id")
    ).agg(
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points"),
        F.count("identifier").alias("items"),
    )


PLAYER_GAMEWEEK_POINTS_SQL = """
SELECT id AS player_id, event_id AS gameweek_id, fixture AS fixture_id,
  coalesce(sum(points), 0) AS points, count(identifier) AS items
FROM player_point_items
WHERE source_date = (SELECT max(source_date) FROM player_point_items) AND fixture IS NOT NULL
GROUP BY ALL
"""


def points_reconciliation(player_gameweek_stats: DataFrame, player_point_items: DataFrame) -> DataFrame:
    """Player-gameweeks whose live total differs from the sum of their scoring items.

    Both tables are read at the newest day of the live stats.  Exact repeats
    count once on both sides.
    """
    newest = player_gameweek_stats.select(F.max("source_date")).scalar()
    stats = (
        player_gameweek_stats.where(F.col("source_date") == newest)
        .select("id", "event_id", "total_points")
        .distinct()
        .groupBy("id", "event_id")
        .agg(F.max("total_points").alias("stats_points"))
    )
    items = (
        player_point_items.where(F.col("source_date") == newest)
        .distinct()
        .groupBy("id", "event_id")
        .agg(F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("item_points"))
    )
    both = stats.join(items, ["id", "event_id"], "full_outer").select(
        F.col("id").alias("player_id"),
        F.col("event_id").alias("gameweek_id"),
        "stats_points",
        F.coalesce("item_points", F.lit(0)).cast("bigint").alias("item_points"),
    )
    return both.where(F.col("stats_points").isNull() | (F.col("stats_points") != F.col("item_points")))


POINTS_RECONCILIATION_SQL = """
WITH n AS (SELECT max(source_date) AS d FROM player_gameweek_stats),
s AS (
  SELECT id, event_id, max(total_points) AS stats_points
  FROM (SELECT DISTINCT id, event_id, total_points FROM player_gameweek_stats WHERE source_date = (SELECT d FROM n))
  GROUP BY ALL),
i AS (
  SELECT id, event_id, coalesce(sum(points), 0) AS item_points
  FROM (SELECT DISTINCT * FROM player_point_items WHERE source_date = (SELECT d FROM n))
  GROUP BY ALL)
SELECT coalesce(s.id, i.id) AS player_id, coalesce(s.event_id, i.event_id) AS gameweek_id,
  s.stats_points, coalesce(i.item_points, 0) AS item_points
FROM s FULL OUTER JOIN i ON s.id = i.id AND s.event_id = i.event_id
WHERE s.stats_points IS NULL OR s.stats_points <> coalesce(i.item_points, 0)
"""

_RECONCILED = ("goals_scored", "assists", "bonus")
_RECONCILED_NAMES = {"goals_scored": "goals", "assists": "assists", "bonus": "bonus"}


def fixture_live_reconciliation(fixture_snapshots: DataFrame, player_gameweek_stats: DataFrame) -> DataFrame:
    """Goals, assists and bonus per player-gameweek: fixtures feed versus live feed."""
    entries = fixture_stat_entries(fixture_snapshots).where(
        F.col("gameweek_id").isNotNull() & F.col("identifier").isin(*_RECONCILED)
    )
    from_fixtures = entries.groupBy("player_id", "gameweek_id").agg(
        *[
            F.sum(F.when(F.col("identifier") == ident, F.col("value"))).alias(f"fixture_{_RECONCILED_NAMES[ident]}")
            for ident in _RECONCILED
        ]
    )
    live = (
        latest_snapshot(player_gameweek_stats)
        .distinct()
        .groupBy(F.col("id").alias("player_id"), F.col("event_id").alias("gameweek_id"))
        .agg(*[F.sum(ident).alias(f"live_{_RECONCILED_NAMES[ident]}") for ident in _RECONCILED])
    )
    both = from_fixtures.join(live, ["player_id", "gameweek_id"], "full_outer")
    names = [f"{side}_{_RECONCILED_NAMES[i]}" for i in _RECONCILED for side in ("fixture", "live")]
    both = both.select("player_id", "gameweek_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])
    differs = None
    for ident in _RECONCILED:
        name = _RECONCILED_NAMES[ident]
        cond = F.col(f"fixture_{name}") != F.col(f"live_{name}")
        differs = cond if differs is None else differs | cond
    return both.where(differs)


FIXTURE_LIVE_RECONCILIATION_SQL = """
WITH f AS (SELECT * FROM fixture_snapshots WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots)),
items AS (SELECT *, unnest(stats) AS item FROM f),
sides AS (
  SELECT event, item.identifier AS identifier, unnest(item.h) AS entry FROM items
  UNION ALL
  SELECT event, item.identifier AS identifier, unnest(item.a) AS entry FROM items),
fx AS (
  SELECT entry.element AS player_id, event AS gameweek_id,
    sum(CASE WHEN identifier = 'goals_scored' THEN entry.value END) AS g,
    sum(CASE WHEN identifier = 'assists' THEN entry.value END) AS a,
    sum(CASE WHEN identifier = 'bonus' THEN entry.value END) AS b
  FROM sides WHERE event IS NOT NULL AND identifier IN ('goals_scored', 'assists', 'bonus')
  GROUP BY ALL),
lv AS (
  SELECT id AS player_id, event_id AS gameweek_id, sum(goals_scored) AS g, sum(assists) AS a, sum(bonus) AS b
  FROM (SELECT DISTINCT * FROM player_gameweek_stats
        WHERE source_date = (SELECT max(source_date) FROM player_gameweek_stats))
  GROUP BY ALL),
j AS (
  SELECT coalesce(fx.player_id, lv.player_id) AS player_id, coalesce(fx.gameweek_id, lv.gameweek_id) AS gameweek_id,
    coalesce(fx.g, 0) AS fixture_goals, coalesce(lv.g, 0) AS live_goals,
    coalesce(fx.a, 0) AS fixture_assists, coalesce(lv.a, 0) AS live_assists,
    coalesce(fx.b, 0) AS fixture_bonus, coalesce(lv.b, 0) AS live_bonus
  FROM fx FULL OUTER JOIN lv ON fx.player_id = lv.player_id AND fx.gameweek_id = lv.gameweek_id)
SELECT * FROM j
WHERE fixture_goals <> live_goals OR fixture_assists <> live_assists OR fixture_bonus <> live_bonus
"""

# --------------------------------------------------------------------------
# Changes between capture days


def _day_sequence(df: DataFrame) -> DataFrame:
    """Distinct capture days numbered in order (one row per day)."""
    days = df.select("source_date").distinct()
    return days.withColumn("day_seq", F.row_number().over(Window.orderBy("source_date")))


_CHANGE_FIELDS = ("event", "kickoff_time", "team_h_score", "team_a_score")


def fixture_snapshot_changes(fixture_snapshots: DataFrame) -> DataFrame:
    """Per fixture and pair of consecutive capture days, each changed field.

    A fixture present on only one day of a pair is reported as ``added`` or
    ``removed``.  Values are text: integers in decimal, kickoffs as ISO-8601
    UTC.  Each fixture-day is paired with the fixture on the next day by an
    equi-join on (fixture, day number), so no day is compared with more than
    its neighbour.
    """
    days = _day_sequence(fixture_snapshots)
    as_text = {
        "event": F.col("event").cast("string"),
        "kickoff_time": iso_utc_text(F.col("kickoff_time")),
        "team_h_score": F.col("team_h_score").cast("string"),
        "team_a_score": F.col("team_a_score").cast("string"),
    }
    rows = (
        fixture_snapshots.select("id", "source_date", *[as_text[f].alias(f) for f in _CHANGE_FIELDS])
        .distinct()
        .join(days, "source_date")
    )
    cur = rows.select(
        F.col("id"), F.col("day_seq"), F.col("source_date").alias("cur_date"), *[F.col(f).alias(f"new_{f}") for f in _CHANGE_FIELDS]
    ).withColumn("__cur", F.lit(True))
    prev = rows.select(
        F.col("id"),
        (F.col("day_seq") + 1).alias("day_seq"),
        F.col("source_date").alias("prev_date"),
        *[F.col(f).alias(f"old_{f}") for f in _CHANGE_FIELDS],
    ).withColumn("__prev", F.lit(True))
    pairs = cur.join(prev, ["id", "day_seq"], "full_outer")
    # Fill in the day that is missing on a one-sided pair, then drop pairs that
    # fall outside the day range (before the first or after the last day).
    pairs = (
        pairs.join(days.select("day_seq", F.col("source_date").alias("__cur_day")), "day_seq")
        .join(
            days.select((F.col("day_seq") + 1).alias("day_seq"), F.col("source_date").alias("__prev_day")),
            "day_seq",
        )
    )
    changes = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"old_{f}").alias("old_value"),
                    F.col(f"new_{f}").alias("new_value"),
                )
                for f in _CHANGE_FIELDS
            ]
        ),
        lambda c: ~c["old_value"].eqNullSafe(c["new_value"]),
    )
    one_sided = F.array(
        F.struct(
            F.when(F.col("__prev").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("field"),
            F.lit(None).cast("string").alias("old_value"),
            F.lit(None).cast("string").alias("new_value"),
        )
    )
    rows_out = pairs.select(
        F.col("id").alias("fixture_id"),
        F.col("__prev_day").alias("prev_date"),
        F.col("__cur_day").alias("cur_date"),
        F.explode(F.when(F.col("__cur").isNotNull() & F.col("__prev").isNotNull(), changes).otherwise(one_sided)).alias(
            "c"
        ),
    )
    return rows_out.select("fixture_id", "prev_date", "cur_date", "c.field", "c.old_value", "c.new_value")


FIXTURE_SNAPSHOT_CHANGES_SQL = """
WITH days AS (SELECT source_date, row_number() OVER (ORDER BY source_date) AS seq
              FROM (SELECT DISTINCT source_date FROM fixture_snapshots)),
r AS (
  SELECT DISTINCT id, f.source_date, seq, CAST(event AS VARCHAR) AS event,
    strftime(kickoff_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS kickoff_time,
    CAST(team_h_score AS VARCHAR) AS team_h_score, CAST(team_a_score AS VARCHAR) AS team_a_score
  FROM fixture_snapshots f JOIN days USING (source_date)),
pairs AS (
  SELECT d1.source_date AS prev_date, d2.source_date AS cur_date, d2.seq
  FROM days d1 JOIN days d2 ON d2.seq = d1.seq + 1),
both_days AS (
  SELECT p.prev_date, p.cur_date, o.id, o.event AS oe, n.event AS ne, o.kickoff_time AS ok, n.kickoff_time AS nk,
    o.team_h_score AS oh, n.team_h_score AS nh, o.team_a_score AS oa, n.team_a_score AS na
  FROM pairs p JOIN r o ON o.seq = p.seq - 1 JOIN r n ON n.seq = p.seq AND n.id = o.id)
SELECT id AS fixture_id, prev_date, cur_date, 'event' AS field, oe AS old_value, ne AS new_value FROM both_days WHERE oe IS DISTINCT FROM ne
UNION ALL SELECT id, prev_date, cur_date, 'kickoff_time', ok, nk FROM both_days WHERE ok IS DISTINCT FROM nk
UNION ALL SELECT id, prev_date, cur_date, 'team_h_score', oh, nh FROM both_days WHERE oh IS DISTINCT FROM nh
UNION ALL SELECT id, prev_date, cur_date, 'team_a_score', oa, na FROM both_days WHERE oa IS DISTINCT FROM na
UNION ALL
SELECT n.id, p.prev_date, p.cur_date, 'added', NULL, NULL FROM pairs p JOIN r n ON n.seq = p.seq
WHERE NOT EXISTS (SELECT 1 FROM r o WHERE o.seq = p.seq - 1 AND o.id = n.id)
UNION ALL
SELECT o.id, p.prev_date, p.cur_date, 'removed', NULL, NULL FROM pairs p JOIN r o ON o.seq = p.seq - 1
WHERE NOT EXISTS (SELECT 1 FROM r n WHERE n.seq = p.seq AND n.id = o.id)
"""


def player_history(player_snapshots: DataFrame) -> DataFrame:
    """Versions of each player's team, price and status: one row per unchanged stretch.

    Windows are per player, so a group holds one player's days.
    """
    attrs = ("team", "now_cost", "status")
    rows = player_snapshots.select("id", "source_date", *attrs).distinct()
    by_day = Window.partitionBy("id").orderBy("source_date")
    same = None
    for a in attrs:
        cond = F.col(a).eqNullSafe(F.lag(a).over(by_day))
        same = cond if same is None else same & cond
    newest = player_snapshots.select(F.max("source_date")).scalar()
    marked = rows.select(
        "*",
        # The first day always starts a version, also one whose values are all null.
        (~same | (F.row_number().over(by_day) == 1)).alias("__starts"),
        F.max("source_date").over(Window.partitionBy("id")).alias("__last_seen"),
    )
    versions = marked.where("__starts")
    next_start = F.lead("source_date").over(Window.partitionBy("id").orderBy("source_date"))
    out = versions.select(
        F.col("id").alias("player_id"),
        F.col("source_date").alias("valid_from"),
        next_start.alias("valid_to"),
        *attrs,
        F.col("__last_seen"),
    )
    return out.select(
        "player_id",
        "valid_from",
        "valid_to",
        *attrs,
        (F.col("valid_to").isNull() & (F.col("__last_seen") == newest)).alias("is_current"),
    )


PLAYER_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT id, source_date, team, now_cost, status FROM player_snapshots),
m AS (
  SELECT *, lag(team) OVER w AS pt, lag(now_cost) OVER w AS pc, lag(status) OVER w AS ps,
    row_number() OVER w AS rn, max(source_date) OVER (PARTITION BY id) AS last_seen
  FROM r WINDOW w AS (PARTITION BY id ORDER BY source_date)),
v AS (
  SELECT * FROM m
  WHERE rn = 1 OR team IS DISTINCT FROM pt OR now_cost IS DISTINCT FROM pc OR status IS DISTINCT FROM ps)
SELECT id AS player_id, source_date AS valid_from,
  lead(source_date) OVER (PARTITION BY id ORDER BY source_date) AS valid_to, team, now_cost, status,
  (lead(source_date) OVER (PARTITION BY id ORDER BY source_date) IS NULL
   AND last_seen = (SELECT max(source_date) FROM player_snapshots)) AS is_current
FROM v
"""


def price_changes(player_snapshots: DataFrame) -> DataFrame:
    """Price moves between a player's consecutive appearances."""
    rows = player_snapshots.select("id", "source_date", "now_cost").distinct()
    by_day = Window.partitionBy("id").orderBy("source_date")
    moved = rows.select(
        F.col("id").alias("player_id"),
        "source_date",
        F.lag("source_date").over(by_day).alias("previous_date"),
        F.lag("now_cost").over(by_day).alias("old_cost"),
        F.col("now_cost").alias("new_cost"),
    )
    moved = moved.where(
        F.col("old_cost").isNotNull() & F.col("new_cost").isNotNull() & (F.col("old_cost") != F.col("new_cost"))
    )
    return moved.withColumn("delta", F.col("new_cost") - F.col("old_cost"))


PRICE_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT id, source_date, now_cost FROM player_snapshots),
m AS (SELECT id AS player_id, source_date,
        lag(source_date) OVER (PARTITION BY id ORDER BY source_date) AS previous_date,
        lag(now_cost) OVER (PARTITION BY id ORDER BY source_date) AS old_cost, now_cost AS new_cost FROM r)
SELECT *, new_cost - old_cost AS delta FROM m
WHERE old_cost IS NOT NULL AND new_cost IS NOT NULL AND old_cost <> new_cost
"""

# --------------------------------------------------------------------------
# Standings and leaders


def _played_matches(fixture_snapshots: DataFrame) -> DataFrame:
    return (
        latest_snapshot(fixture_snapshots)
        .where(F.col("team_h_score").isNotNull() & F.col("team_a_score").isNotNull())
        .select("id", "team_h", "team_a", "team_h_score", "team_a_score")
        .distinct()
    )


def league_table(fixture_snapshots: DataFrame) -> DataFrame:
    """Standings from the newest day's scored matches, positioned across all teams."""
    matches = _played_matches(fixture_snapshots)
    sides = matches.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("team_h").alias("team_id"),
                    F.col("team_h_score").alias("gf"),
                    F.col("team_a_score").alias("ga"),
                ),
                F.struct(
                    F.col("team_a").alias("team_id"),
                    F.col("team_a_score").alias("gf"),
                    F.col("team_h_score").alias("ga"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    table = sides.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("gf") > F.col("ga"), 1)).alias("won"),
        F.count(F.when(F.col("gf") == F.col("ga"), 1)).alias("drawn"),
        F.count(F.when(F.col("gf") < F.col("ga"), 1)).alias("lost"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
    )
    table = table.withColumns(
        {
            "goal_difference": F.col("goals_for") - F.col("goals_against"),
            "points": F.col("won") * 3 + F.col("drawn"),
        }
    )
    ranked = global_rank(
        table,
        [F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), F.asc("team_id")],
        rank_col="position",
    )
    return ranked.select(
        "team_id", "position", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_difference", "points"
    )


LEAGUE_TABLE_SQL = """
WITH m AS (
  SELECT DISTINCT id, team_h, team_a, team_h_score, team_a_score FROM fixture_snapshots
  WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots)
    AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL),
s AS (SELECT team_h AS team_id, team_h_score AS gf, team_a_score AS ga FROM m
      UNION ALL SELECT team_a, team_a_score, team_h_score FROM m),
t AS (
  SELECT team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
    count(*) FILTER (WHERE gf < ga) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against
  FROM s GROUP BY team_id)
SELECT team_id,
  row_number() OVER (ORDER BY won * 3 + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team_id) AS position,
  played, won, drawn, lost, goals_for, goals_against, goals_for - goals_against AS goal_difference, won * 3 + drawn AS points
FROM t
"""


def top_scorers(fixture_snapshots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players with most goals in the newest fixtures snapshot."""
    goals = (
        fixture_stat_entries(fixture_snapshots)
        .where(F.col("identifier") == "goals_scored")
        .groupBy("player_id")
        .agg(F.sum("value").cast("bigint").alias("goals"))
        .where(F.col("goals") > 0)
    )
    # orderBy + limit plans as a top-k per partition and a merge of k rows each.
    top = goals.orderBy(F.desc("goals"), F.asc("player_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("goals"), F.asc("player_id"))).cast("bigint")
    return top.select(rank.alias("rank"), "player_id", "goals")


TOP_SCORERS_SQL = """
WITH f AS (SELECT * FROM fixture_snapshots WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots)),
items AS (SELECT unnest(stats) AS item FROM f),
sides AS (SELECT item.identifier AS identifier, unnest(item.h) AS e FROM items
          UNION ALL SELECT item.identifier, unnest(item.a) FROM items),
g AS (SELECT e.element AS player_id, sum(e.value) AS goals FROM sides WHERE identifier = 'goals_scored' GROUP BY 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY goals DESC, player_id) AS rank, player_id, goals FROM g WHERE goals > 0)
WHERE rank <= 10
"""


def ownership_leaders(player_snapshots: DataFrame, k: int = 10, salt_buckets: int = 32) -> DataFrame:
    """The ``k`` most selected players of every capture day.

    A day holds every player, so each day is ranked in ``salt_buckets``
    slices first and only the best ``k`` of each slice meet in the final rank.
    """
    rows = player_snapshots.select(
        "source_date", F.col("id").alias("player_id"), parse_fraction(F.col("selected_by_percent")).alias("selected")
    ).where(F.col("selected").isNotNull())
    ranked = top_k_per_group(
        rows,
        ["source_date"],
        [F.desc("selected"), F.asc("player_id")],
        k,
        rank_col="rank",
        salt_buckets=salt_buckets,
        salt_cols=["player_id"],
    )
    return ranked.select("source_date", "rank", "player_id", "selected")


OWNERSHIP_LEADERS_SQL = """
SELECT * FROM (
  SELECT source_date, row_number() OVER (PARTITION BY source_date ORDER BY selected DESC, player_id) AS rank,
    player_id, selected
  FROM (SELECT source_date, id AS player_id, TRY_CAST(trim(selected_by_percent) AS DOUBLE) AS selected
        FROM player_snapshots) WHERE selected IS NOT NULL)
WHERE rank <= 10
"""


def dreamteam_by_gameweek(player_gameweek_stats: DataFrame) -> DataFrame:
    """Team-of-the-week players per gameweek on the newest live day, ranked by points.

    All leagues' players of a gameweek share one ranking.
    """
    rows = (
        latest_snapshot(player_gameweek_stats)
        .where(F.col("in_dreamteam"))
        .select(F.col("event_id").alias("gameweek_id"), F.col("id").alias("player_id"), "total_points")
        .distinct()
    )
    return rank_in_large_groups(rows, "gameweek_id", [F.desc_nulls_last("total_points"), F.asc("player_id")], "gameweek_rank")


DREAMTEAM_BY_GAMEWEEK_SQL = """
SELECT gameweek_id, player_id, total_points,
  row_number() OVER (PARTITION BY gameweek_id ORDER BY total_points DESC NULLS LAST, player_id) AS gameweek_rank
FROM (SELECT DISTINCT event_id AS gameweek_id, id AS player_id, total_points FROM player_gameweek_stats
      WHERE source_date = (SELECT max(source_date) FROM player_gameweek_stats) AND in_dreamteam)
"""


def player_form_rolling(player_gameweek_stats: DataFrame) -> DataFrame:
    """Points over the current and four previous gameweeks, per player and gameweek."""
    weekly = (
        latest_snapshot(player_gameweek_stats)
        .distinct()
        .groupBy(F.col("id").alias("player_id"), F.col("event_id").alias("gameweek_id"))
        .agg(F.sum(F.coalesce("total_points", F.lit(0))).cast("bigint").alias("points"))
    )
    last_five = Window.partitionBy("player_id").orderBy("gameweek_id").rangeBetween(-4, 0)
    return weekly.select(
        "player_id",
        "gameweek_id",
        "points",
        F.sum("points").over(last_five).cast("bigint").alias("form_points"),
        F.count(F.lit(1)).over(last_five).alias("weeks_present"),
    )


PLAYER_FORM_ROLLING_SQL = """
WITH w AS (
  SELECT id AS player_id, event_id AS gameweek_id, sum(coalesce(total_points, 0)) AS points
  FROM (SELECT DISTINCT * FROM player_gameweek_stats
        WHERE source_date = (SELECT max(source_date) FROM player_gameweek_stats))
  GROUP BY ALL)
SELECT player_id, gameweek_id, points,
  sum(points) OVER (PARTITION BY player_id ORDER BY gameweek_id RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_points,
  count(*) OVER (PARTITION BY player_id ORDER BY gameweek_id RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS weeks_present
FROM w
"""


def fixture_difficulty_schedule(fixture_snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Each team's next ``k`` unplayed fixtures with their difficulty."""
    upcoming = (
        latest_snapshot(fixture_snapshots)
        .where(~F.col("finished") & F.col("kickoff_time").isNotNull())
        .select("id", "event", "kickoff_time", "team_h", "team_a", "team_h_difficulty", "team_a_difficulty")
        .distinct()
    )
    sides = upcoming.select(
        F.col("id").alias("fixture_id"),
        F.col("event").alias("gameweek_id"),
        "kickoff_time",
        F.explode(
            F.array(
                F.struct(
                    F.col("team_h").alias("team_id"),
                    F.col("team_a").alias("opponent_id"),
                    F.lit(True).alias("is_home"),
                    F.col("team_h_difficulty").alias("difficulty"),
                ),
                F.struct(
                    F.col("team_a").alias("team_id"),
                    F.col("team_h").alias("opponent_id"),
                    F.lit(False).alias("is_home"),
                    F.col("team_a_difficulty").alias("difficulty"),
                ),
            )
        ).alias("s"),
    ).select("fixture_id", "gameweek_id", "kickoff_time", "s.*")
    seq = F.row_number().over(Window.partitionBy("team_id").orderBy("kickoff_time", "fixture_id")).cast("bigint")
    ranked = sides.withColumn("seq", seq).where(F.col("seq") <= k)
    return ranked.select("team_id", "seq", "fixture_id", "gameweek_id", "kickoff_time", "opponent_id", "is_home", "difficulty")


FIXTURE_DIFFICULTY_SCHEDULE_SQL = """
WITH u AS (
  SELECT DISTINCT id, event, kickoff_time, team_h, team_a, team_h_difficulty, team_a_difficulty FROM fixture_snapshots
  WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots) AND NOT finished AND kickoff_time IS NOT NULL),
s AS (
  SELECT team_h AS team_id, id AS fixture_id, event AS gameweek_id, kickoff_time, team_a AS opponent_id,
    true AS is_home, team_h_difficulty AS difficulty FROM u
  UNION ALL
  SELECT team_a, id, event, kickoff_time, team_h, false, team_a_difficulty FROM u)
SELECT * FROM (
  SELECT team_id, row_number() OVER (PARTITION BY team_id ORDER BY kickoff_time, fixture_id) AS seq,
    fixture_id, gameweek_id, kickoff_time, opponent_id, is_home, difficulty FROM s)
WHERE seq <= 5
"""

# --------------------------------------------------------------------------
# Over the fact


def player_season_totals(fact: DataFrame) -> DataFrame:
    """Season totals per player from the fact, gameweek measures counted per fixture row."""
    summed = ("minutes", "goals_scored", "assists", "bonus", "bonus_points_system", "saves", "yellow_cards")
    return fact.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("fixtures"),
        *[F.sum(c).cast("bigint").alias(c) for c in summed],
        F.sum("expected_goals").alias("expected_goals"),
    )


PLAYER_SEASON_TOTALS_SQL = f"""
SELECT player_id, count(*) AS fixtures, sum(minutes) AS minutes, sum(goals_scored) AS goals_scored,
  sum(assists) AS assists, sum(bonus) AS bonus, sum(bonus_points_system) AS bonus_points_system, sum(saves) AS saves,
  sum(yellow_cards) AS yellow_cards, sum(expected_goals) AS expected_goals
FROM ({PLAYER_FIXTURE_FACT_SQL}) fact GROUP BY player_id
"""


def team_gameweek_totals(fact: DataFrame) -> DataFrame:
    """Per team and gameweek: players, fixtures and summed measures."""
    return fact.groupBy("team_id", "gameweek_id").agg(
        F.countDistinct("player_id").alias("players"),
        F.countDistinct("fixture_id").alias("fixtures"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("goals_scored", "assists", "saves", "bonus_points_system")],
    )


TEAM_GAMEWEEK_TOTALS_SQL = f"""
SELECT team_id, gameweek_id, count(DISTINCT player_id) AS players, count(DISTINCT fixture_id) AS fixtures,
  sum(goals_scored) AS goals_scored, sum(assists) AS assists, sum(saves) AS saves,
  sum(bonus_points_system) AS bonus_points_system
FROM ({PLAYER_FIXTURE_FACT_SQL}) fact GROUP BY ALL
"""


def double_gameweek_players(fixture_snapshots: DataFrame) -> DataFrame:
    """Players with two or more fixtures in one gameweek of the newest fixtures snapshot."""
    triples = (
        fixture_stat_entries(fixture_snapshots)
        .where(F.col("gameweek_id").isNotNull())
        .select("player_id", "gameweek_id", "fixture_id")
        .distinct()
    )
    grouped = triples.groupBy("player_id", "gameweek_id").agg(
        F.count(F.lit(1)).alias("fixtures"), F.sort_array(F.collect_list("fixture_id")).alias("fixture_ids")
    )
    return grouped.where(F.col("fixtures") >= 2)


DOUBLE_GAMEWEEK_PLAYERS_SQL = """
WITH f AS (SELECT * FROM fixture_snapshots WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots)),
items AS (SELECT id, event, unnest(stats) AS item FROM f),
sides AS (SELECT id, event, unnest(item.h) AS e FROM items UNION ALL SELECT id, event, unnest(item.a) FROM items),
t AS (SELECT DISTINCT e.element AS player_id, event AS gameweek_id, id AS fixture_id FROM sides WHERE event IS NOT NULL)
SELECT player_id, gameweek_id, count(*) AS fixtures, list_sort(list(fixture_id)) AS fixture_ids
FROM t GROUP BY ALL HAVING count(*) >= 2
"""


def fact_with_dimensions(
    fact: DataFrame, players: DataFrame, teams: DataFrame, gameweeks: DataFrame
) -> DataFrame:
    """The fact with player, team and gameweek names (the reporting star join)."""
    joined = (
        fact.join(players, "player_id", "left")
        .join(teams.select("team_id", "team_name"), "team_id", "left")
        .join(gameweeks.select("gameweek_id", F.col("name").alias("gameweek_name"), "deadline_time"), "gameweek_id", "left")
    )
    return joined.select(
        "player_id",
        "first_name",
        "last_name",
        "team_id",
        "team_name",
        "fixture_id",
        "gameweek_id",
        "gameweek_name",
        "deadline_time",
        "minutes",
        "goals_scored",
        "bonus_points_system",
        "expected_goals",
    )


FACT_WITH_DIMENSIONS_SQL = f"""
SELECT f.player_id, p.first_name, p.last_name, f.team_id, t.team_name, f.fixture_id, f.gameweek_id,
  g.name AS gameweek_name, g.deadline_time, f.minutes, f.goals_scored, f.bonus_points_system, f.expected_goals
FROM ({PLAYER_FIXTURE_FACT_SQL}) f
LEFT JOIN ({PLAYER_DIMENSION_SQL}) p ON p.player_id = f.player_id
LEFT JOIN ({TEAM_DIMENSION_SQL}) t ON t.team_id = f.team_id
LEFT JOIN ({GAMEWEEK_DIMENSION_SQL}) g ON g.gameweek_id = f.gameweek_id
"""


def fixture_results(fixture_snapshots: DataFrame, team_snapshots: DataFrame) -> DataFrame:
    """Each newest fixture with both team names, scores and a status."""
    fixtures = latest_snapshot(fixture_snapshots).select(
        F.col("id").alias("fixture_id"),
        F.col("event").alias("gameweek_id"),
        F.col("team_h").alias("home_team_id"),
        F.col("team_a").alias("away_team_id"),
        "kickoff_time",
        F.col("team_h_score").alias("home_team_score"),
        F.col("team_a_score").alias("away_team_score"),
    )
    teams = dim_team(team_snapshots)
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team_name"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team_name"))
    joined = fixtures.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
    status = (
        F.when(F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull(), "finished")
        .when(F.col("gameweek_id").isNull(), "postponed")
        .otherwise("scheduled")
    )
    return joined.select(
        "fixture_id",
        "gameweek_id",
        "kickoff_time",
        "home_team_name",
        "away_team_name",
        "home_team_score",
        "away_team_score",
        status.alias("status"),
    )


FIXTURE_RESULTS_SQL = """
WITH f AS (SELECT * FROM fixture_snapshots WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots)),
t AS (SELECT * FROM team_snapshots WHERE source_date = (SELECT max(source_date) FROM team_snapshots))
SELECT f.id AS fixture_id, f.event AS gameweek_id, f.kickoff_time, h.name AS home_team_name, a.name AS away_team_name,
  f.team_h_score AS home_team_score, f.team_a_score AS away_team_score,
  CASE WHEN f.team_h_score IS NOT NULL AND f.team_a_score IS NOT NULL THEN 'finished'
       WHEN f.event IS NULL THEN 'postponed' ELSE 'scheduled' END AS status
FROM f LEFT JOIN t h ON h.id = f.team_h LEFT JOIN t a ON a.id = f.team_a
"""


def gameweek_summary(
    gameweek_snapshots: DataFrame, fixture_snapshots: DataFrame, player_point_items: DataFrame
) -> DataFrame:
    """Per newest gameweek: deadline, fixtures, finished fixtures, goals and scorers."""
    fixtures = (
        latest_snapshot(fixture_snapshots)
        .where(F.col("event").isNotNull())
        .select("id", "event", "team_h_score", "team_a_score")
        .distinct()
    )
    finished = F.col("team_h_score").isNotNull() & F.col("team_a_score").isNotNull()
    per_week = fixtures.groupBy(F.col("event").alias("gameweek_id")).agg(
        F.countDistinct("id").alias("fixtures"),
        F.countDistinct(F.when(finished, F.col("id"))).alias("finished_fixtures"),
        F.sum(F.when(finished, F.col("team_h_score") + F.col("team_a_score"))).cast("bigint").alias("goals"),
    )
    scorers = (
        latest_snapshot(player_point_items)
        .where(F.col("identifier") == "goals_scored")
        .groupBy(F.col("event_id").alias("gameweek_id"))
        .agg(F.countDistinct("id").alias("scorers"))
    )
    weeks = dim_gameweek(gameweek_snapshots)
    joined = weeks.join(per_week, "gameweek_id", "left").join(scorers, "gameweek_id", "left")
    counts = ("fixtures", "finished_fixtures", "goals", "scorers")
    return joined.select(
        "gameweek_id", "name", "deadline_time", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


GAMEWEEK_SUMMARY_SQL = """
WITH g AS (SELECT * FROM gameweek_snapshots WHERE source_date = (SELECT max(source_date) FROM gameweek_snapshots)),
f AS (SELECT DISTINCT id, event, team_h_score, team_a_score FROM fixture_snapshots
      WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots) AND event IS NOT NULL),
fw AS (SELECT event, count(DISTINCT id) AS fixtures,
         count(DISTINCT id) FILTER (WHERE team_h_score IS NOT NULL AND team_a_score IS NOT NULL) AS finished_fixtures,
         sum(team_h_score + team_a_score) FILTER (WHERE team_h_score IS NOT NULL AND team_a_score IS NOT NULL) AS goals
       FROM f GROUP BY event),
s AS (SELECT event_id, count(DISTINCT id) AS scorers FROM player_point_items
      WHERE source_date = (SELECT max(source_date) FROM player_point_items) AND identifier = 'goals_scored'
      GROUP BY event_id)
SELECT g.id AS gameweek_id, g.name, g.deadline_time, coalesce(fw.fixtures, 0) AS fixtures,
  coalesce(fw.finished_fixtures, 0) AS finished_fixtures, coalesce(fw.goals, 0) AS goals, coalesce(s.scorers, 0) AS scorers
FROM g LEFT JOIN fw ON fw.event = g.id LEFT JOIN s ON s.event_id = g.id
"""

# --------------------------------------------------------------------------
# Snapshot choice


def latest_snapshot_per_gameweek(player_gameweek_stats: DataFrame) -> DataFrame:
    """Live stats of every gameweek at that gameweek's own newest capture day."""
    # A season has 38 gameweeks.
    rows = latest_snapshot_per(player_gameweek_stats, ["event_id"], few_groups=True)
    return rows.select(
        "event_id",
        "source_date",
        "id",
        "minutes",
        "starts",
        "total_points",
        parse_fraction(F.col("expected_goals").cast("string")).alias("expected_goals"),
        parse_fraction(F.col("expected_assists").cast("string")).alias("expected_assists"),
    )


LATEST_SNAPSHOT_PER_GAMEWEEK_SQL = """
SELECT event_id, source_date, id, minutes, starts, total_points,
  TRY_CAST(trim(expected_goals) AS DOUBLE) AS expected_goals, TRY_CAST(trim(expected_assists) AS DOUBLE) AS expected_assists
FROM player_gameweek_stats s
WHERE source_date = (SELECT max(source_date) FROM player_gameweek_stats t WHERE t.event_id = s.event_id)
"""


def as_of_fixtures(fixture_snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """The fixture dimension (plus scores) as it stood on ``as_of``."""
    earlier = fixture_snapshots.where(F.col("source_date") <= F.lit(as_of))
    snapshot_date = earlier.select(F.max("source_date")).scalar()
    rows = fixture_snapshots.where(F.col("source_date") == snapshot_date)
    return rows.select(
        F.lit(as_of).alias("as_of"),
        F.col("source_date").alias("snapshot_date"),
        F.col("id").alias("fixture_id"),
        F.col("event").alias("gameweek_id"),
        F.col("team_h").alias("home_team_id"),
        F.col("team_a").alias("away_team_id"),
        "kickoff_time",
        F.col("team_h_score").alias("home_team_score"),
        F.col("team_a_score").alias("away_team_score"),
    )


def as_of_fixtures_sql(as_of: dt.date) -> str:
    """Reference SQL of ``as_of_fixtures`` for one date."""
    return f"""
SELECT DATE '{as_of.isoformat()}' AS as_of, source_date AS snapshot_date, id AS fixture_id, event AS gameweek_id,
  team_h AS home_team_id, team_a AS away_team_id, kickoff_time, team_h_score AS home_team_score,
  team_a_score AS away_team_score
FROM fixture_snapshots
WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots WHERE source_date <= DATE '{as_of.isoformat()}')
"""


def fixtures_to_json(fixture_snapshots: DataFrame) -> DataFrame:
    """Each newest fixture as one JSON object, nulls written out and kickoffs in UTC."""
    fixtures = latest_snapshot(fixture_snapshots)
    fields = [
        iso_utc_text(F.col(c)).alias(c) if c == "kickoff_time" else F.col(c)
        for c in fixtures.columns
        if c != "source_date"
    ]
    return fixtures.select(
        F.col("id").alias("fixture_id"), F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json")
    )


# --------------------------------------------------------------------------
# Requests


def request_fanout(feed_sources: DataFrame) -> DataFrame:
    """Each feed's URL template expanded over its parameter values."""
    rows = feed_sources.select(
        "source_name", "url_template", "parameter_name", F.explode_outer("parameter_values").alias("parameter_value")
    )
    has_value = F.col("parameter_value").isNotNull()
    placeholder = F.concat(F.lit("{"), F.col("parameter_name"), F.lit("}"))
    url = F.when(
        has_value, F.replace(F.col("url_template"), placeholder, F.col("parameter_value").cast("string"))
    ).otherwise(F.col("url_template"))
    params = F.when(
        has_value, F.to_json(F.create_map(F.col("parameter_name"), F.col("parameter_value")))
    ).otherwise(F.lit("{}"))
    return rows.select(
        "source_name", F.col("parameter_value").cast("bigint").alias("parameter_value"), url.alias("request_url"), params.alias("source_parameters")
    )


REQUEST_FANOUT_SQL = """
WITH r AS (SELECT source_name, url_template, parameter_name, unnest(
             CASE WHEN parameter_values IS NULL OR len(parameter_values) = 0 THEN [NULL::BIGINT]
                  ELSE parameter_values END) AS parameter_value
           FROM feed_sources)
SELECT source_name, parameter_value,
  CASE WHEN parameter_value IS NULL THEN url_template
       ELSE replace(url_template, '{' || parameter_name || '}', CAST(parameter_value AS VARCHAR)) END AS request_url,
  CASE WHEN parameter_value IS NULL THEN '{}'
       ELSE '{"' || parameter_name || '":' || CAST(parameter_value AS VARCHAR) || '}' END AS source_parameters
FROM r
"""

# --------------------------------------------------------------------------
# Entry points


def player_gameweek_points_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_gameweek_points(load(spark, tables_dir, "player_point_items"))


def points_reconciliation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_reconciliation(load(spark, tables_dir, "player_gameweek_stats"), load(spark, tables_dir, "player_point_items"))


def fixture_live_reconciliation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixture_live_reconciliation(
        load(spark, tables_dir, "fixture_snapshots"), load(spark, tables_dir, "player_gameweek_stats")
    )


def fixture_snapshot_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixture_snapshot_changes(load(spark, tables_dir, "fixture_snapshots"))


def player_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_history(load(spark, tables_dir, "player_snapshots"))


def price_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_changes(load(spark, tables_dir, "player_snapshots"))


def league_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league_table(load(spark, tables_dir, "fixture_snapshots"))


def top_scorers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_scorers(load(spark, tables_dir, "fixture_snapshots"))


def ownership_leaders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ownership_leaders(load(spark, tables_dir, "player_snapshots"))


def dreamteam_by_gameweek_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dreamteam_by_gameweek(load(spark, tables_dir, "player_gameweek_stats"))


def player_form_rolling_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_form_rolling(load(spark, tables_dir, "player_gameweek_stats"))


def fixture_difficulty_schedule_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixture_difficulty_schedule(load(spark, tables_dir, "fixture_snapshots"))


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_fixture_fact(load(spark, tables_dir, "fixture_snapshots"), load(spark, tables_dir, "player_gameweek_stats"))


def player_season_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_season_totals(_fact(spark, tables_dir))


def team_gameweek_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_gameweek_totals(_fact(spark, tables_dir))


def double_gameweek_players_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return double_gameweek_players(load(spark, tables_dir, "fixture_snapshots"))


def fact_with_dimensions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_with_dimensions(
        _fact(spark, tables_dir),
        dim_player(load(spark, tables_dir, "player_snapshots")),
        dim_team(load(spark, tables_dir, "team_snapshots")),
        dim_gameweek(load(spark, tables_dir, "gameweek_snapshots")),
    )


def fixture_results_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixture_results(load(spark, tables_dir, "fixture_snapshots"), load(spark, tables_dir, "team_snapshots"))


def gameweek_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gameweek_summary(
        load(spark, tables_dir, "gameweek_snapshots"),
        load(spark, tables_dir, "fixture_snapshots"),
        load(spark, tables_dir, "player_point_items"),
    )


def latest_snapshot_per_gameweek_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot_per_gameweek(load(spark, tables_dir, "player_gameweek_stats"))


def as_of_fixtures_from_tables(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """``as_of`` defaults to the day before the newest fixtures snapshot."""
    fixtures = load(spark, tables_dir, "fixture_snapshots")
    if as_of is None:
        newest = fixtures.agg(F.max("source_date")).first()[0]
        as_of = newest - dt.timedelta(days=1) if newest is not None else dt.date.today()
    return as_of_fixtures(fixtures, as_of)


def fixtures_to_json_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixtures_to_json(load(spark, tables_dir, "fixture_snapshots"))


def request_fanout_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_fanout(load(spark, tables_dir, "feed_sources"))


# --------------------------------------------------------------------------
# Revisions of fixture stats and points by position


def fixture_stat_history(fixture_snapshots: DataFrame) -> DataFrame:
    """Revisions of stat entries between consecutive capture days.

    Per fixture present on both days of a consecutive pair, and per
    identifier and player, the summed value on each day (0 when the player
    has no entry that day); one row where the two differ.  The feed revises
    stats after a match (bonus points settle, own goals are reassigned), and
    this shows every revision the mart absorbed.
    """
    days = _day_sequence(fixture_snapshots)
    rows = fixture_snapshots.distinct().join(days, "source_date")
    present = rows.select("id", "day_seq").distinct()
    sides = rows.select(
        "id",
        "day_seq",
        F.explode("stats").alias("item"),
    ).select(
        "id",
        "day_seq",
        F.col("item.identifier").alias("identifier"),
        F.explode(F.concat(F.coalesce("item.h", F.array()), F.coalesce("item.a", F.array()))).alias("entry"),
    )
    totals = sides.groupBy("id", "day_seq", "identifier", F.col("entry.element").alias("player_id")).agg(
        F.sum("entry.value").alias("value")
    )
    both_days = present.join(present.select("id", (F.col("day_seq") - 1).alias("day_seq")), ["id", "day_seq"])
    keys = ["id", "identifier", "player_id"]
    old = totals.join(both_days, ["id", "day_seq"]).select(*keys, "day_seq", F.col("value").alias("old_value"))
    new = totals.join(both_days.select("id", (F.col("day_seq") + 1).alias("day_seq")), ["id", "day_seq"]).select(
        *keys, (F.col("day_seq") - 1).alias("day_seq"), F.col("value").alias("new_value")
    )
    pairs = old.join(new, [*keys, "day_seq"], "full_outer").withColumns(
        {
            "old_value": F.coalesce("old_value", F.lit(0)).cast("bigint"),
            "new_value": F.coalesce("new_value", F.lit(0)).cast("bigint"),
        }
    )
    dated = pairs.join(days.select("day_seq", F.col("source_date").alias("prev_date")), "day_seq").join(
        days.select((F.col("day_seq") - 1).alias("day_seq"), F.col("source_date").alias("cur_date")), "day_seq"
    )
    return dated.where(F.col("old_value") != F.col("new_value")).select(
        F.col("id").alias("fixture_id"), "identifier", "player_id", "prev_date", "cur_date", "old_value", "new_value"
    )


FIXTURE_STAT_HISTORY_SQL = """
WITH days AS (SELECT source_date, row_number() OVER (ORDER BY source_date) AS seq
              FROM (SELECT DISTINCT source_date FROM fixture_snapshots)),
r AS (SELECT DISTINCT f.*, days.seq FROM fixture_snapshots f JOIN days USING (source_date)),
present AS (SELECT DISTINCT id, seq FROM r),
items AS (SELECT id, seq, unnest(stats) AS item FROM r),
entries AS (
  SELECT id, seq, item.identifier AS identifier, unnest(coalesce(item.h, []) || coalesce(item.a, [])) AS e FROM items),
t AS (SELECT id, seq, identifier, e.element AS player_id, sum(e.value) AS value FROM entries GROUP BY ALL),
pairs AS (SELECT p.id, p.seq FROM present p JOIN present q ON q.id = p.id AND q.seq = p.seq + 1),
k AS (
  SELECT DISTINCT pairs.id, pairs.seq, t.identifier, t.player_id FROM pairs
  JOIN t ON t.id = pairs.id AND (t.seq = pairs.seq OR t.seq = pairs.seq + 1))
SELECT k.id AS fixture_id, k.identifier, k.player_id, d1.source_date AS prev_date, d2.source_date AS cur_date,
  coalesce(o.value, 0) AS old_value, coalesce(n.value, 0) AS new_value
FROM k
JOIN days d1 ON d1.seq = k.seq JOIN days d2 ON d2.seq = k.seq + 1
LEFT JOIN t o ON o.id = k.id AND o.seq = k.seq AND o.identifier = k.identifier AND o.player_id = k.player_id
LEFT JOIN t n ON n.id = k.id AND n.seq = k.seq + 1 AND n.identifier = k.identifier AND n.player_id = k.player_id
WHERE coalesce(o.value, 0) <> coalesce(n.value, 0)
"""


def gameweek_points_by_position(player_gameweek_stats: DataFrame, player_snapshots: DataFrame) -> DataFrame:
    """Per gameweek and position: players who played and their points, on the newest live day.

    Positions come from the newest player snapshot; players absent from it
    fall under a null position.
    """
    played = (
        latest_snapshot(player_gameweek_stats)
        .where(F.col("minutes") > 0)
        .select("id", "event_id", "total_points")
        .distinct()
    )
    positions = latest_snapshot(player_snapshots).select("id", "element_type").distinct()
    joined = played.join(positions, "id", "left")
    return joined.groupBy(F.col("event_id").alias("gameweek_id"), "element_type").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("total_points").cast("bigint").alias("points"),
        F.avg("total_points").alias("mean_points"),
        F.max("total_points").alias("max_points"),
    )


GAMEWEEK_POINTS_BY_POSITION_SQL = """
WITH s AS (SELECT DISTINCT id, event_id, total_points FROM player_gameweek_stats
           WHERE source_date = (SELECT max(source_date) FROM player_gameweek_stats) AND minutes > 0),
p AS (SELECT DISTINCT id, element_type FROM player_snapshots
      WHERE source_date = (SELECT max(source_date) FROM player_snapshots))
SELECT s.event_id AS gameweek_id, p.element_type, count(*) AS players, sum(s.total_points) AS points,
  avg(s.total_points) AS mean_points, max(s.total_points) AS max_points
FROM s LEFT JOIN p USING (id) GROUP BY ALL
"""


def fixture_stat_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixture_stat_history(load(spark, tables_dir, "fixture_snapshots"))


def gameweek_points_by_position_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gameweek_points_by_position(load(spark, tables_dir, "player_gameweek_stats"), load(spark, tables_dir, "player_snapshots"))


def team_form_table(fixture_snapshots: DataFrame, matches: int = 5) -> DataFrame:
    """Standings over each team's last ``matches`` scored matches of the newest fixtures snapshot.

    Matches are ordered by kickoff (then fixture id); ``form`` lists the
    results oldest first (W, D, L).  A team's window holds its own season's
    matches only.
    """
    played = (
        latest_snapshot(fixture_snapshots)
        .where(F.col("team_h_score").isNotNull() & F.col("team_a_score").isNotNull() & F.col("kickoff_time").isNotNull())
        .select("id", "kickoff_time", "team_h", "team_a", "team_h_score", "team_a_score")
        .distinct()
    )
    sides = played.select(
        "id",
        "kickoff_time",
        F.explode(
            F.array(
                F.struct(F.col("team_h").alias("team_id"), F.col("team_h_score").alias("gf"), F.col("team_a_score").alias("ga")),
                F.struct(F.col("team_a").alias("team_id"), F.col("team_a_score").alias("gf"), F.col("team_h_score").alias("ga")),
            )
        ).alias("s"),
    ).select("id", "kickoff_time", "s.*")
    latest_first = Window.partitionBy("team_id").orderBy(F.desc("kickoff_time"), F.desc("id"))
    recent = sides.withColumn("__n", F.row_number().over(latest_first)).where(F.col("__n") <= matches)
    result = F.when(F.col("gf") > F.col("ga"), "W").when(F.col("gf") == F.col("ga"), "D").otherwise("L")
    recent = recent.withColumn("__r", F.struct(F.col("kickoff_time"), F.col("id"), result.alias("r")))
    table = recent.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("gf") > F.col("ga"), 1)).alias("won"),
        F.count(F.when(F.col("gf") == F.col("ga"), 1)).alias("drawn"),
        F.count(F.when(F.col("gf") < F.col("ga"), 1)).alias("lost"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
        F.concat_ws("", F.transform(F.array_sort(F.collect_list("__r")), lambda x: x["r"])).alias("form"),
    )
    return table.withColumn("points", F.col("won") * 3 + F.col("drawn"))


TEAM_FORM_TABLE_SQL = """
WITH m AS (
  SELECT DISTINCT id, kickoff_time, team_h, team_a, team_h_score, team_a_score FROM fixture_snapshots
  WHERE source_date = (SELECT max(source_date) FROM fixture_snapshots)
    AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL AND kickoff_time IS NOT NULL),
s AS (SELECT id, kickoff_time, team_h AS team_id, team_h_score AS gf, team_a_score AS ga FROM m
      UNION ALL SELECT id, kickoff_time, team_a, team_a_score, team_h_score FROM m),
r AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY kickoff_time DESC, id DESC) <= 5)
SELECT team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
  count(*) FILTER (WHERE gf < ga) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against,
  string_agg(CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END, '' ORDER BY kickoff_time, id) AS form,
  3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS points
FROM r GROUP BY team_id
"""


def player_price_value(player_gameweek_stats: DataFrame, player_snapshots: DataFrame) -> DataFrame:
    """Season points per million of the newest price (prices are in tenths of a million)."""
    points = (
        latest_snapshot(player_gameweek_stats)
        .select("id", "event_id", "total_points")
        .distinct()
        .groupBy("id")
        .agg(F.sum("total_points").cast("bigint").alias("total_points"))
    )
    prices = latest_snapshot(player_snapshots).select("id", "now_cost").distinct().where(F.col("now_cost") > 0)
    joined = points.join(prices, "id")
    return joined.select(
        F.col("id").alias("player_id"),
        "total_points",
        "now_cost",
        (F.col("total_points") / (F.col("now_cost") / F.lit(10.0))).alias("points_per_million"),
    )


PLAYER_PRICE_VALUE_SQL = """
WITH p AS (SELECT id, sum(total_points) AS total_points
           FROM (SELECT DISTINCT id, event_id, total_points FROM player_gameweek_stats
                 WHERE source_date = (SELECT max(source_date) FROM player_gameweek_stats)) GROUP BY id),
c AS (SELECT DISTINCT id, now_cost FROM player_snapshots
      WHERE source_date = (SELECT max(source_date) FROM player_snapshots) AND now_cost > 0)
SELECT p.id AS player_id, p.total_points, c.now_cost, p.total_points / (c.now_cost / 10.0) AS points_per_million
FROM p JOIN c USING (id)
"""


def team_form_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_form_table(load(spark, tables_dir, "fixture_snapshots"))


def player_price_value_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_price_value(load(spark, tables_dir, "player_gameweek_stats"), load(spark, tables_dir, "player_snapshots"))


AS_OF_FIXTURES_DEFAULT_SQL = """
WITH x AS (SELECT CAST(max(source_date) - INTERVAL 1 DAY AS DATE) AS as_of FROM fixture_snapshots),
d AS (SELECT max(source_date) AS snapshot_date FROM fixture_snapshots WHERE source_date <= (SELECT as_of FROM x))
SELECT (SELECT as_of FROM x) AS as_of, source_date AS snapshot_date, id AS fixture_id, event AS gameweek_id,
  team_h AS home_team_id, team_a AS away_team_id, kickoff_time, team_h_score AS home_team_score,
  team_a_score AS away_team_score
FROM fixture_snapshots WHERE source_date = (SELECT snapshot_date FROM d)
"""
