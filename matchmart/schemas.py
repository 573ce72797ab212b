"""Feed vocabulary, column contracts and document schemas.

The lists below are fixed by the league's feed and by the mart's column
contract; their order is significant where noted.
"""

from __future__ import annotations

#: The twelve fixture-stat identifiers pivoted into the fact, in fact column
#: order.  ``bps`` (bonus points system) is renamed in the fact.
FACT_IDENTIFIERS = (
    "goals_scored",
    "assists",
    "clean_sheets",
    "goals_conceded",
    "own_goals",
    "penalties_saved",
    "penalties_missed",
    "yellow_cards",
    "red_cards",
    "saves",
    "bonus",
    "bps",
)

#: Fact column names of the pivoted identifiers (only ``bps`` is renamed).
FACT_IDENTIFIER_COLUMNS = {ident: ("bonus_points_system" if ident == "bps" else ident) for ident in FACT_IDENTIFIERS}

#: Group keys of the fixture pivot, in fact column order.
FACT_CONTEXT_COLUMNS = (
    "player_id",
    "team_id",
    "fixture_id",
    "gameweek_id",
    "home_team_id",
    "away_team_id",
    "home_team_difficulty",
    "away_team_difficulty",
    "home_team_score",
    "away_team_score",
)

#: Columns taken from the live gameweek stats by the fact join.
FACT_EXPECTED_COLUMNS = (
    "expected_goals",
    "expected_assists",
    "expected_goal_involvements",
    "expected_goals_conceded",
)

#: The 28 fact columns in order.
FACT_COLUMNS = (
    FACT_CONTEXT_COLUMNS
    + ("minutes",)
    + tuple(FACT_IDENTIFIER_COLUMNS[i] for i in FACT_IDENTIFIERS)
    + ("starts",)
    + FACT_EXPECTED_COLUMNS
)

#: The 24 stats fields of a live element, in the feed's order.  With ``id``
#: in front they form the 25-column staging contract of ``event_stats``.
LIVE_STATS_FIELDS = (
    "minutes",
    "goals_scored",
    "assists",
    "clean_sheets",
    "goals_conceded",
    "own_goals",
    "penalties_saved",
    "penalties_missed",
    "yellow_cards",
    "red_cards",
    "saves",
    "bonus",
    "bps",
    "influence",
    "creativity",
    "threat",
    "ict_index",
    "starts",
    "expected_goals",
    "expected_assists",
    "expected_goal_involvements",
    "expected_goals_conceded",
    "total_points",
    "in_dreamteam",
)

#: The eight live stats fields that are fractions (quoted or bare numbers).
LIVE_FRACTION_FIELDS = (
    "influence",
    "creativity",
    "threat",
    "ict_index",
    "expected_goals",
    "expected_assists",
    "expected_goal_involvements",
    "expected_goals_conceded",
)

LIVE_BOOLEAN_FIELDS = ("in_dreamteam",)

EVENT_STATS_COLUMNS = ("id",) + LIVE_STATS_FIELDS

#: Columns of the staged scoring explanations.
EVENT_EXPLAIN_COLUMNS = ("id", "fixture", "identifier", "points", "value")

#: Top-level bootstrap sections that staging keeps.  The feed's own list has
#: "game settings" with a space, so the ``game_settings`` section is dropped.
BOOTSTRAP_SECTIONS = (
    "events",
    "game settings",
    "phases",
    "teams",
    "elements",
    "element_stats",
    "element_types",
    "total_players",
)

#: Feed names.
BOOTSTRAP_SOURCE = "league_bootstrap"
FIXTURES_SOURCE = "league_fixtures"
LIVE_SOURCE = "league_gameweek_live"

#: Staged table names, one per staging output.
BOOTSTRAP_TABLES = ("elements", "teams", "events", "phases", "element_stats", "element_types", "total_players")
STAGED_TABLES = BOOTSTRAP_TABLES + ("fixtures", "event_stats", "event_explain")

#: Element and value of one side of a fixture stat item.
SIDE_ENTRY_DDL = "struct<element: bigint, value: bigint>"

#: A fixture item as the fixtures feed sends it (fields the jobs read).
FIXTURE_ITEM_DDL = (
    "struct<id: bigint, code: bigint, event: bigint, finished: boolean, kickoff_time: string, minutes: bigint, "
    "team_a: bigint, team_a_difficulty: bigint, team_a_score: bigint, team_h: bigint, team_h_difficulty: bigint, "
    "team_h_score: bigint, "
    f"stats: array<struct<identifier: string, h: array<{SIDE_ENTRY_DDL}>, a: array<{SIDE_ENTRY_DDL}>>>>"
)

#: The staged fixture columns compared downstream, in order.
STAGED_FIXTURE_COLUMNS = (
    "id",
    "event",
    "team_h",
    "team_a",
    "team_h_difficulty",
    "team_a_difficulty",
    "team_h_score",
    "team_a_score",
    "kickoff_time",
    "stats",
)

#: Response rows of the raw landing table.
RAW_RESPONSE_COLUMNS = (
    "response_id",
    "source_name",
    "source_url",
    "source_parameters",
    "source_api_version",
    "source_datetime",
    "response_code",
    "response_headers",
    "schema",
    "body",
    "landed_at",
)
