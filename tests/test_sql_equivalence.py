"""Each job with reference SQL returns exactly what the SQL returns over the same tables.

The SQL runs in DuckDB over the Parquet tables; the job runs on Spark.
They share no code: Spark unnests, serializes and aggregates the real
data, the SQL states the result directly.  The ``odd`` folder adds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from matchmart.plans import audit, mart, monitors, reports, responses, squad_planning, staging, storage
from tests.compare import assert_same_multiset
from tests.conftest import data_dir

CASES = {
    "dim_player": (mart.dim_player_from_tables, mart.PLAYER_DIMENSION_SQL),
    "dim_team": (mart.dim_team_from_tables, mart.TEAM_DIMENSION_SQL),
    "dim_gameweek": (mart.dim_gameweek_from_tables, mart.GAMEWEEK_DIMENSION_SQL),
    "dim_fixture": (mart.dim_fixture_from_tables, mart.FIXTURE_DIMENSION_SQL),
    "fact": (mart.fct_player_fixture_from_tables, mart.PLAYER_FIXTURE_FACT_SQL),
    "stat_entries": (mart.fixture_stat_entries_from_tables, mart.FIXTURE_STAT_ENTRIES_SQL),
    "pivot": (mart.pivot_fixture_stats_from_tables, mart.PIVOT_FIXTURE_STATS_SQL),
    "validate": (responses.response_validate_from_tables, responses.RESPONSE_VALIDATION_SQL),
    "content_type": (responses.header_content_type_from_tables, responses.HEADER_CONTENT_TYPE_SQL),
    "capture_dates": (responses.capture_date_from_tables, responses.CAPTURE_DATES_SQL),
    "duplicates": (responses.duplicate_responses_from_tables, responses.DUPLICATE_RESPONSES_SQL),
    "params": (responses.json_param_extract_from_tables, responses.JSON_PARAM_EXTRACT_SQL),
    "malformed": (responses.malformed_bodies_from_tables, responses.MALFORMED_BODIES_SQL),
    "paths": (responses.partition_path_from_tables, responses.PARTITION_PATH_SQL),
    "routing": (responses.route_by_source_from_tables, responses.ROUTE_BY_SOURCE_SQL),
    "capture_choice": (responses.latest_capture_per_request_from_tables, responses.LATEST_CAPTURE_PER_REQUEST_SQL),
    "gameweek_points": (reports.player_gameweek_points_from_tables, reports.PLAYER_GAMEWEEK_POINTS_SQL),
    "points_reconciliation": (reports.points_reconciliation_from_tables, reports.POINTS_RECONCILIATION_SQL),
    "live_reconciliation": (reports.fixture_live_reconciliation_from_tables, reports.FIXTURE_LIVE_RECONCILIATION_SQL),
    "snapshot_changes": (reports.fixture_snapshot_changes_from_tables, reports.FIXTURE_SNAPSHOT_CHANGES_SQL),
    "player_history": (reports.player_history_from_tables, reports.PLAYER_HISTORY_SQL),
    "price_changes": (reports.price_changes_from_tables, reports.PRICE_CHANGES_SQL),
    "league_table": (reports.league_table_from_tables, reports.LEAGUE_TABLE_SQL),
    "top_scorers": (reports.top_scorers_from_tables, reports.TOP_SCORERS_SQL),
    "ownership": (reports.ownership_leaders_from_tables, reports.OWNERSHIP_LEADERS_SQL),
    "dreamteam": (reports.dreamteam_by_gameweek_from_tables, reports.DREAMTEAM_BY_GAMEWEEK_SQL),
    "form": (reports.player_form_rolling_from_tables, reports.PLAYER_FORM_ROLLING_SQL),
    "difficulty": (reports.fixture_difficulty_schedule_from_tables, reports.FIXTURE_DIFFICULTY_SCHEDULE_SQL),
    "season_totals": (reports.player_season_totals_from_tables, reports.PLAYER_SEASON_TOTALS_SQL),
    "team_totals": (reports.team_gameweek_totals_from_tables, reports.TEAM_GAMEWEEK_TOTALS_SQL),
    "double_gameweeks": (reports.double_gameweek_players_from_tables, reports.DOUBLE_GAMEWEEK_PLAYERS_SQL),
    "star_join": (reports.fact_with_dimensions_from_tables, reports.FACT_WITH_DIMENSIONS_SQL),
    "results": (reports.fixture_results_from_tables, reports.FIXTURE_RESULTS_SQL),
    "gameweek_summary": (reports.gameweek_summary_from_tables, reports.GAMEWEEK_SUMMARY_SQL),
    "per_gameweek_latest": (reports.latest_snapshot_per_gameweek_from_tables, reports.LATEST_SNAPSHOT_PER_GAMEWEEK_SQL),
    "fanout": (reports.request_fanout_from_tables, reports.REQUEST_FANOUT_SQL),
    "stat_history": (reports.fixture_stat_history_from_tables, reports.FIXTURE_STAT_HISTORY_SQL),
    "points_by_position": (reports.gameweek_points_by_position_from_tables, reports.GAMEWEEK_POINTS_BY_POSITION_SQL),
    "team_form": (reports.team_form_table_from_tables, reports.TEAM_FORM_TABLE_SQL),
    "as_of": (reports.as_of_fixtures_from_tables, reports.AS_OF_FIXTURES_DEFAULT_SQL),
    "price_value": (reports.player_price_value_from_tables, reports.PLAYER_PRICE_VALUE_SQL),
    "transfer_targets": (squad_planning.transfer_targets_from_tables, squad_planning.TRANSFER_TARGETS_SQL),
    "captaincy": (squad_planning.captaincy_candidates_from_tables, squad_planning.CAPTAINCY_CANDIDATES_SQL),
    "refetch": (audit.refetch_list_from_tables, audit.REFETCH_LIST_SQL),
    "newest_dates": (monitors.max_snapshot_date_from_tables, monitors.MAX_SNAPSHOT_DATE_SQL),
    "missing_gameweeks": (monitors.missing_gameweeks_from_tables, monitors.MISSING_GAMEWEEKS_SQL),
    "volumes": (monitors.snapshot_row_counts_from_tables, monitors.SNAPSHOT_ROW_COUNTS_SQL),
    "orphans": (monitors.orphan_references_from_tables, monitors.ORPHAN_REFERENCES_SQL),
    "entrant_growth": (monitors.total_players_growth_from_tables, monitors.TOTAL_PLAYERS_GROWTH_SQL),
    "staged_fixtures": (staging.stage_fixtures_from_tables, staging.STAGED_FIXTURES_SQL),
    "staged_stats": (staging.stage_gameweek_stats_from_tables, staging.STAGED_EVENT_STATS_SQL),
    "staged_explain": (staging.stage_gameweek_explain_from_tables, staging.STAGED_EVENT_EXPLAIN_SQL),
    "staged_entrants": (staging.stage_total_players_from_tables, staging.STAGED_TOTAL_PLAYERS_SQL),
    "landing": (storage.land_raw_responses_from_tables, storage.LANDED_RESPONSES_SQL),
    "jsonl_round_trip": (storage.write_staging_jsonl_from_tables, storage.WRITE_STAGING_JSONL_SQL),
    "csv_round_trip": (storage.write_staging_csv_from_tables, storage.WRITE_STAGING_CSV_SQL),
    "day_rerun": (storage.snapshot_overwrite_from_tables, storage.SNAPSHOT_OVERWRITE_SQL),
    "scalar_series": (storage.scalar_series_scan_from_tables, storage.SCALAR_SERIES_SCAN_SQL),
    "registered_tables": (storage.register_staging_tables_from_tables, storage.REGISTER_STAGING_TABLES_SQL),
    "dimension_views": (storage.publish_dimension_views_from_tables, storage.PUBLISH_DIMENSION_VIEWS_SQL),
    "stored_fact": (storage.materialize_fact_table_from_tables, storage.MATERIALIZE_FACT_TABLE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_job_equals_sql(spark, case, folder):
    job, sql = CASES[case]
    tables = data_dir(folder)
    df = job(spark, tables)
    assert_same_multiset(df, tables, sql, columns=df.columns)
