"""Match log, missed matches and mart tests against reference SQL and on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from matchmart.plans import mart_checks, season
from tests.compare import assert_same_multiset
from tests.conftest import data_dir

JOBS = {
    "match_log": (season.player_match_log_from_tables, season.PLAYER_MATCH_LOG_SQL),
    "missed": (season.missed_fixtures_from_tables, season.MISSED_FIXTURES_SQL),
    "mart_tests": (mart_checks.mart_tests_from_tables, mart_checks.MART_TESTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_jobs_match_their_sql(spark, name, folder):
    job, sql = JOBS[name]
    df = job(spark, data_dir(folder))
    assert_same_multiset(df, data_dir(folder), sql, columns=df.columns)


def test_return_dates_take_the_nearest_year_and_the_latest_date(spark):
    day = dt.date(2031, 1, 3)
    # Made-up news texts.
    news = {
        1: "Knock - EXPECTED  back 9 feb", 2: "Suspended until 20 Dec", 3: "Expected back 31 Feb", 4: None, 5: "Expected back 5 Jan. Suspended until 1 Feb",
        6: "Expected back 4 Febr", 7: "doubtful", 8: "Expected back 29 Feb",
    }
    players = spark.createDataFrame([(i, day, 10, text) for i, text in news.items()], "id long, source_date date, team long, news string")
    kickoffs = [dt.datetime(2031, 1, 4, 12), dt.datetime(2031, 1, 31, 23, 59), dt.datetime(2031, 2, 9, 0, 0), None]
    rows = [(i, day, None, False, at, 10, 20) for i, at in enumerate(kickoffs)] + [(9, day, 1, True, kickoffs[0], 10, 20)]
    fixtures = spark.createDataFrame(rows, "id long, source_date date, event long, finished boolean, kickoff_time timestamp, team_h long, team_a long")
    found = sorted((row.player_id, row.fixture_id, row.return_date.isoformat()) for row in season.missed_fixtures(players, fixtures).collect())
    missed = {1: ("2031-02-09", (0, 1)), 5: ("2031-02-01", (0, 1)), 8: ("2032-02-29", (0, 1, 2))}  # the nearest year that has the day
    assert found == [(player, fixture, back) for player, (back, fixtures) in missed.items() for fixture in fixtures]


def test_failing_rows_are_stored_and_replaced(spark, scratch):
    def table(columns: str, rows: list[tuple]):
        return spark.createDataFrame(rows, ", ".join(f"{name} long" for name in columns.split()))

    tables = {
        "dim_player": table("player_id", [(1,), (1,), (None,), (None,)]),
        "dim_team": table("team_id", [(1,)]),
        "dim_gameweek": table("gameweek_id", []),
        "dim_fixture": table("fixture_id gameweek_id home_team_id away_team_id", [(1, None, 1, 2)]),
        "fct_player_fixture": table("player_id team_id fixture_id gameweek_id", [(1, 1, 1, None), (1, 1, 1, 3), (7, None, 1, None), (7, None, 1, None)]),
    }
    for _ in range(2):
        rows = mart_checks.mart_tests(spark, tables, f"{scratch}/failures").collect()
    failures = {row[:3]: row.failures for row in rows if not row.passed}
    assert len(rows) == 19
    assert failures == {
        ("dim_player", "player_id", "unique"): 1,
        ("dim_player", "player_id", "not_null"): 2,
        ("dim_fixture", "away_team_id", "relationships"): 1,
        ("fct_player_fixture", "player_id,team_id,fixture_id", "unique"): 1,
        ("fct_player_fixture", "team_id", "not_null"): 2,
        ("fct_player_fixture", "player_id", "relationships"): 2,
        ("fct_player_fixture", "gameweek_id", "relationships"): 1,
    }
    stored = spark.read.parquet(f"{scratch}/failures").where("test = 'relationships' AND column_name = 'gameweek_id'").collect()
    assert [json.loads(row.failing_row)["gameweek_id"] for row in stored] == [3]
