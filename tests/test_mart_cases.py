"""Hand-built cases for the fact's grain and the snapshot rules.

The rows below are small invented fixtures and live stats, made up for the
test, each chosen to pin one rule of the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchmart.plans import mart, monitors

D1 = dt.date(2031, 1, 1)
D2 = dt.date(2031, 1, 2)

FIXTURE_SCHEMA = (
    "id bigint, source_date date, event bigint, team_h bigint, team_a bigint, team_h_difficulty bigint, "
    "team_a_difficulty bigint, team_h_score bigint, team_a_score bigint, kickoff_time timestamp, "
    "stats array<struct<identifier: string, h: array<struct<element: bigint, value: bigint>>, "
    "a: array<struct<element: bigint, value: bigint>>>>"
)

STATS_SCHEMA = (
    "id bigint, source_date date, event_id bigint, minutes bigint, starts bigint, expected_goals string, "
    "expected_assists string, expected_goal_involvements string, expected_goals_conceded string"
)


def _item(identifier, home, away):
    return (identifier, [(e, v) for e, v in home] if home is not None else None, [(e, v) for e, v in away] if away is not None else None)


def _fixtures(spark):
    kickoff = dt.datetime(2030, 9, 1, 15, 0)
    rows = [
        # Older day: must be ignored by every model.
        (1, D1, 5, 10, 20, 2, 3, 1, 0, kickoff, [_item("goals_scored", [(100, 1)], [])]),
        # Newest day: player 100 scores twice in fixture 1; the same entry repeats.
        (1, D2, 5, 10, 20, 2, 3, 2, 0, kickoff, [
            _item("goals_scored", [(100, 1), (100, 1)], []),
            _item("bps", [(100, 30)], [(200, 5)]),
            _item("recoveries", [(300, 4)], None),
        ]),
        # Same gameweek, second fixture for player 100 (a double gameweek).
        (2, D2, 5, 10, 30, 2, 2, None, None, kickoff, [_item("assists", [(100, 1)], [])]),
        # Postponed fixture: null gameweek never joins the live stats.
        (3, D2, None, 20, 30, 3, 3, None, None, None, [_item("saves", [], [(400, 3)])]),
        # Empty stats: gives no fact row.
        (4, D2, 6, 10, 20, 2, 2, None, None, None, []),
    ]
    return spark.createDataFrame(rows, FIXTURE_SCHEMA)


def _stats(spark):
    rows = [
        (100, D1, 5, 999, 1, "9.9", "0", "0", "0"),
        (100, D2, 5, 180, 2, "0.45", "1.50", "2", ""),
        (200, D2, 5, 90, 1, "0.10", "0.00", "0.10", "1.2"),
        (400, D2, 7, 90, 1, "0", "0", "0", "0"),
    ]
    return spark.createDataFrame(rows, STATS_SCHEMA)


def _fact(spark):
    return {
        (r.player_id, r.fixture_id, r.team_id): r
        for r in mart.player_fixture_fact(_fixtures(spark), _stats(spark)).collect()
    }


def test_fact_columns_in_order(spark):
    fact = mart.player_fixture_fact(_fixtures(spark), _stats(spark))
    assert tuple(fact.columns) == mart.FACT_COLUMNS
    assert dict(fact.dtypes)["expected_goals"] == "double"
    assert dict(fact.dtypes)["minutes"] == "bigint"


def test_repeated_entries_all_count_and_older_days_are_ignored(spark):
    row = _fact(spark)[(100, 1, 10)]
    assert row.goals_scored == 2
    assert row.bonus_points_system == 30
    assert row.home_team_score == 2


def test_double_gameweek_repeats_the_gameweek_measures(spark):
    fact = _fact(spark)
    assert fact[(100, 1, 10)].minutes == 180
    assert fact[(100, 2, 10)].minutes == 180
    assert fact[(100, 2, 10)].assists == 1
    assert fact[(100, 1, 10)].expected_assists == 1.5


def test_unlisted_identifier_still_forms_a_group_with_zeros(spark):
    row = _fact(spark)[(300, 1, 10)]
    assert all(getattr(row, c) == 0 for c in ("goals_scored", "assists", "bonus_points_system"))
    assert row.minutes == 0


def test_null_gameweek_and_empty_stats(spark):
    fact = _fact(spark)
    postponed = fact[(400, 3, 30)]
    assert postponed.gameweek_id is None
    assert postponed.saves == 3
    assert postponed.minutes == 0
    assert not any(k[1] == 4 for k in fact)


def test_null_side_list_gives_no_row_and_away_side_takes_away_team(spark):
    fact = _fact(spark)
    assert (200, 1, 20) in fact
    assert fact[(200, 1, 20)].expected_goals_conceded == 1.2
    assert fact[(200, 1, 20)].bonus_points_system == 5


def test_dimensions_read_only_the_newest_day(spark):
    fixtures = mart.dim_fixture(_fixtures(spark)).collect()
    assert sorted(r.fixture_id for r in fixtures) == [1, 2, 3, 4]
    assert {r.fixture_id: r.gameweek_id for r in fixtures}[3] is None


def test_newest_day_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "fixtures")
    _fixtures(spark).write.partitionBy("source_date").parquet(path)
    plan = mart.dim_fixture(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "source_date" in plan


def test_empty_table_gives_no_rows(spark):
    empty = _fixtures(spark).where(F.lit(False))
    assert mart.dim_fixture(empty).count() == 0
    assert mart.player_fixture_fact(empty, _stats(spark)).count() == 0


def test_volumes_count_null_ids_null_days_and_repeats(spark):
    rows = [
        (1, D1, [1, None]),
        (1, D1, [1, None]),
        (1, D1, [None, 1]),
        (None, D1, None),
        (None, D1, None),
        (2, D1, []),
        (3, None, None),
        (3, None, None),
        (None, D2, [5]),
    ]
    df = spark.createDataFrame(rows, "id bigint, source_date date, items array<bigint>").repartition(4)
    found = {r["source_date"]: (r["row_count"], r["distinct_ids"], r["exact_repeats"]) for r in monitors.daily_volume("rows", df).collect()}
    assert found == {D1: (6, 2, 2), None: (2, 1, 1), D2: (1, 0, 0)}
