"""Plan properties: no Cartesian products, no Python in the relational jobs, pruned scans."""

from __future__ import annotations

import re
from datetime import date

import pytest

from matchmart.plans import ingest, mart, monitors, reports, responses
from tests.conftest import data_dir

JOBS = {
    "fact": mart.fct_player_fixture_from_tables,
    "pivot": mart.pivot_fixture_stats_from_tables,
    "dim_player": mart.dim_player_from_tables,
    "reconciliation": reports.fixture_live_reconciliation_from_tables,
    "points": reports.points_reconciliation_from_tables,
    "changes": reports.fixture_snapshot_changes_from_tables,
    "history": reports.player_history_from_tables,
    "ownership": reports.ownership_leaders_from_tables,
    "star_join": reports.fact_with_dimensions_from_tables,
    "summary": reports.gameweek_summary_from_tables,
    "volumes": monitors.snapshot_row_counts_from_tables,
    "orphans": monitors.orphan_references_from_tables,
    "capture_choice": responses.latest_capture_per_request_from_tables,
    "duplicates": responses.duplicate_responses_from_tables,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_product_and_no_python(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan, f"{name} plans {operator}"


def test_scans_read_only_the_columns_used(spark):
    plan = _plan(mart.dim_player_from_tables(spark, data_dir("sf0.001")))
    schemas = [line[line.index("ReadSchema:"):] for line in plan.split("\n") if "ReadSchema:" in line]
    assert any("first_name" in s for s in schemas)
    assert all("news" not in s and "now_cost" not in s for s in schemas)
    # The newest-day subquery reads the date column alone.
    assert "ReadSchema: struct<source_date:date>" in schemas


def test_fixture_pivot_is_one_exchange(spark):
    plan = _plan(mart.pivot_fixture_stats_from_tables(spark, data_dir("sf0.001")))
    main = plan.split("Subquery")[0]
    assert main.count("Exchange hashpartitioning") == 1


def test_volumes_shuffle_whole_rows_as_a_day_and_a_short_digest(spark):
    df = spark.createDataFrame([(1, date(2031, 1, 1), "a")], "id int, source_date date, name string")
    plan = _plan(monitors.daily_volume("rows", df))
    exchanged = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert sorted(re.sub(r"#\d+", "", keys) for keys in exchanged) == ["source_date", "source_date, __row", "source_date, id"]
    assert "sha2" not in plan and "unhex(md5(" in plan


def test_replayed_bodies_are_not_broadcast(spark):
    lines = _plan(ingest.fetch_responses_from_tables(spark, data_dir("sf0.001"))).split("\n")
    depths = [len(line) - len(line.lstrip(" :+-*")) for line in lines]
    for start, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((i for i in range(start + 1, len(lines)) if depths[i] <= depths[start]), len(lines))
            assert not any("body#" in below for below in lines[start:end])
