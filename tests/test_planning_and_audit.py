"""The best squad against all squads, and the audit of stored tables against changed rows."""

from __future__ import annotations

import random
from itertools import combinations, product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchmart.plans import audit, squad_planning
from matchmart.tables import load
from tests.conftest import data_dir


@pytest.mark.parametrize("seed", range(20))
def test_chosen_squad_is_the_best_of_all(seed):
    chance = random.Random(seed)
    rows = [(i, i % 2 + 1, chance.randint(0, 9), chance.randint(-3, 9)) for i in range(12)]
    players = pd.DataFrame(rows, columns=["id", "element_type", "now_cost", "season_points"])
    squad, budget = {1: 2, 2: 3}, chance.randint(3, 25)
    every = product(*(combinations([row for row in rows if row[1] == kind], n) for kind, n in squad.items()))
    points = [sum(row[3] for row in ones + twos) for ones, twos in every if sum(row[2] for row in ones + twos) <= budget]
    found = squad_planning.choose_squad(players, squad, budget)
    assert len(found) == (5 if points else 0) and found["id"].is_unique
    if points:
        assert found["season_points"].sum() == max(points) and found["now_cost"].sum() <= budget
        assert found["element_type"].value_counts().to_dict() == squad


def test_best_squad_of_a_table(spark):
    found = squad_planning.best_squad_from_tables(spark, data_dir("sf0.01")).collect()
    kinds = [row.element_type for row in found]
    assert {kind: kinds.count(kind) for kind in set(kinds)} == squad_planning.SQUAD
    assert len({row.player_id for row in found}) == 15 and sum(row.now_cost for row in found) <= squad_planning.BUDGET
    assert {row.squad_points for row in found} == {sum(row.season_points for row in found)}
    players = load(spark, data_dir("sf0.01"), "player_snapshots")
    stats = load(spark, data_dir("sf0.01"), "player_gameweek_stats")
    assert squad_planning.best_squad(players.where("element_type != 1"), stats).count() == 0


def test_audit_lists_a_changed_row_once_per_side(spark):
    tables = data_dir("sf0.001")
    names = ("raw_responses", "fixture_snapshots", "player_snapshots", "team_snapshots", "gameweek_snapshots", "player_gameweek_stats")
    given = {name: load(spark, tables, name) for name in names}
    newest = given["team_snapshots"].agg(F.max("source_date")).first()[0]
    team = given["team_snapshots"].where(F.col("source_date") == newest).agg(F.min("id")).first()[0]
    changed = (F.col("id") == team) & (F.col("source_date") == newest)
    before = {tuple(row) for row in audit.restage_audit(*given.values()).collect()}
    given["team_snapshots"] = given["team_snapshots"].withColumn("name", F.when(changed, "other").otherwise(F.col("name")))
    after = {tuple(row) for row in audit.restage_audit(*given.values()).collect()}
    assert after - before == {("team_snapshots", newest, None, team, side) for side in ("stored", "staged")}
