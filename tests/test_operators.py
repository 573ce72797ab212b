"""Generic operators against brute-force versions on small built rows (with ties, nulls and a hot group)."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from matchmart.operators.components import connected_components
from matchmart.operators.dedup import newest_per_group
from matchmart.operators.ranking import global_rank, top_k_per_group
from matchmart.session import work_root
from matchmart.tables import load


def _rows(seed: int = 5, n: int = 600):
    rng = random.Random(seed)
    # A hot group holding a third of the rows, scores with many ties.
    return [(0 if i % 3 == 0 else rng.randint(1, 20), i, rng.randint(0, 9)) for i in range(n)]


def test_top_k_per_group_equals_sorting_each_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, id int, score int")
    got = {
        (r.g, r.rank): r.id
        for r in top_k_per_group(df, ["g"], [F.desc("score"), F.asc("id")], 3, salt_buckets=8, salt_cols=["id"]).collect()
    }
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        for rank, r in enumerate(ordered, 1):
            want[(g, rank)] = r[1]
    assert got == want


def test_global_rank_numbers_every_row_in_order(spark):
    rows = _rows(seed=9)
    df = spark.createDataFrame(rows, "g int, id int, score int").repartition(7)
    got = {r.id: r.rank for r in global_rank(df, [F.desc("score"), F.asc("id")]).collect()}
    ordered = sorted(rows, key=lambda r: (-r[2], r[1]))
    assert got == {r[1]: i for i, r in enumerate(ordered, 1)}


def test_newest_per_group_breaks_ties_by_the_next_order_column(spark):
    rows = [(1, 5, 10, "a"), (1, 5, 11, "b"), (1, 4, 99, "c"), (2, None, 1, "d"), (2, 1, 0, "e"), (2, 1, 0, "e")]
    df = spark.createDataFrame(rows, "k int, t int, rid int, v string")
    got = {r.k: (r.v, r.n) for r in newest_per_group(df, ["k"], ["t", "rid"], keep=["v"], count_as="n").collect()}
    assert got == {1: ("b", 3), 2: ("e", 3)}


def test_connected_components_equals_a_union_find(spark):
    rng = random.Random(3)
    # Made-up graph: eight cliques of four vertices plus a chain linking two of them.
    edges = []
    for c in range(8):
        members = [c * 10 + i for i in range(4)]
        edges += [(a, b) for a in members for b in members if a < b and rng.random() < 0.8]
        edges.append((members[0], members[1]))
    edges += [(3, 11), (11, 12)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    vertices = {v for e in edges for v in e}
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), set()).add(v)
    want = {v: min(members) for members in groups.values() for v in members}
    assert got == want


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(306).selectExpr("id * 7 % 307 AS src", "(id + 1) * 7 % 307 AS dst")
    components = connected_components(edges).collect()
    assert len(components) == 307
    assert {row.component for row in components} == {0}


def test_a_cluster_session_without_a_shared_folder_is_refused():
    class Context:
        master = "yarn"

        class _jsc:
            class sc:
                def getCheckpointDir(self):
                    return self

                def isDefined(self):
                    return False

        def getConf(self):
            return {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(type("Session", (), {"sparkContext": Context()})())


def test_landing_table_is_read_when_a_file_holds_gigabytes_of_bodies(spark, scratch):
    # Made-up bodies.  Equal ones are stored once, so the file is small, but 3000 of them do not fit one buffer.  The
    # last few differ, which ends the dictionary: a reader then copies out all bodies of a batch.
    body = F.expr("repeat(CASE WHEN id < 3000 THEN 'x' ELSE string(id) END, 800000)")
    rows = spark.range(0, 3005, 1, 1).select(F.col("id").alias("response_id"), body.alias("body"))
    rows.write.option("parquet.page.row.count.limit", 1000).parquet(f"{scratch}/raw_responses.parquet")
    found = load(spark, scratch, "raw_responses").agg(F.count("body"), F.sum(F.length("body"))).first()
    assert tuple(found) == (3005, 3000 * 800_000 + 5 * 3_200_000)
