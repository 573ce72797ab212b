"""Staging: which bodies are read, lineage of single partitions, typed columns of the stored lines, stored builds."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchmart.operators.snapshots import newest_partition_day
from matchmart.plans import responses, staging, storage
from matchmart.schemas import BOOTSTRAP_SOURCE, FIXTURES_SOURCE, LIVE_SOURCE
from matchmart.sources import catalog
from matchmart.sources.fetch import fetch_responses, replay_transport
from matchmart.tables import load
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return load(spark, data_dir("odd"), "raw_responses")


def carrying(plan: str, operator: str) -> list[str]:
    """Operators of that kind with ``body`` among the columns below them."""
    lines = plan.split("\n")
    found = []
    for n, line in enumerate(lines):
        if re.search(rf"\b{operator}\b", line):
            depth = len(line) - len(line.lstrip(" :+-"))
            below = next(other for other in lines[n + 1 :] if len(other) - len(other.lstrip(" :+-")) > depth and "Project" in other)
            found += [below] if re.search(r"\bbody#\d+\b(?!.* AS )", below) else []
    return found


@pytest.mark.parametrize("source_name", [BOOTSTRAP_SOURCE, FIXTURES_SOURCE, LIVE_SOURCE])
def test_only_bodies_of_the_feed_are_read_and_none_is_sorted(raw, source_name):
    plan = staging.chosen_documents(raw, source_name)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert len(scans) == 2 and all(f"EqualTo(source_name,{source_name})" in line for line in scans)
    assert "Sort" not in plan.split("BuildRight")[0] and "SortMergeJoin" not in plan
    assert not carrying(plan, "Sort") and not carrying(plan, "SortAggregate")


@pytest.mark.parametrize("report", [responses.section_select, responses.column_contract])
def test_document_reports_do_not_group_bodies(raw, report):
    plan = report(raw)._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.split("\n") if "Aggregate" in line]
    assert exchanged and not any("body#" in line for line in exchanged)


def test_staging_one_feed_and_day_again_leaves_other_lineage_alone(spark, raw, scratch):
    layout = staging.stage_all(spark, raw, scratch).layout
    before = {row[:3]: row for row in staging.read_manifest(spark, layout).collect()}
    day = max(row.source_date for row in before.values() if row.staged_table == "teams")
    again = raw.where((F.col("source_name") == BOOTSTRAP_SOURCE) & (F.to_date("source_datetime") == F.lit(day)))
    # The same documents under made-up ids, as if they had been captured anew.
    staging.stage_all(spark, again.withColumn("response_id", F.col("response_id") + 1), scratch)
    after = {row[:3]: row for row in staging.read_manifest(spark, layout).collect()}
    assert after.keys() == before.keys()
    for key, row in before.items():
        changed = row.source_date == day and row.staged_table not in ("fixtures", "event_stats", "event_explain")
        assert after[key].row_count == row.row_count
        assert after[key].response_ids == [n + changed for n in row.response_ids]


def test_a_bootstrap_document_with_a_repeated_key_is_reported(spark, raw, scratch):
    # Made-up documents: one names a section twice, the older one of the same day is sound.
    good = raw.where((F.col("source_name") == BOOTSTRAP_SOURCE) & (F.col("response_code") == 200)).where("try_parse_json(body) IS NOT NULL").limit(1)
    older = good.withColumns({"body": F.lit('{"teams": [{"id": 1}]}'), "response_id": F.lit(1).cast("long")})
    newer = good.withColumns(
        {"body": F.lit('{"teams": [{"id": 2}], "teams": []}'), "response_id": F.lit(2).cast("long"), "source_datetime": F.expr("source_datetime + INTERVAL 1 SECOND")}
    )
    result = staging.stage_all(spark, older.union(newer), scratch)
    assert [row.item for row in staging.read_bootstrap(spark, result.layout).collect()] == ['{"id":1}']
    assert [row.response_id for row in result.rejected.collect()] == [2]


def test_accepted_bodies_are_copied_into_small_row_groups(spark, scratch):
    # Made-up bodies that do not compress, 60 MB in one row group.
    noise = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(3200)), lambda n: F.sha2(F.concat_ws(":", "response_id", n), 256)), "")
    rows = spark.range(0, 300, 1, 1).withColumnRenamed("id", "response_id").withColumns(
        {
            "source_name": F.lit(FIXTURES_SOURCE),
            "response_code": F.when(F.col("response_id") % 10 == 0, 404).otherwise(200),
            "response_headers": F.create_map(F.lit("Content-Type"), F.lit("application/json")),
            "body": noise,
        }
    )
    rows.write.parquet(f"{scratch}/landed")
    landed = spark.read.parquet(f"{scratch}/landed")
    copy = staging.accepted_responses(landed)
    groups = []
    for file in copy.inputFiles():
        metadata = pq.ParquetFile(file.removeprefix("file://")).metadata
        groups += [metadata.row_group(n).total_byte_size for n in range(metadata.num_row_groups)]
    assert len(groups) > 2 and max(groups) < 24 << 20
    digests = [{(row[0], row[1]) for row in table.select("response_id", F.md5("body")).collect()} for table in (copy, landed.where("response_code = 200"))]
    assert len(digests[0]) == 270 and digests[0] == digests[1]


def test_rejected_documents_are_found_without_reading_the_landing_table_again(spark, raw, scratch):
    rejected = staging.stage_all(spark, raw, scratch).rejected
    assert not set(rejected.inputFiles()) & set(raw.inputFiles())
    expected = [row for name in staging.FEED_SHAPES for row in staging.unparseable_documents(raw, name).collect()]
    assert expected and sorted(rejected.collect()) == sorted(expected)


def test_newest_day_skips_empty_partitions_and_opens_no_older_one(spark, scratch):
    database, root = storage._run_database(spark, "newest_day")
    rows = spark.createDataFrame([("a", dt.date(2031, 1, 1)), ("b", dt.date(2031, 1, 2)), ("c", dt.date(2031, 1, 3))], "item string, source_date date")
    rows.write.partitionBy("source_date").text(f"{root}/days")
    catalog.register_table(spark, f"{database}.days", f"{root}/days", "text")
    assert newest_partition_day(spark, f"{database}.days") == dt.date(2031, 1, 3)
    spark.createDataFrame([], "value string").write.mode("overwrite").text(f"{root}/days/source_date=2031-01-03")
    spark.catalog.refreshTable(f"{database}.days")
    assert newest_partition_day(spark, f"{database}.days") == dt.date(2031, 1, 2)


def test_rebuilt_tables_leave_two_builds(spark, scratch):
    database, _ = storage._run_database(spark, "builds")
    for n in range(6):
        catalog.replace_table(spark.range(n), f"{database}.built", f"{scratch}/built")
        assert spark.table(f"{database}.built").count() == n
    assert len(os.listdir(f"{scratch}/built")) == 2


def test_missing_headers_stay_missing(spark):
    requests = spark.createDataFrame(
        [("feed", "u1", "{}", None, None, None), ("feed", "u2", "{}", 503, None, ""), ("feed", "u3", "{}", 200, {"a": "b"}, "x")],
        "source_name string, request_url string, source_parameters string, replay_code int, replay_headers map<string,string>, replay_body string",
    )
    rows = {row.request_url: (row.response_code, row.response_headers, row.body) for row in fetch_responses(requests, replay_transport(), 1).collect()}
    assert rows == {"u1": (None, None, None), "u2": (503, None, ""), "u3": (200, {"a": "b"}, "x")}
