"""Behaviour the SQL comparisons cannot show: reruns, restarts, views, approximations, models."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
from pyspark.sql import functions as F

from matchmart.functions import header_lookup, is_complete_json
from matchmart.plans import reports, sketches, staging, storage
from matchmart.session import new_run_dir, saved
from matchmart.sources import staging_io
from matchmart.tables import load
from tests.conftest import data_dir


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.replace("{d}", data_dir(folder))).fetchall()


def test_header_lookup_prefers_exact_lower_case_and_keeps_value(spark):
    # Made-up headers for the test.
    rows = [
        ({"Content-Type": "text/html", "content-type": "application/json"},),
        ({"CONTENT-TYPE": " Application/JSON ", "Content-type": "x"},),
        ({"date": "today"},),
        (None,),
    ]
    df = spark.createDataFrame(rows, "h map<string,string>")
    got = [r[0] for r in df.select(header_lookup(F.col("h"), "content-type")).collect()]
    assert got == ["application/json", " Application/JSON ", None, None]


def test_complete_json_rejects_truncated_and_trailing_text(spark):
    # Made-up bodies: valid, truncated, trailing garbage, two values, blank.
    bodies = ['  {"a": [1, 2]} ', '{"a": [1, 2', '{"a": 1} x', '{"a": 1}{"b": 2}', "", None, "[]"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(is_complete_json(F.col("body"))).collect()]
    assert got == [True, False, False, False, False, False, True]


def test_staging_rerun_replaces_only_its_days_and_clears_empty_ones(spark):
    raw = load(spark, data_dir("sf0.001"), "raw_responses")
    layout = staging.StagingLayout(new_run_dir(spark, "rerun"))
    docs = staging.chosen_documents(raw, staging.FIXTURES_SOURCE)
    staging.write_fixtures(spark, docs, staging.fixture_items(docs), layout)
    before = {r[0]: r[1] for r in staging.read_fixtures(spark, layout).groupBy("source_date").count().collect()}
    newest = max(before)
    # Rerun the newest day with a document whose page is empty.
    rerun = docs.where(F.col("source_date") == newest).withColumn("body", F.lit("[]"))
    staging.write_fixtures(spark, rerun, staging.fixture_items(rerun), layout)
    after = {r[0]: r[1] for r in staging.read_fixtures(spark, layout).groupBy("source_date").count().collect()}
    assert newest not in after
    assert {d: n for d, n in before.items() if d != newest} == after


def test_staged_fixture_files_keep_unknown_fields_and_nulls(spark):
    raw = load(spark, data_dir("sf0.001"), "raw_responses")
    layout = staging.StagingLayout(new_run_dir(spark, "fields"))
    docs = staging.chosen_documents(raw, staging.FIXTURES_SOURCE)
    staging.write_fixtures(spark, docs, staging.fixture_items(docs), layout)
    line = spark.read.text(layout.fixtures).first()[0]
    item = json.loads(line)
    assert {"code", "finished", "minutes"} <= set(item)


def test_bootstrap_items_compare_as_json_values(spark):
    staged = staging.stage_bootstrap_from_tables(spark, data_dir("sf0.001"))
    sections = {r[0] for r in staged.select("section").distinct().collect()}
    assert "game_settings" not in sections
    assert {"elements", "teams", "events", "total_players"} <= sections
    got = sorted(json.dumps(json.loads(r[0]), sort_keys=True) for r in staged.where("section = 'teams'").select("item").collect())
    want = sorted(
        json.dumps(t, sort_keys=True)
        for (body,) in _duck(
            "sf0.001",
            """
            WITH d AS (
              SELECT * FROM read_parquet('{d}/raw_responses.parquet')
              WHERE source_name = 'league_bootstrap' AND response_code = 200 AND json_valid(body)
                AND coalesce(response_headers['content-type'], response_headers['Content-Type']) = 'application/json'
              QUALIFY row_number() OVER (PARTITION BY CAST(source_datetime AS DATE)
                                         ORDER BY source_datetime DESC, response_id DESC) = 1)
            SELECT body FROM d""",
        )
        for t in json.loads(body).get("teams", [])
    )
    assert got == want


def test_dimension_view_follows_a_new_day_without_being_recreated(spark):
    database, root = storage._run_database(spark, "views")
    teams = load(spark, data_dir("sf0.001"), "team_snapshots")
    storage.stage_snapshot_tables(spark, {"team_snapshots": teams}, root, database)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.dim_team AS {storage.dimension_view_sql(database, 'dim_team')}")
    newest = teams.agg(F.max("source_date")).first()[0]
    later = newest + dt.timedelta(days=1)
    extra = teams.where(F.col("source_date") == newest).limit(2).withColumn("source_date", F.lit(later))
    extra.write.mode("append").partitionBy("source_date").parquet(f"{root}/team_snapshots")
    from matchmart.sources import catalog

    catalog.register_table(spark, f"{database}.team_snapshots", f"{root}/team_snapshots")
    assert spark.table(f"{database}.dim_team").count() == 2


def test_stored_fact_is_replaced_whole(spark):
    database, root = storage._run_database(spark, "fact")
    fact = reports._fact(spark, data_dir("sf0.001"))
    storage.materialize_fact(spark, fact.limit(5), database, root)
    stored = storage.materialize_fact(spark, fact, database, root)
    assert stored.count() == fact.count()


def test_landing_replays_change_nothing(spark):
    raw = load(spark, data_dir("sf0.001"), "raw_responses")
    root = new_run_dir(spark, "landing-replay")
    first = storage.land_responses(spark, raw, root).count()
    again = storage.land_responses(spark, raw, root).count()
    assert again == 0
    assert spark.read.parquet(root).count() == first == raw.select("response_id").distinct().count()


def test_scalar_series_reads_bad_text_as_null(spark, tmp_path):
    root = str(tmp_path / "series")
    # Made-up daily values, one of them not a number.
    rows = spark.createDataFrame([("12", dt.date(2031, 1, 1)), ("x1", dt.date(2031, 1, 2))], "total_players string, source_date date")
    staging_io.write_scalar_series(rows, "total_players", root, ["source_date"])
    back = {r[0]: r[1] for r in staging_io.read_scalar_series(spark, root, "total_players bigint, source_date date").select("source_date", "total_players").collect()}
    assert back == {dt.date(2031, 1, 1): 12, dt.date(2031, 1, 2): None}


def test_fixtures_to_json_parses_back_to_the_row(spark):
    rows = reports.fixtures_to_json_from_tables(spark, data_dir("sf0.001")).collect()
    newest = _duck(
        "sf0.001",
        "SELECT id, team_h_score, kickoff_time FROM read_parquet('{d}/fixture_snapshots.parquet') "
        "WHERE source_date = (SELECT max(source_date) FROM read_parquet('{d}/fixture_snapshots.parquet'))",
    )
    assert len(rows) == len(newest)
    for row in rows:
        doc = json.loads(row.json)
        assert doc["id"] == row.fixture_id
        assert "team_h_score" in doc and "source_date" not in doc
        if doc["kickoff_time"] is not None:
            assert doc["kickoff_time"].endswith("Z")


def test_as_of_falls_back_to_the_day_before_a_gap(spark):
    fixtures = load(spark, data_dir("sf0.001"), "fixture_snapshots")
    days = sorted(r[0] for r in fixtures.select("source_date").distinct().collect())
    gap = next(d + dt.timedelta(days=1) for d, e in zip(days, days[1:]) if (e - d).days > 1)
    got = {r.snapshot_date for r in reports.as_of_fixtures(fixtures, gap).collect()}
    assert got == {gap - dt.timedelta(days=1)}
    assert reports.as_of_fixtures(fixtures, days[0] - dt.timedelta(days=1)).count() == 0


def test_sketches_meet_their_error_bounds(spark):
    tables = data_dir("odd")
    exact = dict(
        ((d, e), n)
        for d, e, n in _duck(
            "odd",
            "SELECT source_date, event_id, count(DISTINCT CASE WHEN identifier IS NOT NULL THEN id END) "
            "FROM read_parquet('{d}/player_point_items.parquet') GROUP BY ALL",
        )
    )
    for r in sketches.approx_distinct_players_from_tables(spark, tables).collect():
        assert abs(r.players - exact[(r.source_date, r.gameweek_id)]) <= 0.05 * exact[(r.source_date, r.gameweek_id)]
    counts = dict(_duck("odd", "SELECT id, count(*) FROM read_parquet('{d}/player_point_items.parquet') GROUP BY id"))
    total = sum(counts.values())
    heavy = {r.player_id: r for r in sketches.approx_heavy_players_from_tables(spark, tables).collect()}
    assert {i for i, n in counts.items() if n >= 0.01 * total} <= set(heavy)
    assert all(counts[i] >= 0.005 * total and heavy[i].rows == counts[i] for i in heavy)


def test_fetch_attempts_every_request_and_reports_failures(spark):
    from matchmart.plans.reports import request_fanout
    from matchmart.sources.fetch import fetch_responses

    feeds = load(spark, data_dir("sf0.001"), "feed_sources")
    requests = request_fanout(feeds)

    # A made-up transport: gameweek 3 fails, every other request answers 200.
    def transport(request):
        if request["request_url"].endswith("/event/3/live/"):
            return None, {}, None, "ConnectionError: refused"
        return 200, {"content-type": "application/json"}, "{}", None

    fetched = fetch_responses(requests, transport, partitions=4).collect()
    assert len(fetched) == requests.count()
    failed = [r for r in fetched if r.fetch_error]
    assert [r.request_url for r in failed] == ["https://feeds.fantasy-league.test/api/event/3/live/"]
    assert all(r.response_code == 200 for r in fetched if not r.fetch_error)


def test_ingest_replay_lands_every_page_of_the_newest_day(spark):
    from matchmart.plans import ingest

    tables = data_dir("sf0.01")
    landed = ingest.ingest_sources_from_tables(spark, tables).collect()
    captured = _duck(
        "sf0.01",
        """WITH r AS (SELECT DISTINCT source_name, CAST(source_parameters AS JSON)::VARCHAR AS p, source_datetime::DATE AS day
                     FROM '{d}/raw_responses.parquet')
           SELECT source_name, p FROM r WHERE day = (SELECT max(day) FROM r)""",
    )
    assert {(r.source_name, frozenset(json.loads(r.source_parameters).items())) for r in landed} >= {
        (name, frozenset(json.loads(p).items())) for name, p in captured
    }
    assert len({r.response_id for r in landed}) == len(landed)


def test_csv_texts_come_back_unchanged(spark, scratch):
    # Made-up identifiers with everything that CSV treats specially.
    texts = [" bps ", 'say "hi"', "a,b", "two\nlines", "back\\slash"]
    rows = spark.createDataFrame([(text, i, 1) for i, text in enumerate(texts)], "identifier string, n int, day int")
    staging_io.write_csv(rows, f"{scratch}/texts", ["identifier", "n"], ["day"])
    back = staging_io.read_csv(spark, f"{scratch}/texts", "identifier string, n int, day int").orderBy("n").collect()
    assert [row.identifier for row in back] == texts


def test_a_history_starts_on_a_first_day_without_values(spark):
    days = [(1, dt.date(2031, 1, 1), None, None, None), (1, dt.date(2031, 1, 2), 5, 40, "a")]
    rows = spark.createDataFrame(days, "id long, source_date date, team long, now_cost long, status string")
    assert sorted(row.valid_from for row in reports.player_history(rows).collect()) == [dt.date(2031, 1, 1), dt.date(2031, 1, 2)]


def test_loose_raw_documents_are_read_whole_with_their_path_keys(spark, tmp_path):
    from matchmart.sources.raw_documents import read_raw_documents

    # Made-up documents laid out the way raw captures are stored.
    documents = {
        "raw/source_name:league_fixtures/source_date:2031-01-02/data001.json": '[{"id": 1},\n {"id": 2}]',
        "raw/source_name:league_gameweek_live/event_id:7/source_date:2031-01-03/data001.json": '{"elements": []}',
    }
    for relative, body in documents.items():
        target = tmp_path / relative
        target.parent.mkdir(parents=True)
        target.write_text(body)
    rows = {r.source_name: r for r in read_raw_documents(spark, str(tmp_path / "raw")).collect()}
    assert rows["league_fixtures"].body == documents["raw/source_name:league_fixtures/source_date:2031-01-02/data001.json"]
    assert rows["league_fixtures"].event_id is None
    assert rows["league_gameweek_live"].event_id == 7
    assert rows["league_gameweek_live"].source_date == dt.date(2031, 1, 3)


def test_section_report_and_contract_check_match_a_plain_reading(spark):
    from matchmart.plans import responses
    from matchmart.schemas import BOOTSTRAP_SECTIONS, EVENT_STATS_COLUMNS

    raw = load(spark, data_dir("odd"), "raw_responses")
    accepted = {
        r.response_id: r
        for r in raw.collect()
        if r.response_code == 200
        and {k.lower(): v for k, v in sorted((r.response_headers or {}).items(), key=lambda kv: kv[0] != "content-type")}.get("content-type")
        == "application/json"
    }

    def parsed(body):
        try:
            return json.loads(body)
        except (TypeError, ValueError):
            return None

    want_sections = set()
    want_missing = set()
    for rid, r in accepted.items():
        doc = parsed(r.body)
        if not isinstance(doc, dict):
            continue
        if r.source_name == "league_bootstrap":
            for key, value in doc.items():
                kind = "list" if isinstance(value, list) else "object" if isinstance(value, dict) else "scalar"
                items = len(value) if kind != "scalar" else 1
                want_sections.add((rid, key, key in BOOTSTRAP_SECTIONS, kind, items))
        elif r.source_name == "league_gameweek_live" and doc.get("elements"):
            elements = doc["elements"]
            for column in EVENT_STATS_COLUMNS:
                if column == "id":
                    present = any("id" in e for e in elements)
                else:
                    present = any(column in (e.get("stats") or {}) for e in elements)
                if not present:
                    want_missing.add((rid, column))
    got_sections = {tuple(r) for r in responses.section_select(raw).collect()}
    got_missing = {(r.response_id, r.missing_column) for r in responses.column_contract(raw).collect()}
    assert got_sections == want_sections
    assert got_missing == want_missing
