"""Staging: captured documents -> date-partitioned staged tables.

For every feed the job

1. keeps the captures that pass the response checks and whose body is one
   complete JSON value of the feed's shape (an object, or an array for the
   fixtures feed);
2. picks, for every request (feed and parameters compared as JSON values)
   and capture day, the capture with the newest capture time (ties: the
   greatest response id), so redelivered, stale or late captures never
   replace a newer one;
3. flattens the chosen documents into staged rows and writes them under
   ``source_date`` partitions, replacing only the partitions its documents
   name -- a document that yields no rows still empties its partition.

The choice in step 2 is one aggregation without bodies; the chosen bodies are
then fetched by file and position.  Flattening is narrow (generators over the
parsed document), so one job handles any number of days.

Staged layout (``root`` is the staging folder)::

    root/source_name=league_bootstrap/element=<section>/source_date=D/   JSON lines, one item each
    root/source_name=league_fixtures/source_date=D/                      JSON lines, one fixture each
    root/source_name=league_gameweek_live/element=stats/event_id=N/source_date=D/    headed CSV
    root/source_name=league_gameweek_live/element=explain/event_id=N/source_date=D/  headed CSV
    root/total_players/source_date=D/                                    one bare number
    root/_manifest/                                                      one row per staged partition
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions import (
    canonical_json,
    capture_date,
    is_complete_json,
    json_whole_number,
    parse_fraction,
    reject_reason,
)
from matchmart.operators.dedup import newest_per_group
from matchmart.schemas import (
    BOOTSTRAP_SECTIONS,
    BOOTSTRAP_SOURCE,
    BOOTSTRAP_TABLES,
    EVENT_EXPLAIN_COLUMNS,
    EVENT_STATS_COLUMNS,
    FIXTURES_SOURCE,
    LIVE_BOOLEAN_FIELDS,
    LIVE_FRACTION_FIELDS,
    LIVE_SOURCE,
    LIVE_STATS_FIELDS,
)
from matchmart.session import document_reader, new_run_dir, saved
from matchmart.sources import staging_io
from matchmart.tables import load

#: JSON shape a feed's body must have, as the first character of the value.
FEED_SHAPES = {BOOTSTRAP_SOURCE: "{", FIXTURES_SOURCE: "[", LIVE_SOURCE: "{"}

#: Parquet settings for rows with bodies: pages and row groups are closed after a few megabytes, not after hundreds of rows.
BODY_PAGES = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 8, "parquet.page.size.row.check.max": 8}

#: Typed schema of a staged fixture (fields the jobs read; others stay in the files).
STAGED_FIXTURE_SCHEMA = (
    "id bigint, event bigint, team_h bigint, team_a bigint, team_h_difficulty bigint, team_a_difficulty bigint, "
    "team_h_score bigint, team_a_score bigint, kickoff_time string, "
    "stats array<struct<identifier: string, h: array<struct<element: bigint, value: bigint>>, "
    "a: array<struct<element: bigint, value: bigint>>>>"
)

STAGED_FIXTURE_COLUMNS = (
    "source_date",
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


def _live_field_type(name: str) -> str:
    if name in LIVE_FRACTION_FIELDS:
        return "double"
    if name in LIVE_BOOLEAN_FIELDS:
        return "boolean"
    return "bigint"


EVENT_STATS_SCHEMA = ", ".join(
    ["id bigint"] + [f"{f} {_live_field_type(f)}" for f in LIVE_STATS_FIELDS] + ["event_id bigint", "source_date date"]
)
EVENT_EXPLAIN_SCHEMA = (
    "id bigint, fixture bigint, identifier string, points bigint, value bigint, event_id bigint, source_date date"
)


# --------------------------------------------------------------------------
# Choosing documents


def _opens(opener: str) -> Column:
    # A complete JSON value is an object or an array exactly when its first
    # non-blank character opens one; no need to walk the parsed document.
    return F.col("body").rlike(f"^[ \\t\\r\\n]*\\{opener}")


def _accepted(source_name: str | None) -> Column:
    """Captures of ``source_name`` (``None``: any feed) that pass the response checks."""
    feed = F.col("source_name").isin(*FEED_SHAPES) if source_name is None else F.col("source_name") == source_name
    return feed & reject_reason(F.col("response_code"), F.col("response_headers")).isNull()


def _usable(source_name: str | None) -> Column:
    """Accepted captures whose body is one JSON value of the feed's shape.

    A bootstrap document that names a key twice cannot be split into sections,
    so it is not usable either and is reported as such.
    """
    names = FEED_SHAPES if source_name is None else [source_name]
    shape = F.lit(False)
    for name in names:
        shape = F.when(F.col("source_name") == name, _opens(FEED_SHAPES[name])).otherwise(shape)
    one_name_each = (F.col("source_name") != BOOTSTRAP_SOURCE) | F.try_parse_json("body").isNotNull()
    return _accepted(source_name) & F.coalesce(shape & is_complete_json(F.col("body")) & one_name_each, F.lit(False))


def with_places(raw: DataFrame) -> DataFrame:
    """``raw`` with the file and the position of every row.  Rows that no file holds are stored first."""
    place = [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")]
    try:
        return raw.select("*", *place)
    except AnalysisException:
        return saved(raw, "responses").select("*", *place)


def accepted_responses(raw: DataFrame) -> DataFrame:
    """The responses of all feeds that pass the response checks, stored anew so that reading them takes little memory.

    A landed file may keep the bodies of a thousand responses in one page, and
    whoever reads one of them unpacks them all.  So the landing table is read
    once, by a quarter of the cores, and every later pass reads the copy.
    """
    spark = raw.sparkSession
    path = new_run_dir(spark, "accepted-responses")
    rows = raw.where(_accepted(None)).coalesce(max(1, spark.sparkContext.defaultParallelism // 4))
    rows.write.options(**BODY_PAGES).parquet(path)
    return document_reader(spark).read.schema(rows.schema).parquet(path)


def chosen_documents(raw: DataFrame, source_name: str | None) -> DataFrame:
    """Newest usable capture per request and capture day of one feed (``None``: every feed).

    Columns: source_name, source_parameters (canonical JSON), source_date,
    response_id, source_datetime, source_url, body.

    Captures are compared without their bodies.  The bodies of the chosen ones
    are then fetched by file and position from the accepted captures of the feed:
    they are dealt out to tasks once and never sorted, and of a response that was
    delivered several times one copy is fetched.
    """
    placed = with_places(raw)
    usable = placed.where(_usable(source_name)).select(
        "source_name",
        canonical_json(F.col("source_parameters")).alias("source_parameters"),
        capture_date(F.col("source_datetime")).alias("source_date"),
        "response_id",
        "source_datetime",
        "source_url",
        "__file",
        "__row",
    )
    chosen = newest_per_group(
        usable,
        ["source_name", "source_parameters", "source_date"],
        ["source_datetime", "response_id"],
        keep=["response_id", "source_datetime", "source_url", "__file", "__row"],
    )
    bodies = placed.where(_accepted(source_name)).select("__file", "__row", "body")
    fetched = bodies.join(chosen.hint("shuffle_hash"), ["__file", "__row"])
    return fetched.select(*[c for c in chosen.columns if not c.startswith("__")], "body")


def rejected_documents(raw: DataFrame, source_name: str) -> DataFrame:
    """Captures of a feed that staging skips, with the reason."""
    reason = reject_reason(F.col("response_code"), F.col("response_headers"))
    return (
        raw.where((F.col("source_name") == source_name) & ~_usable(source_name))
        .select(
            "response_id",
            F.coalesce(reason, F.lit("unusable body")).alias("reason"),
            "source_name",
            capture_date(F.col("source_datetime")).alias("source_date"),
        )
        .distinct()
    )


def unparseable_documents(raw: DataFrame, source_name: str | None) -> DataFrame:
    """Captures of a feed (``None``: every feed) that pass the response checks but whose body staging cannot use."""
    return (
        raw.where(_accepted(source_name) & ~_usable(source_name))
        .select("response_id", "source_name", capture_date(F.col("source_datetime")).alias("source_date"))
        .distinct()
    )


# --------------------------------------------------------------------------
# Flattening


def bootstrap_items(docs: DataFrame, allowed: tuple[str, ...] = BOOTSTRAP_SECTIONS) -> DataFrame:
    """One row per allowed section item: (section, source_date, response_id, item).

    A list gives one row per item, an object one row per key (``{key:
    value}``), a scalar one row.  ``item`` is JSON text.
    """
    sections = docs.select(
        "source_date",
        "response_id",
        F.explode(F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")).alias("section", "value"),
    ).where(F.col("section").isin(*allowed))
    # The casts succeed only for the matching JSON type, which tells lists,
    # objects and scalars apart without building the value's schema.
    as_array = F.try_variant_get("value", "$", "array<variant>")
    as_map = F.try_variant_get("value", "$", "map<string,variant>")
    items = (
        F.when(as_array.isNotNull(), F.transform(as_array, lambda v: F.to_json(v)))
        .when(
            as_map.isNotNull(),
            F.transform(F.map_entries(as_map), lambda e: F.to_json(F.create_map(e["key"], e["value"]))),
        )
        .otherwise(F.array(F.to_json("value")))
    )
    return sections.select("section", "source_date", "response_id", F.explode(items).alias("item"))


def fixture_items(docs: DataFrame) -> DataFrame:
    """One row per fixture of a fixtures page: (source_date, response_id, item JSON text)."""
    return docs.select("source_date", "response_id", F.explode(F.from_json("body", "array<string>")).alias("item"))


def typed_fixtures(items: DataFrame) -> DataFrame:
    """Staged fixtures with the typed columns the jobs read."""
    parsed = items.select("source_date", F.from_json("item", STAGED_FIXTURE_SCHEMA).alias("f"))
    return parsed.select(
        "source_date",
        *[
            F.col("f.kickoff_time").try_cast("timestamp").alias("kickoff_time") if c == "kickoff_time" else F.col(f"f.{c}")
            for c in STAGED_FIXTURE_COLUMNS[1:]
        ],
    )


#: A live document read with every scalar as text, so one parse serves all
#: fields: fractions may be quoted or bare, and the conversions below decide.
LIVE_DOCUMENT_SCHEMA = (
    "struct<elements: array<struct<id: string, stats: struct<"
    + ", ".join(f"{f}: string" for f in LIVE_STATS_FIELDS)
    + ">, explain: array<struct<fixture: string, stats: array<struct<identifier: string, points: string, "
    "value: string>>>>>>>"
)


def _whole(text: Column) -> Column:
    """Text of an integral number as a long (``3``, ``"3"`` or ``3.0``); anything else null."""
    as_decimal = F.trim(text).try_cast("decimal(38,6)")
    return F.coalesce(
        F.trim(text).try_cast("bigint"), F.when(as_decimal == F.floor(as_decimal), as_decimal.cast("bigint"))
    )


def _live_value(text: Column, name: str) -> Column:
    kind = _live_field_type(name)
    if kind == "double":
        return parse_fraction(text)
    if kind == "boolean":
        return F.when(F.lower(F.trim(text)).isin("true", "false"), F.lower(F.trim(text)) == "true")
    return _whole(text)


def live_elements(docs: DataFrame) -> DataFrame:
    """One row per element of a live document, with the gameweek from the parameters.

    Both live tables come from these rows; a job that writes both stores them first, so each body is parsed once.
    """
    rows = docs.select(
        _event_id(docs).alias("event_id"),
        "source_date",
        "response_id",
        F.explode(F.from_json("body", LIVE_DOCUMENT_SCHEMA)["elements"]).alias("el"),
    )
    return rows.where(F.col("event_id").isNotNull())


def gameweek_stats_rows(elements: DataFrame) -> DataFrame:
    """One row per listed player of the live documents: event_id, source_date, response_id, id, 24 fields."""
    return elements.select(
        "event_id",
        "source_date",
        "response_id",
        _whole(F.col("el.id")).alias("id"),
        *[_live_value(F.col(f"el.stats.{f}"), f).alias(f) for f in LIVE_STATS_FIELDS],
    )


def gameweek_explain_rows(elements: DataFrame) -> DataFrame:
    """Scoring items per player and fixture; players or fixtures without items give null-padded rows."""
    elements = elements.select(
        "event_id",
        "source_date",
        "response_id",
        _whole(F.col("el.id")).alias("id"),
        F.explode_outer("el.explain").alias("ex"),
    )
    entries = elements.select(
        "event_id",
        "source_date",
        "response_id",
        "id",
        _whole(F.col("ex.fixture")).alias("fixture"),
        F.explode_outer("ex.stats").alias("st"),
    )
    return entries.select(
        "event_id",
        "source_date",
        "response_id",
        "id",
        "fixture",
        F.col("st.identifier").alias("identifier"),
        _whole(F.col("st.points")).alias("points"),
        _whole(F.col("st.value")).alias("value"),
    )


def total_players_rows(docs: DataFrame) -> DataFrame:
    """The entrant count of every bootstrap document that carries an integral one."""
    count = json_whole_number(F.try_parse_json("body"), "$.total_players")
    return docs.select("source_date", "response_id", count.alias("total_players")).where(
        F.col("total_players").isNotNull()
    )


# --------------------------------------------------------------------------
# Writing


@dataclass(frozen=True)
class StagingLayout:
    """Folders of the staged tables under one staging root."""

    root: str

    def feed(self, source_name: str) -> str:
        return f"{self.root.rstrip('/')}/source_name={source_name}"

    @property
    def bootstrap(self) -> str:
        return self.feed(BOOTSTRAP_SOURCE)

    @property
    def fixtures(self) -> str:
        return self.feed(FIXTURES_SOURCE)

    @property
    def event_stats(self) -> str:
        return f"{self.feed(LIVE_SOURCE)}/element=stats"

    @property
    def event_explain(self) -> str:
        return f"{self.feed(LIVE_SOURCE)}/element=explain"

    @property
    def total_players(self) -> str:
        return f"{self.root.rstrip('/')}/total_players"

    @property
    def manifest(self) -> str:
        return f"{self.root.rstrip('/')}/_manifest"

    def section(self, name: str) -> str:
        return f"{self.bootstrap}/element={name}"


def _partitions(df: DataFrame, cols: list[str]) -> list[dict]:
    # Partition keys only (days x tables of one run): a short list.
    return [r.asDict() for r in df.select(*cols).distinct().collect()]


def _clear_unwritten(spark: SparkSession, root: str, expected: DataFrame, written: DataFrame, cols: list[str], fmt: str) -> None:
    """Empty the partitions the input documents name but no row was written to.

    Only needed when the table existed before the write: a new table has no
    old partition to clear.
    """
    missing = expected.select(*cols).distinct().join(written.select(*cols).distinct(), cols, "left_anti")
    staging_io.clear_partitions(spark, root, _partitions(missing, cols), fmt)


def write_bootstrap(spark: SparkSession, docs: DataFrame, items: DataFrame, layout: StagingLayout) -> None:
    """Section items as JSON lines under ``element=<section>/source_date=D``."""
    rows = items.select(F.col("item"), F.col("section").alias("element"), "source_date")
    existed = staging_io.path_exists(spark, layout.bootstrap)
    staging_io.write_json_text(rows, "item", layout.bootstrap, ["element", "source_date"])
    if not existed:
        return
    # Every section of a rebuilt day, so that one missing from the newest capture goes too.
    sections = docs.select("source_date", F.explode(F.array(*map(F.lit, BOOTSTRAP_SECTIONS))).alias("element"))
    _clear_unwritten(spark, layout.bootstrap, sections, rows, ["element", "source_date"], "text")


def write_fixtures(spark: SparkSession, docs: DataFrame, items: DataFrame, layout: StagingLayout) -> None:
    """Fixture items as JSON lines under ``source_date=D``; every field of the feed is kept."""
    existed = staging_io.path_exists(spark, layout.fixtures)
    staging_io.write_json_text(items.select("item", "source_date"), "item", layout.fixtures, ["source_date"])
    if existed:
        _clear_unwritten(spark, layout.fixtures, docs, items, ["source_date"], "text")


def write_event_stats(spark: SparkSession, docs: DataFrame, stats: DataFrame, layout: StagingLayout) -> None:
    """Live stats as headed CSV under ``event_id=N/source_date=D``."""
    _write_live(spark, docs, stats, layout.event_stats, EVENT_STATS_COLUMNS)


def write_event_explain(spark: SparkSession, docs: DataFrame, explain: DataFrame, layout: StagingLayout) -> None:
    """Live scoring items as headed CSV under ``event_id=N/source_date=D``."""
    _write_live(spark, docs, explain, layout.event_explain, EVENT_EXPLAIN_COLUMNS)


def _write_live(spark: SparkSession, docs: DataFrame, rows: DataFrame, path: str, columns: tuple[str, ...]) -> None:
    partition_cols = ["event_id", "source_date"]
    existed = staging_io.path_exists(spark, path)
    staging_io.write_csv(rows, path, list(columns), partition_cols)
    if existed:
        named = docs.select(_event_id(docs).alias("event_id"), "source_date").where(F.col("event_id").isNotNull())
        _clear_unwritten(spark, path, named, rows, partition_cols, "csv")


def write_total_players(spark: SparkSession, docs: DataFrame, rows: DataFrame, layout: StagingLayout) -> None:
    """The entrant counts as one bare number per line under ``source_date=D``."""
    existed = staging_io.path_exists(spark, layout.total_players)
    staging_io.write_scalar_series(rows, "total_players", layout.total_players, ["source_date"])
    if existed:
        _clear_unwritten(spark, layout.total_players, docs, rows, ["source_date"], "text")


# --------------------------------------------------------------------------
# Reading staged tables back


def read_bootstrap(spark: SparkSession, layout: StagingLayout) -> DataFrame:
    """Staged section items: (section, source_date, item)."""
    rows = spark.read.schema("item string, element string, source_date date").text(layout.bootstrap)
    return rows.select(F.col("element").alias("section"), "source_date", "item")


def read_fixtures(spark: SparkSession, layout: StagingLayout) -> DataFrame:
    rows = spark.read.schema("item string, source_date date").text(layout.fixtures)
    return typed_fixtures(rows)


def read_event_stats(spark: SparkSession, layout: StagingLayout) -> DataFrame:
    rows = staging_io.read_csv(spark, layout.event_stats, EVENT_STATS_SCHEMA)
    return rows.select("event_id", "source_date", *EVENT_STATS_COLUMNS)


def read_event_explain(spark: SparkSession, layout: StagingLayout) -> DataFrame:
    rows = staging_io.read_csv(spark, layout.event_explain, EVENT_EXPLAIN_SCHEMA)
    return rows.select("event_id", "source_date", *EVENT_EXPLAIN_COLUMNS)


def read_total_players(spark: SparkSession, layout: StagingLayout) -> DataFrame:
    rows = staging_io.read_scalar_series(spark, layout.total_players, "total_players bigint, source_date date")
    return rows.select("source_date", "total_players")


# --------------------------------------------------------------------------
# Lineage


_PARTITION = ("staged_table", "source_date", "event_id")

_MANIFEST_SCHEMA = (
    "response_ids array<bigint>, source_url string, source_datetime timestamp_ntz, row_count bigint, "
    "staged_table string, source_date date, event_id bigint"
)


def _lineage(docs: DataFrame, tables: Column, event_id: Column, staged: DataFrame) -> DataFrame:
    """One row per staged partition: the documents that fed it and its number of staged rows.

    ``tables`` lists the staged tables that a document feeds; ``staged`` has a
    row for every staged one, with the columns of ``_PARTITION``.
    """
    fed = docs.select(F.explode(tables).alias("staged_table"), "source_date", event_id.alias("event_id"), "response_id", "source_url", "source_datetime")
    fed = fed.groupBy(*_PARTITION).agg(
        F.sort_array(F.collect_set("response_id")).alias("response_ids"),
        F.max_by(F.struct("source_url", "source_datetime"), F.struct("source_datetime", "response_id")).alias("__newest"),
    )
    counts = staged.groupBy(*_PARTITION).agg(F.count(F.lit(1)).alias("row_count"))
    joined = fed.join(counts, [fed[k].eqNullSafe(counts[k]) for k in _PARTITION], "left")
    return joined.select(
        *[fed[k] for k in _PARTITION],
        "response_ids",
        F.col("__newest.source_url").alias("source_url"),
        F.col("__newest.source_datetime").alias("source_datetime"),
        F.coalesce(counts["row_count"], F.lit(0)).alias("row_count"),
    )


def write_manifest(rows: DataFrame, layout: StagingLayout) -> None:
    """Replace the manifest rows of the partitions in ``rows``; every other row stays as it is."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*_PARTITION).parquet(layout.manifest)


def _event_id(docs: DataFrame) -> Column:
    params = F.try_parse_json(F.col("source_parameters"))
    return json_whole_number(F.when(F.schema_of_variant(params).startswith("OBJECT"), params), "$.event_id")


# --------------------------------------------------------------------------
# The staging job


@dataclass
class StagingResult:
    layout: StagingLayout
    rejected: DataFrame


def stage_feed(spark: SparkSession, docs: DataFrame, source_name: str, layout: StagingLayout) -> DataFrame:
    """Write the staged tables of one feed and return their manifest rows.

    ``docs`` are chosen documents of the feed; they are used several times and
    must be stored.
    """
    no_event = F.lit(None).cast("bigint")
    # Only the days written are counted: a short list, and a partition column of every staged table.
    written = F.col("source_date").isin([row[0] for row in docs.select("source_date").distinct().collect()])
    if source_name == BOOTSTRAP_SOURCE:
        write_bootstrap(spark, docs, bootstrap_items(docs), layout)
        write_total_players(spark, docs, total_players_rows(docs), layout)
        tables = F.array_intersect(F.json_object_keys("body"), F.array(*map(F.lit, BOOTSTRAP_TABLES)))
        staged = read_bootstrap(spark, layout).where(written).select(F.col("section").alias("staged_table"), "source_date", no_event.alias("event_id"))
        return _lineage(docs, tables, no_event, staged)
    if source_name == FIXTURES_SOURCE:
        write_fixtures(spark, docs, fixture_items(docs), layout)
        items = spark.read.schema("item string, source_date date").text(layout.fixtures).where(written)
        staged = items.select(F.lit("fixtures").alias("staged_table"), "source_date", no_event.alias("event_id"))
        return _lineage(docs, F.array(F.lit("fixtures")), no_event, staged)
    elements = saved(live_elements(docs), "live-elements")
    write_event_stats(spark, docs, gameweek_stats_rows(elements), layout)
    write_event_explain(spark, docs, gameweek_explain_rows(elements), layout)
    live = docs.withColumn("event_id", _event_id(docs)).where("event_id IS NOT NULL")
    staged = [
        read(spark, layout).where(written).select(F.lit(name).alias("staged_table"), "source_date", "event_id")
        for name, read in (("event_stats", read_event_stats), ("event_explain", read_event_explain))
    ]
    return _lineage(live, F.array(F.lit("event_stats"), F.lit("event_explain")), F.col("event_id"), staged[0].union(staged[1]))


def stage_all(spark: SparkSession, raw: DataFrame, root: str) -> StagingResult:
    """Stage every feed of ``raw`` under ``root`` and write the manifest last.

    The landing table is read once, for the staged tables and for the report of
    rejected documents.  The chosen documents of all feeds are used by several
    outputs, so they are stored once for this run, by feed, which also cuts the
    lineage before the writes.
    """
    layout = StagingLayout(root)
    path = new_run_dir(spark, "chosen-documents")
    accepted = accepted_responses(raw)
    documents = chosen_documents(accepted, None)
    # With one open file per feed, bodies need no sorting before they are written.
    documents.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(len(FEED_SHAPES)))
    documents.write.options(**BODY_PAGES).partitionBy("source_name").parquet(path)
    chosen = document_reader(spark).read.schema(documents.schema).parquet(path)
    arrived = [row[0] for row in chosen.select("source_name").distinct().collect()]
    manifest = [stage_feed(spark, chosen.where(F.col("source_name") == name), name, layout) for name in arrived]
    if manifest:
        write_manifest(reduce(DataFrame.unionByName, manifest), layout)
    return StagingResult(layout, unparseable_documents(accepted, None))


MANIFEST_COLUMNS = ("staged_table", "source_date", "event_id", "response_ids", "source_url", "source_datetime", "row_count")


def read_manifest(spark: SparkSession, layout: StagingLayout) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(layout.manifest).select(*MANIFEST_COLUMNS)


# --------------------------------------------------------------------------
# Entry points: stage into a fresh folder under the session's work root and
# return the staged table as read back.


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "raw_responses")


def _fresh_layout(spark: SparkSession, name: str) -> StagingLayout:
    return StagingLayout(new_run_dir(spark, name))


def _chosen(spark: SparkSession, tables_dir: str, source_name: str) -> DataFrame:
    return chosen_documents(_raw(spark, tables_dir), source_name)


def stage_bootstrap_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _fresh_layout(spark, "stage_bootstrap")
    docs = _chosen(spark, tables_dir, BOOTSTRAP_SOURCE)
    write_bootstrap(spark, docs, bootstrap_items(docs), layout)
    return read_bootstrap(spark, layout)


def stage_fixtures_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _fresh_layout(spark, "stage_fixtures")
    docs = _chosen(spark, tables_dir, FIXTURES_SOURCE)
    write_fixtures(spark, docs, fixture_items(docs), layout)
    return read_fixtures(spark, layout)


def stage_gameweek_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _fresh_layout(spark, "stage_gameweek")
    docs = _chosen(spark, tables_dir, LIVE_SOURCE)
    write_event_stats(spark, docs, gameweek_stats_rows(live_elements(docs)), layout)
    return read_event_stats(spark, layout)


def stage_gameweek_explain_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _fresh_layout(spark, "stage_gameweek")
    docs = _chosen(spark, tables_dir, LIVE_SOURCE)
    write_event_explain(spark, docs, gameweek_explain_rows(live_elements(docs)), layout)
    return read_event_explain(spark, layout)


def stage_total_players_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _fresh_layout(spark, "stage_total_players")
    docs = _chosen(spark, tables_dir, BOOTSTRAP_SOURCE)
    write_total_players(spark, docs, total_players_rows(docs), layout)
    return read_total_players(spark, layout)


def staging_manifest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = stage_all(spark, _raw(spark, tables_dir), _fresh_layout(spark, "staging").root)
    return read_manifest(spark, result.layout)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the staged tables, computed straight from the
# landing table without writing files.


def _chosen_documents_sql(source_name: str, json_type: str) -> str:
    return f"""
WITH acc AS (
  SELECT DISTINCT response_id, source_name, CAST(json(source_parameters) AS VARCHAR) AS p,
    CAST(source_datetime AS DATE) AS source_date, source_datetime, source_parameters, body
  FROM raw_responses
  WHERE source_name = '{source_name}' AND response_code = 200
    AND (SELECT e.value FROM (SELECT unnest(map_entries(response_headers)) AS e) t
         WHERE lower(e.key) = 'content-type'
         ORDER BY CASE WHEN e.key = 'content-type' THEN 0 ELSE 1 END, e.key LIMIT 1) = 'application/json'
    AND json_valid(body) AND json_type(body) = '{json_type}'),
docs AS (
  SELECT * FROM acc
  QUALIFY row_number() OVER (PARTITION BY source_name, p, source_date ORDER BY source_datetime DESC, response_id DESC) = 1)
"""


STAGED_FIXTURES_SQL = (
    _chosen_documents_sql(FIXTURES_SOURCE, "ARRAY")
    + """, items AS (
  SELECT source_date, unnest(from_json(body, '[{"id":"BIGINT","event":"BIGINT","team_h":"BIGINT","team_a":"BIGINT",
    "team_h_difficulty":"BIGINT","team_a_difficulty":"BIGINT","team_h_score":"BIGINT","team_a_score":"BIGINT",
    "kickoff_time":"VARCHAR","stats":[{"identifier":"VARCHAR","h":[{"element":"BIGINT","value":"BIGINT"}],
    "a":[{"element":"BIGINT","value":"BIGINT"}]}]}]')) AS f
  FROM docs)
SELECT source_date, f.id, f.event, f.team_h, f.team_a, f.team_h_difficulty, f.team_a_difficulty, f.team_h_score,
  f.team_a_score, TRY_CAST(f.kickoff_time AS TIMESTAMPTZ) AS kickoff_time, f.stats
FROM items
"""
)

_LIVE_ELEMENTS_SQL = (
    _chosen_documents_sql(LIVE_SOURCE, "OBJECT")
    + """, ev AS (
  SELECT *, CASE WHEN json_type(source_parameters, '$.event_id') IN ('UBIGINT', 'BIGINT')
                 THEN CAST(json_extract(source_parameters, '$.event_id') AS BIGINT)
                 WHEN json_type(source_parameters, '$.event_id') = 'VARCHAR'
                 THEN TRY_CAST(json_extract_string(source_parameters, '$.event_id') AS BIGINT) END AS event_id
  FROM docs),
el AS (
  SELECT event_id, source_date, unnest(from_json(json_extract(body, '$.elements'), '["JSON"]')) AS e
  FROM ev WHERE event_id IS NOT NULL)
"""
)


def _stats_field_sql(name: str) -> str:
    if name in LIVE_FRACTION_FIELDS:
        return f"TRY_CAST(trim(json_extract_string(e, '$.stats.{name}')) AS DOUBLE) AS {name}"
    if name in LIVE_BOOLEAN_FIELDS:
        return f"TRY_CAST(json_extract(e, '$.stats.{name}') AS BOOLEAN) AS {name}"
    return f"TRY_CAST(json_extract(e, '$.stats.{name}') AS BIGINT) AS {name}"


STAGED_EVENT_STATS_SQL = (
    _LIVE_ELEMENTS_SQL
    + "SELECT event_id, source_date, TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS id,\n  "
    + ",\n  ".join(_stats_field_sql(f) for f in LIVE_STATS_FIELDS)
    + "\nFROM el\n"
)

STAGED_EVENT_EXPLAIN_SQL = (
    _LIVE_ELEMENTS_SQL
    + """, ex AS (
  SELECT event_id, source_date, TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS id,
    unnest(CASE WHEN len(coalesce(from_json(json_extract(e, '$.explain'), '["JSON"]'), [])) = 0 THEN [NULL::JSON]
                ELSE from_json(json_extract(e, '$.explain'), '["JSON"]') END) AS x
  FROM el),
st AS (
  SELECT event_id, source_date, id, TRY_CAST(json_extract(x, '$.fixture') AS BIGINT) AS fixture,
    unnest(CASE WHEN len(coalesce(from_json(json_extract(x, '$.stats'), '["JSON"]'), [])) = 0 THEN [NULL::JSON]
                ELSE from_json(json_extract(x, '$.stats'), '["JSON"]') END) AS s
  FROM ex)
SELECT event_id, source_date, id, fixture, json_extract_string(s, '$.identifier') AS identifier,
  TRY_CAST(json_extract(s, '$.points') AS BIGINT) AS points, TRY_CAST(json_extract(s, '$.value') AS BIGINT) AS value
FROM st
"""
)

STAGED_TOTAL_PLAYERS_SQL = (
    _chosen_documents_sql(BOOTSTRAP_SOURCE, "OBJECT")
    + """
SELECT source_date, CASE
    WHEN json_type(body, '$.total_players') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(body, '$.total_players') AS BIGINT)
    WHEN json_type(body, '$.total_players') = 'VARCHAR'
      THEN TRY_CAST(trim(json_extract_string(body, '$.total_players')) AS BIGINT) END AS total_players
FROM docs
WHERE total_players IS NOT NULL
"""
)
