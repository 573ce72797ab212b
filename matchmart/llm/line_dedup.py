"""Dropping lines that many documents repeat, with an index that grows batch by batch.

The index is a set of sorted runs, each a table of line hashes with the number
of documents that hold the line and the newest of them.  A new batch is merged
with the runs: lines that a run already settles are left out, and the others
become a run of their own.  Two runs of one size are merged into one of the next
level, so a corpus of n batches has about log n runs.

All runs are bucketed and sorted by the hash.  Spark therefore merges them with
each other and with a new batch without moving their rows.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.arrow import map_batches, utf8
from matchmart.session import new_run_dir, saved
from matchmart.sources.catalog import ensure_database, quote
from matchmart.tables import load

#: Shorter lines are never dropped.
MIN_CHARS = 40
#: Lines of fewer documents are never dropped.
MIN_DOCS = 5
#: Batches that a whole corpus is added in.
BATCHES = 6


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """Hash of a line without the white space around it and in lower case (A-Z); None if that is too short."""
    line = line.strip().lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode(errors="replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


class LineRuns:
    """The index: tables ``run_<first batch>_<last batch>`` of one database of the catalog.

    A run whose batches are all in a wider run is out of date and not read, so
    a merge that was interrupted does no harm.  A merge drops the runs that this
    object wrote; those of earlier sessions are left to their owner.
    """

    def __init__(self, spark: SparkSession, database: str, min_docs: int = MIN_DOCS) -> None:
        self.spark, self.database, self.min_docs = spark, database, min_docs
        self.written: set[tuple[int, int]] = set()

    def spans(self) -> list[tuple[int, int]]:
        """First and last batch of each current run, in order."""
        names = [row.tableName for row in self.spark.sql(f"SHOW TABLES IN {quote(self.database)}").collect()]
        spans = [tuple(map(int, found.groups())) for name in names if (found := re.fullmatch(r"run_(\d+)_(\d+)", name))]
        return sorted(x for x in spans if not any(y != x and y[0] <= x[0] and x[1] <= y[1] for y in spans))

    def _name(self, span: tuple[int, int]) -> str:
        return f"{self.database}.run_{span[0]}_{span[1]}"

    def _write(self, lines: DataFrame, span: tuple[int, int]) -> None:
        # As many buckets as a shuffle has partitions: each task then holds one bucket and writes one sorted file.
        spans = self.spans()
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if spans:
            described = self.spark.sql(f"DESCRIBE EXTENDED {quote(self._name(spans[0]))}").where("col_name = 'Num Buckets'")
            buckets = int(described.first().data_type)
        lines.write.bucketBy(buckets, "key").sortBy("key").saveAsTable(self._name(span))
        self.written.add(span)

    def _merged(self, spans: list[tuple[int, int]]) -> DataFrame:
        rows = self.spark.table(self._name(spans[0]))
        for span in spans[1:]:
            more = self.spark.table(self._name(span)).select("key", F.col("docs").alias("more_docs"), F.col("newest").alias("more_newest"))
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more_docs", F.lit(0))
            rows = rows.join(more, "key", "full_outer").select("key", docs.alias("docs"), F.greatest("newest", "more_newest").alias("newest"))
        return rows

    def add(self, holders: DataFrame) -> None:
        """Add a batch of lines as ``line_holders`` gives them."""
        lines = holders.groupBy("key").agg(F.sum(F.size("holders")).alias("docs"), F.max(F.array_max("holders")).alias("newest"))
        spans = self.spans()
        for span in spans:
            # A line that enough documents hold, one of them newer than all of this batch, has nothing to gain from it.
            settled = self.spark.table(self._name(span)).where(F.col("docs") >= self.min_docs)
            settled = settled.select(F.col("key").alias("settled_key"), F.col("newest").alias("settled_newest"))
            known = (F.col("key") == F.col("settled_key")) & (F.col("newest") <= F.col("settled_newest"))
            lines = lines.join(settled, known, "left_anti")
        batch = spans[-1][1] + 1 if spans else 0
        self._write(lines, (batch, batch))
        self._compact()

    def _compact(self) -> None:
        """Merge the last two runs as long as they are of one size."""
        while len(last := self.spans()[-2:]) == 2 and len({end - start for start, end in last}) == 1:
            self._write(self._merged(last), (last[0][0], last[-1][1]))
            for span in self.written.intersection(last):
                self.spark.sql(f"DROP TABLE {quote(self._name(span))}")
                self.written.remove(span)

    def repeated(self) -> DataFrame:
        """Lines that at least ``min_docs`` documents hold: (key, newest)."""
        return self._merged(self.spans()).where(F.col("docs") >= self.min_docs).select("key", "newest")


def line_holders(docs: DataFrame, batches: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """Lines of whole texts with the documents that hold them: (batch, key, holders).

    Documents are dealt out to ``batches`` batches by their id.  A line gets one
    row for some hundred documents, so one that all documents share stays small.
    """

    def holders(doc_id: list[int], batch: list[int], text: list[bytes]) -> dict[str, list]:
        found: dict[tuple[int, bytes], set[int]] = defaultdict(set)
        for own, n, whole in zip(doc_id, batch, text, strict=True):
            for line in whole.split(b"\n"):
                if key := line_key(line, min_chars):
                    found[n, key].add(own)
        return {"batch": [n for n, _ in found], "key": [key for _, key in found], "holders": list(map(list, found.values()))}

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    return map_batches(rows.select("doc_id", batch, utf8("text")), holders, "batch long, key binary, holders array<long>")


def without_lines(docs: DataFrame, holders: DataFrame, repeated: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Texts without their repeated lines: (doc_id, text, n_lines, n_dropped)."""

    def clean(doc_id: list[int], text: list[bytes], keys: list[list[bytes] | None]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": doc_id, "text": [], "n_lines": [], "n_dropped": []}
        for whole, own in zip(text, keys, strict=True):
            lines = kept = whole.split(b"\n")
            if own:
                doomed = set(own)
                kept = [line for line in lines if line_key(line, min_chars) not in doomed]
            out["text"].append(b"\n".join(kept).decode(errors="replace"))
            out["n_lines"].append(len(lines))
            out["n_dropped"].append(len(lines) - len(kept))
        return out

    older = F.explode(F.filter("holders", lambda doc_id: doc_id < F.col("newest"))).alias("doc_id")
    doomed = holders.join(repeated, "key").select("key", older).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    rows = docs.select(F.col("doc_id").cast("long"), utf8("text")).join(doomed, "doc_id", "left")
    return map_batches(rows, clean, "doc_id long, text string, n_lines long, n_dropped long")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop lines that at least ``MIN_DOCS`` documents hold, except in the document with the largest doc_id.

    Lines are compared without the white space around them and without case
    (A-Z); those under ``MIN_CHARS`` characters stay.  Returns per row doc_id,
    the text left, n_lines (before dropping) and n_dropped.  A null or empty
    text is one empty line.  Rows without doc_id stay whole and do not count;
    a row repeated with its doc_id counts as a document each time, at most once
    in some hundred rows.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "line-holders")
    line_holders(docs, BATCHES).write.partitionBy("batch").parquet(path)
    holders = spark.read.schema("key binary, holders array<long>, batch long").parquet(path)
    runs = LineRuns(spark, f"line_runs_{uuid.uuid4().hex}")
    ensure_database(spark, runs.database, new_run_dir(spark, "line-runs"))
    for batch in range(BATCHES):
        runs.add(holders.where(F.col("batch") == batch))
    repeated = saved(runs.repeated(), "repeated-lines")
    spark.sql(f"DROP DATABASE {quote(runs.database)} CASCADE")
    return without_lines(docs, holders, repeated)


def line_dedup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines, number of dropped lines and a digest of the text left, for every document."""
    cleaned = drop_repeated_lines(load(spark, tables_dir, "documents"))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)
