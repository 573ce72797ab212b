"""Long passages that several documents share, by sparse suffix arrays.

A full suffix array has an entry for every word.  Here only suffixes at
minimisers stay: positions whose three-word hash is the least of a run of
positions.  The choice depends on the words alone, so a shared passage keeps
the same suffixes in every document.  The suffixes are sorted, neighbours that
begin alike are compared, and their matches are extended to the right and to
the left.

A suffix travels with a hash of its first ``CORE`` words and one hash for every
passage of ``MIN_WORDS`` around them, never with its text.  Comparing these
tells how far two suffixes agree to the right and to the left, and documents
that differ in a single word are told apart.  Suffixes of one task with equal
surroundings are settled there and only one of them is sent on, so a passage
that a third of all documents share stays small.  Where a core has more
suffixes than fit in memory, Spark groups them by the passages instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.llm.arrow import utf8
from matchmart.session import saved
from matchmart.tables import load

MIN_WORDS = 50
CORE = 24
#: Of so many neighbouring positions at least one is kept; a passage of MIN_WORDS holds as many with their cores.
RUN = MIN_WORDS - CORE
#: Most suffixes of one core that are compared in memory.
BLOCK = 100_000


#: Bytes that are kept of a passage's hash, beside the eight of its core.
WIDTH = 6

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 and so on, modulo 2**64."""
    factors = np.full(n, base, "u8")
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of hashes over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sparse_suffixes(text: bytes) -> Iterator[tuple[int, int, int, bytes]]:
    """Minimiser suffixes of a text: (position, core hash, words before the first passage's end, passages).

    The passages are those of ``MIN_WORDS`` words that hold the whole core, in
    the order of their starts, ``WIDTH`` bytes of hash for each.  The third
    value is how many words the first of them has to the right of the core.
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, text.split()), "u8")
    n = len(hashes)
    if n < MIN_WORDS:
        return
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(hashes * _powers(_BASE, n), dtype="u8")])
    back = _powers(_INVERSE, n)

    def windows(size: int) -> np.ndarray:
        return _mixed((sums[size:] - sums[:-size]) * back[: n - size + 1])

    runs = np.lib.stride_tricks.sliding_window_view(windows(3)[: n - CORE + 1], RUN)
    cores = windows(CORE).view("i8")
    passages = windows(MIN_WORDS).astype("<u8").view("u1").reshape(-1, 8)[:, :WIDTH].tobytes()
    for at in np.unique(runs.argmin(axis=1) + np.arange(len(runs))).tolist():
        first = max(at - RUN, 0)
        yield at, int(cores[at]), first - at + RUN, passages[WIDTH * first : WIDTH * (at + 1)]


_SCHEMA = "core long, reach int, passages binary, doc_id long, starts array<int>, ends array<int>"


def _in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of each batch; what documents of the batch share in full becomes finished spans."""
    for batch in batches:
        places = defaultdict(list)
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for at, *around in sparse_suffixes(text):
                places[tuple(around)].append((doc_id, at))
        rows, finished = [], defaultdict(list)
        for (core, reach, passages), found in places.items():
            first = found[0][0]
            if any(doc_id != first for doc_id, _ in found):
                for doc_id, at in found:
                    start = at - RUN + reach
                    finished[doc_id].append((start, start + len(passages) // WIDTH - 1 + MIN_WORDS))
                found = found[:1]
            for doc_id in dict.fromkeys(doc_id for doc_id, _ in found):
                rows.append((core, reach, passages, doc_id, [at for own, at in found if own == doc_id], None))
        for doc_id, spans in finished.items():
            rows.append((doc_id, None, None, doc_id, *map(list, zip(*_merged(spans), strict=True))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True) if rows else [[]] * 6, _TYPES, strict=True)],
            _NAMES,
        )


_NAMES = ["core", "reach", "passages", "doc_id", "starts", "ends"]
_TYPES = (pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _extended(suffixes: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """Passages around one core: (doc_id, start, end) where a suffix of another document goes on alike.

    A passage of ``MIN_WORDS`` takes some of its words from the right of the
    core and the others from the left.  For each such split, suffixes with the
    same passage are found by lookup, so no pairs are compared.
    """
    places = defaultdict(list)
    for _, reach, passages, doc_id, starts, _ in suffixes:
        places[reach, passages].append((doc_id, starts))
    owners = {around: found[0][0] if all(doc_id == found[0][0] for doc_id, _ in found) else None for around, found in places.items()}
    agreed: dict[tuple, tuple[int, int]] = {}
    for n in range(RUN + 1):
        holders: dict[bytes, int | None] = {}  # None stands for several documents
        fits = []
        for around, owner in owners.items():
            reach, passages = around
            if n >= reach and (key := passages[WIDTH * (n - reach) : WIDTH * (n - reach + 1)]):
                fits.append((around, key))
                holders[key] = owner if holders.get(key, owner) == owner else None
        for around, key in fits:
            if holders[key] is None:
                agreed[around] = agreed.get(around, (n, n))[0], n
    for around, (least, most) in agreed.items():
        for doc_id, starts in places[around]:
            yield from ((doc_id, at - (RUN - least), at + CORE + most) for at in starts)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes that begin with the same core, and extend the matches.

    Yields passages, and unchanged the suffixes of cores that have more than ``BLOCK``.
    """

    def rows_of(spans: set[tuple[int, int, int]], crowded: list[tuple]) -> pa.RecordBatch:
        rows = [(None, None, None, doc_id, [start], [end]) for doc_id, start, end in spans] + crowded
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, _TYPES, strict=True)], _NAMES)

    same: list[tuple] = []
    crowded_core = None
    for batch in batches:
        spans: set[tuple[int, int, int]] = set()
        crowded: list[tuple] = []
        cores = batch.column(0).to_numpy()
        # Most cores occur once: only rows next to an equal core are looked at, and those at the edges of the batch.
        equal = np.ones(len(cores) + 1, bool)
        equal[1:-1] = cores[1:] == cores[:-1]
        looked_at = equal[1:] | equal[:-1] | np.asarray(batch.column(1).is_null())
        for row in zip(*(column.to_pylist() for column in batch.filter(pa.array(looked_at)).columns), strict=True):
            if row[1] is None:
                spans.update((row[3], start, end) for start, end in zip(row[4], row[5], strict=True))
            elif row[0] == crowded_core:
                crowded.append(row)
            elif same and same[0][0] == row[0] and len(same) == BLOCK:
                crowded_core = row[0]
                crowded += [*same, row]
                same = []
            else:
                if same and same[0][0] != row[0]:
                    spans.update(_extended(same) if len(same) > 1 else ())
                    same = []
                same.append(row)
        yield rows_of(spans, crowded)
    yield rows_of(set(_extended(same)), [])


def _crowded_passages(suffixes: DataFrame) -> DataFrame:
    """Passages around cores of any number of suffixes: (doc_id, start, end).

    As in ``_extended``, every split of a passage's words to both sides of the
    core is a key, and a key that two documents have is a shared passage.
    """
    last = F.col("reach") + F.length("passages") / WIDTH - 1
    splits = suffixes.select("*", F.explode(F.sequence("reach", last.cast("int"))).alias("n"))
    passage = F.col("passages").substr((F.col("n") - F.col("reach")) * WIDTH + 1, F.lit(WIDTH))
    keyed = splits.select(F.xxhash64("core", "n", passage).alias("key"), "doc_id", "starts", "n")
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("key")
    return (
        keyed.join(shared, "key")
        .select("doc_id", F.explode("starts").alias("at"), "n")
        .groupBy("doc_id", "at")
        .agg((F.col("at") - RUN + F.min("n")).alias("start"), (F.col("at") + CORE + F.max("n")).alias("end"))
        .select("doc_id", F.col("start").cast("long"), F.col("end").cast("long"))
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Longest runs of words that other documents repeat: (doc_id, start_word, end_word, n_words).

    Every run consists of overlapping passages of at least ``MIN_WORDS`` words
    that another doc_id holds too; ``end_word`` is exclusive.  Words are
    separated by ASCII white space and compared as they are.  Null, empty and
    short texts, and rows without doc_id, have none; a row repeated with its
    doc_id is the same document.
    """
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), utf8("text"))
    suffixes = rows.mapInArrow(_in_task, _SCHEMA)
    ordered = suffixes.repartition("core").sortWithinPartitions("core", "reach", "passages", "doc_id")
    compared = saved(ordered.mapInArrow(_neighbours, _SCHEMA), "repeated-passages")
    settled = compared.where("core IS NULL").select("doc_id", F.col("starts")[0].cast("long").alias("start"), F.col("ends")[0].cast("long").alias("end"))
    spans = settled.unionByName(_crowded_passages(compared.where("core IS NOT NULL"))).distinct()
    sorted_spans = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(sorted_spans.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("begins", F.when(F.col("start") <= reached, 0).otherwise(1))
    runs = begins.withColumn("run", F.sum("begins").over(sorted_spans.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy("doc_id", "run")
        .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"))
        .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"))
    )


def repeated_passages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least fifty words that several documents share."""
    return repeated_passages(load(spark, tables_dir, "documents"))
