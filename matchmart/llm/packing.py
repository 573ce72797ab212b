"""Packing documents into fixed-length training sequences.

Best-fit packing with large-item matching.  A piece longer than a third of a
sequence shares it with at most one other such piece, so those are matched
first: the longest with the longest partner that fits.  Shorter pieces then
fill the remaining gaps, each going where it fits most tightly.

Pieces of equal length are interchangeable, so the plan is made on the
histogram of lengths, which has at most ``capacity`` entries however large the
corpus is.  Every piece finds its place in the plan by its rank among the
pieces of its length; ranks come from counts per task, so no length, however
common, is gathered in one task.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.llm.arrow import parts
from matchmart.session import saved
from matchmart.tables import load

CAPACITY = 1024
DOCUMENT_END = 2

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space, as Unicode defines it.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def byte_bpe(folder: str | None = None, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary ``byte_bpe_50k`` of ``folder`` (default: TOKENIZER_DIR).

    It gives the ids that the same vocabulary gives in the ``tokenizers``
    library, in about a seventh of the time.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=pattern, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(text: str, folder: str | None = None, special: str | set[str] = "all") -> list[int]:
    """Token ids of a text; ``special`` names the special tokens that are read as such.

    The split pattern gives up on very long blank runs.  Such a run is taken as
    one piece, without its last character if something follows, as the pattern would.
    """
    encoder, ids, at = byte_bpe(folder), [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoder.encode(text[at : run.start()], allowed_special=special, disallowed_special=())
        ids += byte_bpe(folder, r"[\s\S]+").encode_ordinary(text[run.start() : end])
        at = end
    return ids + encoder.encode(text[at:], allowed_special=special, disallowed_special=())


def token_pieces(
    docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Tokenise whole documents and cut those longer than ``capacity``.

    A document is its text's ids and a closing ``DOCUMENT_END``; a null text
    counts as empty.  All pieces of a cut document are full but the first,
    which takes the rest.  Returns doc_id, piece, start, length, ids_crc32,
    with ``keep_ids`` also token_ids, and the columns ``task`` and ``slot``: the
    piece was the ``slot``-th of its length in that task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [0] * (capacity + 1)
        task = TaskContext.get().partitionId()
        for batch in chain.from_iterable(map(parts, batches)):
            out = defaultdict(list)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*token_ids(text or "", tokenizer_dir), DOCUMENT_END], "<u4")
                ends = range(len(ids) - (len(ids) - 1) // capacity * capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    own = ids[start:end]
                    row = (doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), task, seen[len(own)])
                    for name, value in zip(names, row, strict=False):
                        out[name].append(value)
                    if keep_ids:
                        out["token_ids"].append(own.astype("i4"))
                    seen[len(own)] += 1
            yield pa.RecordBatch.from_pydict({name: pa.array(out[name], types[name]) for name in types})

    types = {
        "doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
        "ids_crc32": pa.int64(), "task": pa.int32(), "slot": pa.int64(),
    } | ({"token_ids": pa.list_(pa.int32())} if keep_ids else {})
    names = list(types)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, slot long"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, schema + (", token_ids array<int>" if keep_ids else ""))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length.

    Returns runs (length, first_rank, first_sequence, offset, per_sequence):
    from that rank on, pieces of that length fill consecutive sequences from
    ``first_sequence`` on, ``per_sequence`` in each, side by side from ``offset``.
    """
    left, placed, runs = dict(counts), defaultdict(int), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: ranges (first sequence, how many)
    opened = 0

    def put(length: int, first: int, sequences: int, offset: int, each: int) -> None:
        runs.append((length, placed[length], first, offset, each))
        placed[length] += sequences * each
        left[length] -= sequences * each

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= capacity - length and left[x] > (x == length)), None)
            n = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            put(length, opened, n, 0, 1)
            if partner is not None:
                put(partner, opened, n, length, 1)
            gaps[capacity - length - (partner or 0)].append((opened, n))
            opened += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            room = min((gap for gap, ranges in gaps.items() if gap >= length and ranges), default=None)
            if room is None:
                room, most = capacity, -(-left[length] // (capacity // length))
                gaps[room].append((opened, most))
                opened += most
            first, free = gaps[room].pop()
            each = min(room // length, left[length])
            n = min(free, left[length] // each)
            put(length, first, n, capacity - room, each)
            gaps[room - each * length].append((first, n))
            if free > n:
                gaps[room].append((first + n, free - n))
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every stored piece its sequence_id and its offset in that sequence.

    ``pieces`` comes from ``token_pieces`` and must be stored, since task and
    slot would change if it were computed again in another order.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {row.length: row.n for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_sequences(counts, capacity)), "i8").reshape(-1, 5)
    starts = runs[:, 0] << 44 | runs[:, 1]  # length and rank in one sortable number

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            rank = batch.column(batch.schema.get_field_index("rank")).to_numpy()
            run = runs[np.searchsorted(starts, length << 44 | rank, "right") - 1]
            nth = rank - run[:, 1]
            sequence, offset = run[:, 2] + nth // run[:, 4], run[:, 3] + nth % run[:, 4] * length
            columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name != "rank"}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("slot"))
    ranked = ranked.select(*[c for c in pieces.columns if c not in ("task", "slot")], "rank")
    types = [f"{name} {kind}" for name, kind in ranked.dtypes if name != "rank"]
    return ranked.mapInArrow(place, ", ".join([*types, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its place.

    An empty table gives no rows.  Repeated rows are packed as often as they
    occur.  Other columns of ``docs`` are ignored.
    """
    pieces = saved(token_pieces(docs, capacity, tokenizer_dir, keep_ids), "token-pieces")
    return pack(pieces, capacity)


def packed_sequences_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 1024 tokens."""
    return pack_documents(load(spark, tables_dir, "documents"))
