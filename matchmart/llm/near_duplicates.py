"""Near-duplicate documents by SimHash and pigeonring filtering.

A fingerprint has 64 bits, one vote per word shingle and bit.  Two documents
are linked when their fingerprints differ in at most three bits.

The 64 bits form a ring of four 16-bit segments.  By the pigeonring principle,
two fingerprints within three bits have a segment from which every chain of
consecutive segments stays within its share of the budget: no difference in
the first segment, at most one bit in the first two, at most two bits in the
first three.  Splitting the second and third segment into bytes turns this
into equality: at least two of those four bytes are equal too, one of them in
the second segment.  So candidates meet on 32 equal bits, the chain condition
prunes them, and only the rest get the full Hamming check.

Equal fingerprints are one vertex.  Buckets larger than a block are compared
block against block in separate tasks, and each comparison returns a spanning
forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.llm.arrow import map_batches, utf8
from matchmart.operators.components import connected_components
from matchmart.session import saved
from matchmart.tables import load

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints of one bucket that are compared in one task.
BLOCK = 2000

#: Byte pairs of the second (0, 1) and third (2, 3) segment of which one is equal in every chain.
EQUAL_BYTES = ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3))


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint: a bit is set if it is set in over half the shingles' hashes.

    A text with fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], ">u8")
    votes = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint of every whole text, as a signed number: (doc_id, bits)."""

    def hashed(doc_id, text):
        bits = np.array([simhash(x, shingle_words) for x in text], "u8").view("i8")
        return {"doc_id": doc_id, "bits": bits}

    return map_batches(docs.select(F.col("doc_id").cast("long"), utf8("text")), hashed, "doc_id long, bits long")


def _chained(x: np.ndarray, ring: int, max_bits: int) -> np.ndarray:
    """Whether differences ``x`` are within budget along the chain of segments that starts at ``ring``."""
    seen, good = np.zeros(len(x), "i8"), np.ones(len(x), bool)
    for length in range(1, 5):
        seen += np.bitwise_count(x >> np.uint64(48 - 16 * ((ring + length - 1) % 4)) & np.uint64(0xFFFF))
        good &= seen * 4 <= length * max_bits
    return good


def spanning_links(bits: np.ndarray, ring: int, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """A spanning forest, as index pairs, of the links that the chains from ``ring`` find."""
    links, rest, reached = [], np.arange(len(bits)), []
    while len(rest) or reached:
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        here = reached.pop()
        x = bits[rest] ^ bits[here]
        near = _chained(x, ring, max_bits)
        near[near] = np.bitwise_count(x[near]) <= max_bits
        found = rest[near]
        links += [(here, there) for there in found]
        reached += list(found)
        rest = rest[~near]
    return links


def fingerprint_links(vertices: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links between distinct fingerprints, enough to connect all within ``max_bits``: (src, dst).

    ``vertices`` has one row (vertex, bits) per distinct fingerprint.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the chains are made for at most {MAX_BITS} differing bits")
    keys = []
    for ring in range(4):
        turned = F.expr(f"shiftleft(bits, {16 * ring}) | shiftrightunsigned(bits, {64 - 16 * ring})") if ring else F.col("bits")
        part = lambda i, x=turned: F.shiftright(x, 40 - 8 * i).bitwiseAND(F.lit(255))
        first = F.shiftrightunsigned(turned, 48)
        for k, (i, j) in enumerate(EQUAL_BYTES):
            keys.append((first * 65536 + part(i) * 256 + part(j)) * 32 + ring * 5 + k)
    rows = vertices.select("vertex", "bits", F.explode(F.array(*keys)).alias("key"))
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(shared, "key").withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    # Block b of a bucket meets every other block once, in the task of their pair.
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("own", own).select("*", other.alias("other"))
    rows = rows.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "vertex", "bits")
    dealt = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            last = (batch[["key", "low", "high"]] == batch[["key", "low", "high"]].iloc[-1]).all(axis=1)
            kept = batch[last]
            yield linked(batch[~last])
        if kept is not None:
            yield linked(kept)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        vertex, bits, key = rows["vertex"].to_numpy(), rows["bits"].to_numpy().view("u8"), rows["key"].to_numpy()
        same = np.zeros(len(rows) + 1, bool)
        for name in ("key", "low", "high"):
            value = rows[name].to_numpy()
            same[1:-1] |= value[1:] != value[:-1]
        edges = np.flatnonzero(same)
        pairs = []
        for start, end in zip([0, *edges], [*edges, len(rows)], strict=True):
            if end - start > 1:
                ring = int(key[start] % 32 // 5)
                pairs += [(vertex[start + a], vertex[start + b]) for a, b in spanning_links(bits[start:end], ring, max_bits)]
        return pd.DataFrame(pairs, columns=["src", "dst"], dtype="int64")

    return dealt.mapInPandas(link, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document: (doc_id, fingerprint, component_id).

    A component holds all documents that links connect; its id is its smallest
    doc_id.  A null text counts as empty, and all texts without words share
    fingerprint 0.  Repeated rows stay repeated.  A row without doc_id has a
    fingerprint but takes no part in links, and its component is null.
    """
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    vertices = saved(marked.groupBy("bits").agg(F.min("doc_id").alias("vertex")).dropna(), "fingerprint-vertices")
    links = saved(fingerprint_links(vertices, max_bits), "fingerprint-links")
    components = connected_components(links)
    joined = vertices.join(components, "vertex", "left").select("bits", F.coalesce("component", "vertex").alias("component_id"))
    return marked.join(joined, "bits", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, the one with the smallest doc_id, with all its columns.

    Texts that share a doc_id are told apart, so none goes unless a near copy
    of it stays.  Of rows with equal doc_id and text one stays.  Rows without
    doc_id all stay.
    """
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))

    def hashed(doc_id, text, text_hash):
        return {"doc_id": doc_id, "text_hash": text_hash, "bits": np.array([simhash(x, shingle_words) for x in text], "u8").view("i8")}

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), utf8("text"), text_hash.alias("text_hash"))
    marked = map_batches(rows, hashed, "doc_id long, text_hash long, bits long")
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    vertices = saved(marked.groupBy(F.col("bits").alias("vertex")).agg(first), "distinct-fingerprints")
    components = connected_components(saved(fingerprint_links(vertices.select("vertex", F.col("vertex").alias("bits")), max_bits), "fingerprint-links"))
    groups = vertices.join(components, "vertex", "left").groupBy(F.coalesce("component", "vertex")).agg(F.min("first").alias("first"))
    kept = saved(groups.select(F.col("first.doc_id").alias("__doc_id"), F.col("first.text_hash").alias("__text_hash")), "kept-documents")
    keyed = docs.withColumns({"__doc_id": F.col("doc_id").cast("long"), "__text_hash": text_hash})
    nth = F.row_number().over(Window.partitionBy("__doc_id", "__text_hash").orderBy("__doc_id"))
    rest = keyed.join(kept, ["__doc_id", "__text_hash"], "left_semi").withColumn("__nth", nth).where("__nth = 1")
    return rest.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the documents by three-word shingles."""
    return near_duplicates(load(spark, tables_dir, "documents"))
