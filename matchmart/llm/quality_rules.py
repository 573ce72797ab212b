"""Quality rules: plain text measures and a likelihood ratio of trusted against raw text.

Every document is an n-gram sample: its tokens are runs of word characters and
runs of other characters, its n-grams are single tokens and neighbouring pairs,
hashed into a fixed number of buckets.  Two multinomials over the buckets are
counted, one on trusted documents and one on the whole corpus.  A document's
score is the mean log ratio of its n-grams, so length does not matter, and it
is kept when the score is at least a fixed threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.arrow import map_batches, parts, utf8
from matchmart.tables import load

BUCKETS = 1 << 16
#: Lowest mean log ratio of a document that is kept.
THRESHOLD = -0.06
#: Weight of the raw distribution in each bucket's estimate, in trusted n-grams.
PRIOR = 20.0
#: Most trusted documents that the target distribution is fitted on, unless a caller says otherwise.
TRUSTED_SAMPLE = 100_000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

_TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^0-9A-Za-z_\x80-\xff\s]+")
_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(set(range(256)) - set(_SYMBOLS))
_SPACE_AND_TAILS = bytes([9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)])

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ngram_buckets(text: bytes, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket of every token and of every pair of neighbouring tokens."""
    hashes = np.fromiter(map(crc32, _TOKEN.findall(text.lower())), "u8")
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([hashes % np.uint64(buckets), (pairs >> np.uint64(33)) % np.uint64(buckets)]).astype("i8")


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, twice = set(), set()
        for window in windows:
            (twice if window in seen else seen).add(window)
        covered = 0
        for i, window in enumerate(windows):
            if window in twice:
                repeated += i + WINDOW - max(i, covered)
                covered = i + WINDOW
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    # Bytes that continue a UTF-8 character are no characters of their own.
    word_chars = len(text.translate(None, _SPACE_AND_TAILS))
    return len(words), word_chars, len(text.translate(None, _NOT_SYMBOLS)), len(lines) - len(set(lines)), repeated


def log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, prior: float = PRIOR, trusted_sample: int | None = TRUSTED_SAMPLE
) -> np.ndarray:
    """Log ratio of each bucket's trusted to its raw probability.

    ``trusted`` lists the doc_id of trusted documents.  All documents count as
    raw text.  Trusted text is that of all trusted documents, or of
    ``trusted_sample`` chosen by a hash of their doc_id if there are more; so
    many ids are small enough to broadcast, and no text is shuffled.  With None
    all trusted documents count, and Spark picks the join.  Tasks count into
    arrays of ``buckets`` numbers.
    """
    marks = trusted.select(F.col("doc_id").alias("__trusted")).dropna().distinct()
    if trusted_sample is not None:
        marks = F.broadcast(marks.orderBy(F.xxhash64("__trusted"), "__trusted").limit(trusted_sample))
    rows = docs.select("doc_id", utf8("text")).join(marks, F.col("doc_id") == F.col("__trusted"), "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), "i8")
        for batch in batches:
            for text, is_trusted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = ngram_buckets(text, buckets)
                np.add.at(total[0], found, 1)
                if is_trusted:
                    np.add.at(total[1], found, 1)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_pydict({"bucket": used, "raw": total[0, used], "good": total[1, used]})

    counted = rows.select("text", F.col("__trusted").isNotNull()).mapInArrow(count, "bucket long, raw long, good long")
    sums = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas()
    raw, good = np.zeros(buckets), np.zeros(buckets)
    raw[sums["bucket"]], good[sums["bucket"]] = sums["raw"], sums["good"]
    expected = raw * (good.sum() / max(raw.sum(), 1))  # all 0 without trusted text, and so is every ratio
    return np.log((good + prior) / (expected + prior))


def verdict(text: bytes, ratios: np.ndarray, threshold: float = THRESHOLD) -> tuple:
    """The values of ``MEASURES``, then score, base_failed and kept for one text."""
    measured = measures(text)
    n_words, repeated = measured[0], measured[-1]
    found = ngram_buckets(text, len(ratios))
    score = float(ratios[found].mean()) if len(found) else 0.0
    failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
    return *measured, score, failed, not failed and score >= threshold


def quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, trusted_sample: int | None = TRUSTED_SAMPLE) -> DataFrame:
    """Measures, score and verdict of every document.

    Returns doc_id, ``MEASURES``, score, base_failed (too few words, or too many
    of them in repeated windows) and kept.  A null text counts as empty and
    fails; repeated rows stay repeated; without trusted documents every score
    is 0 and only the measures decide.  ``trusted_sample`` is that of ``log_ratios``.
    """
    ratios = log_ratios(docs, trusted, trusted_sample=trusted_sample)

    def judge(doc_id: list, text: list) -> dict:
        columns = zip(*(verdict(x, ratios, threshold) for x in text), strict=True)
        return {"doc_id": doc_id} | dict(zip([*MEASURES, "score", "base_failed", "kept"], map(list, columns), strict=True))

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), utf8("text")),
        judge,
        "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES) + ", score double, base_failed boolean, kept boolean",
    )


def keep_good(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, trusted_sample: int | None = TRUSTED_SAMPLE) -> DataFrame:
    """The documents that ``quality`` keeps, with all their columns, in one pass and without a join."""
    ratios = log_ratios(docs, trusted, trusted_sample=trusted_sample)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(parts, batches)):
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([verdict(x or b"", ratios, threshold)[-1] for x in texts], pa.bool_()))

    return docs.mapInArrow(chosen, docs.schema)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that people marked as good, and not as toxic."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def quality_rules_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every document, with the documents labelled good as trusted text."""
    return quality(load(spark, tables_dir, "documents"), trusted_documents(load(spark, tables_dir, "labels")))
