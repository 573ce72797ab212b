"""A text classifier with learned subword embeddings.

A document is the mean of its features' vectors: one for each word and one for
each of the word's character n-grams, all hashed into a table.  A softmax layer
turns the mean into class probabilities.  Vectors and layer are trained
together by stochastic gradient descent on a bounded sample of labelled
documents.

Mean and layer are linear, so for scoring each feature comes down to one
number, and a word to the sum of its features' numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, islice, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.arrow import map_batches, parts, utf8
from matchmart.tables import load

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAMS = (3, 4)
#: Most labelled documents that the classifier is fitted on.
SAMPLE = 4000
EPOCHS = 5
LEARNING_RATE = 0.5
_CACHED_WORDS = 500_000


def _crc_steps() -> np.ndarray:
    """What each value of a byte does to a CRC-32."""
    steps = np.arange(256, dtype="u4")
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_CRC_STEPS = _crc_steps()


def _gram_hashes(text: np.ndarray, n: int, count: int) -> np.ndarray:
    """CRC-32 of the ``n`` bytes from each of the first ``count`` positions, as ``zlib.crc32`` gives it.

    All n-grams go through each byte's step together; slicing out every one for
    a call of its own takes most of the time of scoring.
    """
    crc = np.full(count, 0xFFFFFFFF, "u4")
    for i in range(n):
        crc = _CRC_STEPS[(crc ^ text[i : i + count]) & 0xFF] ^ (crc >> 8)
    return ~crc


def feature_counts(words: Sequence[bytes]) -> np.ndarray:
    """How many features each word has."""
    lengths = np.fromiter(map(len, words), "i4") + 2
    return 1 + sum(np.maximum(lengths - n + 1, 0) for n in NGRAMS)


def word_features(*words: bytes, buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of each word and of all its character n-grams, with marks at its ends, one word after another."""
    text = np.array(bytearray(b"".join(b"<" + word + b">" for word in words) + bytes(max(NGRAMS))))
    lengths = np.fromiter(map(len, words), "i4") + 2
    # Bytes from each position to the end of its word: an n-gram starts where there are n of them.
    to_end = np.repeat(np.cumsum(lengths, dtype="i4"), lengths)
    to_end -= np.arange(len(to_end), dtype="i4")
    counts = feature_counts(words)
    # Where each word's next features go.
    place = np.cumsum(counts) - counts
    found = np.empty(counts.sum(), "i4")
    found[place] = np.fromiter(map(crc32, words), "u4") % buckets
    place += 1
    for n in NGRAMS:
        grams = np.maximum(lengths - n + 1, 0)
        at = np.repeat(place - np.cumsum(grams) + grams, grams)
        at += np.arange(len(at))
        found[at] = _gram_hashes(text, n, len(to_end))[to_end >= n] % buckets
        place += grams
    return found


def _in_portions(words: Iterable[bytes], size: int = 100_000) -> Iterator[list[bytes]]:
    """Words in lists of at most ``size`` bytes, a longer word alone, so that few features are in memory at a time."""
    portion, held = [], 0
    for word in words:
        if portion and held + len(word) > size:
            yield portion
            portion, held = [], 0
        portion.append(word)
        held += len(word)
    if portion:
        yield portion


def _by_word(values: np.ndarray, words: list[bytes]) -> Iterator[np.ndarray]:
    """The values of each word's features, from those of all the words."""
    counts = feature_counts(words)
    ends = np.cumsum(counts)
    return (values[start:end] for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True))


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, a word that repeats the one before it written as ``=``.

    So all repetitions share one learned vector, whatever the word is.
    """
    words = text.split()
    return words[:1] + [b"=" if word == last else word for last, word in pairwise(words)]


def _counted(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct features of each text and their shares."""
    known: dict[bytes, np.ndarray] = {}
    for text in texts:
        words = words_of(text)
        for new in _in_portions(set(words).difference(known)):
            known |= zip(new, _by_word(word_features(*new), new), strict=True)
        found = np.concatenate([np.empty(0, "i4"), *(known[word] for word in words)])
        features, counts = np.unique(found, return_counts=True)
        yield features, (counts / max(len(found), 1)).astype("f4")


def train(features: list[np.ndarray], shares: list[np.ndarray], classes: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the classifier; returns each bucket's part in the log odds of class 1, and the constant part.

    Without examples all are 0, which makes every probability one half.
    """
    random = np.random.default_rng(0)
    vectors = random.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps = EPOCHS * len(classes)
    for step in range(steps):
        if step % len(classes) == 0:
            order = random.permutation(len(classes))
        i = order[step % len(classes)]
        rate = LEARNING_RATE * (1 - step / steps)
        mean = shares[i] @ vectors[features[i]]
        odds = np.exp((logits := mean @ layer + bias) - logits.max())
        error = odds / odds.sum()
        error[classes[i]] -= 1
        # A feature's gradient is its share; scaling all shares of a text alike keeps the step's length free of the text's.
        vectors[features[i]] -= rate * np.outer(shares[i] / max(np.linalg.norm(shares[i]), 1e-9), layer @ error)
        layer -= rate * np.outer(mean, error)
        bias -= rate * 0.1 * error
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their doc_id.

    ``labels`` has doc_id and quality (0 or 1).
    """
    chosen = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", utf8("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def count(doc_id: list, quality: list, text: list) -> dict:
        features, shares = zip(*_counted(text), strict=True)
        kinds = pa.list_(pa.int32()), pa.list_(pa.float32())
        return {"doc_id": doc_id, "quality": pa.array(quality, pa.int32()), "features": pa.array(features, kinds[0]), "shares": pa.array(shares, kinds[1])}

    examples = map_batches(texts, count, "doc_id long, quality int, features array<int>, shares array<float>").toArrow()
    examples = examples.sort_by("doc_id")
    columns = [[np.asarray(x.values) for x in examples.column(name)] for name in ("features", "shares")]
    return train(*columns, examples.column("quality").to_numpy())


def scores(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Probability of class 1 for every whole text: (doc_id, score).

    A null text counts as empty and gets the score of the constant part alone.
    """
    weights, constant = model

    def totals(words: list[bytes]) -> np.ndarray:
        """For each word the sum of its features' weights and their number."""
        sums = [np.add.reduce(part) for part in _by_word(weights[word_features(*words)], words)]
        return np.column_stack([sums, feature_counts(words)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each new word gets the next number, which is its row of the table.
        numbers, table = defaultdict(count().__next__), np.empty((0, 2))
        for batch in batches:
            odds = []
            for part in parts(batch, 100):
                texts = [np.fromiter(map(numbers.__getitem__, words_of(text)), "i4") for text in part.column(1).to_pylist()]
                # New words are the last ones of the dict; from its end they are found without passing all the others.
                new = reversed([*islice(reversed(numbers), len(numbers) - len(table))])
                table = np.concatenate([table, *map(totals, _in_portions(new))])
                for text in texts:
                    total, n = table[text].cumsum(axis=0)[-1] if len(text) else (0.0, 1)
                    odds.append(constant + total / n)
                if len(numbers) > _CACHED_WORDS:
                    numbers, table = defaultdict(count().__next__), np.empty((0, 2))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.array(odds, "f8"))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), utf8("text")).mapInArrow(score, "doc_id long, score double")


def quality_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = scores(docs, fit(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
