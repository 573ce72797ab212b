"""Probability of texts under a subword lattice.

A word's probability is the sum over all its segmentations into pieces of an
existing vocabulary, each weighted by the product of its pieces' unigram
probabilities.  A forward recursion in log space adds them up.  A text is its
words and one end mark, so its log probability is the sum over them.  The end
mark has its share of the same distribution as the pieces, so the
probabilities of all sequences of pieces add up to one.

The vocabulary file lists merge ranks, not probabilities; those are estimated
here from the pieces of all training words.  Every distinct word is scored
once, in the table of word counts.  Frequent words are looked up by hash in
arrays of bounded size that every task gets, all others by a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.arrow import parts, utf8
from matchmart.session import saved
from matchmart.tables import load

#: Most words that tasks look up themselves (about 24 bytes each).
FREQUENT_WORDS = 250_000
SMOOTHING = 0.1
#: Stands for a text's end in the table of counts; no word holds a line break.
END = b"\n"
WORD_START = "▁"


def vocabulary(folder: str | None = None) -> sentencepiece.SentencePieceProcessor:
    """The piece vocabulary ``piece_bpe_32k`` of ``folder`` (default: TOKENIZER_DIR)."""
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def word_counts(docs: DataFrame, held_out: str) -> DataFrame:
    """Every word and ``END`` with its count in training texts, 0 if it occurs in others only: (word, count)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, skipped in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = text.lower().split()
                if skipped:
                    counts.update(dict.fromkeys(words, 0))
                else:
                    counts.update(words)
                    counts[END] += 1
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.binary()), "count": pa.array(counts.values(), pa.int64())})

    found = docs.select(utf8("text"), F.coalesce(F.expr(held_out), F.lit(False))).mapInArrow(count, "word binary, count long")
    return found.groupBy("word").agg(F.sum("count").alias("count"))


def piece_scores(counts: DataFrame, texts: int, folder: str | None = None) -> tuple[dict[str, float], float]:
    """Natural log probability of every piece of the vocabulary and of a text's end, from the counted words of ``texts`` texts."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(folder)
        totals = np.zeros(pieces.get_piece_size(), "i8")
        for batch in batches:
            words = [word.decode("utf-8", "replace") for word in batch.column(0).to_pylist()]
            for ids, count in zip(pieces.encode(words, num_threads=1), batch.column(1).to_pylist(), strict=True):
                for i in ids:
                    totals[i] += count
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"piece": used, "count": totals[used]})

    trained = counts.where((F.col("count") > 0) & (F.col("word") != F.lit(END)))
    totals = trained.mapInArrow(split, "piece long, count long").groupBy("piece").agg(F.sum("count").alias("count")).toPandas()
    pieces = vocabulary(folder)
    weights = np.full(pieces.get_piece_size(), SMOOTHING)
    weights[totals["piece"]] += totals["count"]
    usable = [i for i in range(len(weights)) if not pieces.is_control(i) and not pieces.is_unknown(i)]
    end = texts + SMOOTHING
    log_all = math.log(weights[usable].sum() + end)
    return {pieces.id_to_piece(i): math.log(weights[i]) - log_all for i in usable}, math.log(end) - log_all


def prefixes(scores: dict[str, float]) -> dict[str, float | None]:
    """The pieces with their scores, and all beginnings of pieces, so that a search can stop early."""
    return {piece[:end]: None for piece in scores for end in range(1, len(piece))} | scores


def lattice_score(word: str, pieces: dict[str, float | None]) -> float:
    """Natural log of the summed probability of all segmentations of a word.

    ``pieces`` comes from ``prefixes``.  A character that is no piece itself
    can always be spelled with byte pieces.
    """
    text = WORD_START + word
    paths: list[list[float]] = [[] for _ in range(len(text) + 1)]
    paths[0].append(0.0)
    for start, here in enumerate(paths):
        best = max(here)
        total = best if len(here) == 1 else best + math.log(sum([math.exp(path - best) for path in here]))
        for end in range(start + 1, len(text) + 1):
            score = pieces.get(text[start:end], _NO_PIECE)
            if score is _NO_PIECE:
                break
            if score is not None:
                paths[end].append(total + score)
        if start < len(text) and pieces.get(text[start]) is None:
            paths[start + 1].append(total + sum(pieces[f"<0x{byte:02X}>"] for byte in text[start].encode()))
    return total


_NO_PIECE = object()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words)).view("i8")


def scored_words(counts: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Hash, training count and log10 lattice probability of every word: (hash, count, score)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = prefixes(scores)
        for batch in batches:
            words = batch.column(0).to_pylist()
            values = [lattice_score(word.decode("utf-8", "replace"), pieces) / math.log(10) for word in words]
            yield pa.RecordBatch.from_pydict({"hash": _hashes(words), "count": batch.column(1), "score": pa.array(values, pa.float64())})

    return counts.where(F.col("word") != F.lit(END)).mapInArrow(score, "hash long, count long, score double")


def text_scores(docs: DataFrame, held_out: str, tokenizer_dir: str | None = None, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Log10 probability of every whole text, trained on the texts where ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (smoothed word unigrams) and score (the lattice).
    A-Z are lowered; words are separated by ASCII white space; a null text
    counts as empty and consists of its end.  Repeated rows stay repeated.
    """
    counts = saved(word_counts(docs, held_out), "word-counts")
    total, distinct, texts = counts.agg(F.sum("count"), F.count_if(F.col("count") > 0), F.sum(F.when(F.col("word") == F.lit(END), F.col("count")))).first()
    total, texts = total or 0, texts or 0
    scores, end_score = piece_scores(counts, texts, tokenizer_dir)
    words = saved(scored_words(counts, scores), "word-scores")
    by_count = sorted((row["count"], row.n) for row in words.groupBy("count").agg(F.count(F.lit(1)).alias("n")).collect())
    least, room = 0, frequent
    for count, n in reversed(by_count):
        if (room := room - n) < 0:
            least = count + 1
            break
    known = words.where(F.col("count") >= least).toArrow()
    by_hash = np.argsort(known.column("hash").to_numpy())
    table = docs.sparkSession.sparkContext.broadcast(tuple(known.column(name).to_numpy()[by_hash] for name in ("hash", "count", "score")))
    log_all = math.log10(total + SMOOTHING * (distinct + 1))
    end = (math.log10(texts + SMOOTHING) - log_all, end_score / math.log(10))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, numbers, values = table.value
        logs = np.log10(numbers + SMOOTHING) - log_all
        row = TaskContext.get().partitionId() << 40
        for batch in chain.from_iterable(map(parts, batches)):
            out = []
            for text in batch.column(2).to_pylist():
                found = _hashes(text.lower().split())
                at = np.searchsorted(hashes[:-1], found)
                here = hashes[at] == found if len(hashes) else np.zeros(len(found), bool)
                at, row = at[here], row + 1
                n_known = int((numbers[at] > 0).sum()) + (texts > 0)
                out.append((row, len(found) + 1, n_known, end[0] + float(logs[at].sum()), end[1] + float(values[at].sum()), found[~here]))
            columns = [*batch.columns[:2], *(pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), _TYPES, strict=True))] if out else []
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "row", "n_tokens", "n_known", "base_score", "score", "rare"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), utf8("text"))
    # Stored, because the row numbers hold for one run only.
    near = saved(
        rows.mapInArrow(
            look_up,
            "doc_id long, held_out boolean, row long, n_tokens long, n_known long, base_score double, score double, rare array<long>",
        ),
        "text-scores",
    )
    rare = near.select("row", F.explode("rare").alias("hash")).join(words, "hash").groupBy("row")
    rare = rare.agg(
        F.count_if(F.col("count") > 0).alias("more_known"),
        F.sum(F.log10(F.col("count") + SMOOTHING) - log_all).alias("more_base"),
        F.sum("score").alias("more_score"),
    )
    return near.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))


def text_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from nine tenths of them."""
    return text_scores(load(spark, tables_dir, "documents"), "crc32(cast(doc_id AS string)) % 10 = 0")
