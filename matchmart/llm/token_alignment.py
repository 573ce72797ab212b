"""Aligning the tokens of two tokenizers over the bytes of the same texts.

Both tokenizers report where their tokens lie: the byte-level one in characters,
the piece model in bytes.  Where a character takes one byte those spans are exact.
Around longer characters they are coarse, since several tokens can share one
character, and the ends of tokens come from the bytes that the tokens stand for.
Places where tokens of both end cut a text into groups, and within a group every
token of one side is linked with every token of the other.

Neither tokenizer has tokens that reach across a single blank between two other
characters, so texts are aligned word by word, and a word that comes again costs
a lookup.  How many documents link a pair of tokens is counted in two steps:
documents are put into blocks with one list of pairs each, and only those lists,
not the links of every document, meet the corpus-wide counts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.arrow import parts, utf8
from matchmart.session import saved
from matchmart.tables import load

#: A single blank between two other characters; no token reaches across it.
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
#: Characters of the words whose alignment a worker remembers.
REMEMBERED = 4_000_000
#: Groups with more links than that have their tokens counted first.
CROWDED = 256
#: What stands behind a token id in the text of a group: another token, the other side, another group, another word.
MARKS = (",", "|", ";", "\n")
#: Characters of text after which a block of documents is closed.
BLOCK = 2_000_000


class WordAligner:
    """Aligned words of two vocabularies, each worked out once and then looked up.

    Every word has a number.  ``texts`` holds its groups as text, ``sizes`` its
    tokens on both sides, groups and links, and ``pairs`` and ``weights`` from
    ``begins`` on its linked pairs of token ids and how often they are linked.
    The number of a word that the tokens do not give back byte by byte is -1.
    """

    def __init__(self, folder: str) -> None:
        self.first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.first.encode_special_tokens = True  # their names in a text are plain text
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        own_names = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the byte-level alphabet writes as themselves
        others = [byte for byte in range(256) if byte not in own_names]
        alphabet = {chr(byte): byte for byte in own_names} | {chr(256 + i): byte for i, byte in enumerate(others)}
        special = {token.content for token in self.first.get_added_tokens_decoder().values()}
        vocabulary = self.first.get_vocab()
        self.first_bytes = {n: b"" if token in special else bytes(alphabet[c] for c in token) for token, n in vocabulary.items()}
        pieces = [self.second.id_to_piece(n) for n in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(n) else piece.replace("▁", " ").encode() for n, piece in enumerate(pieces)
        ]
        self.first_sizes = np.zeros(max(self.first_bytes) + 1, np.int64)
        self.first_sizes[[*self.first_bytes]] = [*map(len, self.first_bytes.values())]
        self.second_sizes = np.array([*map(len, self.second_bytes)])
        self.marked = [f"{n}{mark}" for n in range(max(len(self.first_sizes), len(pieces))) for mark in MARKS]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.characters = 0
        self.texts: list[str] = []
        self.sizes = array("q")
        self.begins = array("q", [0])
        self.pairs = array("q")
        self.weights = array("q")

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet, all at once: side by side they are one text."""
        self.characters += sum(map(len, words))
        first = self.first.encode_batch([" " + word for word in words], add_special_tokens=False)
        second = self.second.encode(words, return_type="offset_mapping", return_bytes=True, num_threads=1)
        known, long, a_ids, a_ends, b_ids, b_ends = [], [], [], [], [], []
        for word, a, b in zip(words, first, second, strict=True):
            own, other, whole = a.ids, b["ids"], b" " + word.encode()
            if b"".join([self.first_bytes[n] for n in own]) == whole == b"".join([self.second_bytes[n] for n in other]):
                self.numbers[word] = len(self.texts) + len(known)
                known.append(len(whole))
                long.append(len(whole) > len(word) + 1)  # has characters of several bytes
                a_ids.append(own)
                b_ids.append(other)
                a_ends += [end for _, end in a.offsets]
                b_ends += [end + 1 for _, end in b["offsets"]]  # these spans leave out the blank before the word
            else:
                self.numbers[word] = -1
        if not known:
            return
        a_word, b_word = (np.repeat(np.arange(len(known)), [*map(len, ids)]) for ids in (a_ids, b_ids))
        a, b = np.fromiter(chain(*a_ids), np.int64), np.fromiter(chain(*b_ids), np.int64)
        before, refined = np.cumsum([0, *known[:-1]]), np.array(long)
        a_ends = np.where(refined[a_word], np.cumsum(self.first_sizes[a]), before[a_word] + a_ends)
        b_ends = np.where(refined[b_word], np.cumsum(self.second_sizes[b]), before[b_word] + b_ends)

        # A group goes up to a place where tokens of both sides end; some tokens have no byte of their own.
        a_last, b_last = np.flatnonzero(np.isin(a_ends, b_ends)), np.flatnonzero(np.isin(b_ends, a_ends))
        word = a_word[a_last]
        a_from, b_from = np.r_[0, a_last[:-1] + 1], np.r_[0, b_last[:-1] + 1]
        n_a, n_b = a_last + 1 - a_from, b_last + 1 - b_from
        self.texts += self._groups_as_text(a, b, n_a, n_b, np.r_[word[1:] != word[:-1], True])

        crowded = n_a * n_b > CROWDED
        links = np.where(crowded, 0, n_a * n_b)
        group = np.repeat(np.arange(len(links)), links)
        nth = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        pairs, weights, of = a[a_from[group] + nth // n_b[group]] << 32 | b[b_from[group] + nth % n_b[group]], np.ones(len(group), np.int64), word[group]
        for g in np.flatnonzero(crowded):  # few different tokens, many times
            x, x_times = np.unique(a[a_from[g] : a_last[g] + 1], return_counts=True)
            y, y_times = np.unique(b[b_from[g] : b_last[g] + 1], return_counts=True)
            pairs = np.r_[pairs, (x[:, None] << 32 | y).ravel()]
            weights = np.r_[weights, np.outer(x_times, y_times).ravel()]
            of = np.r_[of, np.full(len(x) * len(y), word[g])]
        order = np.argsort(of, kind="stable")
        self.pairs.frombytes(pairs[order].tobytes())
        self.weights.frombytes(weights[order].tobytes())
        self.begins.frombytes((self.begins[-1] + np.cumsum(np.bincount(of, minlength=len(known)))).tobytes())
        per_word = [np.bincount(word, column, len(known)) for column in (n_a, n_b, np.ones(len(word)), n_a * n_b)]
        self.sizes.frombytes(np.array(per_word).T.astype(np.int64).tobytes())

    def _groups_as_text(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, last_of_word: np.ndarray) -> list[str]:
        """For every word its groups with their token ids, such as ``11,12|7;13|8,9``."""
        group_a, group_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        a_done, b_done = np.cumsum(n_a), np.cumsum(n_b)
        out = np.empty((len(a) + len(b), 2), np.int64)  # ids, and the number of the mark behind each
        out[np.arange(len(a)) + (b_done - n_b)[group_a]] = np.array([a, np.isin(np.arange(len(a)), a_done - 1)]).T
        ends = np.isin(np.arange(len(b)), b_done - 1)
        out[np.arange(len(b)) + a_done[group_b]] = np.array([b, np.where(ends, 2 + last_of_word[group_b], 0)]).T
        return "".join(map(self.marked.__getitem__, (out[:, 0] * len(MARKS) + out[:, 1]).tolist())).split("\n")[:-1]


@lru_cache(maxsize=1)
def _aligner(folder: str) -> WordAligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
    return WordAligner(folder)


_ROW = {
    "block": pa.int64(), "doc_id": pa.int64(),
    "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(),
    "pairs": pa.list_(pa.int32()), "links": pa.list_(pa.int64()),
    "all_pairs": pa.list_(pa.int64()), "documents": pa.list_(pa.int64()),
}
_COLUMNS = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,"
    " pairs array<int>, links array<long>, all_pairs array<long>, documents array<long>"
)


def align_block(aligner: WordAligner, texts: list[str], digest: bool) -> dict[str, pa.Array]:
    """Columns of a block: a row for each text and a last one for the pairs of all of them."""
    if aligner.characters > REMEMBERED:
        aligner.forget()
    words = [WORD_BREAK.split(text) if text else [] for text in texts]
    aligner.learn(list(set().union(*words) - aligner.numbers.keys()))
    numbers = [[*map(aligner.numbers.__getitem__, own)] for own in words]
    numbers = [[] if -1 in own else own for own in numbers]
    groups = [";".join(map(aligner.texts.__getitem__, own)) for own in numbers]
    if digest:
        groups = [text and sha256(text.encode()).hexdigest() for text in groups]

    n_words = np.array([*map(len, numbers)])
    flat = np.fromiter(chain.from_iterable(numbers), np.int64, n_words.sum())
    text_of_word = np.repeat(np.arange(len(texts)), n_words)
    sizes = np.zeros((len(texts), 4), np.int64)
    np.add.at(sizes, text_of_word, np.frombuffer(aligner.sizes, np.int64).reshape(-1, 4)[flat])

    begins = np.frombuffer(aligner.begins, np.int64)
    first, own = begins[flat], begins[flat + 1] - begins[flat]
    at = np.arange(own.sum()) + np.repeat(first - np.cumsum(own) + own, own)
    all_pairs, pair = np.unique(np.frombuffer(aligner.pairs, np.int64)[at], return_inverse=True)
    key = np.repeat(text_of_word, own) * max(1, len(all_pairs)) + pair
    order = np.argsort(key)
    starts = np.flatnonzero(np.r_[True, np.diff(key[order]) > 0][: len(key)])
    links = np.add.reduceat(np.frombuffer(aligner.weights, np.int64)[at][order], starts) if len(starts) else np.zeros(0, np.int64)
    text, pair = np.divmod(key[order][starts], max(1, len(all_pairs)))
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))

    ends = pa.array([*cuts, len(pair)], pa.int32())  # the last row has no pairs of its own
    none = [None] * len(texts)
    return {
        **{name: pa.array([*column.tolist(), None], pa.int64()) for name, column in zip(("n_a", "n_b", "n_groups", "n_links"), sizes.T, strict=True)},
        "groups": pa.array([*groups, None], pa.string()),
        "pairs": pa.ListArray.from_arrays(ends, pa.array(pair, pa.int32())),
        "links": pa.ListArray.from_arrays(ends, pa.array(links)),
        "all_pairs": pa.array([*none, all_pairs], pa.list_(pa.int64())),
        "documents": pa.array([*none, np.bincount(pair, minlength=len(all_pairs))], pa.list_(pa.int64())),
    }


def aligned_blocks(docs: DataFrame, tokenizer_dir: str | None = None, digest: bool = False) -> DataFrame:
    """Aligned texts in blocks, and with each block a row without doc_id that has its pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        blocks = count(TaskContext.get().partitionId() << 32)

        def block(doc_ids: list[int], texts: list[str]) -> pa.RecordBatch:
            columns = align_block(aligner, texts, digest)
            columns |= {"block": pa.array([next(blocks)] * (len(texts) + 1)), "doc_id": pa.array([*doc_ids, None], pa.int64())}
            return pa.RecordBatch.from_arrays([columns[name] for name in _ROW], schema=pa.schema(_ROW))

        doc_ids, texts, characters = [], [], 0
        for part in chain.from_iterable(map(parts, batches)):
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                texts.append(text.decode(errors="replace"))
                characters += len(text)
                if characters > BLOCK:
                    yield block(doc_ids, texts)
                    doc_ids, texts, characters = [], [], 0
        if texts:
            yield block(doc_ids, texts)

    return docs.select(F.col("doc_id").cast("long"), utf8("text")).mapInArrow(run, _COLUMNS)


def _summed(key: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the counts of the links of every text of a block."""
    documents, best = np.zeros((2, counts.num_rows), np.int64)
    documents[counts["pair_number"]] = counts["documents"]
    best[counts["pair_number"]] = counts["best"]
    pairs, links = texts["pairs"].combine_chunks(), texts["links"].combine_chunks()
    offsets = pairs.offsets.to_numpy()
    pair, times = pairs.values.to_numpy(), links.values.to_numpy()
    out = texts.drop_columns(["block", "pairs", "links"])
    for name, value in (("n_best", best), ("count_sum", documents)):
        total = np.cumsum(np.r_[0, value[pair] * times])
        out = out.append_column(name, pa.array(total[offsets[1:]] - total[offsets[:-1]]))
    return out


def aligned_tokens(docs: DataFrame, tokenizer_dir: str | None = None, digest: bool = False) -> DataFrame:
    """Align the tokens of both vocabularies in whole texts, each read with a blank before it.

    Returns per row doc_id, the numbers of tokens on both sides (n_a, n_b), of
    groups and of links (every pair of tokens that share a group); ``groups``,
    the token ids as ``a1,a2|b1;a3|b2,b3``, or its SHA-256 with ``digest``;
    n_best, how many links join a token with the one that most documents link
    it to (ties included), and count_sum, the documents that have each link's
    pair, summed over links.

    Names of special tokens in a text are plain text.  Null and empty texts, and
    those that the tokens of either side do not give back byte by byte, have no
    tokens: zeros and an empty string.  Every row counts as a document, repeated
    ones too.  An empty table gives no rows.
    """
    blocks = saved(aligned_blocks(docs, tokenizer_dir, digest), "aligned-blocks")
    lists = blocks.where("all_pairs IS NOT NULL")
    listed = lists.select(F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("all_pairs", "documents")).alias("pair_number", "listed"))
    listed = listed.select("of_block", "pair_number", F.col("listed.all_pairs").alias("pair"), F.col("listed.documents").alias("own"))
    counts = listed.groupBy("pair").agg(F.sum("own").alias("documents")).withColumn("token", F.shiftright("pair", 32))
    # At most one row for each entry of the first vocabulary, whatever the corpus.
    most = F.broadcast(counts.groupBy("token").agg(F.max("documents").alias("most")))
    rated = counts.join(most, "token").select("pair", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))
    looked_up = listed.select("of_block", "pair_number", "pair").join(rated, "pair").select("of_block", "pair_number", "documents", "best")
    texts = blocks.where("all_pairs IS NULL").drop("all_pairs", "documents")
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    return texts.groupBy("block").cogroup(looked_up.groupBy("of_block")).applyInArrow(_summed, columns)


def token_alignment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, with a digest of the groups."""
    aligned = aligned_tokens(load(spark, tables_dir, "documents"), digest=True)
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return aligned.select("doc_id", *numbers, F.col("groups").alias("groups_sha256"))
