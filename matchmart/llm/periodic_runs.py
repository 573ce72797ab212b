"""Periodic runs: stretches of a text in which a phrase is said over and over.

A run is a longest stretch of words that repeats its first words at a fixed
distance, its period.  Every run of period q covers a point of a grid that is
laid out in steps of q, together with the point q words on.  The grids of all
periods have about n log n points.  At each, the words that both places have in
common to the right and to the left tell whether a run lies there and how far
it reaches.

How much two places have in common, their longest common extension, comes from
a suffix array of a difference cover: of every ``COVER`` words only some are
sampled, chosen so that any two places reach a pair of samples at the same
distance.  The words up to there are compared one by one.  From there on the
least common prefix between the two samples in sorted order answers, looked up
in a sparse table of minima.  Suffixes are sorted only for texts in which some
comparison gets as far as that.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrow import map_batches, utf8

#: A run repeats its period at least so many times and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6

#: Every difference modulo COVER occurs between two of these residues.
COVER = 13
SAMPLED = (0, 1, 3, 9)

#: Grid points looked at together.
POINTS = 1 << 20

#: Distance, of at least COVER, at which places with these residues are both sampled.
_REACH = np.array(
    [[next(k for k in range(COVER, 2 * COVER) if {(i + k) % COVER, (j + k) % COVER} <= {*SAMPLED}) for j in range(COVER)] for i in range(COVER)]
)


class SampledSuffixes:
    """Common prefixes of the sampled suffixes of a sequence in which every text is followed by a value of its own."""

    def __init__(self, words: np.ndarray) -> None:
        padded = np.concatenate([words, np.full(2 * COVER, words.min() - 1, words.dtype)])
        classes = [np.arange(r, len(words), COVER) for r in SAMPLED]
        sizes = [len(c) for c in classes]
        at, end = np.concatenate(classes), np.repeat(np.cumsum(sizes), sizes)  # the next block of a suffix is its next slot
        slots = np.arange(len(at))
        self.slot = np.full(len(words), -1)
        self.slot[at] = slots

        blocks = padded[at[:, None] + np.arange(COVER)]
        order = np.lexsort(blocks.T[::-1])
        rank = np.empty(len(at), np.int64)
        rank[order] = np.cumsum(np.r_[0, (blocks[order[1:]] != blocks[order[:-1]]).any(axis=1)])
        levels = [rank]  # equal ranks at level k: the first 2 ** k blocks are equal
        while rank.max() + 1 < len(at):
            ahead = slots + (1 << len(levels) - 1)
            follows = np.where(ahead < end, rank[np.minimum(ahead, len(at) - 1)] + 1, 0)
            rank = np.unique(rank * (len(at) + 1) + follows, return_inverse=True)[1]
            levels.append(rank)
        self.rank = rank

        order = np.argsort(rank)
        left, right = order[:-1].copy(), order[1:].copy()
        for k in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero((left < end[order[:-1]]) & (right < end[order[1:]]))
            same = inside[levels[k][left[inside]] == levels[k][right[inside]]]
            left[same] += 1 << k
            right[same] += 1 << k
        shared = (left - order[:-1]) * COVER
        steps = shared[:, None] + np.arange(COVER)
        alike = padded[at[order[:-1], None] + steps] == padded[at[order[1:], None] + steps]
        self.minima = [(shared + alike.argmin(axis=1)).astype("i4")]
        while 1 << len(self.minima) < len(at):
            half = 1 << len(self.minima) - 1
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of words that the suffixes at the sampled places i and j begin with alike."""
        low, high = np.sort([self.rank[self.slot[i]], self.rank[self.slot[j]]], axis=0)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(i), np.int64)
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.minima[k][low[of]], self.minima[k][high[of] - (1 << k)])
        return out


class CommonExtensions:
    """Answers how many words from two places of a text on are alike.

    ``text_of`` numbers the text of every place.  Each text takes a multiple of
    ``COVER`` places, so that samples stay samples when some texts are left out.
    """

    def __init__(self, words: np.ndarray, text_of: np.ndarray) -> None:
        self.words, self.text_of = words, text_of
        self.prepared = np.zeros(text_of.max(initial=0) + 1, bool)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        length = np.zeros(len(i), np.int64)
        reach = _REACH[i % COVER, j % COVER]
        going = np.arange(len(i))
        for step in range(2 * COVER):
            going = going[reach[going] > step]
            going = going[self.words[i[going] + step] == self.words[j[going] + step]]
            length[going] = step + 1
        far = np.flatnonzero(length == reach)
        if len(far):
            self._prepare(self.text_of[i[far]])
            length[far] += self.suffixes.common(self.place[i[far] + length[far]], self.place[j[far] + length[far]])
        return length

    def _prepare(self, texts: np.ndarray) -> None:
        """Sort the sampled suffixes of these texts, unless that is done."""
        if not self.prepared[texts].all():
            self.prepared[texts] = True
            kept = self.prepared[self.text_of]
            self.place = np.cumsum(kept) - 1
            self.suffixes = SampledSuffixes(self.words[kept])


def grid_points(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Grid points of all periods that texts of these sizes can have: (text, place, period).

    A run has at least MIN_REPEATS - 1 periods of places whose next repetition
    lies in the run too, so a grid that wide has a point among them.
    """
    periods = np.where(sizes >= MIN_WORDS, sizes // MIN_REPEATS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (MIN_REPEATS - 1) * period
    count = -(-(sizes[text] - period) // step)
    total = np.cumsum(count)
    begin = 0
    while begin < len(text):
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + POINTS)))
        own = count[begin:end]
        of = np.repeat(np.arange(begin, end), own)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(own) - own, own)
        yield text[of], nth * step[of], period[of]
        begin = end


def periodic_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of some texts, given as words: (text, start, length, period), ordered by text, start and period."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    room = (sizes + 1) // COVER * COVER + COVER  # a text and, before and behind it, values that occur once
    starts = np.cumsum(room) - room + 1
    words = -1 - np.arange(room.sum(), dtype="i4")
    for start, text in zip(starts.tolist(), texts, strict=True):
        words[start : start + len(text)] = [numbers[word] for word in text]
    text_of = np.repeat(np.arange(len(texts)), room)
    ahead, behind = CommonExtensions(words, text_of), CommonExtensions(words[::-1], text_of[::-1])

    found = [np.empty((4, 0), np.int64)]
    for text, place, period in grid_points(sizes):
        i = starts[text] + place
        alike = words[i] == words[i + period]
        text, i, period = text[alike], i[alike], period[alike]
        right = ahead(i, i + period)
        left = behind(len(words) - i, len(words) - i - period)  # read backwards, the word before i stands at len(words) - i
        length = left + period + right
        runs = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.array([text, i - left - starts[text], length, period])[:, runs])
    text, start, length, period = np.concatenate(found, axis=1)
    # A run is found at several points, and again at multiples of its smallest period.
    order = np.lexsort((period, length, start, text))
    text, start, length, period = text[order], start[order], length[order], period[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    order = np.flatnonzero(first)[np.lexsort((period[first], start[first], text[first]))]
    return text[order], start[order], length[order], period[order]


def _collapsed(doc_id: list[int], text: list[bytes]) -> dict[str, list | pa.Array]:
    words = [t.split() for t in text]
    of, start, length, period = periodic_runs(words)
    cuts = np.searchsorted(of, np.arange(len(words) + 1))
    runs = pa.StructArray.from_arrays([pa.array(column) for column in (start, length, period)], ["start", "length", "period"])
    kept = []
    for own, (first, last) in zip(words, pairwise(cuts.tolist()), strict=True):
        if last > first:
            edges = np.zeros(len(own) + 1, np.int64)
            np.add.at(edges, (start + period)[first:last], 1)
            np.add.at(edges, (start + length)[first:last], -1)
            own = [own[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
        kept.append(b" ".join(own).decode())
    return {"doc_id": doc_id, "runs": pa.ListArray.from_arrays(cuts.astype("i4"), runs), "collapsed": kept}


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of whole texts, and the texts with each run cut down to its first period.

    Returns per row doc_id, ``runs`` (start word, length in words and smallest
    period, ordered by start and period) and ``collapsed``, the words left,
    joined by one blank.  Words are separated by ASCII white space.  Null and
    empty texts have no runs and an empty collapsed text.  Repeated rows are
    each returned; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), utf8("text"))
    return map_batches(rows, _collapsed, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with most repetitions, and digests of all runs and of what is left.

    Repetitions are compared as exact fractions; of equal ones the first run counts.
    """

    def better(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), better)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = collapse_runs(docs).select("doc_id", "runs", best.alias("best"), F.array_join(lines, "").alias("lines"), "collapsed")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
