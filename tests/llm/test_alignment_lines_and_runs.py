"""Token alignment, line deduplication and periodic runs against plain versions on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from matchmart.llm.line_dedup import LineRuns, drop_repeated_lines, line_holders
from matchmart.llm.periodic_runs import collapse_runs, periodic_runs, run_summary
from matchmart.llm.token_alignment import aligned_tokens
from matchmart.session import new_run_dir
from matchmart.sources.catalog import ensure_database

LICENCE = "This made-up licence line stands in many documents of the test."
NOTICE = "  THIS made-up notice line, in capitals or not, comes about as often \t"

#: Made-up texts: null, empty, blank runs, special token names, characters of several bytes, repeated rows and lines.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "plain words, it's 12 of them; don't  split   wrongly\n\nhere ",
    "<|endoftext|> and </s> and <0x41> are plain text",
    "naïve 😀 façade x 日本語のテキスト é ‍👩‍👩‍👧",
    "a lower block ▁ sign is not given back",
    "tab\tseparated\x00and control",
    "x" * 3000 + " " * 3000 + "\n" * 100,
    *[f"{LICENCE}\nown line {i}\n{NOTICE if i % 2 else NOTICE.lower()}\n{LICENCE}" for i in range(7)],
    *[f"{'shared by only four documents, which is one too few' * (i < 4)}\nagain again again again again again {i}" for i in range(6)],
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with extra columns named like those that the operators add."""
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_lines string, block int").repartition(3)


def aligned_one_by_one(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def ends(parts: list[bytes]) -> list[int]:
        return [sum(map(len, parts[: i + 1])) for i in range(len(parts))]

    groups = []
    for text in texts:
        own = []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            a_parts = [bytes(byte_of[c] for c in first.id_to_token(x)) for x in a]
            b_parts = [bytes([x - 3]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode() for x in b]
            if b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
                a_ends, b_ends, last = ends(a_parts), ends(b_parts), 0
                for cut in sorted(set(a_ends) & set(b_ends)):
                    inside = range(last + 1, cut + 1)
                    own.append(([x for x, e in zip(a, a_ends) if e in inside], [x for x, e in zip(b, b_ends) if e in inside]))
                    last = cut
        groups.append(own)
    links = [[(x, y) for a, b in own for x in a for y in b] for own in groups]
    documents = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    return [
        (
            sum(len(a) for a, _ in own),
            sum(len(b) for _, b in own),
            len(own),
            len(pairs),
            sum(documents[pair] == most[pair[0]] for pair in pairs),
            sum(documents[pair] for pair in pairs),
            ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own),
        )
        for own, pairs in zip(groups, links, strict=True)
    ]


def test_tokens_align_as_over_whole_texts(docs):
    texts = [text for text in TEXTS if text is None or len(text) < 2000]
    rows = aligned_tokens(docs.where(F.coalesce(F.length("text"), F.lit(0)) < 2000)).collect()
    expected = aligned_one_by_one(texts)
    found = {row.doc_id: (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) for row in rows}
    assert [found[i] for i, text in enumerate(TEXTS) if text in texts] == expected
    assert found[0] == found[1] == found[7] == (0, 0, 0, 0, 0, 0, "")
    assert found[6][0] > 0 and found[9 - 1][0] > 0


def test_alignment_counts_long_texts_and_empty_tables(docs):
    row = aligned_tokens(docs.where("doc_id = 9")).first()
    assert row.n_a > 0 and row.n_links >= row.n_groups > 0
    assert aligned_tokens(docs.where("doc_id < 0")).count() == 0


def line_as_compared(line: str) -> str:
    line = line.strip(" \t\n\x0b\f\r")
    return "".join(c.lower() if c.isascii() else c for c in line)


def test_repeated_lines_stay_in_the_newest_document_only(docs):
    holders = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders[line_as_compared(line)].add(i)
    expected = {}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        common = [len(key) >= 40 and len(holders[key]) >= 5 and i < max(holders[key]) for key in map(line_as_compared, lines)]
        expected[i] = ("\n".join(line for line, drop in zip(lines, common, strict=True) if not drop), len(lines), sum(common))
    found = {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in drop_repeated_lines(docs).collect()}
    assert found == expected
    assert expected[10][2] == 3 and expected[16][2] == 0 and expected[17][2] == 0
    assert drop_repeated_lines(docs.where("doc_id < 0")).count() == 0


def test_rows_without_id_keep_their_lines(spark):
    rows = [(None, LICENCE)] + [(i, LICENCE) for i in range(5)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id if row.doc_id is not None else -1, row.text) for row in found) == [
        (-1, LICENCE), (0, ""), (1, ""), (2, ""), (3, ""), (4, LICENCE)
    ]


def test_line_runs_merge_level_by_level_without_moving_rows(spark, scratch):
    runs = LineRuns(spark, "line_runs_of_a_test", min_docs=3)
    ensure_database(spark, runs.database, new_run_dir(spark, "line-runs"))
    levels = []
    expected: dict[str, set[int]] = defaultdict(set)
    for batch in range(5):
        rows = [(10 * batch + i, f"{LICENCE}\n{LICENCE} {(batch + i) % 4}\nmade-up line of one document only: number {batch} {i}") for i in range(3)]
        for doc_id, text in rows:
            for line in text.split("\n"):
                expected[line].add(doc_id)
        runs.add(line_holders(spark.createDataFrame(rows, "doc_id long, text string")))
        levels.append(runs.spans())
    assert levels == [[(0, 0)], [(0, 1)], [(0, 1), (2, 2)], [(0, 3)], [(0, 3), (4, 4)]]
    repeated = runs.repeated()
    assert "Exchange" not in repeated._jdf.queryExecution().executedPlan().toString()
    newest = sorted(max(found) for found in expected.values() if len(found) >= 3)
    assert sorted(row.newest for row in repeated.collect()) == newest
    spark.sql("DROP DATABASE line_runs_of_a_test CASCADE")


def runs_one_by_one(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            alike = i + period < len(words) and words[i] == words[i + period]
            if alike and start is None:
                start = i
            elif not alike and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def test_all_periodic_runs_are_found():
    chance = random.Random(1)
    for _ in range(150):
        texts = []
        for _ in range(chance.randint(0, 20)):
            text: list[bytes] = []
            for _ in range(chance.randint(0, 6)):
                phrase = [b"%d" % chance.randint(0, 3) for _ in range(chance.randint(1, chance.choice([3, 40])))]
                text += phrase * chance.randint(1, 8)
                text = text[: len(text) - chance.choice([0, 0, 1, 4])]
            texts.append(text)
        found: list[list] = [[] for _ in texts]
        for text, start, length, period in zip(*(column.tolist() for column in periodic_runs(texts)), strict=True):
            found[text].append((start, length, period))
        assert [sorted(own) for own in found] == [runs_one_by_one(text) for text in texts]


def test_runs_collapse_to_their_first_period(spark, docs):
    phrase = " ".join(f"w{i}" for i in range(50))
    rows = [(0, None), (1, ""), (2, "a b c " * 4 + "d"), (3, "go " * 9 + "on " * 9), (4, f"begin {phrase} " + f"{phrase} " * 40 + "end"), (4, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((row.doc_id, row.collapsed, [tuple(run) for run in row.runs]) for row in collapse_runs(table).collect())
    assert found == [
        (0, "", []), (1, "", []), (2, "a b c d", [(0, 12, 3)]), (3, "go on", [(0, 9, 1), (9, 9, 1)]),
        (4, f"begin {phrase} end", [(1, 2050, 50)]), (4, "x", []),
    ]
    best = {row.doc_id: (row.n_runs, row.start, row.length, row.period, row.exponent_milli) for row in run_summary(table.where("doc_id < 4")).collect()}
    assert best == {0: (0, None, None, None, None), 1: (0, None, None, None, None), 2: (1, 0, 12, 3, 4000), 3: (2, 0, 9, 1, 9000)}
    assert run_summary(docs.where("doc_id < 0")).count() == 0
