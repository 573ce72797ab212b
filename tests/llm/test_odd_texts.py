"""Texts that are odd but occur: malformed and deeply nested pages, endless blank runs, words and lists without end."""

from __future__ import annotations

import os
import time
from zlib import crc32

import numpy as np
import pytest
import tokenizers

from matchmart.llm.chat_format import conversation_digests
from matchmart.llm.main_text import leaf_blocks, main_text
from matchmart.llm.packing import pack_documents, token_ids
from matchmart.llm.personal_data import personal_data_report
from matchmart.llm.quality_classifier import BUCKETS, feature_counts, scores, word_features, words_of


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 30_001 + "word", "x" + "\t \n" * 9_000 + " é " + " " * 20_000, "<|endoftext|>" + "\n" * 10_000])
def test_long_blank_runs_keep_their_token_ids(text):
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_ids(text) == whole.encode(text, add_special_tokens=False).ids


def test_documents_and_turns_of_blanks_are_packed_and_formatted(spark):
    blanks = " " * 2_000_000
    packed = pack_documents(spark.createDataFrame([(1, blanks + "end")], "doc_id long, text string")).collect()
    assert sum(row.length for row in packed) == len(token_ids(blanks + "end")) + 1
    turns = [(1, 0, "user", blanks), (1, 1, "assistant", "ok" + blanks)]
    row = conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).first()
    assert (row.n_turns, row.loss_chars) == (2, len(blanks) + 2)


def test_markup_without_meaning_does_not_end_a_page():
    assert [block.text for block in leaf_blocks("<p>a</p><![foo[ b ]]><p>c</p><![CDATA[ d ]]><p>e")] == ["a", "c", "e"]


def test_unclosed_elements_take_time_in_proportion(spark):
    # Every element has a class of its own, which a search through what is open would pay for.
    page = "".join(f"<div class=c{'abcdefghij'[i % 10] * (i % 50)}>made-up words {i}" for i in range(50_000))
    start = time.monotonic()
    row = main_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()
    assert row.n_chars == len(row.text) and time.monotonic() - start < 60


def test_all_of_a_long_word_counts():
    # Texts without white space are one word.
    start, end = "あいう" * 30, "えおか" * 30
    assert set(word_features((start + end).encode())) > set(word_features((start + "x").encode())) & set(word_features(start.encode()))
    assert len(word_features(b"ab" * 100_000)) == 1 + 2 * 200_000 + 2 - 3


def test_words_have_the_same_features_alone_and_together():
    # Made-up words, some shorter than the n-grams and one longer than all others.
    words = [b"a", b"bc", "größer".encode(), b"\xff\x00", b"word" * 50, b"bc"]
    grams = [[word, *(f"<{word.decode('latin-1')}>".encode("latin-1")[i : i + n] for n in (3, 4) for i in range(len(word) + 3 - n))] for word in words]
    assert feature_counts(words).tolist() == [len(x) for x in grams]
    assert word_features(*words).tolist() == [crc32(gram) % BUCKETS for x in grams for gram in x]
    assert word_features(*words).tolist() == [feature for word in words for feature in word_features(word)]


def test_scores_of_empty_missing_and_repeated_texts(spark):
    # Made-up texts; weights that tell every feature apart.
    weights = np.arange(BUCKETS) / BUCKETS - 0.5
    texts = [(1, "one two two one"), (2, None), (3, ""), (4, " \n "), (1, "one two two one"), (None, "x"), *((i, f"w{i} one w{i % 7}") for i in range(5, 400))]
    found = scores(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), (weights, 0.25)).collect()

    def expected(text: str | None) -> float:
        features = [x for word in words_of((text or "").encode()) for x in word_features(word)]
        return 1 / (1 + np.exp(-0.25 - sum(weights[features]) / max(len(features), 1)))

    assert [row.doc_id for row in found] == [doc_id for doc_id, _ in texts]
    assert [row.score for row in found] == pytest.approx([expected(text) for _, text in texts], rel=1e-12)


def test_fifty_thousand_addresses_in_one_text(spark):
    # Made-up addresses.
    text = " ".join(f"user{i}@mail{i}.example.org" for i in range(50_000))
    start = time.monotonic()
    row = personal_data_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_email == 50_000 and time.monotonic() - start < 90
    places = [span.split(":") for span in row.spans.split(",")]
    assert all(text[int(first) : int(last)] == f"user{i}@mail{i}.example.org" for i, (_, first, last) in enumerate(places))


@pytest.mark.parametrize(
    ("text", "number"),
    [
        # Published sample account numbers, followed by words that could belong to them.
        ("DE89370400440532013000 OR cash", "DE89370400440532013000"),
        ("to DE89 3704 0044 0532 0130 00 12 May", "DE89 3704 0044 0532 0130 00"),
        ("GB82 WEST 1234 5698 7654 32 BIC X", "GB82 WEST 1234 5698 7654 32"),
    ],
)
def test_account_numbers_end_where_their_country_says(spark, text, number):
    spans = personal_data_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans.split(",")
    at = text.index(number)
    assert f"iban:{at}:{at + len(number)}" in spans
