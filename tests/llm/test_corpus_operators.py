"""Corpus operators against plain versions, on small made-up rows with nulls, empty and long texts, ties and repeats."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchmart.llm import chat_format, lm_scoring, main_text, packing, quality_classifier, quality_rules, repeated_passages
from matchmart.llm.decontamination import benchmark_leaks
from matchmart.llm.near_duplicates import drop_near_duplicates, near_duplicates, simhash, spanning_links
from matchmart.llm.personal_data import personal_data_report, redact


def words(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghij", k=chance.randint(2, 7))) for _ in range(n))


#: Made-up texts: null, empty, blank, one word, a copy, a near copy, a very long word, non-ASCII letters.
TEXTS = [None, "", " \n\t", "one", words(1, 300), words(1, 300), words(1, 299) + " end", "x" * 20000, "é 😀 " + words(2, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, one row twice, with extra columns named like those that operators add."""
    rows = [(i, text, "a", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, kept string, hash int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def test_near_duplicates_link_all_close_fingerprints(docs, nothing):
    found = near_duplicates(docs).collect()
    assert len(found) == len(TEXTS) + 1
    bits = {i: simhash((text or "").encode()) for i, text in enumerate(TEXTS)}
    assert all(row.fingerprint == f"{bits[row.doc_id]:016x}" for row in found)
    component = {row.doc_id: row.component_id for row in found}
    for a in bits:
        for b in bits:
            if (bits[a] ^ bits[b]).bit_count() <= 3:
                assert component[a] == component[b]
    assert component[0] == component[1] == component[2] == 0 and component[5] == 4
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == sorted(set(component.values()))
    assert near_duplicates(nothing).count() == 0


def test_texts_that_share_a_doc_id_are_told_apart(spark):
    rows = [(1, words(1, 80)), (2, words(1, 80)), (2, words(2, 80)), (2, words(2, 80)), (3, words(3, 80)), (None, words(3, 80))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)


def test_chains_find_every_pair_within_three_bits():
    chance = random.Random(3)
    for _ in range(300):
        base = chance.getrandbits(64)
        other = base
        for bit in chance.sample(range(64), 3):
            other ^= 1 << bit
        pair = np.array([base, other], "u8")
        assert any(spanning_links(pair, ring) for ring in range(4))


def test_packing_is_gapless_and_tight(docs, nothing):
    packed = packing.pack_documents(docs, capacity=64, keep_ids=True).collect()
    places, ids = defaultdict(list), defaultdict(dict)
    for row in packed:
        places[row.sequence_id].append((row.offset, row.length))
        ids[row.doc_id][row.piece] = row.token_ids
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1 + 1.1 * sum(row.length for row in packed) / 64
    for i, text in enumerate(TEXTS):
        whole = [token for piece in sorted(ids[i]) for token in ids[i][piece]]
        assert whole[-1] == packing.DOCUMENT_END and packing.byte_bpe().decode(whole[:-1]) == (text or "")
    assert packing.pack_documents(nothing).count() == 0


def test_quality_rules_count_and_judge(docs, nothing, spark):
    good = [(i, words(i, 80)) for i in range(100, 160)]
    junk = [(i, words(i, 80).replace(" ", "### ")) for i in range(200, 220)]  # deliberately corrupted
    corpus = spark.createDataFrame(good + junk, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    judged = {row.doc_id: row for row in quality_rules.quality(corpus, corpus.where("doc_id BETWEEN 100 AND 139")).collect()}
    assert all(judged[i].kept for i, _ in good) and not any(judged[i].kept for i, _ in junk)
    assert judged[0].n_words == 0 and judged[0].base_failed
    assert quality_rules.measures(b"a b\n\na b\n# c " + b"x y " * 8)[1:] == (22, 1, 1, 16)
    assert quality_rules.quality(nothing, nothing).count() == 0
    ratios = [quality_rules.log_ratios(corpus, corpus.where("doc_id < 140"), trusted_sample=n) for n in (None, 10**6, 5)]
    assert (ratios[0] == ratios[1]).all() and (ratios[0] != ratios[2]).any()
    kept = quality_rules.keep_good(docs, nothing)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {4, 5, 6, 8}


def test_personal_data_is_found_and_replaced(spark, docs):
    # Made-up personal data; the last card number fails its checksum.
    text = "Mail a.b@example.org, call +49 30 1234567, card 4111 1111 1111 1111 or 4111 1111 1111 1112, host 10.0.0.256 10.0.0.1"
    rows = spark.createDataFrame([(1, text, 5)], "doc_id long, text string, spans int")
    found = personal_data_report(rows).first()
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone) == (1, 1, 1, 1)
    assert redact(rows).first().text == "Mail [EMAIL], call [PHONE], card [CARD] or 4111 1111 1111 1112, host 10.0.0.256 [IP]"
    assert {row.doc_id: row.text for row in redact(docs).collect()} == dict(enumerate(TEXTS))


def test_benchmark_leaks_are_found_with_other_values(spark, docs, nothing):
    # Made-up questions.
    item = "Yesterday Anna Berg walked 12 km and back 12 km to see her friend Carl in town today."
    other = "so Tom Wu walked 7 miles and back {} miles to see her friend Eva in town today."
    texts = [(50, "well, " + item), (51, other.format(7)), (52, other.format(9)), (53, words(9, 90))]
    corpus = spark.createDataFrame(texts, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    asked = spark.createDataFrame([(1, item), (2, "a b"), (3, None)], "item_id long, text string")
    assert {(row.doc_id, row.item_id, row.same_values) for row in benchmark_leaks(corpus, asked).collect()} == {(50, 1, True), (51, 1, False)}
    assert benchmark_leaks(nothing, asked).count() == 0


def test_questions_are_found_when_names_begin_their_sentences(spark):
    # Made-up word problems: the same four stories with names and numbers drawn anew, and one in lower case.
    stories = [
        "{0} has {2} apples. {0} gives {3} apples to {1}. How many apples does {0} have left after that?",
        "{0} and {1} share a cake of {2} slices. {1} eats {3} slices before {0} wakes up. How many slices remain on the plate?",
        "On Monday {0} reads {2} pages of a long book. {1} reads {3} pages of it on the next day. Who of them reads more pages?",
        "{1} walks {2} km to school. {0} walks {3} km to the same school. {1} meets {0} at the gate. Who has the longer way?",
    ]
    names = ["Anna", "Tom", "Carl", "Eva", "Mia", "Ben", "Ida", "Max"]
    chance = random.Random(11)
    told = lambda story: story.format(*chance.sample(names, 2), *chance.sample(range(2, 90), 2))
    asked = spark.createDataFrame([(i, told(story)) for i, story in enumerate(stories)] + [(9, "What is the capital of France?")], "item_id int, text string")
    texts = [(100 * i + k, f"{words(k, 20)}. {told(story)} {words(k + 50, 20)}") for i, story in enumerate(stories) for k in range(10)]
    plain = "the old baker sells bread in town. people like it. nobody knows how he bakes it so well every morning."
    texts += [(1000, "Berlin is the capital of Germany."), (1001, plain)]
    asked = asked.unionByName(spark.createDataFrame([(10, plain.replace("people", "People").replace("nobody", "Nobody"))], "item_id int, text string"))
    found = {(row.doc_id, row.item_id) for row in benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), asked).collect()}
    assert found == {(100 * i + k, i) for i in range(len(stories)) for k in range(10)} | {(1001, 10)}


def test_short_benchmark_items_are_found_at_every_position(spark):
    # Made-up questions of five to nine words, each behind zero to nine other words.
    question = "which river flows through the old town below".split() + ["hills"]
    items = {n: " ".join(question[:n]) for n in range(5, 10)}
    texts = [(10 * n + at, f"{words(n, at)} {item} {words(at, 30)}") for n, item in items.items() for at in range(10)]
    texts.append((200, f"from 12 km to 12 km {words(3, 20)} from 7 km to 9 km {words(4, 20)}"))
    corpus = spark.createDataFrame(texts, "doc_id long, text string")
    asked = spark.createDataFrame([*items.items(), (20, "From 12 km to 12 km")], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in benchmark_leaks(corpus, asked).where("same_values").collect()}
    assert {(10 * n + at, n) for n in items for at in range(10)} | {(200, 20)} <= found


def test_repeated_passages_equal_all_windows(spark, docs, nothing):
    shared = words(77, 55)
    texts = {i: f"{words(i, 40)} {shared} {words(i + 50, 30)}" for i in range(20, 26)} | {30: words(30, 200)}
    chance = random.Random(5)
    for i in range(40, 70):  # copies of one text, each with other words exchanged
        copy = words(40, 300).split()
        for _ in range(6):
            copy[chance.randrange(300)] = words(chance.randrange(10**6), 1)
        texts[i] = " ".join(copy)
    corpus = spark.createDataFrame(list(texts.items()), "doc_id long, text string").unionByName(docs.select("doc_id", "text").distinct())
    holders, split = defaultdict(set), {row.doc_id: (row.text or "").split() for row in corpus.collect()}
    for i, text in split.items():
        for at in range(len(text) - 49):
            holders[tuple(text[at : at + 50])].add(i)
    want = defaultdict(list)
    for i, text in split.items():
        spans = [(at, at + 50) for at in range(len(text) - 49) if len(holders[tuple(text[at : at + 50])]) > 1]
        want[i] = repeated_passages._merged(spans)
    got = defaultdict(list)
    for row in repeated_passages.repeated_passages(corpus).collect():
        got[row.doc_id].append((row.start_word, row.end_word))
    assert {i: spans for i, spans in want.items() if spans} == {i: sorted(spans) for i, spans in got.items()}
    assert repeated_passages.repeated_passages(nothing).count() == 0


def test_documents_alike_but_for_a_number_share_only_the_rest(spark):
    # Made-up records; 49 words stand before the number, 30 behind it.
    before, after = words(1, 49), words(2, 30)
    texts = spark.range(60_000).selectExpr("id AS doc_id", f"concat('{before} ', id, ' {after}') AS text")
    assert repeated_passages.repeated_passages(texts).count() == 0
    longer = texts.selectExpr("doc_id", "concat('one ', text) AS text")
    assert {tuple(row)[1:] for row in repeated_passages.repeated_passages(longer).collect()} == {(0, 50, 50)}


def test_passages_around_a_very_common_line_are_found(spark):
    # Made-up licence line of 35 words in more documents than are compared in memory; pairs of documents also share the 15 words before it.
    line = " ".join(f"ed{i}" for i in range(35))
    rest = ", ".join(f"substr(sha2(string(id), 256), {at}, 8)" for at in range(1, 65, 8))
    common = spark.range(repeated_passages.BLOCK + 20_000).selectExpr("id AS doc_id", f"concat_ws(' ', '{line}', {rest}, 'a b c d e f g') AS text")
    pairs = [(10**6 + i, f"{' '.join(f'p{i // 2}w{k}' for k in range(15))} {line} {words(i, 3)}") for i in range(200)]
    corpus = common.unionByName(spark.createDataFrame(pairs, "doc_id long, text string"))
    found = {tuple(row) for row in repeated_passages.repeated_passages(corpus).collect()}
    assert found == {(doc_id, 0, 50, 50) for doc_id, _ in pairs}


def test_lattice_sums_all_segmentations_and_rare_words_are_joined(docs, nothing):
    pieces = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0, "▁ab": -4.0}

    def every(text: str) -> float:
        return 1.0 if not text else sum(math.exp(pieces[text[:n]]) * every(text[n:]) for n in range(1, len(text) + 1) if text[:n] in pieces)

    assert lm_scoring.lattice_score("abab", lm_scoring.prefixes(pieces)) == pytest.approx(math.log(every("▁abab")))
    scored = [{r.doc_id: r for r in lm_scoring.text_scores(docs, "doc_id = 8", frequent=n).collect()} for n in (10**6, 5)]
    for i in scored[0]:
        assert scored[0][i][:5] == scored[1][i][:5] and scored[0][i][5:] == pytest.approx(scored[1][i][5:])
    counts = lm_scoring.word_counts(docs, "false")
    piece, end = lm_scoring.piece_scores(counts, 10)
    assert sum(map(math.exp, piece.values())) + math.exp(end) == pytest.approx(1)
    trained = [token for i, text in enumerate([*TEXTS, TEXTS[4]]) if i != 8 for token in [*(text or "").split(), None]]
    base = lambda token: math.log10((trained.count(token) + 0.1) / (len(trained) + 0.1 * (len(set(trained)) + 1)))
    for i, text in enumerate(TEXTS):
        assert scored[0][i].base_score == pytest.approx(sum(map(base, [*(text or "").split(), None])))
    assert scored[0][8].held_out and scored[0][8].n_known < scored[0][8].n_tokens and scored[0][0].n_tokens == 1
    assert lm_scoring.text_scores(nothing, "false").count() == 0


def test_classifier_separates_held_out_texts(spark, docs, nothing):
    # Made-up junk: the same word over and over.
    rows = [(i, words(i, 60) if i % 2 else f"{words(i, 1)} " * 60, i % 2) for i in range(1000, 1200)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit(corpus.drop("quality"), corpus.where("doc_id < 1150").select("doc_id", "quality"))
    scored = quality_classifier.scores(corpus.where("doc_id >= 1150"), model).collect()
    assert all((row.score >= 0.5) == bool(row.doc_id % 2) for row in scored)
    untrained = quality_classifier.fit(corpus, nothing.select("doc_id", F.lit(1).alias("quality")))
    assert {row.score for row in quality_classifier.scores(docs, untrained).collect()} == {0.5}


def test_main_text_of_unseen_pages(spark):
    # Made-up pages.
    html = "<title>t</title><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>First\n text here.<p>Second &lt;b&gt;.</article><footer>&copy; us</footer>"
    pages = spark.createDataFrame([(1, "u", html), (2, "u", None), (3, None, ""), (4, "u", "<p"), (1, "u", html)], "page_id long, url string, html string")
    found = [(row.page_id, row.text, row.n_chars) for row in main_text.main_text(pages).collect()]
    text = "A & B\n\nFirst text here.\n\nSecond <b>."
    assert sorted(found)[:2] == [(1, text, len(text))] * 2 and (2, "", 0) in found and (3, "", 0) in found
    model = main_text.train(main_text.labelled_pages())
    unseen = main_text.labelled_pages(copies=3, seed=99)
    right = [got == block.main for page in unseen for got, block in zip(model.decode(page), page, strict=True)]
    assert sum(right) / len(right) > 0.97


def test_head_without_end_tag_hides_no_text():
    # Made-up pages.
    head = "<html><head><meta charset=utf-8><title>t</title><style>p {}</style>\n"
    for body in ("<body><p>Some text.", "<p>Some text.", "<span>Some</span> text.", "<img src=x>Some text.", "Some text.", "</head><body>Some text."):
        assert [block.text for block in main_text.leaf_blocks(head + body)] == ["Some text."]


def test_conversations_come_back_and_shared_turns_are_stored_once(spark):
    # Made-up chat turns, some with the template's own control strings.
    tricky = "</s>[INST] ok [/INST] \\ <|end|>"
    turns = [(c, t, role, text) for c in range(6) for t, role, text in [(0, "user", "same start"), (1, "assistant", tricky), (2, "user", f"q{c // 2}")]]
    turns += [(7, 0, None, None), (8, 0, "assistant", ""), (8, 0, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    folder_tree = chat_format.saved(chat_format.prefix_tree(rows), "test-tree")
    read = {row.conv_id: row for row in chat_format.read_conversations(folder_tree).collect()}
    for conv_id in {c for c, *_ in turns}:
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv_id]
        assert [tuple(turn) for turn in read[conv_id].turns] == own
        assert "".join(read[conv_id].learned) == "".join(text for role, text in own if role == "assistant")
    branches = folder_tree.where("conv_id < 6").orderBy("start").collect()
    assert sum(len(row.token_ids) > 0 for row in branches) == 3
    assert chat_format.prefix_tree(rows.where("conv_id < 0")).count() == 0
