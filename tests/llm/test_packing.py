"""Packed sequences: whole texts, no conflicts, little room left."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from shopwave.llm.packing import best_fit, pack, pack_texts


def test_tightest_sequence_without_a_conflict():
    pieces = [(7, "a", "s"), (6, "b", "s"), (4, "b", "t"), (3, "a", "t"), (3, "c", "s")]
    assert best_fit(pieces, 10, 2) == [[(7, "a", "s"), (3, "c", "s")], [(6, "b", "s"), (3, "a", "t")], [(4, "b", "t")]]
    assert len(best_fit([(1, i, "s") for i in range(9)], 100, 3)) == 3


def test_every_token_once_and_no_conflicts(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([0, 3, 40, 90, 250]), None if i % 9 == 0 else f"s{i % 4}", "copy" if i % 3 == 0 else None, 1) for i in range(900)]
    got = pack(spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, copy_group string, shard int"), capacity=100, same_source=2).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.first_token, r.n_tokens))
        sequences[r.sequence_id].append(r)
    for doc, n, *_ in rows:
        assert [t for a, m in sorted(pieces[doc]) for t in range(a, a + m)] == list(range(n))
    for held in sequences.values():
        assert sum(r.n_tokens for r in held) <= 100 and len({r.doc_id for r in held}) == len(held)
        assert sum(rows[r.doc_id][3] == "copy" for r in held) <= 1
        assert max(Counter(rows[r.doc_id][2] for r in held).values()) <= 2


def test_texts_are_whole(spark):
    texts = {1: " a b\n c  d e f ", 2: None, 3: "", 4: "one", 5: " "}
    docs = spark.createDataFrame([(i, t, "s", 9) for i, t in texts.items()], "doc_id long, text string, source string, n_tokens int")
    parts = defaultdict(str)
    for r in sorted(pack_texts(docs, capacity=4).collect(), key=lambda r: r.first_token):
        parts[r.doc_id] += r.text
    assert parts == {1: texts[1], 4: "one"}
    assert pack_texts(docs.limit(0)).count() == 0


def test_short_texts_of_one_source_fill_sequences():
    sequences = best_fit([(20, i, "s") for i in range(100_000)], 4096)
    assert 100_000 * 20 > 0.95 * 4096 * len(sequences)


def test_a_very_long_text_is_cut_once(spark):
    text = "some words " * 500_000
    parts = pack_texts(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")).collect()
    assert "".join(r.text for r in sorted(parts, key=lambda r: r.first_token)) == text and len(parts) == 245


def test_equal_and_missing_ids(spark):
    rows = [(1, "a b c", "s")] * 2 + [(1, "d e", "s"), (None, "f", "s")]
    got = pack_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"), capacity=2).collect()
    assert sorted(r.text for r in got) == ["a b ", "a b ", "c", "c", "d e", "f"]
