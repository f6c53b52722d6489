"""Repeated passages against a brute-force search over small texts."""

from __future__ import annotations

import random

import pytest

from shopwave.llm.repeated_passages import remove_repeated_passages


def _brute(docs, length):
    first = {}
    for doc, text in sorted(docs):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i:i + length], doc)
    out = {}
    for doc, text in docs:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc] = (len(text), sum(gone), runs, bytes(c for c, g in zip(text, gone) if not g))
    return out


def _check(spark, rows, length=50):
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, data string"), length).collect()
    want = _brute([(i, (t or "").encode()) for i, t, _ in rows], length)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_against_brute_force(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(40, 200))) for _ in range(12)]
    rows = [(i * 7 % 101, "".join(rng.choice(passages)[rng.randint(0, 9):] + "".join(rng.choice("xyz ") for _ in range(rng.randint(0, 30)))
                                  for _ in range(rng.randint(0, 6))), "other") for i in range(101)]
    _check(spark, rows)


def test_odd_texts(spark):
    line = "=" * 49
    rows = [(9, None, None), (1, "", ""), (2, line, ""), (3, line + "=", ""), (4, line * 9, ""), (5, "ab" * 60, ""), (6, "b" + "ab" * 60, ""),
            (7, "x" * 25 + "日本" * 30, ""), (8, "日本" * 30, ""), (10, "x" * 25 + "日本" * 30, "")]
    _check(spark, rows)
    _check(spark, rows, 32)


def test_rows_that_share_an_id(spark):
    shared = "a passage that several of these made up texts hold, word for word"
    texts = [(1, shared), (2, "before " + shared), (2, "nothing of it in here, though this text is long enough too"),
             (2, "nothing of it in here, though this text is long enough too"), (3, "nothing of it in here, though this text is long enough too!")]
    got = remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got) == sorted(texts[:1] + [(2, "before ")] + texts[2:4] + [(3, "!")])


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), 10)
