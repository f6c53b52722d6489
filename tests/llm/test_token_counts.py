"""Edited token counts against encoding the edited text anew."""

from __future__ import annotations

import random

import pytest
import tiktoken

from shopwave.llm.token_counts import CountedText, TokenCounter, count_masked, read_vocabulary


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_vocabulary())


def test_random_edits_equal_a_full_count(counter):
    rng = random.Random(2)
    parts = ["word", " ", "  ", "\n", "\n\n ", "don't", "'", "re", "42", "é", "日本", "!?", " a", "\t", "we've "]
    encode = counter._encoding.encode_ordinary
    for _ in range(300):
        text = CountedText("".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 5, 300, 900]))), counter)
        assert text.tokens == len(encode(text.text))
        for _ in range(6):
            start = rng.randint(0, len(text.text))
            end = min(len(text.text), start + rng.choice([0, 0, 1, 3, 200]))
            text.edit(start, end, "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 2, 90]))))
            assert text.tokens == len(encode(text.text))


def test_a_small_edit_encodes_a_small_part(counter):
    text = CountedText("some words here " * 5000, counter)
    text.edit(40000, 40004, "other")
    assert 0 < text.encoded < 2000


def test_documents(spark):
    mail = "write to someone@mail.example.com or 4111 1111 1111 1111 now"  # made up
    rows = [(1, mail, 5), (2, None, 5), (3, "", 5), (4, mail, 5)]
    got = {r.doc_id: r for r in count_masked(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), read_vocabulary()).collect()}
    plain = tiktoken.Encoding.encode_ordinary
    encoding = TokenCounter(read_vocabulary())._encoding
    assert got[1][1:4] == (len(plain(encoding, mail)), 2, len(plain(encoding, "write to <email> or <number> now"))) == got[4][1:4]
    assert got[2][1:] == got[3][1:] == (0, 0, 0, 0)
