"""Suffix arrays against plain sorting."""

from __future__ import annotations

import numpy as np
import pytest

from shopwave.llm.suffix_array import repeats_previous, suffix_array

@pytest.fixture(autouse=True, params=[0, 2048])
def short(request, monkeypatch):
    monkeypatch.setattr("shopwave.llm.suffix_array._SHORT", max(1, request.param))


TEXTS = [b"", b"a", b"aaaa", b"banana", b"abcabcabcabc", b"zyxw", b"mississippi" * 9, b"ab" * 40 + b"a" * 50]


@pytest.mark.parametrize("text", TEXTS)
def test_known_texts(text):
    got = suffix_array(np.frombuffer(text, np.uint8))
    assert got.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("symbols", [2, 3, 26, 250])
def test_random_texts(symbols):
    rng = np.random.default_rng(symbols)
    for n in (2, 3, 17, 400, 9000):
        text = rng.integers(0, symbols, n).astype(np.uint8)
        text[n // 2:n // 2 + n // 5] = text[:n // 5]
        plain = text.tobytes()
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: plain[i:])


def test_common_prefixes_reach_the_length():
    text = np.frombuffer(b"the cat sat on it. the cat sat up!!", np.uint8)
    order = suffix_array(text)
    order = order[order <= len(text) - 12]
    plain = text.tobytes()
    want = {int(b) for a, b in zip(order, order[1:]) if plain[a:a + 12] == plain[b:b + 12]}
    assert set(np.flatnonzero(repeats_previous(text, order, 12)).tolist()) == want and want
