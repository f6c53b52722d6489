"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest

from shopwave.llm.near_duplicates import near_duplicates


def _sets(rows, width):
    out = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out[doc] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} if words else set()
    return out


def _groups(sets, percent):
    label = {d: d for d in sets}
    docs = sorted(sets)
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                if sets[a] and sets[b] and label[a] < label[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    return label


@pytest.mark.parametrize("width", [4, 5])
def test_against_all_pairs(spark, width):
    rng = random.Random(width)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        text = [rng.choice(words) for _ in range(rng.choice([3, 8, 60, 200]))]
        for _ in range(rng.randint(1, 7)):
            rows.append((len(rows) * 37 % 211, " ".join(text), "x"))
            if rng.random() < 0.8:
                text[rng.randrange(len(text))] = rng.choice(words)
    rows += [(300, None, "x"), (301, "", "x"), (302, " \n", "x"), (303, "One two", "x"), (304, "one\ttwo ", "x"), (305, "one two", "x")]
    sets = _sets(rows, width)
    want = _groups(sets, 80)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bands string"), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {d: (len(s), want[d], want[d] == d) for d, s in sets.items()}


def test_group_held_together_by_one_text(spark):
    """Copies that each have edits of their own are like the original but not each other."""
    rng = random.Random(3)
    original = [f"w{i}" for i in range(300)]
    rows = []
    for doc in range(2001):
        text = list(original)
        for part in rng.sample(range(50), 6) if doc != 1000 else []:
            text[6 * part + 3] = f"edit{doc}x{part}"
        rows.append((doc, " ".join(text)))
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).select("component_id").distinct().collect()
    assert [r.component_id for r in groups] == [0]


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
