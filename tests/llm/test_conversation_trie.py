"""The trie of conversations against one built from dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shopwave.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node int"


def brute(rows, extra=()):
    """``(conv_id, depth, parent, n_convs, n_children, n_leaves, saved, ends)`` per distinct opening."""
    convs = defaultdict(list, {c: [] for c in extra})
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            convs[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in convs.items():
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    below = defaultdict(list)
    for path in members:
        for depth in range(len(path) + 1):
            below[path[:depth]].append(path)
    parents = {path[:-1] for path in members if path}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), sum(len(q) == len(p) + 1 for q in below[p]),
                   sum(q not in parents for q in below[p]), sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q), tuple(sorted(ends[p])))
                  for p, m in members.items())


def built(spark, rows, extra=(), size=1000):
    nodes, ends = conversation_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in extra], "conv_id long"), size)
    at = defaultdict(list)
    for conv_id, node in ends.collect():
        at[bytes(node)].append(conv_id)
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, tuple(sorted(at[bytes(r.node)])))
                  for r in nodes.collect())


@pytest.mark.parametrize("size", [1, 4, 1000])
def test_random_conversations(spark, size):
    rng = random.Random(size)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["a", "bb"]), 0) for c in range(150) for t in range(rng.choice([1, 2, 3, 5, 9]))]
    assert built(spark, rows, range(160), size) == brute(rows, range(160))


@pytest.mark.parametrize("size", [1, 1000])
def test_odd_rows(spark, size):
    rows = [(1, None, "user", "first", 0), (1, 0, None, None, 0), (1, 0, None, None, 0), (2, 5, "user", "first", 0), (None, 1, "user", "lost", 0),
            (3, 0, "us", "erfirst", 0), (-4, 0, "user", "é" * 100_000, 0), (5, 0, "user", "é" * 100_000, 0), (6, 1, "b", "x", 0), (6, 1, "a", "y", 0)]
    assert built(spark, rows, [7, 7, 1], size) == brute(rows, [7, 1])


def test_long_shared_opening(spark):
    """Forty conversations of one opening of 300 turns: every turn of it is a head."""
    rows = [(c, t, "user", f"turn {t}" if t < 300 else f"own {c}", 0) for c in range(40) for t in range(301)]
    assert built(spark, rows, size=10) == brute(rows)


def test_nothing(spark):
    assert built(spark, []) == [] and built(spark, [], [3]) == [(3, 0, -1, 1, 0, 1, 0, (3,))]
