"""Repairs against a search of every edit sequence, on conversations made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache

import pytest

from shopwave.llm.conversation_repair import END, repair_conversations, search

SCHEMA = "conv_id long, turn long, role string, text string, cost int"
SPACES = " \t\n\v\f\r"


def cheapest(turns):
    """``(cost, audit, repaired)`` over all edits. ``turns``: ``role, text, must go, truncated``."""
    @cache
    def best(i, last, inserts):
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        role = "assistant" if last == "u" else "user"
        if inserts < 3:
            options.append((3, "I", i, role[0], inserts + 1, ((role, ""),)))
        if i < len(turns):
            own, text, must_go, truncated = turns[i]
            late = 3 * truncated
            options.append((4, "D", i + 1, last, 0, ()))
            if not must_go:
                options.append((3 + late, "R", i + 1, role[0], 0, ((role, text),)))
                if own[:1] == role[0] or (own[:1] == "s" and last == ""):
                    options.append((late, "K", i + 1, own[0], 0, ((own, text),)))
        found = []
        for option in options:
            if len(option) == 3:
                found.append(option)
            else:
                cost, letter, *to, made = option
                if (rest := best(*to)) is not None:
                    found.append((cost + rest[0], letter + rest[1], made + rest[2]))
        return min(found, default=None)
    return best(0, "", 0)


def brute(rows):
    convs, out = defaultdict(list), {}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            convs[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, turns in convs.items():
        turns.sort()
        seen, judged, counts = set(), [], [0, 0, 0]
        for _, _, role, text in turns:
            body = text.rstrip(SPACES)
            fault = 0 if not body else 1 if (role, text) in seen else 2 if body[-1] not in ".!?" else None
            if fault is not None:
                counts[fault] += 1
            seen.add((role, text))
            judged.append((role, text, fault in (0, 1), fault == 2))
        numbers = {t[1] for t in turns if t[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, repaired = cheapest(judged)
        out[conv_id] = (gaps, *counts, illegal, cost, audit, list(repaired))
    return out


def repaired(spark, rows, chunk):
    audits, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), chunk)
    texts = defaultdict(list)
    for r in turns.collect():
        assert r.place == len(texts[r.conv_id])
        texts[r.conv_id].append((r.role, r.text))
    return {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, texts[r.conv_id]) for r in audits.collect()}


@pytest.mark.parametrize("chunk", [1, 3, 128])
def test_random_conversations(spark, chunk):
    rng = random.Random(chunk)
    rows = [(c, t * rng.choice([1, 1, 2]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["yes.", "no!", "why", "", "ok? \n", f"turn {t}.", f"turn {t}."]), 0)
            for c in range(120) for t in range(rng.choice([1, 2, 4, 7, 12]))]
    assert repaired(spark, rows, chunk) == brute(rows)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first.", 0), (1, None, None, None, 0), (1, 3, "user", "same.", 0), (1, 3, "user", "same.", 0), (1, 3, "assistant", "tied.", 0), (None, 0, "user", "lost.", 0),
            (-2, None, None, None, 0), (3, 5, "", "no role.", 0), (4, 0, "user", "é" * 200_000 + ".", 0), (4, 1, "User", " \t.\v", 0), (5, 0, "system", "only.", 0)]
    assert repaired(spark, rows, 128) == brute(rows)
    assert repaired(spark, [], 128) == {}


def test_long_conversation_in_many_chunks(spark):
    """Hundreds of repeated turns in a row make chunks wait for each other's costs."""
    rng = random.Random(7)
    rows = [(1, t, "user" if t % 2 else "assistant", "again." if 100 < t < 400 else f"turn {t}" + rng.choice([".", ".", ""]), 0) for t in range(600)]
    assert repaired(spark, rows, 16) == repaired(spark, rows, 1000)


def test_guess_and_found_costs_differ_by_a_constant():
    ordered = bytes([1, 2] * 20)
    assert search(ordered, END)[0] == search(ordered, (0, 0, 0, 0))[0]
