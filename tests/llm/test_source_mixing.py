"""Budgets and selections of a source mix, worked out by hand or by plain loops."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopwave.llm.source_mixing import mix_sources, plan_budget


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10, 1), ("a", "y", 500, 1), ("b", "z", 500, 1), ("c", "z", 20, 1)], "p string, q string, tokens long, docs long")
    got = {(r.p, r.q): round(r.given, 6) for r in plan_budget(leaves, 300, ["p", "q"], F.lit(1.0), 1).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 130, ("b", "z"): 140, ("c", "z"): 20}


def test_budget_beyond_all_tokens(spark):
    leaves = spark.createDataFrame([("a", 10, 1), ("b", 20, 1)], "p string, tokens long, docs long")
    assert {r.p: r.given for r in plan_budget(leaves, 1000, ["p"], F.lit(1.0), 2).collect()} == {"a": 20, "b": 40}


def test_selection_meets_every_leaf_budget(spark):
    rows = [(i, "d", "en" if i % 3 else None, "big" if i % 2 else f"s{i % 5}", i % 50, 0) for i in range(6000)] + [(None, "d", "en", "big", 9, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n_tokens long, epochs int")
    got = mix_sources(docs, share=0.6, max_epochs=3).collect()
    total = sum(r[4] for r in rows if r[0] is not None)
    leaves, taken = defaultdict(int), defaultdict(int)
    for doc, _, lang, source, n, _ in rows[:-1]:
        leaves[lang or "unknown", source] += n
    seen = set()
    for r in got:
        assert r.n_tokens > 0 and (r.doc_id, r.epoch) not in seen
        seen.add((r.doc_id, r.epoch))
        taken[r.lang, r.source] += r.n_tokens
    assert all((doc, epoch - 1) in seen for doc, epoch in seen if epoch)
    assert 0 <= sum(taken.values()) - 0.6 * total <= 50 * len(leaves)
    assert set(taken) == set(leaves)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, 0)]])
def test_nothing_to_take(spark, rows):
    assert mix_sources(spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n_tokens long")).count() == 0
