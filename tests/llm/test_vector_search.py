"""Vector searches against brute force over small tables with odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from shopwave.llm.pivot_search import exact_top_k
from shopwave.llm.projection_forest import nearest_neighbours


def _rows():
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).astype(np.float32)], i) for i in range(0, 900)]
    rows += [(i, rows[i % 7][1], None) for i in range(900, 1000)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0], [0.0] * 6]
    return rows + [(2000 + 100 * i, v, 0) for i, v in enumerate(odd)]


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score long")


def _usable(rows, zero):
    keep = [(i, np.array(v, float)) for i, v, _ in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all() and (zero or any(v))]
    return np.array([i for i, _ in keep]), np.stack([v for _, v in keep])


def test_exact_top_k(spark):
    rows = _rows()
    ids, vectors = _usable(rows, True)
    whole = np.floor(vectors * 1024).astype(int)
    want = []
    for q in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:10]
        want += [(int(ids[q]), r + 1, int(ids[j]), int(scores[j])) for r, j in enumerate(best)]
    got = exact_top_k(_table(spark, rows)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_fewer_candidates_than_k(spark):
    got = exact_top_k(_table(spark, [(0, [1.0, 2.0], 1), (1, [3.0, 0.5], 1), (100, [1.0, 2.0], 1)])).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in sorted(got)] == [(0, 1, 100), (0, 2, 1), (100, 1, 0), (100, 2, 1)]


def test_large_components_and_repeated_ids(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [200000.0, 5.0], 0), (2, [140000.0, 7.0], 0), (2, [140000.0, 7.0], 0), (3, [3e38, 0.0], 0), (4, [-3e38, 0.0], 0)]
    got = exact_top_k(_table(spark, rows)).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(3, 2 ** 63 - 1), (1, 200000 << 20), (2, 140000 << 20), (4, -2 ** 63)]
    near = nearest_neighbours(_table(spark, rows[:4])).orderBy("rank").collect()
    assert [r.vec_id for r in near] == [1, 2]


def test_nearest_neighbours_scores_and_order(spark):
    rows = _rows()
    ids, vectors = _usable(rows, False)
    at = {int(i): v for i, v in zip(ids, vectors)}
    by_query = {}
    for r in nearest_neighbours(_table(spark, rows)).orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == {i for i in at if i % 20 == 0}
    for q, found in by_query.items():
        assert [r["rank"] for r in found] == list(range(1, 21))
        assert q not in {r.vec_id for r in found}
        assert all(abs(r.score - at[q] @ at[r.vec_id]) < 1e-9 for r in found)
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_no_rows(spark, search):
    assert search(_table(spark, [])).count() == 0
    assert search(_table(spark, [(0, None, 1)])).count() == 0


def test_recall(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = table.orderBy("vec_id").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    found = {}
    for r in nearest_neighbours(table).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    shares = []
    for q in np.flatnonzero(ids % 20 == 0):
        best = [j for j in np.argsort(-(vectors @ vectors[q])) if j != q][:20]
        shares.append(len(found[int(ids[q])] & set(ids[best].tolist())) / 20)
    assert np.mean(shares) >= 0.9
