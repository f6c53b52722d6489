"""Exact top-k inner-product search that skips most candidates by a table of distances.

Distances from every vector to a few pivots are computed once. By the triangle
inequality the largest difference between a query's and a candidate's pivot distances is
a lower bound of their distance, hence bounds their inner product from above:
``q.v = (|q|^2 + |v|^2 - d(q, v)^2) / 2``. Candidates are scored in the order of that
bound until none left can enter the best k.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.llm.vectors import search_blocks, usable_vectors
from shopwave.session import table_path

PIVOTS, PIVOT_SAMPLE, STEP = 32, 2048, 512
LONG = np.iinfo(np.int64)


def choose_pivots(sample: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next pivot is the farthest from those before."""
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(n, len(sample)):
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        chosen.append(int(far.argmax()))
    return sample[chosen]


def whole_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers; those beyond 64 bits become the nearest long."""
    large = np.linalg.norm(rows, axis=1) * max(np.linalg.norm(query), 1) >= 2.0 ** 62
    out = np.where(large[:, None], 0, rows).astype(np.int64) @ np.where(abs(query) < 2.0 ** 62, query, 0).astype(np.int64)
    for i in np.flatnonzero(large):
        exact = sum(int(a) * int(b) for a, b in zip(rows[i], query))
        out[i] = min(max(exact, LONG.min), LONG.max)
    return out


def pivot_search(pivots: np.ndarray, k: int):
    """A search over blocks of integer vectors; see ``search_blocks``."""
    def distances(rows: np.ndarray) -> np.ndarray:
        return np.stack([np.linalg.norm(rows - p, axis=1) for p in pivots], axis=1)

    def search(query_ids, queries, ids, vectors):
        table, lengths = distances(vectors), (vectors ** 2).sum(axis=1)
        for query_id, query, to_pivots in zip(query_ids, queries, distances(queries)):
            apart = np.abs(table - to_pivots).max(axis=1)
            size = lengths + (query ** 2).sum()
            bound = (size - apart ** 2) / 2 + size * 1e-9 + 1  # the last two cover rounding
            bound = np.where(np.isnan(bound), np.inf, np.maximum(bound, float(LONG.min)))
            order = np.argsort(-bound)
            found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
            for at in range(0, len(order), STEP):
                if len(scores) == k and bound[order[at]] < scores.min():
                    break
                part = order[at:at + STEP]
                part = part[ids[part] != query_id]
                found, scores = np.concatenate((found, ids[part])), np.concatenate((scores, whole_products(vectors[part], query)))
                best = np.lexsort((found, -scores))[:k]
                found, scores = found[best], scores[best]
            yield found, scores
    return search


def exact_top_k(table: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row whose ``vec_id`` is divisible by
    ``every``, its k best other rows by the inner product of the vectors' components times
    ``scale``, rounded down. Equal scores rank by vec_id.

    Null vectors and vectors with null or non-finite components take no part; see
    ``usable_vectors``. Scores beyond 64 bits are given, and ranked, as the nearest long.
    Pivots come from a sample of about ``PIVOT_SAMPLE`` rows, which affects the speed only.
    """
    most = sys.float_info.max

    def whole(x):
        scaled = F.greatest(F.lit(-most), F.least(F.lit(most), x * scale))
        return F.when(F.abs(scaled) < 2.0 ** 53, F.floor(scaled).cast("double")).otherwise(scaled)  # larger ones are whole

    vectors = usable_vectors(table).withColumn("vector", F.transform("vector", whole))
    share = F.pmod(F.xxhash64("id"), F.lit(vectors.count() // PIVOT_SAMPLE + 1))
    sample = vectors.where(share == 0).limit(2 * PIVOT_SAMPLE).collect() or vectors.take(1)
    pivots = choose_pivots(np.array([r.vector for r in sample])) if sample else np.empty((0, 0))
    return search_blocks(vectors, every, k, pivot_search(pivots, k), "long")


def exact_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return exact_top_k(spark.read.parquet(table_path(base, "embeddings")))
