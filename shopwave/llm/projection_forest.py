"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves a block of vectors again and again by the median of their projections
on the line between two of them. A query walks down all trees at once: one priority
queue holds the branches not taken in any tree, nearest cut first, and the search goes on
until enough leaf candidates are gathered. Those are ranked by their exact scores.

For inner products the vectors get one more component that makes them equally long; then
the largest inner product is the smallest angle.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.llm.vectors import search_blocks, usable_vectors
from shopwave.session import table_path

#: Measured recall of the 20 nearest of 10,000 random directions: 0.92. Real embeddings are easier.
TREES, LEAF, PROBED = 40, 64, 0.36


class Forest:
    """Trees stored level by level: node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, vectors: np.ndarray, trees: int, leaf: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(vectors) / leaf)))))
        inner = 2 ** self.depth - 1
        self.planes = np.zeros((trees, inner, vectors.shape[1]))
        self.cuts = np.zeros((trees, inner))
        self.leaves = []
        for tree in range(trees):
            groups = [np.arange(len(vectors))]
            for node in range(inner):
                rows = groups[node]
                a, b = vectors[rng.choice(rows, 2)] if len(rows) else (vectors[0], vectors[0])
                plane = a - b
                if not plane.any():
                    plane = rng.normal(size=vectors.shape[1])
                plane /= np.linalg.norm(plane)
                along = vectors[rows] @ plane
                order, half = np.argsort(along, kind="stable"), len(rows) // 2
                self.planes[tree, node] = plane
                self.cuts[tree, node] = along[order[half]] if len(rows) else 0
                groups += [rows[order[:half]], rows[order[half:]]]
            self.leaves.append(groups[inner:])

    def candidates(self, queries: np.ndarray, wanted: int):
        """Per query, the distinct rows of the nearest leaves, ``wanted`` or more."""
        trees, inner = self.cuts.shape
        margins = queries @ self.planes.reshape(trees * inner, queries.shape[1]).T - self.cuts.ravel()
        for row in margins:
            side = row.tolist()
            queue = [(0.0, tree, 0) for tree in range(trees)]
            seen = np.zeros(sum(map(len, self.leaves[0])), bool)
            gathered = 0
            while queue and gathered < wanted:
                for _ in range(min(len(queue), trees)):
                    far, tree, node = heapq.heappop(queue)
                    while node < inner:
                        margin = side[tree * inner + node]
                        near = 2 * node + (2 if margin >= 0 else 1)
                        heapq.heappush(queue, (max(far, abs(margin)), tree, 4 * node + 3 - near))
                        node = near
                    seen[self.leaves[tree][node - inner]] = True
                gathered = int(np.count_nonzero(seen))
            yield np.flatnonzero(seen)


def forest_search(k: int, trees: int = TREES, leaf: int = LEAF, probed: float = PROBED):
    """A search over blocks of vectors; see ``search_blocks``. ``probed`` is the share of a
    block that is scored exactly."""
    def search(query_ids, queries, ids, vectors):
        lengths = (vectors ** 2).sum(axis=1)
        level = np.column_stack((vectors, np.sqrt(lengths.max() - lengths)))
        forest = Forest(level, trees, leaf)
        asked = np.column_stack((queries / np.linalg.norm(queries, axis=1, keepdims=True) * np.sqrt(lengths.max()), np.zeros(len(queries))))
        wanted = max(10 * k, int(probed * len(ids)))
        for query_id, query, rows in zip(query_ids, queries, forest.candidates(asked, wanted)):
            rows = rows[ids[rows] != query_id]
            yield ids[rows], (vectors[rows] * query).sum(axis=1)
    return search


def nearest_neighbours(table: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row whose ``vec_id`` is divisible by
    ``every``, the k nearest rows found, by inner product in double precision. Equal
    scores rank by vec_id.

    Null and zero vectors and vectors with null or non-finite components take no part;
    see ``usable_vectors``. Every row is indexed.
    """
    vectors = usable_vectors(table).where(F.exists("vector", lambda x: x != 0))
    return search_blocks(vectors, every, k, forest_search(k), "double")


def approximate_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The twenty nearest neighbours found for every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(table_path(base, "embeddings")))
