"""Searching a set of query vectors against all vectors, block by block.

Queries and candidates are dealt into blocks of bounded size and every pair of blocks is
one task, which returns its best rows per query. Only those are merged. Memory per task
does not grow with the table, and no key is hot: blocks follow a hash of the id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384


def usable_vectors(table: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``id, vector`` of rows with an id and a non-empty vector of finite numbers. Vectors
    of another length than most cannot be compared and are left out."""
    v = F.col(column)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(id_column).isNotNull() & (F.size(v) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"), v.cast("array<double>").alias("vector"))
    length = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search_blocks(vectors: DataFrame, every: int, k: int, search, score: str) -> DataFrame:
    """``query_id, rank, vec_id, score`` for queries whose id is divisible by ``every``.

    ``search(query ids, queries, candidate ids, candidates)`` yields per query arrays of
    candidate ids and scores: at least its best k, without the query itself. Higher
    scores rank first and equal ones by id. ``score`` is the score's type. Of rows with one
    id, that with the smallest vector takes part.
    """
    n_candidates, n_queries = vectors.agg(F.count(F.lit(1)), F.count_if(F.col("id") % every == 0)).first()
    q_blocks, c_blocks = n_queries // QUERY_BLOCK + 1, n_candidates // CANDIDATE_BLOCK + 1

    vectors = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    queries = vectors.where(F.col("id") % every == 0)

    def block(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every_block(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("q", block(q_blocks)).withColumn("c", every_block(c_blocks))
    right = vectors.withColumn("c", block(c_blocks)).withColumn("q", every_block(q_blocks))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if score == "long" else pa.float64())])

    def run(asked: pa.Table, offered: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(asked) and len(offered):
            offered = offered.sort_by("id")
            ids = asked.column("id").to_numpy()
            for query, (found, scores) in zip(ids, search(ids, matrix(asked.column("vector")), offered.column("id").to_numpy(), matrix(offered.column("vector")))):
                best = np.lexsort((found, -scores))[:k]
                for values, new in zip(out, (np.full(len(best), query), found[best], scores[best])):
                    values.append(new)
        return pa.table([np.concatenate(v) if v else pa.array([], f.type) for v, f in zip(out, schema)], schema=schema)

    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(run, f"query_id long, vec_id long, score {score}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
