"""Connected components of an edge table, in a number of steps that grows with the
logarithm of the longest chain.

Two steps alternate until the edges form stars around the smallest node of each
component:

* *large star*: every node links its larger neighbours to its smallest neighbour;
* *small star*: every node links its smaller neighbours, and itself, to the smallest.

Both keep components as they are and never add edges, so the edge table only shrinks.
Each round is written to the shared checkpoint folder and read back: a lost executor
repeats one round only, and plans and size estimates start afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwave.session import drop_stored, stored


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("hi").agg(F.min("lo").alias("least"))


def _star_round(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    centre = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("least")).select(F.col("hi").alias("lo"), "least")
    large = edges.join(centre, "lo").select("hi", F.col("least").alias("lo"))
    least = _smallest_neighbour(large)
    moved = large.join(least, "hi").where(F.col("lo") != F.col("least")).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``; component is the smallest node
    reachable. Nodes may be numbers or text. Edges with a null end are ignored; a node
    linked only with itself is its own component."""
    spark = edges.sparkSession
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    current = stored(ends.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    alone = current.where(F.col("hi") == F.col("lo")).select(F.col("hi").alias("node"))
    first, mark = current, None
    edges_now = current.where(F.col("hi") != F.col("lo"))
    while True:
        following = stored(_star_round(edges_now))
        seen = following.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if current is not first:
            drop_stored(spark, current)
        current = edges_now = following
        if tuple(seen) == mark:
            break
        mark = tuple(seen)
    members = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = current.select(F.col("lo").alias("node")).distinct()
    lonely = alone.join(members, "node", "left_anti").join(centres, "node", "left_anti")
    return members.unionByName(centres.unionByName(lonely).select("node", F.col("node").alias("component")))
