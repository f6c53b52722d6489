"""Mix sources to target weights under a token budget, with SQL functions only.

Sources form a tree, by default domain, language and source. The budget runs down it by
the weights of siblings. No node gets more than its leaves can give in the allowed
epochs; what a node cannot use goes to its siblings in proportion to their weights, and
only what all of them cannot use goes to the relatives of their parent.

A leaf gives whole epochs of its documents and then, for the rest, the documents that come
first in the seeded order of one more epoch. The cut is found by bins of that order: sums
per bin place it in one bin, and only that bin's documents are added up one by one. So a
leaf with a third of all documents is no more work for one task than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwave.session import stored, table_path

LEVELS = ("domain", "lang", "source")
BIN_DOCUMENTS = 1000


def share_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``given`` to nodes with ``budget`` (their parent's), ``weight`` (above 0) and
    ``capacity``: every node gets the same multiple of its weight, or its capacity if that
    is less, and together they use the budget as far as they can."""
    ratio = F.col("capacity") / F.col("weight")
    order = Window.partitionBy(*parent).orderBy("ratio", "node")
    through = order.rowsBetween(Window.unboundedPreceding, 0)
    everyone = Window.partitionBy(*parent)
    filled = F.sum("capacity").over(through)
    heavier = F.sum("weight").over(order.rowsBetween(1, Window.unboundedFollowing))
    full = filled + F.col("ratio") * F.coalesce(heavier, F.lit(0.0)) <= F.col("budget")
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(everyone), F.lit(0.0))
    weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone)
    return (children.withColumn("ratio", ratio).withColumn("full", full)
            .withColumn("given", F.when(F.col("full"), F.col("capacity")).otherwise(left * F.col("weight") / weight))
            .drop("ratio", "full"))


def plan_budget(leaves: DataFrame, budget: float, levels: list[str], weight: Column, max_epochs: int) -> DataFrame:
    """``levels, tokens, docs, given`` per leaf, from its ``tokens`` and ``docs``."""
    capacity = F.sum(F.col("tokens") * float(max_epochs)).alias("capacity")
    above = None
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        nodes = leaves.groupBy(*path).agg(capacity, F.sum("tokens").cast("double").alias("tokens")).where(F.col("capacity") > 0)
        nodes = nodes.withColumn("weight", weight).withColumn("node", F.col(path[-1]))
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if above is None else nodes.join(above, parent)
        above = share_budget(nodes, parent).select(*path, F.col("given").alias("budget"))
    return leaves.join(above.withColumnRenamed("budget", "given"), levels)


def mix_sources(docs: DataFrame, levels: tuple[str, ...] = LEVELS, share: float = 0.5, max_epochs: int = 2, smoothing: float = 0.7, seed: int = 17) -> DataFrame:
    """``doc_id``, the levels, ``n_tokens`` and ``epoch`` (from 0) for every time a document
    is taken.

    ``docs`` has ``doc_id`` of any type, the levels as text and ``n_tokens``. The budget is ``share`` of
    all tokens. Siblings weigh their tokens to the power of ``smoothing``, which lifts small
    sources. A leaf's last document may exceed its budget in part. Null levels count as the
    value ``unknown``; rows without a doc_id or without tokens are never taken.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    rows = stored(docs.where((F.col("n_tokens") > 0) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("n_tokens").cast("long").alias("n_tokens"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(n) for c, n in zip(levels, names))))
    leaves = rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs"))
    total = rows.agg(F.sum("n_tokens")).first()[0] or 0
    weight = F.pow("tokens", F.lit(smoothing))
    plan = stored(plan_budget(leaves, share * total, names, weight, max_epochs)
                  .withColumn("epochs", F.floor(F.col("given") / F.col("tokens") + 1e-9))
                  .withColumn("rest", F.greatest(F.lit(0.0), F.col("given") - F.col("epochs") * F.col("tokens")))
                  .withColumn("bins", F.ceil(F.col("docs") / BIN_DOCUMENTS)).select(*names, "epochs", "rest", "bins"))
    place = F.xxhash64(F.lit(seed), "epochs", "doc_id")
    placed = rows.join(F.broadcast(plan) if plan.count() <= 10000 else plan, names).withColumn("place", place)
    placed = placed.withColumn("bin", F.floor((F.shiftrightunsigned("place", 11) / F.lit(float(1 << 53))) * F.col("bins")))
    in_leaf = Window.partitionBy(*names).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*names, "bin").agg(F.sum("n_tokens").alias("inside"), F.first("rest").alias("limit"))
    cut = (sums.withColumn("before", F.coalesce(F.sum("inside").over(in_leaf), F.lit(0)))
           .where((F.col("before") < F.col("limit")) & (F.col("before") + F.col("inside") >= F.col("limit")))
           .select(*names, F.col("bin").alias("cut"), "before"))
    known = placed.join(cut, names, "left")
    partly = known.where(F.col("bin") == F.col("cut"))
    in_bin = Window.partitionBy(*names).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    partly = partly.withColumn("more", F.col("before") + F.coalesce(F.sum("n_tokens").over(in_bin), F.lit(0)) < F.col("rest"))
    others = known.where(F.col("cut").isNull() | (F.col("bin") != F.col("cut"))).withColumn("more", F.coalesce(F.col("bin") < F.col("cut"), F.lit(False)))
    times = F.col("epochs") + F.col("more").cast("long")
    taken = partly.unionByName(others).withColumn("times", times).where("times > 0")
    return taken.select("doc_id", *(F.col(n).alias(c) for n, c in zip(names, levels)), "n_tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)).alias("epoch"))


def with_domain(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source, n_tokens, domain`` of documents: words stand for tokens, and
    the length of a text for its domain: notes, articles and books."""
    counted = docs.select("doc_id", "lang", "source", F.coalesce(F.regexp_count("text", F.lit(r"\S++")), F.lit(0)).alias("n_tokens"))
    return counted.withColumn("domain", F.when(F.col("n_tokens") < 150, "note").when(F.col("n_tokens") < 1500, "article").otherwise("book"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents of a training mix of half the corpus's tokens."""
    return mix_sources(with_domain(spark.read.parquet(table_path(base, "documents"))))
