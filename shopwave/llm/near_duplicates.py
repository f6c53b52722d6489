"""Near-duplicate documents: texts whose sets of word shingles overlap by a given share.

1. Every text becomes its set of shingle hashes. Texts with equal sets are one class,
   found by grouping on a digest of the set, so exact copies never form pairs.
2. One-permutation hashing sketches a set: its hashes fall into bins by their size and
   each bin keeps its smallest. An empty bin borrows from a full bin picked at
   random per bin, which keeps the sketch unbiased for small sets.
3. Bins are joined into bands; classes that agree on a band share a bucket.
4. In the first turns every class of a bucket is compared with a centre or two only, so a
   bucket of n gives about n candidate edges, not n squared. Edges are confirmed on the
   full shingle sets and confirmed classes merge. This joins most of every large group.
5. Buckets that still span several groups are then searched in full: every class outside
   a bucket's largest group is compared with all classes of other groups. So a group that
   hangs together by a single text is found whichever text that is. Large buckets are
   dealt into blocks, and each pair of blocks is a task of bounded size.

Two texts at the threshold of 0.8 miss each other in all 40 bands of 6 bins with a
probability of one in 200,000, and in a group any other link to it does as well.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.llm.rows import ROW, numbered
from shopwave.llm.text import mix, shingle_sets
from shopwave.operators.components import connected_components
from shopwave.session import drop_stored, stored, table_path

BANDS, ROWS = 40, 6
#: Turns that compare with centres only, before the full search.
CENTRE_TURNS = 3
#: Shingles in a block of a large bucket; a text counts as TEXT_COST more.
BLOCK, TEXT_COST = 1 << 20, 500
_BINS = BANDS * ROWS
_EDGES = np.array([(i << 64) // _BINS for i in range(_BINS)], np.uint64)
#: For every bin, all bins in an order of its own: an empty bin takes the first full one.
_ORDERS = np.argsort(mix(np.arange(1, _BINS * _BINS + 1, dtype=np.uint64)).reshape(_BINS, _BINS), axis=1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One value per bin for a sorted, non-empty set of hashes."""
    at = np.searchsorted(shingles, _EDGES)
    full = np.diff(at, append=len(shingles)) > 0
    source = np.arange(_BINS)
    empty = np.flatnonzero(~full)
    source[empty] = _ORDERS[empty, full[_ORDERS[empty]].argmax(axis=1)]
    return shingles[at[source]]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    values = sketch(shingles).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys + values[:, i])
    return keys.view(np.int64)


def _sketched(width: int):
    def run(batches):
        for batch in batches:
            sizes, digests, bands = [], [], []
            for s in shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                bands.append(band_keys(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["row", "doc_id", "n_shingles", "digest", "bands"])
    return run


def _sets(width: int):
    def run(batches):
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.view(np.int64) for s in shingle_sets(part.column(1), width)], pa.list_(pa.int64()))],
                    ["id", "shingles"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    both = (pairs.join(sets.select(F.col("id").alias("member"), F.col("shingles").alias("left")), "member")
            .join(sets.select(F.col("id").alias("centre"), F.col("shingles").alias("right")), "centre"))
    shared, sizes = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
    alike = 100 * F.least(F.size("left"), F.size("right")) >= percent * F.greatest(F.size("left"), F.size("right"))
    return both.where(alike).where((100 + percent) * shared >= percent * sizes).select("member", "centre")


def _grouped(buckets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Members of buckets with the group each belongs to so far."""
    if groups is None:
        return buckets.withColumn("grp", F.col("id"))
    return buckets.join(groups, "id", "left").withColumn("grp", F.coalesce("grp", "id"))


def _candidates(buckets: DataFrame, groups: DataFrame | None, turn: int) -> DataFrame:
    """``member, centre`` for buckets that span several groups. The first turn takes a
    bucket's smallest class as centre and, per member, only the smallest of its centres."""
    now = _grouped(buckets, groups)
    orders = [F.col("id")] if turn == 0 else [F.xxhash64("id", "bucket", F.lit(2 * turn + i)) for i in range(2)]
    centres = (now.groupBy("bucket").agg(F.array(*(F.min_by(F.struct("id", "grp"), o) for o in orders)).alias("centres"), F.min("grp").alias("lo"), F.max("grp").alias("hi"))
               .where(F.col("lo") != F.col("hi")).select("bucket", "centres"))
    pairs = now.join(centres, "bucket").select("id", "grp", F.explode(F.array_distinct("centres")).alias("c")).where(F.col("grp") != F.col("c.grp"))
    if turn == 0:
        return pairs.groupBy(F.col("id").alias("member")).agg(F.min("c.id").alias("centre"))
    return pairs.select(F.greatest("id", "c.id").alias("member"), F.least("id", "c.id").alias("centre")).distinct()


def _cells(buckets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Members of buckets that span several groups, once for each cell they are compared in.
    Cell ``x, y`` compares block x with block y. Members of a bucket's largest group
    (``main``) have blocks of their own, which never meet each other."""
    now = _grouped(buckets, groups)
    cost = now.groupBy("bucket", "grp").agg(F.sum(F.col("n") + TEXT_COST).alias("cost"))
    spans = (cost.groupBy("bucket").agg(F.max(F.struct("cost", "grp")).alias("top"), F.sum("cost").alias("total"), F.count(F.lit(1)).alias("n_groups"))
             .where("n_groups > 1").withColumn("small", F.col("total") <= BLOCK)
             .select("bucket", F.col("top.grp").alias("top"), F.when(F.col("small"), 1).otherwise(F.ceil((F.col("total") - F.col("top.cost")) / BLOCK)).alias("others"),
                     F.when(F.col("small"), 0).otherwise(F.ceil(F.col("top.cost") / BLOCK)).alias("mains")))
    main, salt = F.col("grp") == F.col("top"), F.xxhash64("id")
    block = F.when(~main, F.pmod(salt, "others")).when(F.col("mains") > 0, F.col("others") + F.pmod(salt, F.greatest("mains", F.lit(1)))).otherwise(0)
    met = F.sequence(F.lit(0).cast("long"), F.when(main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)
    return (now.join(spans, "bucket").select("bucket", "id", "grp", main.alias("main"), block.cast("long").alias("block"), F.explode(met).alias("other"))
            .select("bucket", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "id", "grp", "main", "block"))


def _links_of_cell(percent: int):
    """Links that join the groups of a cell as far as its texts allow, one per joined group."""
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.append_column("size", pc.list_value_length(cell["shingles"])).sort_by([("size", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, group, block, size = (cell[c].to_numpy().astype(np.int64) for c in ("id", "grp", "block", "size"))
        x, y = cell["x"][0].as_py(), cell["y"][0].as_py()
        values, tokens = np.unique(pc.list_flatten(cell["shingles"]).to_numpy(), return_inverse=True)
        starts, seen, links = np.append(0, np.cumsum(size)), np.zeros(len(values), np.int8), []
        for i in np.flatnonzero((block == x) & ~cell["main"].to_numpy()):
            a, b = np.searchsorted(100 * size, percent * size[i]), np.searchsorted(percent * size, 100 * size[i], "right")
            own = tokens[starts[i]:starts[i + 1]]
            seen[own] = 1
            shared = np.add.reduceat(seen[tokens[starts[a]:starts[b]]], starts[a:b] - starts[a], dtype=np.int64)
            seen[own] = 0
            for j in a + np.flatnonzero(((100 + percent) * shared >= percent * (size[i] + size[a:b])) & (block[a:b] == y)):
                if group[j] != group[i]:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"member": found[:, 0], "centre": found[:, 1]})
    return run


def _full_search(buckets: DataFrame, groups: DataFrame | None, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups that share a bucket; none only if no such link exists."""
    return (_cells(buckets, groups).join(sets, "id").groupBy("bucket", "x", "y")
            .applyInArrow(_links_of_cell(percent), "member long, centre long").distinct())


def near_duplicate_rows(rows: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``row, doc_id, n_shingles, component_id, kept`` for rows with ``row, doc_id, text``.

    Ids may be missing or repeat. Of every group the row with the smallest doc_id is kept, and
    one row only where several have it; ``component_id`` is that doc_id.
    """
    spark = rows.sparkSession
    sketches = stored(rows.select("row", "doc_id", "text").mapInArrow(_sketched(width), f"row {ROW}, doc_id long, n_shingles long, digest binary, bands array<long>"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = stored(sketches.where("digest is not null").groupBy("digest").agg(F.min(place).alias("first")).withColumn("id", F.monotonically_increasing_id()))
    firsts = sketches.join(classes.select("first.row", "id"), "row")
    keyed = firsts.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("bucket")
    buckets = stored(keyed.join(shared, "bucket", "left_semi"))
    wanted = classes.join(buckets.select("id").distinct(), "id", "left_semi").select("first.row", "id")
    sets = stored(rows.join(wanted, "row").select("id", "text").mapInArrow(_sets(width), "id long, shingles array<long>"))

    groups, turn = None, 0
    while True:
        full = turn >= CENTRE_TURNS
        links = stored(_full_search(buckets, groups, sets, percent) if full else _confirmed(_candidates(buckets, groups, turn), sets, percent))
        found = not links.isEmpty()
        if found:
            links = links if groups is None else links.unionByName(groups.select(F.col("id").alias("member"), F.col("grp").alias("centre")))
            groups = connected_components(links, "member", "centre").select(F.col("node").alias("id"), F.col("component").alias("grp"))
        if full:
            break
        turn = turn + 1 if found or not turn else CENTRE_TURNS
    drop_stored(spark, sets)
    drop_stored(spark, buckets)
    if groups is None:
        heads = classes.select("digest", F.col("first").alias("head"))
    else:
        grouped = classes.join(groups, "id", "left").withColumn("grp", F.coalesce("grp", "id"))
        heads = grouped.join(grouped.groupBy("grp").agg(F.min("first").alias("head")), "grp").select("digest", "head")
    alone = F.col("head").isNull()
    return (sketches.join(heads, "digest", "left")
            .select("row", "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
                    (alone | (F.col("head.row") == F.col("row"))).alias("kept")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per document.

    Texts are linked when ``100 * shared shingles >= percent * all shingles`` of the two;
    ``component_id`` is the smallest doc_id reachable over links and ``kept`` marks it, once
    where rows repeat. Null or blank texts have no shingles and stay alone. Rows without a
    doc_id take no part. Other columns of ``docs`` are ignored.
    """
    rows = numbered(docs).where("doc.doc_id is not null").select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), "doc.text")
    return near_duplicate_rows(rows, width, percent).drop("row")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the documents table on runs of four words."""
    return near_duplicates(spark.read.parquet(table_path(base, "documents")), width=4, percent=80)
