"""The prefix trie of a set of conversations: which openings they share, and what reading each
shared opening once would save.

A burst trie grows from one container of all conversations below the root. A container of
too many suffixes bursts: its head becomes a node of the trie, and its suffixes are dealt to
new containers by their next turn. Whether a container bursts depends only on how many
conversations share its opening, so one count over all openings finds every burst at once.
The containers that remain are small. Each is sorted and swept into nodes within one task,
and adds its totals to the heads above it.

Turns travel as hashes. The hash of a turn covers all turns before it, so it names a node.
Conversations that are equal as a whole are one suffix with a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwave.session import stored

ROOT = b""
CONTAINER_SIZE = 1000
_PATHS = pa.schema([("conv_id", pa.int64()), ("node", pa.binary()), ("nodes", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64()))])
_NODES = pa.schema([("node", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("is_head", pa.bool_())])
_NODES_SQL = ("node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
              "saved_tokens long, is_head boolean")


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _chain(batches):
    """Name the node after each turn by a hash over the node before it and the turn."""
    for batch in batches:
        rows = []
        for conv_id, turns in zip(*(c.to_pylist() for c in batch.columns)):
            node, nodes = ROOT, [ROOT]
            for turn in turns:
                node = blake2b(node + turn["digest"], digest_size=16).digest()
                nodes.append(node)
            rows.append((conv_id, node, nodes, [0, *(turn["size"] for turn in turns)]))
        if rows:
            yield _rows(rows, _PATHS)


def sweep(suffixes: list[dict]) -> Iterator[tuple]:
    """Turn one container into rows of ``_NODES``: complete nodes, and shares of the heads above.

    All suffixes have the same ``heads``, the burst nodes from the root down. Nodes come up in
    order of their paths, so children follow their parents, and one pass backwards adds them up.
    """
    heads = suffixes[0]["heads"]
    top = len(heads)
    conv_ids, depths, parents, counts, sizes, names = [], [], [], [], [], []
    path: list[int] = []
    for suffix in sorted(suffixes, key=lambda s: s["nodes"][top:]):
        nodes = suffix["nodes"][top:]
        shared = 0
        while shared < min(len(path), len(nodes)) and names[path[shared]] == nodes[shared]:
            shared += 1
        del path[shared:]
        for depth in range(shared, len(nodes)):
            parents.append(path[-1] if path else -1)
            path.append(len(names))
            names.append(nodes[depth])
            sizes.append(suffix["sizes"][top + depth])
            depths.append(top + depth)
            conv_ids.append(suffix["conv_id"])
            counts.append(0)
        if path:
            counts[path[-1]] += suffix["n_convs"]
            conv_ids[path[-1]] = min(conv_ids[path[-1]], suffix["conv_id"])
        # the suffix with a head's smallest conversation speaks for the head itself
        saved = 0
        for i in range(top - 1, -1, -1):
            head, above = heads[i], heads[i - 1]["conv_id"] if i else None
            own = head["conv_id"] == suffix["conv_id"]
            saved += (head["n_convs"] - 1) * head["size"] if own else 0
            if own or saved:
                yield head["node"], head["conv_id"], i, above, head["n_convs"], 0, 0, saved, True
            if own and i:
                yield heads[i - 1]["node"], above, i - 1, heads[i - 2]["conv_id"] if i > 1 else None, heads[i - 1]["n_convs"], 1, 0, 0, True
    children, leaves, saved = [0] * len(names), [0] * len(names), [0] * len(names)
    for i in range(len(names) - 1, -1, -1):
        leaves[i] = leaves[i] or 1
        saved[i] += (counts[i] - 1) * sizes[i]
        if (up := parents[i]) >= 0:
            children[up] += 1
            for total in (leaves, saved, counts):
                total[up] += total[i]
            conv_ids[up] = min(conv_ids[up], conv_ids[i])
    for i, name in enumerate(names):
        above = conv_ids[parents[i]] if parents[i] >= 0 else heads[-1]["conv_id"]
        yield name, conv_ids[i], depths[i], above, counts[i], children[i], leaves[i], saved[i], False
    if names:
        for i, head in enumerate(heads):
            yield head["node"], head["conv_id"], i, heads[i - 1]["conv_id"] if i else None, head["n_convs"], int(i == top - 1), leaves[0], saved[0], True


def _sweep(batches):
    """Sweep containers, which come one after another."""
    container, suffixes, out = None, [], []
    for batch in batches:
        for row in batch.to_pylist():
            if suffixes and row["container"] != container:
                out += sweep(suffixes)
                suffixes = []
                if len(out) > 10000:
                    yield _rows(out, _NODES)
                    out = []
            container = row["container"]
            suffixes.append(row)
    if suffixes:
        out += sweep(suffixes)
    if out:
        yield _rows(out, _NODES)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container_size: int = CONTAINER_SIZE) -> tuple[DataFrame, DataFrame]:
    """Build the trie over ``conv_id, turn, role, text``. Returns its nodes and where each
    conversation ends.

    Nodes: ``node`` (a hash that names it), ``conv_id`` (smallest conversation through it),
    ``depth``, ``parent_conv_id`` (the parent's conv_id, null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens``. The last two cover the subtree: nodes
    without children, and characters of last turns that repeat an earlier conversation's.
    Ends: ``conv_id, node``.

    ``conversations`` lists conv_ids that count even without turns. Null roles and texts are
    empty, null turns come first, and turns of one number go by role, then by a hash of the
    text. Repeated rows are turns of their own. Rows without conv_id are left out; without any
    conversation there are no nodes. A conversation's hashes, not its texts, meet in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    digest = F.substring(F.unhex(F.sha2(content, 256)), 1, 16)
    entry = F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    ordered = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
               .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns")))
    paths = stored(ordered.mapInArrow(_chain, "conv_id long, node binary, nodes array<binary>, sizes array<long>"))

    # equal conversations are one suffix
    suffixes = stored(paths.groupBy("node").agg(F.count("*").alias("n_convs"), F.min(F.struct("conv_id", "nodes", "sizes")).alias("first"))
                      .select(F.col("node").alias("end"), "n_convs", "first.*"))
    openings = suffixes.select("end", "n_convs", "conv_id", F.posexplode(F.arrays_zip("nodes", "sizes")).alias("depth", "at"))
    heads = (openings.groupBy(F.col("at.nodes").alias("node"))
             .agg(F.count("*").alias("suffixes"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("at.sizes").alias("size"))
             .where((F.col("suffixes") > container_size) | (F.col("node") == F.lit(ROOT))).drop("suffixes"))
    above = (openings.select("end", "depth", F.col("at.nodes").alias("node")).join(heads, "node")
             .groupBy("end").agg(F.sort_array(F.collect_list(F.struct("depth", "node", "n_convs", "conv_id", "size"))).alias("heads")))
    placed = suffixes.join(above, "end").withColumn("container", F.coalesce(F.get("nodes", F.size("heads")), F.col("end")))
    swept = stored(placed.select("container", "heads", "nodes", "sizes", "n_convs", "conv_id").repartition("container")
                   .sortWithinPartitions("container").mapInArrow(_sweep, _NODES_SQL))
    joined = (swept.where("is_head").groupBy("node")
              .agg(*(F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
                   *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
              .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))))
    return swept.where("not is_head").drop("is_head").unionByName(joined), paths.select("conv_id", "node")
