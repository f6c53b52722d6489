"""Pack documents into training sequences of a fixed number of tokens.

Best fit: a document goes where it leaves the least room. Open sequences are kept in the
order of their room, so the search starts at the tightest one that is large enough and
moves on to the next while the sequence conflicts: it already has a copy of the document,
or as many pieces of its source as allowed. Bitmaps per sequence answer both at once.

Documents are dealt into shards of equal size by a hash of their id. Each shard is packed
on its own and leaves a few sequences less than full.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.llm.rows import numbered
from shopwave.session import table_path

CAPACITY = 4096
#: Pieces of one source that any sequence may hold, and how far a source may exceed its even share.
SAME_SOURCE, SOURCE_EXCESS = 6, 2
SHARD_SEQUENCES = 512


class _Sequence:
    __slots__ = ("copies", "full", "held", "pieces", "room")

    def __init__(self, room: int):
        self.room, self.copies, self.full, self.held, self.pieces = room, 0, 0, Counter(), []

    def accepts(self, copy: int, source: int) -> bool:
        return not (self.copies & copy or self.full & source)


def best_fit(pieces: list[tuple], capacity: int, same_source: int | None = None) -> list[list[tuple]]:
    """Sequences of ``pieces``, which are tuples that begin with size, copy group and source.
    No sequence holds two of one copy group or more than ``same_source`` of one source; without
    that number, a source may have ``SOURCE_EXCESS`` times its even share of each sequence, or
    as many pieces as fill most of one, so that short texts are never spread thin."""
    members, counts, sizes = Counter(p[1] for p in pieces), Counter(p[2] for p in pieces), Counter()
    for size, _, source, *_ in pieces:
        sizes[source] += size
    total = sizes.total()
    limits = {s: same_source or max(SAME_SOURCE, SOURCE_EXCESS * n * capacity // total + 1, n * capacity * 3 // (sizes[s] * 4)) for s, n in counts.items()}
    sources = {s: 1 << i for i, s in enumerate(limits)}
    copies = {g: 1 << i for i, g in enumerate(g for g, n in members.items() if n > 1)}
    every, open_, by_number = (1 << len(sources)) - 1, [], []
    for piece in sorted(pieces, key=lambda p: -p[0]):
        size, copy, source = piece[0], copies.get(piece[1], 0), sources[piece[2]]
        at = bisect_left(open_, (size, -1))
        while at < len(open_) and not by_number[open_[at][1]].accepts(copy, source):
            at += 1
        if at < len(open_):
            number = open_.pop(at)[1]
        else:
            number = len(by_number)
            by_number.append(_Sequence(capacity))
        sequence = by_number[number]
        sequence.pieces.append(piece)
        sequence.room -= size
        sequence.copies |= copy
        sequence.held[source] += 1
        if sequence.held[source] == limits[piece[2]]:
            sequence.full |= source
        if sequence.room and sequence.full != every:
            insort(open_, (sequence.room, number))
    return [s.pieces for s in by_number]


def pack(docs: DataFrame, capacity: int = CAPACITY, same_source: int | None = None) -> DataFrame:
    """``sequence_id, position, doc_id, first_token, n_tokens`` per piece of a document.

    ``docs`` has ``doc_id`` of any type, ``n_tokens, source`` and ``copy_group``, equal for
    copies. Longer documents are cut into pieces of ``capacity`` and a rest. Every token of
    every row is in one sequence, also where ids repeat. Rows without tokens or doc_id have no
    pieces; a null copy_group means no copies, and null sources count as one source.
    """
    rows = docs.where((F.col("n_tokens") > 0) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), F.col("source").cast("string").alias("source"),
        F.col("copy_group").cast("string").alias("copy_group"), F.xxhash64("doc_id").alias("place"))
    total = rows.agg(F.sum("n_tokens")).first()[0] or 0
    shards = total // (capacity * SHARD_SEQUENCES) + 1

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        shard = table.column("shard")[0].as_py()
        pieces = []
        for row, (n, source, group) in enumerate(zip(*(table.column(c).to_pylist() for c in ("n_tokens", "source", "copy_group")))):
            pieces += [(min(capacity, n - a), row if group is None else group, source, row, a) for a in range(0, n, capacity)]
        out = [(shard << 32 | s, i, p[3], p[4], p[0]) for s, sequence in enumerate(best_fit(pieces, capacity, same_source)) for i, p in enumerate(sequence)]
        sequence, position, row, first, size = (pa.array(c, pa.int64()) for c in zip(*out))
        return pa.table({"sequence_id": sequence, "position": position, "doc_id": table.column("doc_id").take(row), "first_token": first, "n_tokens": size})

    return rows.withColumn("shard", F.pmod("place", F.lit(shards))).groupBy("shard").applyInArrow(
        run, f"sequence_id long, position long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, first_token long, n_tokens long")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, source, n_tokens, copy_group`` of documents. Words stand for tokens; copies
    are texts equal but for case."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"\S++")), F.lit(0)).alias("n_tokens"), F.xxhash64(F.lower("text")).alias("copy_group"))


_PIECE = ("sequence_id", "position", "first_token", "n_tokens")


def _cut(batches):
    """Cut each text once into all of its pieces."""
    for batch in batches:
        for doc_id, text, pieces in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("pieces").to_pylist()):
            text = text.as_py()
            pieces.sort(key=lambda p: p["first_token"])
            cuts = [0, len(text)]
            if len(pieces) > 1:
                wanted = {p["first_token"] for p in pieces[1:]}
                cuts[1:1] = [m.start() for i, m in enumerate(re.finditer(r"[^ \t\n\x0b\f\r]+", text)) if i in wanted]
            columns = [pa.array([p[c] for p in pieces], pa.int64()) for c in _PIECE]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([doc_id] * len(pieces), pa.int64()), pa.array([text[a:b] for a, b in zip(cuts, cuts[1:])], pa.string())], [*_PIECE, "doc_id", "text"])


def pack_texts(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pack`` with the ``text`` of every piece; the pieces of a row joined in order are its
    text. Rows are packed as they are, also with equal or missing ids."""
    rows = numbered(docs).select(F.col("row").alias("doc_id"), F.col("doc.doc_id").cast("long").alias("id"), "doc.source", "doc.text")
    pieces = pack(measured(rows), capacity).groupBy("doc_id").agg(F.collect_list(F.struct(*_PIECE)).alias("pieces"))
    cut = rows.select("doc_id", "id", "text").join(pieces, "doc_id").select(F.col("id").alias("doc_id"), "text", "pieces").mapInArrow(
        _cut, "sequence_id long, position long, first_token long, n_tokens long, doc_id long, text string")
    return cut.select("sequence_id", "position", "doc_id", "first_token", "n_tokens", "text")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Training sequences of all documents."""
    return pack(measured(spark.read.parquet(table_path(base, "documents"))))
