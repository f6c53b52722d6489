"""Remove passages that a document shares with an earlier one: every byte covered by a
string of 50 bytes that also starts in a document with a smaller id.

Equal strings have to meet, and no task may hold the corpus, so texts are cut by content:

1. The smallest 16-byte hash among the positions of a 50-byte window anchors the window.
   Equal windows have equal anchors, wherever they occur.
2. Anchors whose surroundings are found in one document only cannot repeat. Counting them
   needs eight bytes each, packed by shard, and spares the rest of the work for most text.
3. Segments around the remaining anchors go to the anchor's shard, each distinct segment
   once per group of documents, for its smallest document; the other holders are covered
   by that one at once. A passage common to a third of all documents stays small this way.
4. Every shard builds the suffix array of its distinct segments by induced sorting, but
   for those whose anchor has no other segment to agree with. Common
   prefixes of neighbours, in text order, join equal windows; all but those of the
   smallest document are covered.
5. Covered ranges return to their documents, where the rest is kept.

Documents are dealt into groups by a hash of their id. Groups and shards are counted from
the bytes of the corpus, so a task's share stays the same at every size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.llm.suffix_array import repeats_previous, suffix_array
from shopwave.llm.text import mix
from shopwave.session import table_path

ANCHOR_BYTES = 16
GROUP_BYTES = 8 << 20
#: Never part of UTF-8 text, so no common prefix runs across segments.
_END = b"\xff"


_LOW = np.uint64(63)
_FACTORS = mix(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)


def _least(values: np.ndarray, wide: int) -> np.ndarray:
    """The smallest of each ``wide`` neighbours."""
    span = 1
    while span * 2 <= wide:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:span - wide], values[wide - span:]) if wide > span else values


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per run of windows with one anchor: the anchor's hash, hashes of the anchor with what
    stands left and right of it (0 beyond the text), and whether the anchor occurs twice
    in a window. Also each run's first window (one more entry: the number of windows).

    A window reaches half its free bytes to the left or to the right of its anchor. So equal
    windows agree in one of the wider hashes, unless the anchor was one of several."""
    windows = len(text) - length + 1
    if windows < 1:
        return np.empty(0, np.uint64), np.empty((2, 0), np.uint64), np.empty(0, bool), np.zeros(1, np.int64)
    words = np.ndarray((len(text) - 7,), np.uint64, text, 0, (1,))
    hashes = words[:-8] * _FACTORS[0]
    hashes += words[8:] * _FACTORS[1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _FACTORS[2]
    hashes &= ~_LOW
    place = np.arange(len(hashes), dtype=np.uint64) & _LOW
    wide = length - ANCHOR_BYTES + 1
    least = _least(hashes | place, wide)
    several = (least & _LOW) != _LOW - (_least(hashes | (_LOW - place), wide) & _LOW)
    runs = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    at = runs + ((least[runs].astype(np.int64) - runs) & 63)
    keys = least[runs] & ~_LOW
    reach = (length - ANCHOR_BYTES) // 2
    around = np.zeros((2, len(runs)), np.uint64)
    for side, first in enumerate((at - reach, at + ANCHOR_BYTES)):
        inside = np.flatnonzero((first >= 0) & (first + reach <= len(text)))
        wider = keys[inside] + np.uint64(side)
        for offset in [*range(0, reach - 8, 8), reach - 8]:
            wider = mix(wider + words[first[inside] + offset])
        around[side, inside] = wider
    return keys, around, np.logical_or.reduceat(several, runs), np.append(runs, windows)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def _pieces(sorted_keys: np.ndarray):
    """``(key, from, to)`` of runs of equal keys."""
    if len(sorted_keys):
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(sorted_keys)) + 1, [len(sorted_keys)]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield int(sorted_keys[a]), a, b


def _bytes(values) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _array(value, kind=np.int64) -> np.ndarray:
    return np.frombuffer(value, kind)


def _count_anchors(length: int, shards: int):
    """Per shard of anchors, their low halves with the group of the document."""
    def run(batches):
        for batch in batches:
            keys, groups = [], []
            for grp, data in zip(batch.column("grp").to_pylist(), batch.column("data")):
                found = np.unique(anchors(data.as_py(), length)[1])
                keys.append(found)
                groups.append(np.full(len(found), grp, np.int32))
            keys, groups = np.concatenate(keys or [np.empty(0, np.uint64)]), np.concatenate(groups or [np.empty(0, np.int32)])
            shard = _shard(keys, shards)
            order = np.lexsort((groups, shard))
            keys, groups = keys[order].astype(np.uint32), groups[order]
            rows = [(s, _bytes(keys[a:b]), _bytes(groups[a:b])) for s, a, b in _pieces(shard[order])]
            yield pa.RecordBatch.from_pylist([dict(zip(("shard", "halves", "grps"), r)) for r in rows], pa.schema([("shard", pa.int64()), ("halves", pa.binary()), ("grps", pa.binary())]))
    return run


_SHARED = pa.schema([("grp", pa.int64()), ("shard", pa.int64()), ("halves", pa.binary())])


def _shared_anchors(table: pa.Table) -> pa.Table:
    """The shard's anchors of two documents or more, for each group that has them."""
    halves = np.concatenate([_array(x.as_py(), np.uint32) for x in table.column("halves")])
    groups = np.concatenate([_array(x.as_py(), np.int32) for x in table.column("grps")])
    order = np.argsort(halves, kind="stable")
    halves, groups = halves[order], groups[order]
    same = halves[1:] == halves[:-1]
    many = np.append(same, False) | np.insert(same, 0, False)
    halves, groups = halves[many], groups[many]
    order = np.argsort(groups, kind="stable")
    halves, groups, shard = halves[order], groups[order], table.column("shard")[0].as_py()
    return pa.Table.from_pylist([{"grp": g, "shard": shard, "halves": _bytes(np.unique(halves[a:b]))} for g, a, b in _pieces(groups)], _SHARED)


_SEGMENTS = pa.schema([("shard", pa.int64()), ("grp", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary()), ("starts", pa.binary()), ("sizes", pa.binary()),
                       ("data", pa.binary()), ("covered", pa.binary())])


def _cut_segments(length: int, shards: int):
    """Segments around shared anchors, each distinct one for its smallest document. Ranges
    of the other holders travel along as ``covered`` (document, start, stop)."""
    def run(texts: pa.Table, shared: pa.Table) -> pa.Table:
        known = [np.array([np.iinfo(np.uint64).max])]
        for shard, halves in zip(shared.column("shard").to_pylist(), shared.column("halves")):
            known.append(_array(halves.as_py(), np.uint32).astype(np.uint64) | np.uint64(shard << 32))
        known = np.sort(np.concatenate(known))
        found: dict[int, tuple[list, list, list, list]] = {}
        first: dict[bytes, int] = {}
        covered: list[int] = []
        for row in texts.append_column("place", pa.array(_places(texts))).sort_by("doc_id").to_batches(max_chunksize=64):
            for doc, place, value in zip(row.column("doc_id").to_pylist(), row.column("place").to_pylist(), row.column("data")):
                text = value.as_py()
                keys, around, several, runs = anchors(text, length)
                wanted = (_shard(around, shards).astype(np.uint64) << np.uint64(32)) | (around & np.uint64(0xFFFFFFFF))
                at = np.searchsorted(known, wanted)
                at[at == len(known)] = 0
                hit = np.flatnonzero((known[at] == wanted).any(axis=0) | several)
                shard = _shard(keys, shards)
                for s, key, a, b in zip(shard[hit].tolist(), (keys[hit] >> np.uint64(6)).astype(np.uint32).tolist(), runs[hit].tolist(), (runs[hit + 1] + length - 1).tolist()):
                    segment = text[a:b]
                    holder = first.setdefault(segment, doc)
                    if holder != doc:
                        covered += (doc, place + a, place + b)
                    else:
                        own, docs, starts, parts = found.setdefault(s, ([], [], [], []))
                        own.append(key)
                        docs.append(doc)
                        starts.append(place + a)
                        parts.append(segment)
        grp = texts.column("grp")[0].as_py() if len(texts) else 0
        rows = []
        for s, (own, docs, starts, parts) in found.items():
            rows.append({"shard": s, "grp": grp, "keys": _bytes(np.array(own, np.uint32)), "docs": _bytes(np.array(docs, np.int64)), "starts": _bytes(np.array(starts, np.int64)),
                         "sizes": _bytes(np.fromiter(map(len, parts), np.int64)), "data": b"".join(parts), "covered": b""})
        if covered:
            rows[0]["covered"] = _bytes(np.array(covered, np.int64))
        return pa.Table.from_pylist(rows, _SEGMENTS)
    return run


def _places(texts: pa.Table) -> np.ndarray:
    """Where each row's text begins when the texts of one doc_id are laid end to end in their own
    order. This tells such rows apart, alike in every task."""
    ids, places = texts.column("doc_id").to_numpy(), np.zeros(len(texts), np.int64)
    if len(np.unique(ids)) < len(ids):
        order = pc.sort_indices(texts, sort_keys=[("doc_id", "ascending"), ("data", "ascending")]).to_numpy()
        sizes = pc.binary_length(texts.column("data")).to_numpy().astype(np.int64)[order]
        begins, opens = np.cumsum(sizes) - sizes, np.diff(ids[order], prepend=ids[order[0]] - 1) != 0
        places[order] = begins - begins[opens][np.cumsum(opens) - 1]
    return places


_RANGES = pa.schema([("grp", pa.int64()), ("ranges", pa.binary())])


def _repeated_runs(segments: list[bytes], owner: np.ndarray, length: int) -> dict[int, list[tuple[int, int]]]:
    """Per segment, the ranges covered by strings that also occur in a segment of a smaller
    document."""
    data = np.frombuffer(_END.join(segments) + _END, np.uint8)
    sizes = np.fromiter(map(len, segments), np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    whole = np.ones(len(data), bool)  # windows that end within their segment
    for i in range(length):
        whole[begins + sizes - i] = False
    order = suffix_array(data)
    order = order[whole[order]]
    repeats = repeats_previous(data, order, length)[order]
    of = np.repeat(np.arange(len(segments)), sizes + 1)
    holder = owner[of[order]]
    opens = np.flatnonzero(~repeats)
    least = np.repeat(np.minimum.reduceat(holder, opens), np.diff(opens, append=len(order)))
    covered = np.zeros(len(data) + 1, np.int8)
    covered[order[least < holder] + 1] = 1
    edges = np.flatnonzero(np.diff(covered, append=0)).reshape(-1, 2)
    runs: dict[int, list[tuple[int, int]]] = {}
    for segment, a, b in zip(of[edges[:, 0]].tolist(), *(edges - begins[of[edges[:, :1]]]).T.tolist()):
        runs.setdefault(segment, []).append((a, b + length - 1))
    return runs


def _cover_repeats(length: int):
    """Ranges that strings of smaller documents cover, by the suffix array of a shard."""
    def run(table: pa.Table) -> pa.Table:
        holders: dict[bytes, list[tuple[int, int, int]]] = {}
        anchor: dict[bytes, int] = {}
        out: dict[int, list[np.ndarray]] = {}
        for grp, keys, docs, starts, sizes, data, covered in zip(*(table.column(c).to_pylist() for c in _SEGMENTS.names[1:])):
            if covered:
                out.setdefault(grp, []).append(_array(covered))
            ends = np.cumsum(_array(sizes)).tolist()
            for key, doc, start, a, b in zip(_array(keys, np.uint32).tolist(), _array(docs).tolist(), _array(starts).tolist(), [0, *ends], ends):
                segment = data[a:b]
                holders.setdefault(segment, []).append((doc, start, grp))
                anchor[segment] = key
        segments = list(holders)
        owner = np.fromiter((min(h)[0] for h in holders.values()), np.int64)
        _, key, count = np.unique(np.fromiter(anchor.values(), np.uint32), return_inverse=True, return_counts=True)
        meets = np.flatnonzero(count[key] > 1)
        found = _repeated_runs([segments[i] for i in meets], owner[meets], length) if len(meets) else {}
        runs = {int(meets[i]): r for i, r in found.items()}
        ranges: dict[int, list[int]] = {}
        for i, (segment, held) in enumerate(holders.items()):
            if len(held) == 1 and i not in runs:
                continue
            smallest = owner[i]
            for doc, start, grp in held:
                for a, b in runs.get(i, ()) if doc == smallest else ((0, len(segment)),):
                    ranges.setdefault(grp, []).extend((doc, start + a, start + b))
        for grp, values in ranges.items():
            out.setdefault(grp, []).append(np.array(values, np.int64))
        return pa.Table.from_pylist([{"grp": g, "ranges": _bytes(np.concatenate(v))} for g, v in out.items()], _RANGES)
    return run


def _removed(texts: pa.Table, ranges: pa.Table) -> pa.Table:
    found = np.concatenate([np.empty(0, np.int64), *(_array(r.as_py()) for r in ranges.column("ranges"))]).reshape(-1, 3)
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    docs, rows = found[:, 0], []
    for doc, place, value in zip(texts.column("doc_id").to_pylist(), _places(texts).tolist(), texts.column("data")):
        text = value.as_py()
        kept, spans, gone, done = [], 0, 0, 0
        last = -1
        own = found[np.searchsorted(docs, doc):np.searchsorted(docs, doc, "right"), 1:] - place
        for a, b in own[np.searchsorted(own[:, 0], 0):np.searchsorted(own[:, 0], len(text))].tolist():
            if a > last:
                kept.append(text[done:a])
                spans += 1
            gone += max(0, b - max(a, done))
            last = done = max(done, b)
        kept.append(text[done:])
        rows.append({"doc_id": doc, "n_bytes": len(text), "n_removed": gone, "n_spans": spans, "kept": b"".join(kept)})
    return pa.Table.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per document: bytes of the UTF-8 text,
    bytes and longest runs removed, and the rest as bytes.

    Matches are judged on the input and never cross documents; ``length`` is 32 to 79.
    Null texts are empty. Rows without a doc_id take no part. Rows with equal doc_id never
    remove text of each other, and each loses only what its own text repeats. Other columns
    of ``docs`` are ignored.
    """
    if not 2 * ANCHOR_BYTES <= length < 64 + ANCHOR_BYTES:
        raise ValueError("length must be 32 to 79")
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    total = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    shards = total // GROUP_BYTES + 1
    texts = texts.withColumn("grp", F.pmod(F.xxhash64("doc_id", "data"), F.lit(shards)))
    shared = (texts.mapInArrow(_count_anchors(length, shards), "shard long, halves binary, grps binary")
              .groupBy("shard").applyInArrow(_shared_anchors, "grp long, shard long, halves binary"))
    segments = texts.groupBy("grp").cogroup(shared.groupBy("grp")).applyInArrow(
        _cut_segments(length, shards), "shard long, grp long, keys binary, docs binary, starts binary, sizes binary, data binary, covered binary")
    ranges = segments.groupBy("shard").applyInArrow(_cover_repeats(length), "grp long, ranges binary")
    return texts.groupBy("grp").cogroup(ranges.groupBy("grp")).applyInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What removing repeated passages leaves of each document, as a digest."""
    cleaned = remove_repeated_passages(spark.read.parquet(table_path(base, "documents")))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
