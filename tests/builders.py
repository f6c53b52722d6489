"""Builders for small raw topic tables written by the tests themselves.

Every message table has the broker columns ``msg_offset, msg_partition, broker_time,
value``; values are given as Python objects (serialised to JSON) or as raw text.
All content here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

BROKER_START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def write_topic(folder: str, name: str, values: list, partition: int = 0, offsets: list[int] | None = None) -> None:
    """Write ``values`` (dicts become JSON text, strings stay as they are, None is a
    tombstone) as a topic table under ``folder``."""
    texts = [None if v is None else (v if isinstance(v, str) else json.dumps(v, ensure_ascii=False))
             for v in values]
    offs = offsets if offsets is not None else list(range(len(texts)))
    table = pa.table({
        "msg_offset": pa.array(offs, pa.int64()),
        "msg_partition": pa.array([partition] * len(texts), pa.int32()),
        "broker_time": pa.array([BROKER_START + dt.timedelta(seconds=i) for i in range(len(texts))],
                                pa.timestamp("us", tz="UTC")),
        "value": pa.array(texts, pa.string()),
    })
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def write_words(folder: str, words: list[str]) -> None:
    pq.write_table(pa.table({"word": pa.array(words, pa.string()),
                             "freq": pa.array([1] * len(words), pa.int32())}),
                   os.path.join(folder, "keyword_dict.parquet"))


def maxwell(table: str, type_: str, ts: int, data: dict | None, old: dict | None = None,
            database: str = "shop") -> dict:
    msg = {"database": database, "table": table, "type": type_, "ts": ts, "data": data}
    if old is not None:
        msg["old"] = old
    return msg


def debezium(table: str, op: str, ts_ms: int, before: dict | None, after: dict | None,
             db: str = "shop_config") -> dict:
    return {"before": before, "after": after, "source": {"db": db, "table": table}, "op": op, "ts_ms": ts_ms}


def log(mid: str | None, ts: int | None, page: dict | None = None, start: dict | None = None,
        uid: str | None = None, is_new: str = "0", sid: str = "s1", extra: dict | None = None) -> dict:
    rec: dict = {"common": {"mid": mid, "uid": uid, "is_new": is_new, "sid": sid, "ar": "1", "ch": "web",
                            "vc": "v1", "ba": "b", "md": "m", "os": "o"}}
    if page is not None:
        rec["page"] = page
    if start is not None:
        rec["start"] = start
    if ts is not None:
        rec["ts"] = ts
    rec.update(extra or {})
    return rec


def empty_topics(folder: str, names) -> None:
    for n in names:
        write_topic(folder, n, [])
