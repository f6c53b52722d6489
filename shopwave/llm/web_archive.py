"""Write captured pages as WARC files and index the archives by URL and time.

Pages are written in parallel, each task to files of its own, and the files that count are
listed in a table: a task that runs twice leaves a file that nothing refers to. A page
whose content an earlier page has becomes a revisit record that names it.

The index comes from the archives. Entries of one file form a sorted run. Runs are dealt
out by ranges of URL key and time, so a site captured without end is split by time, and
every range merges its runs with a loser tree. The ranges in order are one sorted history.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.llm.rows import numbered
from shopwave.session import shared_folder, stored, table_path

ROLL_BYTES = 256 << 20
RANGE_ENTRIES = 50000
#: Archives write years with four digits.
FIRST_TIME, LAST_TIME = datetime(1, 1, 2, tzinfo=timezone.utc), datetime(9999, 12, 30, tzinfo=timezone.utc)
_INDEX = "url_key string, captured_at timestamp, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_FIELDS = pa.schema([("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def url_key(url: str | None) -> str:
    """The key that sorts captures of a site together: host parts from the top, without
    ``www``, port, scheme and fragment. A missing URL has an empty key."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}" if host else parts.path + query


def record(page_id: int, url: str | None, captured_at: datetime, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: the response with its payload, or the headers of a revisit."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {captured_at.isoformat()}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(stream) -> dict[str, str]:
    out = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def read_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record in an unpacked archive."""
    while stream.readline():
        warc = _headers(stream)
        block = io.BytesIO(stream.read(int(warc["content-length"])))
        stream.read(4)
        block.readline()
        yield warc, _headers(block), block.read()


def _write(folder: str):
    def run(batches):
        out, name, size, records = None, None, 0, 0
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "captured_at", "html", "refers_to")]
            for page_id, url, captured_at, html, refers_to in zip(*columns):
                if out is None:
                    store, path = _store(folder)
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                packed = gzip.compress(record(page_id.as_py(), url.as_py(), captured_at.as_py().astimezone(timezone.utc), (html.as_py() or "").encode(), refers_to.as_py()), 4)
                out.write(packed)
                size, records = size + len(packed), records + 1
                if size >= ROLL_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})
    return run


def _read(folder: str):
    number = len("<urn:page:")

    def run(batches):
        store, path = _store(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            entries = []
            with store.open_input_stream(f"{path}/{name}", compression=None) as packed, gzip.open(packed) as stream:
                for warc, http, payload in read_records(stream):
                    digest = warc["warc-payload-digest"].removeprefix("sha1:")
                    if warc["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{name}: the payload of {warc['warc-record-id']} is damaged")
                    refers = warc.get("warc-refers-to")
                    entries.append((url_key(warc.get("warc-target-uri")), datetime.fromisoformat(warc["warc-date"]), int(warc["warc-record-id"][number:-1]),
                                    int(http["content-length"]), digest, warc["warc-type"], int(refers[number:-1]) if refers else None))
            yield _batch(sorted(entries, key=lambda e: e[:3]))
    return run


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_FIELDS.names, e)) for e in entries], _FIELDS)


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so
    the next winner needs one comparison per level."""
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]

    def before(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a][:3] <= heads[b][:3])

    n = len(runs)
    losers = [-1] * n

    def replay(winner: int, node: int) -> int:
        while node:
            if losers[node] < 0:
                losers[node] = winner
                return -1
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    winner = -1
    for i in range(n):
        winner = max(winner, replay(i, (i + n) // 2))
    while n and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        winner = replay(winner, (winner + n) // 2)


def _merge(batches):
    runs, last = [], None
    for batch in batches:
        for entry in zip(*(c.to_pylist() for c in batch.columns)):
            if last is None or entry[:3] < last:
                runs.append([])
            runs[-1].append(entry)
            last = entry[:3]
    merged = list(merge_runs(runs))
    for a in range(0, len(merged), 10000):
        yield _batch(merged[a:a + 10000])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, captured_at, html`` as WARC files into ``folder``, which all
    executors reach, and return the ``file, records`` that make up the archive.

    Pages with equal content of ``least_bytes`` or more refer to the smallest page_id among
    them. Null content is empty. Equal rows give a record each. Rows without a page_id are left
    out, and a missing capture time becomes the first second of 1970.
    """
    time = F.coalesce("doc.captured_at", F.timestamp_seconds(F.lit(0)))
    pages = numbered(pages).where("doc.page_id is not null").select(
        "row", F.col("doc.page_id").cast("long").alias("page_id"), "doc.url", F.greatest(F.least(time, F.lit(LAST_TIME)), F.lit(FIRST_TIME)).alias("captured_at"), "doc.html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = stored(pages.where(F.length(payload) >= least_bytes).select("row", "page_id", F.sha1(payload).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last")
    revisits = digests.join(firsts, "digest").where("page_id <> refers_to").select("row", "refers_to")
    return stored(pages.join(revisits, "row", "left").mapInArrow(_write(folder), "file string, records long"))


def capture_history(archive: DataFrame, folder: str) -> DataFrame:
    """The index of an archive, ordered by URL key, time and page."""
    spark = archive.sparkSession
    total = archive.agg(F.sum("records")).first()[0] or 0
    entries = stored(archive.repartition(max(1, archive.count()), "file").mapInArrow(_read(folder), _INDEX))
    ranged = entries.repartitionByRange(total // RANGE_ENTRIES + spark.sparkContext.defaultParallelism, "url_key", "captured_at", "page_id")
    return ranged.mapInArrow(_merge, _INDEX)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive the pages table and list its captures. The table has no capture times; page
    ids count captures, so each stands for one second, and time starts anew after 68 years."""
    pages = spark.read.parquet(table_path(base, "pages"))
    folder = shared_folder(spark)
    timed = pages.withColumn("captured_at", F.timestamp_seconds(F.lit(1704067200) + F.pmod("page_id", F.lit(1 << 31))))
    history = capture_history(write_archives(timed, folder), folder)
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
