"""Archives: exact round trips, revisits and the order of the capture history."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from shopwave.llm.web_archive import capture_history, merge_runs, read_records, record, url_key, write_archives
from shopwave.session import shared_folder


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 7, 16, 33):
        runs = [sorted((rng.randrange(50), 0, rng.randrange(9), i) for _ in range(rng.randrange(20))) for i in range(n)]
        got = list(merge_runs(runs))
        assert sorted(got) == sorted(e for r in runs for e in r) and [e[:3] for e in got] == sorted(e[:3] for e in got)


def test_record_round_trip():
    when = datetime(2024, 1, 2, tzinfo=timezone.utc)
    body = "é\r\n\r\nWARC/1.1\n".encode()
    data = record(1, "http://a.example/\n", when, body, None) + record(2, None, when, body, 1)
    one, two = read_records(gzip.open(io.BytesIO(gzip.compress(data))))
    assert one[2] == body and two[2] == b"" and two[1]["content-length"] == str(len(body)) and two[0]["warc-refers-to"] == "<urn:page:1>"


def test_url_keys():
    assert url_key("https://www.b.example.com:80/x?q=1#top") == "com,example,b)/x?q=1" == url_key("http://B.example.com/x?q=1")
    assert url_key(None) == "" and url_key("http://[bad") == "http://[bad"


def test_history(spark):
    html = {1: "a", 2: "b", 3: "a", 4: None, 5: "", 6: "a", 7: "é" * 70000}
    rows = [(i, f"http://h{i % 2}.example/p" if i != 6 else None, h, "x") for i, h in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").withColumn("captured_at", F.timestamp_seconds(-F.col("page_id")))
    folder = shared_folder(spark)
    got = capture_history(write_archives(pages, folder), folder).collect()
    body = {i: (h or "").encode() for i, h in html.items()}
    first = {i: min(j for j in body if body[j] == body[i]) for i in body}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == {
        i: (len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), "response" if first[i] == i else "revisit", None if first[i] == i else first[i]) for i, b in body.items()}
    assert [r.page_id for r in got] == [6, 4, 2, 7, 5, 3, 1]


def test_no_pages(spark):
    folder = shared_folder(spark)
    assert capture_history(write_archives(spark.createDataFrame([], "page_id long, url string, html string, captured_at timestamp"), folder), folder).count() == 0


def test_equal_rows_large_ids_and_missing_times(spark):
    rows = [(1, None, "a", None)] * 2 + [(300_000_000_000, "http://a.example/", "a", None), (None, None, "a", None)]
    folder = shared_folder(spark)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp")
    got = capture_history(write_archives(pages, folder), folder).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in got) == [(1, "response", None), (1, "response", None), (300_000_000_000, "revisit", 1)]
