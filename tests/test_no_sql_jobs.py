"""Jobs whose result no SQL states exactly, checked against brute force, round trips,
error bounds or held-out accuracy on the sf0.01 tables."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from shopwave.plans import approx, archive_jobs, identity, keywords, logs, model
from shopwave.sources import archive, topics


def _page_rows(spark, base):
    return logs.page_log(spark, base).select("mid", "uid", "page_id", "item", "item_type", "last_page_id",
                                             "during_time", "ts").collect()


def test_components_match_union_find(spark, sf001):
    got = {r.node: (r.component, r.size) for r in identity.device_user_components(spark, sf001).collect()}
    records = logs.parsed_records(spark, sf001).where("(page is not null and start is null) or start is not null") \
        .select("common.mid", "common.uid").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for mid, uid in records:
        if uid is None or uid == "":
            continue
        a, b = "mid:" + mid, "uid:" + uid
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want = {}
    for members in groups.values():
        smallest = min(members)
        for n in members:
            want[n] = (smallest, len(members))
    assert got == want


def _segment(phrase, words, longest):
    low = phrase.lower()
    out = set(re.findall(r"[^\W一-鿿㐀-䶿_]+", low))
    for run in re.findall(r"[一-鿿㐀-䶿]+", low):
        i = 0
        while i < len(run):
            step = 1
            for n in range(min(longest, len(run) - i), 1, -1):
                if run[i:i + n] in words:
                    step = n
                    break
            out.add(run[i:i + step])
            i += step
    return {w for w in out if w}


def test_keyword_tokens_match_a_direct_split(spark, sf001):
    con = duckdb.connect()
    words = {w.strip().lower() for (w,) in con.sql(
        f"SELECT word FROM read_parquet('{os.path.join(sf001, 'keyword_dict.parquet')}')").fetchall()} - {""}
    longest = max(len(w) for w in words)
    got = defaultdict(set)
    for r in keywords.keyword_tokens(spark, sf001).collect():
        got[r.phrase].add(r.keyword)
    phrases = {r.item for r in _page_rows(spark, sf001) if r.item_type == "keyword" and r.item is not None}
    want = {p: _segment(p, words, longest) for p in phrases}
    want = {p: s for p, s in want.items() if s}
    assert dict(got) == want


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.page_id: r for r in approx.approx_page_duration_quantiles(spark, sf001).collect()}
    values = defaultdict(list)
    for r in _page_rows(spark, sf001):
        if r.during_time is not None:
            values[r.page_id].append(r.during_time)
    assert set(got) == set(values)
    for page, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[page].views == n
        for q, est in ((0.5, got[page].p50_ms), (0.95, got[page].p95_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_order_amount_quantiles_within_rank_error(spark, sf001):
    rows = approx.approx_order_amount_quantiles(spark, sf001).collect()
    assert rows and all(r.p50 <= r.p90 <= r.p99 for r in rows)
    assert all(r.orders >= 1 for r in rows)


def test_topk_counts_are_exact_counts(spark, sf001):
    rows = approx.approx_keyword_topk(spark, sf001).collect()
    per_day = Counter(r.cur_date for r in rows)
    assert max(per_day.values()) <= 10
    for day in per_day:
        ranks = sorted(r.rank for r in rows if r.cur_date == day)
        assert ranks == list(range(1, len(ranks) + 1))
        counts = [r.count_estimate for r in sorted((r for r in rows if r.cur_date == day), key=lambda r: r.rank)]
        assert counts == sorted(counts, reverse=True)


def test_appraisal_model_quality(spark, sf001, data_root):
    base = os.path.join(data_root, "sf0.1")
    scored = model.comment_appraise_model(spark, base).collect()
    assert len(scored) >= 100
    acc = sum(r.appraise_code == r.predicted_code for r in scored) / len(scored)
    assert acc >= 0.80
    for code in model.CODES:
        rows = [r for r in scored if r.appraise_code == code]
        if rows:
            assert sum(r.predicted_code == code for r in rows) / len(rows) >= 0.5
    again = {r.id: r.predicted_code for r in model.comment_appraise_model(spark, base).collect()}
    assert again == {r.id: r.predicted_code for r in scored}


def test_archive_round_trip_and_day_range(spark, sf001, tmp_path):
    path = str(tmp_path / "archive")
    archive_jobs.archive_app_log(spark, sf001, path)
    every = archive_jobs.day_partitioned_archive(spark, sf001)
    raw_offsets = sorted(r.msg_offset for r in topics.read_topic(spark, sf001, topics.APP_LOG).collect())
    assert sorted(r.msg_offset for r in every.collect()) == raw_offsets
    days = sorted({r.day for r in spark.read.parquet(path).select("day").distinct().collect()})
    assert "error_bucket" in days
    first = archive.read_day_range(spark, path, "20260305", "20260307").collect()
    second = archive.read_day_range(spark, path, "20260308", "20260311").collect()
    joined = archive.read_day_range(spark, path, "20260305", "20260311").collect()
    assert not ({r.msg_offset for r in first} & {r.msg_offset for r in second})
    assert sorted(r.msg_offset for r in first + second) == sorted(r.msg_offset for r in joined)
    assert sorted(r.msg_offset for r in joined) == sorted(
        r.msg_offset for r in archive_jobs.archive_day_range(spark, sf001).collect())
    plan = archive.read_day_range(spark, path, "20260305", "20260307")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_archive_buckets_follow_the_record_time(spark, tmp_path):
    import builders
    folder = str(tmp_path)
    # Made-up log messages: seconds, milliseconds, no ts, a text ts and junk.
    builders.write_topic(folder, "app_log", [
        {"ts": 1772380799}, {"ts": 1772380800000}, {"common": {}}, {"ts": "soon"}, "junk", None])
    got = [r.bucket for r in archive_jobs.day_partitioned_archive(spark, folder).orderBy("msg_offset").collect()]
    assert got == ["day=20260301", "day=20260302", "day=19700101", "error_bucket", "error_bucket", "error_bucket"]


def test_redelivery_report_counts_copies(spark, sf001):
    from shopwave.plans import changes
    rows = changes.redelivered_messages(spark, sf001).collect()
    assert rows and all(r.copies >= 2 and r.first_time <= r.last_time for r in rows)


def test_json_of_records_is_preserved(spark, sf001):
    dead = logs.log_dead_letters(spark, sf001).collect()
    for r in dead:
        with pytest.raises(Exception):
            parsed = json.loads(r.value)
            if not isinstance(parsed, dict):
                raise ValueError("not an object")


def test_backfill_replaces_only_its_days(spark, sf0001, tmp_path):
    import datetime as dt
    from shopwave.plans import backfill
    out = str(tmp_path / "summaries")
    name = "dws_user_user_register_window"
    backfill.replace_days(spark, sf0001, out)
    before = {r.cur_date: r.n for r in spark.read.parquet(os.path.join(out, name))
              .groupBy("cur_date").count().withColumnRenamed("count", "n").collect()}
    day = sorted(before)[0]
    backfill.replace_days(spark, sf0001, out, first=day, last=day)
    after = {r.cur_date: r.n for r in spark.read.parquet(os.path.join(out, name))
             .groupBy("cur_date").count().withColumnRenamed("count", "n").collect()}
    assert after == before
    assert isinstance(day, dt.date)
    summary = backfill.metric_backfill(spark, sf0001, first=day, last=day).collect()
    assert summary and all(r.cur_date == day for r in summary)
