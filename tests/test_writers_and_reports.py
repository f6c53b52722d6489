"""Strict JSON, writers of large partitions, backfilled days and shopper reports, against
results worked out by hand or by plain loops."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopwave.functions.json_text import is_json_object
from shopwave.plans import backfill, facts, forecast, logs, metrics, reports
from shopwave.sources import applog, archive


def test_only_whole_json_objects_count(spark):
    # Deliberately broken texts, made up for this test.
    texts = {"{'a':1}": False, '{"a":1} junk': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, '{"a":NaN}': False, "[1]": False, "null": False,
             '{"a":1}': True, "{}": True, ' {"a":{"b":[1]}} ': True}
    rows = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "msg_offset long, msg_partition int, value string")
    assert {r.value: r.ok for r in rows.select("value", is_json_object(F.col("value")).alias("ok")).collect()} == texts
    cut = rows.withColumn("value", F.concat(F.lit('{"ts":5,"common":{"mid":"m"}}'), F.when(F.col("msg_offset") > 0, " junk").otherwise("")))
    assert applog.valid_records(applog.parse_records(cut)).count() == 1


@pytest.fixture
def small_partitions(spark):
    names = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def test_large_days_and_shards_have_several_writers(spark, small_partitions, tmp_path):
    rows = spark.range(0, 60000, 1, 8).select(F.col("id").alias("msg_offset"), F.sha2(F.col("id").cast("string"), 256).alias("value"), F.lit("20260301").alias("day"),
                                              F.lit("9001").alias("shard"))
    archive.write_archive(rows, str(tmp_path / "days"))
    logs.write_sharded(rows, str(tmp_path / "shards"))
    assert len(glob.glob(str(tmp_path / "days/day=20260301/*.parquet"))) > 1
    assert len(glob.glob(str(tmp_path / "shards/shard=9001/*.parquet"))) > 1
    assert archive.read_day_range(spark, str(tmp_path / "days"), "20260301", "20260301").count() == 60000


def test_backfill_replaces_and_empties_days(spark, tmp_path):
    days = [dt.date(2026, 3, d) for d in (1, 2, 3)]

    def visits(rows):
        return {"visits": spark.createDataFrame(rows, "cur_date date, n int")}

    backfill.replace_days(spark, visits([(d, 1) for d in days]), str(tmp_path))
    backfill.replace_days(spark, visits([(days[2], 8)]), str(tmp_path), first=days[1], last=days[2])
    assert {r.cur_date: r.n for r in spark.read.parquet(str(tmp_path / "visits")).collect()} == {days[0]: 1, days[2]: 8}


def test_forecast_has_every_sku(spark):
    last = dt.date(2026, 3, 22)
    rows = [(last - dt.timedelta(days=i), "steady", Decimal(70)) for i in range(14)] + [(dt.date(2026, 3, 1), "old", Decimal(5))]
    got = {r.sku_id: r for r in forecast.forecast_next_day(spark.createDataFrame(rows, "cur_date date, sku_id string, amount decimal(16,2)")).collect()}
    assert set(got) == {"steady", "old"}
    assert (got["steady"].forecast_amount, got["steady"].moving_avg_7d, got["steady"].days_with_sales) == (70, 70, 14)
    assert (got["old"].forecast_amount, got["old"].days_with_sales) == (0, 0)
    assert got["old"].forecast_date == dt.date(2026, 3, 23)


def test_bought_together(spark, sf0001):
    baskets = defaultdict(set)
    for r in facts.order_detail_facts(spark, sf0001).select("order_id", "sku_id").collect():
        if r.sku_id is not None:
            baskets[r.order_id].add(r.sku_id)
    holding, pairs = Counter(s for b in baskets.values() for s in b), Counter((a, b) for x in baskets.values() for a in x for b in x if a != b)
    want = set()
    for sku in holding:
        best = sorted(((-n, b) for (a, b), n in pairs.items() if a == sku))[:10]
        want |= {(sku, i + 1, b, -n, -n / holding[sku]) for i, (n, b) in enumerate(best)}
    assert set(map(tuple, reports.bought_together(spark, sf0001).collect())) == want and want


def test_visitor_retention(spark, sf0001):
    seen = defaultdict(set)
    for r in logs.page_log(spark, sf0001).select("mid", "ts").collect():
        seen[r.mid].add((dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.ts, hours=8)).date())
    visitors = Counter((min(days), (d - min(days)).days) for days in seen.values() for d in days)
    want = {(day, n, visitors[day, 0], v, v / visitors[day, 0]) for (day, n), v in visitors.items()}
    assert set(map(tuple, reports.visitor_retention(spark, sf0001).collect())) == want


def test_favor_add_window(spark, sf0001):
    got = metrics.favor_add_window(spark, sf0001).collect()
    rows = facts.routed_fact_rows(spark, sf0001).where("sink_table = 'dwd_interaction_favor_add'").select("ts", F.col("data")["user_id"].alias("user_id")).collect()
    assert got and len({r.stt for r in got}) == len(got) and all(0 <= r.favor_add_uu_ct <= r.favor_add_ct for r in got)
    assert 0.8 * len(rows) <= sum(r.favor_add_ct for r in got) <= len(rows)
    assert sum(r.favor_add_uu_ct for r in got) <= len({(r.user_id, (r.ts + 8 * 3600) // 86400) for r in rows})
