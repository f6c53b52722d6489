"""Jobs that build several tables read each topic once, and wide rows are not sorted for a lookup."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopwave.operators.joins import looked_up
from shopwave.operators.lateness import with_watermark_state
from shopwave.plans import backfill, catalog, changes, day_state, facts, logs, model, reports, warehouse
from shopwave.sources import applog, topics


@pytest.fixture
def parses(monkeypatch):
    """How often each topic is parsed."""
    seen, parse_log, changes_of = Counter(), applog.parse_records, changes.changes_of

    def count_log(messages):
        seen[topics.APP_LOG] += 1
        return parse_log(messages)

    def count_changes(spark, base, source):
        seen[source] += 1
        return changes_of(spark, base, source)

    monkeypatch.setattr(applog, "parse_records", count_log)
    monkeypatch.setattr(changes, "changes_of", count_changes)
    return seen


def counted(monkeypatch, module, name):
    """The calls of a function from now on."""
    calls, function = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args: calls.append(args) or function(*args))
    return calls


def test_warehouse_parses_once_and_holds_what_each_job_gives(spark, sf0001, tmp_path, parses, monkeypatch):
    repairs, refunds = counted(monkeypatch, logs, "with_repaired_is_new"), counted(monkeypatch, facts, "order_refund_rows")
    told = {(r.layer, r.table_name): r.row_count for r in warehouse.build_warehouse(spark, sf0001, str(tmp_path)).collect()}
    assert (parses[topics.APP_LOG], parses[topics.SHOP_BINLOG], parses[topics.SHOP_SNAPSHOT]) == (1, 1, 1)
    assert (len(repairs), len(refunds)) == (1, 1)
    for layer, name in (("dwd", "page_log"), ("dwd", "order_refund_facts"), ("dws", "traffic_window")):
        assert told[layer, name] == spark.read.parquet(f"{tmp_path}/{layer}/{name}").count(), name
    for name in ("traffic_window", "user_login_window", "payment_user_window", "brand_category_refund_window"):
        alone = warehouse.SUMMARY_TABLES[name](spark, sf0001)
        assert sorted(map(str, spark.read.parquet(f"{tmp_path}/dws/{name}").select(*alone.columns).collect())) == sorted(map(str, alone.collect())), name


def test_rows_are_counted_while_they_are_written(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id long, name string")
    for table, expected in ((rows, 3), (rows.where("id = 1").distinct(), 1), (rows.where("id > 1"), 0)):
        assert warehouse._replace_counted(table, f"{tmp_path}/rows") == expected
        assert spark.read.schema(rows.schema).parquet(f"{tmp_path}/rows").count() == expected


def test_catalog_parses_the_log_once(spark, sf0001, tmp_path, parses):
    listed = catalog.register_tables(spark, sf0001, str(tmp_path), "parsed_once")
    assert parses[topics.APP_LOG] == 1
    assert {r.table_name for r in listed.where("kind = 'log'").collect()} == set(catalog.LOG_TABLES)
    assert spark.table("parsed_once.dwd_traffic_display").count() == logs.display_log(spark, sf0001).count()


@pytest.mark.parametrize("job", [reports.daily_trade_summary, day_state.metric_day_state, backfill.metric_backfill])
def test_changes_are_parsed_once(spark, sf0001, parses, job):
    assert job(spark, sf0001).count()
    assert parses[topics.SHOP_BINLOG] == 1


def test_records_of_a_busy_device_are_not_sorted(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (logs.log_split, logs.display_log):
            assert "SortMergeJoin" not in job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_large_lookups_are_hashed_by_key(spark):
    side = spark.range(50).select("id", (F.col("id") * 2).alias("twice"))
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 7).otherwise(F.col("id") % 60).alias("id"))
    joined = rows.join(looked_up(side, limit=0), "id", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert joined.count() == 1000 and joined.where("twice = 14").count() >= 900


def test_rows_are_dealt_out_by_block_only_for_the_window(spark, monkeypatch):
    sent = [(p, o, None if o == 5 else (o * 7 + p) % 11) for p in (0, 1) for o in (0, 1, 1, 2, 3, 5, 8, 9, 14)]
    rows = spark.createDataFrame(sent, "msg_partition int, msg_offset long, ts_ms long")
    plans, checkpoint = [], type(rows).checkpoint
    monkeypatch.setattr(type(rows), "checkpoint", lambda self: plans.append(self._jdf.queryExecution().executedPlan().toString()) or checkpoint(self))
    found = with_watermark_state(rows, block=4).select("msg_partition", "msg_offset", "ts_ms", "max_before").collect()
    assert len(plans) == 1 and "Exchange" not in plans[0]
    before = lambda p, o: max((t for q, i, t in sent if q == p and i < o and t is not None), default=None)
    assert sorted(map(str, map(tuple, found))) == sorted(str((p, o, t, before(p, o))) for p, o, t in sent)


def test_only_repeated_messages_are_aggregated_by_text(spark):
    sent = [(i, i % 3, f"text {i}") for i in range(20)] + [(20, 1, "text 4"), (21, 2, "text 4"), (21, 2, "text 4"), (22, 0, None)]
    messages = spark.createDataFrame(sent, "msg_offset long, msg_partition int, value string").withColumn("broker_time", F.timestamp_seconds("msg_offset"))
    found = topics.first_deliveries(messages, held=0)
    assert sorted(found.collect()) == sorted(topics.first_deliveries(messages).collect())
    assert sorted((r.msg_offset, r.msg_partition, r.value) for r in found.collect()) == sent[:20]
    plan = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [value")
    assert len(plan) == 2 and "Join LeftSemi" in plan[1] and "Join LeftAnti" in plan[0]


def test_only_devices_new_on_several_days_are_looked_up(spark, monkeypatch):
    day = 86_400_000
    sent = [("a", 1, "1"), ("a", 2, "1"), ("a", 2, "0"), ("b", 3, "1"), ("b", 3, "1"), ("c", 1, None), ("c", 2, "x")]
    rows = spark.createDataFrame([((mid, new), d * day) for mid, d, new in sent], "common struct<mid:string,is_new:string>, ts long")
    looked = []
    monkeypatch.setattr(logs, "looked_up", lambda side: looked.append(side) or side)
    found = logs.with_repaired_is_new(rows).collect()
    assert sorted((r.common.mid, r.ts // day, str(r.is_new)) for r in found) == sorted(
        (mid, d, "0" if (mid, d, new) == ("a", 2, "1") else str(new)) for mid, d, new in sent)
    assert [r[0] for r in looked[0].collect()] == ["a"]


def test_model_has_only_features_that_comments_have(spark):
    texts = {"1201": "very good", "1202": "just fine", "1203": "bad thing"}  # made up for the test
    rows = [(str(i), text, code, False) for i in range(1, 5) for code, text in texts.items()]
    fitted = model.train(spark.createDataFrame(rows, "id string, comment_txt string, appraise_code string, held_out boolean"))
    assert fitted.stages[-1].numFeatures == 9
    held_out = spark.createDataFrame([("5", "bad thing", "1203", True), ("10", "unheard", "1201", True)], "id string, comment_txt string, appraise_code string, held_out boolean")
    assert [r.predicted_code for r in model.score(fitted, held_out).orderBy(F.col("id").desc()).collect()][0] == "1203"
