"""Streams equal batch and survive a restart (all records made up for the tests)."""

from __future__ import annotations

import os

import builders
from builders import debezium, maxwell
from shopwave.plans import dims, logs
from shopwave.sources import topics
from shopwave.streaming import jobs

DAY1 = 1772352000000
T0 = 1772352000


def _wait(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination(120)
        assert q.exception() is None


def test_log_split_stream_matches_batch_across_restart(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    first = [builders.log("a", DAY1, page={"page_id": "home"}, is_new="1",
                          extra={"displays": [{"item": "1"}]}),
             "not json",
             builders.log("b", DAY1 + 10, start={"entry": "icon"}, is_new="1")]
    second = [builders.log("a", DAY1 + 86_400_000, page={"page_id": "cart"}, is_new="1"),
              builders.log("a", DAY1, page={"page_id": "home"}, is_new="1",
                           extra={"displays": [{"item": "1"}]})]          # redelivery
    builders.write_topic(str(inbox), "part-0", first, offsets=[0, 1, 2])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _wait(jobs.split_log(spark, str(inbox), out, ckpt))
    builders.write_topic(str(inbox), "part-1", second, offsets=[3, 4])
    _wait(jobs.split_log(spark, str(inbox), out, ckpt))

    streamed = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "records"))
                      .select("kind", "msg_offset", "pos", "mid", "is_new").collect())
    batch_dir = tmp_path / "batch"
    batch_dir.mkdir()
    builders.write_topic(str(batch_dir), "app_log", first + second)
    batched = sorted(tuple(r) for r in logs.log_split(spark, str(batch_dir))
                     .select("kind", "msg_offset", "pos", "mid", "is_new").collect())
    assert streamed == batched
    dead = [r.msg_offset for r in spark.read.parquet(os.path.join(out, "dead_letters")).collect()]
    assert dead == [1]


def test_dim_sync_stream_matches_batch(spark, tmp_path):
    rules = tmp_path / "rules"
    rules.mkdir()
    builders.write_topic(str(rules), topics.CONFIG_CHANGES, [debezium("table_process_dim", "r", (T0 - 60) * 1000, None, {
        "source_table": "base_trademark", "sink_table": "dim_base_trademark", "sink_columns": "id,tm_name",
        "sink_row_key": "id"})])
    inbox = tmp_path / "binlog"
    inbox.mkdir()
    batch1 = [maxwell("base_trademark", "insert", T0, {"id": 1, "tm_name": "a"}),
              maxwell("base_trademark", "insert", T0, {"id": 2, "tm_name": "b"})]
    batch2 = [maxwell("base_trademark", "update", T0 + 1, {"id": 1, "tm_name": None}, {"tm_name": "a"}),
              maxwell("base_trademark", "delete", T0 + 2, {"id": 2, "tm_name": "b"}),
              maxwell("base_trademark", "insert", T0 + 3, {"id": 3, "tm_name": "c"})]
    snap = tmp_path / "snapshot"
    snap.mkdir()
    builders.write_topic(str(snap), "part-0", [])
    builders.write_topic(str(inbox), "part-0", batch1, offsets=[0, 1])
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    folders = {topics.SHOP_SNAPSHOT: str(snap), topics.SHOP_BINLOG: str(inbox)}
    _wait(jobs.dim_sync(spark, folders, str(rules), store, ckpt))
    builders.write_topic(str(inbox), "part-1", batch2, offsets=[2, 3, 4])
    _wait(jobs.dim_sync(spark, folders, str(rules), store, ckpt))
    streamed = {r.row_key: r.data for r in jobs.current_dimensions(spark, store).collect()}

    whole = tmp_path / "whole"
    whole.mkdir()
    builders.empty_topics(str(whole), topics.MESSAGE_TABLES)
    builders.write_topic(str(whole), topics.SHOP_BINLOG, batch1 + batch2)
    builders.write_topic(str(whole), topics.CONFIG_CHANGES, [debezium("table_process_dim", "r", (T0 - 60) * 1000, None, {
        "source_table": "base_trademark", "sink_table": "dim_base_trademark", "sink_columns": "id,tm_name",
        "sink_row_key": "id"})])
    batched = {r.row_key: r.data for r in dims.dim_sync(spark, str(whole)).collect()}
    assert streamed == batched == {"1": {"id": "1", "tm_name": "a"}, "3": {"id": "3", "tm_name": "c"}}


def test_change_landing_is_exactly_once(spark, tmp_path):
    inbox = tmp_path / "binlog"
    inbox.mkdir()
    msgs = [maxwell("order_info", "insert", T0, {"id": 1}), maxwell("order_info", "insert", T0, {"id": 2})]
    builders.write_topic(str(inbox), "part-0", msgs)
    out, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")
    _wait(jobs.land_changes(spark, topics.SHOP_BINLOG, str(inbox), out, ckpt))
    _wait(jobs.land_changes(spark, topics.SHOP_BINLOG, str(inbox), out, ckpt))  # replay: nothing new
    builders.write_topic(str(inbox), "part-1", [maxwell("order_info", "insert", T0 + 1, {"id": 3})], offsets=[2])
    _wait(jobs.land_changes(spark, topics.SHOP_BINLOG, str(inbox), out, ckpt))
    ids = sorted(r.data["id"] for r in spark.read.parquet(out).collect())
    assert ids == ["1", "2", "3"]


def test_page_view_windows_close_and_append(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    rows = [builders.log("a", DAY1 + 1_000, page={"page_id": "home", "during_time": 3}),
            builders.log("a", DAY1 + 2_000, page={"page_id": "home", "during_time": 4}),
            builders.log("a", DAY1 + 60_000, page={"page_id": "home"})]
    builders.write_topic(str(inbox), "part-0", rows)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _wait(jobs.page_view_windows(spark, str(inbox), out, ckpt))
    got = [(r.pv_ct, r.dur_sum) for r in spark.read.parquet(out).collect()]
    assert (2, 7) in got


def test_order_line_upserts_resolve_latest_version(spark, tmp_path):
    from shopwave.streaming.sinks import read_upsert
    inbox = tmp_path / "binlog"
    inbox.mkdir()
    order = maxwell("order_info", "insert", T0, {"id": 1, "user_id": 5, "province_id": 3})
    line = maxwell("order_detail", "insert", T0, {"id": 10, "order_id": 1, "sku_id": 4, "order_price": 2.5,
                                                  "sku_num": 1, "split_total_amount": 2.5})
    builders.write_topic(str(inbox), "part-0", [line], offsets=[0])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _wait(jobs.order_detail_upserts(spark, str(inbox), out, ckpt))
    builders.write_topic(str(inbox), "part-1", [order], offsets=[1])         # the order after its line
    _wait(jobs.order_detail_upserts(spark, str(inbox), out, ckpt))
    revised = maxwell("order_detail", "insert", T0 + 5, {"id": 10, "order_id": 1, "sku_id": 4, "order_price": 2.5,
                                                         "sku_num": 2, "split_total_amount": 5.0})
    builders.write_topic(str(inbox), "part-2", [revised], offsets=[2])
    _wait(jobs.order_detail_upserts(spark, str(inbox), out, ckpt))
    rows = read_upsert(spark, os.path.join(out, "lines"), ["id"]).collect()
    assert [(r.id, r.user_id, r.sku_num) for r in rows] == [("10", "5", 2)]


def test_sku_windows_aggregate_then_name(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from decimal import Decimal
    rules = tmp_path / "rules"
    rules.mkdir()
    builders.write_topic(str(rules), topics.CONFIG_CHANGES, [debezium("table_process_dim", "r", (T0 - 60) * 1000, None, {
        "source_table": "sku_info", "sink_table": "dim_sku_info", "sink_columns": "id,sku_name",
        "sink_row_key": "id"})])
    binlog, snap = tmp_path / "binlog", tmp_path / "snapshot"
    binlog.mkdir()
    snap.mkdir()
    builders.write_topic(str(snap), "part-0", [])
    builders.write_topic(str(binlog), "part-0", [maxwell("sku_info", "insert", T0, {"id": 4, "sku_name": "kettle"})])
    store = str(tmp_path / "store")
    _wait(jobs.dim_sync(spark, {topics.SHOP_SNAPSHOT: str(snap), topics.SHOP_BINLOG: str(binlog)}, str(rules),
                        store, str(tmp_path / "dimckpt")))
    lines = tmp_path / "lines"
    lines.mkdir()
    # Made-up order lines: two in one window, one far later to close it.
    table = pa.table({"id": ["1", "2", "3"], "order_id": ["1", "1", "2"], "sku_id": ["4", "4", "4"],
                      "user_id": ["5", "5", "5"], "province_id": ["3", "3", "3"],
                      "order_price": pa.array([Decimal("2.50")] * 3, pa.decimal128(16, 2)),
                      "sku_num": pa.array([1, 2, 1], pa.int64()),
                      "split_total_amount": pa.array([Decimal("2.50"), Decimal("5.00"), Decimal("2.50")], pa.decimal128(16, 2)),
                      "split_activity_amount": pa.array([None] * 3, pa.decimal128(16, 2)),
                      "split_coupon_amount": pa.array([None] * 3, pa.decimal128(16, 2)),
                      "ts": pa.array([T0 + 1, T0 + 2, T0 + 600], pa.int64())})
    pq.write_table(table, str(lines / "part-0.parquet"))
    out = str(tmp_path / "windows")
    _wait(jobs.sku_order_windows(spark, str(lines), store, out, str(tmp_path / "winckpt")))
    rows = spark.read.parquet(out).collect()
    assert [(r.sku_id, r.sku_name, r.original_amount, r.order_amount) for r in rows] == [
        ("4", "kettle", Decimal("7.50"), Decimal("7.50"))]
