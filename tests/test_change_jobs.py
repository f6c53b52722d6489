"""Dimension, fact and trade-metric jobs on small change feeds built by the test.

All shop rows and rules here are made up for the tests.
"""

from __future__ import annotations

import decimal

import pytest

import builders
from builders import debezium, maxwell
from shopwave.plans import changes, dims, facts, keywords, metrics
from shopwave.sources import topics

T0 = 1772352000  # 2026-03-01 08:00:00 UTC, in seconds
RULE_MS = (T0 - 3600) * 1000


def dim_rule(source, columns, ts_ms=RULE_MS, op="r", sink=None, before=None, row_key="id"):
    after = None if op == "d" else {"source_table": source, "sink_table": sink or f"dim_{source}",
                                    "sink_family": "info", "sink_columns": columns, "sink_row_key": row_key}
    return debezium("table_process_dim", op, ts_ms, before, after)


@pytest.fixture()
def folder(tmp_path):
    builders.empty_topics(str(tmp_path), topics.MESSAGE_TABLES)
    builders.write_words(str(tmp_path), [])
    return str(tmp_path)


def test_dimension_merge_keeps_cells_and_honours_deletes(spark, folder):
    builders.write_topic(folder, "config_changes", [dim_rule("base_trademark", "id,a,b")])
    builders.write_topic(folder, "shop_binlog", [
        '{"database":"shop","table":"base_trademark","type":"insert","ts":%d,"data":{"id":1,"a":1,"b":2.50}}' % T0,
        maxwell("base_trademark", "update", T0 + 1, {"id": 1, "a": 3, "b": None}, {"a": 1}),
        maxwell("base_trademark", "insert", T0 + 1, {"id": 2, "a": 5, "b": 6, "c": 7}),
        maxwell("base_trademark", "delete", T0 + 2, {"id": 2, "a": 5, "b": 6}),
        maxwell("base_trademark", "insert", T0 + 3, {"id": 2, "a": 4, "b": None}),
        maxwell("base_trademark", "delete", T0 + 3, {"id": 3, "a": 1}),
        maxwell("base_trademark", "insert", T0 + 4, {"id": 4, "a": 1}, database="shop_audit"),
    ])
    got = {r.row_key: r.data for r in dims.dim_sync(spark, folder).collect()}
    assert got == {"1": {"id": "1", "a": "3", "b": "2.50"}, "2": {"id": "2", "a": "4"}}


def test_rules_apply_from_their_time_on(spark, folder):
    builders.write_topic(folder, "config_changes", [
        dim_rule("base_province", "id,name", ts_ms=(T0 + 10) * 1000),
        dim_rule("base_province", "id,name,region_id", ts_ms=(T0 + 20) * 1000, op="u",
                 before={"source_table": "base_province"}),
        dim_rule("base_province", None, ts_ms=(T0 + 30) * 1000, op="d",
                 before={"source_table": "base_province", "sink_table": "dim_base_province"}),
    ])
    builders.write_topic(folder, "shop_binlog", [
        maxwell("base_province", "insert", T0, {"id": 1, "name": "early", "region_id": 1}),
        maxwell("base_province", "insert", T0 + 15, {"id": 2, "name": "two", "region_id": 2}),
        maxwell("base_province", "insert", T0 + 25, {"id": 3, "name": "three", "region_id": 3}),
        maxwell("base_province", "update", T0 + 35, {"id": 3, "name": "ignored", "region_id": 3}, {"name": "three"}),
    ])
    got = {r.row_key: r.data for r in dims.dim_sync(spark, folder).collect()}
    assert got == {"2": {"id": "2", "name": "two"}, "3": {"id": "3", "name": "three", "region_id": "3"}}
    actions = sorted((r.seq, r.action) for r in dims.dim_table_actions(spark, folder).collect())
    assert actions == [(0, "create"), (0, "drop"), (0, "drop"), (1, "create")]
    versions = sorted(dims.rule_versions(spark, folder).collect(), key=lambda r: r.valid_from)
    assert [r.sink_columns for r in versions] == ["id,name", "id,name,region_id"]
    assert versions[0].valid_to == versions[1].valid_from and versions[1].valid_to is not None


def test_cart_quantities(spark, folder):
    builders.write_topic(folder, "shop_binlog", [
        maxwell("cart_info", "insert", T0, {"id": 1, "user_id": "7", "sku_id": 4, "sku_num": 2, "cart_price": 9.90}),
        maxwell("cart_info", "update", T0 + 1, {"id": 1, "user_id": "7", "sku_id": 4, "sku_num": 5}, {"sku_num": 2}),
        maxwell("cart_info", "update", T0 + 2, {"id": 1, "user_id": "7", "sku_id": 4, "sku_num": 4}, {"sku_num": 5}),
        maxwell("cart_info", "update", T0 + 3, {"id": 1, "user_id": "7", "sku_id": 4, "sku_num": 9}, {"is_checked": "1"}),
        maxwell("cart_info", "bootstrap-insert", T0, {"id": 2, "user_id": "7", "sku_id": 4, "sku_num": 3}),
    ])
    rows = facts.cart_add_facts(spark, folder).orderBy("ts").collect()
    assert [r.sku_num for r in rows] == [2, 3]
    assert rows[0].cart_price == decimal.Decimal("9.90")


def _orders(ts, order_id=1, lines=((10, "10.00"),), user=42, province=3):
    msgs = [maxwell("order_info", "insert", ts, {"id": order_id, "user_id": user, "province_id": province,
                                                  "order_status": "1001", "total_amount": 1})]
    for line_id, amount in lines:
        msgs.append(maxwell("order_detail", "insert", ts, {
            "id": line_id, "order_id": order_id, "sku_id": 17, "sku_name": "x", "order_price": amount,
            "sku_num": 1, "split_total_amount": amount, "split_activity_amount": None,
            "split_coupon_amount": None, "create_time": "2026-03-01 16:00:00"}))
    return msgs


def test_province_window_counts_orders_once(spark, folder):
    msgs = _orders(T0, lines=((10, "10.00"), (11, "5.00")))
    msgs.insert(2, msgs[1])  # line 10 delivered twice
    builders.write_topic(folder, "shop_binlog", msgs)
    row = metrics.province_order_window(spark, folder).collect()
    assert [(r.province_id, r.order_count, r.order_amount) for r in row] == [("3", 1, decimal.Decimal("15.00"))]


def test_payment_join_bounds(spark, folder):
    builders.write_topic(folder, "config_changes", [dim_rule("base_dic", "dic_code,dic_name", row_key="dic_code")])
    msgs = [maxwell("base_dic", "bootstrap-insert", T0 - 600, {"dic_code": "1101", "dic_name": "wallet"})]
    offsets_min = {1: -16, 2: -15, 3: 15, 4: 120}
    for oid, minutes in offsets_min.items():
        msgs += _orders(T0, order_id=oid, lines=((oid * 10, "1.00"),))
        msgs.append(maxwell("payment_info", "update", T0 + minutes * 60, {
            "id": oid, "order_id": oid, "user_id": 5, "payment_type": "1101", "payment_status": "1602",
            "callback_time": "t"}, {"payment_status": "1601"}))
    builders.write_topic(folder, "shop_binlog", msgs[1:])
    builders.write_topic(folder, "shop_snapshot", msgs[:1])
    got = sorted(r.order_id for r in facts.payment_success_facts(spark, folder).collect())
    assert got == ["2", "3", "4"]


def test_refund_count_is_distinct_orders(spark, folder):
    builders.write_topic(folder, "config_changes", [dim_rule("base_dic", "dic_code,dic_name", row_key="dic_code"),
                                                    dim_rule("sku_info", "id,tm_id,category3_id")])
    snap = [maxwell("base_dic", "bootstrap-insert", T0 - 600, {"dic_code": c, "dic_name": n})
            for c, n in (("1501", "refund only"), ("1301", "quality"))]
    snap += [maxwell("sku_info", "bootstrap-insert", T0 - 600, {"id": s, "tm_id": 8, "category3_id": 9})
             for s in (1, 2)]
    builders.write_topic(folder, "shop_snapshot", snap)
    msgs = [maxwell("order_info", "update", T0, {"id": 5, "province_id": 3, "order_status": "1005"},
                    {"order_status": "1004"})]
    for rid, sku in ((1, 1), (2, 2)):
        msgs.append(maxwell("order_refund_info", "insert", T0 + 1, {
            "id": rid, "user_id": 7, "order_id": 5, "sku_id": sku, "refund_type": "1501",
            "refund_reason_type": "1301", "refund_num": 1, "refund_amount": 3.00, "create_time": "2026-03-01"}))
    builders.write_topic(folder, "shop_binlog", msgs)
    rows = metrics.brand_category_refund_window(spark, folder).collect()
    assert [(r.user_id, r.trademark_id, r.category3_id, r.refund_count) for r in rows] == [("7", "8", "9", 1)]


def test_keyword_tokens(spark, folder):
    builders.write_words(folder, ["手机", "手机壳", " 蓝牙耳机 ", "蓝牙", "Case"])
    words = keywords.word_list(spark, folder)
    phrases = spark.createDataFrame([("red red ring",), ("",), ("手机壳蓝牙耳机好",), ("USB-C 手机",)], "phrase string")
    got = sorted((r.phrase, r.keyword) for r in keywords.phrase_keywords(phrases, words).collect())
    assert got == sorted([("red red ring", "red"), ("red red ring", "ring"),
                          ("手机壳蓝牙耳机好", "手机壳"), ("手机壳蓝牙耳机好", "蓝牙耳机"), ("手机壳蓝牙耳机好", "好"),
                          ("USB-C 手机", "usb"), ("USB-C 手机", "c"), ("USB-C 手机", "手机")])


def test_normalized_changes_from_both_envelopes(spark, folder):
    builders.write_topic(folder, "outlet_cdc", [
        debezium("cart_info", "u", 1704067205000, {"id": 1, "sku_num": 2, "cart_price": "BOI="},
                 {"id": 1, "sku_num": 5, "cart_price": "BOI="}, db="outlet"),
    ])
    builders.write_topic(folder, "shop_binlog", [maxwell("order_info", "bootstrap-insert", T0, {"id": 1})])
    rows = {r.source: r for r in changes.normalize_changes(spark, folder).collect()}
    outlet = rows["outlet_cdc"]
    assert (outlet.op, outlet.tbl, outlet.old, outlet.data["cart_price"]) == ("update", "cart_info",
                                                                            {"sku_num": "2"}, "12.50")
    assert rows["shop_binlog"].op == "snapshot" and rows["shop_binlog"].old is None
