"""Coupons, reconciliation, the sku funnel, dimension history and the warehouse build, against
rows worked out by hand. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import builders
from builders import debezium, maxwell
from shopwave.plans import dims, facts, logs, reports, warehouse
from shopwave.sources import topics

T0 = 1772352000  # 2026-03-01 16:00 in the shop's zone
DAY = dt.date(2026, 3, 1)


def _topics(folder, **values):
    builders.empty_topics(str(folder), [*topics.MESSAGE_TABLES, topics.COUPON_BINLOG])
    builders.write_words(str(folder), ["tea"])
    for name, rows in values.items():
        builders.write_topic(str(folder), name, rows)
    return str(folder)


def _dim_rule(source, sink, columns, key="id"):
    return debezium("table_process_dim", "r", (T0 - 60) * 1000, None,
                    {"source_table": source, "sink_table": sink, "sink_columns": columns, "sink_row_key": key})


def test_coupon_events(spark, tmp_path):
    row = {"id": 1, "coupon_id": 7, "user_id": 5, "get_time": "2026-03-01 10:00:00", "using_time": "2026-03-02 10:00:00",
           "used_time": "2026-03-03 10:00:00"}
    used = maxwell("coupon_use", "update", T0 + 2, row | {"coupon_status": "1402", "order_id": 9}, {"coupon_status": "1401"})
    coupons = [maxwell("coupon_use", "insert", T0 + 1, row | {"coupon_status": "1401", "order_id": None}),
               maxwell("coupon_use", "update", T0 + 3, row | {"coupon_status": "1403", "order_id": 9}, {"coupon_status": "1402"}),
               maxwell("coupon_use", "update", T0 + 4, row | {"coupon_status": "1401"}, {"coupon_status": "1402"}),   # handed back
               maxwell("coupon_use", "update", T0 + 5, row | {"coupon_status": "1402"}, {"expire_time": "x"}),        # longer expiry
               maxwell("coupon_use", "delete", T0 + 6, row), None, "{"]
    base = _topics(tmp_path, shop_binlog=[used, used], coupon_binlog=coupons)
    got = sorted(tuple(r) for r in facts.coupon_use_facts(spark, base).collect())
    assert got == [("payment", "1", "7", "5", "9", "2026-03-03 10:00:00", "2026-03-03", T0 + 3),
                   ("receipt", "1", "7", "5", None, "2026-03-01 10:00:00", "2026-03-01", T0 + 1),
                   ("use", "1", "7", "5", "9", "2026-03-02 10:00:00", "2026-03-02", T0 + 2)]


def test_orders_that_do_not_add_up(spark, tmp_path):
    def order(i, amount):
        return maxwell("order_info", "insert", T0, {"id": i, "total_amount": amount})

    def line(i, order_id, amount):
        return maxwell("order_detail", "insert", T0, {"id": i, "order_id": order_id, "split_total_amount": amount})

    def paid(table, status, i, order_id, amount):
        return maxwell(table, "update", T0, {"id": i, "order_id": order_id, status: "1602", "total_amount": amount}, {status: "1601"})

    base = _topics(tmp_path, shop_binlog=[
        order(1, 10.0), line(1, 1, 4.0), line(2, 1, 6.0), paid("payment_info", "payment_status", 1, 1, 10.0),   # adds up
        order(2, 10.0), line(3, 2, 4.0),                                                                       # a line is missing
        line(4, 3, 5.0), paid("payment_info", "payment_status", 2, 3, 5.0),                                    # no order
        order(4, 8.0), line(5, 4, 8.0), paid("payment_info", "payment_status", 3, 4, 7.5),
        paid("refund_payment", "refund_status", 1, 4, 8.0), paid("refund_payment", "refund_status", 2, None, 8.0)])
    got = {r.order_id: tuple(r)[1:] for r in reports.order_reconciliation(spark, base).collect()}
    assert got == {"2": (10, 4, 0, 0, False, True, False, False),
                   "3": (None, 5, 5, 0, True, False, False, False),
                   "4": (8, 8, Decimal("7.5"), 8, False, False, True, True)}


def test_sku_funnel(spark, tmp_path):
    view = {"page_id": "good_detail", "item": "4", "item_type": "sku_id"}
    shown = {"displays": [{"item": "4", "item_type": "sku_id"}, {"item": "8", "item_type": "sku_id"}, {"item": "1", "item_type": "activity_id"}]}
    log = [builders.log("a", T0 * 1000, page={"page_id": "home"}, extra=shown), builders.log("a", T0 * 1000 + 1, page=view),
           builders.log("a", T0 * 1000 + 2, page=view), builders.log("b", T0 * 1000 + 3, page=view)]
    shop = [maxwell("cart_info", "insert", T0, {"id": 1, "user_id": "5", "sku_id": 4, "sku_num": 2}),
            maxwell("order_info", "insert", T0, {"id": 1, "user_id": 5}),
            maxwell("order_detail", "insert", T0, {"id": 1, "order_id": 1, "sku_id": 4, "split_total_amount": 9.5}),
            maxwell("payment_info", "update", T0 + 86400, {"id": 1, "order_id": 1, "payment_type": "1101", "payment_status": "1602"}, {"payment_status": "1601"})]
    words = [maxwell("base_dic", "bootstrap-insert", T0, {"dic_code": "1101", "dic_name": "card"})]
    base = _topics(tmp_path, app_log=log, shop_binlog=shop, shop_snapshot=words,
                   config_changes=[_dim_rule("base_dic", "dim_base_dic", "dic_code,dic_name", "dic_code")])
    got = {(r.cur_date, r.sku_id): tuple(r)[2:] for r in reports.sku_daily_funnel(spark, base).collect()}
    assert got == {(DAY, "4"): (1, 3, 2, 1, 1, 0, 0), (DAY, "8"): (1, 0, 0, 0, 0, 0, 0),
                   (DAY + dt.timedelta(days=1), "4"): (0, 0, 0, 0, 0, 1, Decimal("9.5"))}


def test_dimension_history(spark, tmp_path):
    changes = [maxwell("sku_info", "insert", T0, {"id": 4, "sku_name": "pot", "price": 1, "other": 1}),
               maxwell("sku_info", "update", T0 + 5, {"id": 4, "sku_name": "pot", "price": None, "other": 2}),     # leaves the row as it was
               maxwell("sku_info", "update", T0 + 6, {"id": 4, "sku_name": "jug", "price": 2}),
               maxwell("sku_info", "update", T0 + 6, {"id": 4, "sku_name": "kettle"}),                              # same second: the last counts
               maxwell("sku_info", "delete", T0 + 9, {"id": 4}),
               maxwell("sku_info", "insert", T0 + 12, {"id": 4, "sku_name": "pan"}),
               maxwell("sku_info", "delete", T0 + 12, {"id": 5}), maxwell("sku_info", "insert", T0 + 12, {"id": None})]
    base = _topics(tmp_path, shop_binlog=changes, config_changes=[_dim_rule("sku_info", "dim_sku_info", "id,sku_name,price")])
    rows = dims.dim_history(spark, base).selectExpr("sink_table", "row_key", "data", "unix_seconds(valid_from) - %d a" % T0, "unix_seconds(valid_to) - %d b" % T0)
    got = sorted((r.a, r.b, r.data) for r in rows.collect() if (r.sink_table, r.row_key) == ("dim_sku_info", "4"))
    assert rows.count() == 3 and got == [(0, 6, {"id": "4", "sku_name": "pot", "price": "1"}),
                                         (6, 9, {"id": "4", "sku_name": "kettle", "price": "2"}),
                                         (12, None, {"id": "4", "sku_name": "pan"})]


def test_open_states_are_the_current_dimensions(spark, sf0001):
    history = dims.dim_history(spark, sf0001).collect()
    now = {(r.sink_table, r.row_key): r.data for r in dims.dim_sync(spark, sf0001).collect()}
    assert {(r.sink_table, r.row_key): r.data for r in history if r.valid_to is None} == now
    assert len({(r.sink_table, r.row_key, r.valid_from) for r in history}) == len(history) > len(now)


def test_numbers_of_log_maps_stay_as_sent(spark, tmp_path):
    text = '{"common":{"mid":"a"},"start":{"cost":1.50,"n":7,"t":"a: 2.50","e":1e3},"ts":%d}' % (T0 * 1000)
    [row] = logs.start_log(spark, _topics(tmp_path, app_log=[text])).collect()
    assert row.start == {"cost": "1.50", "n": "7", "t": "a: 2.50", "e": "1e3"} and row.ts == T0 * 1000


@pytest.fixture
def two_summaries(monkeypatch):
    """Two of the window summaries, to keep the test short."""
    kept = ("traffic_window", "user_register_window")
    monkeypatch.setattr(warehouse, "SUMMARY_TABLES", {n: warehouse.SUMMARY_TABLES[n] for n in kept})


def test_warehouse_build_replaces_tables(spark, sf0001, tmp_path, two_summaries):
    first = {tuple(r)[:2]: r.row_count for r in warehouse.build_warehouse(spark, sf0001, str(tmp_path)).collect()}
    again = {tuple(r)[:2]: r.row_count for r in warehouse.build_warehouse(spark, sf0001, str(tmp_path)).collect()}
    assert first == again and first["dwd", "order_detail_facts"] == facts.order_detail_facts(spark, sf0001).count()
    assert {("dim", r.sink_table): r.row_count for r in dims.dim_row_counts(spark, sf0001).collect()}.items() <= first.items()
    assert spark.read.parquet(f"{tmp_path}/quarantine/log_dead_letters").count() == logs.log_dead_letters(spark, sf0001).count()
