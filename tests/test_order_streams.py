"""Order lines and payments from joined streams against the batch facts (all orders made up)."""

from __future__ import annotations

import random
from decimal import Decimal

import builders
import pytest
from builders import debezium, maxwell

from shopwave.plans import dims, facts
from shopwave.sources import topics
from shopwave.streaming import orders, replay

T0 = 1772352000


def line(i, order, ts=T0, **values):
    return maxwell("order_detail", "insert", ts, {"id": i, "order_id": order, "sku_id": 4, "order_price": 2.50, "sku_num": 1, "split_total_amount": 2.50} | values)


def paid(order, ts, kind="1101", user=8):
    return maxwell("payment_info", "update", ts, {"order_id": order, "user_id": user, "payment_type": kind, "payment_status": "1602", "callback_time": f"at {ts}"}, {"payment_status": "1601"})


MESSAGES = [
    paid(1, T0 + 5), line(10, 1), line(11, 1, split_coupon_amount=0.25), maxwell("order_info", "insert", T0, {"id": 1, "user_id": 5, "province_id": 3}),
    line(10, 1, T0 + 1, sku_num=2, split_total_amount=5.00), maxwell("order_detail_activity", "insert", T0, {"order_id": 1, "order_detail_id": 10, "activity_id": 7, "activity_rule_id": 1}),
    line(10, 1), paid(1, T0 + 9, "1102"), line(10, 1, T0 + 2, sku_num=3, split_total_amount=7.50), paid(1, T0 + 5),  # the plain line 10 and the first payment again
    maxwell("order_info", "insert", T0, {"id": 2, "user_id": 6, "province_id": 3}), line(20, 2, T0 + 1000), paid(2, T0 + 50), line(21, 2, T0 + 950), paid(2, T0 + 51, "9999"),
    line(30, 3), paid(3, T0), maxwell("order_detail_coupon", "insert", T0, {"order_id": 1, "order_detail_id": 11, "coupon_id": 2}), None, "not json", line(None, 2),
]


def run(spark, folder, batches, job):
    """Feed the batches as files, stopping the stream after each."""
    inbox = folder / "inbox"
    inbox.mkdir()
    for n, batch in enumerate(batches):
        builders.write_topic(str(inbox), f"part-{n}", [m for _, m in batch], offsets=[o for o, _ in batch])
        query = job(str(inbox))
        query.awaitTermination(120)
        assert query.exception() is None


@pytest.fixture
def base(tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    builders.empty_topics(str(folder), topics.MESSAGE_TABLES)
    builders.write_topic(str(folder), topics.SHOP_BINLOG, MESSAGES)
    builders.write_topic(str(folder), topics.CONFIG_CHANGES, [debezium("table_process_dim", "r", (T0 - 60) * 1000, None, {
        "source_table": "base_dic", "sink_table": "dim_base_dic", "sink_columns": "dic_code,dic_name", "sink_row_key": "dic_code"})])
    builders.write_topic(str(folder), topics.SHOP_SNAPSHOT, [
        maxwell("base_dic", "bootstrap-insert", T0 - 50, {"dic_code": code, "dic_name": name}) for code, name in (("1101", "card"), ("1102", "cash"))])
    return str(folder)


@pytest.mark.parametrize("cuts", [[], [3, 8, 14], [1, 2, 5, 9, 11]])
def test_batches_and_stops_change_nothing(spark, tmp_path, base, cuts):
    rows = list(enumerate(MESSAGES))
    batches = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    if len(cuts) == 3:
        random.Random(1).shuffle(batches)
    events = str(tmp_path / "events")
    run(spark, tmp_path, batches, lambda inbox: orders.write_order_events(spark, inbox, events, str(tmp_path / "progress")))
    lines = facts.order_detail_facts_rows(spark, base)
    assert sorted(map(str, orders.current_lines(spark, events).select(lines.columns).collect())) == sorted(map(str, lines.collect()))
    payments = orders.current_payments(spark, events, dims.dictionary(spark, base))
    want = facts.payment_success_facts(spark, base)
    assert sorted(map(str, payments.collect())) == sorted(map(str, want.collect())) != []
    assert orders.late_corrections(payments, want).isEmpty()


def test_revised_lines_count_once(spark, tmp_path):
    """Line 10 is sent in three versions; its window holds the last one only."""
    rows, events, out = list(enumerate(MESSAGES)), str(tmp_path / "events"), str(tmp_path / "totals")
    seen = []

    def job(inbox):
        orders.write_order_events(spark, inbox, events, str(tmp_path / "p1")).awaitTermination()
        query = orders.sku_totals(spark, events, out, str(tmp_path / "p2"))
        query.awaitTermination()
        seen.append(sum(r.original_amount for r in orders.read_sku_totals(spark, out).where(f"stt = timestamp_seconds({T0})").collect()))
        return query

    run(spark, tmp_path, [rows[:4], rows[4:6], rows[6:]], job)
    assert seen == [Decimal("5.00"), Decimal("7.50"), Decimal("12.50")]  # with line 11 and the line without an id, 2.50 each


def test_expired_orders_are_corrected_from_the_batch_facts(spark, tmp_path, base):
    later = maxwell("order_info", "insert", T0 + 90 * 86400, {"id": 99, "user_id": 1, "province_id": 1})
    rows = [(i, m) for i, m in enumerate(MESSAGES) if m != paid(1, T0 + 9, "1102")]
    late = [(i, m) for i, m in enumerate(MESSAGES) if m not in [r[1] for r in rows]]
    events = str(tmp_path / "events")
    first = [r for r in rows if r[1] != MESSAGES[0]]  # order 1 is paid only after it expired
    run(spark, tmp_path, [first, [(100, later)], [(101, later | {"ts": later["ts"] + 1})], late], lambda inbox: orders.write_order_events(spark, inbox, events, str(tmp_path / "progress"), lifetime="1 day"))
    missed = orders.late_corrections(orders.current_payments(spark, events, dims.dictionary(spark, base)), facts.payment_success_facts(spark, base))
    assert sorted((r.id, r.sign) for r in missed.collect()) == [("10", 1), ("11", 1)]


def test_whole_binlog(spark, sf0001):
    got = replay.payment_success_stream(spark, sf0001)
    assert sorted(map(str, got.collect())) == sorted(map(str, facts.payment_success_facts(spark, sf0001).collect())) != []
