"""App log jobs on small logs built by the test (all records made up)."""

from __future__ import annotations

import datetime as dt

import pytest

import builders
from shopwave.plans import logs, metrics
from shopwave.sources import topics

DAY1 = 1772352000000          # 2026-03-01 16:00:00 +08
DAY2 = DAY1 + 86_400_000


@pytest.fixture()
def folder(tmp_path):
    builders.empty_topics(str(tmp_path), topics.MESSAGE_TABLES)
    return str(tmp_path)


def test_validation_and_dead_letters(spark, folder):
    values = [
        '{"common":{"mid":"m1"},"ts":',                       # cut short: dead letter
        builders.log("m1", None, page={"page_id": "home"}),     # no ts: dropped
        builders.log("", DAY1, page={"page_id": "home"}),       # empty mid: dropped
        builders.log("m1", DAY1, page={"page_id": "home"}),     # kept
        None,                                                   # tombstone: skipped
        builders.log("m1", DAY1, page={"page_id": "home"}),     # redelivery of the kept one
    ]
    builders.write_topic(folder, "app_log", values)
    assert [r.msg_offset for r in logs.log_dead_letters(spark, folder).collect()] == [0]
    kept = logs.parse_app_log(spark, folder).collect()
    assert [r.msg_offset for r in kept] == [3]


def test_split_kinds(spark, folder):
    page_rec = builders.log("m1", DAY1, page={"page_id": "good_detail"}, extra={
        "err": {"error_code": "500", "msg": "boom"},
        "displays": [{"item": "1"}, {"item": "2"}],
        "actions": [{"action_id": "favor_add", "ts": DAY1 + 5}]})
    start_rec = builders.log("m2", DAY1, page={"page_id": "home"}, start={"entry": "icon"},
                             extra={"displays": [{"item": "3"}]})
    neither = builders.log("m3", DAY1, extra={"err": {"error_code": "1"}})
    builders.write_topic(folder, "app_log", [page_rec, start_rec, neither])
    got = sorted((r.kind, r.msg_offset, r.pos) for r in logs.log_split(spark, folder).collect())
    assert got == [("action", 0, 0), ("display", 0, 0), ("display", 0, 1), ("err", 0, -1),
                   ("err", 2, -1), ("page", 0, -1), ("start", 1, -1)]
    actions = logs.action_log(spark, folder).collect()
    assert actions[0].ts == DAY1 and actions[0].action_ts == DAY1 + 5
    errs = {r.msg_offset: r for r in logs.err_log(spark, folder).collect()}
    assert errs[0].page_id == "good_detail" and not errs[0].has_start and errs[2].page_id is None
    assert [r.msg_offset for r in logs.start_log(spark, folder).collect()] == [1]
    assert [r.msg_offset for r in logs.page_log(spark, folder).collect()] == [0]


def test_repair_is_new(spark, folder):
    values = [
        builders.log("a", DAY1, page={"page_id": "home"}, is_new="1"),
        builders.log("a", DAY1 + 1000, page={"page_id": "home"}, is_new="1"),
        builders.log("a", DAY2, page={"page_id": "home"}, is_new="1"),
        builders.log("b", DAY1, page={"page_id": "home"}, is_new="0"),
        builders.log("b", DAY2, page={"page_id": "home"}, is_new="1"),
    ]
    # Arrival order must not matter: deliver day 2 first.
    builders.write_topic(folder, "app_log", values, offsets=[10, 11, 5, 12, 13])
    got = {r.msg_offset: (r.is_new_raw, r.is_new) for r in logs.repair_is_new(spark, folder).collect()}
    assert got == {10: ("1", "1"), 11: ("1", "1"), 5: ("1", "0"), 12: ("0", "0"), 13: ("1", "1")}


def test_late_rows_and_window_edges(spark, folder):
    t0 = 1772352000000
    values = [
        builders.log("a", t0 + 4_999, page={"page_id": "home"}),     # window [0, 5)
        builders.log("a", t0 + 5_000, page={"page_id": "home"}),     # window [5, 10)
        builders.log("a", t0 + 20_000, page={"page_id": "home"}),    # watermark -> 15 s
        builders.log("a", t0 + 9_999, page={"page_id": "home"}),     # window ends at 10 s <= 15 s: late
        builders.log("a", t0 + 10_000, page={"page_id": "home"}),    # window ends at 15 s <= 15 s: late
        builders.log("a", t0 + 15_000, page={"page_id": "home"}),    # ends at 20 s: kept
    ]
    builders.write_topic(folder, "app_log", values)
    late = {r.msg_offset: r for r in logs.late_log_rows(spark, folder).collect()}
    assert sorted(late) == [3, 4]
    assert late[3].lag_ms == 20_000 - 9_999
    assert late[3].watermark == dt.datetime(2026, 3, 1, 8, 0, 15)
    windows = {r.stt: r.pv_ct for r in metrics.traffic_window(spark, folder).collect()}
    assert windows == {dt.datetime(2026, 3, 1, 8, 0, 0): 1, dt.datetime(2026, 3, 1, 8, 0, 5): 1,
                       dt.datetime(2026, 3, 1, 8, 0, 15): 1, dt.datetime(2026, 3, 1, 8, 0, 20): 1}


def test_daily_first_and_returning_logins(spark, folder):
    jan = 1767196800000 + 16 * 3_600_000  # 2026-01-01 00:00 +08 is 2025-12-31 16:00 UTC
    day = 86_400_000
    login = {"page_id": "home", "last_page_id": "login"}
    values = [builders.log("m", jan + d * day + k, page=login, uid="7") for d, k in
              [(0, 0), (0, 1000), (7, 0), (15, 0)]]
    builders.write_topic(folder, "app_log", values)
    rows = sorted(metrics.user_login_window(spark, folder).collect(), key=lambda r: r.stt)
    assert [(r.uu_ct, r.back_ct) for r in rows] == [(1, 0), (1, 0), (1, 1)]


def test_logins_need_no_repaired_flag(spark, folder, monkeypatch):
    login = {"page_id": "home", "last_page_id": "login"}
    again = builders.log("a", DAY1, page=login, uid="7", is_new="1")
    values = [
        again, again,                                                              # delivered twice
        builders.log("a", DAY1 + 30_000, page={"page_id": "home"}, is_new="1"),    # no user, but moves the watermark
        builders.log("a", DAY1 + 6_000, page=login, uid="8", is_new="1"),          # late
        builders.log("a", DAY2, page={"page_id": "home"}, uid="7", is_new="1"),    # new on a second day
        builders.log("b", DAY2 + 1, page={"page_id": "cart", "last_page_id": "home"}, uid="9"),
        builders.log(None, DAY2 + 2, page=login, uid="9"), builders.log("b", None, page=login, uid="9"), None, "no json",
    ]
    builders.write_topic(folder, "app_log", values)
    expected = sorted(map(str, metrics.login_windows(metrics.page_rows_flagged(spark, folder)).collect()))
    monkeypatch.setattr(logs, "with_repaired_is_new", lambda records: pytest.fail("the flag was repaired"))
    assert sorted(map(str, metrics.user_login_window(spark, folder).collect())) == expected
    assert len(expected) == 2


def test_session_summary(spark, folder):
    values = [
        builders.log("m", DAY1 + 10, start={"entry": "icon"}, sid="s", uid=None),
        builders.log("m", DAY1 + 20, page={"page_id": "home", "during_time": 5}, sid="s", uid=None),
        builders.log("m", DAY1 + 30, page={"page_id": "cart"}, sid="s", uid="9"),
        builders.log("n", DAY1, page={"page_id": "search", "during_time": 7}, sid="t"),
    ]
    builders.write_topic(folder, "app_log", values)
    got = {r.sid: r for r in logs.session_summary(spark, folder).collect()}
    assert (got["s"].mid, got["s"].uid, got["s"].has_start, got["s"].entry_page, got["s"].page_views,
            got["s"].dur_sum, got["s"].bounce) == ("m", "9", True, "home", 2, 5, False)
    assert got["t"].bounce and got["t"].dur_sum == 7
