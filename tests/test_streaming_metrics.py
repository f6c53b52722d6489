"""Stream windows equal the batch metrics for rows in event-time order, across a restart
(all records made up for the tests)."""

from __future__ import annotations

import builders
from builders import maxwell
from shopwave.plans import facts, metrics
from shopwave.sources import topics
from shopwave.streaming import metrics as streams
from shopwave.streaming import replay

T0 = 1772352000
FAR = 10 * 86400  # the last row lies so far ahead that it closes all windows before it


def _stream_twice(spark, tmp_path, name, inputs, rows, build):
    """Feed ``rows`` in two files with a stop between them; returns the windows written."""
    inbox = tmp_path / name
    inbox.mkdir()
    half = len(rows) // 2
    for part, first, last in (("a", 0, half), ("b", half, len(rows))):
        builders.write_topic(str(inbox), part, rows[first:last], offsets=list(range(first, last)))
        query = streams.write_windows(build(inputs(spark, str(inbox))), str(tmp_path / f"{name}-out"), str(tmp_path / f"{name}-progress"))
        query.awaitTermination(120)
        assert query.exception() is None
    return spark.read.parquet(str(tmp_path / f"{name}-out"))


def _same_but_last(streamed, batch):
    """The window of the far row is still open in the stream."""
    columns = streamed.columns
    want = sorted(tuple(r) for r in batch.select(*columns).where(f"unix_seconds(stt) < {T0 + FAR - 60}").collect())
    assert want and sorted(map(tuple, streamed.collect())) == want


def test_page_windows(spark, tmp_path):
    views = [(0, "a", "home"), (1, "a", "good_detail"), (2, "b", "home"), (7, "a", "home"), (8, "b", "good_detail"), (86400, "a", "home"), (86401, "c", "home"), (9 * 86400, "a", "home")]
    rows = [builders.log(mid, (T0 + s) * 1000, page={"page_id": page, "during_time": 5 + s % 7}, sid=f"{mid}{s // 5}", uid=f"u{mid}") for s, mid, page in views]
    rows = rows[:5] + [rows[0]] + rows[5:] + [rows[1], builders.log("z", (T0 + FAR) * 1000, page={"page_id": "home"}, uid="uz")]  # two redeliveries
    builders.write_topic(str(tmp_path), topics.APP_LOG, rows)
    for name, build, batch in (("traffic", streams.traffic_windows, metrics.traffic_window),
                               ("login", streams.login_windows, metrics.user_login_window),
                               ("home", streams.home_detail_windows, metrics.home_detail_uv_window)):
        _same_but_last(_stream_twice(spark, tmp_path, name, streams.page_stream, rows, build), batch(spark, str(tmp_path)))


def test_cart_windows(spark, tmp_path):
    rows = [maxwell("cart_info", "insert", T0 + s, {"id": i, "user_id": user, "sku_id": 1, "sku_num": 1})
            for i, (s, user) in enumerate([(0, "5"), (1, "5"), (2, "6"), (8, "6"), (9, None), (90000, "5"), (FAR, "7")])]
    builders.write_topic(str(tmp_path), topics.SHOP_BINLOG, rows)
    streamed = _stream_twice(spark, tmp_path, "cart", streams.cart_add_stream, rows, streams.cart_add_user_windows)
    _same_but_last(streamed, metrics.cart_add_uu_window(spark, str(tmp_path)))


def test_order_windows(spark, tmp_path):
    schema = "order_id string, user_id string, province_id string, split_total_amount decimal(16,2), ts bigint"
    lines = [("1", "5", "3", 1, 0), ("1", "5", "3", 2, 1), ("2", "6", "3", 4, 2), ("3", "5", "4", 8, 7), ("4", "5", "3", 1, 86400), ("9", "9", "9", 1, FAR)]
    folder = str(tmp_path / "lines")
    spark.createDataFrame(lines, "order_id string, user_id string, province_id string, amount int, s int").selectExpr(
        "order_id", "user_id", "province_id", "cast(amount as decimal(16,2)) split_total_amount", f"cast({T0} + s as bigint) ts").coalesce(1).write.parquet(folder)
    got = {}
    for name, build in (("users", lambda r: streams.user_windows(r, "users", "new_users")), ("provinces", streams.province_windows)):
        query = streams.write_windows(build(streams.fact_stream(spark, folder, schema)), str(tmp_path / name), str(tmp_path / f"{name}-progress"))
        query.awaitTermination(120)
        rows = spark.read.parquet(str(tmp_path / name)).selectExpr(f"unix_seconds(stt) - {T0} s", "*").drop("stt", "edt", "cur_date")
        got[name] = sorted(tuple(r) for r in rows.collect())
    assert got["users"] == [(0, 2, 2), (86400, 1, 0)]
    assert got["provinces"] == [(0, "3", 2, 7), (5, "4", 1, 8), (86400, "3", 1, 1)]


def _closed(spark, tmp_path, name, rows, columns, build, finish=None):
    """Windows of made up rows ``(second, ...)``, as seconds since the first and their values."""
    folder = str(tmp_path / f"{name}-in")
    spark.createDataFrame(rows, f"s int, {columns}").selectExpr("*", f"({T0} + s) * 1000L ts_ms", "s div 86400 day").drop("s").coalesce(1).write.parquet(folder)
    stream = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    streams.write_windows(build(stream), str(tmp_path / name), str(tmp_path / f"{name}-progress"), finish=finish).awaitTermination(120)
    out = spark.read.parquet(str(tmp_path / name)).selectExpr(f"unix_seconds(stt) - {T0} s", "*").drop("stt", "edt", "cur_date", "batch")
    return sorted(tuple(r) for r in out.collect())


def test_registrations_and_phrases(spark, tmp_path):
    assert _closed(spark, tmp_path, "new", [(0, False), (4, False), (3, True), (6, False), (FAR, False)], "is_late boolean", streams.register_windows) == [(0, 2), (5, 1)]
    searches = [(0, "search", "keyword", "red tea"), (1, "home", "keyword", "red tea"), (2, "cart", "keyword", "red tea"), (3, "home", "sku_id", "7"), (FAR, "home", "keyword", "x")]
    got = _closed(spark, tmp_path, "phrases", searches, "last_page_id string, item_type string, item string", streams.phrase_windows,
                  lambda closed: closed.selectExpr("stt", "edt", "cur_date", "upper(phrase) phrase", "n"))
    assert got == [(0, "RED TEA", 2)]


def test_refunds_and_visitor_flags(spark, tmp_path):
    products = spark.createDataFrame([("1", "b", "c"), ("2", "b", "c")], "sku_id string, tm_id string, category3_id string")
    refunds = [(0, "5", "1", "o1"), (1, "5", "2", "o1"), (9, "5", "1", "o2"), (11, "5", "9", "o3"), (FAR, "6", "1", "o4")]
    at = T0 % 10
    assert at == 0 and _closed(spark, tmp_path, "refunds", refunds, "user_id string, sku_id string, order_id string",
                               lambda rows: streams.refund_windows(rows, products)) == [(0, "5", "b", "c", 2), (10, "5", None, None, 1)]
    folder = str(tmp_path / "flags")
    flags = [("a", "1", 5, 2), ("a", "1", 4, 1), ("a", "1", 4, 3), ("a", "0", 4, 4), ("b", None, 4, 5)]
    spark.createDataFrame(flags, "mid string, is_new string, day int, msg_offset long").write.parquet(folder)
    rows = spark.readStream.schema("mid string, is_new string, day int, msg_offset long").parquet(folder)
    streams.write_windows(streams.repair_new_visitors(rows), str(tmp_path / "repaired"), str(tmp_path / "progress")).awaitTermination(120)
    got = spark.read.parquet(str(tmp_path / "repaired")).orderBy("msg_offset").collect()
    assert [r.is_new for r in got] == ["1", "0", "1", "0", None]


def test_upserted_lines_are_the_batch_lines(spark, sf0001):
    lines = replay.order_detail_upsert_stream(spark, sf0001)
    want = facts.order_detail_facts_rows(spark, sf0001).select(*facts.ORDER_DETAIL_COLUMNS, "version")
    assert sorted(map(str, lines.collect())) == sorted(map(str, want.collect()))
