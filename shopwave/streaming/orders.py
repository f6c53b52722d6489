"""Order lines and their payments as joined streams.

Orders, lines, activities, coupons and payments arrive as separate changes, in any order and up
to days apart. They meet in a state per order, which keeps its messages for ``lifetime`` of event
time and then expires. Whenever a message changes what is known, the order's lines and payments
are put together again, and the difference to what was last sent goes out: a row that no longer
holds with ``sign`` -1, a new one with ``sign`` 1. The sum of the signs tells which rows hold, and
totals over ``sign * amount`` count each line once, with its last amounts, however often it was
revised.

What arrives after its order has expired is lost to the stream. ``late_corrections`` finds the
differences to the batch facts and returns them in the same form, to be appended.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopwave.functions.money import to_money
from shopwave.functions.shoptime import shop_day_of_ms
from shopwave.plans import changes, facts
from shopwave.sources import cdc, topics
from shopwave.streaming.sinks import read_upsert, write_batch
from shopwave.streaming.sources import read_topic_files

LINE, PAYMENT = "line", "payment"
EVENTS = "kind string, sign int, id string, row string"
LIFETIME = "30 days"

#: Which columns of a line come from which table; the rest are amounts and times of the line itself.
_FROM_ORDER = ("user_id", "province_id")
_FROM_ACTIVITY = ("activity_id", "activity_rule_id")
_FROM_COUPON = ("coupon_id",)
_FROM_LINE = ("id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
              "split_total_amount", "split_activity_amount", "split_coupon_amount")
_MONEY = ("order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount")


def order_messages(spark: SparkSession, folder: str, files_per_batch: int | None = None, lifetime: str = LIFETIME) -> DataFrame:
    """The changes that order lines and payments are made of, by order."""
    raw = read_topic_files(spark, folder, files_per_batch).where(F.col("value").isNotNull())
    feed = cdc.from_maxwell(raw.withColumn("_digest", F.sha2("value", 256)), topics.SHOP_BINLOG).where(F.col("db") == changes.SHOP_DB)
    data, old = F.col("data"), F.col("old")
    paid = ((F.col("tbl") == "payment_info") & (F.col("op") == "update") & (data["payment_status"] == "1602") & old["payment_status"].isNotNull())
    made = F.col("tbl").isin(*facts.LINE_TABLES) & (F.col("op") == "insert")
    return (feed.where(made | paid)
            .select(F.when(F.col("tbl") == "order_info", data["id"]).otherwise(data["order_id"]).alias("order_id"), "tbl", "_digest",
                    "msg_offset", "msg_partition", "ts_raw", F.to_json("data").alias("data"), F.timestamp_seconds("ts_raw").alias("et"))
            .where(F.col("order_id").isNotNull()).withWatermark("et", lifetime))


def assemble(messages: dict[str, list]) -> dict[tuple[str, str, str], None]:
    """All rows that the messages of one order make: ``(kind, id, row)`` in a stable order. Of
    several inserts for one thing the latest counts."""
    latest: dict[tuple[str, str | None], tuple] = {}
    payments = []
    for offset, partition, table, ts, text in sorted(messages.values()):
        data = json.loads(text)
        if table == "payment_info":
            payments.append((offset, partition, ts, data))
        else:
            key = None if table == "order_info" else data.get("id" if table == "order_detail" else "order_detail_id")
            latest[table, key] = (offset, partition, ts, data)
    rows: dict[tuple[str, str, str], None] = {}
    if ("order_info", None) not in latest:
        return rows
    order = latest["order_info", None]
    for (table, line_id), (offset, partition, ts, data) in latest.items():
        if table != "order_detail":
            continue
        row = {c: data.get(c) for c in _FROM_LINE} | {c: order[3].get(c) for c in _FROM_ORDER}
        parts = [offset, order[0]]
        for extra, columns in (("order_detail_activity", _FROM_ACTIVITY), ("order_detail_coupon", _FROM_COUPON)):
            found = latest.get((extra, line_id)) if line_id is not None else None
            row |= {c: found[3].get(c) if found else None for c in columns}
            parts += [found[0]] if found else []
        times = {"ts": ts, "msg_partition": partition, "msg_offset": offset, "version": max(parts)}
        rows[LINE, line_id, json.dumps(row | times, ensure_ascii=False)] = None
        for pay_offset, pay_partition, pay_ts, pay in payments:
            if None not in (ts, pay_ts) and ts <= pay_ts + facts.PAY_AFTER_LINE_S:
                matched = row | {"user_id": pay.get("user_id"), "payment_type_code": pay.get("payment_type"), "payment_time": pay.get("callback_time"),
                                 "ts": pay_ts, "msg_partition": pay_partition, "msg_offset": pay_offset, "version": max(*parts, pay_offset)}
                rows[PAYMENT, line_id, json.dumps(matched, ensure_ascii=False)] = None
    return rows


def _order(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in the messages of one order and send what changed."""
    if state.hasTimedOut:
        state.remove()
        return
    messages, expires = (json.loads(state.get[0]), state.get[1]) if state.exists else ({}, 0)
    before = assemble(messages)
    for frame in frames:
        columns = (frame[c].tolist() for c in ("_digest", "msg_offset", "msg_partition", "tbl", "ts_raw", "data", "et"))
        for digest, offset, partition, table, ts, data, et in zip(*columns):
            if digest not in messages or offset < messages[digest][0]:  # a redelivered message counts at its first place
                messages[digest] = [offset, partition, table, None if pd.isna(ts) else int(ts), data]
            expires = max(expires, 0 if pd.isna(et) else int(et.timestamp() * 1000))
    after = assemble(messages)
    state.update((json.dumps(messages, ensure_ascii=False), expires))
    state.setTimeoutTimestamp(max(expires, state.getCurrentWatermarkMs()) + 1)
    out = [(kind, -1, line_id, row) for kind, line_id, row in before if (kind, line_id, row) not in after]
    out += [(kind, 1, line_id, row) for kind, line_id, row in after if (kind, line_id, row) not in before]
    yield pd.DataFrame(out, columns=["kind", "sign", "id", "row"])


def order_events(messages: DataFrame) -> DataFrame:
    """Differences in order lines and payments, as ``kind, sign, id, row``."""
    return messages.groupBy("order_id").applyInPandasWithState(
        _order, outputStructType=EVENTS, stateStructType="messages string, last_ms long", outputMode="append", timeoutConf=GroupStateTimeout.EventTimeTimeout)


def write_order_events(spark: SparkSession, folder: str, out: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None,
                       lifetime: str = LIFETIME) -> StreamingQuery:
    """Append the events of the binlog in ``folder`` to ``out``, one partition per kind. A
    restart goes on where it stopped."""
    events = order_events(order_messages(spark, folder, files_per_batch, lifetime))
    writer = events.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).partitionBy("kind")
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")).start()


def typed(events: DataFrame) -> DataFrame:
    """Events with their row as columns, typed like the fact tables."""
    text = (*_FROM_LINE, *_FROM_ORDER, *_FROM_ACTIVITY, *_FROM_COUPON, "payment_type_code", "payment_time")
    numbers = ("ts", "msg_partition", "msg_offset", "version")
    schema = ", ".join([*(f"{c} string" for c in text), *(f"{c} long" for c in numbers)])
    row = events.select("sign", F.from_json("row", schema).alias("row")).select("sign", "row.*")
    return row.withColumns({c: to_money(F.col(c)) for c in _MONEY} | {"sku_num": F.col("sku_num").try_cast("bigint")})


def current_rows(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The rows of one kind that hold after all events in ``path``."""
    events = spark.read.schema(EVENTS).parquet(path).where(F.col("kind") == kind)
    return typed(events.groupBy("id", "row").agg(F.sum("sign").alias("sign")).where("sign > 0")).drop("sign")


def current_lines(spark: SparkSession, path: str) -> DataFrame:
    """Order lines, one row per id."""
    columns = [*facts.ORDER_DETAIL_COLUMNS, *facts.INTERNAL, "version"]
    return facts.latest_by_key(current_rows(spark, path, LINE), F.col("id"), columns).select(*columns)


def current_payments(spark: SparkSession, path: str, dictionary: DataFrame) -> DataFrame:
    """Paid order lines with the name of the payment type. Of several payments with a known
    type the first counts."""
    names = dictionary.select(F.col("dic_code").alias("payment_type_code"), F.col("dic_name").alias("payment_type_name"))
    known = current_rows(spark, path, PAYMENT).join(names, "payment_type_code")
    return facts.latest_by_key(known, F.col("id"), list(facts.PAYMENT_COLUMNS), pick=F.min_by).select(*facts.PAYMENT_COLUMNS)


def late_corrections(streamed: DataFrame, complete: DataFrame) -> DataFrame:
    """What the stream missed because it came after its order had expired: rows of the batch
    fact table that the streamed one lacks with ``sign`` 1, rows only streamed with ``sign`` -1."""
    columns = complete.columns
    return (complete.exceptAll(streamed.select(columns)).withColumn("sign", F.lit(1))
            .unionByName(streamed.select(columns).exceptAll(complete).withColumn("sign", F.lit(-1))))


def sku_totals(spark: SparkSession, events: str, out: str, checkpoint: str, size: str = "10 seconds", lifetime: str = LIFETIME, once: bool = True) -> StreamingQuery:
    """Amounts per sku and window from the line events in ``events``. A window is written again
    when a line in it is revised, until ``lifetime`` has passed; ``read_sku_totals`` gives the
    last state of each."""
    money = "decimal(16,2)"

    def total(amount):
        return F.coalesce(F.sum(F.col("sign") * amount), F.lit(0)).cast(money)

    lines = typed(spark.readStream.schema(EVENTS).parquet(events).where(F.col("kind") == LINE))
    windows = (lines.withColumn("et", F.timestamp_seconds("ts")).withWatermark("et", lifetime).groupBy(F.window("et", size), "sku_id")
               .agg(F.sum("sign").alias("order_lines"), total(F.col("order_price") * F.col("sku_num")).alias("original_amount"),
                    total(F.col("split_activity_amount")).alias("activity_reduce_amount"), total(F.col("split_coupon_amount")).alias("coupon_reduce_amount"),
                    total(F.col("split_total_amount")).alias("order_amount")))
    start = F.col("window.start")
    labelled = windows.select(start.alias("stt"), F.col("window.end").alias("edt"), shop_day_of_ms(F.unix_millis(start)).alias("cur_date"), *windows.columns[1:])
    writer = (labelled.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id)))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")).start()


def read_sku_totals(spark: SparkSession, out: str) -> DataFrame:
    """The last totals of each window that still has lines."""
    return read_upsert(spark, out, ["stt", "sku_id"], order="edt").where("order_lines > 0").drop("order_lines")
