"""The rows that the window metrics count, stored by day.

``land`` reads every raw topic once and writes one table per kind of row, with a folder per
shop day. Each row keeps ``max_before``, the latest event time that had arrived before it, so
whether it was late can be told without the rows of other days. The new-visitor flag is kept
as sent; which day a device was new on is known to ``day_state``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.functions.shoptime import shop_day_of_ms
from shopwave.operators.lateness import with_watermark_state
from shopwave.plans import dims, facts, logs, metrics
from shopwave.plans.shop_changes import ShopChanges
from shopwave.session import drop_stored, stored

PAGES, NEW_DEVICES, LINES, PAYMENTS, CARTS, REGISTRATIONS, REFUNDS = (
    "pages", "new_devices", "order_lines", "payments", "cart_adds", "registrations", "refunds")


def between_days(rows: DataFrame, first: dt.date | None, last: dt.date | None, day: str = "day") -> DataFrame:
    """Rows of an inclusive range of days; None leaves a side open."""
    if first is not None:
        rows = rows.where(F.col(day) >= F.lit(first))
    return rows if last is None else rows.where(F.col(day) <= F.lit(last))


def write_by_day(rows: DataFrame, path: str, day: str = "day") -> None:
    """Write one folder per day. Busy days get several writers, quiet ones few files."""
    rows.hint("rebalance", F.col(day)).write.option("partitionOverwriteMode", "static").mode("overwrite").partitionBy(day).parquet(path)


def _land(rows: DataFrame, ts_ms: Column, path: str) -> None:
    timed = with_watermark_state(rows.withColumn("ts_ms", ts_ms))
    write_by_day(timed.withColumn("day", shop_day_of_ms(F.col("ts_ms"))), path)


def land(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Write all inputs of the metrics under ``root``, in place of what was landed before.
    Returns the dimensions read on the way."""
    used = ("msg_offset", "msg_partition", "common", "page", "start", "ts", F.col("common.is_new").alias("is_new"))
    records = stored(logs.parsed_records(spark, base).select(*used))
    _land(logs.flat_pages(records), F.col("ts"), f"{root}/{PAGES}")
    new = records.where("is_new = '1'").select(F.col("common.mid").alias("mid"), shop_day_of_ms(F.col("ts")).alias("day"))
    write_by_day(new.distinct(), f"{root}/{NEW_DEVICES}")
    drop_stored(spark, records)

    shop = ShopChanges(spark, base)
    dictionary, seconds = dims.dictionary_of(shop.dimensions), F.col("ts") * F.lit(1000)
    _land(facts.order_detail_rows(shop.binlog), seconds, f"{root}/{LINES}")
    lines = read_days(spark, root, LINES).select(*facts.ORDER_DETAIL_COLUMNS, *facts.INTERNAL)
    _land(facts.payment_rows(shop.binlog, lines, dictionary), seconds, f"{root}/{PAYMENTS}")
    _land(facts.cart_add_rows(shop.binlog), seconds, f"{root}/{CARTS}")
    _land(facts.order_refund_rows(shop.binlog, dictionary), seconds, f"{root}/{REFUNDS}")
    _land(metrics.registrations(shop.routed), F.col("registered_ms"), f"{root}/{REGISTRATIONS}")
    shop.drop()
    return shop.dimensions


def read_days(spark: SparkSession, root: str, name: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Landed rows of a range of days. Only the folders of these days are opened."""
    return between_days(spark.read.parquet(f"{root}/{name}"), first, last)
