"""Raw message topics.

A topic table has one row per delivered message: ``msg_offset`` (unique, arrival order
within a partition), ``msg_partition``, ``broker_time`` and the UTF-8 JSON ``value``
(null for a tombstone). Brokers redeliver: the same value can arrive again under a new,
later offset. Jobs count such a value once, at its earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.functions.json_text import is_json_object
from shopwave.operators.joins import looked_up
from shopwave.session import table_path

APP_LOG = "app_log"
SHOP_BINLOG = "shop_binlog"
SHOP_SNAPSHOT = "shop_snapshot"
OUTLET_CDC = "outlet_cdc"
CONFIG_CHANGES = "config_changes"
COUPON_BINLOG = "coupon_binlog"
KEYWORD_DICT = "keyword_dict"

MESSAGE_TABLES = (APP_LOG, SHOP_BINLOG, OUTLET_CDC, SHOP_SNAPSHOT, CONFIG_CHANGES)
CHANGE_TABLES = (SHOP_SNAPSHOT, SHOP_BINLOG, OUTLET_CDC, CONFIG_CHANGES)

MESSAGE_COLUMNS = ("msg_offset", "msg_partition", "broker_time", "value")

# Topics of up to this many messages are aggregated by text: a task can hold them.
HELD_MESSAGES = 200_000
# Hashes of repeated values are broadcast up to this number (some 50 MB).
REPEATED_HASH_LIMIT = 1_000_000
# Messages are dealt out evenly before they are parsed. Up to 200 partitions
# (spark.shuffle.sort.bypassMergeThreshold) Spark writes them without buffering a task's texts;
# partitions that grow large are split when they are read.
SPREAD_PARTITIONS = 200


def read_topic(spark: SparkSession, base: str, name: str) -> DataFrame:
    """All deliveries of one topic, as stored under ``base``."""
    return spark.read.parquet(table_path(base, name)).select(*MESSAGE_COLUMNS)


def first_by_text(messages: DataFrame) -> DataFrame:
    """Each distinct value once, with the offset, partition and broker time of its earliest
    delivery.

    An aggregation rather than a window: partial aggregation collapses copies map-side,
    so a value delivered millions of times never lands whole in one task. The buffers
    are fixed-width (``min``, ``min_by``), so Spark uses a hash aggregate and never sorts
    the message texts.
    """
    return (messages.groupBy("value")
            .agg(F.min("msg_offset").alias("msg_offset"),
                 F.min_by("msg_partition", "msg_offset").alias("msg_partition"),
                 F.min_by("broker_time", "msg_offset").alias("broker_time"))
            .select(*MESSAGE_COLUMNS))


def first_deliveries(messages: DataFrame, held: int = HELD_MESSAGES) -> DataFrame:
    """Each distinct non-null value once, at its earliest delivery.

    A task that aggregates by text holds every text it reads. Above ``held`` messages a count
    by hash first finds the few values that may have come again. Only those are aggregated by
    text, which also tells different values with one hash apart; all others stream past.
    """
    sent = messages.where(F.col("value").isNotNull())
    if messages.count() <= held:
        return first_by_text(sent)
    sent = sent.withColumn("_hash", F.xxhash64("value"))
    again = looked_up(sent.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"),
                      REPEATED_HASH_LIMIT)
    once = sent.join(again, "_hash", "left_anti").select(*MESSAGE_COLUMNS)
    firsts = once.union(first_by_text(sent.join(again, "_hash", "left_semi")))
    return firsts.hint("rebalance", SPREAD_PARTITIONS, F.col("msg_offset"))


def read_first_deliveries(spark: SparkSession, base: str, name: str) -> DataFrame:
    return first_deliveries(read_topic(spark, base, name))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Every delivery (repeats included) whose non-null value is not a JSON object."""
    return messages.where(F.col("value").isNotNull() & ~is_json_object(F.col("value")))


def redelivered(messages: DataFrame, source: str) -> DataFrame:
    """Values delivered more than once: first offset, copies and the broker-time span."""
    return (messages.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.min("msg_offset").alias("first_offset"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("broker_time").alias("first_time"),
                 F.max("broker_time").alias("last_time"))
            .where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "first_offset", "copies",
                    "first_time", "last_time"))
