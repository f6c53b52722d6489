"""Canonical change table and change-feed quality jobs.

``canonical_changes`` turns the Maxwell-style and Debezium-style topics into the one
change table that every dimension and fact job reads. A redelivered value counts once
(its earliest delivery); null and unparsable values are skipped here and listed by
``change_dead_letters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.sources import cdc, topics

MAXWELL_SOURCES = (topics.SHOP_SNAPSHOT, topics.SHOP_BINLOG, topics.COUPON_BINLOG)

SHOP_DB = "shop"

NORMALIZED_COLUMNS = ("source", "msg_offset", "db", "tbl", "op", "et", "data", "old")


def changes_of(spark: SparkSession, base: str, source: str) -> DataFrame:
    """Canonical changes of one topic (first deliveries, parsable messages only)."""
    messages = topics.read_first_deliveries(spark, base, source)
    if source in MAXWELL_SOURCES:
        return cdc.from_maxwell(messages, source)
    return cdc.from_debezium(messages, source)


def canonical_changes(spark: SparkSession, base: str,
                      sources=topics.CHANGE_TABLES) -> DataFrame:
    """All change topics as one canonical table (with ``msg_partition`` and ``ts_raw``)."""
    parts = [changes_of(spark, base, s) for s in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_changes(spark: SparkSession, base: str) -> DataFrame:
    """The canonical change table as published: one row per parsable message."""
    return canonical_changes(spark, base).select(*NORMALIZED_COLUMNS)


def shop_changes(spark: SparkSession, base: str, with_snapshot: bool = False) -> DataFrame:
    """Canonical changes of the ``shop`` database (binlog, optionally the initial load)."""
    sources = (topics.SHOP_SNAPSHOT, topics.SHOP_BINLOG) if with_snapshot else (topics.SHOP_BINLOG,)
    return canonical_changes(spark, base, sources).where(F.col("db") == SHOP_DB)


def config_changes(spark: SparkSession, base: str) -> DataFrame:
    return changes_of(spark, base, topics.CONFIG_CHANGES)


def change_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery of a change topic whose non-null value is not a JSON object."""
    parts = [topics.dead_letters(topics.read_topic(spark, base, s))
             .select(F.lit(s).alias("source"), "msg_offset", "broker_time", "value")
             for s in topics.CHANGE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def redelivered_messages(spark: SparkSession, base: str) -> DataFrame:
    """Per topic, every value delivered more than once, with copies and time span."""
    parts = [topics.redelivered(topics.read_topic(spark, base, s), s) for s in topics.MESSAGE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_changes(changes: DataFrame, path: str, mode: str = "append") -> None:
    """Land canonical changes once, partitioned by source topic and table, so that each
    job scans only the tables it reads."""
    (changes.write.mode(mode).partitionBy("source", "tbl").parquet(path))
