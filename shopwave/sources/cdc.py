"""Change-data-capture envelopes.

Two envelope styles arrive:

* Maxwell style (shop binlog and initial load): ``database, table, type, ts`` (epoch
  seconds), ``data`` (row after) and, for updates, ``old`` (previous values of the
  changed columns only).
* Debezium style (second store, rule tables): ``before``, ``after``, ``source`` (with
  ``db`` and ``table``), ``op`` r/c/u/d and ``ts_ms``; ``before`` holds every column.

Both become one canonical change table::

    source, msg_offset, msg_partition, db, tbl, op, et, ts_raw, data, old

``op`` is ``snapshot`` (initial read / bootstrap-insert), ``insert``, ``update`` or
``delete``; bootstrap markers keep their names so that jobs can drop them. ``data`` is
the row image (``before`` for Debezium deletes) and ``old`` holds the previous values of
changed columns for updates. Map values are the JSON text of each value, numbers exactly
as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwave.functions.json_text import parse_exact, parse_one
from shopwave.functions.money import decode_base64_decimal

# Envelope fields are read with a plain parse (cheap, and filters on them are pushed
# down to it); row images are read with the exact-number parse, only for the messages
# that survive those filters.
MAXWELL_HEAD = "database string, table string, type string, ts bigint"
MAXWELL_BODY = "data map<string,string>, old map<string,string>"
DEBEZIUM_HEAD = "source map<string,string>, op string, ts_ms bigint"
DEBEZIUM_BODY = "before map<string,string>, after map<string,string>"

# Debezium op letters and their canonical names.
DEBEZIUM_OPS = {"r": "snapshot", "c": "insert", "u": "update", "d": "delete"}

# Columns that Debezium-style feeds encode as base64 decimals (table -> columns), and
# their scale.
ENCODED_MONEY = {"cart_info": ("cart_price",), "sku_info": ("price",)}
MONEY_SCALE = 2

CANONICAL_COLUMNS = ("source", "msg_offset", "msg_partition", "db", "tbl", "op", "et",
                     "ts_raw", "data", "old")

# Order of application when several sources hold changes with the same time: the
# initial load goes first.
SOURCE_RANK = {"shop_snapshot": 0}


def _with_body(head: DataFrame, body_schema: str) -> DataFrame:
    """Parse the row images once, inside a one-row generator, so that later filters on
    them stay above it instead of being pushed below as second parses."""
    body = parse_exact(F.col("value"), body_schema)
    return head.select(*[c for c in head.columns if c != "value"], F.inline(F.array(body)))


def from_maxwell(messages: DataFrame, source: str) -> DataFrame:
    """Canonical changes from Maxwell-style messages (first deliveries expected). Columns
    whose name starts with ``_`` pass through."""
    extra = [c for c in messages.columns if c.startswith("_")]
    h = F.get(parse_one(F.col("value"), f"struct<{MAXWELL_HEAD}>"), F.lit(0))
    head = (messages.select("msg_offset", "msg_partition", *extra, "value", h.alias("h"))
            .select("msg_offset", "msg_partition", *extra, "value",
                    F.col("h.database").alias("db"), F.col("h.table").alias("tbl"),
                    F.col("h.type").alias("type"), F.col("h.ts").alias("ts_raw"))
            .where(F.col("type").isNotNull()))
    op = F.when(F.col("type") == "bootstrap-insert", F.lit("snapshot")).otherwise(F.col("type"))
    return _with_body(head, MAXWELL_BODY).select(
        F.lit(source).alias("source"), "msg_offset", "msg_partition", "db", "tbl", op.alias("op"),
        F.timestamp_seconds("ts_raw").alias("et"), "ts_raw", "data",
        F.when(F.col("type") == "update", F.col("old")).alias("old"), *extra)


def _decode_money(image, tbl):
    """Replace base64 money cells of the tables listed in ``ENCODED_MONEY``."""
    result = image
    for table, columns in ENCODED_MONEY.items():
        names = F.array(*[F.lit(c) for c in columns])
        decoded = F.transform_values(
            image, lambda k, v: F.when(F.array_contains(names, k),
                                       decode_base64_decimal(v, MONEY_SCALE)).otherwise(v))
        result = F.when(tbl == table, decoded).otherwise(result)
    return result


def from_debezium(messages: DataFrame, source: str, decode_money: bool = True) -> DataFrame:
    """Canonical changes from Debezium-style messages (first deliveries expected)."""
    h = F.get(parse_one(F.col("value"), f"struct<{DEBEZIUM_HEAD}>"), F.lit(0))
    head = (messages.select("msg_offset", "msg_partition", "value", h.alias("h"))
            .select("msg_offset", "msg_partition", "value",
                    F.col("h.source")["db"].alias("db"), F.col("h.source")["table"].alias("tbl"),
                    F.col("h.op").alias("raw_op"), F.col("h.ts_ms").alias("ts_raw"))
            .where(F.col("raw_op").isNotNull()))
    parsed = _with_body(head, DEBEZIUM_BODY)
    before, after = F.col("before"), F.col("after")
    if decode_money:
        before, after = _decode_money(before, F.col("tbl")), _decode_money(after, F.col("tbl"))
    parsed = parsed.select("msg_offset", "msg_partition", "raw_op", "db", "tbl", "ts_raw",
                           before.alias("before"), after.alias("after"))
    op = F.coalesce(*[F.when(F.col("raw_op") == k, F.lit(v)) for k, v in DEBEZIUM_OPS.items()],
                    F.col("raw_op"))
    changed = F.map_filter("before", lambda k, v: ~v.eqNullSafe(F.col("after")[k]))
    return parsed.select(
        F.lit(source).alias("source"), "msg_offset", "msg_partition", "db", "tbl", op.alias("op"),
        F.timestamp_millis("ts_raw").alias("et"), "ts_raw",
        F.when(F.col("raw_op") == "d", F.col("before")).otherwise(F.col("after")).alias("data"),
        F.when(F.col("raw_op") == "u", changed).alias("old"))


def order_key(source_col: str = "source") -> F.Column:
    """Sort key applying changes by time, the initial load first on ties, then offset."""
    rank = F.coalesce(*[F.when(F.col(source_col) == s, F.lit(r)) for s, r in SOURCE_RANK.items()],
                      F.lit(1))
    return F.struct(F.col("ts_raw").alias("t"), rank.alias("r"), F.col("msg_offset").alias("o"))
