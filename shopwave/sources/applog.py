"""Typed app behaviour log.

Each app log message is one JSON record with ``common`` (device, session, user, area,
channel, version, brand, model, OS, new-visitor flag), either ``start`` or ``page``,
optionally ``err``, and for pages ``displays`` and ``actions`` arrays, plus ``ts`` in
epoch milliseconds. The schema is declared, never inferred: undeclared fields are
ignored, absent ones are null, and JSON numbers inside the open maps become their text as
it was sent (``1.50`` stays ``1.50``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwave.functions.json_text import parse_one, quote_fractions

COMMON_FIELDS = ("ar", "ba", "ch", "is_new", "md", "mid", "os", "sid", "uid", "vc")

LOG_SCHEMA = (
    "common struct<" + ",".join(f"{f}:string" for f in COMMON_FIELDS) + ">, "
    "page struct<page_id:string,last_page_id:string,item:string,item_type:string,"
    "during_time:bigint>, "
    "start map<string,string>, err map<string,string>, "
    "displays array<map<string,string>>, actions array<map<string,string>>, ts bigint"
)

RECORD_COLUMNS = ("msg_offset", "common", "page", "start", "err", "displays", "actions", "ts")


def parse_records(messages: DataFrame) -> DataFrame:
    """Parse first-delivered log messages into typed records (valid or not), keeping
    ``msg_partition`` so that event-time jobs can follow arrival order.

    The record is parsed once, inside a one-row generator: filters on its fields stay
    above the generator instead of being pushed below it as second parses.
    Text that is not a JSON object (junk, a byte-order mark, an array) parses to a
    record whose fields are all null. Columns whose name starts with ``_`` pass through.
    """
    rec = parse_one(quote_fractions(F.col("value")), f"struct<{LOG_SCHEMA}>")
    passthrough = [c for c in messages.columns if c.startswith("_")]
    return messages.select("msg_offset", "msg_partition", *passthrough, F.inline_outer(rec))


def valid_records(records: DataFrame) -> DataFrame:
    """Records with ``common``, ``ts`` and a non-empty ``common.mid``."""
    mid = F.col("common.mid")
    return records.where(F.col("common").isNotNull() & F.col("ts").isNotNull()
                         & mid.isNotNull() & (F.length(mid) > 0))
