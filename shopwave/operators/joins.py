"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwave.session import stored

# Upper bound, in rows, for a side that is broadcast on the strength of a measured size.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``side`` only after counting it; above ``limit`` rows leave the choice to
    the planner (a shuffle join, with AQE splitting skewed partitions).

    Meant for configuration-sized inputs such as rule versions, where a shuffle join
    keyed on a table name would put every change of a busy table in one task.
    """
    if side.limit(limit + 1).count() <= limit:
        return F.broadcast(side)
    return side


def looked_up(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Prepare ``side``, with one row per key, for a join that adds it to many wide rows.

    It is stored, and broadcast if small. Otherwise it is hashed by key, so the wide rows
    stream past it: they are never sorted, and a key with very many rows needs no memory.
    """
    rows = stored(side)
    small = broadcast_if_small(rows, limit)
    return rows.hint("shuffle_hash") if small is rows else small
