"""First rows per key, the skew-safe way.

"First row of the day per device", "first row of each session" and similar flags are
computed as aggregations (``min_by`` over an order struct) rather than ``row_number``
windows: partial aggregation keeps only one candidate per key and task before the
shuffle, so a hot key (a crawler device, a reseller account) never sorts in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_struct(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def first_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
               carry: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of ``carry`` on the row that sorts first by
    ``order``. Keys may be null (null forms its own group)."""
    payload = F.struct(*[F.col(c) for c in carry])
    ordering = order_struct(*order)
    return (rows.groupBy(*keys)
            .agg(F.min_by(payload, ordering).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in carry]))


def with_previous_day(day_rows: DataFrame, key: str, day: str = "day") -> DataFrame:
    """Add ``prev_day`` (the key's latest earlier day) and ``first_day`` (its earliest
    day) to a table with one row per key and day.

    The window runs over at most one row per key and calendar day, so its size is
    bounded by the time span, not by the key's activity.
    """
    w = Window.partitionBy(key).orderBy(day)
    return (day_rows.withColumn("prev_day", F.lag(day).over(w))
            .withColumn("first_day", F.min(day).over(Window.partitionBy(key))))
