"""Tumbling event-time windows labelled ``stt``, ``edt`` and ``cur_date``.

Windows are epoch-aligned ``[start, start + size)``; ``cur_date`` is the shop-zone date
of the window start. Empty windows produce no row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwave.functions.shoptime import SHOP_OFFSET_HOURS, shop_day_of_ms
from shopwave.operators.lateness import window_start_ms


def window_start_col(ts_ms: str, size_ms: int) -> Column:
    return window_start_ms(ts_ms, size_ms).cast("long").alias("w_ms")


def labels_from_start(w_ms: str, size_ms: int, offset_hours: int = SHOP_OFFSET_HOURS) -> list[Column]:
    """Window labels from an already computed window start in epoch ms."""
    start = F.col(w_ms)
    return [F.timestamp_millis(start).alias("stt"),
            F.timestamp_millis(start + F.lit(size_ms)).alias("edt"),
            shop_day_of_ms(start, offset_hours).alias("cur_date")]
