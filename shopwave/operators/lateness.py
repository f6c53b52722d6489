"""Late rows of an event-time window with a bounded-out-of-orderness watermark.

A stream job with window size ``W`` and watermark delay ``D`` reads each topic partition
in offset order. Its watermark after a row is ``M - D`` where ``M`` is the largest event
time seen so far in that partition; a row whose window ``[start, start + W)`` already
ended at or before the watermark is dropped as late. In batch this is a running maximum
over offsets, evaluated for every row against the rows before it.

A single topic partition can hold a large share of all rows, so the running maximum is
never computed as one window over the whole partition. Offsets are cut into blocks;
block maxima are a small aggregate whose exclusive prefix maximum gives the watermark at
each block start, and inside a block only the block's own rows are ordered. Every sort
is bounded by the block size, whatever the skew between partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwave.session import checkpoint_dir

DEFAULT_BLOCK = 1 << 16


def with_watermark_state(rows: DataFrame, ts_ms: str = "ts_ms", partition: str = "msg_partition",
                         offset: str = "msg_offset", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``max_before``: the largest ``ts_ms`` among rows of the same partition with a
    smaller offset (null for the first row of a partition).

    Rows sharing one offset (several rows cut from one message) see only the rows of
    earlier offsets.
    """
    blk = F.floor(F.col(offset) / F.lit(block)).alias("_blk")
    # The rows feed two branches (block maxima, and the in-block window); they are
    # checkpointed to the shared checkpoint folder once, so the work upstream is not done
    # twice and the lineage stays short. A checkpoint does not keep the partitioning, so
    # the rows are dealt out by block only once, for the window.
    checkpoint_dir(rows.sparkSession)
    keyed = rows.withColumn("_blk", blk).checkpoint()
    block_max = keyed.groupBy(partition, "_blk").agg(F.max(ts_ms).alias("_bmax"))
    prior = Window.partitionBy(partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_max.select(partition, "_blk", F.max("_bmax").over(prior).alias("_prefix"))
    # A range frame over strictly smaller offsets: rows cut from one message (same
    # offset) do not see each other.
    in_block = Window.partitionBy(partition, "_blk").orderBy(offset).rangeBetween(
        Window.unboundedPreceding, -1)
    joined = keyed.join(block_prefix, [partition, "_blk"], "left")
    return (joined.withColumn("max_before", F.greatest(F.col("_prefix"), F.max(ts_ms).over(in_block)))
            .drop("_blk", "_prefix"))


def window_start_ms(ts_ms_col, size_ms: int):
    c = F.col(ts_ms_col) if isinstance(ts_ms_col, str) else ts_ms_col
    return F.floor(c / F.lit(size_ms)) * F.lit(size_ms)


def mark_late(state: DataFrame, size_ms: int, delay_ms: int, ts_ms: str = "ts_ms") -> DataFrame:
    """Add ``is_late``, ``window_end_ms`` and ``watermark_ms`` (null before any row) to rows with
    ``max_before``."""
    end = window_start_ms(ts_ms, size_ms) + F.lit(size_ms)
    watermark = F.col("max_before") - F.lit(delay_ms)
    return (state.withColumn("window_end_ms", end)
            .withColumn("watermark_ms", watermark)
            .withColumn("is_late", F.coalesce(end <= watermark, F.lit(False))))


def flag_late(rows: DataFrame, size_ms: int, delay_ms: int, ts_ms: str = "ts_ms",
              partition: str = "msg_partition", offset: str = "msg_offset",
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """``with_watermark_state`` and ``mark_late`` in one."""
    return mark_late(with_watermark_state(rows, ts_ms, partition, offset, block), size_ms, delay_ms, ts_ms)
