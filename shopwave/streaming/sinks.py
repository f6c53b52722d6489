"""Idempotent table sinks for micro-batches.

* ``write_batch``: each micro-batch lands in its own ``batch=<id>`` folder with
  overwrite, so a batch retried after a failure replaces its own files and never
  duplicates rows.
* Upsert tables keep every batch's rows and resolve the current version of each key on
  read (the row with the largest ``(batch, order)``), which makes the write idempotent
  and the table correct whatever the batch boundaries were.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(path, f"batch={batch_id}"))


def read_upsert(spark: SparkSession, path: str, keys: Sequence[str], order: str = "msg_offset") -> DataFrame:
    """Current version of every key: the row of the latest batch, then largest ``order``."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c != "batch"]
    latest = F.max_by(F.struct(*[F.col(c) for c in columns if c not in keys]),
                      F.struct(F.col("batch"), F.col(order)))
    return rows.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*").select(*columns)
