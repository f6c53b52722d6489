"""Day-partitioned archive of raw messages.

Each message goes to the folder of its own event day: the record's ``ts`` (a missing
``ts`` counts as 0; values below 10^10 are seconds, others milliseconds) as a shop-zone
``yyyyMMdd``. Messages that are null, not JSON objects, or whose ``ts`` is not a number
go to ``error_bucket``. Backfills read an inclusive range of day folders; the day is the
partition column, so the range prunes folders before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.functions.json_text import is_json_object
from shopwave.functions.shoptime import shop_day_of_ms

ERROR_BUCKET = "error_bucket"
SECONDS_LIMIT = 10_000_000_000
ROLL_BYTES = 128 * 1024 * 1024


def archive_day(value: Column) -> Column:
    """``yyyyMMdd`` of the record's own timestamp, or ``error_bucket``."""
    ts_text = F.from_json(value, "map<string,string>")["ts"]
    ts_num = F.from_json(value, "ts double")["ts"]
    ts = F.when(ts_text.isNull(), F.lit(0.0)).otherwise(ts_num)
    ms = F.when(ts < F.lit(SECONDS_LIMIT), ts * F.lit(1000)).otherwise(ts)
    day = F.date_format(shop_day_of_ms(F.floor(ms)), "yyyyMMdd")
    ok = value.isNotNull() & is_json_object(value) & ts.isNotNull()
    return F.when(ok, day).otherwise(F.lit(ERROR_BUCKET))


def archive_rows(messages: DataFrame) -> DataFrame:
    """``msg_offset, bucket, value, day`` for every delivery."""
    day = archive_day(F.col("value"))
    bucket = F.when(day == ERROR_BUCKET, day).otherwise(F.concat(F.lit("day="), day))
    return messages.select("msg_offset", bucket.alias("bucket"), "value", day.alias("day"))


def write_archive(rows: DataFrame, path: str, roll_bytes: int = ROLL_BYTES) -> None:
    """Write one folder per day (``day=yyyyMMdd`` / ``day=error_bucket``); files roll at
    about ``roll_bytes`` (record count derived from the mean message size). A large day is
    written by several tasks."""
    mean = rows.agg(F.avg(F.length("value"))).first()[0] or 1.0
    per_file = max(1, int(roll_bytes // max(mean, 1.0)))
    (rows.select("msg_offset", "value", "day").hint("rebalance", F.col("day")).write.mode("append")
     .option("maxRecordsPerFile", per_file).partitionBy("day").parquet(path))


def read_day_range(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Archived messages of the inclusive day range; ``error_bucket`` is never read."""
    stored = spark.read.schema("msg_offset long, value string, day string").parquet(path)  # else days are read as numbers
    return (stored.where(F.col("day").between(first, last) & (F.col("day") != ERROR_BUCKET))
            .select("msg_offset", "day", "value"))


def select_day_range(rows: DataFrame, first: str, last: str) -> DataFrame:
    """The same selection over archive rows that are not stored yet."""
    return (rows.where(F.col("day").between(first, last) & (F.col("day") != ERROR_BUCKET))
            .select("msg_offset", "day", "value"))
