"""Archive jobs for the raw app log: day folders and day-range reads for backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwave.session import shared_folder
from shopwave.sources import archive, topics

DEFAULT_FIRST_DAY = "20260305"
DEFAULT_LAST_DAY = "20260311"


def day_partitioned_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every app log delivery with its archive bucket (``day=yyyyMMdd`` or error)."""
    return archive.archive_rows(topics.read_topic(spark, base, topics.APP_LOG)).select(
        "msg_offset", "bucket", "value")


def archive_day_range(spark: SparkSession, base: str, first: str = DEFAULT_FIRST_DAY,
                      last: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Archive the app log and read an inclusive range of days (``yyyyMMdd`` bounds) from it.
    Only the folders of these days are opened."""
    path = f"{shared_folder(spark)}/app_log"
    archive_app_log(spark, base, path)
    return archive.read_day_range(spark, path, first, last)


def archive_app_log(spark: SparkSession, base: str, path: str) -> None:
    """Write the app log archive under ``path`` (one folder per day)."""
    archive.write_archive(archive.archive_rows(topics.read_topic(spark, base, topics.APP_LOG)), path)
