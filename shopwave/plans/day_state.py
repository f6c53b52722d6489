"""What is known of each device, session and user at the end of each day.

Whether a session starts, a user orders for the first time or comes back after a week depends on
all earlier days. This table answers it for every day on its own: one row per activity, key and
day on which the key was active, with the first day ever and the day before this one.

Days can be added as they come, from their own input and the rows of earlier days. Adding a day
again replaces it and corrects the later days of keys that are new on it or gone from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwave.plans import day_inputs, metrics
from shopwave.plans.day_inputs import between_days, read_days
from shopwave.session import shared_folder, stored

NEW_DEVICE, SESSION, LOGIN, ORDER, PAYMENT = "new_device", "session", "login", "order", "payment"
COLUMNS = "activity string, key string, first_day date, prev_day date"
STATE = "day_state"


def active_keys(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """``activity, key, day``: who did what on which day, from the landed inputs. Late rows count."""
    pages = read_days(spark, root, day_inputs.PAGES, first, last)
    sources = ((NEW_DEVICE, read_days(spark, root, day_inputs.NEW_DEVICES, first, last), "mid"), (SESSION, pages, "sid"),
               (LOGIN, metrics.login_rows(pages), "uid"), (ORDER, read_days(spark, root, day_inputs.LINES, first, last), "user_id"),
               (PAYMENT, read_days(spark, root, day_inputs.PAYMENTS, first, last), "user_id"))
    parts = [rows.select(F.lit(name).alias("activity"), F.col(key).alias("key"), "day") for name, rows, key in sources]
    return _union(parts).where("key is not null").distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_history(days: DataFrame) -> DataFrame:
    """Add ``first_day`` and ``prev_day`` to all active days of the given keys. A key has at most
    one row a day, so a busy key is no larger than the calendar."""
    by_key = Window.partitionBy("activity", "key")
    return days.select("activity", "key", "day", F.min("day").over(by_key).alias("first_day"), F.lag("day").over(by_key.orderBy("day")).alias("prev_day"))


def build(spark: SparkSession, root: str) -> None:
    """Write the state of all landed days at once."""
    day_inputs.write_by_day(with_history(active_keys(spark, root)), f"{root}/{STATE}")


def read_state(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    return between_days(spark.read.schema(f"{COLUMNS}, day date").parquet(f"{root}/{STATE}"), first, last)


def _replace_day(rows: DataFrame, root: str, day: dt.date) -> None:
    rows.drop("day").write.mode("overwrite").parquet(f"{root}/{STATE}/day={day}")


def add_day(spark: SparkSession, root: str, day: dt.date) -> None:
    """Add the landed ``day``, or replace it. Input of other days is not read."""
    today, keys = active_keys(spark, root, day, day), ["activity", "key"]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{STATE}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        _replace_day(with_history(today), root, day)
        return
    state, one_day = read_state(spark, root), dt.timedelta(days=1)
    earlier, later = between_days(state, None, day - one_day), between_days(state, day + one_day, None)
    before = earlier.join(today.select(keys), keys, "left_semi").groupBy(keys).agg(F.min("first_day").alias("first_day"), F.max("day").alias("prev_day"))
    rows = stored(today.join(before, keys, "left").select(*keys, "day", F.coalesce("first_day", "day").alias("first_day"), "prev_day"))

    was = between_days(state, day, day).select(keys)
    changed = stored(was.join(rows, keys, "left_anti").unionByName(rows.select(keys).join(was, keys, "left_anti")))
    moved = later.join(changed, keys, "left_semi")
    days = [r.day for r in moved.select("day").distinct().orderBy("day").collect()]
    if days:
        known = _union([part.select(*keys, "day") for part in (earlier.join(changed, keys, "left_semi"), rows.join(changed, keys, "left_semi"), moved)])
        kept = later.where(F.col("day").isin(days)).join(changed, keys, "left_anti")
        corrected = stored(kept.unionByName(with_history(known).where(F.col("day").isin(days))), partition_by=("day",))
    _replace_day(rows, root, day)
    for moved_day in days:
        _replace_day(between_days(corrected, moved_day, moved_day), root, moved_day)


def metric_day_state(spark: SparkSession, base: str) -> DataFrame:
    """Land the inputs of all days and return the state stored for them."""
    root = shared_folder(spark)
    day_inputs.land(spark, base, root)
    build(spark, root)
    return read_state(spark, root).select("activity", "key", "day", "first_day", "prev_day")
