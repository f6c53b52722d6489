"""Window metrics as streams: each window is written once, after the watermark passed its end.

Each function turns a stream of pages, changes or fact rows into a stream of closed windows;
``write_windows`` appends them to a table. "Unique" counts credit a key's first row of the day,
as far as it has arrived. The stream remembers a key's days for ever, so a restart or a long
absence changes nothing. Flags are set on all rows; only then are late rows left out, by the
rule of the batch metrics.

For rows that arrive in the order of their event times the windows equal those of
``shopwave.plans.metrics``. Rows may carry two more columns: ``msg_offset`` sets the order in
which a micro-batch's rows are judged (otherwise their event time does), and rows marked
``is_late`` are left out of the windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, StructType

from shopwave.functions.shoptime import shop_day_of_ms
from shopwave.plans import changes as change_plans
from shopwave.plans import facts, logs
from shopwave.plans.metrics import RETURN_GAP_DAYS, search_rows, sku_amounts, with_brand_and_category
from shopwave.sources import applog, cdc, topics
from shopwave.streaming.sinks import write_batch
from shopwave.streaming.sources import read_topic_files

SIZE = DELAY = "5 seconds"
LARGE = "10 seconds"
MONEY = "decimal(16,2)"


def _timed(rows: DataFrame, ts_ms: Column) -> DataFrame:
    return rows.withColumn("ts_ms", ts_ms).withColumn("day", F.unix_date(shop_day_of_ms(ts_ms)))


def page_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Page views of the app log, each message once, the new-visitor flag as sent."""
    raw = read_topic_files(spark, folder).where(F.col("value").isNotNull())
    records = applog.valid_records(applog.parse_records(raw.withColumn("_digest", F.sha2("value", 256))))
    return _timed(logs.page_stream_rows(records), F.col("ts")).dropDuplicates(["_digest"])


def cart_add_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Cart additions of the shop's change feed, each message once."""
    raw = read_topic_files(spark, folder).where(F.col("value").isNotNull())
    feed = cdc.from_maxwell(raw.withColumn("_digest", F.sha2("value", 256)), topics.SHOP_BINLOG)
    carts = facts.cart_add_rows(feed.where(F.col("db") == change_plans.SHOP_DB), "_digest")
    return _timed(carts, F.col("ts") * F.lit(1000)).dropDuplicates(["_digest"])


def fact_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows appended to a fact table with ``ts`` in seconds (order lines, payments)."""
    return _timed(spark.readStream.schema(schema).parquet(folder), F.col("ts") * F.lit(1000))


def _new_visitors(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A device is new on the day of its first arriving flag, which is remembered. Rows are held
    only in the micro-batch that brings this flag."""
    if not state.exists:
        frames = [pd.concat(frames)]
        state.update((int(frames[0].sort_values("msg_offset")["day"].iloc[0]),))
    for frame in frames:
        yield frame.assign(is_new=(frame["day"] == state.get[0]).map({True: "1", False: "0"}))


def repair_new_visitors(rows: DataFrame) -> DataFrame:
    """Correct the new-visitor flag of records with ``mid, is_new, day, msg_offset``: a device stays
    new on one day only. Only rows flagged as new pass through the state. Write the result to a table
    and stream on from there: Spark runs one such state per query."""
    new = F.coalesce(F.col("is_new") == "1", F.lit(False))
    repaired = rows.where(new).groupBy("mid").applyInPandasWithState(
        _new_visitors, outputStructType=StructType(rows.schema.fields[:]), stateStructType="new_day int", outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout)
    return rows.where(~new).unionByName(repaired)


def _new_days(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first row of each day that the key was not seen on before. Of a busy key only one
    row per day is held at a time."""
    first = pd.DataFrame()
    for frame in frames:
        order = "msg_offset" if "msg_offset" in frame else "ts_ms"
        first = pd.concat([first, frame]).sort_values(order, kind="stable").drop_duplicates("day")
    seen = set(state.get[0]) if state.exists else set()
    first = first[~first["day"].isin(seen)]
    gaps = []
    for day in map(int, first["day"]):
        gaps.append(min((day - d for d in seen if d < day), default=None))
        seen.add(day)
    state.update((sorted(seen),))
    yield first.assign(gap=pd.array(gaps, dtype="Int32"))


def first_of_day(rows: DataFrame, *keys: str) -> DataFrame:
    """A key's first row of each day, with ``gap``: the days since it was last seen (null if
    never)."""
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    schema = StructType(rows.schema.fields[:]).add("gap", IntegerType())
    return rows.where(known).groupBy(*keys).applyInPandasWithState(
        _new_days, outputStructType=schema, stateStructType="days array<int>", outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)


def _narrow(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns, the event time and what rows carry about their arrival."""
    return rows.select("ts_ms", *[c for c in ("msg_offset", "is_late") if c in rows.columns], *columns)


def _on_time(rows: DataFrame, delay: str) -> DataFrame:
    timed = rows.withColumn("et", F.timestamp_millis("ts_ms")).withWatermark("et", delay)
    return timed.where(~F.col("is_late")) if "is_late" in rows.columns else timed


def _windows(rows: DataFrame, counts: dict[str, Column], keys: tuple[str, ...] = (), size: str = SIZE, delay: str = DELAY) -> DataFrame:
    """Aggregate per closed window. The watermark follows the rows given here."""
    return _labelled(_on_time(rows, delay).groupBy(F.window("et", size), *keys).agg(*[c.alias(name) for name, c in counts.items()]), *keys, *counts)


def _labelled(windows: DataFrame, *columns: str) -> DataFrame:
    start = F.col("window.start")
    return windows.select(start.alias("stt"), F.col("window.end").alias("edt"),
                          shop_day_of_ms(F.unix_millis(start)).alias("cur_date"), *columns)


def traffic_windows(pages: DataFrame) -> DataFrame:
    """Visitors, sessions, page views and time on page by version, channel, province and flag."""
    keys = ("vc", "ch", "ar", "is_new")
    # A device counts once a day, a session once for ever, both by the same state.
    visits = F.array(F.struct(F.lit("uv_ct").alias("part"), F.col("mid").alias("id"), F.col("day").alias("day")),
                     F.struct(F.lit("sv_ct").alias("part"), F.col("sid").alias("id"), F.lit(0).alias("day")))
    firsts = first_of_day(_narrow(pages, *keys, F.inline(visits)), "part", "id")
    tagged = (_narrow(pages, *keys, "during_time", F.lit("pv_ct").alias("part"))
              .unionByName(_narrow(firsts, *keys, F.lit(None).cast("long").alias("during_time"), "part")))
    counts = {name: F.count_if(F.col("part") == name) for name in ("uv_ct", "sv_ct", "pv_ct")}
    return _windows(tagged, counts | {"dur_sum": F.coalesce(F.sum("during_time"), F.lit(0))}, keys)


def home_detail_windows(pages: DataFrame) -> DataFrame:
    """Daily-unique visitors of the home page and of product pages."""
    visits = _narrow(pages.where(F.col("page_id").isin("home", "good_detail")), "day", "mid", "page_id")
    return _windows(first_of_day(visits, "mid", "page_id"), {"home_uv_ct": F.count_if(F.col("page_id") == "home"),
                                                             "good_detail_uv_ct": F.count_if(F.col("page_id") == "good_detail")})


def login_windows(pages: DataFrame) -> DataFrame:
    """Daily-unique logged-in users, and those among them who were away for over a week."""
    logins = _narrow(pages.where(F.col("last_page_id").isNull() | (F.col("last_page_id") == "login")), "day", "uid")
    return _windows(first_of_day(logins, "uid"), {"back_ct": F.count_if(F.col("gap") > RETURN_GAP_DAYS), "uu_ct": F.count(F.lit(1))})


def cart_add_user_windows(carts: DataFrame) -> DataFrame:
    """Users making their first cart addition of the day."""
    return _windows(first_of_day(_narrow(carts, "day", "user_id"), "user_id"), {"cart_add_uu_ct": F.count(F.lit(1))})


def user_windows(rows: DataFrame, unique_name: str, new_name: str) -> DataFrame:
    """Daily-unique users of a fact (orders, payments) and those among them never seen before."""
    return _windows(first_of_day(_narrow(rows, "day", "user_id"), "user_id"),
                    {unique_name: F.count(F.lit(1)), new_name: F.count_if(F.col("gap").isNull())})


def province_windows(lines: DataFrame, size: str = SIZE, delay: str = DELAY) -> DataFrame:
    """Distinct orders and order amount per province. Lines are summed per order first, so
    that an order counts once."""
    orders = (_on_time(lines, delay).groupBy(F.window("et", size), "province_id", "order_id")
              .agg(F.sum("split_total_amount").alias("amount")))
    sums = (orders.groupBy(F.window(F.window_time("window"), size), "province_id")
            .agg(F.count("order_id").alias("order_count"), F.sum("amount").cast(MONEY).alias("order_amount")))
    return _labelled(sums, "province_id", "order_count", "order_amount")


def register_windows(users: DataFrame) -> DataFrame:
    """New users; ``ts_ms`` is when they registered."""
    return _windows(users, {"register_ct": F.count(F.lit(1))})


def phrase_windows(pages: DataFrame) -> DataFrame:
    """How often each phrase was searched. ``plans.metrics.keyword_counts`` splits the phrases of
    closed windows; give it to ``write_windows`` as ``finish``."""
    return _windows(search_rows(pages).withColumn("phrase", F.col("item")), {"n": F.count(F.lit(1))}, ("phrase",))


def sku_windows(lines: DataFrame, size: str = LARGE) -> DataFrame:
    """Amounts per sku, each line as it first arrives. ``streaming.orders`` follows revisions."""
    return _windows(lines, sku_amounts(), ("sku_id",), size, size)


def refund_windows(refunds: DataFrame, products: DataFrame, size: str = LARGE) -> DataFrame:
    """Refunded orders per user, brand and category; an order counts once."""
    keys = ("user_id", "trademark_id", "category3_id")
    orders = _on_time(with_brand_and_category(refunds, products), size).groupBy(F.window("et", size), *keys, "order_id").agg(F.count(F.lit(1)).alias("n"))
    counts = orders.groupBy(F.window(F.window_time("window"), size), *keys).agg(F.count("order_id").alias("refund_count"))
    return _labelled(counts, *keys, "refund_count")


def write_windows(windows: DataFrame, out: str, checkpoint: str, once: bool = True,
                  finish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Append closed windows (or the rows of any other stream) to the table at ``out``; a restart goes on where it stopped.
    ``finish`` is applied to the windows that close together, to add names for example. A retried
    micro-batch then replaces its own rows."""
    if finish:
        writer = windows.writeStream.foreachBatch(lambda batch, number: write_batch(finish(batch), out, number))
    else:
        writer = windows.writeStream.format("parquet").option("path", out)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")).start()
