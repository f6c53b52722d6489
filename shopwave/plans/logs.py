"""App log jobs: parse, quarantine, repair and split the behaviour log.

Each job starts from the raw ``app_log`` topic. A redelivered value counts once; values
that are not JSON objects are dead letters; a record needs ``common``, ``ts`` and a
non-empty ``common.mid``. The client's new-visitor flag is repaired so that a device is
new on one shop-zone day only. Valid records split into start, page, error, display and
action tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwave.functions.shoptime import shop_day_of_ms
from shopwave.operators.joins import looked_up
from shopwave.operators.lateness import flag_late
from shopwave.operators.shard import shard_of
from shopwave.sources import applog, topics

PAGE_WINDOW_MS = 5_000
PAGE_DELAY_MS = 5_000


def parsed_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed records of first-delivered app log messages that pass validation."""
    messages = topics.read_first_deliveries(spark, base, topics.APP_LOG)
    return applog.valid_records(applog.parse_records(messages))


def parse_app_log(spark: SparkSession, base: str) -> DataFrame:
    return parsed_records(spark, base).select(*applog.RECORD_COLUMNS)


def log_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery whose non-null value is not a JSON object, value unchanged."""
    return topics.dead_letters(topics.read_topic(spark, base, topics.APP_LOG)).select(
        "msg_offset", "msg_partition", "broker_time", "value")


def with_repaired_is_new(records: DataFrame) -> DataFrame:
    """Add ``is_new_raw`` and the repaired ``is_new``.

    A device's new day is the earliest shop-zone day on which it reported ``'1'``; a
    ``'1'`` on any other day becomes ``'0'``; other values pass unchanged. Only devices that
    reported ``'1'`` on several days need a look-up of their new day; a hot device's rows are
    not sorted for it.
    """
    day = shop_day_of_ms(F.col("ts"))
    rows = (records.withColumn("_day", day).withColumn("is_new_raw", F.col("common.is_new"))
            .withColumn("_mid", F.col("common.mid")))
    new_day = (rows.where(F.col("is_new_raw") == "1")
               .groupBy("_mid")
               .agg(F.min("_day").alias("_new_day"), F.max("_day").alias("_last_day"))
               .where(F.col("_new_day") < F.col("_last_day")).drop("_last_day"))
    joined = rows.join(looked_up(new_day), "_mid", "left")
    repaired = (F.when((F.col("is_new_raw") == "1") & (F.col("_day") > F.col("_new_day")), F.lit("0"))
                .otherwise(F.col("is_new_raw")))
    return joined.withColumn("is_new", repaired).drop("_mid", "_new_day", "_day")


def repaired_records(spark: SparkSession, base: str) -> DataFrame:
    return with_repaired_is_new(parsed_records(spark, base))


def repair_is_new(spark: SparkSession, base: str) -> DataFrame:
    return repaired_records(spark, base).select(
        "msg_offset", F.col("common.mid").alias("mid"), "ts", "is_new_raw", "is_new")


def flat_pages(records: DataFrame, *arrays: str) -> DataFrame:
    """Flattened page records (page present, no start) with internal columns kept, and the
    named ``arrays`` of displays or actions."""
    c = F.col
    return records.where(c("page").isNotNull() & c("start").isNull()).select(
        "msg_offset", "msg_partition",
        c("common.mid").alias("mid"), c("common.sid").alias("sid"), c("common.uid").alias("uid"),
        c("common.ar").alias("ar"), c("common.ch").alias("ch"), c("common.vc").alias("vc"),
        c("common.ba").alias("ba"), c("common.md").alias("md"), c("common.os").alias("os"),
        "is_new",
        c("page.page_id").alias("page_id"), c("page.last_page_id").alias("last_page_id"),
        c("page.item").alias("item"), c("page.item_type").alias("item_type"),
        c("page.during_time").alias("during_time"), "ts", *arrays)


def page_stream_rows(records: DataFrame) -> DataFrame:
    """Page records of a stream, with the new-visitor flag as sent and the message digest."""
    flat = records.where(F.col("page").isNotNull() & F.col("start").isNull())
    return flat.select(*[F.col(f"common.{c}").alias(c) for c in ("mid", "sid", "uid", "ar", "ch", "vc", "is_new")],
                       F.col("page.page_id").alias("page_id"), F.col("page.last_page_id").alias("last_page_id"),
                       F.col("page.during_time").alias("during_time"), "ts", "_digest")


PAGE_LOG_COLUMNS = ("msg_offset", "mid", "sid", "uid", "ar", "ch", "vc", "ba", "md", "os", "is_new",
                    "page_id", "last_page_id", "item", "item_type", "during_time", "ts")


def page_rows(spark: SparkSession, base: str) -> DataFrame:
    """Page records with ``msg_partition`` (for event-time jobs), without the arrays."""
    return flat_pages(repaired_records(spark, base))


def page_log(spark: SparkSession, base: str) -> DataFrame:
    return page_rows(spark, base).select(*PAGE_LOG_COLUMNS)


def start_rows(records: DataFrame) -> DataFrame:
    c = F.col
    return records.where(c("start").isNotNull()).select(
        "msg_offset", "msg_partition", c("common.mid").alias("mid"), c("common.sid").alias("sid"),
        c("common.uid").alias("uid"), c("common.ar").alias("ar"), c("common.ch").alias("ch"),
        c("common.vc").alias("vc"), "is_new", "start", "ts")


def start_log(spark: SparkSession, base: str) -> DataFrame:
    return start_rows(repaired_records(spark, base)).drop("msg_partition")


def err_rows(records: DataFrame) -> DataFrame:
    c = F.col
    return records.where(c("err").isNotNull()).select(
        "msg_offset", c("common.mid").alias("mid"), c("common.uid").alias("uid"),
        c("common.vc").alias("vc"), c("page.page_id").alias("page_id"),
        c("start").isNotNull().alias("has_start"),
        c("err")["error_code"].alias("error_code"), c("err")["msg"].alias("msg"), "ts")


def err_log(spark: SparkSession, base: str) -> DataFrame:
    return err_rows(parsed_records(spark, base))


def display_rows(pages: DataFrame) -> DataFrame:
    return (pages.select("msg_offset", "mid", "sid", "uid", "is_new", "page_id", "last_page_id", "ts",
                         F.posexplode("displays").alias("pos", "d"))
            .select("msg_offset", F.col("pos").cast("int").alias("pos"), "mid", "sid", "uid", "is_new",
                    "page_id", "last_page_id",
                    F.col("d")["item"].alias("item"), F.col("d")["item_type"].alias("item_type"),
                    F.col("d")["pos_id"].alias("pos_id"), F.col("d")["pos_seq"].alias("pos_seq"), "ts"))


def display_log(spark: SparkSession, base: str) -> DataFrame:
    return display_rows(flat_pages(repaired_records(spark, base), "displays"))


def pages_with_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Page records with their ``displays`` and ``actions``, the new-visitor flag as sent."""
    return flat_pages(parsed_records(spark, base).withColumn("is_new", F.col("common.is_new")), "displays", "actions")


def action_rows(pages: DataFrame) -> DataFrame:
    return (pages.select("msg_offset", "mid", "sid", "uid", "page_id", "ts",
                         F.posexplode("actions").alias("pos", "a"))
            .select("msg_offset", F.col("pos").cast("int").alias("pos"), "mid", "sid", "uid", "page_id",
                    F.col("a")["action_id"].alias("action_id"), F.col("a")["item"].alias("item"),
                    F.col("a")["item_type"].alias("item_type"), "ts",
                    F.expr("try_cast(a['ts'] as bigint)").alias("action_ts")))


def action_log(spark: SparkSession, base: str) -> DataFrame:
    return action_rows(pages_with_arrays(spark, base))


def log_tables(records: DataFrame, repaired: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five log tables, by name, cut from valid records. Store the records first. ``repaired``
    are the same records with their flag repaired, if the caller has them."""
    repaired = with_repaired_is_new(records) if repaired is None else repaired
    pages, sent = flat_pages(repaired, "displays"), flat_pages(records.withColumn("is_new", F.col("common.is_new")), "actions")
    return {"page_log": pages.select(*PAGE_LOG_COLUMNS), "start_log": start_rows(repaired).drop("msg_partition"),
            "err_log": err_rows(records), "display_log": display_rows(pages), "action_log": action_rows(sent)}


def split_log(records: DataFrame) -> DataFrame:
    """All five record kinds as one table: ``kind, msg_offset, pos, mid, sid, uid,
    page_id, is_new, ts`` (``pos`` is the array index of displays and actions, else -1).
    """
    c = F.col
    base = records.select(
        "msg_offset", c("common.mid").alias("mid"), c("common.sid").alias("sid"),
        c("common.uid").alias("uid"), c("page.page_id").alias("page_id"), "is_new", "ts",
        c("err").isNotNull().alias("has_err"), c("start").isNotNull().alias("has_start"),
        c("page").isNotNull().alias("has_page"),
        F.coalesce(F.size("displays"), F.lit(-1)).alias("n_disp"),
        F.coalesce(F.size("actions"), F.lit(-1)).alias("n_act"))
    # One generator call per record emits all its rows: (kind, pos) pairs.
    err = F.when(c("has_err"), F.array(F.struct(F.lit("err").alias("kind"), F.lit(-1).alias("pos"))))
    start = F.when(c("has_start"), F.array(F.struct(F.lit("start").alias("kind"), F.lit(-1).alias("pos"))))
    as_page = ~c("has_start") & c("has_page")
    page = F.when(as_page, F.array(F.struct(F.lit("page").alias("kind"), F.lit(-1).alias("pos"))))
    disp = F.when(as_page & (c("n_disp") > 0), F.transform(
        F.sequence(F.lit(0), c("n_disp") - 1), lambda i: F.struct(F.lit("display").alias("kind"), i.alias("pos"))))
    act = F.when(as_page & (c("n_act") > 0), F.transform(
        F.sequence(F.lit(0), c("n_act") - 1), lambda i: F.struct(F.lit("action").alias("kind"), i.alias("pos"))))
    empty = F.array().cast("array<struct<kind:string,pos:int>>")
    kinds = F.concat(*[F.coalesce(x, empty) for x in (err, start, page, disp, act)])
    return (base.select("*", F.explode(kinds).alias("k"))
            .select(F.col("k.kind").alias("kind"), "msg_offset", F.col("k.pos").cast("int").alias("pos"),
                    "mid", "sid", "uid", "page_id", "is_new", "ts"))


def log_split(spark: SparkSession, base: str) -> DataFrame:
    return split_log(repaired_records(spark, base))


def late_log_rows(spark: SparkSession, base: str) -> DataFrame:
    """Page records a 5 s window with a 5 s watermark delay drops as late."""
    rows = page_rows(spark, base).withColumn("ts_ms", F.col("ts"))
    flagged = flag_late(rows, PAGE_WINDOW_MS, PAGE_DELAY_MS)
    return flagged.where("is_late").select(
        "msg_offset", "mid", "page_id", "ts",
        F.timestamp_millis("window_end_ms").alias("window_end"),
        F.timestamp_millis("watermark_ms").alias("watermark"),
        (F.col("max_before") - F.col("ts")).alias("lag_ms"))


def hash_shard_layout(spark: SparkSession, base: str, n: int = 128,
                      hot_keys: dict[str, str] | None = None) -> DataFrame:
    """Stable shard of each page record's device; hot devices get their own shard."""
    hot = {"mid_42": "9001"} if hot_keys is None else hot_keys
    return page_rows(spark, base).select("msg_offset", "mid", shard_of(F.col("mid"), n, hot).alias("shard"))


def write_sharded(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows partitioned by shard: one folder per shard, hot keys isolated. A large
    shard is written by several tasks."""
    rows.hint("rebalance", F.col("shard")).write.mode(mode).partitionBy("shard").parquet(path)


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per session id from its page and start records (all aggregations)."""
    records = parsed_records(spark, base)
    c = F.col
    rows = records.where(c("common.sid").isNotNull() & (c("start").isNotNull() | c("page").isNotNull())).select(
        c("common.sid").alias("sid"), c("common.mid").alias("mid"), c("common.uid").alias("uid"),
        "ts", "msg_offset",
        c("start").isNotNull().alias("is_start"),
        (c("start").isNull() & c("page").isNotNull()).alias("is_page"),
        c("page.page_id").alias("page_id"), c("page.during_time").alias("during_time"))
    order = F.struct("ts", "msg_offset")
    agg = rows.groupBy("sid").agg(
        F.min_by("mid", order).alias("mid"),
        F.min_by("uid", F.when(c("uid").isNotNull(), order)).alias("uid"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.max(c("is_start").cast("int")).alias("_has_start"),
        F.min_by("page_id", F.when(c("is_page"), order)).alias("entry_page"),
        F.sum(c("is_page").cast("long")).alias("page_views"),
        F.sum(F.when(c("is_page"), F.coalesce(c("during_time"), F.lit(0)))).alias("_dur"))
    return agg.select("sid", "mid", "uid", "start_ts", "end_ts",
                      (c("_has_start") == 1).alias("has_start"), "entry_page", "page_views",
                      F.coalesce(c("_dur"), F.lit(0)).cast("long").alias("dur_sum"),
                      (c("page_views") == 1).alias("bounce"))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Daily moves between pages with each move's share of the page's departures."""
    pages = page_log(spark, base).where(F.col("last_page_id").isNotNull())
    moves = (pages.groupBy(shop_day_of_ms(F.col("ts")).alias("cur_date"),
                           F.col("last_page_id").alias("from_page"), F.col("page_id").alias("to_page"))
             .agg(F.count(F.lit(1)).alias("moves"), F.countDistinct("mid").alias("devices")))
    total = F.sum("moves").over(Window.partitionBy("cur_date", "from_page"))
    return moves.select("cur_date", "from_page", "to_page", "moves", "devices",
                        (F.col("moves") / total).cast("double").alias("share"))
