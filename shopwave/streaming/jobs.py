"""Structured Streaming forms of the warehouse jobs.

Every job reads a topic stream, applies the same operators as the batch jobs, and
writes through a checkpointed sink, so a stopped job resumes from its last committed
micro-batch without loss or duplicates:

* ``land_changes``: canonical changes into a parquet table partitioned by source topic
  and table (the file sink's commit log makes it exactly-once);
* ``split_log``: the five log record kinds with the repaired new-visitor flag, using a
  keyed state of each device's first new day (``applyInPandasWithState``), and dead
  letters to their own table;
* ``page_view_windows``: an event-time tumbling-window aggregate with a watermark,
  written once per window after it closes (append mode);
* ``dim_sync``: per micro-batch, rules are re-read and each batch's latest cell events
  are stored by batch id; current dimensions merge all stored events, so a retried
  batch overwrites its own events and nothing is applied twice;
* ``order_detail_upserts``: order lines as an idempotent upsert table, recomputing only
  the lines a batch touches from a keyed change history;
* ``sku_order_windows``: windows aggregated first, emitted once closed, then named from
  the current dimension rows inside ``foreachBatch``.

Stream and batch agree when each key's records arrive in event-time order; a stream
cannot revise what it already emitted (a device's new day is the first one seen).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from shopwave.functions.json_text import is_json_object
from shopwave.functions.shoptime import shop_day_of_ms
from shopwave.operators import merge as merge_ops
from shopwave.operators import rules as rule_ops
from shopwave.plans import dims, logs
from shopwave.sources import applog, cdc, topics
from shopwave.streaming.sources import drop_redeliveries, read_topic_files


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")


# ---------------------------------------------------------------- change landing

def land_changes(spark: SparkSession, source: str, folder: str, out: str, checkpoint: str,
                 once: bool = True) -> StreamingQuery:
    """Canonical changes of one topic, appended to ``out`` partitioned by source and table."""
    messages = drop_redeliveries(read_topic_files(spark, folder))
    parse = cdc.from_maxwell if source in (topics.SHOP_SNAPSHOT, topics.SHOP_BINLOG) else cdc.from_debezium
    changes = parse(messages, source)
    writer = (changes.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).partitionBy("source", "tbl").outputMode("append"))
    return _trigger(writer, once).start()


# ---------------------------------------------------------------- log split

SPLIT_SCHEMA = ("kind string, msg_offset bigint, pos int, mid string, sid string, uid string, "
                "page_id string, is_new string, ts bigint")


def _repair_group(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Repair the new-visitor flag of one device's rows, remembering its new day."""
    new_day = state.get[0] if state.exists else None
    for frame in frames:
        frame = frame.sort_values(["ts", "msg_offset", "kind", "pos"])
        days = (frame["ts"] + 8 * 3_600_000) // 86_400_000
        repaired = []
        for raw, day in zip(frame["is_new"], days):
            if raw == "1":
                if new_day is None:
                    new_day = int(day)
                repaired.append("1" if int(day) == new_day else "0")
            else:
                repaired.append(raw)
        frame = frame.assign(is_new=repaired)
        yield frame
    if new_day is not None:
        state.update((new_day,))


def split_log(spark: SparkSession, folder: str, out: str, checkpoint: str, once: bool = True) -> list[StreamingQuery]:
    """Split the app log stream into record kinds (partitioned by ``kind``) and dead letters."""
    raw = read_topic_files(spark, folder)
    dead = (raw.where(F.col("value").isNotNull() & ~is_json_object(F.col("value")))
            .select("msg_offset", "msg_partition", "broker_time", "value"))
    dead_q = _trigger(dead.writeStream.format("parquet").option("path", os.path.join(out, "dead_letters"))
                      .option("checkpointLocation", os.path.join(checkpoint, "dead_letters")), once).start()
    records = applog.valid_records(applog.parse_records(drop_redeliveries(raw)))
    split = logs.split_log(records.withColumn("is_new", F.col("common.is_new")))
    repaired = split.groupBy("mid").applyInPandasWithState(
        _repair_group, outputStructType=SPLIT_SCHEMA, stateStructType="new_day long",
        outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)
    split_q = _trigger(repaired.writeStream.format("parquet").option("path", os.path.join(out, "records"))
                       .option("checkpointLocation", os.path.join(checkpoint, "records"))
                       .partitionBy("kind"), once).start()
    return [dead_q, split_q]


# ---------------------------------------------------------------- windows

def page_view_windows(spark: SparkSession, folder: str, out: str, checkpoint: str, size: str = "5 seconds",
                      delay: str = "5 seconds", once: bool = True) -> StreamingQuery:
    """Page views and time on page per tumbling window and (vc, ch, ar), written once
    per window when the watermark passes its end; late rows are dropped by Spark."""
    raw = read_topic_files(spark, folder).where(F.col("value").isNotNull())
    records = applog.valid_records(applog.parse_records(raw.withColumn("_value", F.col("value"))))
    # One watermark (event time) serves both the window and redelivery removal.
    pages = (records.where(F.col("page").isNotNull() & F.col("start").isNull())
             .select(F.timestamp_millis("ts").alias("et"), F.col("common.vc").alias("vc"),
                     F.col("common.ch").alias("ch"), F.col("common.ar").alias("ar"),
                     F.coalesce(F.col("page.during_time"), F.lit(0)).alias("during_time"), "_value")
             .withWatermark("et", delay).dropDuplicatesWithinWatermark(["_value"]))
    agg = (pages.groupBy(F.window("et", size), "vc", "ch", "ar")
           .agg(F.count(F.lit(1)).alias("pv_ct"), F.sum("during_time").alias("dur_sum"))
           .select(F.col("window.start").alias("stt"), F.col("window.end").alias("edt"),
                   shop_day_of_ms(F.unix_millis(F.col("window.start"))).alias("cur_date"),
                   "vc", "ch", "ar", "pv_ct", "dur_sum"))
    writer = (agg.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _trigger(writer, once).start()


# ---------------------------------------------------------------- dimensions

def dim_sync(spark: SparkSession, change_folders: dict[str, str], rules_base: str, store: str,
             checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep dimensions current from the shop's change stream.

    ``change_folders`` maps a Maxwell-style topic name (initial load, binlog) to its
    folder; ``rules_base`` holds the rule topic, re-read every micro-batch so rule edits
    apply to later changes. Each batch's latest cell events go to
    ``store/events/batch=<id>`` (overwritten if the batch is retried).
    """
    streams = []
    for source, folder in change_folders.items():
        streams.append(cdc.from_maxwell(drop_redeliveries(read_topic_files(spark, folder)), source))
    changes = streams[0]
    for s in streams[1:]:
        changes = changes.unionByName(s)
    changes = changes.where((F.col("db") == "shop") & F.col("op").isin(*dims.DATA_OPS) & F.col("data").isNotNull())

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        versions = rule_ops.rule_versions(cdc.from_debezium(
            topics.read_first_deliveries(batch.sparkSession, rules_base, topics.CONFIG_CHANGES),
            topics.CONFIG_CHANGES))
        routed = dims.routed_dim_changes(batch, versions)
        events = merge_ops.cell_events(routed, ["sink_table", "row_key"], cdc.order_key(), F.col("cells"),
                                       F.col("op") == "delete")
        events.write.mode("overwrite").parquet(os.path.join(store, "events", f"batch={batch_id}"))

    writer = changes.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def current_dimensions(spark: SparkSession, store: str) -> DataFrame:
    """Current dimension rows from all stored cell events."""
    events = spark.read.parquet(os.path.join(store, "events"))
    return merge_ops.rows_from_events(events.drop("batch"), ["sink_table", "row_key"])


# ---------------------------------------------------------------- keyed facts

ORDER_LINE_TABLES = ("order_detail", "order_info", "order_detail_activity", "order_detail_coupon")


def order_detail_upserts(spark: SparkSession, folder: str, out: str, checkpoint: str,
                         once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Order lines as an upsert table keyed by line id, fed by the binlog stream.

    Every micro-batch appends its order, line, activity and coupon inserts to a change
    history partitioned by table, then recomputes only the lines the batch touches:
    new lines, lines of newly arrived orders, and lines with newly arrived activities or
    coupons. Their inputs are read from the history by key (semi-joins), so a line whose
    order came earlier, or later, still joins it with no time bound. A redelivered message
    counts once however late it comes: the history knows the digest of every message. Lines
    are written idempotently by batch id; readers take each id's latest version
    (``sinks.read_upsert``).
    """
    from shopwave.plans import facts
    from shopwave.streaming.sinks import write_batch

    changes_path = os.path.join(out, "changes")
    lines_path = os.path.join(out, "lines")
    messages = read_topic_files(spark, folder, files_per_batch).where(F.col("value").isNotNull())
    stream = cdc.from_maxwell(messages.withColumn("_digest", F.sha2("value", 256)), topics.SHOP_BINLOG)
    relevant = stream.where((F.col("db") == "shop") & (F.col("op") == "insert")
                            & F.col("tbl").isin(*ORDER_LINE_TABLES))

    stored_schema = StructType([*relevant.schema.fields, StructField("batch", LongType())])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes_path, batch_id, partition_by=("tbl",))
        history = batch.sparkSession.read.schema(stored_schema).parquet(changes_path).where(F.col("batch") <= batch_id)
        batch = history.where(F.col("batch") == batch_id)
        d = F.col("data")
        key = F.col("k")
        new_orders = batch.where(F.col("tbl") == "order_info").select(d["id"].alias("k"))
        new_lines = batch.where(F.col("tbl") == "order_detail").select(d["id"].alias("k"))
        new_extras = batch.where(F.col("tbl").isin("order_detail_activity", "order_detail_coupon")).select(
            d["order_detail_id"].alias("k"))
        details = history.where(F.col("tbl") == "order_detail")
        touched = (details.join(new_orders.distinct(), d["order_id"] == key, "left_semi")
                   .unionByName(details.join(new_lines.unionByName(new_extras).distinct(), d["id"] == key,
                                             "left_semi")))
        touched_ids = touched.select(d["id"].alias("k")).distinct()
        touched_orders = touched.select(d["order_id"].alias("k")).distinct()
        scope = (touched
                 .unionByName(history.where(F.col("tbl") == "order_info")
                              .join(touched_orders, d["id"] == key, "left_semi"))
                 .unionByName(history.where(F.col("tbl").isin("order_detail_activity", "order_detail_coupon"))
                              .join(touched_ids, d["order_detail_id"] == key, "left_semi")))
        columns = [c for c in scope.columns if c not in ("_digest", "batch")]
        once_each = (scope.groupBy("_digest").agg(F.min_by(F.struct(*columns), "msg_offset").alias("row")).select("row.*"))
        write_batch(facts.order_detail_rows(once_each), lines_path, batch_id)

    writer = relevant.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


# ---------------------------------------------------------------- windows with names

LINE_SCHEMA = ("id string, order_id string, sku_id string, user_id string, province_id string, "
               "order_price decimal(16,2), sku_num bigint, split_total_amount decimal(16,2), "
               "split_activity_amount decimal(16,2), split_coupon_amount decimal(16,2), ts bigint")


def sku_order_windows(spark: SparkSession, lines_folder: str, dims_store: str, out: str, checkpoint: str,
                      size: str = "10 seconds", delay: str = "10 seconds", once: bool = True) -> StreamingQuery:
    """Order amounts per sku and ten-second window from a stream of order lines.

    Windows are aggregated first and emitted once, when the watermark passes their end;
    only then does each micro-batch look up product names in the current dimension
    rows (``current_dimensions`` of ``dims_store``), and write idempotently by batch id.
    """
    from shopwave.plans.metrics import SKU_PRODUCT_COLUMNS
    from shopwave.streaming.sinks import write_batch

    lines = spark.readStream.schema(LINE_SCHEMA).parquet(lines_folder)
    money = "decimal(16,2)"
    zero = F.lit(0).cast(money)
    windows = (lines.withColumn("et", F.timestamp_seconds("ts")).withWatermark("et", delay)
               .dropDuplicatesWithinWatermark(["id"])
               .groupBy(F.window("et", size), "sku_id")
               .agg(F.sum(F.col("order_price") * F.col("sku_num")).cast(money).alias("original_amount"),
                    F.sum(F.coalesce("split_activity_amount", zero)).cast(money).alias("activity_reduce_amount"),
                    F.sum(F.coalesce("split_coupon_amount", zero)).cast(money).alias("coupon_reduce_amount"),
                    F.sum("split_total_amount").cast(money).alias("order_amount")))

    def name_and_write(batch: DataFrame, batch_id: int) -> None:
        product = dims.flatten_products(current_dimensions(batch.sparkSession, dims_store), materialize=False).select(
            "sku_id", "sku_name", "spu_id", "spu_name", F.col("tm_id").alias("trademark_id"),
            F.col("tm_name").alias("trademark_name"), "category1_id", "category1_name", "category2_id",
            "category2_name", "category3_id", "category3_name")
        named = batch.join(product, "sku_id", "left").select(
            F.col("window.start").alias("stt"), F.col("window.end").alias("edt"),
            shop_day_of_ms(F.unix_millis(F.col("window.start"))).alias("cur_date"), "sku_id",
            *SKU_PRODUCT_COLUMNS, "original_amount", "activity_reduce_amount", "coupon_reduce_amount",
            "order_amount")
        write_batch(named, out, batch_id)

    writer = (windows.writeStream.outputMode("append").foreachBatch(name_and_write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()
