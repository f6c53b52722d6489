"""Run stream jobs over whole topic tables, to check them or to fill a new table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwave.plans import dims
from shopwave.plans.facts import ORDER_DETAIL_COLUMNS
from shopwave.session import shared_folder
from shopwave.sources import topics
from shopwave.streaming import jobs, orders
from shopwave.streaming.sinks import read_upsert


def order_detail_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Order lines as the upsert table holds them after the last message of the binlog, with
    the ``version`` that each row has reached."""
    out = shared_folder(spark)
    topics.read_topic(spark, base, topics.SHOP_BINLOG).repartitionByRange("msg_offset").write.parquet(f"{out}/inbox")
    query = jobs.order_detail_upserts(spark, f"{out}/inbox", out, f"{out}/progress")
    query.awaitTermination()
    return read_upsert(spark, f"{out}/lines", ["id"]).select(*ORDER_DETAIL_COLUMNS, "version")


def payment_success_stream(spark: SparkSession, base: str) -> DataFrame:
    """Paid order lines as the joined streams of orders, lines and payments have them after the
    last message of the binlog."""
    out = shared_folder(spark)
    topics.read_topic(spark, base, topics.SHOP_BINLOG).repartitionByRange("msg_offset").write.parquet(f"{out}/inbox")
    orders.write_order_events(spark, f"{out}/inbox", f"{out}/events", f"{out}/progress").awaitTermination()
    return orders.current_payments(spark, f"{out}/events", dims.dictionary(spark, base))
