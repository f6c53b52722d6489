"""Streaming readers for raw message topics.

Topics arrive either from Kafka or as files dropped into a folder (one file per
delivery batch, the broker columns already laid out). Both give the same four columns
as the batch tables, so the same operators run on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, broker_time timestamp, value string"


def read_topic_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of parquet topic files as a stream (new files are new messages)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_topic_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of message values; tombstones keep a null value."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                      F.col("timestamp").alias("broker_time"), F.col("value").cast("string").alias("value"))


def drop_redeliveries(messages: DataFrame, horizon: str = "6 hours") -> DataFrame:
    """Drop repeated values within ``horizon`` of broker time (state is bounded by it).

    Batch jobs count a value once over the whole input; a stream must bound the state it
    keeps, so redeliveries later than the horizon pass through.
    """
    return (messages.where(F.col("value").isNotNull())
            .withWatermark("broker_time", horizon)
            .dropDuplicatesWithinWatermark(["value"]))
