"""Identity groups: devices and users linked by appearing in the same log record, at any
number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.operators.components import connected_components
from shopwave.plans import logs


def link_edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ``mid:`` – ``uid:`` links of page and start records with a user."""
    records = logs.parsed_records(spark, base).where(
        (F.col("page").isNotNull() & F.col("start").isNull()) | F.col("start").isNotNull())
    uid = F.col("common.uid")
    return (records.where(uid.isNotNull() & (F.length(uid) > 0))
            .select(F.concat(F.lit("mid:"), F.col("common.mid")).alias("a"),
                    F.concat(F.lit("uid:"), uid).alias("b"))
            .distinct())


def device_user_components(spark: SparkSession, base: str) -> DataFrame:
    comps = connected_components(link_edges(spark, base))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select("node", "component", "size")
