"""Cheap approximate summaries over the whole log and order feed.

Sketch aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are partial aggregations: each task keeps a small fixed-size sketch per group and only
sketches cross the shuffle, so a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwave.functions.money import to_money
from shopwave.functions.shoptime import shop_day_of_ms
from shopwave.plans import facts, keywords, logs, metrics

UV_RELATIVE_SD = 0.01          # HLL++ relative standard deviation (error bound 5%)
QUANTILE_ACCURACY = 10_000     # rank error about 1 / accuracy of the group size
TOP_K = 10


def approx_daily_uv(spark: SparkSession, base: str) -> DataFrame:
    pages = logs.page_log(spark, base)
    return (pages.groupBy(shop_day_of_ms(F.col("ts")).alias("cur_date"), "ch")
            .agg(F.approx_count_distinct("mid", UV_RELATIVE_SD).cast("double").alias("uv_estimate")))


def approx_keyword_topk(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """The top keywords per day. Counts per (day, phrase) are combined before phrases are
    split; the per-day ranking then runs over one row per distinct keyword of the day."""
    rows = metrics.search_rows(logs.page_log(spark, base))
    per_phrase = (rows.groupBy(shop_day_of_ms(F.col("ts")).alias("cur_date"), F.col("item").alias("phrase"))
                  .agg(F.count(F.lit(1)).alias("n")))
    tokens = keywords.phrase_keywords(per_phrase.select("phrase"), keywords.word_list(spark, base))
    counts = (per_phrase.join(tokens, "phrase", "inner").groupBy("cur_date", "keyword")
              .agg(F.sum("n").alias("c")))
    w = Window.partitionBy("cur_date").orderBy(F.col("c").desc(), F.col("keyword"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("cur_date", F.col("rank").cast("int").alias("rank"), "keyword",
                    F.col("c").cast("double").alias("count_estimate")))


def approx_order_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    d = facts.d
    orders = facts.table_changes(facts.binlog(spark, base), "order_info", "insert").select(
        shop_day_of_ms(F.col("ts_raw") * F.lit(1000)).alias("cur_date"), d("province_id").alias("province_id"),
        to_money(d("total_amount")).alias("total_amount"))
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (orders.groupBy("cur_date", "province_id")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("cur_date", "province_id", "orders",
                    *[F.col("q")[i].cast("decimal(16,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_page_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    pages = logs.page_log(spark, base).where(F.col("during_time").isNotNull())
    q = F.percentile_approx("during_time", [0.5, 0.95], QUANTILE_ACCURACY)
    return (pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("views"), q.alias("q"))
            .select("page_id", "views", F.col("q")[0].cast("long").alias("p50_ms"),
                    F.col("q")[1].cast("long").alias("p95_ms")))
