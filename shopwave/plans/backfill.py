"""Backfill of the window metrics for a range of days.

A day is counted again from its own landed rows (``day_inputs``) and from what was known of its
keys (``day_state``); nothing of other days is opened. Its windows then replace those of the same
day in the summary tables, and other days stay as they are.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.operators.lateness import mark_late
from shopwave.operators.windows import window_start_col
from shopwave.plans import day_inputs, day_state, dims, keywords, metrics
from shopwave.plans.day_inputs import between_days
from shopwave.session import shared_folder, stored


class Lookups:
    """Names that the windows carry, read once for all metrics and days."""

    def __init__(self, spark: SparkSession, base: str, rows: DataFrame | None = None):
        """``rows`` are the current dimensions if they are at hand."""
        if rows is None:
            rows = dims.materialized_dimensions(spark, base, (*dims.PRODUCT_TABLES, "dim_base_province"))
        self.products = stored(dims.flatten_products(rows, materialize=False))
        self.provinces, self.words = dims.provinces_of(rows), keywords.word_list(spark, base)


def summarize(spark: SparkSession, root: str, names: Lookups, first: dt.date | None = None, last: dt.date | None = None) -> dict[str, DataFrame]:
    """Each metric's windows of the day range (None leaves a side open), from the inputs and
    the state stored under ``root``."""
    def rows(name: str, size_ms: int = metrics.SMALL_MS) -> DataFrame:
        landed = day_inputs.read_days(spark, root, name, first, last)
        return mark_late(landed, size_ms, size_ms).withColumn("w_ms", window_start_col("ts_ms", size_ms))

    def known(activity: str, key: str) -> DataFrame:
        state = day_state.read_state(spark, root, first, last).where(F.col("activity") == activity)
        return state.select(F.col("key").alias(key), "day", "first_day", "prev_day")

    def history(activity: str) -> metrics.History:
        return lambda firsts, key: firsts.join(known(activity, key), [key, "day"])

    new = known(day_state.NEW_DEVICE, "mid").where("first_day = day").select("mid", "day", F.lit("1").alias("new_today"))
    flag = F.when(F.col("is_new") == "1", F.coalesce("new_today", F.lit("0"))).otherwise(F.col("is_new"))
    pages = rows(day_inputs.PAGES).join(new, ["mid", "day"], "left").withColumn("is_new", flag)
    opening = pages.join(known(day_state.SESSION, "sid").where("first_day = day"), ["sid", "day"], "left_semi")
    return {
        "dws_traffic_source_keyword_page_view_window": metrics.keyword_windows(pages, names.words),
        "dws_traffic_vc_ch_ar_is_new_page_view_window": metrics.traffic_windows(pages, opening),
        "dws_traffic_home_detail_page_view_window": metrics.home_detail_windows(pages),
        "dws_user_user_login_window": metrics.login_windows(pages, history(day_state.LOGIN)),
        "dws_user_user_register_window": metrics.register_windows(rows(day_inputs.REGISTRATIONS)),
        "dws_trade_cart_add_uu_window": metrics.cart_add_windows(rows(day_inputs.CARTS)),
        "dws_trade_order_window": metrics.user_windows(rows(day_inputs.LINES), *metrics.ORDER_USERS, history(day_state.ORDER)),
        "dws_trade_payment_suc_window": metrics.user_windows(rows(day_inputs.PAYMENTS), *metrics.PAYMENT_USERS, history(day_state.PAYMENT)),
        "dws_trade_sku_order_window": metrics.sku_windows(rows(day_inputs.LINES, metrics.LARGE_MS), names.products),
        "dws_trade_province_order_window": metrics.province_windows(rows(day_inputs.LINES), names.provinces),
        "dws_trade_trademark_category_user_refund_window": metrics.refund_windows(rows(day_inputs.REFUNDS, metrics.LARGE_MS), names.products),
    }


def count_days(spark: SparkSession, base: str, first: dt.date | None = None, last: dt.date | None = None) -> dict[str, DataFrame]:
    """Land all inputs and count the given days again."""
    root = shared_folder(spark)
    dimensions = day_inputs.land(spark, base, root)
    day_state.build(spark, root)
    return summarize(spark, root, Lookups(spark, base, dimensions), first, last)


def replace_days(spark: SparkSession, summaries: dict[str, DataFrame] | str, out: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Write each metric's windows into ``out/<metric>``, replacing only the given days. A day
    that has no windows any more keeps an empty folder. Given a folder of raw tables instead of
    windows, the days are counted from these first."""
    if isinstance(summaries, str):
        summaries = count_days(spark, summaries, first, last)
    for name, windows in summaries.items():
        path = f"{out}/{name}"
        windows = stored(windows)
        (windows.hint("rebalance", F.col("cur_date")).write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("cur_date").parquet(path))
        table = between_days(spark.read.schema(windows.schema).parquet(path), first, last, "cur_date")
        emptied = table.select("cur_date").distinct().join(windows.select("cur_date").distinct(), "cur_date", "left_anti")
        for row in emptied.collect():
            windows.limit(0).drop("cur_date").write.mode("overwrite").parquet(f"{path}/cur_date={row.cur_date}")


def metric_backfill(spark: SparkSession, base: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Land all inputs, count the given days again and write them to the summary tables of a new
    folder. Returns the number of windows per metric and day."""
    out, summaries = shared_folder(spark), count_days(spark, base, first, last)
    replace_days(spark, summaries, out, first, last)
    parts = [spark.read.schema(rows.schema).parquet(f"{out}/{name}").groupBy("cur_date").agg(F.count(F.lit(1)).alias("windows"))
             .select(F.lit(name).alias("metric"), "cur_date", "windows") for name, rows in summaries.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
