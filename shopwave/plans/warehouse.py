"""Build the whole warehouse from the raw topics in one run.

Dimensions and rule-routed facts are written with one partition per destination table; the
other facts, the log tables and the window summaries have a folder each, and unreadable
messages go to quarantine. Every table is replaced as a whole, so a second run over the same
topics leaves the warehouse as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopwave.plans import changes, dims, facts, keywords, logs, metrics
from shopwave.plans.shop_changes import ShopChanges
from shopwave.session import drop_stored, shared_folder, stored

#: Each summary with the job that builds it alone.
SUMMARY_TABLES = {
    "keyword_window": metrics.keyword_window,
    "traffic_window": metrics.traffic_window,
    "home_detail_uv_window": metrics.home_detail_uv_window,
    "user_login_window": metrics.user_login_window,
    "user_register_window": metrics.user_register_window,
    "cart_add_uu_window": metrics.cart_add_uu_window,
    "order_user_window": metrics.order_user_window,
    "payment_user_window": metrics.payment_user_window,
    "sku_order_window": metrics.sku_order_window,
    "province_order_window": metrics.province_order_window,
    "brand_category_refund_window": metrics.brand_category_refund_window,
}

QUARANTINE = {"log_dead_letters": logs.log_dead_letters, "change_dead_letters": changes.change_dead_letters}


def _replace(rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` in place of whatever table is at ``path``; returns the table."""
    rows.write.option("partitionOverwriteMode", "static").mode("overwrite").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _replace_counted(rows: DataFrame, path: str) -> int:
    """Like ``_replace``; returns how many rows were written, without reading them again."""
    written = Observation()
    _replace(rows.observe(written, F.count(F.lit(1)).alias("row_count")), path)
    return written.get["row_count"]


def _fact_tables(shop: ShopChanges, lines: DataFrame, payments: DataFrame, refunds: DataFrame) -> dict[str, DataFrame]:
    dic = dims.dictionary_of(shop.dimensions)
    comments = facts.table_changes(shop.binlog, "comment_info", "insert")
    return {
        "comment_facts": facts.comment_rows(comments, dic, facts.d("create_time")),
        "cart_add_facts": facts.cart_add_rows(shop.binlog).select(*facts.CART_COLUMNS),
        "order_detail_facts": lines.select(*facts.ORDER_DETAIL_COLUMNS),
        "order_cancel_facts": facts.order_cancel_rows(shop.binlog, lines).select(*facts.ORDER_CANCEL_COLUMNS),
        "payment_success_facts": payments.select(*facts.PAYMENT_COLUMNS),
        "order_refund_facts": refunds.select(*facts.ORDER_REFUND_COLUMNS),
        "refund_payment_facts": facts.refund_payment_rows(shop.binlog, dic).select(*facts.REFUND_PAYMENT_COLUMNS),
    }


def _summary_tables(spark: SparkSession, base: str, repaired: DataFrame, shop: ShopChanges, lines: DataFrame,
                    payments: DataFrame, refunds: DataFrame) -> dict[str, DataFrame]:
    """The window summaries. Pages and order lines feed several, so their arrivals are kept."""
    small, large = metrics.SMALL_MS, metrics.LARGE_MS
    pages = stored(metrics.in_windows(metrics.with_arrivals(logs.flat_pages(repaired), F.col("ts")), small, small))
    ordered = stored(metrics.with_arrivals(lines, F.col("ts") * F.lit(1000)))
    refunded = metrics.with_arrivals(refunds, F.col("ts") * F.lit(1000))
    products = stored(dims.flatten_products(shop.dimensions, materialize=False))
    return metrics.user_trade_windows(shop, ordered, payments) | {
        "keyword_window": metrics.keyword_windows(pages, keywords.word_list(spark, base)),
        "traffic_window": metrics.traffic_windows(pages, pages),
        "home_detail_uv_window": metrics.home_detail_windows(pages),
        "user_login_window": metrics.login_windows(pages),
        "sku_order_window": metrics.sku_windows(metrics.in_windows(ordered, large, large), products),
        "province_order_window": metrics.province_windows(metrics.in_windows(ordered, small, small), dims.provinces_of(shop.dimensions)),
        "brand_category_refund_window": metrics.refund_windows(metrics.in_windows(refunded, large, large), products),
    }


def build_warehouse(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write every table under ``out`` and return ``layer, table_name, row_count``. Log and
    changes are parsed once and serve all tables."""
    for name, job in QUARANTINE.items():
        _replace(job(spark, base), f"{out}/quarantine/{name}")
    records, shop = stored(logs.parsed_records(spark, base)), ShopChanges(spark, base)
    lines = stored(facts.order_detail_rows(shop.binlog))
    dictionary = dims.dictionary_of(shop.dimensions)
    payments = stored(facts.payment_rows(shop.binlog, lines, dictionary))
    refunds = stored(facts.order_refund_rows(shop.binlog, dictionary))
    repaired = logs.with_repaired_is_new(records)
    counts, written = [], []
    for layer, folder, rows in (("dim", "dim", shop.dimensions), ("dwd", "dwd/routed", shop.routed.select("sink_table", "ts", "data"))):
        table = _replace(rows, f"{out}/{folder}", partition_by=("sink_table",))
        counts.append(table.groupBy(F.lit(layer).alias("layer"), F.col("sink_table").alias("table_name"))
                      .agg(F.count(F.lit(1)).alias("row_count")))
    summaries = _summary_tables(spark, base, repaired, shop, lines, payments, refunds)
    for layer, tables in (("dwd", logs.log_tables(records, repaired) | _fact_tables(shop, lines, payments, refunds)),
                          ("dws", {name: summaries[name] for name in SUMMARY_TABLES})):
        for name, rows in tables.items():
            row_count = F.lit(_replace_counted(rows, f"{out}/{layer}/{name}")).cast("bigint")
            written.append(F.struct(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), row_count.alias("row_count")))
    counts.append(spark.range(1).select(F.inline(F.array(*written))))
    for landed in (records, lines, payments, refunds):
        drop_stored(spark, landed)
    shop.drop()
    return reduce(lambda a, b: a.unionByName(b), counts)


def warehouse_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Build the warehouse in a new folder of the shared one, as a trial run, and report what
    each table holds. ``build_warehouse`` writes to a lasting place."""
    return build_warehouse(spark, base, shared_folder(spark))
