"""Event-time window metrics.

Each metric groups its input into epoch-aligned tumbling windows (5 s, or 10 s for the
sku and refund metrics) labelled ``stt, edt, cur_date``. A row dropped as late by a
stream job (see ``operators.lateness``) is left out here too, so a batch backfill gives
exactly what the stream wrote.

"Unique" counts credit a key's first row of the shop-zone day (or of its session) to
the window that row falls in; summing a day's windows gives that day's distinct count.
Flags are computed over all rows, late ones included, and only then are late rows
removed. First rows come from aggregations (``first_rows``), never from windows over
a key, so a hot device or user cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.functions.shoptime import shop_day_of_ms, wall_text_to_ts
from shopwave.operators.firsts import first_rows, with_previous_day
from shopwave.operators.lateness import mark_late, with_watermark_state
from shopwave.operators.windows import labels_from_start, window_start_col
from shopwave.plans import dims, facts, keywords, logs
from shopwave.plans.shop_changes import ShopChanges

SMALL_MS = 5_000
LARGE_MS = 10_000
RETURN_GAP_DAYS = 7


def _event_ms() -> Column:
    return F.col("ts") * F.lit(1000)


def with_arrivals(rows: DataFrame, ts_ms: Column) -> DataFrame:
    """Add ``ts_ms`` and what had arrived before each row. Both serve windows of any size."""
    return with_watermark_state(rows.withColumn("ts_ms", ts_ms))


def in_windows(arrived: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    """Add ``day``, the window start ``w_ms`` and ``is_late``."""
    return (mark_late(arrived, size_ms, delay_ms).withColumn("day", shop_day_of_ms(F.col("ts_ms")))
            .withColumn("w_ms", window_start_col("ts_ms", size_ms)))


def _prepare(rows: DataFrame, ts_ms: Column, size_ms: int, delay_ms: int) -> DataFrame:
    return in_windows(with_arrivals(rows, ts_ms), size_ms, delay_ms)


def _finish(agg: DataFrame, size_ms: int, columns: list[str]) -> DataFrame:
    return agg.select(*labels_from_start("w_ms", size_ms), *columns)


def page_rows_flagged(spark: SparkSession, base: str) -> DataFrame:
    """All page records with the 5 s / 5 s late flag of the page log."""
    return _prepare(logs.page_rows(spark, base), F.col("ts"), SMALL_MS, SMALL_MS)


# ---------------------------------------------------------------- traffic

TRAFFIC_KEYS = ["vc", "ch", "ar", "is_new"]


def traffic_window(spark: SparkSession, base: str) -> DataFrame:
    rows = page_rows_flagged(spark, base)
    return traffic_windows(rows, rows)


def traffic_windows(rows: DataFrame, opening: DataFrame) -> DataFrame:
    """``opening`` are the rows among which sessions may start."""
    order = ["ts_ms", "msg_offset"]
    carry = ["w_ms", *TRAFFIC_KEYS, "is_late"]
    visits = first_rows(rows, ["mid", "day"], order, carry).where(~F.col("is_late"))
    sessions = (first_rows(opening.where(F.col("sid").isNotNull()), ["sid"], order, carry)
                .where(~F.col("is_late")))
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    contributions = (
        rows.where(~F.col("is_late")).select("w_ms", *TRAFFIC_KEYS, zero.alias("uv"), zero.alias("sv"),
                                             one.alias("pv"),
                                             F.coalesce(F.col("during_time"), zero).alias("dur"))
        .unionByName(visits.select("w_ms", *TRAFFIC_KEYS, one.alias("uv"), zero.alias("sv"), zero.alias("pv"),
                                   zero.alias("dur")))
        .unionByName(sessions.select("w_ms", *TRAFFIC_KEYS, zero.alias("uv"), one.alias("sv"),
                                     zero.alias("pv"), zero.alias("dur"))))
    agg = contributions.groupBy("w_ms", *TRAFFIC_KEYS).agg(
        F.sum("uv").alias("uv_ct"), F.sum("sv").alias("sv_ct"), F.sum("pv").alias("pv_ct"),
        F.sum("dur").alias("dur_sum"))
    return _finish(agg, SMALL_MS, [*TRAFFIC_KEYS, "uv_ct", "sv_ct", "pv_ct", "dur_sum"])


def home_detail_uv_window(spark: SparkSession, base: str) -> DataFrame:
    return home_detail_windows(page_rows_flagged(spark, base))


def home_detail_windows(pages: DataFrame) -> DataFrame:
    rows = pages.where(F.col("page_id").isin("home", "good_detail"))
    firsts = first_rows(rows, ["mid", "page_id", "day"], ["ts_ms", "msg_offset"], ["w_ms", "is_late"])
    agg = (firsts.where(~F.col("is_late")).groupBy("w_ms")
           .agg(F.count(F.when(F.col("page_id") == "home", 1)).alias("home_uv_ct"),
                F.count(F.when(F.col("page_id") == "good_detail", 1)).alias("good_detail_uv_ct")))
    return _finish(agg, SMALL_MS, ["home_uv_ct", "good_detail_uv_ct"])


# ---------------------------------------------------------------- users

#: Adds ``prev_day`` and ``first_day`` of a key to its daily-first rows.
History = Callable[[DataFrame, str], DataFrame]


def _daily_first_with_history(rows: DataFrame, key: str, history: History) -> DataFrame:
    """Daily-first rows of ``key`` with ``prev_day`` and ``first_day`` of the key."""
    firsts = first_rows(rows.where(F.col(key).isNotNull()), [key, "day"], ["ts_ms", "msg_offset"],
                        ["w_ms", "is_late"])
    return history(firsts, key)


def login_rows(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("uid").isNotNull()
                       & (F.col("last_page_id").isNull() | (F.col("last_page_id") == "login")))


def user_login_window(spark: SparkSession, base: str) -> DataFrame:
    """Logins do not depend on the new-visitor flag, so the log is read once, without the repair.
    All pages are kept until late rows are known, because any page moves the watermark."""
    pages = logs.pages_with_arrays(spark, base).select("uid", "last_page_id", "ts", *facts.INTERNAL)
    return login_windows(_prepare(pages, F.col("ts"), SMALL_MS, SMALL_MS))


def login_windows(pages: DataFrame, history: History = with_previous_day) -> DataFrame:
    firsts = _daily_first_with_history(login_rows(pages), "uid", history)
    back = F.coalesce(F.datediff("day", "prev_day") > F.lit(RETURN_GAP_DAYS), F.lit(False))
    agg = (firsts.where(~F.col("is_late")).groupBy("w_ms")
           .agg(F.sum(back.cast("long")).alias("back_ct"), F.count(F.lit(1)).alias("uu_ct")))
    return _finish(agg, SMALL_MS, ["back_ct", "uu_ct"])


def registrations(routed: DataFrame) -> DataFrame:
    """New users among rule-routed facts, with ``registered_ms``."""
    at = F.unix_millis(wall_text_to_ts(F.col("data")["create_time"]))
    return routed.where(F.col("sink_table") == "dwd_user_register").withColumn("registered_ms", at).where(F.col("registered_ms").isNotNull())


def user_register_window(spark: SparkSession, base: str) -> DataFrame:
    return register_windows(_prepare(registrations(facts.routed_fact_rows(spark, base)), F.col("registered_ms"), SMALL_MS, SMALL_MS))


def register_windows(rows: DataFrame) -> DataFrame:
    agg = rows.where(~F.col("is_late")).groupBy("w_ms").agg(F.count(F.lit(1)).alias("register_ct"))
    return _finish(agg, SMALL_MS, ["register_ct"])


def cart_add_uu_window(spark: SparkSession, base: str) -> DataFrame:
    return cart_add_windows(_prepare(facts.cart_add_facts_rows(spark, base), _event_ms(), SMALL_MS, SMALL_MS))


def cart_add_windows(rows: DataFrame) -> DataFrame:
    firsts = first_rows(rows.where(F.col("user_id").isNotNull()), ["user_id", "day"],
                        ["ts_ms", "msg_offset"], ["w_ms", "is_late"])
    agg = firsts.where(~F.col("is_late")).groupBy("w_ms").agg(F.count(F.lit(1)).alias("cart_add_uu_ct"))
    return _finish(agg, SMALL_MS, ["cart_add_uu_ct"])


def favor_add_window(spark: SparkSession, base: str) -> DataFrame:
    """Favourites added, and users adding their first of the day."""
    favors = facts.routed_fact_rows(spark, base).where(F.col("sink_table") == "dwd_interaction_favor_add")
    rows = _prepare(favors.withColumn("user_id", F.col("data")["user_id"]), _event_ms(), SMALL_MS, SMALL_MS)
    firsts = first_rows(rows.where(F.col("user_id").isNotNull()), ["user_id", "day"], ["ts_ms", "msg_offset"], ["w_ms", "is_late"])
    both = (rows.select("w_ms", "is_late", F.lit(0).alias("first"))
            .unionByName(firsts.select("w_ms", "is_late", F.lit(1).alias("first"))).where(~F.col("is_late")))
    agg = both.groupBy("w_ms").agg(F.count_if(F.col("first") == 0).alias("favor_add_ct"), F.count_if(F.col("first") == 1).alias("favor_add_uu_ct"))
    return _finish(agg, SMALL_MS, ["favor_add_ct", "favor_add_uu_ct"])


ORDER_USERS = ("order_unique_user_count", "order_new_user_count")
PAYMENT_USERS = ("payment_suc_unique_user_count", "payment_suc_new_user_count")


def user_windows(rows: DataFrame, unique_name: str, new_name: str, history: History = with_previous_day) -> DataFrame:
    firsts = _daily_first_with_history(rows, "user_id", history)
    agg = (firsts.where(~F.col("is_late")).groupBy("w_ms")
           .agg(F.count(F.lit(1)).alias(unique_name),
                F.sum((F.col("day") == F.col("first_day")).cast("long")).alias(new_name)))
    return _finish(agg, SMALL_MS, [unique_name, new_name])


def order_user_window(spark: SparkSession, base: str) -> DataFrame:
    rows = _prepare(facts.order_detail_facts_rows(spark, base), _event_ms(), SMALL_MS, SMALL_MS)
    return user_windows(rows, *ORDER_USERS)


def payment_user_window(spark: SparkSession, base: str) -> DataFrame:
    rows = _prepare(facts.payment_success_rows(spark, base), _event_ms(), SMALL_MS, SMALL_MS)
    return user_windows(rows, *PAYMENT_USERS)


def user_trade_windows(shop: ShopChanges, lines: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """Windows of registrations and of users adding to a cart, ordering and paying, from changes
    read once. ``lines`` come with their arrivals."""
    return {
        "user_register_window": register_windows(_prepare(registrations(shop.routed), F.col("registered_ms"), SMALL_MS, SMALL_MS)),
        "cart_add_uu_window": cart_add_windows(_prepare(facts.cart_add_rows(shop.binlog), _event_ms(), SMALL_MS, SMALL_MS)),
        "order_user_window": user_windows(in_windows(lines, SMALL_MS, SMALL_MS), *ORDER_USERS),
        "payment_user_window": user_windows(_prepare(payments, _event_ms(), SMALL_MS, SMALL_MS), *PAYMENT_USERS),
    }


# ---------------------------------------------------------------- trade

SKU_PRODUCT_COLUMNS = ["sku_name", "spu_id", "spu_name", "trademark_id", "trademark_name",
                       "category1_id", "category1_name", "category2_id", "category2_name",
                       "category3_id", "category3_name"]


def _zero_if_null(c):
    return F.coalesce(F.col(c), F.lit(0).cast("decimal(16,2)"))


def sku_order_window(spark: SparkSession, base: str) -> DataFrame:
    """Amounts per sku and 10 s window; product names are joined after aggregating."""
    rows = _prepare(facts.order_detail_facts_rows(spark, base), _event_ms(), LARGE_MS, LARGE_MS)
    return sku_windows(rows, dims.product_dim_flat(spark, base))


def sku_amounts() -> dict[str, Column]:
    """The sums kept per sku."""
    sums = {"original_amount": F.sum(F.col("order_price") * F.col("sku_num")),
            "activity_reduce_amount": F.sum(_zero_if_null("split_activity_amount")),
            "coupon_reduce_amount": F.sum(_zero_if_null("split_coupon_amount")),
            "order_amount": F.sum("split_total_amount")}
    return {name: total.cast("decimal(16,2)") for name, total in sums.items()}


def sku_windows(rows: DataFrame, products: DataFrame) -> DataFrame:
    agg = (rows.where(~F.col("is_late")).groupBy("w_ms", "sku_id")
           .agg(*[total.alias(name) for name, total in sku_amounts().items()]))
    return _finish(with_product_names(agg, products), LARGE_MS, ["sku_id", *SKU_PRODUCT_COLUMNS, *sku_amounts()])


def with_product_names(windows: DataFrame, products: DataFrame) -> DataFrame:
    product = products.select(
        "sku_id", "sku_name", "spu_id", "spu_name", F.col("tm_id").alias("trademark_id"),
        F.col("tm_name").alias("trademark_name"), "category1_id", "category1_name", "category2_id",
        "category2_name", "category3_id", "category3_name")
    return windows.join(product, "sku_id", "left")


def province_order_window(spark: SparkSession, base: str) -> DataFrame:
    rows = _prepare(facts.order_detail_facts_rows(spark, base), _event_ms(), SMALL_MS, SMALL_MS)
    return province_windows(rows, dims.provinces(spark, base))


def province_windows(rows: DataFrame, provinces: DataFrame) -> DataFrame:
    agg = (rows.where(~F.col("is_late")).groupBy("w_ms", "province_id")
           .agg(F.countDistinct("order_id").alias("order_count"),
                F.sum("split_total_amount").cast("decimal(16,2)").alias("order_amount")))
    out = agg.join(provinces, "province_id", "left")
    return _finish(out, SMALL_MS, ["province_id", "province_name", "order_count", "order_amount"])


def brand_category_refund_window(spark: SparkSession, base: str) -> DataFrame:
    dim_rows = dims.materialized_dimensions(spark, base, dims.PRODUCT_TABLES + ("dim_base_dic",))
    product = dims.flatten_products(dim_rows, materialize=False)
    refunds = facts.order_refund_rows(facts.landed_binlog(spark, base, *facts.REFUND_TABLES), dims.dictionary_of(dim_rows))
    return refund_windows(_prepare(refunds, _event_ms(), LARGE_MS, LARGE_MS), product)


def refund_windows(refunds: DataFrame, product: DataFrame) -> DataFrame:
    """Distinct refunded orders per user, brand and category; only the grouping keys
    are looked up before the window, the names after it."""
    agg = (with_brand_and_category(refunds, product).where(~F.col("is_late")).groupBy("w_ms", "user_id", "trademark_id", "category3_id")
           .agg(F.countDistinct("order_id").alias("refund_count")))
    return _finish(with_brand_names(agg, product), LARGE_MS, REFUND_COLUMNS)


REFUND_COLUMNS = ["user_id", "trademark_id", "trademark_name", "category1_id", "category1_name", "category2_id",
                  "category2_name", "category3_id", "category3_name", "refund_count"]


def with_brand_and_category(refunds: DataFrame, product: DataFrame) -> DataFrame:
    keys = product.select("sku_id", F.col("tm_id").alias("trademark_id"), "category3_id")
    return refunds.join(keys, "sku_id", "left")


def with_brand_names(windows: DataFrame, product: DataFrame) -> DataFrame:
    tm_names = product.select(F.col("tm_id").alias("trademark_id"),
                              F.col("tm_name").alias("trademark_name")).where(
        F.col("trademark_id").isNotNull()).dropDuplicates(["trademark_id"])
    categories = product.select("category3_id", "category3_name", "category2_id", "category2_name",
                                "category1_id", "category1_name").where(
        F.col("category3_id").isNotNull()).dropDuplicates(["category3_id"])
    return windows.join(tm_names, "trademark_id", "left").join(categories, "category3_id", "left")


# ---------------------------------------------------------------- keywords

def search_rows(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("last_page_id").isin("search", "home") & (F.col("item_type") == "keyword")
                       & F.col("item").isNotNull())


def keyword_window(spark: SparkSession, base: str) -> DataFrame:
    return keyword_windows(page_rows_flagged(spark, base), keywords.word_list(spark, base))


def keyword_windows(pages: DataFrame, words: DataFrame) -> DataFrame:
    """Keyword counts per 5 s window; rows are counted per (window, phrase) before the
    phrase is split, so a popular phrase is tokenized once."""
    rows = search_rows(pages).where(~F.col("is_late"))
    per_phrase = rows.groupBy("w_ms", F.col("item").alias("phrase")).agg(F.count(F.lit(1)).alias("n"))
    return _finish(keyword_counts(per_phrase, words, "w_ms"), SMALL_MS, ["keyword", "keyword_count"])


def keyword_counts(phrases: DataFrame, words: DataFrame, *window: str) -> DataFrame:
    """Split phrases that were searched ``n`` times in a window, and count their keywords."""
    tokens = keywords.phrase_keywords(phrases.select("phrase"), words)
    return phrases.join(tokens, "phrase", "inner").groupBy(*window, "keyword").agg(F.sum("n").alias("keyword_count"))
