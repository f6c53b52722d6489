"""Daily reports built on the facts and window metrics.

These are plain grouped aggregations over fact rows (days are shop-zone dates of the
fact's ``ts``); unlike the window metrics they keep late rows. Measures from several
facts are combined by a union of per-source contributions and one final aggregation,
which needs no outer joins and handles null group keys naturally.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwave.functions.shoptime import shop_day_of_ms
from shopwave.plans import dims, facts, logs, metrics
from shopwave.plans.shop_changes import ShopChanges
from shopwave.session import stored

MONEY = "decimal(16,2)"


def zero_money():
    return F.lit(0).cast(MONEY)


def zero():
    return F.lit(0).cast("long")


def _day_of_seconds(col: str = "ts"):
    return shop_day_of_ms(F.col(col) * F.lit(1000))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def daily_traffic_rollup(spark: SparkSession, base: str) -> DataFrame:
    keys = ["cur_date", "vc", "ch", "ar", "is_new"]
    return (metrics.traffic_window(spark, base).groupBy(*keys)
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("uv_ct", "sv_ct", "pv_ct", "dur_sum")]))


DAILY_TRADE_MEASURES = ("login_users", "back_users", "registrations", "cart_add_users", "order_users",
                        "new_order_users", "payment_users", "new_payment_users")


def daily_trade_summary(spark: SparkSession, base: str) -> DataFrame:
    shop = ShopChanges(spark, base)
    lines = stored(facts.order_detail_rows(shop.binlog))
    payments = facts.payment_rows(shop.binlog, lines, dims.dictionary_of(shop.dimensions))
    trade = metrics.user_trade_windows(shop, metrics.with_arrivals(lines, F.col("ts") * F.lit(1000)), payments)
    sources = [
        (metrics.user_login_window(spark, base), {"uu_ct": "login_users", "back_ct": "back_users"}),
        (trade["user_register_window"], {"register_ct": "registrations"}),
        (trade["cart_add_uu_window"], {"cart_add_uu_ct": "cart_add_users"}),
        (trade["order_user_window"], {"order_unique_user_count": "order_users",
                                      "order_new_user_count": "new_order_users"}),
        (trade["payment_user_window"], {"payment_suc_unique_user_count": "payment_users",
                                        "payment_suc_new_user_count": "new_payment_users"}),
    ]
    parts = []
    for windows, mapping in sources:
        renamed = windows.select("cur_date", *[F.col(k).alias(v) for k, v in mapping.items()])
        parts.append(renamed.select("cur_date", *[F.col(m).cast("long").alias(m) if m in mapping.values()
                                                  else zero().alias(m) for m in DAILY_TRADE_MEASURES]))
    return (_union(parts).groupBy("cur_date")
            .agg(*[F.sum(m).cast("long").alias(m) for m in DAILY_TRADE_MEASURES]))


def province_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    ch = facts.landed_binlog(spark, base, *facts.LINE_TABLES, "payment_info", *facts.REFUND_PAYMENT_TABLES)
    dim_rows = dims.materialized_dimensions(spark, base, ("dim_base_dic", "dim_base_province"))
    dic = dims.dictionary_of(dim_rows)
    lines = facts.order_detail_rows(ch)
    cancels = facts.order_cancel_rows(ch, lines)
    pays = facts.payment_rows(ch, lines, dic)
    refunds = facts.refund_payment_rows(ch, dic)

    def part(df, order_id, order_amount, cancel, paid, refund):
        return df.select(_day_of_seconds().alias("cur_date"), "province_id", order_id.alias("order_id"),
                         order_amount.alias("order_amount"), cancel.alias("cancel_amount"),
                         paid.alias("paid_amount"), refund.alias("refund_amount"))

    null_id = F.lit(None).cast("string")
    parts = [
        part(lines, F.col("order_id"), F.col("split_total_amount"), zero_money(), zero_money(), zero_money()),
        part(cancels, null_id, zero_money(), F.col("split_total_amount"), zero_money(), zero_money()),
        part(pays, null_id, zero_money(), zero_money(), F.col("split_total_amount"), zero_money()),
        part(refunds, null_id, zero_money(), zero_money(), zero_money(), F.col("refund_amount")),
    ]
    agg = (_union(parts).groupBy("cur_date", "province_id")
           .agg(F.countDistinct("order_id").alias("order_count"),
                *[F.coalesce(F.sum(c), zero_money()).cast(MONEY).alias(c)
                  for c in ("order_amount", "cancel_amount", "paid_amount", "refund_amount")]))
    return agg.join(dims.provinces_of(dim_rows), "province_id", "left").select(
        "cur_date", "province_id", "province_name", "order_count", "order_amount", "cancel_amount",
        "paid_amount", "refund_amount")


def sku_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    ch = facts.landed_binlog(spark, base, *facts.LINE_TABLES, *facts.REFUND_PAYMENT_TABLES)
    lines = facts.order_detail_rows(ch)
    dim_rows = dims.materialized_dimensions(spark, base, dims.PRODUCT_TABLES + ("dim_base_dic",))
    refunds = facts.refund_payment_rows(ch, dims.dictionary_of(dim_rows))
    parts = [
        lines.select(_day_of_seconds().alias("cur_date"), "sku_id", F.lit(1).cast("long").alias("order_lines"),
                     F.col("sku_num").alias("order_num"), F.col("split_total_amount").alias("order_amount"),
                     zero().alias("refund_num"), zero_money().alias("refund_amount")),
        refunds.select(_day_of_seconds().alias("cur_date"), "sku_id", zero().alias("order_lines"),
                       zero().alias("order_num"), zero_money().alias("order_amount"), "refund_num", "refund_amount"),
    ]
    agg = (_union(parts).groupBy("cur_date", "sku_id")
           .agg(F.sum("order_lines").cast("long").alias("order_lines"),
                F.coalesce(F.sum("order_num"), zero()).cast("long").alias("order_num"),
                F.coalesce(F.sum("order_amount"), zero_money()).cast(MONEY).alias("order_amount"),
                F.coalesce(F.sum("refund_num"), zero()).cast("long").alias("refund_num"),
                F.coalesce(F.sum("refund_amount"), zero_money()).cast(MONEY).alias("refund_amount")))
    product = dims.flatten_products(dim_rows, materialize=False).select(
        "sku_id", "sku_name", "tm_name", "category1_name")
    return agg.join(product, "sku_id", "left").select(
        "cur_date", "sku_id", "sku_name", "tm_name", "category1_name", "order_lines", "order_num",
        "order_amount", "refund_num", "refund_amount")


def order_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """One row per created order with its payment, cancellation, refunds and last status."""
    ch = facts.landed_binlog(spark, base, *facts.LINE_TABLES, "payment_info", *facts.REFUND_PAYMENT_TABLES)
    d = facts.d
    orders = facts.latest_by_key(
        facts.table_changes(ch, "order_info", "insert").select(
            d("id").alias("id"), d("user_id").alias("user_id"), d("province_id").alias("province_id"),
            d("create_time").alias("create_time"), facts.to_money(d("total_amount")).alias("total_amount"),
            d("order_status").alias("order_status"), "msg_offset"),
        F.col("id"), ["user_id", "province_id", "create_time", "total_amount", "order_status"]
    ).withColumnRenamed("_k", "order_id")
    lines = facts.order_detail_rows(ch).groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    paid = (facts.table_changes(ch, "payment_info", "update")
            .where((d("payment_status") == "1602") & facts.old("payment_status").isNotNull())
            .groupBy(d("order_id").alias("order_id"))
            .agg(F.min_by(d("callback_time"), F.col("msg_offset")).alias("paid_time")))
    cancelled = facts.cancellations(ch).select("order_id", "cancel_time")
    refunds = (facts.table_changes(ch, "order_refund_info", "insert")
               .groupBy(d("order_id").alias("order_id")).agg(F.count(F.lit(1)).alias("refund_requests")))
    refunded = (facts.table_changes(ch, "refund_payment", "update")
                .where((d("refund_status") == "1602") & facts.old("refund_status").isNotNull())
                .groupBy(d("order_id").alias("order_id"))
                .agg(F.sum(facts.to_money(d("total_amount"))).alias("refunded_amount")))
    last_status = (facts.table_changes(ch, "order_info", "update").where(facts.has_old("order_status"))
                   .groupBy(d("id").alias("order_id"))
                   .agg(F.max_by(d("order_status"), F.col("msg_offset")).alias("last_status")))
    out = (orders.join(lines, "order_id", "left").join(paid, "order_id", "left")
           .join(cancelled, "order_id", "left").join(refunds, "order_id", "left")
           .join(refunded, "order_id", "left").join(last_status, "order_id", "left"))
    return out.select(
        "order_id", "user_id", "province_id", "create_time", "total_amount",
        F.coalesce("line_count", zero()).alias("line_count"), "paid_time", "cancel_time",
        F.coalesce("refund_requests", zero()).alias("refund_requests"),
        F.coalesce("refunded_amount", zero_money()).cast(MONEY).alias("refunded_amount"),
        F.coalesce("last_status", "order_status").alias("final_status"))


def cart_to_order_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Per sku and day: cart users, quantity added, ordering users and users doing both.

    Each (day, sku, user) is reduced once with flags for cart and order activity, so
    the conversion needs no join between the two facts.
    """
    ch = facts.landed_binlog(spark, base, *facts.LINE_TABLES, "cart_info")
    carts = facts.cart_add_rows(ch).select(_day_of_seconds().alias("cur_date"), "sku_id", "user_id",
                                           F.lit(1).alias("c"), F.lit(0).alias("o"), F.col("sku_num").alias("q"))
    lines = facts.order_detail_rows(ch).select(_day_of_seconds().alias("cur_date"), "sku_id", "user_id",
                                               F.lit(0).alias("c"), F.lit(1).alias("o"), zero().alias("q"))
    per_user = (carts.unionByName(lines).groupBy("cur_date", "sku_id", "user_id")
                .agg(F.max("c").alias("c"), F.max("o").alias("o"), F.sum("q").alias("q")))
    has_user = F.col("user_id").isNotNull()
    return per_user.groupBy("cur_date", "sku_id").agg(
        F.count(F.when(has_user & (F.col("c") == 1), 1)).alias("cart_users"),
        F.coalesce(F.sum("q"), zero()).cast("long").alias("cart_num"),
        F.count(F.when(has_user & (F.col("o") == 1), 1)).alias("order_users"),
        F.count(F.when(has_user & (F.col("c") == 1) & (F.col("o") == 1), 1)).alias("converted_users"))


def user_activity_profile(spark: SparkSession, base: str) -> DataFrame:
    pages = logs.page_rows(spark, base)
    logins = pages.where(F.col("uid").isNotNull()
                         & (F.col("last_page_id").isNull() | (F.col("last_page_id") == "login")))
    ch = facts.landed_binlog(spark, base, *facts.LINE_TABLES, "payment_info", "cart_info")
    lines = facts.order_detail_rows(ch)
    pays = facts.payment_rows(ch, lines, dims.dictionary(spark, base))
    null_day = F.lit(None).cast("date")
    null_id = F.lit(None).cast("string")
    parts = [
        logins.select(F.col("uid").alias("user_id"), shop_day_of_ms(F.col("ts")).alias("login_day"),
                      zero().alias("cart"), null_id.alias("order_id"), zero_money().alias("amt"),
                      zero_money().alias("paid")),
        facts.cart_add_rows(ch).select("user_id", null_day.alias("login_day"), F.lit(1).cast("long").alias("cart"),
                                       null_id.alias("order_id"), zero_money().alias("amt"), zero_money().alias("paid")),
        lines.select("user_id", null_day.alias("login_day"), zero().alias("cart"), "order_id",
                     F.col("split_total_amount").alias("amt"), zero_money().alias("paid")),
        pays.select("user_id", null_day.alias("login_day"), zero().alias("cart"), null_id.alias("order_id"),
                    zero_money().alias("amt"), F.col("split_total_amount").alias("paid")),
    ]
    return (_union(parts).where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min("login_day").alias("first_login_day"), F.max("login_day").alias("last_login_day"),
                 F.countDistinct("login_day").alias("login_days"),
                 F.sum("cart").cast("long").alias("cart_adds"),
                 F.countDistinct("order_id").alias("order_count"),
                 F.coalesce(F.sum("amt"), zero_money()).cast(MONEY).alias("order_amount"),
                 F.coalesce(F.sum("paid"), zero_money()).cast(MONEY).alias("paid_amount")))


def brand_refund_rate(spark: SparkSession, base: str) -> DataFrame:
    ch = facts.landed_binlog(spark, base, *facts.LINE_TABLES, "order_refund_info")
    d = facts.d
    lines = facts.order_detail_rows(ch)
    refunded_keys = (facts.table_changes(ch, "order_refund_info", "insert")
                     .select(d("order_id").alias("order_id"), d("sku_id").alias("sku_id"))
                     .distinct().withColumn("refunded", F.lit(1)))
    product = dims.product_dim_flat(spark, base).select("sku_id", "tm_id", "tm_name")
    rows = (lines.join(refunded_keys, ["order_id", "sku_id"], "left")
            .join(product, "sku_id", "left")
            .select(_day_of_seconds().alias("cur_date"), "tm_id", "tm_name",
                    F.coalesce("refunded", F.lit(0)).alias("refunded")))
    agg = rows.groupBy("cur_date", "tm_id").agg(
        F.max("tm_name").alias("tm_name"), F.count(F.lit(1)).alias("order_lines"),
        F.sum("refunded").cast("long").alias("refunded_lines"))
    return agg.select("cur_date", "tm_id", "tm_name", "order_lines", "refunded_lines",
                      (F.col("refunded_lines") / F.col("order_lines")).cast("double").alias("refund_rate"))


def promotion_daily_usage(spark: SparkSession, base: str) -> DataFrame:
    lines = facts.order_detail_facts(spark, base)
    promos = F.array(
        F.struct(F.lit("activity").alias("kind"), F.col("activity_id").alias("promo_id"),
                 F.col("split_activity_amount").alias("reduce")),
        F.struct(F.lit("coupon").alias("kind"), F.col("coupon_id").alias("promo_id"),
                 F.col("split_coupon_amount").alias("reduce")))
    rows = (lines.select(_day_of_seconds().alias("cur_date"), "order_id", "split_total_amount",
                         F.explode(promos).alias("p"))
            .where(F.col("p.promo_id").isNotNull()))
    return rows.groupBy("cur_date", F.col("p.kind").alias("kind"), F.col("p.promo_id").alias("promo_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum("p.reduce"), zero_money()).cast(MONEY).alias("reduce_amount"),
        F.coalesce(F.sum("split_total_amount"), zero_money()).cast(MONEY).alias("order_amount"))


def payment_delay_summary(spark: SparkSession, base: str) -> DataFrame:
    ch = facts.landed_binlog(spark, base, "order_info", "payment_info")
    d = facts.d
    orders = facts.latest_by_key(
        facts.table_changes(ch, "order_info", "insert").select(
            d("id").alias("id"), F.col("ts_raw").alias("order_ts"), "msg_offset"),
        F.col("id"), ["order_ts"]).withColumnRenamed("_k", "order_id")
    pays = (facts.successful_payments(ch).groupBy("order_id")
            .agg(F.min_by(F.struct("pay_ts", "payment_type_code"), F.col("pay_offset")).alias("p")))
    rows = orders.join(pays, "order_id", "inner").select(
        _day_of_seconds("order_ts").alias("cur_date"), F.col("p.payment_type_code").alias("payment_type"),
        (F.col("p.pay_ts") - F.col("order_ts")).alias("delay"))
    return rows.groupBy("cur_date", "payment_type").agg(
        F.count(F.lit(1)).alias("paid_orders"), F.avg("delay").cast("double").alias("avg_delay_s"),
        F.max("delay").cast("long").alias("max_delay_s"),
        F.count(F.when(F.col("delay") > 900, 1)).alias("over_15_min"))



def bought_together(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """For each sku, the other skus most often ordered with it, for recommendations.

    Skus meet within an order only, so pairs grow with the length of orders, not with a
    sku's sales; they are counted before they are ranked."""
    lines = facts.order_detail_facts(spark, base).where(F.col("sku_id").isNotNull() & F.col("order_id").isNotNull())
    baskets = lines.select("order_id", "sku_id").distinct()
    others = baskets.select("order_id", F.col("sku_id").alias("other_sku_id"))
    pairs = (baskets.join(others, "order_id").where(F.col("sku_id") != F.col("other_sku_id"))
             .groupBy("sku_id", "other_sku_id").agg(F.count(F.lit(1)).alias("orders")))
    rank = F.row_number().over(Window.partitionBy("sku_id").orderBy(F.desc("orders"), "other_sku_id"))
    holding = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("all_orders"))
    return (pairs.withColumn("rank", rank).where(F.col("rank") <= top).join(holding, "sku_id")
            .select("sku_id", "rank", "other_sku_id", "orders", (F.col("orders") / F.col("all_orders")).alias("share")))


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """For the devices first seen on each day, how many come back on each later day."""
    days = logs.page_log(spark, base).select("mid", shop_day_of_ms(F.col("ts")).alias("day")).distinct()
    cohorts = days.groupBy("mid").agg(F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
    visits = cohorts.select("cohort_day", F.explode("days").alias("day"))
    counts = visits.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_no")).agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("day_no") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_day", "day_no", "cohort_size", "visitors", (F.col("visitors") / F.col("cohort_size")).alias("retention")))


FUNNEL_COUNTS = ("displays", "detail_views", "cart_adds", "order_lines", "paid_lines")


def sku_daily_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per sku and day: times shown, viewed, put in a cart, ordered and paid.

    Every step counts on its own day, so the steps of one purchase may lie on different days.
    The log is read once for both exposures and views."""
    pages = logs.pages_with_arrays(spark, base)
    shown = F.transform(F.filter("displays", lambda x: x["item_type"] == "sku_id"),
                        lambda x: F.struct(F.lit("displays").alias("step"), x["item"].alias("sku_id")))
    viewed = F.when((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"),
                    F.array(F.struct(F.lit("detail_views").alias("step"), F.col("item").alias("sku_id"))))
    none = F.array().cast("array<struct<step:string,sku_id:string>>")
    seen = (pages.select("ts", "mid", F.inline(F.concat(F.coalesce(shown, none), F.coalesce(viewed, none))))
            .select(shop_day_of_ms(F.col("ts")).alias("cur_date"), "sku_id", "step",
                    F.when(F.col("step") == "detail_views", F.col("mid")).alias("viewer"), zero_money().alias("paid")))
    ch = facts.landed_binlog(spark, base, *facts.LINE_TABLES, "payment_info", "cart_info")
    lines = facts.order_detail_rows(ch)
    bought = [(facts.cart_add_rows(ch), "cart_adds", zero_money()), (lines, "order_lines", zero_money()),
              (facts.payment_rows(ch, lines, dims.dictionary(spark, base)), "paid_lines", F.col("split_total_amount"))]
    steps = [rows.select(_day_of_seconds().alias("cur_date"), "sku_id", F.lit(step).alias("step"),
                         F.lit(None).cast("string").alias("viewer"), paid.alias("paid")) for rows, step, paid in bought]
    count = {c: F.count_if(F.col("step") == c).alias(c) for c in FUNNEL_COUNTS}
    return (_union([seen, *steps]).where(F.col("sku_id").isNotNull()).groupBy("cur_date", "sku_id")
            .agg(count["displays"], count["detail_views"], F.countDistinct("viewer").alias("viewers"), count["cart_adds"],
                 count["order_lines"], count["paid_lines"],
                 F.coalesce(F.sum("paid"), zero_money()).cast(MONEY).alias("paid_amount")))


def order_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose lines, payments or refunds do not add up, or that were never inserted:
    signs of lost messages and booking errors."""
    d, old = facts.d, facts.old
    ch = facts.landed_binlog(spark, base, "order_info", "order_detail", "payment_info", "refund_payment")
    orders = facts.latest_by_key(
        facts.table_changes(ch, "order_info", "insert").select(d("id").alias("id"), facts.to_money(d("total_amount")).alias("amount"), "msg_offset"),
        F.col("id"), ["amount"]).withColumnRenamed("_k", "order_id")
    lines = facts.latest_by_key(
        facts.table_changes(ch, "order_detail", "insert").select(
            d("id").alias("id"), d("order_id").alias("order_id"), facts.to_money(d("split_total_amount")).alias("amount"), "msg_offset"),
        F.col("id"), ["order_id", "amount"])
    money = [facts.status_reached(ch, table, status, "1602").select(d("order_id").alias("order_id"), facts.to_money(d("total_amount")).alias("amount"))
             for table, status in (("payment_info", "payment_status"), ("refund_payment", "refund_status"))]
    parts = [rows.select("order_id", F.lit(kind).alias("kind"), F.coalesce("amount", zero_money()).alias("amount"))
             for kind, rows in zip(("order", "line", "payment", "refund"), (orders, lines, *money))]

    def total(kind):
        return F.sum(F.when(F.col("kind") == kind, F.col("amount"))).cast(MONEY)

    sums = (_union(parts).where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(total("order").alias("order_amount"), F.coalesce(total("line"), zero_money()).alias("lines_amount"),
                 total("payment").alias("paid"), F.coalesce(total("refund"), zero_money()).alias("refunded_amount")))
    known = F.col("order_amount").isNotNull()
    faults = sums.select(
        "order_id", "order_amount", "lines_amount", F.coalesce("paid", zero_money()).alias("paid_amount"), "refunded_amount",
        (~known).alias("order_missing"),
        (known & (F.col("lines_amount") != F.col("order_amount"))).alias("lines_differ"),
        (known & F.col("paid").isNotNull() & (F.col("paid") != F.col("order_amount"))).alias("payment_differs"),
        (F.col("refunded_amount") > F.coalesce("paid", zero_money())).alias("over_refunded"))
    return faults.where("order_missing or lines_differ or payment_differs or over_refunded")
