"""Fact jobs over the shop's change feed.

Every fact is built from canonical changes of the ``shop`` database (a redelivered
message counts once). Keyed facts keep one row per source id; amounts become
``DECIMAL(16,2)`` and quantities ``BIGINT``. Internal columns ``msg_partition`` and
``msg_offset`` of the driving message travel with each fact row so that event-time
metrics can replay arrival order; the published columns leave them out.

Dictionary lookups are inner joins (an unknown code drops the row); dimension lookups
elsewhere are left joins. Small lookups are broadcast by AQE only once their measured
size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.functions.money import to_money
from shopwave.functions.shoptime import ms_to_wall_text
from shopwave.operators import rules as rule_ops
from shopwave.plans import changes as change_plans
from shopwave.plans import dims
from shopwave.session import stored
from shopwave.sources import topics

PAY_AFTER_LINE_S = 900  # a payment may precede its order line by at most 15 minutes
INTERNAL = ("msg_partition", "msg_offset")


def d(name: str) -> Column:
    return F.col("data")[name]


def old(name: str) -> Column:
    return F.col("old")[name]


def has_old(name: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col("old"), name), F.lit(False))


def table_changes(ch: DataFrame, tbl: str, *ops: str) -> DataFrame:
    return ch.where((F.col("tbl") == tbl) & F.col("op").isin(*ops))


def latest_by_key(rows: DataFrame, key: Column, cols: list[str], pick=F.max_by) -> DataFrame:
    """One row per key, from the change with the largest (``max_by``) or smallest
    (``min_by``) offset. An aggregation, so a busy key is combined map-side."""
    payload = F.struct(*[F.col(c) for c in cols])
    return (rows.groupBy(key.alias("_k")).agg(pick(payload, F.col("msg_offset")).alias("_p"))
            .select("_k", *[F.col(f"_p.{c}").alias(c) for c in cols]))


def binlog(spark: SparkSession, base: str) -> DataFrame:
    return change_plans.shop_changes(spark, base)


def landed_binlog(spark: SparkSession, base: str, *tables: str) -> DataFrame:
    """Changes of the listed tables, written once to the shared folder with one partition
    per table. A job that joins several tables then reads the topic, removes redeliveries
    and parses row images once, not once per joined table."""
    return stored(binlog(spark, base).where(F.col("tbl").isin(*tables)), partition_by=("tbl",))


# ---------------------------------------------------------------- order lines

LINE_TABLES = ("order_detail", "order_info", "order_detail_activity", "order_detail_coupon")
REFUND_TABLES = ("order_refund_info", "order_info")
REFUND_PAYMENT_TABLES = ("refund_payment", "order_refund_info", "order_info")

ORDER_DETAIL_COLUMNS = ("id", "order_id", "sku_id", "user_id", "province_id", "activity_id",
                        "activity_rule_id", "coupon_id", "sku_name", "order_price", "sku_num",
                        "create_time", "split_total_amount", "split_activity_amount",
                        "split_coupon_amount", "ts")


def order_detail_rows(ch: DataFrame) -> DataFrame:
    """Order lines joined to their order, activity and coupon (with internal columns).
    ``version`` is the largest offset among the messages that a row is made of."""
    detail = latest_by_key(
        table_changes(ch, "order_detail", "insert").select(
            d("id").alias("id"), d("order_id").alias("order_id"), d("sku_id").alias("sku_id"),
            d("sku_name").alias("sku_name"), to_money(d("order_price")).alias("order_price"),
            d("sku_num").try_cast("bigint").alias("sku_num"), d("create_time").alias("create_time"),
            to_money(d("split_total_amount")).alias("split_total_amount"),
            to_money(d("split_activity_amount")).alias("split_activity_amount"),
            to_money(d("split_coupon_amount")).alias("split_coupon_amount"),
            F.col("ts_raw").alias("ts"), "msg_partition", "msg_offset"),
        F.col("id"), ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
                      "split_total_amount", "split_activity_amount", "split_coupon_amount", "ts",
                      "msg_partition", "msg_offset"]).drop("_k")
    orders = latest_by_key(
        table_changes(ch, "order_info", "insert").select(
            d("id").alias("oid"), d("user_id").alias("user_id"), d("province_id").alias("province_id"),
            "msg_offset", F.col("msg_offset").alias("order_offset")),
        F.col("oid"), ["user_id", "province_id", "order_offset"]).withColumnRenamed("_k", "order_id")
    activity = latest_by_key(
        table_changes(ch, "order_detail_activity", "insert").select(
            d("order_detail_id").alias("odid"), d("activity_id").alias("activity_id"),
            d("activity_rule_id").alias("activity_rule_id"), "msg_offset", F.col("msg_offset").alias("activity_offset")),
        F.col("odid"), ["activity_id", "activity_rule_id", "activity_offset"]).withColumnRenamed("_k", "id")
    coupon = latest_by_key(
        table_changes(ch, "order_detail_coupon", "insert").select(
            d("order_detail_id").alias("odid"), d("coupon_id").alias("coupon_id"), "msg_offset",
            F.col("msg_offset").alias("coupon_offset")),
        F.col("odid"), ["coupon_id", "coupon_offset"]).withColumnRenamed("_k", "id")
    joined = (detail.join(orders, "order_id", "inner")
              .join(activity, "id", "left").join(coupon, "id", "left"))
    version = F.greatest("msg_offset", "order_offset", "activity_offset", "coupon_offset")
    return joined.select(*ORDER_DETAIL_COLUMNS, *INTERNAL, version.alias("version"))


def order_detail_facts_rows(spark: SparkSession, base: str) -> DataFrame:
    return order_detail_rows(landed_binlog(spark, base, *LINE_TABLES))


def order_detail_facts(spark: SparkSession, base: str) -> DataFrame:
    return order_detail_facts_rows(spark, base).select(*ORDER_DETAIL_COLUMNS)


# ---------------------------------------------------------------- cancellations

def cancellations(ch: DataFrame) -> DataFrame:
    """First 1001 → 1003 status change of each order."""
    rows = table_changes(ch, "order_info", "update").where(
        (d("order_status") == "1003") & (old("order_status") == "1001")).select(
        d("id").alias("order_id"), d("operate_time").alias("cancel_time"),
        F.col("ts_raw").alias("ts"), "msg_partition", "msg_offset")
    return latest_by_key(rows, F.col("order_id"), ["cancel_time", "ts", "msg_partition", "msg_offset"],
                         pick=F.min_by).withColumnRenamed("_k", "order_id")


ORDER_CANCEL_COLUMNS = ("id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
                        "activity_rule_id", "coupon_id", "date_id", "cancel_time", "sku_num",
                        "split_original_amount", "split_activity_amount", "split_coupon_amount",
                        "split_total_amount", "ts")


def order_cancel_rows(ch: DataFrame, lines: DataFrame) -> DataFrame:
    c = cancellations(ch)
    l = lines.drop("ts", "version", *INTERNAL)
    return (c.join(l, "order_id", "inner")
            .withColumn("split_original_amount",
                        (F.col("order_price") * F.col("sku_num")).cast("decimal(16,2)"))
            .withColumn("date_id", F.substring("cancel_time", 1, 10))
            .select(*ORDER_CANCEL_COLUMNS, *INTERNAL))


def order_cancel_facts(spark: SparkSession, base: str) -> DataFrame:
    ch = landed_binlog(spark, base, *LINE_TABLES)
    return order_cancel_rows(ch, order_detail_rows(ch)).select(*ORDER_CANCEL_COLUMNS)


# ---------------------------------------------------------------- payments

PAYMENT_COLUMNS = ("id", "order_id", "sku_id", "user_id", "province_id", "activity_id", "activity_rule_id",
                   "coupon_id", "sku_name", "order_price", "sku_num", "split_total_amount",
                   "split_activity_amount", "split_coupon_amount", "payment_type_code",
                   "payment_type_name", "payment_time", "ts")


def successful_payments(ch: DataFrame) -> DataFrame:
    return table_changes(ch, "payment_info", "update").where(
        (d("payment_status") == "1602") & old("payment_status").isNotNull()).select(
        d("order_id").alias("order_id"), d("user_id").alias("pay_user_id"),
        d("payment_type").alias("payment_type_code"), d("callback_time").alias("payment_time"),
        F.col("ts_raw").alias("pay_ts"), F.col("msg_partition").alias("pay_partition"),
        F.col("msg_offset").alias("pay_offset"))


def payment_rows(ch: DataFrame, lines: DataFrame, dic: DataFrame) -> DataFrame:
    """Order lines of paid orders: the line joins its order's successful payments that
    came no earlier than 15 minutes before it; the earliest such payment wins."""
    pays = successful_payments(ch).join(
        dic.select(F.col("dic_code").alias("payment_type_code"), F.col("dic_name").alias("payment_type_name")),
        "payment_type_code", "inner")
    l = lines.drop(*INTERNAL).withColumnRenamed("ts", "line_ts")
    matched = l.join(pays, (l["order_id"] == pays["order_id"])
                     & (l["line_ts"] <= pays["pay_ts"] + F.lit(PAY_AFTER_LINE_S)), "inner").drop(pays["order_id"])
    payload = F.struct(*[F.col(c) for c in ("pay_user_id", "payment_type_code", "payment_type_name",
                                            "payment_time", "pay_ts", "pay_partition", "pay_offset")])
    line_cols = [c for c in ORDER_DETAIL_COLUMNS if c not in ("ts", "create_time", "user_id")]
    best = (matched.groupBy(*line_cols).agg(F.min_by(payload, F.col("pay_offset")).alias("p")))
    return best.select(
        *[F.col(c) for c in line_cols], F.col("p.pay_user_id").alias("user_id"),
        F.col("p.payment_type_code").alias("payment_type_code"),
        F.col("p.payment_type_name").alias("payment_type_name"),
        F.col("p.payment_time").alias("payment_time"), F.col("p.pay_ts").alias("ts"),
        F.col("p.pay_partition").alias("msg_partition"), F.col("p.pay_offset").alias("msg_offset")
    ).select(*PAYMENT_COLUMNS, *INTERNAL)


def payment_success_rows(spark: SparkSession, base: str) -> DataFrame:
    ch = landed_binlog(spark, base, *LINE_TABLES, "payment_info")
    return payment_rows(ch, order_detail_rows(ch), dims.dictionary(spark, base))


def payment_success_facts(spark: SparkSession, base: str) -> DataFrame:
    return payment_success_rows(spark, base).select(*PAYMENT_COLUMNS)


# ---------------------------------------------------------------- refunds

ORDER_REFUND_COLUMNS = ("id", "user_id", "order_id", "sku_id", "province_id", "date_id", "create_time",
                        "refund_type_code", "refund_type_name", "refund_reason_type_code",
                        "refund_reason_type_name", "refund_reason_txt", "refund_num", "refund_amount", "ts")


def status_reached(ch: DataFrame, tbl: str, status_col: str, status: str) -> DataFrame:
    """Updates of ``tbl`` that set ``status_col`` to ``status`` from a known value."""
    return table_changes(ch, tbl, "update").where(
        (d(status_col) == status) & old(status_col).isNotNull())


def order_refund_rows(ch: DataFrame, dic: DataFrame) -> DataFrame:
    refunds = latest_by_key(
        table_changes(ch, "order_refund_info", "insert").select(
            d("id").alias("id"), d("user_id").alias("user_id"), d("order_id").alias("order_id"),
            d("sku_id").alias("sku_id"), d("create_time").alias("create_time"),
            d("refund_type").alias("refund_type_code"), d("refund_reason_type").alias("refund_reason_type_code"),
            d("refund_reason_txt").alias("refund_reason_txt"),
            d("refund_num").try_cast("bigint").alias("refund_num"),
            to_money(d("refund_amount")).alias("refund_amount"),
            F.col("ts_raw").alias("ts"), "msg_partition", "msg_offset"),
        F.col("id"), ["user_id", "order_id", "sku_id", "create_time", "refund_type_code",
                      "refund_reason_type_code", "refund_reason_txt", "refund_num", "refund_amount",
                      "ts", "msg_partition", "msg_offset"]).withColumnRenamed("_k", "id")
    requested = latest_by_key(
        status_reached(ch, "order_info", "order_status", "1005").select(
            d("id").alias("order_id"), d("province_id").alias("province_id"), "msg_offset"),
        F.col("order_id"), ["province_id"], pick=F.min_by).withColumnRenamed("_k", "order_id")
    rtype = dic.select(F.col("dic_code").alias("refund_type_code"), F.col("dic_name").alias("refund_type_name"))
    reason = dic.select(F.col("dic_code").alias("refund_reason_type_code"),
                        F.col("dic_name").alias("refund_reason_type_name"))
    return (refunds.join(requested, "order_id", "inner")
            .join(rtype, "refund_type_code", "inner").join(reason, "refund_reason_type_code", "inner")
            .withColumn("date_id", F.substring("create_time", 1, 10))
            .select(*ORDER_REFUND_COLUMNS, *INTERNAL))


def order_refund_facts_rows(spark: SparkSession, base: str) -> DataFrame:
    return order_refund_rows(landed_binlog(spark, base, *REFUND_TABLES), dims.dictionary(spark, base))


def order_refund_facts(spark: SparkSession, base: str) -> DataFrame:
    return order_refund_facts_rows(spark, base).select(*ORDER_REFUND_COLUMNS)


REFUND_PAYMENT_COLUMNS = ("id", "user_id", "order_id", "sku_id", "province_id", "payment_type_code",
                          "payment_type_name", "date_id", "callback_time", "refund_num", "refund_amount", "ts")


def refund_payment_rows(ch: DataFrame, dic: DataFrame) -> DataFrame:
    pays = latest_by_key(
        status_reached(ch, "refund_payment", "refund_status", "1602").select(
            d("id").alias("id"), d("order_id").alias("order_id"), d("sku_id").alias("sku_id"),
            d("payment_type").alias("payment_type_code"), d("callback_time").alias("callback_time"),
            to_money(d("total_amount")).alias("refund_amount"), F.col("ts_raw").alias("ts"),
            "msg_partition", "msg_offset"),
        F.col("id"), ["order_id", "sku_id", "payment_type_code", "callback_time", "refund_amount", "ts",
                      "msg_partition", "msg_offset"], pick=F.min_by).withColumnRenamed("_k", "id")
    done = status_reached(ch, "order_refund_info", "refund_status", "0705").select(
        d("order_id").alias("order_id"), d("sku_id").alias("sku_id"),
        d("refund_num").try_cast("bigint").alias("refund_num"), "msg_offset")
    done = (done.groupBy("order_id", "sku_id")
            .agg(F.min_by("refund_num", "msg_offset").alias("refund_num")))
    refunded = latest_by_key(
        status_reached(ch, "order_info", "order_status", "1006").select(
            d("id").alias("order_id"), d("user_id").alias("user_id"), d("province_id").alias("province_id"),
            "msg_offset"),
        F.col("order_id"), ["user_id", "province_id"], pick=F.min_by).withColumnRenamed("_k", "order_id")
    ptype = dic.select(F.col("dic_code").alias("payment_type_code"), F.col("dic_name").alias("payment_type_name"))
    return (pays.join(done, ["order_id", "sku_id"], "inner").join(refunded, "order_id", "inner")
            .join(ptype, "payment_type_code", "inner")
            .withColumn("date_id", F.substring("callback_time", 1, 10))
            .select(*REFUND_PAYMENT_COLUMNS, *INTERNAL))


def refund_payment_facts_rows(spark: SparkSession, base: str) -> DataFrame:
    return refund_payment_rows(landed_binlog(spark, base, *REFUND_PAYMENT_TABLES), dims.dictionary(spark, base))


def refund_payment_facts(spark: SparkSession, base: str) -> DataFrame:
    return refund_payment_facts_rows(spark, base).select(*REFUND_PAYMENT_COLUMNS)


# ---------------------------------------------------------------- coupons

def coupon_use_facts(spark: SparkSession, base: str) -> DataFrame:
    """Coupons received, used in an order and paid for, one row per event.

    A coupon handed back, a longer expiry and a deletion are no events. A coupon that is used
    again after it was handed back gives a further row."""
    ch = change_plans.canonical_changes(spark, base, (topics.SHOP_BINLOG, topics.COUPON_BINLOG))
    ch = table_changes(ch.where(F.col("db") == change_plans.SHOP_DB), "coupon_use", "insert", "update")
    moved = (F.col("op") == "update") & old("coupon_status").isNotNull()
    event = (F.when(F.col("op") == "insert", "receipt")
             .when(moved & (d("coupon_status") == "1402"), "use")
             .when(moved & (d("coupon_status") == "1403"), "payment"))
    time = (F.when(F.col("event") == "receipt", d("get_time")).when(F.col("event") == "use", d("using_time"))
            .otherwise(d("used_time")))
    return (ch.withColumn("event", event).where(F.col("event").isNotNull())
            .select("event", *[d(c).alias(c) for c in ("id", "coupon_id", "user_id", "order_id")],
                    time.alias("event_time"), F.substring(time, 1, 10).alias("date_id"), F.col("ts_raw").alias("ts")))


# ---------------------------------------------------------------- comments and carts

COMMENT_COLUMNS = ("id", "user_id", "nick_name", "sku_id", "spu_id", "order_id", "appraise_code",
                   "appraise_name", "comment_txt", "create_time")


def comment_rows(comments: DataFrame, dic: DataFrame, create_time: Column) -> DataFrame:
    rows = comments.select(
        d("id").alias("id"), d("user_id").alias("user_id"), d("nick_name").alias("nick_name"),
        d("sku_id").alias("sku_id"), d("spu_id").alias("spu_id"), d("order_id").alias("order_id"),
        d("appraise").alias("appraise_code"), d("comment_txt").alias("comment_txt"),
        create_time.alias("create_time"), "msg_offset")
    rows = latest_by_key(rows, F.col("id"), ["user_id", "nick_name", "sku_id", "spu_id", "order_id",
                                             "appraise_code", "comment_txt", "create_time"]).withColumnRenamed("_k", "id")
    names = dic.select(F.col("dic_code").alias("appraise_code"), F.col("dic_name").alias("appraise_name"))
    return rows.join(names, "appraise_code", "inner").select(*COMMENT_COLUMNS)


def comment_facts(spark: SparkSession, base: str) -> DataFrame:
    comments = table_changes(binlog(spark, base), "comment_info", "insert")
    return comment_rows(comments, dims.dictionary(spark, base), d("create_time"))


CART_COLUMNS = ("id", "user_id", "sku_id", "cart_price", "sku_num", "sku_name", "is_checked", "create_time",
                "operate_time", "is_ordered", "order_time", "source_type", "source_id", "ts")


def added_quantity(ch: DataFrame) -> Column:
    """Insert: the quantity; update raising ``sku_num``: the increase; otherwise null."""
    new = d("sku_num").try_cast("bigint")
    prev = old("sku_num").try_cast("bigint")
    return (F.when(F.col("op") == "insert", new)
            .when((F.col("op") == "update") & has_old("sku_num") & (new > prev), new - prev))


def cart_add_rows(ch: DataFrame, *carry: str) -> DataFrame:
    carts = ch.where((F.col("tbl") == "cart_info") & F.col("op").isin("insert", "update"))
    qty = added_quantity(carts)
    return carts.select(
        d("id").alias("id"), d("user_id").alias("user_id"), d("sku_id").alias("sku_id"),
        to_money(d("cart_price")).alias("cart_price"), qty.alias("sku_num"), d("sku_name").alias("sku_name"),
        d("is_checked").alias("is_checked"), d("create_time").alias("create_time"),
        d("operate_time").alias("operate_time"), d("is_ordered").alias("is_ordered"),
        d("order_time").alias("order_time"), d("source_type").alias("source_type"),
        d("source_id").alias("source_id"), F.col("ts_raw").alias("ts"), *INTERNAL, *carry
    ).where(F.col("sku_num") > 0)


def cart_add_facts_rows(spark: SparkSession, base: str) -> DataFrame:
    return cart_add_rows(binlog(spark, base))


def cart_add_facts(spark: SparkSession, base: str) -> DataFrame:
    return cart_add_facts_rows(spark, base).select(*CART_COLUMNS)


# ---------------------------------------------------------------- second store

OUTLET_CART_COLUMNS = ("id", "user_id", "sku_id", "cart_price", "sku_num", "sku_name", "img_url",
                       "create_time", "operate_time", "ts")


def outlet_changes(spark: SparkSession, base: str) -> DataFrame:
    return change_plans.changes_of(spark, base, topics.OUTLET_CDC)


def outlet_cart_add_facts(spark: SparkSession, base: str) -> DataFrame:
    carts = outlet_changes(spark, base).where((F.col("tbl") == "cart_info") & F.col("op").isin("insert", "update"))
    epoch_text = lambda c: F.when(c.isNotNull(), ms_to_wall_text(c.try_cast("bigint"), 0))
    return carts.select(
        d("id").alias("id"), d("user_id").alias("user_id"), d("sku_id").alias("sku_id"),
        to_money(d("cart_price")).alias("cart_price"), added_quantity(carts).alias("sku_num"),
        d("sku_name").alias("sku_name"), d("img_url").alias("img_url"),
        epoch_text(d("create_time")).alias("create_time"), epoch_text(d("operate_time")).alias("operate_time"),
        F.floor(F.col("ts_raw") / 1000).cast("long").alias("ts")
    ).where(F.col("sku_num") > 0)


def outlet_comment_facts(spark: SparkSession, base: str) -> DataFrame:
    comments = outlet_changes(spark, base).where((F.col("tbl") == "comment_info") & (F.col("op") == "insert"))
    created = F.when(d("create_time").isNotNull(), ms_to_wall_text(d("create_time").try_cast("bigint"), 0))
    return comment_rows(comments, dims.dictionary(spark, base), created)


def outlet_change_mirror(spark: SparkSession, base: str) -> DataFrame:
    """Distinct outlet change messages that carry ``op`` and ``source``, value unchanged."""
    first = topics.read_first_deliveries(spark, base, topics.OUTLET_CDC)
    j = F.from_json("value", "op string, source map<string,string>")
    return (first.select("msg_offset", "value", j.alias("j"))
            .where(F.col("j.op").isNotNull() & F.col("j.source").isNotNull())
            .select("msg_offset", F.col("j.source")["table"].alias("tbl"), F.col("j.op").alias("op"), "value"))


# ---------------------------------------------------------------- routing

DEFAULT_CONVENTION_TABLES = ("order_info", "order_detail", "cart_info", "comment_info", "payment_info")


def convention_routing(spark: SparkSession, base: str, tables=DEFAULT_CONVENTION_TABLES) -> DataFrame:
    """Changes of listed tables to ``topic_<table>`` (inserts) or ``topic_<table>_u``
    (updates); deletes and bootstrap markers are not routed."""
    first = topics.read_first_deliveries(spark, base, topics.SHOP_BINLOG)
    j = F.from_json("value", "database string, table string, type string")
    rows = first.select("msg_offset", "value", j.alias("j")).where(
        (F.col("j.database") == change_plans.SHOP_DB) & F.col("j.table").isin(*tables))
    topic = (F.when(F.col("j.type") == "update", F.concat(F.lit("topic_"), F.col("j.table"), F.lit("_u")))
             .when(F.col("j.type").isin("insert", "bootstrap-insert"), F.concat(F.lit("topic_"), F.col("j.table"))))
    return rows.select("msg_offset", topic.alias("topic"), "value").where(F.col("topic").isNotNull())


def routed_fact_rows(spark: SparkSession, base: str) -> DataFrame:
    return route_facts(change_plans.changes_of(spark, base, topics.SHOP_BINLOG), dims.dim_rule_versions(spark, base))


def fact_rule_tables(versions: DataFrame) -> list[str]:
    return rule_ops.ruled_tables(versions, rule_ops.FACT_RULE_TABLE)


def route_facts(ch: DataFrame, versions: DataFrame) -> DataFrame:
    """Changes as rows of the fact tables that the rules of their time name."""
    ch = ch.where(F.col("tbl").isin(*fact_rule_tables(versions)) & F.col("op").isin("insert", "update", "delete"))
    routed = rule_ops.route_by_rules(ch, versions, rule_ops.FACT_RULE_TABLE,
                                     F.col("ts_raw") * F.lit(1000),
                                     [("tbl", "source_table"), ("op", "source_type")])
    return routed.select(F.col("rule_sink_table").alias("sink_table"), F.col("ts_raw").alias("ts"),
                         rule_ops.keep_listed_columns(F.col("data"), F.col("rule_sink_columns")).alias("data"),
                         *INTERNAL)


def routed_facts(spark: SparkSession, base: str) -> DataFrame:
    """Single-table facts named by the live fact rules, pruned to the listed columns."""
    return routed_fact_rows(spark, base).select("sink_table", "ts", "data")


def order_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    rows = table_changes(binlog(spark, base), "order_info", "update").where(has_old("order_status"))
    return rows.select("msg_offset", d("id").alias("order_id"), old("order_status").alias("from_status"),
                       d("order_status").alias("to_status"), d("operate_time").alias("change_time"),
                       F.col("ts_raw").alias("ts"))
