"""Dimension jobs: rule-driven dimension tables and their derived views.

``dim_sync`` keeps every dimension named by a live dimension rule current: the shop's
initial load and binlog are routed by the rule in force at each change's time, pruned to
the rule's columns and merged by row key (non-null cells overwrite, deletes remove the
row). The merge is an aggregation keyed by row key, so merging a new batch into stored
rows gives the same table as merging everything at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwave.functions.money import to_money
from shopwave.operators import rules as rule_ops
from shopwave.operators.merge import cell_history, latest_rows, merge_cells
from shopwave.plans import changes as change_plans
from shopwave.session import checkpoint_dir
from shopwave.sources import cdc, topics

DATA_OPS = ("snapshot", "insert", "update", "delete")


def dim_rule_versions(spark: SparkSession, base: str) -> DataFrame:
    return rule_ops.rule_versions(change_plans.config_changes(spark, base))


def routed_dim_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Data changes joined to the dimension rule in force, with ``sink_table``,
    ``row_key`` and the pruned ``cells``."""
    routed = rule_ops.route_by_rules(changes, versions, rule_ops.DIM_RULE_TABLE,
                                     F.col("ts_raw") * F.lit(1000), [("tbl", "source_table")])
    return (routed
            .withColumn("sink_table", F.col("rule_sink_table"))
            .withColumn("row_key", F.col("data")[F.col("rule_sink_row_key")])
            .withColumn("cells", rule_ops.keep_listed_columns(F.col("data"), F.col("rule_sink_columns")))
            .where(F.col("row_key").isNotNull()))


def merge_dimension_changes(routed: DataFrame) -> DataFrame:
    return merge_cells(routed, ["sink_table", "row_key"], cdc.order_key(), F.col("cells"),
                       F.col("op") == "delete")


def _ruled_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    tables = rule_ops.ruled_tables(versions, rule_ops.DIM_RULE_TABLE)
    data_changes = changes.where(F.col("tbl").isin(*tables) & F.col("op").isin(*DATA_OPS) & F.col("data").isNotNull())
    return routed_dim_changes(data_changes, versions)


def _routed_changes(spark: SparkSession, base: str, versions: DataFrame) -> DataFrame:
    return _ruled_changes(change_plans.shop_changes(spark, base, with_snapshot=True), versions)


def current_rows(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """``sink_table, row_key, data`` of every dimension, from changes of the shop."""
    return merge_dimension_changes(_ruled_changes(changes, versions))


def dim_sync(spark: SparkSession, base: str, sink_tables=None) -> DataFrame:
    """Current rows of every rule-listed dimension: ``sink_table, row_key, data``.

    Only tables named by some dimension rule are read past their envelope, so the
    fact tables that dominate the binlog never have their row images parsed here.
    ``sink_tables`` restricts the work to the rules that feed the listed dimensions.
    """
    versions = dim_rule_versions(spark, base)
    if sink_tables is not None:
        versions = versions.where((F.col("rule_table") != rule_ops.DIM_RULE_TABLE)
                                  | F.col("sink_table").isin(*sink_tables))
    return merge_dimension_changes(_routed_changes(spark, base, versions))


def dim_history(spark: SparkSession, base: str) -> DataFrame:
    """Every past state of each dimension row with the time span it was valid, so that facts
    can be read with the names and prices of their time."""
    versions = dim_rule_versions(spark, base)
    columns = rule_ops.stored_columns(versions, rule_ops.DIM_RULE_TABLE)
    history = cell_history(_routed_changes(spark, base, versions), ["sink_table", "row_key"], cdc.order_key(),
                           F.col("ts_raw"), F.col("cells"), F.col("op") == "delete", columns)
    return history.select("sink_table", "row_key", "data", F.timestamp_seconds("valid_from").alias("valid_from"),
                          F.timestamp_seconds("valid_to").alias("valid_to"))


def dimension(spark: SparkSession, base: str, sink_table: str) -> DataFrame:
    """One dimension table's current rows."""
    return dim_sync(spark, base, (sink_table,)).where(F.col("sink_table") == sink_table).select("row_key", "data")


def materialized_dimensions(spark: SparkSession, base: str, tables) -> DataFrame:
    """Current rows of the listed dimensions, computed once and checkpointed to the
    shared checkpoint folder, for jobs that look up several dimensions."""
    checkpoint_dir(spark)
    return dim_sync(spark, base, tables).where(F.col("sink_table").isin(*tables)).checkpoint()


def dictionary_of(dim_rows: DataFrame) -> DataFrame:
    """The code dictionary ``dic_code, dic_name`` from dimension rows."""
    return dim_rows.where(F.col("sink_table") == "dim_base_dic").select(
        F.col("row_key").alias("dic_code"), F.col("data")["dic_name"].alias("dic_name"))


def provinces_of(dim_rows: DataFrame) -> DataFrame:
    return dim_rows.where(F.col("sink_table") == "dim_base_province").select(
        F.col("row_key").alias("province_id"), F.col("data")["name"].alias("province_name"))


def dictionary(spark: SparkSession, base: str) -> DataFrame:
    """The code dictionary: ``dic_code, dic_name``."""
    return dictionary_of(dim_sync(spark, base, ("dim_base_dic",)))


def provinces(spark: SparkSession, base: str) -> DataFrame:
    return provinces_of(dim_sync(spark, base, ("dim_base_province",)))


PRODUCT_TABLES = ("dim_sku_info", "dim_spu_info", "dim_base_trademark", "dim_base_category3",
                  "dim_base_category2", "dim_base_category1")
PRODUCT_COLUMNS = ("sku_id", "sku_name", "spu_id", "spu_name", "tm_id", "tm_name",
                   "category3_id", "category3_name", "category2_id", "category2_name",
                   "category1_id", "category1_name")


def flatten_products(dims: DataFrame, materialize: bool = True) -> DataFrame:
    """Flatten sku → spu, sku → brand, sku → category3 → category2 → category1.

    Every lookup is a left join by row key, so a missing level leaves itself and the
    levels above it null while keeping the sku. The six tables are catalogue-sized; the
    planner broadcasts them once their measured size allows. Unless the caller passes
    materialized rows, they are computed once and checkpointed to the shared checkpoint
    folder, so the six lookups read one table instead of re-deriving it six times.
    """
    product_dims = dims.where(F.col("sink_table").isin(*PRODUCT_TABLES))
    if materialize:
        checkpoint_dir(dims.sparkSession)
        product_dims = product_dims.checkpoint()

    def table(name):
        return product_dims.where(F.col("sink_table") == name).select("row_key", "data")

    d = F.col("data")
    sku = table("dim_sku_info").select(
        F.col("row_key").alias("sku_id"), d["sku_name"].alias("sku_name"), d["spu_id"].alias("spu_id"),
        d["tm_id"].alias("tm_id"), d["category3_id"].alias("category3_id"))
    spu = table("dim_spu_info").select(F.col("row_key").alias("spu_id"), d["spu_name"].alias("spu_name"))
    tm = table("dim_base_trademark").select(F.col("row_key").alias("tm_id"), d["tm_name"].alias("tm_name"))
    c3 = table("dim_base_category3").select(F.col("row_key").alias("category3_id"),
                                            d["name"].alias("category3_name"),
                                            d["category2_id"].alias("category2_id"))
    c2 = table("dim_base_category2").select(F.col("row_key").alias("category2_id"),
                                            d["name"].alias("category2_name"),
                                            d["category1_id"].alias("category1_id"))
    c1 = table("dim_base_category1").select(F.col("row_key").alias("category1_id"),
                                            d["name"].alias("category1_name"))
    flat = (sku.join(spu, "spu_id", "left").join(tm, "tm_id", "left")
            .join(c3, "category3_id", "left").join(c2, "category2_id", "left")
            .join(c1, "category1_id", "left"))
    return flat.select(*PRODUCT_COLUMNS)


def product_dim_flat(spark: SparkSession, base: str) -> DataFrame:
    return flatten_products(dim_sync(spark, base, PRODUCT_TABLES))


def dim_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return dim_sync(spark, base).groupBy("sink_table").agg(F.count(F.lit(1)).alias("row_count"))


def dim_head(spark: SparkSession, base: str, sink_table: str = "dim_sku_info", n: int = 10) -> DataFrame:
    """The first ``n`` rows of one dimension in row-key byte order (a top-n, by design)."""
    head = dimension(spark, base, sink_table).orderBy("row_key").limit(n)
    return head.select(F.row_number().over(Window.orderBy("row_key")).cast("int").alias("rank"),
                       "row_key", "data")


def table_state_latest(spark: SparkSession, base: str) -> DataFrame:
    """Current row of every shop table: the last change of each key wins whole."""
    ch = (change_plans.shop_changes(spark, base, with_snapshot=True)
          .where(F.col("op").isin(*DATA_OPS)))
    key = F.when(F.col("tbl") == "base_dic", F.col("data")["dic_code"]).otherwise(F.col("data")["id"])
    ch = ch.withColumn("row_key", key).where(F.col("row_key").isNotNull()).withColumn("last_ts", F.col("ts_raw"))
    return latest_rows(ch, ["tbl", "row_key"], cdc.order_key(), ["data", "last_ts"],
                       F.col("op") == "delete")


def rule_versions(spark: SparkSession, base: str) -> DataFrame:
    """History of dimension and fact rules with the span each version was in force."""
    v = dim_rule_versions(spark, base)
    return v.select("rule_table", "source_table", "source_type", "sink_table", "sink_columns",
                    F.when(F.col("rule_table") == rule_ops.DIM_RULE_TABLE, F.col("sink_row_key")).alias("sink_row_key"),
                    F.timestamp_millis("valid_from_ms").alias("valid_from"),
                    F.timestamp_millis("valid_to_ms").alias("valid_to"))


def dim_table_actions(spark: SparkSession, base: str) -> DataFrame:
    """Create/drop actions that dimension rule changes demand of the dimension store."""
    ch = change_plans.config_changes(spark, base).where(F.col("tbl") == rule_ops.DIM_RULE_TABLE)
    after = F.col("data")["sink_table"]
    before = F.when(F.map_contains_key(F.coalesce(F.col("old"), F.create_map().cast("map<string,string>")),
                                       "sink_table"), F.col("old")["sink_table"]).otherwise(after)
    act = F.struct
    actions = (F.when(F.col("op").isin("snapshot", "insert"), F.array(act(F.lit(0).alias("seq"), after.alias("t"), F.lit("create").alias("a"))))
               .when(F.col("op") == "delete", F.array(act(F.lit(0).alias("seq"), after.alias("t"), F.lit("drop").alias("a"))))
               .when(F.col("op") == "update", F.array(act(F.lit(0).alias("seq"), before.alias("t"), F.lit("drop").alias("a")),
                                                        act(F.lit(1).alias("seq"), after.alias("t"), F.lit("create").alias("a")))))
    return (ch.select(F.timestamp_millis("ts_raw").alias("at"), F.explode(actions).alias("x"))
            .select("at", F.col("x.seq").cast("int").alias("seq"), F.col("x.t").alias("sink_table"),
                    F.col("x.a").alias("action")))


def outlet_sku_dim(spark: SparkSession, base: str) -> DataFrame:
    """The second store's sku dimension, merged from its Debezium-style feed under the
    shared dimension rule for ``sku_info``."""
    ch = (change_plans.changes_of(spark, base, topics.OUTLET_CDC)
          .where((F.col("tbl") == "sku_info") & F.col("op").isin(*DATA_OPS) & F.col("data").isNotNull()))
    routed = rule_ops.route_by_rules(ch, dim_rule_versions(spark, base), rule_ops.DIM_RULE_TABLE,
                                     F.col("ts_raw"), [("tbl", "source_table")])
    routed = (routed.withColumn("row_key", F.col("data")["id"]).where(F.col("row_key").isNotNull())
              .withColumn("cells", rule_ops.keep_listed_columns(F.col("data"), F.col("rule_sink_columns"))))
    order = F.struct(F.col("ts_raw"), F.col("msg_offset"))
    merged = merge_cells(routed, ["row_key"], order, F.col("cells"), F.col("op") == "delete")
    return merged.select("row_key", to_money(F.col("data")["price"]).alias("price"), "data")
