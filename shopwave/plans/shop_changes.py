"""The shop's changes read once for a job that builds several tables from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.operators import rules as rule_ops
from shopwave.plans import changes, dims, facts
from shopwave.session import drop_stored, stored
from shopwave.sources import topics

FACT_SOURCES = {*facts.LINE_TABLES, *facts.REFUND_PAYMENT_TABLES, "payment_info", "cart_info", "comment_info"}


class ShopChanges:
    """Initial load and binlog, parsed and written to the shared folder with a partition per
    table. Parsing costs more than most tables built from it, so it is done once a job.

    ``binlog`` are the changes of the shop's own database, ``routed`` the rows of the fact tables
    that live rules name, ``dimensions`` the current rows of all dimensions."""

    def __init__(self, spark: SparkSession, base: str):
        versions = stored(dims.dim_rule_versions(spark, base))
        tables = FACT_SOURCES | {*facts.fact_rule_tables(versions), *rule_ops.ruled_tables(versions, rule_ops.DIM_RULE_TABLE)}
        parsed = changes.canonical_changes(spark, base, (topics.SHOP_SNAPSHOT, topics.SHOP_BINLOG))
        self._landed = stored(parsed.where(F.col("tbl").isin(*tables)), partition_by=("source", "tbl"))
        of_shop, from_binlog = F.col("db") == changes.SHOP_DB, F.col("source") == topics.SHOP_BINLOG
        self.binlog: DataFrame = self._landed.where(from_binlog & of_shop)
        self.routed: DataFrame = facts.route_facts(self._landed.where(from_binlog), versions)
        self.dimensions: DataFrame = stored(dims.current_rows(self._landed.where(of_shop), versions), partition_by=("sink_table",))

    def drop(self) -> None:
        """Delete the landed changes once nothing reads them. ``dimensions`` stay."""
        drop_stored(self._landed.sparkSession, self._landed)
