"""Live routing rules.

Rule rows live in a configuration database and reach the warehouse as Debezium-style
changes. A rule key (the source table for dimension rules, source table and operation
for fact rules) is put by an ``r``/``c``/``u`` change and removed by ``d``; each version
is in force from its change time until the key's next change. A data change is routed
by the version in force at its own time, so rule edits affect later changes only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwave.operators.joins import broadcast_if_small

DIM_RULE_TABLE = "table_process_dim"
FACT_RULE_TABLE = "table_process_dwd"

RULE_KEYS = {DIM_RULE_TABLE: ("source_table",), FACT_RULE_TABLE: ("source_table", "source_type")}
RULE_FIELDS = ("source_table", "source_type", "sink_table", "sink_columns", "sink_row_key",
               "sink_family")


def rule_versions(config_changes: DataFrame) -> DataFrame:
    """Versions of both rule tables from canonical config changes.

    One row per put (``snapshot``/``insert``/``update``) with the rule fields from the
    row image, ``valid_from_ms`` (its ``ts_ms``) and ``valid_to_ms`` (the next change of
    the same key, any operation, or null). Deletes end a version and start none.
    """
    rules = config_changes.where(F.col("tbl").isin(DIM_RULE_TABLE, FACT_RULE_TABLE))
    fields = [F.col("data")[f].alias(f) for f in RULE_FIELDS]
    rows = rules.select(F.col("tbl").alias("rule_table"), "op", "msg_offset",
                        F.col("ts_raw").alias("valid_from_ms"), *fields)
    # A dimension rule is keyed by source table only; fact rules add the operation.
    key_type = F.when(F.col("rule_table") == FACT_RULE_TABLE, F.col("source_type"))
    rows = rows.withColumn("_key_type", key_type)
    w = Window.partitionBy("rule_table", "source_table", "_key_type").orderBy("valid_from_ms", "msg_offset")
    return (rows.withColumn("valid_to_ms", F.lead("valid_from_ms").over(w))
            .where(F.col("op").isin("snapshot", "insert", "update"))
            .withColumn("source_type", key_type)
            .drop("_key_type"))


def route_by_rules(changes: DataFrame, versions: DataFrame, rule_table: str,
                   time_ms: Column, match: Sequence[tuple[str, str]]) -> DataFrame:
    """Attach the rule version in force at ``time_ms`` to each change.

    ``match`` pairs change columns with rule columns (``("tbl", "source_table")``, ...).
    Changes without a rule in force are dropped. Rule versions are configuration-sized
    and broadcast after a size check, so a busy source table is not funnelled into one
    task by a join on its name.
    """
    rules = versions.where(F.col("rule_table") == rule_table).select(
        *[F.col(c).alias(f"rule_{c}") for c in ("source_table", "source_type", "sink_table",
                                                  "sink_columns", "sink_row_key",
                                                  "valid_from_ms", "valid_to_ms")])
    rules = broadcast_if_small(rules)
    t = time_ms
    cond = (t >= F.col("rule_valid_from_ms")) & (
        F.col("rule_valid_to_ms").isNull() | (t < F.col("rule_valid_to_ms")))
    for change_col, rule_col in match:
        cond = cond & (F.col(change_col) == F.col(f"rule_{rule_col}"))
    return changes.join(rules, cond, "inner")


def ruled_tables(versions: DataFrame, rule_table: str) -> list[str]:
    """Source tables that some version of ``rule_table`` names (a short list read from
    configuration), used to drop other tables' changes before their row images are
    parsed."""
    rows = (versions.where(F.col("rule_table") == rule_table).select("source_table")
            .where(F.col("source_table").isNotNull()).distinct().collect())
    return sorted(r.source_table for r in rows)


def stored_columns(versions: DataFrame, rule_table: str) -> list[str]:
    """All column names that some version of ``rule_table`` stores (configuration-sized)."""
    names = versions.where(F.col("rule_table") == rule_table).select(F.explode(F.split("sink_columns", ",")).alias("name"))
    return sorted(r.name for r in names.distinct().collect())


def keep_listed_columns(data: Column, sink_columns: Column) -> Column:
    """The entries of ``data`` whose key is named in the comma list (exact names)."""
    names = F.split(sink_columns, ",")
    return F.map_filter(data, lambda k, v: F.array_contains(names, k))
