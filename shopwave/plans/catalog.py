"""Register warehouse tables in the session's metadata catalog.

Dimension tables are written once as parquet under the warehouse folder (one folder per
dimension, from ``dim_sync``) together with the five app log tables, and registered as
external tables so that any engine sharing the metastore can list and query them. With
Spark's built-in in-memory catalog the registration lives only as long as the session;
a cluster configured with a shared Hive metastore keeps it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.plans import dims, logs
from shopwave.session import drop_stored, stored

DATABASE = "shopwave"
LOG_TABLES = {
    "dwd_traffic_page": "page_log",
    "dwd_traffic_start": "start_log",
    "dwd_traffic_err": "err_log",
    "dwd_traffic_display": "display_log",
    "dwd_traffic_action": "action_log",
}


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def _register(spark: SparkSession, database: str, name: str, path: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")


def register_tables(spark: SparkSession, base: str, root: str, database: str = DATABASE) -> DataFrame:
    """Write and register the dimension and log tables; returns the registered list."""
    registered = []
    dim_rows = dims.dim_sync(spark, base)
    dim_path = os.path.join(root, database, "dimensions")
    (dim_rows.select("sink_table", "row_key", "data").write.mode("overwrite")
     .partitionBy("sink_table").parquet(dim_path))
    names = [r[0] for r in spark.read.parquet(dim_path).select("sink_table").distinct().collect()]
    for name in sorted(names):
        path = os.path.join(dim_path, f"sink_table={name}")
        _register(spark, database, name, path)
        registered.append((name, "dimension", path))
    records = stored(logs.parsed_records(spark, base))
    tables = logs.log_tables(records)
    for name, table in LOG_TABLES.items():
        path = os.path.join(root, database, name)
        tables[table].write.mode("overwrite").parquet(path)
        _register(spark, database, name, path)
        registered.append((name, "log", path))
    drop_stored(spark, records)
    return spark.createDataFrame(registered, "table_name string, kind string, location string")


def register_dim_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Register the tables under the session's warehouse folder and list the catalog."""
    listed = register_tables(spark, base, warehouse_dir(spark))
    tables = {t.name for t in spark.catalog.listTables(DATABASE)}
    return listed.where(F.col("table_name").isin(*tables) if tables else F.lit(False))
