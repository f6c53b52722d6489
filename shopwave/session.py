"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "shopwave", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session tuned for the warehouse jobs.

    AQE re-plans joins from runtime sizes (so small dimensions are broadcast only after
    their size is measured) and splits skewed shuffle partitions. The UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session may go without:
    there a fresh folder of this machine is used. On a cluster executors would not see
    each other's files in it, so a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="shopwave-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def shared_folder(spark: SparkSession) -> str:
    """Name a new folder for intermediate files inside the shared checkpoint folder. It
    is deleted when the application ends."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    path, fs = _file_system(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def stored(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back: later steps
    neither recompute it nor depend on the executors that made it. With ``partition_by``,
    a step that filters on those columns opens only the files it needs."""
    folder = shared_folder(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(f"{folder}/table")
    out = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")
    out._stored_folder = folder
    return out


def drop_stored(spark: SparkSession, df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing reads it."""
    path, fs = _file_system(spark, df._stored_folder)
    fs.delete(path, True)


def table_path(base: str, name: str) -> str:
    """Path of one raw table stored as ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")
