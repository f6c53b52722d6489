"""Tell rows apart that may share an id or have none."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwave.session import stored

ROW = "struct<file:bigint,at:bigint>"


def numbered(table: DataFrame) -> DataFrame:
    """``row`` and ``doc``, which holds all columns of ``table``. ``row`` differs between any two
    rows and stays the same however often the result is computed.

    Rows that were read from Parquet files, and perhaps filtered, are known by their file and
    their place in it. Any other table is written to the shared folder first.
    """
    try:
        row = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
        return table.select(row.cast(ROW).alias("row"), F.struct("*").alias("doc"))
    except AnalysisException:
        number = F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("at"))
        return stored(table.select(number.cast(ROW).alias("row"), F.struct("*").alias("doc")))
