"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, base)``, where ``docs`` is what the stage before it kept and
``base`` the folder of corpus tables. All but the last return the columns of ``documents``.
Documents are told apart by their rows, so ids may be missing or repeat: of equal rows one stays,
and different texts with one id are different documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.llm.language_profiles import keep_identified
from shopwave.llm.near_duplicates import near_duplicate_rows
from shopwave.llm.packing import pack_texts
from shopwave.llm.private_data import redact
from shopwave.llm.rows import numbered
from shopwave.llm.source_mixing import mix_sources, with_domain
from shopwave.session import stored, table_path


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of every near-duplicate group, and one of equal rows."""
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), "doc.text")
    return rows.join(near_duplicate_rows(texts).where("kept"), "row", "left_semi").select("doc.*")


def redact_private_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Bring domains, languages and sources to their weights, each document at most once."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    taken = mix_sources(with_domain(rows.select(F.col("key").alias("doc_id"), "doc.lang", "doc.source", "doc.text")), share=0.8, max_epochs=1)
    return rows.join(taken.select(F.col("doc_id").alias("key")), "key", "left_semi").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return pack_texts(docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_private_data", redact_private_data),
    ("mix_to_weights", mix_to_weights),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table. What a stage keeps is written to the shared
    folder before the next one reads it."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base))
    return STAGES[-1][1](spark, docs, base)
