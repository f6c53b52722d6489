"""Search keyword extraction.

Each distinct search phrase is split into its distinct keywords. Non-ideograph words
come straight from a regex. Ideograph runs are segmented left to right, each time taking
the longest word-list entry that starts at the current position, or else one character:

1. every distinct run is expanded into its candidate substrings (start, length up to the
   longest listed word) and joined with the word list, giving the longest match at each
   start;
2. a higher-order ``aggregate`` walks the per-start lengths of one run, jumping over
   each taken word.

Runs are deduplicated before expansion, so the work grows with the vocabulary of
phrases, not with search traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.functions.keywords import ideograph_runs, normalized_word, word_runs
from shopwave.plans import logs
from shopwave.session import table_path
from shopwave.sources import topics


def word_list(spark: SparkSession, base: str) -> DataFrame:
    raw = spark.read.parquet(table_path(base, topics.KEYWORD_DICT))
    return (raw.select(normalized_word(F.col("word")).alias("word"))
            .where(F.length("word") > 0).distinct())


def segment_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """``run, token`` for each distinct ideograph run (column ``run``)."""
    longest = words.agg(F.max(F.length("word"))).first()[0] or 1
    runs = runs.select("run").distinct().withColumn("n", F.length("run"))
    starts = runs.select("run", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("pos"))
    cands = starts.select(
        "run", "pos",
        F.explode(F.sequence(F.lit(2), F.least(F.lit(longest), F.col("n") - F.col("pos")))).alias("len")
    ) if longest >= 2 else None
    best = starts.select("run", "pos", F.lit(1).alias("len"))
    if cands is not None:
        hits = (cands.withColumn("word", F.substring("run", F.col("pos") + 1, F.col("len")))
                .join(words, "word", "left_semi").select("run", "pos", "len"))
        best = best.unionByName(hits)
    best = best.groupBy("run", "pos").agg(F.max("len").alias("len"))
    lengths = (best.groupBy("run")
               .agg(F.array_sort(F.collect_list(F.struct("pos", "len"))).alias("pl")))
    walk = F.aggregate(
        F.col("pl"),
        F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("toks")),
        lambda acc, x: F.when(
            x["pos"] == acc["next"],
            F.struct((x["pos"] + x["len"]).alias("next"),
                     F.array_append(acc["toks"], F.substring(F.col("run"), x["pos"] + 1, x["len"])).alias("toks"))
        ).otherwise(acc),
        lambda acc: acc["toks"])
    return lengths.select("run", F.explode(walk).alias("token"))


def phrase_keywords(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrase, keyword`` (distinct) for a table of phrases (column ``phrase``)."""
    distinct = phrases.select("phrase").where(F.col("phrase").isNotNull()).distinct()
    lowered = distinct.withColumn("low", F.lower("phrase"))
    latin = lowered.select("phrase", F.explode(word_runs(F.col("low"))).alias("keyword"))
    runs = lowered.select("phrase", F.explode(ideograph_runs(F.col("low"))).alias("run"))
    tokens = segment_runs(runs, words)
    han = runs.join(tokens, "run", "inner").select("phrase", F.col("token").alias("keyword"))
    return latin.unionByName(han).where(F.length("keyword") > 0).distinct()


def search_phrases(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("item_type") == "keyword").select(F.col("item").alias("phrase"))


def keyword_tokens(spark: SparkSession, base: str) -> DataFrame:
    return phrase_keywords(search_phrases(logs.page_log(spark, base)), word_list(spark, base))
