"""Comment appraisal model: predict good / neutral / bad from the comment text.

A Spark ML pipeline trained on the shop's own comments:

* tokens: lower-cased words of letters and digits, plus single ideographs (comments mix
  English and Chinese, and Chinese has no spaces), and their bigrams;
* hashed term frequencies weighted by IDF, without the hash values that no comment has: their
  coefficients would stay zero, yet travel to the driver in every step of the training;
* multinomial logistic regression with class weights inversely proportional to class
  frequency, so the rarer neutral and bad codes keep their recall.

Comments whose id is divisible by 5 are held out for scoring and never trained on. The
fitted pipeline is saved for reuse.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, SQLTransformer, StringIndexer, VarianceThresholdSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.plans import facts
from shopwave.session import checkpoint_dir, stored

CODES = ("1201", "1202", "1203")
HOLD_OUT_MODULUS = 5
FEATURES = 1 << 18

TOKENIZE = ("SELECT *, regexp_extract_all(lower(coalesce(comment_txt, '')), "
            "'[\\\\p{L}\\\\p{N}&&[^\\\\p{IsIdeographic}]]+|\\\\p{IsIdeographic}', 0) AS words FROM __THIS__")


def labelled_comments(spark: SparkSession, base: str) -> DataFrame:
    """``id, comment_txt, appraise_code, held_out`` for comments with a good, neutral or
    bad appraisal (one row per comment id)."""
    d = facts.d
    rows = facts.table_changes(facts.binlog(spark, base), "comment_info", "insert").select(
        d("id").alias("id"), d("comment_txt").alias("comment_txt"), d("appraise").alias("appraise_code"),
        "msg_offset")
    rows = facts.latest_by_key(rows, F.col("id"), ["comment_txt", "appraise_code"]).withColumnRenamed("_k", "id")
    rows = rows.where(F.col("appraise_code").isin(*CODES))
    return rows.withColumn("held_out", (F.col("id").try_cast("bigint") % HOLD_OUT_MODULUS) == 0)


def build_pipeline() -> Pipeline:
    tokens = SQLTransformer(statement=TOKENIZE)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    both = SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=FEATURES)
    idf = IDF(inputCol="tf", outputCol="weighted", minDocFreq=1)
    occurring = VarianceThresholdSelector(featuresCol="weighted", outputCol="features", varianceThreshold=0.0)
    label = StringIndexer(inputCol="appraise_code", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(family="multinomial", regParam=0.01, elasticNetParam=0.0, maxIter=200,
                            weightCol="weight", featuresCol="features", labelCol="label")
    return Pipeline(stages=[tokens, bigrams, both, tf, idf, occurring, label, lr])


def with_class_weights(train: DataFrame) -> DataFrame:
    """Weight each comment by total / (classes × class count)."""
    counts = train.groupBy("appraise_code").agg(F.count(F.lit(1)).alias("n"))
    total = train.count()
    k = counts.count()
    return train.join(counts, "appraise_code").withColumn(
        "weight", (F.lit(float(total)) / (F.lit(float(k)) * F.col("n"))).cast("double")).drop("n")


def train(comments: DataFrame) -> PipelineModel:
    training = with_class_weights(comments.where(~F.col("held_out")))
    return build_pipeline().fit(training)


def score(model: PipelineModel, comments: DataFrame) -> DataFrame:
    labels = model.stages[-2].labels
    scored = model.transform(comments.where(F.col("held_out")).withColumn("weight", F.lit(1.0)))
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=labels)
    return to_code.transform(scored).select("id", "appraise_code", "predicted_code")


def comment_appraise_model(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Train on non-held-out comments, save the model, score the held-out ones."""
    comments = stored(labelled_comments(spark, base))
    model = train(comments)
    path = model_path or os.path.join(checkpoint_dir(spark), "models", "comment_appraise")
    model.write().overwrite().save(path)
    return score(model, comments)
