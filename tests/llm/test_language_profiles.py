"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import os
import random
import string

from pyspark.sql import functions as F

from shopwave.llm.language_profiles import document_languages, identify_languages, keep_identified, learn_profiles


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, base).join(spark.read.parquet(os.path.join(base, "documents.parquet")), "doc_id")
    right, total, low, high = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert total > 200 and right >= 0.97 and 0 <= low <= high <= 1


ROWS = [(1, "the cat and the dog were there", "en", 1), (2, "der Hund und die Katze waren dort", "de", 1), (3, None, "en", 1), (4, "", "en", 1),
        (5, "12 34!", None, 1), (6, "the dog was there " * 9000, None, 1), (7, "日本語", None, 1), (1, "the cat and the dog were there", "en", 1)]


def test_odd_texts(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, score int")
    got = identify_languages(docs, learn_profiles(docs)).collect()
    assert len(got) == len(ROWS)
    by_doc = {r.doc_id: r for r in got}
    assert [by_doc[i].lang_pred for i in (1, 2, 6)] == ["en", "de", "en"]
    assert all(by_doc[i].lang_pred == "und" and by_doc[i].score == 0 for i in (3, 4, 5))
    assert by_doc[7].lang_pred in ("en", "de")
    kept = keep_identified(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [1, 1, 2, 6, 7]


def test_gibberish_and_unlearned_languages_go(spark, data_root):
    """Random letters and Finnish words, made up for the test, among clean documents."""
    rng = random.Random(1)
    finnish = "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan oikeuksiltaan heille on annettu järki omatunto".split()
    strange = [" ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(200)) for _ in range(5)]
    strange += [" ".join(rng.choices(finnish, k=200)) for _ in range(5)]
    clean = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).select("doc_id", "text", "lang")
    planted = spark.createDataFrame([(-1 - i, text, "en") for i, text in enumerate(strange)], clean.schema)
    kept = keep_identified(clean.unionByName(planted))
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == clean.count()


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert learn_profiles(docs) == {}
    assert [r.lang_pred for r in identify_languages(docs, {}).collect()] == ["und"]
    assert identify_languages(docs.limit(0), {}).count() == 0
