"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    columns = docs.schema.simpleString()
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.schema.simpleString() == columns and 0 < docs.count() <= before
        assert docs.select("doc_id").distinct().count() == docs.count()
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == before


def test_run(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 0


def test_odd_rows(spark):
    """Rows made up for the test: three equal ones, two texts under one id, and none with an id."""
    words = [" ".join(f"{w}{(i * 7 + j * j) % 97}" for j, w in enumerate(["river", "stone", "cloud", "paper"] * 12)) for i in range(6)]
    rows = [(1, words[0], "en", "a")] * 3 + [(2, words[1] + " mail one@mail.example.com", "en", "a"), (2, words[2], "en", "b"), (None, words[3] + " mail two@mail.example.com", "en", None),
                                           (4, None, "en", "a"), (5, "", None, "a"), (6, words[1] + " mail one@mail.example.com", "en", "c")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text or "") for r in unique.collect()) == sorted([(1, words[0]), (2, rows[3][1]), (2, words[2]), (0, rows[5][1]), (4, ""), (5, "")])
    clean = corpus_pipeline.redact_private_data(spark, unique, "")
    want = sorted([words[0], words[1] + " mail [EMAIL]", words[2], words[3] + " mail [EMAIL]"])
    assert sorted(r.text for r in clean.collect() if r.text) == want
    packed = corpus_pipeline.pack_sequences(spark, clean, "").collect()
    assert sorted(r.text for r in packed) == want and len({(r.sequence_id, r.position) for r in packed}) == 4
    assert corpus_pipeline.mix_to_weights(spark, clean, "").count() <= 4
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").isEmpty()
