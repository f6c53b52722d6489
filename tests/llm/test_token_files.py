"""Token files: exact round trips, access to single documents, and words against whole texts."""

from __future__ import annotations

import functools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopwave.llm import token_files
from shopwave.llm.token_files import TokenFile, WordEncoder, document_token_ids, read_token_files, read_tokenizer, train_dictionary, write_token_files
from shopwave.session import shared_folder


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer()


@functools.cache
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary)


def whole(vocabulary, text):
    return tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids + [2]


def test_words_encode_like_whole_texts(vocabulary):
    rng = random.Random(4)
    parts = ["word", "Words", " ", "  ", "\n", "\r\n", "\t", " ", " ", "\x1c", "don't", "'", "re", "42", "é", "e", "́", " ́", "ΟΔΟΣ", "Σ", "日本",
             "!?", "<|endoftext|>", "<|startoftext|>", "<|", "İ", "ᄒ", "ᅡ", "\x00", "​", "👩‍👩‍👧", "a" * 70]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 3, 12, 60]))) for _ in range(1500)] + [None]
    encoder = WordEncoder(vocabulary, 2)
    for a in range(0, len(texts), 500):
        for text, ids in zip(texts[a:a + 500], encoder.encode(pa.array(texts[a:a + 500], pa.string())), strict=True):
            assert ids.tolist() == whole(vocabulary, text), repr(text)


def test_forgetting_words_changes_nothing(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    encoder = WordEncoder(vocabulary, 2)
    for text in ("one two three four", "two five", "one six two seven", ""):
        assert [ids.tolist() for ids in encoder.encode(pa.array([text, text]))] == [whole(vocabulary, text)] * 2


def test_vocabulary_with_spaces_in_its_tokens():
    vocabulary = read_tokenizer("byte_bpe_50k.json")
    texts = ["two  words\n here", " ", None]
    assert [ids.tolist() for ids in WordEncoder(vocabulary, 2).encode(pa.array(texts))] == [whole(vocabulary, t) for t in texts]


def test_round_trip(spark, vocabulary, monkeypatch):
    rows = [(7, "A small text.", 1), (3, None, 1), (5, "", 1), (9, "long " * 300_000, 1), (7, "A small text.", 1), (7, "another", 1), (None, "no id", 1), (-4, "ids 1 2 3", 1),
            (3_000_000_000_000, "far", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(3)
    folder = shared_folder(spark)
    files = write_token_files(docs, folder, vocabulary, end_id=2)
    got = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(files, folder).collect())
    want, start = [], 0
    for doc_id, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] or "")):
        ids = whole(vocabulary, text)
        want.append((start, doc_id, ids))
        start += len(ids)
    assert got == want
    with fs.LocalFileSystem().open_input_stream(f"{folder.removeprefix('file:')}/dictionary", compression=None) as file:
        dictionary = file.read()
    found = []
    for row in files.collect():
        with fs.LocalFileSystem().open_input_file(f"{folder.removeprefix('file:')}/{row.file}") as file:
            one = TokenFile(file, dictionary)
            found += [one.find(5)] if one.find(5) is not None else []
            assert one.find(6) is None
            with pytest.raises(ValueError):
                TokenFile(file, b"another dictionary")
    assert [ids.tolist() for ids in found] == [[2]]


def test_no_documents(spark, vocabulary):
    folder = shared_folder(spark)
    assert read_token_files(write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, vocabulary, 2), folder).count() == 0


def test_shared_dictionary_shrinks_short_arrays():
    import zstandard
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 49000, 12).astype("<u2").tobytes() for _ in range(200)]
    samples = [b"".join(phrases[i] for i in rng.integers(0, 200, 6)) for _ in range(2000)]
    dictionary = zstandard.ZstdCompressionDict(train_dictionary(samples))
    alone, shared = zstandard.ZstdCompressor(), zstandard.ZstdCompressor(dict_data=dictionary)
    assert 2 * sum(len(shared.compress(s)) for s in samples) < sum(len(alone.compress(s)) for s in samples)
    assert train_dictionary([]) == b""


def test_job_equals_encoding_each_document(spark, vocabulary, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    want, start = set(), 0
    for row in docs:
        ids = np.array(whole(vocabulary, row.text), "<u4")
        want.add((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in document_token_ids(spark, sf0001).select("doc_id", "start", "n_tokens", F.col("ids_crc32")).collect()} == want
