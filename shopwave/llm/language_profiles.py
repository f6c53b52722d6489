"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of signs. Three letters in a row are bound into
one vector: the product of the first one's vector rotated twice, the second one's rotated
once and the third one's. A text is the sum over its letter triples, and a language the
sum over its training texts. A text is given the language whose profile points most
nearly in its own direction.

Sums of bound vectors are linear in the counts of the triples, so texts are counted
first and multiplied by the table of triple vectors once.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.session import table_path

DIMENSIONS, SYMBOLS = 512, 32
TRIPLES = SYMBOLS ** 3
UNKNOWN = "und"
#: Texts with fewer triples are too short to tell a strange language from a known one.
JUDGED_TRIPLES = 128


@functools.cache
def _symbol_of() -> np.ndarray:
    """Symbol per code point: 0 for all but letters, 1 to 26 for a to z, 27 to 31 shared by
    all other letters."""
    letter = np.array([chr(i).isalpha() for i in range(0x110000)])
    code = np.arange(0x110000)
    out = np.where(letter, 27 + code * 7 % 5, 0).astype(np.uint16)
    out[97:123] = np.arange(1, 27)
    return out


@functools.cache
def _triple_vectors() -> np.ndarray:
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    pairs = np.roll(letters, 2, axis=1)[:, None] * np.roll(letters, 1, axis=1)[None]
    return (pairs[:, :, None] * letters[None, None]).reshape(TRIPLES, DIMENSIONS)


def count_triples(text: str | None) -> np.ndarray | None:
    """How often each triple of symbols occurs in the whole text; None without letters.
    Case and what stands between words do not matter."""
    if not text:
        return None
    symbols = _symbol_of()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not symbols.any():
        return None
    symbols = np.concatenate((np.zeros(1, np.uint16), symbols, np.zeros(1, np.uint16)))
    symbols = symbols[np.concatenate(([True], (symbols[1:] > 0) | (symbols[:-1] > 0)))]
    return np.bincount(symbols[:-2] * 1024 + symbols[1:-1] * 32 + symbols[2:], minlength=TRIPLES)


def _bundle(batches):
    """The sum of the text vectors per language within a task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            found = count_triples(text.as_py())
            if found is not None:
                counts[lang] = counts.get(lang, 0) + found
    profiles = [(c @ _triple_vectors()).astype(np.float64) for c in counts.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(profiles, pa.list_(pa.float64()))], ["lang", "profile"])


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One profile per language of ``text, lang``. Rows without either are left out. Only
    the sums, a few numbers per language, reach the driver."""
    sums = (labelled.where("text is not null and lang is not null").select("text", "lang").mapInArrow(_bundle, "lang string, profile array<double>")
            .select("lang", F.posexplode("profile").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value")))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("profile")).orderBy("lang").collect()
    return {r.lang: np.array([x.value for x in r.profile]) for r in rows}


def _nearest(profiles: dict[str, np.ndarray]):
    """A function of a text: its nearest language, the cosine, the lead over the second
    language and the number of triples."""
    names = list(profiles)
    directions = np.stack([p / (np.linalg.norm(p) or 1) for p in profiles.values()]).astype(np.float32) if names else None

    def find(text: str | None) -> tuple[str, float, float, int]:
        counts = count_triples(text) if names else None
        if counts is None:
            return UNKNOWN, 0.0, 0.0, 0
        used = np.flatnonzero(counts)
        vector = counts[used].astype(np.float32) @ _triple_vectors()[used]
        near = directions @ vector / (np.linalg.norm(vector) or 1)
        second = np.partition(near, -2)[-2] if len(near) > 1 else 0
        return names[int(near.argmax())], float(np.clip(near.max(), 0, 1)), float(near.max() - second), int(counts.sum())
    return find


def _compare(profiles: dict[str, np.ndarray]):
    find = _nearest(profiles)

    def run(batches):
        for batch in batches:
            found = [find(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` per row: the nearest profile and its cosine, cut to
    0..1. Null texts and texts without letters are ``und`` with score 0, as is every text
    when no language was learned. Other columns of ``docs`` are ignored."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_compare(profiles), "doc_id long, lang_pred string, score double")


def is_held_out(doc_id):
    """A quarter of all documents, by a checksum of the id, is kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = spark.read.parquet(table_path(base, "documents"))
    found = identify_languages(docs, learn_profiles(docs.where(~is_held_out(F.col("doc_id")))))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def learn_limits(labelled: DataFrame, profiles: dict[str, np.ndarray]) -> dict[str, tuple[float, float]]:
    """Per language, half the cosine and half the lead that 99 of 100 of its labelled texts
    reach. Percentiles hold where a few labelled texts are gibberish themselves."""
    find = _nearest(profiles)

    def run(batches):
        for batch in batches:
            rows = [(lang, *found[1:3]) for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist())
                    if (found := find(text.as_py()))[0] == lang and found[3] >= JUDGED_TRIPLES]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64()), pa.array([r[2] for r in rows], pa.float64())],
                                             ["lang", "score", "lead"])

    scored = labelled.where("text is not null and lang is not null").select("text", "lang").mapInArrow(run, "lang string, score double, lead double")
    limits = scored.groupBy("lang").agg(*(F.percentile_approx(c, 0.01, 1000).alias(c) for c in ("score", "lead"))).collect()
    return {r.lang: (r.score / 2, r.lead / 2) for r in limits}


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents whose language can be told, all columns as they are. Profiles and limits are
    learned from the documents with a ``lang``. Null texts and texts without a letter go, and
    so do gibberish and languages never learned: texts that are both far from their nearest
    language and hardly nearer to it than to the next. Texts under ``JUDGED_TRIPLES`` stay."""
    profiles = learn_profiles(docs)
    find, limits = _nearest(profiles), learn_limits(docs, profiles)

    def told(text: str | None) -> bool:
        lang, score, lead, triples = find(text)
        least_score, least_lead = limits.get(lang, (0.0, 0.0))
        return lang != UNKNOWN and (triples < JUDGED_TRIPLES or score >= least_score or lead >= least_lead)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([told(text.as_py()) for text in batch.column(at)], pa.bool_()))

    at = docs.columns.index("text")
    return docs.mapInArrow(run, docs.schema)
