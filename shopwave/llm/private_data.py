"""Find and redact personal data and credentials in whole texts, with SQL functions only.

*Certain* spans follow the written form of e-mail addresses, IP addresses, payment cards
(with their check digit) and international phone numbers. Run together with other
numbers, such data escapes those forms. So looser patterns propose further spans, which
may overlap anything, and boosted trees judge them by their format, their check digit and
the text before them. They learn from a bounded sample of distinct strings:

* examples are certain spans, and values that follow a word like "password";
* counterexamples are proposals of harmless form (numbers whose check digit fails, dated
  paths, values after a word like "commit"), ordinary words, and look-alikes made from the
  examples and words, so that a corpus without harmless numbers and ids teaches them too.

Each kind has its own threshold, low enough to miss little and high enough to keep held-out
strings of that kind at the wanted precision.

Patterns use possessive repeats and start only where a match can begin, so time grows with
the length of a text even for pages of digits.
"""

from __future__ import annotations

import functools

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwave.llm.rows import numbered
from shopwave.session import stored, table_path

KINDS = ("email", "ip", "card", "phone", "secret")

#: Certain forms. ``\G`` lets a match begin where the one before it ended.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Looser forms that the trees judge.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z]{2,}+",
    "card": r"(?<![0-9])(?:[0-9]{4}[\x20-]?){3}[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+?[0-9]{1,3}[\x20.-]?)?\([0-9]{2,4}\)[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{12,}+",
}

CLUE = r"(?i)(?:password|passwd|secret|token|api.?key|credential)[\x20\"':=]{1,5}$"
PAID = r"(?i)(?:card|visa|amex|credit|debit|pay(?:ment)?|paid)[^0-9]{0,12}$"
#: Words before a harmless number or id, and forms of one: a year between separators, a UUID.
HARMLESS = r"(?i)\b(?:order|invoice|commit|revision|build|version|isbn|issn|doi|uuid|ticket|tracking|serial|checksum|digest|sha-?[0-9]*|md5)(?:\x20(?:no|number|id|hash))?[\x20\"'#:=/.]{1,5}$"
DATED = r"(?:^|[/_-])(?:19|20)[0-9]{2}(?:[/_-]|$)|^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
#: Words before a phone number, a year in brackets as in a citation, and the end of a sentence.
CALLED = r"(?i)\b(?:phone|tel|telephone|mobile|cell|fax|call|dial|whatsapp|sms)[^A-Za-z0-9(+]{0,4}$"
CITED = r"\((?:19|20)[0-9]{2}\)"
STOPPED = r"[A-Za-z0-9-]\.\x20"
SAMPLE_STRINGS, SAMPLE_DOCUMENTS, SAMPLE_WORDS, PRECISION = 1000, 1000, 40, 0.98


def _matches(kind: str, pattern: str, certain: bool) -> Column:
    """Matches in order: the text between a match and the one before it, and its own."""
    text = F.col("text")
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), F.split(text, pattern, -1).alias("gap"))
    return F.transform(F.filter(pairs, lambda p: p["hit"].isNotNull()), lambda p, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.lit(certain).alias("certain"), i.alias("at"), p["hit"].alias("hit"),
        F.length(p["gap"]).alias("gap"), F.right(p["gap"], F.lit(24)).alias("before")))


def _check_digit_fits(digits: Column) -> Column:
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid() -> Column:
    """Whether a certain form also holds up in its numbers."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    n = F.length(digits)
    return (F.when(F.col("kind") == 0, True)
            .when(F.col("kind") == 1, F.forall(F.split("hit", r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False))))
            .when(F.col("kind") == 2, F.when(n.between(12, 19), _check_digit_fits(digits)).otherwise(False))
            .otherwise(n.between(9, 15)))


def _found(rows: DataFrame) -> DataFrame:
    """``row, doc_id`` and, for each match, its kind, text, start and end. Matches that do
    not hold up have no kind, nor has the one row of a document without any."""
    every = F.concat(*(_matches(k, p, True) for k, p in FORMS.items()), *(_matches(k, p, False) for k, p in PROPOSALS.items()))
    matches = rows.select("row", "doc_id", F.explode_outer(F.when(F.col("text").rlike(r"[0-9@]|[(\[]at[)\]]"), every)).alias("m")).select("row", "doc_id", "m.*")
    order = Window.partitionBy("row", "certain", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap").cast("long") + F.length("hit")).over(order)
    placed = matches.repartition("row").withColumn("end", end).withColumn("start", F.col("end") - F.length("hit"))
    holds = ~F.col("certain") | _valid()
    return placed.withColumns({c: F.when(holds, F.col(c)) for c in ("kind", "certain")}).drop("at", "gap")


FEATURES = ("kind", "length", "digits", "letters", "capitals", "symbols", "turns", "fits", "clue", "paid", "harmless", "dated", "called", "cited", "stopped")


def _fits() -> Column:
    """Whether a number of a card's length has the check digit of one."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    return F.when((F.col("kind") == 2) & F.length(digits).between(12, 19), _check_digit_fits(digits)).otherwise(False)


def _features(spans: DataFrame) -> DataFrame:
    hit = F.col("hit")
    count = {"digits": "[^0-9]", "letters": "[^A-Za-z]", "capitals": "[^A-Z]", "symbols": "[A-Za-z0-9]"}
    return (spans.withColumns({name: F.length(F.regexp_replace(hit, other, "")).cast("double") for name, other in count.items()})
            .withColumns({name: F.col("before").rlike(words).cast("double") for name, words in (("clue", CLUE), ("paid", PAID), ("harmless", HARMLESS), ("called", CALLED))})
            .withColumns({name: hit.rlike(form).cast("double") for name, form in (("dated", DATED), ("cited", CITED), ("stopped", STOPPED))})
            .withColumn("length", F.length(hit).cast("double"))
            .withColumn("turns", F.regexp_count(hit, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")).cast("double"))
            .withColumn("fits", _fits().cast("double")))


def _judge():
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def _label() -> Column:
    """1 for an example, 0 for a counterexample, null for what neither form nor words tell."""
    before = F.col("before")
    return (F.when(F.col("certain") | before.rlike(CLUE), 1.0)
            .when(F.col("kind") == 2, (_fits() | before.rlike(PAID)).cast("double"))
            .when((F.col("kind") == 3) & before.rlike(CALLED), 1.0)
            .when((F.col("kind") == 4) & (before.rlike(HARMLESS) | F.col("hit").rlike(DATED)), 0.0))


def _labelled_strings(found: DataFrame) -> DataFrame:
    """``kind, hit, before, label``: up to ``SAMPLE_STRINGS`` distinct strings for each kind
    and label, however often each occurs."""
    labelled = found.withColumn("label", _label()).where("label is not null")
    strings = stored(labelled.groupBy("kind", "label", "hit").agg(F.max("before").alias("before")))
    parts = [strings.where((F.col("kind") == k) & (F.col("label") == v)).orderBy(F.xxhash64("hit"), "hit").limit(SAMPLE_STRINGS)
             for k, v in [(k, 1.0) for k in range(len(KINDS))] + [(2, 0.0), (4, 0.0)]]
    return stored(functools.reduce(DataFrame.unionByName, parts).select("kind", "hit", "before", "label"))


def _look_alikes(strings: DataFrame, words: DataFrame) -> DataFrame:
    """Strings in the forms of proposals that are known to be private or not by how they are made.

    From the examples: card numbers with another last digit, secrets as they stand after
    "commit" and, still examples, without any word. From words: dated ids, dated paths and
    UUIDs; phone numbers and, against them, volume, year and pages of a citation; addresses
    written with "(at)" and, against them, sentences that end after such a bracket."""
    def made(rows: DataFrame, kind: int, hit: Column, before: str, label: float) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), hit.alias("hit"), F.lit(before).alias("before"), F.lit(label).alias("label"))

    hit, word = F.col("hit"), F.regexp_replace("hit", "[^A-Za-z]", "")
    cards, secrets = strings.where("kind = 2 and label = 1"), strings.where("kind = 4 and label = 1")
    some = words.where(F.length(word) > 2).select("hit").distinct().orderBy(F.xxhash64("hit"), "hit").limit(SAMPLE_STRINGS)
    number, digest = F.lpad(F.pmod(F.xxhash64("hit"), F.lit(10 ** 6)).cast("string"), 6, "0"), F.md5(hit.cast("binary"))
    uuid = F.concat_ws("-", *(F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    year = (F.pmod(F.xxhash64("hit"), F.lit(40)) + 1990).cast("string")
    number_of = {n: F.pmod(F.xxhash64("hit", F.lit(n)), F.lit(10 ** n - 10 ** (n - 1))) + 10 ** (n - 1) for n in (2, 3, 4)}
    area, first, last = number_of[3], F.pmod(F.xxhash64("hit", F.lit(0)), F.lit(900)) + 100, number_of[4]
    phone = F.concat(F.lit("("), area, F.lit(") "), first, F.lit("-"), last)
    pages = F.concat(F.lit("("), year, F.lit(") "), first, F.lit("-"), first + number_of[2])
    host, at = F.lower(F.reverse(word)), F.when(F.length("hit") % 2 == 0, " (at) ").otherwise("[at]")
    return functools.reduce(DataFrame.unionByName, [
        made(some, 3, phone, "", 1.0), made(some, 3, F.concat(F.lit("1 "), phone), "", 1.0), made(some, 3, pages, "", 0.0), made(some, 3, F.concat(area, F.lit(" "), pages), "", 0.0),
        made(some, 0, F.concat(F.lower(word), at, host, F.lit(".com")), "", 1.0), made(some, 0, F.concat(F.lower(word), at, host, F.lit(" (dot) org")), "", 1.0),
        made(some, 0, F.concat(F.lower(word), F.lit(" (at) "), host, F.lit(". "), F.initcap(word)), "", 0.0),
        made(cards, 2, F.concat(F.expr("left(hit, length(hit) - 1)"), ((F.right(hit, F.lit(1)).cast("int") + 1) % 10).cast("string")), "", 0.0),
        made(secrets, 4, hit, "commit ", 0.0), made(secrets, 4, hit, "", 1.0),
        made(some, 4, F.concat_ws("-", word, year, number), "", 0.0), made(some, 4, F.concat(F.lit("/"), word, F.lit("/"), year, F.lit("/05/"), word), "", 0.0),
        made(some, 4, uuid, "", 0.0)])


def learn_judge(rows: DataFrame, found: DataFrame):
    """Boosted trees and a threshold per kind, from a bounded number of distinct strings and
    ``SAMPLE_WORDS`` words of each of ``SAMPLE_DOCUMENTS`` documents. Every kind has the same
    weight, however rare. None if the sample lacks
    examples."""
    strings = _labelled_strings(found)
    chosen = rows.where(F.col("text").isNotNull()).select("row", F.xxhash64("doc_id").alias("place")).orderBy("place", "row").limit(SAMPLE_DOCUMENTS)
    texts = rows.join(F.broadcast(chosen), "row", "left_semi")
    words = texts.select(F.explode(F.slice(F.regexp_extract_all("text", F.lit(r"[^\s]+"), F.lit(0)), 1, SAMPLE_WORDS)).alias("hit"))
    words = stored(words.where(F.length(F.regexp_replace("hit", "[^0-9]", "")) < 4).where(~F.col("hit").rlike("@|[0-9][a-z]|[A-Za-z][0-9]")).distinct())
    plain = words.select(F.lit(4).alias("kind"), "hit", F.lit("").alias("before"), F.lit(0.0).alias("label"))
    every = strings.unionByName(plain).unionByName(_look_alikes(strings, words))
    alike = Window.partitionBy("kind", "label")
    turn = F.row_number().over(alike.orderBy(F.xxhash64("hit"), "hit", "before"))
    every = every.withColumn("weight", 1000 / F.count(F.lit(1)).over(alike)).withColumn("test", turn % 4 == 0)
    sample = stored(_judge().transform(_features(every)).select("kind", "label", "features", "weight", "test"))
    if sample.where(~F.col("test")).select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(weightCol="weight", maxIter=10, maxDepth=8, seed=1).fit(sample.where(~F.col("test")))
    scored = model.transform(sample.where("test")).select("kind", "label", (F.floor(vector_to_array("probability")[1] * 100) / 100).alias("p"))
    by_score = scored.groupBy("kind", "p").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("p")).collect()
    return model, [_threshold([r for r in by_score if r.kind == k]) for k in range(len(KINDS))]


def _threshold(by_score: list) -> float:
    """A score between the lowest that keeps the wanted precision and the one below it; a half
    where no example is held out."""
    if not sum(r.right for r in by_score):
        return 0.5
    threshold, right, total = 1.0, 0.0, 0
    for r, below in zip(by_score, [*(r.p for r in by_score[1:]), 0.0]):
        right, total = right + r.right, total + r["all"]
        if right >= PRECISION * total:
            threshold = (r.p + below) / 2
    return max(0.5, threshold)


def spans_of_rows(rows: DataFrame) -> DataFrame:
    """``row, doc_id, spans`` for rows with ``row, doc_id, text``; a span has ``start, kind, end, certain``: code
    points, end exclusive, kind as its place in ``KINDS``. Spans are in order.

    Every certain span is there. Proposals are added where the trees accept them and no
    certain span overlaps. Null texts have no spans.
    """
    found = stored(_found(rows))
    judge = learn_judge(rows, found.where("kind is not null"))
    certain = found.where(F.col("kind").isNull() | F.col("certain")).select("row", "doc_id", "kind", "certain", "start", "end")
    spans = certain
    if judge:
        model, thresholds = judge
        proposed = model.transform(_judge().transform(_features(found.where("not certain"))))
        accepted = proposed.where(vector_to_array("probability")[1] >= F.get(F.array(*map(F.lit, thresholds)), F.col("kind"))).select("row", "doc_id", "kind", "certain", "start", "end")
        spans = spans.unionByName(accepted)
    rest = found.where("not certain").select("row", "doc_id").distinct()
    by_start = Window.partitionBy("row").orderBy("start", "end", "kind")
    before = F.max(F.when(F.col("certain"), F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("certain"), F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    free = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(after >= F.col("end"), F.lit(True))
    spans = spans.withColumn("free", free).where(F.col("kind").isNull() | F.col("certain") | F.col("free"))
    nothing = rest.select("row", "doc_id", *(F.lit(None).cast(t).alias(c) for c, t in (("kind", "int"), ("certain", "boolean"), ("start", "long"), ("end", "long"))))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end", "certain"))
    return spans.drop("free").unionByName(nothing).groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def private_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` per row of ``docs``, also where ids repeat or are missing. Other columns
    than ``doc_id`` and ``text`` are ignored."""
    return spans_of_rows(_texts(numbered(docs))).drop("row")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), "doc.text")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every private span of ``text`` replaced by its kind in brackets. All
    rows and other columns stay as they are; ids may repeat or be missing."""
    rows = numbered(docs)
    joined = rows.join(spans_of_rows(_texts(rows)).where(F.size("spans") > 0).select("row", "spans"), "row", "left")
    text, names = F.col("doc.text"), F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    empty = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("done"))

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, (state["done"] + 1).cast("int"), (s["start"] - state["done"]).cast("int"))
        return F.struct(F.when(s["start"] >= state["done"], F.concat(state["out"], between, F.get(names, s["kind"]))).otherwise(state["out"]).alias("out"),
                        F.greatest(state["done"], s["end"]).alias("done"))

    cleaned = F.aggregate("spans", empty, step, lambda s: F.concat(s["out"], F.substring(text, (s["done"] + 1).cast("int"), F.length(text))))
    return joined.withColumn("cleaned", F.when(F.col("spans").isNull(), text).otherwise(cleaned)).select(
        *(F.col("cleaned").alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def private_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the certain spans, and all
    spans."""
    found = private_spans(spark.read.parquet(table_path(base, "documents")))
    sure = F.filter("spans", lambda s: s["certain"])

    def written(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform(sure, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(written(sure), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
