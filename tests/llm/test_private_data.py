"""Personal data in small texts. All names, numbers and keys are made up for the tests."""

from __future__ import annotations

import re

import pytest

from shopwave.llm.private_data import KINDS, _found, private_spans, redact


def _luhn(number):
    values = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))]
    return sum(values) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
}

TEXTS = [
    None, "", "nothing here", "éü mail a.b+c@ex-1.example.org, then a@b.c_d@e.f and x@y", "x@@y.com @a.b a@b..c a@b@c.d",
    "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 010.001.000.255 1.1.1.99999999999999", "4111 1111-1111 1111, 4111111111111112 378282246310005",
    "+1 (988) 555-2485 or +49.30.1234567 or +12 or ++123456789", "日本😀 +1 (988) 555-2485 a@b.cd", "7 " * 30000, "5" * 60000, "a" * 60000 + "@",
    "a@b" + ".c" * 30000, "1.2.3.4" * 3 + "@host.example",
]


def test_certain_spans_match_the_plain_patterns(spark):
    rows = [(i, t, "row") for i, t in enumerate(TEXTS)]
    got = {r.doc_id: r.spans for r in private_spans(spark.createDataFrame(rows, "doc_id long, text string, row string")).collect()}
    assert set(got) == set(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        want = sorted((m.start(), KINDS.index(k), m.end()) for k, (p, fits) in PLAIN.items() for m in _iter(k, p, text or "") if fits(m[0]))
        assert [(s.start, s.kind, s.end) for s in got[i] if s.certain] == want, (text or "")[:80]


def _iter(kind, pattern, text):
    # The plain e-mail and address patterns take quadratic time on one long run of letters or digits.
    if len(text) > 50000 and kind in ("email", "ip") and "." not in text:
        return iter(())
    return re.finditer(pattern, text)


def _corpus():
    rows = [(i, f"plain words number {i} of version 4.0 call +1 (988) 555-{1000 + i} or mail user{i}@mail.example.com", "a") for i in range(200)]
    rows += [(200 + i, f"some words and password={i * 7919 + 10**6:x}c1f6c02f{i}b now", "b") for i in range(100)]
    return rows + [(400, "two in a row +1 (988) 555-2485 4539578763621486 end", "c"), (401, "only ordinary words, version 3.", "d"), (402, None, "e")]


def test_proposals_and_redaction(spark):
    docs = spark.createDataFrame(_corpus(), "doc_id long, text string, spans string")
    out = {r.doc_id: r for r in redact(docs).collect()}
    assert len(out) == 303 and out[402].text is None and out[401].text == "only ordinary words, version 3."
    assert out[5].text == "plain words number 5 of version 4.0 call [PHONE] or mail [EMAIL]" and out[5].spans == "a"
    assert "555-2485" not in out[400].text and "4539578763621486" not in out[400].text
    assert out[250].text == "some words and password=[SECRET] now"


def test_harmless_look_alikes_stay(spark):
    """Numbers and ids that only look like cards and secrets; all are made up."""
    harmless = ["seen at 1700000000000000 today", "see ISBN 9783161484100 there", "fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 now",
                "the id 123e4567-e89b-12d3-a456-426614174000 is new", "your order-2024-000123 left", "read /blog/2024/05/release-notes first"]
    cards = [(600 + i, f"paid with {n} then", "f") for i, n in enumerate(["4111111111111111", "4539578763621486", "378282246310005"])]
    docs = spark.createDataFrame(_corpus() + [(500 + i, t, "e") for i, t in enumerate(harmless)] + cards, "doc_id long, text string, spans string")
    out = {r.doc_id: r.text for r in redact(docs).collect()}
    assert [out[500 + i] for i in range(len(harmless))] == harmless
    assert out[250] == "some words and password=[SECRET] now" and out[600] == "paid with [CARD] then"


def test_repeated_strings_do_not_crowd_out_examples(spark):
    """One made-up credential in thousands of copies, and no other data."""
    rows = [(i, "some plain words and password=7f3a9c1e6c02f44b now") for i in range(5000)]
    out = redact(spark.createDataFrame(rows, "doc_id long, text string")).select("text").distinct().collect()
    assert [r.text for r in out] == ["some plain words and password=[SECRET] now"]


def test_citations_and_sentences_stay(spark):
    """Numbers and addresses are made up; the first three only look like them."""
    texts = {1: "see Journal 521 (2015) 436-444 for it", 2: "in Letters (1998) 120-131 too", 3: "they sat (at) home. Then it rained",
             4: "ask at (212) 555-0147 today", 5: "write to someone (at) example.com now", 6: f"key {'a' * 60}7f3a9c1e6c02f44b"}
    docs = spark.createDataFrame([*_corpus(), *((700 + i, t, "e") for i, t in texts.items())], "doc_id long, text string, spans string")
    out = {r.doc_id - 700: r.text for r in redact(docs).collect()}
    assert [out[i] for i in (1, 2, 3)] == [texts[i] for i in (1, 2, 3)]
    assert out[4] == "ask at [PHONE] today" and out[5] == "write to [EMAIL] now"
    proposals = _found(spark.createDataFrame([(1, 1, texts[6])], "row long, doc_id long, text string")).where("kind = 4")
    assert [r.hit for r in proposals.collect()] == [texts[6][4:]]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_find(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r) for r in private_spans(docs).collect()] == [(i, []) for i, _ in rows]
    assert redact(docs).count() == len(rows)
