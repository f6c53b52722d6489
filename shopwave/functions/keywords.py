"""Keyword character classes for splitting search phrases.

A phrase is lower-cased; maximal runs of letters and digits that are not CJK
ideographs are keywords, and runs of CJK ideographs are segmented against a word list.
Everything else (space, punctuation, hyphen) separates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes: letters/digits except ideographs, and ideographs.
WORD_RUN = r"[[\p{L}\p{N}]&&[^\p{IsIdeographic}]]+"
IDEOGRAPH_RUN = r"\p{IsIdeographic}+"


def word_runs(phrase_lower: Column) -> Column:
    return F.regexp_extract_all(phrase_lower, F.lit(WORD_RUN), 0)


def ideograph_runs(phrase_lower: Column) -> Column:
    return F.regexp_extract_all(phrase_lower, F.lit(IDEOGRAPH_RUN), 0)


def normalized_word(word: Column) -> Column:
    """Dictionary words are trimmed and lower-cased."""
    return F.lower(F.trim(word))
