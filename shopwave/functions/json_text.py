"""JSON column expressions that keep numbers exactly as written.

Spark's JSON readers (``from_json``, ``get_json_object``, variants) pass numbers through
a double or a normalised decimal, so ``60.00`` comes back as ``60.0``. Money and ids in
change messages must keep their text, so before parsing we wrap every bare JSON number
in quotes. A single left-to-right regex scan matches whole string tokens first (so digits
inside strings are never touched) and numbers second; control-character markers that
cannot occur unescaped in valid JSON tell the two apart. Everything stays a JVM-side
column expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string token (unrolled loop, possessive so long texts do not recurse) and a
# JSON number token (no leading zeros, so text that is not valid JSON stays invalid).
_STRING_TOKEN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
_NUMBER_TOKEN = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
_FRACTION_TOKEN = r"(-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+))"
_OPEN = "\u0001"
_CLOSE = "\u0002"


def quote_numbers(value: Column, token: str = _NUMBER_TOKEN) -> Column:
    """Rewrite JSON text so that every bare number becomes a string with the same text.

    Each match is wrapped as ``<string token> OPEN CLOSE`` or ``OPEN <number> CLOSE``;
    the empty ``OPEN CLOSE`` pairs left behind string tokens are removed and the
    remaining markers become quotes.
    """
    marked = F.regexp_replace(value, _STRING_TOKEN + "|" + token, "$1" + _OPEN + "$2" + _CLOSE)
    unmarked_strings = F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit(""))
    return F.replace(F.replace(unmarked_strings, F.lit(_OPEN), F.lit('"')), F.lit(_CLOSE), F.lit('"'))


def quote_fractions(value: Column) -> Column:
    """Like ``quote_numbers`` for numbers with a fraction or exponent only; whole numbers
    survive parsing as they are. Texts without such a number are not rewritten."""
    return F.when(value.rlike(r"[:,\[]\s*-?\d+[.eE]"), quote_numbers(value, _FRACTION_TOKEN)).otherwise(value)


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_one(value: Column, schema: str) -> Column:
    """The text as an array of one struct or map; null unless it is exactly one JSON object.

    A parser that is given an object stops at its closing brace. Inside brackets it has to
    read to the end, so text after the object, or a second one, is found out.
    """
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<{schema}>", _STRICT)
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 1) & F.get(p, F.lit(0)).isNotNull())
    return F.get(whole, F.lit(0))  # the lambda keeps this to one parse


def is_json_object(value: Column) -> Column:
    """True when the text is one JSON object (arrays, scalars and junk are not)."""
    return parse_one(value, "map<string,string>").isNotNull()


def parse_exact(value: Column, schema: str) -> Column:
    """``from_json`` over number-quoted text: string fields and string maps receive
    numbers as written (``12.50`` stays ``12.50``); JSON null stays null."""
    return F.from_json(quote_numbers(value), schema)
