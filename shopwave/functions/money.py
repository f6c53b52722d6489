"""Money columns.

Amounts are ``DECIMAL(16,2)``, never doubles. Debezium-style feeds carry decimals as the
base64 text of the unscaled big-endian two's-complement integer; the scale comes from the
source column (2 for the shop's money columns).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"


def to_money(text: Column) -> Column:
    """Text such as ``12.50`` to ``DECIMAL(16,2)``; null when it is not a number."""
    return text.try_cast(MONEY)


def decode_base64_decimal(b64: Column, scale: int = 2) -> Column:
    """Base64 of a big-endian two's-complement unscaled integer to its decimal text.

    ``"Ceqs"`` (bytes 09 ea ac, unscaled 649900) becomes ``6499.00``. Values of up to
    eight bytes are supported, which covers any ``DECIMAL(18, s)`` column.
    """
    raw = F.unbase64(b64)
    hex_digits = F.hex(raw)
    nbytes = F.octet_length(raw)
    unsigned = F.conv(hex_digits, 16, 10).cast("decimal(38,0)")
    negative = F.conv(F.substring(hex_digits, 1, 1), 16, 10).cast("int") >= F.lit(8)
    wrap = F.pow(F.lit(2.0), nbytes * F.lit(8)).cast("decimal(38,0)")
    unscaled = F.when(negative, unsigned - wrap).otherwise(unsigned)
    value = (unscaled / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
    return F.when(b64.isNull() | (nbytes == 0), F.lit(None)).otherwise(value.cast("string"))
