"""Stable hash shards for a skew-safe table layout.

A key's shard is the last three hex digits of the MD5 of its UTF-8 text, read as a
number, modulo ``n``, written as four digits. Listed hot keys (compared lower-cased) get
a shard code of their own so they never share files with ordinary keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shard_of(key: Column, n: int = 128, hot_keys: dict[str, str] | None = None) -> Column:
    hashed = F.lpad((F.conv(F.substring(F.md5(key), -3, 3), 16, 10).cast("int") % F.lit(n)).cast("string"),
                    4, "0")
    if not hot_keys:
        return hashed
    hot = F.create_map(*[x for k, v in hot_keys.items() for x in (F.lit(k.lower()), F.lit(v))])
    return F.coalesce(hot[F.lower(key)], hashed)
