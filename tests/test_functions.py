"""Column expressions: exact JSON numbers, money decoding, shop time, shards."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from shopwave.functions.json_text import is_json_object, parse_exact
from shopwave.functions.money import decode_base64_decimal
from shopwave.functions.shoptime import ms_to_wall_text, shop_day_of_ms, wall_text_to_ts
from shopwave.operators.shard import shard_of


def test_numbers_keep_their_text(spark):
    # Made-up change message with digits inside strings and an escaped quote.
    text = '{"data":{"id":78,"amt":12.50,"big":1234567890123456789.01,"s":"x: 5, y","q":"a\\"7","n":null,"e":1e5}}'
    row = spark.createDataFrame([(text,)], "value string").select(
        parse_exact(F.col("value"), "data map<string,string>").alias("j")).first()
    assert row.j.data == {"id": "78", "amt": "12.50", "big": "1234567890123456789.01", "s": "x: 5, y",
                          "q": 'a"7', "n": None, "e": "1e5"}


def test_invalid_text_stays_invalid(spark):
    values = ['{"a":01}', '﻿{"a":1}', '{"a"=1}', '{"a":1', '[1,2]', '"s"', '{}']
    got = [r.ok for r in spark.createDataFrame([(v,) for v in values], "value string")
           .select(is_json_object(F.col("value")).alias("ok")).collect()]
    assert got == [False, False, False, False, False, False, True]
    parsed = spark.createDataFrame([(v,) for v in values], "value string").select(
        parse_exact(F.col("value"), "a string").alias("j")).collect()
    assert [p.j.a for p in parsed][:4] == [None, None, None, None]


def test_base64_money(spark):
    # 04 E2 = 1250 -> 12.50; 09 EA AC = 649900 -> 6499.00; FF = -1 -> -0.01; 80 00 = -32768.
    rows = spark.createDataFrame([("BOI=",), ("Ceqs",), ("/w==",), ("gAA=",), (None,)], "b string").select(
        decode_base64_decimal(F.col("b")).alias("d")).collect()
    assert [r.d for r in rows] == ["12.50", "6499.00", "-0.01", "-327.68", None]


def test_shop_time_helpers(spark):
    row = spark.range(1).select(
        shop_day_of_ms(F.lit(1772380800000 - 1)).alias("before_midnight"),   # 2026-03-01 23:59:59.999 +08
        shop_day_of_ms(F.lit(1772380800000)).alias("midnight"),
        ms_to_wall_text(F.lit(1772447062000), 0).alias("as_utc"),
        wall_text_to_ts(F.lit("2026-03-01 18:34:09")).alias("ts"),
        wall_text_to_ts(F.lit("2026-3-1 18:34:09")).alias("bad")).first()
    assert row.before_midnight == dt.date(2026, 3, 1)
    assert row.midnight == dt.date(2026, 3, 2)
    assert row.as_utc == "2026-03-02 10:24:22"
    assert row.ts == dt.datetime(2026, 3, 1, 10, 34, 9)
    assert row.bad is None


def test_shards(spark):
    import hashlib
    keys = ["mid_1", "mid_2", "MID_42", "mid_42", "x"]
    got = [r.s for r in spark.createDataFrame([(k,) for k in keys], "k string").select(
        shard_of(F.col("k"), 128, {"mid_42": "9001"}).alias("s")).collect()]
    expect = []
    for k in keys:
        if k.lower() == "mid_42":
            expect.append("9001")
        else:
            expect.append(f"{int(hashlib.md5(k.encode()).hexdigest()[-3:], 16) % 128:04d}")
    assert got == expect
    assert f"{int('fff', 16) % 128:04d}" == "0127"


def test_money_cast(spark):
    from shopwave.functions.money import to_money
    rows = spark.createDataFrame([("12.5",), ("x",), (None,)], "t string").select(to_money(F.col("t")).alias("m")).collect()
    assert [r.m for r in rows] == [decimal.Decimal("12.50"), None, None]
