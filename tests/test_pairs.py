"""Pairs of a price series are read alike whichever way they are split."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickvault.functions import json as J
from tickvault.plans import staging

# Made-up pairs: plain numbers, and all that only looks like them.
PAIRS = [
    "[1672531200000, 2.50]", "[ 1e5 ,\t-0 ]", "[1.0E-5,1e400]", "[12345678901234567890.123,0.10]", "[1,null]", '["1", "2"]',
    '["a,b",2]', '["[1",2]', "[1,[2,3]]", "[1]", "[1,2,3]", "[]", '{"a":1}', "5", '"x"', '"[1,2]"', '"[1,-]"', '"[01,2]"', "null", "[true,1]",
]


def test_number_pairs_need_no_json_parser(spark):
    payload = '{"prices": [' + ", ".join(PAIRS) + "]}"
    landed = spark.createDataFrame([("a", None, payload)], "coin_id string, ingested_at timestamp, payload string")
    pairs = staging.history_series(landed).select(F.explode("price").alias("pair"))
    both = pairs.select("pair", staging.pair_parts("pair").alias("parts"), F.from_json("pair", "array<string>", J.STRICT).alias("parsed"))
    rows = both.collect()
    assert len(rows) == len(PAIRS)
    assert [r["parts"] for r in rows] == [r["parsed"] for r in rows]
    assert pairs.where(F.col("pair").rlike(staging.NUMBER_PAIR)).count() >= 4
