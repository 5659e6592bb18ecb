"""Catalog pages are read by all tasks, on made-up pages."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tickvault.plans import staging
from tickvault.schemas import ENVELOPE


def test_small_pages_are_not_left_to_one_task(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    pages = [(day(n), None, "/coins/list", json.dumps([{"id": f"{n}-{i}"} for i in range(3)])) for n in (3, 1, 4, 2, 8, 6, 5, 7)]
    entries = staging.stg_coins_list_lineage(spark.createDataFrame(pages, ENVELOPE))
    found = entries.select("page_order", "position", "coin_id", F.spark_partition_id().alias("task")).collect()
    assert len({r["task"] for r in found}) > 1
    assert [r["coin_id"] for r in sorted(found)] == [f"{n}-{i}" for n in range(1, 9) for i in range(3)]
