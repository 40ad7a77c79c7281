"""Trip keys and keep-first deduplication against plain-Python versions.

The rows are random and made up for the test: few distinct keys, many NULLs.
"""

from __future__ import annotations

import hashlib
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ridelake.functions import NULL_KEY_TEXT, surrogate_key
from ridelake.operators.warehouse import dedupe_keep_first


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    base = datetime(2024, 3, 1, 8)

    def maybe(v):
        return None if rng.random() < 0.2 else v

    return [
        (
            maybe(rng.randint(1, 2)),
            maybe(base + timedelta(seconds=rng.randint(0, 3))),
            maybe(rng.randint(1, 3)),
            maybe(base + timedelta(minutes=rng.randint(0, 4))),
            maybe(round(rng.uniform(0, 3), 2)),
            i,
        )
        for i in range(n)
    ]


SCHEMA = "vendor_id int, pickup_datetime timestamp_ntz, pickup_location_id int, dropoff_datetime timestamp_ntz, fare double, row_no int"


def _text(v):
    if v is None:
        return NULL_KEY_TEXT
    return v.strftime("%Y-%m-%d %H:%M:%S") if isinstance(v, datetime) else str(v)


def test_surrogate_key_matches_python_md5(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["row_no"]: r["k"] for r in df.select("row_no", surrogate_key("vendor_id", "pickup_datetime", "pickup_location_id").alias("k")).collect()}
    for vendor, pickup, loc, *_rest, row_no in rows:
        want = hashlib.md5("-".join(_text(v) for v in (vendor, pickup, loc)).encode()).hexdigest()
        assert got[row_no] == want


def test_keep_first_matches_brute_force(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, SCHEMA)
    keys = ["vendor_id", "pickup_datetime", "pickup_location_id"]
    order = [F.col("dropoff_datetime").asc_nulls_last(), F.col("fare").asc_nulls_last(), F.col("row_no").asc()]
    got = sorted(r["row_no"] for r in dedupe_keep_first(df, keys, order).collect())

    def sort_key(r):
        return (r[3] is None, r[3] or datetime.min, r[4] is None, r[4] or 0.0, r[5])

    best: dict = {}
    for r in rows:
        k = r[:3]
        if k not in best or sort_key(r) < sort_key(best[k]):
            best[k] = r
    assert got == sorted(r[5] for r in best.values())
