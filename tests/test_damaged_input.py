"""Input that is no trip does not load, and does not keep the trips beside it from loading."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from ridelake.sources.monthly import ingest_month_range
from ridelake.sources.pages import ingest_json_pages, unreadable_pages
from ridelake.streaming.messages import decode_messages, message_number, quarantined_messages


def test_only_arrays_of_records_are_pages(spark):
    # corrupted and foreign bodies made up for the test
    bodies = ['[{"PULocationID": 1}, null]', '{"error": "rate limited"}', "[{'PULocationID': 2}]", '"text"', None, '[{"PULocationID": 3}]', "[]"]
    pages = spark.createDataFrame([("f", i, body) for i, body in enumerate(bodies, 1)], "feed string, page_number long, body string")
    assert sorted(r["PULocationID"] for r in ingest_json_pages(pages).collect()) == [1, 3]
    assert sorted(r["page_number"] for r in unreadable_pages(pages).collect()) == [2, 3, 4, 5]


def test_messages_are_strict_json_with_finite_numbers(spark):
    # corrupted payloads made up for the test
    payloads = {
        "{'PULocationID':1}": None,
        '{"PULocationID": 1, "trip_distance": "Infinity"}': None,
        '{"PULocationID": 1, "trip_distance": "NaN"}': None,
        '{"PULocationID": 1, "trip_distance": NaN}': None,
        '{"PULocationID": 1, "trip_distance": -Infinity}': None,
        '{"PULocationID": 1, "trip_distance": 1e400}': None,
        '{"PULocationID": 1, "trip_distance": 7.5}': 7.5,
    }
    log = spark.createDataFrame(list(enumerate(payloads)), "message_id long, payload string")
    decoded = {r["message_id"]: r["trip_distance"] for r in decode_messages(log).collect()}
    assert decoded == {i: distance for i, distance in enumerate(payloads.values()) if i}
    assert [r["message_id"] for r in quarantined_messages(log).collect()] == [0]
    assert log.agg(F.count_if(message_number(F.col("payload"), "trip_distance") > 5)).first()[0] == 1


def test_a_month_with_damaged_data_is_skipped(spark, scratch):
    base = os.path.join(scratch, "damaged-months")
    for month in (1, 2, 3):
        rows = spark.range(5000).select(
            F.lit(datetime(2024, month, 5)).cast("timestamp_ntz").alias("tpep_pickup_datetime"),
            F.lit(None).cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
            F.rand(1).alias("fare_amount"), F.lit(1).alias("payment_type"), F.lit(1).alias("passenger_count"),
        )
        rows.coalesce(1).write.parquet(f"{base}/yellow_tripdata_2024-{month:02}.parquet")
    folder = f"{base}/yellow_tripdata_2024-02.parquet"
    name = next(n for n in os.listdir(folder) if n.endswith(".parquet"))
    with open(f"{folder}/{name}", "r+b") as file:
        # the footer stays sound
        file.seek(100)
        file.write(b"\xff" * 20_000)
    checksum = f"{folder}/.{name}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)
    result = ingest_month_range(spark, base, datetime(2024, 1, 1), datetime(2024, 5, 1), ["yellow"])
    assert [path[-10:-8] for path, _ in result.skipped_files] == ["02", "04"]
    assert result.rows.count() == 10_000 and json.dumps(result.skipped_files)
