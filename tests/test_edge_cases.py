"""Boundary behaviour of the column functions and operators on small built rows.

All trip rows in this file are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from ridelake.functions import duration_minutes, safe_cast, surrogate_key
from ridelake.operators import analytics as A
from ridelake.operators import quality as Q
from ridelake.operators.warehouse import dedupe_keep_first, monthly_zone_revenue
from ridelake.sources.pages import ingest_json_pages, loadable_pages, unreadable_pages
from ridelake.streaming.messages import decode_messages, encode_trips, quarantined_messages
from ridelake.streaming.windows import session_trip_counts, watermarked_events


def test_lenient_integer_cast(spark):
    df = spark.createDataFrame([("x",), ("1.0",), ("2.7",)], "s string")
    got = [r[0] for r in df.select(safe_cast("s", "int")).collect()]
    assert got == [None, 1, 3]
    dbl = spark.createDataFrame([(2.7,)], "d double").select(safe_cast("d", "int")).first()[0]
    assert dbl == 3


def test_surrogate_key_null_positions_differ(spark):
    df = spark.createDataFrame([(1, None, 2), (1, 2, None)], "a int, b int, c int")
    keys = [r[0] for r in df.select(surrogate_key("a", "b", "c")).collect()]
    assert keys[0] != keys[1] and all(len(k) == 32 for k in keys)


def test_duration_counts_minute_boundaries(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:59", "2024-01-01 10:01:01")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    assert df.select(duration_minutes("a", "b")).first()[0] == 1
    assert df.select(duration_minutes("b", "a")).first()[0] == -1


def test_dedupe_prefers_real_dropoff_over_null(spark):
    df = spark.createDataFrame(
        [(1, None, 5.0), (1, datetime(2024, 1, 1, 10, 5), 7.0)], "k int, dropoff timestamp_ntz, fare double"
    )
    kept = dedupe_keep_first(df, ["k"], [F.col("dropoff").asc_nulls_last()]).collect()
    assert len(kept) == 1 and kept[0]["fare"] == 7.0


def test_dedupe_plans_partial_limit_before_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = dedupe_keep_first(df, ["k"], [F.col("v").asc()])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_revenue_groups_ids_sharing_a_zone_name(spark):
    rows = [
        ("t1", "Green", "Twin Zone", datetime(2024, 1, 3), 1, 1.0, 10.0),
        ("t2", "Green", "Twin Zone", datetime(2024, 1, 9), 2, 2.0, 20.0),
        ("t3", "Green", None, datetime(2024, 1, 9), None, None, 5.0),
    ]
    fact = spark.createDataFrame(
        rows, "trip_id string, service_type string, pickup_zone string, pickup_datetime timestamp_ntz, passenger_count int, trip_distance double, fare_amount double"
    )
    for c in ["extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount"]:
        fact = fact.withColumn(c, F.lit(1.0).cast("decimal(18,3)"))
    fact = fact.withColumn("fare_amount", F.col("fare_amount").cast("decimal(18,3)")).withColumn("trip_distance", F.col("trip_distance").cast("decimal(18,3)"))
    out = {r["pickup_zone"]: r for r in monthly_zone_revenue(fact).collect()}
    assert set(out) == {"Twin Zone", "Unknown Zone"}
    assert out["Twin Zone"]["total_monthly_trips"] == 2
    assert out["Twin Zone"]["avg_monthly_passenger_count"] == 1.5
    assert out["Unknown Zone"]["avg_monthly_trip_distance"] is None


def test_short_trip_end_midnight_is_inclusive(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 4, 1, 0, 0, 0), 0.5), (datetime(2024, 4, 1, 0, 0, 1), 0.5), (None, 0.5)],
        "t timestamp_ntz, d double",
    )
    got = A.count_short_trips(df, "t", "d", "2024-03-01 00:00:00", "2024-04-01 00:00:00").first()[0]
    assert got == 1


def test_checks_pass_on_only_nulls(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    report = Q.run_checks(
        spark, {"t": df}, [Q.unique("t", "x"), Q.accepted_values("t", "x", [1]), Q.non_negative("t", "x")]
    )
    assert report.passed and [r["failures"] for r in report.rows] == [0, 0, 0]


def test_checks_count_failures(spark):
    df = spark.createDataFrame([(1,), (1,), (-2,), (7,), (None,)], "x int")
    report = Q.run_checks(
        spark,
        {"t": df},
        [Q.not_null("t", "x"), Q.unique("t", "x"), Q.accepted_values("t", "x", [1, 2]), Q.non_negative("t", "x"), Q.positive("t", "x")],
    )
    assert [r["failures"] for r in report.rows] == [1, 1, 2, 1, 1]
    assert not report.passed


def test_pages_stop_at_first_empty_or_missing_page(spark):
    rec = '[{"pickup_datetime": "2024-06-01T10:00:00Z", "payment_type": " Credit", "tip_amount": 1.5}]'
    pages = spark.createDataFrame(
        [
            (1, "a", 1, datetime(2024, 6, 1), rec),
            (2, "a", 2, datetime(2024, 6, 1), rec),
            (3, "a", 3, datetime(2024, 6, 1), "[]"),
            (4, "a", 4, datetime(2024, 6, 1), rec),
            (5, "b", 1, datetime(2024, 6, 1), rec),
            (6, "b", 3, datetime(2024, 6, 1), rec),
        ],
        "page_id bigint, feed string, page_number int, fetched_at timestamp_ntz, body string",
    )
    got = sorted((r["feed"], r["page_number"]) for r in ingest_json_pages(pages).collect())
    assert got == [("a", 1), ("a", 2), ("b", 1)]
    first = ingest_json_pages(pages).first()
    assert first["pickup_datetime"] == datetime(2024, 6, 1, 10, 0, 0)
    assert A.share_of_trips(ingest_json_pages(pages), "payment_type", "credit").first()[0] == 100.0


def test_sessions_merge_an_exact_gap(spark):
    times = ["2024-01-01 10:00:00", "2024-01-01 10:05:00", "2024-01-01 10:10:01"]
    ev = spark.createDataFrame([(t, 7) for t in times], "t string, PULocationID int").select(
        F.to_timestamp("t").alias("event_time"), "PULocationID"
    )
    got = sorted((str(r["window_start"]), str(r["window_end"]), r["num_trips"]) for r in session_trip_counts(watermarked_events(ev)).collect())
    assert got == [
        ("2024-01-01 10:00:00", "2024-01-01 10:10:00", 2),
        ("2024-01-01 10:10:01", "2024-01-01 10:15:01", 1),
    ]


def test_published_messages_write_nan_as_null(spark):
    trips = spark.createDataFrame(
        [(datetime(2024, 10, 1, 2, 1, 3), None, 5, 6, None, float("nan"), 1.5, 9.0)],
        "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, passenger_count bigint, trip_distance double, tip_amount double, total_amount double",
    )
    value = encode_trips(trips).first()["value"]
    assert '"trip_distance":null' in value and '"passenger_count":null' in value
    assert '"lpep_pickup_datetime":"2024-10-01 02:01:03"' in value and "NaN" not in value


def test_decode_sets_aside_non_objects(spark):
    # Payloads made up for the test: good, truncated, array, NaN, fractional seconds.
    log = spark.createDataFrame(
        [
            (1, '{"lpep_pickup_datetime": "2024-10-01 02:01:03", "PULocationID": 5, "trip_distance": 6.5}'),
            (2, '{"lpep_pickup_datetime": "2024-10-01 02:01:03", "PULoc'),
            (3, "[1, 2]"),
            (4, '{"lpep_pickup_datetime": "2024-10-01 02:01:03", "PULocationID": 5, "trip_distance": NaN}'),
            (5, '{"lpep_pickup_datetime": "2024-10-01 02:01:03.5", "PULocationID": 5, "note": "x"}'),
        ],
        "message_id bigint, payload string",
    )
    decoded = {r["message_id"]: r for r in decode_messages(log).collect()}
    assert set(decoded) == {1, 4, 5}
    assert decoded[4]["trip_distance"] is None
    assert decoded[5]["event_time"] is None and decoded[1]["event_time"] is not None
    assert sorted(r["message_id"] for r in quarantined_messages(log).collect()) == [2, 3]


def test_lookup_joins_default_and_miss(spark):
    from ridelake.operators.lookups import join_payment_description, join_payment_name

    trips = spark.createDataFrame([(None,), (0,), (7,)], "payment_type int")
    descriptions = spark.createDataFrame([(0, "Unknown"), (1, "Credit card")], "payment_type int, description string")
    names = spark.createDataFrame([(0, "flex_fare"), (1, "credit_card")], "payment_type_id bigint, payment_type_name string")
    coded = trips.select(F.coalesce("payment_type", F.lit(0)).alias("payment_type"))
    got = sorted((r[0], r[1]) for r in join_payment_description(coded, descriptions).collect())
    assert got == [(0, "Unknown"), (0, "Unknown"), (7, "Unknown")]
    named = {r["payment_type"]: r["payment_type_name"] for r in join_payment_name(trips, names).collect()}
    assert named == {None: None, 0: "flex_fare", 7: None}


def test_zone_counts_drop_zones_without_trips(spark):
    from ridelake.operators.lookups import join_zone_counts

    zones = spark.createDataFrame([(1, "B", "Z1", "S"), (2, "B", "Z2", "S")], "LocationID int, Borough string, Zone string, service_zone string")
    counts = spark.createDataFrame([(1, 5), (99, 3)], "PULocationID bigint, frequent_pickup bigint")
    assert [r["LocationID"] for r in join_zone_counts(counts, zones).collect()] == [1]


def test_strict_decoding_fails_on_bad_payload(spark):
    import pytest

    # A truncated payload made up for the test.
    log = spark.createDataFrame([(1, '{"PULocationID": 5}'), (2, '{"PULoc')], "message_id bigint, payload string")
    assert decode_messages(log).count() == 1
    with pytest.raises(Exception):
        decode_messages(log, strict=True).collect()


def test_time_window_is_half_open(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1),), (datetime(2024, 1, 2),)], "t timestamp_ntz"
    )
    assert A.filter_time_window(df, "t", "2024-01-01 00:00:00", "2024-01-02 00:00:00").count() == 1


def test_unparsable_page_is_set_aside_and_later_pages_load(spark):
    rec = '[{"pickup_datetime": "2024-06-01T10:00:00Z", "tip_amount": 1.5}]'
    # made-up damage: a page cut off in the middle, a page with a bare NaN, and one that is missing
    bodies = [rec, rec[:30], rec, rec.replace("1.5", "NaN"), rec, None, rec, " [ ] ", rec]
    pages = spark.createDataFrame(
        [(i, "a", i, body) for i, body in enumerate(bodies, 1)], "page_id bigint, feed string, page_number int, body string"
    )
    assert sorted(r["page_number"] for r in ingest_json_pages(pages).collect()) == [1, 3, 4, 5, 7]
    assert sorted(r["page_number"] for r in unreadable_pages(loadable_pages(pages)).collect()) == [2, 6]


def test_only_whole_json_objects_are_messages(spark):
    # made-up payloads, most of them damaged on purpose
    payloads = [
        '{"PULocationID": 1, "lpep_pickup_datetime": "2024-10-01 10:00:00"}',
        '{"PULocationID": 1} junk', '{"PULocationID": 1}{"PULocationID": 2}', '{"PULocationID": 1},{"PULocationID": 2}',
        "[1]", "7", '{"PULocationID"', None, '{"lpep_pickup_datetime": 123, "PULocationID": 3}', "",
    ]
    log = spark.createDataFrame(list(enumerate(payloads)), "message_id bigint, payload string")
    rows = {r["message_id"]: r for r in decode_messages(log).collect()}
    assert sorted(rows) == [0, 8]
    assert rows[8]["lpep_pickup_datetime"] is None and rows[8]["PULocationID"] == 3
    assert sorted(r["message_id"] for r in quarantined_messages(log).collect()) == [1, 2, 3, 4, 5, 6, 7, 9]
