"""Loads that repair a table, and column profiles, on small tables."""

from __future__ import annotations

import os

from ridelake.operators.analytics import column_profile
from ridelake.operators.tables import read_table
from ridelake.plans import adhoc, warehouse
from ridelake.plans.streams import trip_landing
from tests.compare import duckdb_over, normalized


def test_recovery_fills_the_fact_once(spark, sf001, scratch):
    path = os.path.join(scratch, "late-fact")
    before = warehouse.incremental_fact_by_month(spark, sf001, fact_path=path).count()
    added = sum(r["recovered_trips"] for r in warehouse.recovered_trips(spark, sf001, path).collect())
    table = read_table(spark, path)
    assert added > 0 and table.count() == before + added == table.select("trip_id").distinct().count()
    assert table.count() == warehouse.trip_fact_rows(spark, sf001).count()
    assert warehouse.recovered_trips(spark, sf001, path).count() == 0 and read_table(spark, path).count() == before + added


def test_missing_trips_move_once(spark, sf001):
    key = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]
    everything = {r["trip_id"]: r for r in warehouse.trip_fact_rows(spark, sf001).collect()}
    held = list(everything.values())[::3]
    schema = "vendor_id int, pickup_datetime timestamp_ntz, pickup_location_id int, service_type string"
    rows = warehouse.trip_fact_rows(spark, sf001, by_time=True, held=spark.createDataFrame([tuple(r[c] for c in key) for r in held], schema))
    assert {r["trip_id"]: r for r in rows.collect()} == {k: r for k, r in everything.items() if k not in {h["trip_id"] for h in held}}
    # finding them, and bringing those of one date together, takes a single shuffle
    plan = rows._jdf.queryExecution().sparkPlan().toString() + rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange rangepartitioning") >= 1 and "Exchange hashpartitioning" not in plan


def test_trips_land_once_in_any_order(spark, scratch):
    # made-up messages: a replay, a copy with another unknown field, one without a time, and a damaged one
    trip = '{"lpep_pickup_datetime": "2024-10-01 10:00:00", "PULocationID": 1, "tip_amount": 2.5%s}'
    rows = [(5, trip % ""), (3, trip % ', "note": "x"'), (9, trip % ""), (7, '{"PULocationID": 2}'), (8, '{"PULoc'), (6, '{"PULocationID": 2}')]
    zones = spark.createDataFrame([(1, "A", " Zone ", "s")], "LocationID int, Borough string, Zone string, service_zone string")
    batch = lambda part: spark.createDataFrame(part, "message_id long, payload string")
    for name, order in (("up", rows), ("down", rows[::-1])):
        target = os.path.join(scratch, f"trips-{name}")
        land = trip_landing(zones, target, target + "-quarantine")
        for i, part in enumerate((order[:2], order[2:4], order[2:4], order[4:])):
            land(batch(part), min(i, 2) if i < 3 else 3)
        got = read_table(spark, target).collect()
        assert sorted((r["message_id"], r["pickup_zone"]) for r in got) == [(3, " Zone "), (6, None)]
        assert {r["message_id"] for r in read_table(spark, target + "-quarantine").collect()} == {8}


def test_profiles_count_every_column(spark, sf001):
    nan = float("nan")
    df = spark.createDataFrame([("f", 0.0, "a"), ("f", -0.0, "a "), ("f", nan, None), ("g", None, "a")], "file string, x double, t string")
    got = {(r["file"], r["column_name"]): tuple(r)[2:7] for r in column_profile(df, "file").collect()}
    assert got == {("f", "x"): (3, 1, 1, 0.0, 0.0), ("f", "t"): (3, 1, 2, None, None), ("g", "x"): (1, 1, 0, None, None), ("g", "t"): (1, 0, 1, None, None)}
    con, expected = duckdb_over(sf001), []
    for feed in ("yellow", "green", "fhv"):
        for name, kind in con.execute(f"SELECT column_name, data_type FROM information_schema.columns WHERE table_name = '{feed}_trips'").fetchall():
            if name == "source_file":
                continue
            number = f'"{name}"::DOUBLE' if kind in ("DOUBLE", "BIGINT") else "NULL"
            time = f'"{name}"' if kind.startswith("TIMESTAMP") else "NULL"
            expected += con.execute(
                f"""SELECT '{feed}', source_file, '{name}', count(*), count(*) - count("{name}"), count(DISTINCT "{name}"),
                min({number}), max({number}), min({time}), max({time}) FROM {feed}_trips GROUP BY source_file"""
            ).fetchall()
    assert normalized(adhoc.monthly_file_profiles(spark, sf001).collect()) == normalized(expected)
