"""Jobs on the live stream across restarts, and demand jobs on rows made up to be hard for them."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelake.operators.forecast import forecast_pickups
from ridelake.operators.tables import read_table
from ridelake.operators.timelines import next_pickups, spans_under_way, trip_changes
from ridelake.plans import live
from ridelake.plans.streams import LogSource
from ridelake.streaming.messages import decode_messages
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def messages(spark):
    """The decoded log in the order of publishing, and whether each message is late."""
    log = spark.read.parquet(os.path.join(data_dir("sf0.01"), "ride_messages.parquet"))
    times = decode_messages(log).select("message_id", "event_time", F.try_to_timestamp("lpep_dropoff_datetime").alias("dropoff_time"), "PULocationID", "DOLocationID")
    rows = log.join(times, "message_id").drop("payload").toPandas().sort_values(["published_at", "message_id"])
    newest = rows["event_time"].cummax().shift()
    rows["late_pickup"] = rows["event_time"] <= newest - pd.Timedelta(seconds=5)
    rows["late"] = rows["late_pickup"] | (rows["dropoff_time"] <= newest - pd.Timedelta(seconds=5))
    return rows


def _drained_in_parts(spark, run, folder, columns):
    """What a job finds in a log that lands in eight files, with a stop after half of them."""
    log = spark.read.parquet(os.path.join(data_dir("sf0.01"), "ride_messages.parquet"))
    ordered = log.toPandas().sort_values(["published_at", "message_id"])
    size = -(-len(ordered) // 8)
    for part in range(8):
        spark.createDataFrame(ordered[part * size : (part + 1) * size], log.schema).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        if part in (3, 7):
            run(spark, LogSource(f"{folder}/log", max_files_per_trigger=1), f"{folder}/found", f"{folder}/checkpoint")
    return [tuple(r) for r in read_table(spark, f"{folder}/found").select(*columns).collect()]


def test_return_trips_survive_a_restart(spark, scratch, messages):
    found = _drained_in_parts(spark, live.run_return_trips, os.path.join(scratch, "returns"), ["message_id"])
    pairs = messages.dropna(subset=["event_time", "dropoff_time"]).merge(messages, left_on="DOLocationID", right_on="PULocationID", suffixes=("", "_next"))
    wait = pairs["event_time_next"] - pairs["dropoff_time"]
    pairs = pairs[(pairs["message_id"] != pairs["message_id_next"]) & (wait >= pd.Timedelta(0)) & (wait <= pd.Timedelta(minutes=10))]
    required = set(pairs[~pairs["late"] & ~pairs["late_next"]]["message_id"])
    found_ids = [row[0] for row in found]
    assert len(required) > 10 and required <= set(found_ids) <= set(pairs["message_id"]) and len(found_ids) == len(set(found_ids))


def test_quiet_zone_alerts_survive_a_restart(spark, scratch, messages):
    found = _drained_in_parts(spark, live.run_quiet_zones, os.path.join(scratch, "quiet"), ["PULocationID", "quiet_since"])
    events = messages.dropna(subset=["event_time", "PULocationID"])
    due = events["event_time"].max() - timedelta(minutes=30, seconds=10)
    required, allowed = set(), set()
    for place, trips in events.groupby("PULocationID"):
        for at, late in zip(trips["event_time"], trips["late_pickup"]):
            after = trips[(trips["event_time"] > at) & (trips["event_time"] <= at + timedelta(minutes=30))]
            if after["late_pickup"].all():
                allowed.add((place, at.to_pydatetime()))
                if after.empty and not late and at <= due:
                    required.add((place, at.to_pydatetime()))
    assert len(required) > 1000 and required <= set(found) <= allowed and len(found) == len(set(found))


TRIPS = "trip_id string, pickup_location_id int, pickup_datetime timestamp_ntz, dropoff_location_id int, dropoff_datetime timestamp_ntz"


def _trips(spark):
    """Trips that meet at the edges of hours and days, end before they start, or lack a time or place."""
    base = datetime(2024, 3, 1, 22, 59)
    rows = []
    for i in range(400):
        start = base + timedelta(minutes=(i * 7) % 200, hours=26 * (i % 5 == 0))
        end = start + timedelta(minutes=(i * 13) % 90 - 20)
        rows.append((f"t{i:03}", i % 3 or None, start, (i // 3) % 3 or None if i % 11 else 9, end if i % 17 else None))
    return spark.createDataFrame(rows, TRIPS), rows


def test_next_pickups_match_a_plain_search(spark):
    trips, rows = _trips(spark)
    for row in next_pickups(trips).collect():
        own = next(r for r in rows if r[0] == row["trip_id"])
        later = [r[2] for r in rows if r[0] != own[0] and r[1] is not None and r[1] == own[3] and own[4] and r[2] >= own[4]]
        assert row["next_pickup_datetime"] == min(later, default=None)
    assert next_pickups(trips).count() == len(rows) and next_pickups(trips.where("false")).count() == 0


def test_spans_under_way_match_a_plain_count(spark):
    trips, rows = _trips(spark)
    spans = spans_under_way(trip_changes(trips), "hour").collect()
    minute = timedelta(minutes=1)
    for place in (None, 1, 2):
        own = [(r[2], r[4]) for r in rows if r[1] == place and r[4]]
        at = min(start for start, _ in own)
        while at <= max(end for _, end in own):
            listed = [s["trips"] for s in spans if s["pickup_location_id"] == place and s["from_time"] <= at < s["until_time"]]
            running = sum(start <= at < end for start, end in own)
            assert listed == ([running] if running else [])
            at += minute


def test_forecasts_learn_from_the_past_alone(spark):
    start = datetime(2024, 6, 24)
    trips = spark.read.parquet(os.path.join(data_dir("sf0.01"), "yellow_trips.parquet")).selectExpr(
        "CAST(PULocationID AS INT) AS pickup_location_id", "tpep_pickup_datetime AS pickup_datetime"
    )
    zones = spark.range(1, 266).selectExpr("CAST(id AS INT) AS location_id")
    table = forecast_pickups(trips, zones, start).toPandas().set_index(["location_id", "hour_start"]).sort_index()
    assert len(table) == 265 * 168 and table["expected_trips"].ge(0).all()
    past = trips.where(F.col("pickup_datetime") < F.lit(start).cast("timestamp_ntz"))
    blind = forecast_pickups(past, zones, start).toPandas().set_index(["location_id", "hour_start"]).sort_index()
    assert blind["actual_trips"].sum() == 0 and (blind["expected_trips"] - table["expected_trips"]).abs().max() < 1e-9
    # the mean of the same hour in the four weeks before
    counts = past.where(F.col("pickup_datetime") >= F.lit(start - timedelta(weeks=4)).cast("timestamp_ntz")).toPandas()
    counts["hour"] = counts["pickup_datetime"].dt.dayofweek * 24 + counts["pickup_datetime"].dt.hour
    plain = counts.groupby(["pickup_location_id", "hour"]).size() / 4
    hours = table.index.get_level_values(1)
    keys = pd.MultiIndex.from_arrays([table.index.get_level_values(0), hours.dayofweek * 24 + hours.hour])
    error = lambda expected: ((expected - table["actual_trips"].to_numpy()) ** 2).sum()
    assert error(table["expected_trips"].to_numpy()) < 0.9 * error(plain.reindex(keys).fillna(0).to_numpy())
    assert forecast_pickups(trips.where("false"), zones, start).agg({"expected_trips": "sum"}).first()[0] == 0
