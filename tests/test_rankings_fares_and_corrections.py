"""Central locations, fare estimates, corrected rows and the two-column layout, on rows made up to be hard for them."""

from __future__ import annotations

import glob
import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ridelake.operators.centrality import central_locations
from ridelake.operators.fares import estimate_fares
from ridelake.operators.layout import write_by_two_columns
from ridelake.operators.tables import correct_rows, read_table, replace_table


def _scores(spark, pairs, ids, folder):
    trips = spark.createDataFrame(pairs, "pickup_location_id int, dropoff_location_id int")
    locations = spark.createDataFrame([(i,) for i in ids], "location_id int")
    return {r["location_id"]: r["score"] for r in central_locations(trips, locations, folder).collect()}


def test_central_locations_solve_the_equations(spark, scratch):
    # 4 has no departures, 5 no trips at all, 9 is no location, and one trip lacks an end
    pairs = [(1, 2)] * 3 + [(2, 1), (2, 3), (3, 3), (3, 4), (1, 4), (1, 9), (9, 2), (None, 1), (3, None)]
    found = _scores(spark, pairs, range(1, 6), os.path.join(scratch, "central"))
    flows = np.zeros((5, 5))
    for a, b in pairs:
        if a in range(1, 6) and b in range(1, 6):
            flows[a - 1, b - 1] += 1
    sums = flows.sum(axis=1, keepdims=True)
    shares = np.where(sums > 0, flows / np.maximum(sums, 1), 1 / 5)
    expected = np.linalg.solve(np.eye(5) - 0.85 * shares.T, np.full(5, 0.15 / 5))
    assert np.allclose([found[i] for i in range(1, 6)], expected, atol=1e-9)


def test_central_locations_without_trips(spark, scratch):
    found = _scores(spark, [], [7, 8], os.path.join(scratch, "central-idle"))
    assert np.allclose([found[7], found[8]], 0.5)
    assert _scores(spark, [(1, 2)], [], os.path.join(scratch, "central-none")) == {}


START, END = datetime(2024, 6, 1), datetime(2024, 7, 1)


def _fare_trips(spark, later_fare):
    """Invented trips at three dollars a mile, half of a mile range at either end of it."""
    rows = []
    for i in range(600):
        miles = Decimal(i % 5) + (Decimal("0.1") if i % 2 else Decimal("0.9"))
        rows.append((f"past-{i}", START - timedelta(days=1 + i % 100), miles, 3 * miles))
    rows += [("near", START, Decimal("2.1"), later_fare), ("far", END - timedelta(seconds=1), Decimal("900"), later_fare)]
    rows += [("unknown", START, None, None), ("after", END, Decimal("1"), later_fare)]
    return spark.createDataFrame(rows, "trip_id string, pickup_datetime timestamp_ntz, trip_distance decimal(18,3), fare_amount decimal(18,3)")


def test_fare_estimates_use_earlier_trips_alone(spark):
    found = [
        {r["trip_id"]: r["predicted_fare"] for r in estimate_fares(_fare_trips(spark, Decimal(fare)), START, END).collect()}
        for fare in (1, 5000)
    ]
    assert found[0] == found[1] and set(found[0]) == {"near", "far", "unknown"}
    assert abs(found[0]["near"] - 6.3) < 1e-9 and found[0]["far"] == found[0]["unknown"] > 0


def test_fare_estimates_without_earlier_trips(spark):
    later = _fare_trips(spark, Decimal(9)).where("trip_id NOT LIKE 'past%'")
    assert {r["predicted_fare"] for r in estimate_fares(later, START, END).collect()} == {0.0}


def test_corrected_rows_are_reported_once(spark, scratch):
    path = os.path.join(scratch, "corrected")
    schema = "id string, kind string, amount int, day date"
    one, two, three = date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3)
    before = [("a", "x", 1, one), ("b", "x", None, one), ("c", "x", 3, two), ("d", "y", 4, two), ("e", "x", 5, three), ("n", "x", 6, None)]
    replace_table(spark.createDataFrame(before, schema), path, ["day"])
    untouched = set(glob.glob(f"{path}/day=2024-01-01/*") + glob.glob(f"{path}/day=2024-01-03/*"))
    # a and b stay as they are, c goes, f comes, n changes; d is of another kind and e of another day
    rows = spark.createDataFrame([("a", "x", 1, one), ("b", "x", None, one), ("f", "x", 7, two), ("n", "x", None, None)], schema)
    correct = lambda: correct_rows(spark, rows, path, "id", "day", [one, two, None], F.col("kind") == "x").collect()
    changes = {r["id"]: (r["old"] and r["old"]["amount"], r["new"] and r["new"]["amount"]) for r in correct()}
    assert changes == {"c": (3, None), "f": (None, 7), "n": (6, None)}
    assert correct() == []
    table = {tuple(r) for r in read_table(spark, path).select("id", "kind", "amount", "day").collect()}
    assert table == {before[0], before[1], before[3], before[4], ("f", "x", 7, two), ("n", "x", None, None)}
    assert untouched == set(glob.glob(f"{path}/day=2024-01-01/*") + glob.glob(f"{path}/day=2024-01-03/*"))


def test_both_locations_rule_out_most_files(spark, scratch):
    path = os.path.join(scratch, "by-two-columns")
    pairs = spark.range(64 * 64 * 4).select(
        F.col("id").cast("string").alias("trip"), (F.col("id") % 64).cast("int").alias("a"), (F.col("id") / 64 % 64).cast("int").alias("b")
    )
    write_by_two_columns(pairs, path, "a", "b", "trip", file_rows=256)
    files = [pq.ParquetFile(name).metadata.row_group(0) for name in glob.glob(f"{path}/*.parquet")]
    for place in (1, 2):
        ranges = [(f.column(place).statistics.min, f.column(place).statistics.max) for f in files]
        assert len(files) >= 64 and max(sum(low <= v <= high for low, high in ranges) for v in range(64)) <= len(files) / 4
    assert read_table(spark, path).exceptAll(pairs).count() == 0 and read_table(spark, path).count() == 64 * 64 * 4
