"""Load strategies: merge, high-water, time-window replace, delete-insert,
schema widening, and monthly ingestion with a missing file.

All trip rows in this file are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridelake.operators import tables
from ridelake.operators.tables import (
    append_table,
    delete_insert,
    load_after_high_water,
    merge_upsert,
    read_table,
    replace_table,
    replace_time_interval,
)
from ridelake.sources.monthly import ingest_month_range


def _fresh(scratch: str) -> str:
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


def _rows(spark, data):
    return spark.createDataFrame(data, "k string, t timestamp_ntz, v int").withColumn("d", F.to_date("t"))


def test_merge_replaces_inserts_and_is_idempotent(spark, scratch):
    path = _fresh(scratch) + "/t"
    merge_upsert(spark, _rows(spark, [("a", datetime(2024, 1, 1, 9), 1), ("b", datetime(2024, 1, 2, 9), 2)]), path, ["k"], "d")
    batch = _rows(spark, [("b", datetime(2024, 1, 2, 9), 20), ("c", datetime(2024, 1, 3, 9), 3)])
    merge_upsert(spark, batch, path, ["k"], "d")
    merge_upsert(spark, batch, path, ["k"], "d")
    got = sorted((r["k"], r["v"]) for r in read_table(spark, path).collect())
    assert got == [("a", 1), ("b", 20), ("c", 3)]
    with pytest.raises(ValueError):
        merge_upsert(spark, batch.unionByName(batch), path, ["k"], "d")
    assert sorted((r["k"], r["v"]) for r in read_table(spark, path).collect()) == got


def test_merge_adds_new_columns(spark, scratch):
    path = _fresh(scratch) + "/t"
    merge_upsert(spark, _rows(spark, [("a", datetime(2024, 1, 1, 9), 1)]), path, ["k"], "d")
    wide = _rows(spark, [("b", datetime(2024, 1, 2, 9), 2)]).withColumn("extra", F.lit(5))
    merge_upsert(spark, wide, path, ["k"], "d")
    got = {r["k"]: r["extra"] for r in read_table(spark, path, merge_schema=True).collect()}
    assert got == {"a": None, "b": 5}


def test_high_water_skips_rows_at_the_mark(spark, scratch):
    path = _fresh(scratch) + "/t"
    merge_upsert(spark, _rows(spark, [("a", datetime(2024, 1, 1, 9), 1)]), path, ["k"], "d")
    new = _rows(spark, [("b", datetime(2024, 1, 1, 9), 2), ("c", datetime(2024, 1, 1, 9, 0, 1), 3)])
    assert [r["k"] for r in load_after_high_water(spark, new, path, "t").collect()] == ["c"]
    first = load_after_high_water(spark, new, _fresh(scratch) + "/none", "t")
    assert first.count() == 2


def test_window_replace_is_half_open_and_clears_emptied_dates(spark, scratch):
    path = _fresh(scratch) + "/t"
    start, end = datetime(2024, 1, 1), datetime(2024, 1, 3)
    old = _rows(spark, [("s", start, 1), ("m", datetime(2024, 1, 2, 12), 2), ("e", end, 3)])
    replace_time_interval(spark, old, path, "t", start, datetime(2024, 1, 4), "d")
    new = _rows(spark, [("s2", start, 10), ("e2", end, 30)])
    replace_time_interval(spark, new, path, "t", start, end, "d")
    got = sorted(r["k"] for r in read_table(spark, path).collect())
    assert got == ["e", "s2"]
    replace_time_interval(spark, new.limit(0), path, "t", start, end, "d")
    assert sorted(r["k"] for r in read_table(spark, path).collect()) == ["e"]


def test_delete_insert_matches_brute_force(spark, scratch):
    path = _fresh(scratch) + "/t"
    schema = "a timestamp_ntz, b timestamp_ntz, v int"
    t1, t2, t3 = datetime(2024, 1, 1, 8), datetime(2024, 1, 1, 9), datetime(2024, 1, 2, 9)
    target = [(t1, t2, 1), (t1, t2, 2), (t1, None, 3), (t3, t3, 4)]
    batch = [(t1, t2, 10), (t1, t2, 11), (t1, None, 12)]
    tdf = spark.createDataFrame(target, schema).withColumn("d", F.to_date("a"))
    bdf = spark.createDataFrame(batch, schema).withColumn("d", F.to_date("a"))
    delete_insert(spark, tdf, path, ["a", "b"], "d")
    delete_insert(spark, bdf, path, ["a", "b"], "d")
    keys = {(a, b) for a, b, _ in batch if a is not None and b is not None}
    expected = sorted([v for a, b, v in target if (a, b) not in keys] + [v for *_, v in batch])
    assert sorted(r["v"] for r in read_table(spark, path).collect()) == expected


def test_month_range_skips_missing_file_and_stops_before_end(spark, scratch):
    base = _fresh(scratch)
    raw = spark.createDataFrame(
        [(datetime(2024, 1, 10), datetime(2024, 1, 10, 1), 5.0, None, 1)],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double, payment_type bigint, passenger_count bigint",
    )
    raw.write.parquet(f"{base}/yellow_tripdata_2024-01.parquet")
    raw.write.parquet(f"{base}/yellow_tripdata_2024-03.parquet")
    result = ingest_month_range(spark, base, datetime(2024, 1, 15), datetime(2024, 3, 1), ["yellow"])
    assert [os.path.basename(p) for p in result.read_files] == ["yellow_tripdata_2024-01.parquet"]
    assert [os.path.basename(p) for p, _ in result.skipped_files] == ["yellow_tripdata_2024-02.parquet"]
    rows = result.rows.collect()
    assert len(rows) == 1 and rows[0]["payment_type"] is None and rows[0]["taxi_type"] == "yellow"


def test_month_range_skips_corrupt_files_and_files_without_a_needed_column(spark, scratch):
    base = _fresh(scratch)
    raw = spark.createDataFrame(
        [(datetime(2024, 1, 10), datetime(2024, 1, 10, 1), 5.0, 1, 1)],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double, payment_type bigint, passenger_count bigint",
    )
    raw.write.parquet(f"{base}/yellow_tripdata_2024-01.parquet")
    os.makedirs(base, exist_ok=True)
    with open(f"{base}/yellow_tripdata_2024-02.parquet", "wb") as file:
        file.write(b"no parquet, made up for the test")
    raw.drop("fare_amount").write.parquet(f"{base}/yellow_tripdata_2024-03.parquet")
    raw.write.parquet(f"{base}/yellow_tripdata_2024-04.parquet")
    result = ingest_month_range(spark, base, datetime(2024, 1, 1), datetime(2024, 5, 1), ["yellow"])
    assert [p[-10:-8] for p, _ in result.skipped_files] == ["02", "03"]
    assert result.rows.count() == 2


def test_high_water_reads_newest_partition(spark, scratch):
    path = _fresh(scratch) + "/t"
    merge_upsert(spark, _rows(spark, [("a", datetime(2024, 1, 1, 9), 1), ("b", datetime(2024, 1, 5, 7), 2)]), path, ["k"], "d")
    from ridelake.operators.tables import high_water_mark

    assert high_water_mark(spark, path, "t", "d") == datetime(2024, 1, 5, 7)
    assert high_water_mark(spark, path, "t") == datetime(2024, 1, 5, 7)


def test_append_new_columns_keeps_old_rows(spark, scratch):
    from ridelake.operators.tables import append_new_columns

    path = _fresh(scratch) + "/t"
    append_new_columns(spark.createDataFrame([(1,)], "a int"), path)
    append_new_columns(spark.createDataFrame([(2, "x")], "a int, b string"), path)
    got = sorted((r["a"], r["b"]) for r in read_table(spark, path, merge_schema=True).collect())
    assert got == [(1, None), (2, "x")]


def test_interval_staging_can_deduplicate(spark, scratch):
    from ridelake.plans.interval import IntervalTables, ingest, read_staged, stage

    base = _fresh(scratch)
    raw = spark.createDataFrame(
        [(datetime(2024, 1, 10), datetime(2024, 1, 10, 1), 5.0, 1, 1)] * 2,
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double, payment_type bigint, passenger_count bigint",
    )
    raw.write.parquet(f"{base}/yellow_tripdata_2024-01.parquet")
    names = spark.createDataFrame([(1, "credit_card")], "payment_type_id bigint, payment_type_name string")
    tables = IntervalTables(f"{base}/tables")
    start, end = datetime(2024, 1, 1), datetime(2024, 2, 1)
    ingest(spark, base, tables, start, end, ["yellow"])
    report = stage(spark, tables, names, start, end)
    assert read_staged(spark, tables).count() == 2 and not report.passed
    report = stage(spark, tables, names, start, end, dedupe_keys=["pickup_datetime", "dropoff_datetime"])
    assert read_staged(spark, tables).count() == 1 and report.passed


def test_stream_reads_log_stored_as_file_or_folder(spark, scratch):
    from ridelake.plans import streams
    from tests.conftest import data_dir

    root = _fresh(scratch)
    spark.read.parquet(f"{data_dir('sf0.001')}/ride_messages.parquet").repartition(3).write.parquet(f"{root}/ride_messages.parquet")
    as_file = streams.long_trip_count_table(spark, data_dir("sf0.001")).first()[0]
    as_folder = streams.long_trip_count_table(spark, root).first()[0]
    assert as_file == as_folder


def test_gathered_rows_are_written_where_they_are(spark, scratch):
    root, day = _fresh(scratch), datetime(2024, 1, 1, 9)
    rows = _rows(spark, [(str(i), day, i) for i in range(30)]).repartition(3)
    replace_table(rows, f"{root}/replaced", ["d"], gathered=True)
    append_table(rows, f"{root}/appended", ["d"], gathered=True)
    merge_upsert(spark, rows, f"{root}/merged", ["k"], "d", reject_duplicate_keys=False, gathered=True)
    for name in ("replaced", "appended", "merged"):
        table = read_table(spark, f"{root}/{name}")
        assert len(table.inputFiles()) == 3 and sorted(r["v"] for r in table.collect()) == list(range(30))


def test_merge_writes_its_batch_once(spark, scratch, monkeypatch):
    path = _fresh(scratch) + "/t"
    one, two = datetime(2024, 1, 1, 9), datetime(2024, 1, 2, 9)
    merge_upsert(spark, _rows(spark, [("a", one, 1), ("b", one, 2), ("n", None, 7)]), path, ["k"], "d")
    prepared = []
    monkeypatch.setattr(tables, "overwrite_partitions", lambda *args: prepared.append("all rows again"))
    merge_upsert(spark, _rows(spark, [("b", one, 20), ("c", two, 3), ("n", None, 8)]).withColumn("extra", F.lit(5)), path, ["k"], "d")
    got = {r["k"]: (r["v"], r["extra"]) for r in read_table(spark, path, merge_schema=True).collect()}
    assert got == {"a": (1, None), "b": (20, 5), "c": (3, 5), "n": (8, 5)} and prepared == []


def test_merge_keeps_columns_that_its_batch_lacks(spark, scratch):
    path = _fresh(scratch) + "/t"
    day = datetime(2024, 1, 1, 9)
    merge_upsert(spark, _rows(spark, [("a", day, 1), ("b", day, 2)]).withColumn("extra", F.lit(5)), path, ["k"], "d")
    merge_upsert(spark, _rows(spark, [("b", day, 20), ("c", day, 3)]), path, ["k"], "d")
    assert {r["k"]: (r["v"], r["extra"]) for r in read_table(spark, path).collect()} == {"a": (1, 5), "b": (20, None), "c": (3, None)}


def _stop_while_replacing(monkeypatch, load):
    """Run ``load`` until its new partitions are complete, and lose the old partition of 1 January."""
    real = tables._put_in_place

    def stop(spark, prepared, path, partition_col):
        tables._delete_own(spark, f"{path}/d=2024-01-01")
        raise ConnectionError("lost in the middle of the move")

    monkeypatch.setattr(tables, "_put_in_place", stop)
    with pytest.raises(ConnectionError):
        load()
    monkeypatch.setattr(tables, "_put_in_place", real)


@pytest.mark.parametrize("next_load", ["merge", "append", "window"])
def test_interrupted_replacement_loses_no_old_row(spark, scratch, monkeypatch, next_load):
    path = _fresh(scratch) + "/t"
    day = datetime(2024, 1, 1, 9)
    merge_upsert(spark, _rows(spark, [("a", day, 1), ("b", day, 2), ("n", None, 7)]), path, ["k"], "d")
    _stop_while_replacing(monkeypatch, lambda: merge_upsert(spark, _rows(spark, [("b", day, 20)]), path, ["k"], "d"))
    assert "a" not in {r["k"] for r in read_table(spark, path).collect()}
    later = _rows(spark, [("c", datetime(2024, 1, 2, 9), 3)])
    if next_load == "merge":
        merge_upsert(spark, later, path, ["k"], "d")
    elif next_load == "append":
        append_table(later, path, ["d"])
    else:
        replace_time_interval(spark, later, path, "t", datetime(2024, 1, 2), datetime(2024, 1, 3), "d")
    expected = [("a", 1), ("b", 20), ("c", 3), ("n", 7)]
    assert sorted((r["k"], r["v"]) for r in read_table(spark, path).collect()) == expected
    # what is finished is not done again
    merge_upsert(spark, _rows(spark, [("b", day, 21)]), path, ["k"], "d")
    append_table(later.limit(0), path, ["d"])
    assert {r["k"]: r["v"] for r in read_table(spark, path).collect()}["b"] == 21


def test_interrupted_replacement_also_empties_dates(spark, scratch, monkeypatch):
    path = _fresh(scratch) + "/t"
    start, end = datetime(2024, 1, 1), datetime(2024, 1, 31)
    replace_table(_rows(spark, [("a", start, 1), ("b", datetime(2024, 1, 2), 2)]), path, ["d"])
    none = _rows(spark, [])
    _stop_while_replacing(monkeypatch, lambda: replace_time_interval(spark, none, path, "t", start, end, "d"))
    append_table(none, path, ["d"])
    assert read_table(spark, path).count() == 0
    assert set(tables.partition_dirs(spark, path)) <= {"d=2024-01-01", "d=2024-01-02"}


def test_loads_without_rows_leave_a_readable_table(spark, scratch):
    base, none = _fresh(scratch), _rows(spark, [])
    start, end = datetime(2024, 1, 1), datetime(2024, 1, 2)
    merge_upsert(spark, none, f"{base}/merge", ["k"], "d")
    append_table(none, f"{base}/append", ["d"])
    replace_time_interval(spark, none, f"{base}/window", "t", start, end, "d")
    delete_insert(spark, none, f"{base}/keys", ["k"], "d")
    for name in ("merge", "append", "window", "keys"):
        table = read_table(spark, f"{base}/{name}")
        assert table.columns == none.columns and table.count() == 0
    row = _rows(spark, [("a", start, 1)])
    merge_upsert(spark, row, f"{base}/merge", ["k"], "d")
    append_table(row, f"{base}/append", ["d"])
    replace_time_interval(spark, row, f"{base}/window", "t", start, end, "d")
    delete_insert(spark, row, f"{base}/keys", ["k"], "d")
    for name in ("merge", "append", "window", "keys"):
        assert [tuple(r) for r in read_table(spark, f"{base}/{name}").collect()] == [("a", start, 1, start.date())]
