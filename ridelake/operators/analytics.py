"""Analytical queries over raw or staged trips: counts, top-k and sketches.

Filters are written against the stored column types so they reach the
Parquet scan, top-k queries plan as a distributed ``TakeOrderedAndProject``
with explicit tie-breakers, and grouped counts aggregate partially before
their shuffle, so a zone holding a large share of trips costs one row per
task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import duration_hours, trim_space, wall_clock
from ridelake.operators.lookups import bounded_broadcast, join_pickup_zone, join_zone_counts


def _count(df: DataFrame, name: str = "trips") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def _day_bounds(day: str | date) -> tuple:
    d = date.fromisoformat(day) if isinstance(day, str) else day
    return wall_clock(d), wall_clock(d + timedelta(days=1))


def filter_time_window(df: DataFrame, ts_col: str, start: object, end: object) -> DataFrame:
    """Rows with ``start <= ts_col < end`` (a half-open run window)."""
    return df.where((F.col(ts_col) >= wall_clock(start)) & (F.col(ts_col) < wall_clock(end)))


def row_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total rows, or rows per group of ``by``."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def sql_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as temporary view ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def pickup_counts_sql(trips: DataFrame, location_col: str = "PULocationID") -> DataFrame:
    """Trips per pickup location, written in SQL over the frame passed as ``{trips}``."""
    return trips.sparkSession.sql(
        f"SELECT {location_col}, COUNT(1) AS frequent_pickup FROM {{trips}} GROUP BY {location_col}",
        trips=trips,
    )


def count_short_trips(trips: DataFrame, ts_col: str, distance_col: str, start: str, end: str, max_distance: float = 1.0) -> DataFrame:
    """Trips with distance at most ``max_distance`` picked up in ``[start, end]`` (both ends included)."""
    return _count(
        trips.where(
            F.col(ts_col).between(wall_clock(start), wall_clock(end))
            & (F.col(distance_col) <= max_distance)
        )
    )


def count_trips_on_date(trips: DataFrame, ts_col: str, day: str | date) -> DataFrame:
    """Trips picked up on one calendar date (midnight to next midnight)."""
    lo, hi = _day_bounds(day)
    return _count(trips.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi)))


def count_zero_fare(trips: DataFrame, fare_col: str = "fare_amount") -> DataFrame:
    """Trips whose fare is exactly zero (negative zero included)."""
    return _count(trips.where(F.col(fare_col) == 0.0))


def longest_trip(trips: DataFrame, ts_col: str, distance_col: str, cap: float = 100.0) -> DataFrame:
    """Pickup time and distance of the longest trip strictly under ``cap``.

    Ties go to the earliest pickup, NULL last.
    """
    return (
        trips.where(F.col(distance_col) < cap)
        .select(ts_col, distance_col)
        .orderBy(F.col(distance_col).desc(), F.col(ts_col).asc_nulls_last())
        .limit(1)
    )


def top_zone_by_revenue(trips: DataFrame, zones: DataFrame, ts_col: str, day: str | date) -> DataFrame:
    """The pickup location with the largest summed total on one day, with its zone name.

    Trips are summed per location before the zone lookup is joined, so the
    join sees one row per location.  Ties go to the smallest location id.
    """
    lo, hi = _day_bounds(day)
    sums = (
        trips.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))
        .groupBy("PULocationID")
        .agg(F.sum("total_amount").alias("total_amount"))
    )
    return (
        join_pickup_zone(sums, zones)
        .select("PULocationID", "Zone", "total_amount")
        .orderBy(F.col("total_amount").desc_nulls_last(), F.col("PULocationID").asc_nulls_last())
        .limit(1)
    )


def largest_tip_from_zone(trips: DataFrame, zones: DataFrame, zone_name: str) -> DataFrame:
    """Pickup zone, dropoff zone and tip of the largest single tip from zone ``zone_name``.

    Every location id carrying that exact name counts.  Ties go to the
    smallest dropoff zone name, NULL last.
    """
    z = bounded_broadcast(zones.select(F.col("LocationID").cast("bigint").alias("_zone_id"), "Zone"))
    pickup_ids = z.where(F.col("Zone") == zone_name).select(
        F.col("_zone_id").alias("_pu_id"), F.col("Zone").alias("pu_zone")
    )
    dropoff = z.select(F.col("_zone_id").alias("_do_id"), F.col("Zone").alias("doff_zone"))
    picked = trips.join(pickup_ids, trips["PULocationID"] == pickup_ids["_pu_id"], "inner")
    picked = picked.join(dropoff, picked["DOLocationID"] == dropoff["_do_id"], "left")
    return (
        picked.select("pu_zone", "doff_zone", "tip_amount")
        .orderBy(F.col("tip_amount").desc_nulls_last(), F.col("doff_zone").asc_nulls_last())
        .limit(1)
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column (NULL forms one row)."""
    return df.select(column).distinct()


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given columns of every row; the scan reads only those columns."""
    return df.select(*columns)


def values_in_date_range(df: DataFrame, ts_col: str, first: str | date, last: str | date, column: str) -> DataFrame:
    """``column`` of every row whose ``ts_col`` date lies in ``[first, last]``; repeats kept."""
    lo, _ = _day_bounds(first)
    _, hi = _day_bounds(last)
    return df.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi)).select(column)


def max_trip_hours(trips: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Longest duration in hours, from whole epoch seconds; NULL times ignored."""
    return trips.agg(F.max(duration_hours(start_col, end_col)).alias("max_hours"))


def pickup_counts(trips: DataFrame, location_col: str = "PULocationID") -> DataFrame:
    """Trips per pickup location as ``frequent_pickup``."""
    return trips.groupBy(location_col).agg(F.count(F.lit(1)).alias("frequent_pickup"))


def most_frequent_pickups(counts: DataFrame, k: int = 20, location_col: str = "PULocationID") -> DataFrame:
    """The ``k`` busiest pickup locations; ties go to the smallest id."""
    return counts.orderBy(F.col("frequent_pickup").desc(), F.col(location_col).asc_nulls_last()).limit(k)


def least_frequent_zones(counts: DataFrame, zones: DataFrame, k: int = 20, location_col: str = "PULocationID") -> DataFrame:
    """The ``k`` zones with the fewest pickups among zones that have any.

    Counts are aggregated before the join, and the inner join drops zones
    without trips and ids without a zone.  Ties go to the smallest id.
    """
    return (
        join_zone_counts(counts, zones, location_col)
        .select("LocationID", "frequent_pickup", "Borough", "Zone", "service_zone")
        .orderBy(F.col("frequent_pickup").asc(), F.col("LocationID").asc())
        .limit(k)
    )


def rows_per_source_file(feeds: Mapping[str, DataFrame], file_col: str = "source_file") -> DataFrame:
    """Row count per feed and source file; each feed is aggregated before the union."""
    parts = [
        df.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"), F.col(file_col).alias("source_file"), "rows"
        )
        for feed, df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_pairs(df: DataFrame, group_col: str, a: str, b: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``(a, b)`` pairs per group, pairs with a NULL part ignored.

    A HyperLogLog++ sketch per group merges partially on the map side, so
    memory per group is fixed however many rows or pairs it holds.  ``rsd``
    is the relative standard deviation of each estimate.
    """
    pair = F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(F.col(a), F.col(b)))
    return df.groupBy(group_col).agg(F.approx_count_distinct(pair, rsd).cast("double").alias("routes"))


def approx_quantiles(feeds: Mapping[str, DataFrame], column: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``column`` per feed: one row per ``(feed, q)``.

    Each value returned occurs in the data and its rank is within
    ``1/accuracy`` of ``q``; the sketches merge partially before the shuffle.
    """
    stacked = None
    for feed, df in feeds.items():
        part = df.select(F.lit(feed).alias("feed"), F.col(column).cast("double").alias("_v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    est = stacked.where(F.col("_v").isNotNull()).groupBy("feed").agg(
        F.percentile_approx("_v", qarr, accuracy).alias("_est")
    )
    exploded = est.select("feed", F.posexplode("_est").alias("_i", "fare"))
    return exploded.select("feed", F.element_at(qarr, F.col("_i") + 1).alias("q"), "fare")


def date_span(trips: DataFrame, ts_col: str) -> DataFrame:
    """First and last calendar date of ``ts_col``; NULLs ignored."""
    d = F.to_date(F.col(ts_col))
    return trips.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def share_of_trips(trips: DataFrame, column: str, value: str) -> DataFrame:
    """Percentage of rows whose ``column``, trimmed and case-folded, equals ``value``.

    NULL in ``column`` counts in the denominator only; NULL when there are no rows.
    """
    hit = F.lower(trim_space(F.col(column))) == value.lower()
    return trips.agg(
        F.try_divide(F.lit(100.0) * F.count_if(hit), F.count(F.lit(1)).cast("double")).alias("pct")
    )


def money_total(trips: DataFrame, column: str, name: str) -> DataFrame:
    """Sum of a money column as a double; NULL when every value is NULL."""
    return trips.agg(F.sum(F.col(column).cast("double")).alias(name))


def column_profile(df: DataFrame, by: str) -> DataFrame:
    """Rows, NULLs, exact distinct values and range of every other column, for each value of ``by``.

    NaN counts as NULL.  Numbers and times have their range in columns of their
    own.  Equal values are counted together before they are shuffled.
    """

    def entry(field: T.StructField) -> Column:
        value, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, (T.DoubleType, T.FloatType)):
            # adding zero makes negative zero equal to zero as text, too
            value = F.nanvl(value.cast("double"), F.lit(None).cast("double")) + F.lit(0.0)
        is_time = isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            value.cast("string").alias("value"),
            (value if isinstance(kind, T.NumericType) else F.lit(None)).cast("double").alias("number"),
            (value if is_time else F.lit(None)).cast("timestamp_ntz").alias("time"),
        )

    values = df.select(by, F.inline(F.array(*(entry(field) for field in df.schema if field.name != by))))
    counted = values.groupBy(by, "column_name", "value").agg(
        F.count("*").alias("uses"), F.max("number").alias("number"), F.max("time").alias("time")
    )
    return counted.groupBy(by, "column_name").agg(
        F.sum("uses").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("uses")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        F.min("time").alias("min_time"), F.max("time").alias("max_time"),
    )
