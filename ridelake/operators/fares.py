"""Estimates of a fare before the ride, from what earlier trips of about the same distance cost.

Medians keep refunds and mistyped fares from mattering.  How narrow the bands of
distance should be depends on how many trips there are, so the width is chosen by
how well each would have predicted the last weeks before the estimates start.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import wall_clock
from ridelake.operators.lookups import bounded_broadcast

#: Bands that a mile may be split into.
BANDS_PER_MILE = [1, 2, 4, 10]
#: Trips that a narrow band needs; others take the median of their whole mile.
LEAST_TRIPS = 5
JUDGED_DAYS = 31


def _band(parts: Column | int) -> Column:
    return F.floor(F.col("trip_distance") * parts).cast("long")


def fare_bands(past: DataFrame, recent: Column) -> DataFrame:
    """Median fare and number of trips by ``parts`` of a mile and ``band``, of all trips and of those not ``recent``."""
    older = F.when(~recent, F.col("fare_amount"))
    return (
        past.where("trip_distance IS NOT NULL")
        .select("fare_amount", older.alias("older"), "trip_distance", F.explode(F.array(*map(F.lit, BANDS_PER_MILE))).alias("parts"))
        .groupBy("parts", _band(F.col("parts")).alias("band"))
        .agg(
            F.median("fare_amount").alias("fare"), F.count("fare_amount").alias("trips"),
            F.median("older").alias("older_fare"), F.count("older").alias("older_trips"),
        )
    )


def _with_estimates(trips: DataFrame, bands: DataFrame, prefix: str, otherwise: float, splits: list[int]) -> DataFrame:
    """``trips`` with a column ``estimate_<parts>`` for each way to split a mile."""
    for parts in sorted({1, *splits}):
        least = 1 if parts == 1 else LEAST_TRIPS
        found = bands.where((F.col("parts") == parts) & (F.col(f"{prefix}trips") >= least))
        found = found.select(F.col("band").alias(f"band_{parts}"), F.col(f"{prefix}fare").alias(f"fare_{parts}"))
        trips = trips.withColumn(f"band_{parts}", _band(parts)).join(bounded_broadcast(found), f"band_{parts}", "left")
    return trips.withColumns({f"estimate_{parts}": F.coalesce(f"fare_{parts}", "fare_1", F.lit(otherwise)) for parts in splits})


def estimate_fares(trips: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """``(trip_id, fare_amount, predicted_fare)`` for trips picked up from ``start`` up to, not including, ``end``.

    Only fares of trips before ``start`` are learned from.  A trip without a
    distance, or as far as none before, gets the median of all; without any
    earlier fare the estimate is 0.
    """
    at = F.col("pickup_datetime")
    past = trips.where((at < wall_clock(start)) & F.col("fare_amount").isNotNull())
    recent = at >= wall_clock(start - timedelta(days=JUDGED_DAYS))
    bands = fare_bands(past, recent).persist()
    usual, older = past.agg(F.median("fare_amount"), F.median(F.when(~recent, F.col("fare_amount")))).first()
    judged = _with_estimates(past.where(recent), bands, "older_", float(older or 0), BANDS_PER_MILE)
    errors = judged.agg(*[F.sum(F.abs(F.col("fare_amount") - F.col(f"estimate_{parts}"))) for parts in BANDS_PER_MILE]).first()
    best = min(range(len(errors)), key=lambda i: float(errors[i] or 0))
    parts = BANDS_PER_MILE[best]
    wanted = trips.where((at >= wall_clock(start)) & (at < wall_clock(end)))
    return _with_estimates(wanted, bands, "", float(usual or 0), [parts]).select(
        "trip_id", "fare_amount", F.col(f"estimate_{parts}").cast("double").alias("predicted_fare")
    )
