"""Forecast of trips per zone and hour from the weeks before.

Most zones have few trips in any single hour, so their own past is a noisy guide.
The forecast mixes three estimates: the mean of the same hour of the week over
the last weeks, the same over twice as many, and the zone's usual number of trips
spread over the week as those of all zones are.  How much each counts is learned
from the last weeks before the forecast, each predicted from what came before it.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import wall_clock

WEEK_HOURS = 7 * 24
#: Weeks that the short and the long mean cover, and weeks that the mixture is learned from.
SHORT, LONG, LEARNED = 4, 8, 4
_ESTIMATES = ["short_mean", "long_mean", "profile"]


def _hours_after(start: datetime, at: str) -> Column:
    """Whole hours from ``start`` to a time, negative before it."""
    seconds = F.unix_seconds(F.col(at).cast("timestamp")) - F.unix_seconds(wall_clock(start).cast("timestamp"))
    return F.floor(seconds / 3600)


def hourly_pickups(trips: DataFrame, start: datetime, weeks_before: int, weeks_after: int = 1) -> DataFrame:
    """``(location_id, week, hour, trips)``, sparse: trips by pickup, in weeks from ``start`` and hours of the week."""
    after = _hours_after(start, "pickup_datetime")
    return (
        trips.select(F.col("pickup_location_id").alias("location_id"), after.alias("after"))
        .where((F.col("after") >= -weeks_before * WEEK_HOURS) & (F.col("after") < weeks_after * WEEK_HOURS))
        .groupBy("location_id", "after").agg(F.count("*").alias("trips"))
        .select(
            "location_id", F.floor(F.col("after") / WEEK_HOURS).cast("int").alias("week"),
            F.pmod("after", F.lit(WEEK_HOURS)).cast("int").alias("hour"), "trips",
        )
    )


def _estimates(locations: DataFrame, hourly: DataFrame) -> DataFrame:
    """The estimates for every location and hour of the forecast week (0) and of those it is learned from (-1 and down)."""
    targets = F.explode(F.sequence(F.lit(-LEARNED), F.lit(0))).alias("target")
    age = F.col("target") - F.col("week")
    sums = (
        hourly.select("*", targets)
        .groupBy("location_id", "hour", "target")
        .agg(
            F.sum(F.when(age.between(1, SHORT), F.col("trips"))).alias("short"),
            F.sum(F.when(age.between(1, LONG), F.col("trips"))).alias("long"),
            F.sum(F.when(age == 0, F.col("trips"))).alias("actual"),
        )
    )
    grid = locations.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour")).select("*", targets)
    total = lambda *keys: F.sum("long").over(Window.partitionBy("target", *keys))
    return (
        grid.join(sums, ["location_id", "hour", "target"], "left").na.fill(0, ["short", "long", "actual"])
        .select(
            "location_id", "hour", "target", "actual",
            (F.col("short") / SHORT).alias("short_mean"), (F.col("long") / LONG).alias("long_mean"),
            F.coalesce(F.try_divide(total("location_id") * total("hour"), total() * LONG), F.lit(0.0)).alias("profile"),
        )
    )


def forecast_pickups(trips: DataFrame, locations: DataFrame, start: datetime) -> DataFrame:
    """Expected and actual trips for every location and hour of the week from ``start``.

    ``locations`` has distinct ``location_id``.  Trips picked up from ``start`` on
    change ``actual_trips`` alone.  The work after counting depends on the number
    of locations and weeks, not on that of trips.
    """
    estimates = _estimates(locations, hourly_pickups(trips, start, LONG + LEARNED)).persist()
    products = [F.sum(F.col(a) * F.col(b)) for a in _ESTIMATES for b in [*_ESTIMATES, "actual"]]
    sums = np.array(estimates.where("target < 0").agg(*products).first(), float).reshape(len(_ESTIMATES), -1)
    # least squares; without any history all is zero
    shares = np.linalg.lstsq(np.nan_to_num(sums[:, :-1]), np.nan_to_num(sums[:, -1]), rcond=1e-9)[0]
    expected = sum(F.col(name) * float(share) for name, share in zip(_ESTIMATES, shares))
    return estimates.where("target = 0").select(
        "location_id",
        F.timestamp_add("HOUR", F.col("hour"), wall_clock(start)).alias("hour_start"),
        F.greatest(expected, F.lit(0.0)).alias("expected_trips"),
        F.col("actual").alias("actual_trips"),
    )
