"""Hours in which a place had far more or fewer trips than it usually has at that time of day."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import wall_clock

#: Days that tell what is usual, and how many times the usual spread an hour may differ.
USUAL_DAYS, LIMIT = 28, 3


def _median(values: Column) -> Column:
    """The mean of the middle two of an even number of values."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit(USUAL_DAYS // 2 - 1)) + F.get(ordered, F.lit(USUAL_DAYS // 2))) / 2


def unusual_hours(trips: DataFrame, locations: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Hours from ``start`` up to ``end``, both at midnight, whose trips differ from the median of the 28 days before.

    They count as unusual if they differ from ``usual_trips`` by more than three
    times the ``spread``, the median distance of those days from it, or three
    trips if that is more.  Hours without trips count as zero.  Each location and
    hour of the day is one row with its counts by day, so the work after counting
    does not depend on the number of trips.
    """
    first, days = start - timedelta(days=USUAL_DAYS), (end - start).days
    hour = F.floor((F.unix_seconds(F.col("pickup_datetime").cast("timestamp")) - F.unix_seconds(wall_clock(first).cast("timestamp"))) / 3600)
    counted = (
        trips.select(F.col("pickup_location_id").alias("location_id"), hour.alias("after"))
        .where((F.col("after") >= 0) & (F.col("after") < 24 * (days + USUAL_DAYS)))
        .groupBy("location_id", "after").agg(F.count("*").alias("trips"))
        .groupBy("location_id", (F.col("after") % 24).cast("int").alias("hour"))
        .agg(F.map_from_entries(F.collect_list(F.struct(F.floor(F.col("after") / 24).cast("int"), "trips"))).alias("by_day"))
    )
    every_day = F.sequence(F.lit(0), F.lit(days + USUAL_DAYS - 1))
    zero = F.lit(0).cast("long")
    # a place and hour that never had a trip is never unusual
    day_before = lambda counts, day: F.slice(counts, day + 1, USUAL_DAYS)
    days_judged = F.sequence(F.lit(0), F.lit(days - 1))
    judged = (
        locations.select("location_id").join(counted, "location_id")
        .select("location_id", "hour", F.transform(every_day, lambda day: F.coalesce(F.try_element_at("by_day", day), zero)).alias("counts"))
        .select("location_id", "hour", "counts", F.explode(F.transform(days_judged, lambda day: F.struct(
            day.alias("day"), F.get("counts", day + USUAL_DAYS).alias("trips"), _median(day_before(F.col("counts"), day)).alias("usual_trips")
        ))).alias("d"))
        .select("location_id", "hour", "counts", "d.*")
        # fewer than three trips more or less are never unusual, which spares nearly all hours the rest
        .where(F.abs(F.col("trips") - F.col("usual_trips")) > LIMIT)
        .withColumn("spread", _median(F.transform(
            day_before(F.col("counts"), F.col("day")), lambda count: F.abs(count - F.col("usual_trips"))
        )))
    )
    return judged.where(F.abs(F.col("trips") - F.col("usual_trips")) > LIMIT * F.greatest("spread", F.lit(1.0))).select(
        "location_id", F.timestamp_add("HOUR", F.col("day") * 24 + F.col("hour"), wall_clock(start)).alias("hour_start"),
        "trips", "usual_trips", "spread",
    )
