"""Questions about the order of trips in time: what comes next in a zone, and what is under way at once.

A zone can hold a large share of all trips, so no zone's trips are sorted in one
task.  They are split into spans of time; what one span needs to know of the
others is worked out from one or two rows for each span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import duration_minutes


def _span(at: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(at)).alias("span")


def next_pickups(trips: DataFrame, unit: str = "hour") -> DataFrame:
    """For each trip the earliest pickup of another trip in its dropoff zone, from its dropoff on.

    Adds ``next_pickup_datetime`` and ``wait_minutes`` to ``trip_id``,
    ``dropoff_location_id`` and ``dropoff_datetime``; both are NULL where no such
    pickup exists or the dropoff lacks its time or place.  ``unit`` is the length
    of the spans that a zone is split into.
    """
    pickup = F.struct(F.col("pickup_location_id").alias("place"), F.col("pickup_datetime").alias("at"), F.lit(1).alias("pickup"))
    dropoff = F.struct(F.col("dropoff_location_id").alias("place"), F.col("dropoff_datetime").alias("at"), F.lit(0).alias("pickup"))
    events = (
        trips.select("trip_id", F.inline(F.array(pickup, dropoff)))
        .where("place IS NOT NULL AND at IS NOT NULL")
        .select("*", _span("at", unit))
    )
    # the first two pickups of each span tell all earlier spans what comes next, and what comes after that
    by_time = Window.partitionBy("place", "span").orderBy("at", "trip_id")
    across = Window.partitionBy("place").orderBy("at", "trip_id")
    firsts = (
        events.where("pickup = 1").withColumn("rank", F.row_number().over(by_time)).where("rank <= 2")
        .withColumn("first", F.struct("at", "trip_id", F.lead("at").over(across).alias("then")))
        .where("rank = 1").select("place", "span", "first")
    )
    later_spans = Window.partitionBy("place").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    following = (
        events.select("place", "span").distinct().join(firsts, ["place", "span"], "left")
        .select("place", "span", F.last("first", ignorenulls=True).over(later_spans).alias("following"))
    )
    # from the last event of a span to the first; a pickup at the very time of a dropoff counts as after it
    backwards = Window.partitionBy("place", "span").orderBy(F.desc("at"), F.desc("pickup"), F.desc("trip_id"))
    seen = lambda column, end: F.last(column, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, end))
    own = F.when(F.col("pickup") == 1, F.struct("at", "trip_id", F.coalesce("then", "following.at").alias("then")))
    found = (
        events.join(following, ["place", "span"])
        .withColumn("then", seen(F.when(F.col("pickup") == 1, F.col("at")), -1))
        .withColumn("own", own)
        .withColumn("next", F.coalesce(seen("own", 0), "following"))
        .where("pickup = 0")
        .select(
            "trip_id", F.col("place").alias("dropoff_location_id"), F.col("at").alias("dropoff_datetime"),
            # a trip whose dropoff precedes its pickup does not follow itself
            F.when(F.col("next.trip_id") == F.col("trip_id"), F.col("next.then")).otherwise(F.col("next.at")).alias("next_pickup_datetime"),
        )
    )
    unknown = trips.where("dropoff_location_id IS NULL OR dropoff_datetime IS NULL").select(
        "trip_id", "dropoff_location_id", "dropoff_datetime"
    )
    return found.unionByName(unknown, allowMissingColumns=True).withColumn(
        "wait_minutes", duration_minutes("dropoff_datetime", "next_pickup_datetime")
    )


def trip_changes(trips: DataFrame) -> DataFrame:
    """``(pickup_location_id, at, change)``: by how much the number of trips under way changes, where it does.

    A trip is under way from its pickup up to its dropoff; one that does not end after it starts never is.
    """
    start = F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))
    return (
        trips.where("dropoff_datetime > pickup_datetime")
        .select("pickup_location_id", F.inline(F.array(start, end)))
        .groupBy("pickup_location_id", "at").agg(F.sum("change").alias("change"))
        .where("change <> 0")
    )


def spans_under_way(changes: DataFrame, unit: str = "day") -> DataFrame:
    """The longest spans of time in which a location has the same number of trips under way, at least one.

    ``changes`` are those of ``trip_changes`` and read twice.
    """
    changes = changes.select("*", _span("at", unit))
    earlier = Window.partitionBy("pickup_location_id").orderBy("span")
    spans = (
        changes.groupBy("pickup_location_id", "span").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
        .select(
            F.col("pickup_location_id").alias("place"), F.col("span").alias("day"),
            F.coalesce(F.sum("change").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
            F.lead("first").over(earlier).alias("following"),
        )
    )
    within = Window.partitionBy("pickup_location_id", "span").orderBy("at")
    return (
        changes.join(spans, F.col("pickup_location_id").eqNullSafe(F.col("place")) & (F.col("span") == F.col("day")))
        .select(
            "pickup_location_id", F.col("at").alias("from_time"),
            F.coalesce(F.lead("at").over(within), "following").alias("until_time"),
            (F.col("before") + F.sum("change").over(within)).alias("trips"),
        )
        .where("trips > 0")
    )
