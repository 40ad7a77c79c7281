"""Event-time windows over decoded trip messages.

Event time is the pickup time, with a 5-second watermark: state for a window
is dropped once the largest event time seen passes its end by 5 seconds, so
state stays bounded on an endless stream.  Messages without an event time or
pickup location are dropped before windowing.  These functions work on batch
and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WATERMARK_DELAY = "5 seconds"


def watermarked_events(decoded: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Countable messages with the event-time watermark applied."""
    events = decoded.where(F.col("event_time").isNotNull() & F.col("PULocationID").isNotNull())
    return events.withWatermark("event_time", delay) if decoded.isStreaming else events


def tumbling_trip_counts(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Trips and tip total per window and pickup location."""
    agg = events.groupBy(F.window("event_time", size).alias("w"), "PULocationID").agg(
        F.count(F.lit(1)).alias("num_trips"), F.sum("tip_amount").alias("total_tips_amount")
    )
    return agg.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        "PULocationID",
        "num_trips",
        "total_tips_amount",
    )


def tumbling_tip_totals(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """Tip total per window over all locations, with window start and end."""
    agg = events.groupBy(F.window("event_time", size).alias("w")).agg(F.sum("tip_amount").alias("total_tip_amount"))
    return agg.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "total_tip_amount",
    )


def session_trip_counts(events: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Trips per activity session of each pickup location.

    A session closes ``gap`` after its last trip: a trip exactly ``gap``
    after the previous one still joins it.
    """
    agg = events.groupBy("PULocationID", F.session_window("event_time", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("num_trips")
    )
    return agg.select(
        "PULocationID",
        F.col("s.start").cast("timestamp_ntz").alias("window_start"),
        F.col("s.end").cast("timestamp_ntz").alias("window_end"),
        "num_trips",
    )


def long_trip_counts(decoded: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Decoded messages with a distance strictly above ``threshold`` (NULL never counts)."""
    return decoded.agg(F.count_if(F.col("trip_distance") > threshold).alias("long_trips"))
