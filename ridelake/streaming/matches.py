"""What follows a trip on the live stream: a trip back from where it ended, or nothing for a while.

Both work on batch and streaming frames alike.  On a stream their state is
bounded by the watermark: a dropoff is forgotten once no pickup within the limit
can still come, and a location's trips once it has been quiet for long enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import parse_event_time
from ridelake.streaming.messages import MESSAGE_TIME_FORMAT
from ridelake.streaming.windows import WATERMARK_DELAY, session_trip_counts


def _watermarked(df: DataFrame, column: str) -> DataFrame:
    return df.withWatermark(column, WATERMARK_DELAY) if df.isStreaming else df


def followed_dropoffs(trips: DataFrame, others: DataFrame, minutes: int = 10) -> DataFrame:
    """``(message_id, DOLocationID, dropoff_time)`` of dropoffs that another trip's pickup follows in the same zone.

    ``trips`` and ``others`` are the decoded messages, read twice.  The pickup
    lies up to ``minutes`` after the dropoff, both ends included.  Each dropoff
    comes once, with its first follower.
    """
    limit = minutes * 60
    # Pickups and dropoffs meet within spans as long as the limit, so that the state of a busy zone is spread and no
    # dropoff is held against all pickups there.  A pickup may follow a dropoff of its own span or of the one before.
    span = lambda at: F.floor(F.unix_seconds(at) / limit)
    dropoffs = _watermarked(
        trips.select(
            "message_id", "DOLocationID", "event_time",
            parse_event_time(F.col("lpep_dropoff_datetime"), MESSAGE_TIME_FORMAT).alias("dropoff_time"),
        ).where("DOLocationID IS NOT NULL AND event_time IS NOT NULL AND dropoff_time IS NOT NULL").drop("event_time"),
        "dropoff_time",
    ).withColumn("dropoff_span", span(F.col("dropoff_time")))
    pickups = _watermarked(
        others.select(F.col("message_id").alias("next_id"), "PULocationID", F.col("event_time").alias("pickup_time"))
        .where("PULocationID IS NOT NULL AND pickup_time IS NOT NULL"),
        "pickup_time",
    )
    pickups = pickups.withColumn("pickup_span", F.explode(F.array(span(F.col("pickup_time")), span(F.col("pickup_time")) - 1)))
    follows = F.expr(
        "DOLocationID = PULocationID AND dropoff_span = pickup_span AND message_id <> next_id "
        f"AND pickup_time >= dropoff_time AND pickup_time <= dropoff_time + INTERVAL {minutes} MINUTES"
    )
    return dropoffs.join(pickups, follows, "left_semi").select(
        "message_id", "DOLocationID", F.col("dropoff_time").cast("timestamp_ntz").alias("dropoff_time")
    )


def quiet_locations(events: DataFrame, minutes: int = 30) -> DataFrame:
    """``(PULocationID, quiet_since, alert_time)`` for each trip after which a location has none for ``minutes``.

    ``events`` are watermarked.  A trip exactly ``minutes`` after the last one
    still prevents the alert.
    """
    active = session_trip_counts(events, f"{minutes} minutes")
    return active.select(
        "PULocationID", (F.col("window_end") - F.expr(f"INTERVAL {minutes} MINUTES")).alias("quiet_since"),
        F.col("window_end").alias("alert_time"),
    )
