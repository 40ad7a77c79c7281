"""Stream jobs over the trip message log.

Each job reads the log as a stream from its earliest message, decodes it,
and keeps a keyed result table current through an idempotent upsert sink,
with state and progress in a checkpoint folder.  ``run_*`` functions take
explicit locations; the ``(spark, root)`` jobs run them until the landed log
is drained and return the result table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.lookups import join_both_zones
from ridelake.operators.tables import merge_upsert, read_table, table_exists
from ridelake.plans.catalog import read_input, table_path
from ridelake.session import configure, new_workspace
from ridelake.streaming.messages import (
    DECODED_COLUMNS,
    is_json_object,
    decode_messages,
    encode_trips,
    message_number,
    publish,
    quarantined_messages,
    read_message_log,
)
from ridelake.streaming.sinks import batch_overwrite, read_result, run_keyed_stream, run_stream
from ridelake.streaming.windows import (
    session_trip_counts,
    tumbling_tip_totals,
    tumbling_trip_counts,
    watermarked_events,
)

log = logging.getLogger("ridelake.streams")

TUMBLING_COLUMNS = ["window_start", "PULocationID", "num_trips", "total_tips_amount"]
HOURLY_COLUMNS = ["window_start", "window_end", "total_tip_amount"]
SESSION_COLUMNS = ["PULocationID", "window_start", "window_end", "num_trips"]


@dataclass(frozen=True)
class LogSource:
    """Where the message log lands: a folder of Parquet files, optionally a glob within it."""

    folder: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_message_log(spark, "parquet", self.folder, self.file_glob, max_files_per_trigger=self.max_files_per_trigger)


def landed_log(spark: SparkSession, root: str, name: str = "ride_messages") -> LogSource:
    """The message log table below ``root``, read as a stream.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is picked out of ``root`` by its name.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return LogSource(path)
    return LogSource(root.rstrip("/"), path.rsplit("/", 1)[-1])


def run_tumbling_counts(spark: SparkSession, source: LogSource, target: str, checkpoint: str, until_drained: bool = True):
    """Five-minute trip counts and tips per pickup location, upserted by (window_start, PULocationID)."""
    configure(spark)
    counts = tumbling_trip_counts(watermarked_events(decode_messages(source.stream(spark))))
    return run_keyed_stream(counts, target, ["window_start", "PULocationID"], "window_start", checkpoint, "update", until_drained)


def run_hourly_tips(spark: SparkSession, source: LogSource, target: str, checkpoint: str, until_drained: bool = True):
    """Hourly tip totals over all locations, upserted by window_start."""
    configure(spark)
    totals = tumbling_tip_totals(watermarked_events(decode_messages(source.stream(spark))))
    return run_keyed_stream(totals, target, ["window_start"], "window_start", checkpoint, "update", until_drained)


def run_sessions(spark: SparkSession, source: LogSource, target: str, checkpoint: str, until_drained: bool = True):
    """Per-location sessions, written once closed by the watermark and upserted by (PULocationID, window_start)."""
    configure(spark)
    # Merge sessions inside each input partition before the shuffle, so a
    # pickup zone with a large share of trips sends few rows to its state task.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    sessions = session_trip_counts(watermarked_events(decode_messages(source.stream(spark))))
    return run_keyed_stream(sessions, target, ["PULocationID", "window_start"], "window_start", checkpoint, "append", until_drained)


def _workspace(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_workspace(spark, name)
    return f"{base}/result", f"{base}/checkpoint"


def tumbling_trip_count_table(spark: SparkSession, root: str) -> DataFrame:
    """Drain the log through the five-minute window job; return its result table."""
    target, ckpt = _workspace(spark, "stream-tumbling")
    run_tumbling_counts(spark, landed_log(spark, root), target, ckpt)
    return read_result(spark, target, TUMBLING_COLUMNS)


def hourly_tip_table(spark: SparkSession, root: str) -> DataFrame:
    """Drain the log through the hourly tip job; return its result table."""
    target, ckpt = _workspace(spark, "stream-hourly")
    run_hourly_tips(spark, landed_log(spark, root), target, ckpt)
    return read_result(spark, target, HOURLY_COLUMNS)


def session_table(spark: SparkSession, root: str) -> DataFrame:
    """Drain the log through the session job; return its result table (closed sessions)."""
    target, ckpt = _workspace(spark, "stream-sessions")
    run_sessions(spark, landed_log(spark, root), target, ckpt)
    return read_result(spark, target, SESSION_COLUMNS)


def busiest_windows(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` five-minute windows with the most trips, with their pickup location."""
    return (
        tumbling_trip_count_table(spark, root)
        .orderBy(F.col("num_trips").desc(), F.col("window_start").asc(), F.col("PULocationID").asc())
        .limit(k)
        .select("PULocationID", "num_trips")
    )


def largest_sessions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` pickup-location sessions with the most trips."""
    return (
        session_table(spark, root)
        .orderBy(F.col("num_trips").desc(), F.col("PULocationID").asc(), F.col("window_start").asc())
        .limit(k)
    )


def top_tip_hour(spark: SparkSession, root: str) -> DataFrame:
    """The one-hour window with the largest tip total."""
    return (
        hourly_tip_table(spark, root)
        .orderBy(F.col("total_tip_amount").desc_nulls_last(), F.col("window_start").asc())
        .limit(1)
    )


def decoded_message_table(spark: SparkSession, root: str) -> DataFrame:
    """Drain the log, writing decoded trips and quarantined messages; return the decoded trips."""
    configure(spark)
    base = new_workspace(spark, "stream-decode")
    sink = batch_overwrite({f"{base}/decoded": decode_messages, f"{base}/quarantine": quarantined_messages})
    messages = landed_log(spark, root).stream(spark)
    run_stream(messages, sink, f"{base}/checkpoint", "append")
    if not table_exists(spark, f"{base}/decoded"):
        sink(spark.createDataFrame([], messages.schema), 0)
    decoded = read_table(spark, f"{base}/decoded").select(*DECODED_COLUMNS)
    return decoded.withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))


TRIP_FIELDS = [c for c in DECODED_COLUMNS if c not in ("message_id", "event_time")]
TRIP_TABLE_COLUMNS = [*DECODED_COLUMNS, "pickup_zone", "dropoff_zone"]


def trip_landing(zones: DataFrame, target: str, quarantine: str):
    """A ``foreachBatch`` function that keeps each trip once in ``target``, under its smallest message id.

    Messages that agree in all trip fields are one trip, in whatever order and
    batch they come.  Undecodable messages go to ``quarantine``.
    """
    set_aside = batch_overwrite({quarantine: quarantined_messages})
    # adding zero makes negative zero equal to zero as text, too
    fields = [F.col(c) + F.lit(0.0) if c.endswith(("count", "distance", "amount")) else F.col(c) for c in TRIP_FIELDS]
    key = F.sha2(F.to_json(F.struct(*(f.alias(c) for f, c in zip(fields, TRIP_FIELDS))), {"ignoreNullFields": "false"}), 256)

    def land(batch: DataFrame, batch_id: int) -> None:
        set_aside(batch, batch_id)
        trips = (
            decode_messages(batch)
            .withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))
            .groupBy(key.alias("trip_key")).agg(F.min_by(F.struct(*DECODED_COLUMNS), "message_id").alias("trip"))
            .select("trip_key", "trip.*", F.to_date("trip.event_time").alias("event_date"))
        )
        if table_exists(batch.sparkSession, target):
            days = [row[0] for row in trips.select("event_date").distinct().collect()]
            landed = read_table(batch.sparkSession, target).where(
                F.col("event_date").isin([day for day in days if day]) | F.col("event_date").isNull()
            )
            landed = landed.select("trip_key", F.col("message_id").alias("landed_id"))
            trips = trips.join(landed, "trip_key", "left").where("landed_id IS NULL OR landed_id > message_id")
        trips = join_both_zones(trips, zones, "PULocationID", "DOLocationID")
        merge_upsert(
            batch.sparkSession, trips.select("trip_key", *TRIP_TABLE_COLUMNS, "event_date"), target, ["trip_key"], "event_date",
            reject_duplicate_keys=False,
        )

    return land


def landed_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """Drain the log into a table that holds each trip once, with both zone names; return the table."""
    configure(spark)
    base = new_workspace(spark, "stream-trips")
    sink = trip_landing(read_input(spark, root, "taxi_zones"), f"{base}/trips", f"{base}/quarantine")
    messages = landed_log(spark, root).stream(spark)
    run_stream(messages, sink, f"{base}/checkpoint", "append")
    if not table_exists(spark, f"{base}/trips"):
        sink(spark.createDataFrame([], messages.schema), 0)
    return read_result(spark, f"{base}/trips", TRIP_TABLE_COLUMNS)


@dataclass
class LongTripCount:
    long_trips: int
    undecodable: int


def count_long_trips(spark: SparkSession, source: LogSource, target: str, checkpoint: str, threshold: float = 5.0) -> LongTripCount:
    """Drain the log, count decoded trips longer than ``threshold`` and undecodable messages, and stop.

    One running aggregate holds both counts; each batch overwrites the
    one-row result table.
    """
    configure(spark)
    log = source.stream(spark)
    ok = is_json_object(F.col("payload"))
    distance = message_number(F.col("payload"), "trip_distance")
    counts = log.agg(
        F.count_if(ok & (distance > threshold)).alias("long_trips"),
        F.count_if(~ok | F.col("payload").isNull()).alias("undecodable"),
    )
    run_stream(counts, lambda batch, _id: batch.write.mode("overwrite").parquet(target), checkpoint, "complete")
    row = read_table(spark, target).first() if table_exists(spark, target) else None
    if row is None:
        spark.createDataFrame([(0, 0)], counts.schema).write.mode("overwrite").parquet(target)
        return LongTripCount(0, 0)
    return LongTripCount(row["long_trips"], row["undecodable"])


def long_trip_count_table(spark: SparkSession, root: str) -> DataFrame:
    """Drain the log and count trips longer than five miles."""
    configure(spark)
    base = new_workspace(spark, "stream-long")
    counted = count_long_trips(spark, landed_log(spark, root), f"{base}/result", f"{base}/checkpoint")
    log.info("long trips: %s; undecodable messages skipped: %s", counted.long_trips, counted.undecodable)
    return read_table(spark, f"{base}/result").select("long_trips")


def published_green_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publish every green trip as a JSON message to a text sink; return the messages read back."""
    configure(spark)
    target = new_workspace(spark, "publish") + "/messages"
    publish(encode_trips(read_input(spark, root, "green_trips")), "text", target)
    return spark.read.text(target)


# ------------------------------------------------------------ reference SQL
# The landed log is read in one batch, so every message counts: these state
# the all-message figures, and for sessions the ones closed by the watermark.

DECODED_MESSAGES_SQL = r"""
WITH log AS (
  SELECT message_id, TRY_CAST(regexp_replace(payload, ':\s*NaN\b', ': null', 'g') AS JSON) AS j
  FROM ride_messages
)
SELECT message_id,
       try_strptime(j->>'$.lpep_pickup_datetime', '%Y-%m-%d %H:%M:%S') AS event_time,
       j->>'$.lpep_pickup_datetime' AS lpep_pickup_datetime,
       j->>'$.lpep_dropoff_datetime' AS lpep_dropoff_datetime,
       TRY_CAST(j->>'$.PULocationID' AS INTEGER) AS PULocationID,
       TRY_CAST(j->>'$.DOLocationID' AS INTEGER) AS DOLocationID,
       TRY_CAST(j->>'$.passenger_count' AS DOUBLE) AS passenger_count,
       TRY_CAST(j->>'$.trip_distance' AS DOUBLE) AS trip_distance,
       TRY_CAST(j->>'$.tip_amount' AS DOUBLE) AS tip_amount,
       TRY_CAST(j->>'$.total_amount' AS DOUBLE) AS total_amount
FROM log
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
"""

TRIP_TABLE_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(TRIP_FIELDS)} ORDER BY message_id) AS nth FROM ({DECODED_MESSAGES_SQL})
)
SELECT {", ".join(DECODED_COLUMNS)}, p.Zone AS pickup_zone, d.Zone AS dropoff_zone
FROM numbered LEFT JOIN taxi_zones p ON PULocationID = p.LocationID LEFT JOIN taxi_zones d ON DOLocationID = d.LocationID
WHERE nth = 1
"""

_COUNTED_EVENTS = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) d WHERE event_time IS NOT NULL AND PULocationID IS NOT NULL"

TUMBLING_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL '5 minutes', event_time) AS window_start, PULocationID,
       COUNT(*) AS num_trips, SUM(tip_amount) AS total_tips_amount
FROM ({_COUNTED_EVENTS}) e GROUP BY 1, 2
"""

HOURLY_TIPS_SQL = f"""
SELECT time_bucket(INTERVAL '1 hour', event_time) AS window_start,
       time_bucket(INTERVAL '1 hour', event_time) + INTERVAL '1 hour' AS window_end,
       SUM(tip_amount) AS total_tip_amount
FROM ({_COUNTED_EVENTS}) e GROUP BY 1, 2
"""

CLOSED_SESSIONS_SQL = f"""
WITH ev AS ({_COUNTED_EVENTS}),
marked AS (
  SELECT PULocationID, event_time,
         CASE WHEN event_time - lag(event_time) OVER (PARTITION BY PULocationID ORDER BY event_time)
                   <= INTERVAL '5 minutes' THEN 0 ELSE 1 END AS starts
  FROM ev
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY PULocationID ORDER BY event_time, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked
)
SELECT PULocationID, MIN(event_time) AS window_start,
       MAX(event_time) + INTERVAL '5 minutes' AS window_end, COUNT(*) AS num_trips
FROM numbered GROUP BY PULocationID, sid
HAVING MAX(event_time) + INTERVAL '5 minutes' <= (SELECT MAX(event_time) FROM ev) - INTERVAL '5 seconds'
"""

BUSIEST_WINDOWS_SQL = f"""
SELECT PULocationID, num_trips FROM ({TUMBLING_COUNTS_SQL}) t
ORDER BY num_trips DESC, window_start, PULocationID LIMIT 3
"""

LARGEST_SESSIONS_SQL = f"""
SELECT * FROM ({CLOSED_SESSIONS_SQL}) s
ORDER BY num_trips DESC, PULocationID, window_start LIMIT 5
"""

TOP_TIP_HOUR_SQL = f"""
SELECT * FROM ({HOURLY_TIPS_SQL}) h ORDER BY total_tip_amount DESC NULLS LAST, window_start LIMIT 1
"""

LONG_TRIP_COUNT_SQL = f"SELECT COUNT(*) FILTER (WHERE trip_distance > 5.0) AS long_trips FROM ({DECODED_MESSAGES_SQL}) d"
