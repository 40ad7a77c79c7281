"""Jobs that watch the live message log and write what they find as it comes.

Every micro-batch goes to a folder of its own, so one that runs again after a
stop replaces what it wrote, and a job that is started again with its checkpoint
repeats and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.tables import read_table, table_exists
from ridelake.plans.streams import DECODED_MESSAGES_SQL, LogSource, landed_log
from ridelake.session import configure, new_workspace
from ridelake.streaming.matches import followed_dropoffs, quiet_locations
from ridelake.streaming.messages import decode_messages
from ridelake.streaming.sinks import batch_overwrite, run_stream
from ridelake.streaming.windows import watermarked_events

RETURN_TRIP_COLUMNS = ["message_id", "DOLocationID", "dropoff_time"]
QUIET_ZONE_COLUMNS = ["PULocationID", "quiet_since", "alert_time"]


def _run(found: DataFrame, target: str, checkpoint: str, until_drained: bool) -> StreamingQuery:
    query = run_stream(found, batch_overwrite({target: lambda batch: batch}), checkpoint, "append", until_drained)
    if until_drained and not table_exists(found.sparkSession, target):
        found.sparkSession.createDataFrame([], found.schema).write.parquet(f"{target}/batch=-1")
    return query


def run_return_trips(spark: SparkSession, source: LogSource, target: str, checkpoint: str, until_drained: bool = True) -> StreamingQuery:
    """Write dropoffs that a pickup in the same zone follows within ten minutes."""
    configure(spark)
    found = followed_dropoffs(decode_messages(source.stream(spark)), decode_messages(source.stream(spark)))
    return _run(found, target, checkpoint, until_drained)


def run_quiet_zones(spark: SparkSession, source: LogSource, target: str, checkpoint: str, until_drained: bool = True) -> StreamingQuery:
    """Write an alert for each pickup location that has had no trip for half an hour."""
    configure(spark)
    # merge what belongs together before the shuffle, so that a busy location sends few rows to its task
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    return _run(quiet_locations(watermarked_events(decode_messages(source.stream(spark)))), target, checkpoint, until_drained)


def return_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """Drain the log through the return trip job; return what it wrote."""
    base = new_workspace(spark, "stream-returns")
    run_return_trips(spark, landed_log(spark, root), f"{base}/found", f"{base}/checkpoint")
    return read_table(spark, f"{base}/found").select(*RETURN_TRIP_COLUMNS)


def quiet_zone_table(spark: SparkSession, root: str) -> DataFrame:
    """Drain the log through the quiet zone job; return its alerts."""
    base = new_workspace(spark, "stream-quiet")
    run_quiet_zones(spark, landed_log(spark, root), f"{base}/found", f"{base}/checkpoint")
    return read_table(spark, f"{base}/found").select(*QUIET_ZONE_COLUMNS)


# The landed log is read in one batch, so no message is late: these state the figures over all of them.

RETURN_TRIPS_SQL = f"""
WITH trips AS (
  SELECT *, try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_time FROM ({DECODED_MESSAGES_SQL})
)
SELECT DISTINCT t.message_id, t.DOLocationID, t.dropoff_time
FROM trips t JOIN trips n
  ON n.PULocationID = t.DOLocationID AND n.message_id <> t.message_id
 AND n.event_time BETWEEN t.dropoff_time AND t.dropoff_time + INTERVAL '10 minutes'
WHERE t.event_time IS NOT NULL
"""

QUIET_ZONES_SQL = f"""
WITH events AS (
  SELECT DISTINCT PULocationID, event_time FROM ({DECODED_MESSAGES_SQL}) WHERE PULocationID IS NOT NULL AND event_time IS NOT NULL
), followed AS (
  SELECT *, lead(event_time) OVER (PARTITION BY PULocationID ORDER BY event_time) AS following FROM events
)
SELECT PULocationID, event_time AS quiet_since, event_time + INTERVAL '30 minutes' AS alert_time
FROM followed
WHERE (following IS NULL OR following > event_time + INTERVAL '30 minutes')
  AND event_time + INTERVAL '30 minutes' <= (SELECT max(event_time) FROM events) - INTERVAL '5 seconds'
"""
