"""Trip messages: JSON encoding for publishing, and decoding with a quarantine.

A message is one UTF-8 JSON object with eight fields.  Decoding is done with
``from_json`` on the executors; a payload that is not a JSON object at all
(truncated, an array, plain text) yields no trip row and is set aside with
its id instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import parse_event_time

# The eight fields of a trip message and their types.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("lpep_pickup_datetime", T.StringType()),
        T.StructField("lpep_dropoff_datetime", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

#: Strict JSON; only a bare NaN, which some publishers write for a missing number, is let through.
_STRICT = {"allowSingleQuotes": "false"}

MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Columns of the landed message log.
LOG_SCHEMA = "message_id bigint, topic_partition int, partition_offset bigint, published_at timestamp_ntz, payload string"

DECODED_COLUMNS = ["message_id", "event_time", *[f.name for f in MESSAGE_SCHEMA.fields]]


def _no_nan(c: F.Column) -> F.Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def _finite(number: F.Column) -> F.Column:
    # NaN is larger than any number
    return F.when(F.abs(number) < float("inf"), number)


def message_number(payload: F.Column, name: str) -> F.Column:
    """The number ``name`` of a JSON object; NULL if it is not finite or no number."""
    return _finite(F.from_json(payload, MESSAGE_SCHEMA, _STRICT)[name])


def encode_trips(trips: DataFrame) -> DataFrame:
    """One keyless JSON message (``value``) per green trip row.

    Times are written as ``yyyy-MM-dd HH:mm:ss`` text, NaN and NULL as
    ``null``; every key is always present.
    """
    body = F.struct(
        F.date_format("lpep_pickup_datetime", MESSAGE_TIME_FORMAT).alias("lpep_pickup_datetime"),
        F.date_format("lpep_dropoff_datetime", MESSAGE_TIME_FORMAT).alias("lpep_dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        F.col("passenger_count").alias("passenger_count"),
        _no_nan(F.col("trip_distance").cast("double")).alias("trip_distance"),
        _no_nan(F.col("tip_amount").cast("double")).alias("tip_amount"),
        _no_nan(F.col("total_amount").cast("double")).alias("total_amount"),
    )
    return trips.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish(messages: DataFrame, sink_format: str, path: str | None = None, options: dict | None = None) -> None:
    """Write messages to a sink: ``text`` (one JSON per line) or ``kafka``.

    For Kafka, ``options`` carries ``kafka.bootstrap.servers`` and ``topic``;
    messages are sent without a key.
    """
    if sink_format == "kafka":
        messages.select("value").write.format("kafka").options(**(options or {})).save()
    else:
        messages.select("value").write.mode("append").text(path)


def is_json_object(payload: F.Column) -> F.Column:
    """True for a payload that is a JSON object."""
    # In brackets the payload must parse as a whole: text after an object makes
    # the array malformed, and a second object makes it longer.
    wrapped = F.concat(F.lit("["), payload, F.lit("]"))
    objects = F.from_json(wrapped, T.ArrayType(T.MapType(T.StringType(), T.StringType())), _STRICT)
    return F.coalesce((F.size(objects) == 1) & F.get(objects, F.lit(0)).isNotNull(), F.lit(False))


def decode_messages(log: DataFrame, payload_col: str = "payload", id_col: str = "message_id", strict: bool = False) -> DataFrame:
    """Typed trip rows of the messages whose payload is a JSON object.

    A missing field, a null or a value of the wrong type gives NULL in that
    column only; so does a number that is not finite, such as a bare NaN.  ``event_time`` is the pickup text
    parsed exactly as ``yyyy-MM-dd HH:mm:ss`` (zoned, for watermarks).
    With ``strict`` a payload that is not a JSON object fails the job instead
    of being skipped.
    """
    if strict:
        log = log.where(
            F.when(is_json_object(F.col(payload_col)), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("undecodable message "), F.col(id_col).cast("string")))
            )
        )
    parsed = log.where(is_json_object(F.col(payload_col))).select(
        F.col(id_col).alias("message_id"), F.from_json(F.col(payload_col), MESSAGE_SCHEMA, _STRICT).alias("m"), payload_col
    )

    def text(name: str) -> F.Column:
        # a number would be read as its digits; only a quoted value is text
        return F.when(F.col(payload_col).rlike(rf'"{name}"\s*:\s*"'), F.col(f"m.{name}"))

    return parsed.select(
        "message_id",
        parse_event_time(text("lpep_pickup_datetime"), MESSAGE_TIME_FORMAT).alias("event_time"),
        text("lpep_pickup_datetime").alias("lpep_pickup_datetime"),
        text("lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
        F.col("m.PULocationID").alias("PULocationID"),
        F.col("m.DOLocationID").alias("DOLocationID"),
        *[_finite(F.col(f"m.{c}")).alias(c) for c in ("passenger_count", "trip_distance", "tip_amount", "total_amount")],
    )


def quarantined_messages(log: DataFrame, payload_col: str = "payload", id_col: str = "message_id") -> DataFrame:
    """Messages whose payload is not a JSON object, with their id and payload."""
    bad = F.col(payload_col).isNull() | ~is_json_object(F.col(payload_col))
    return log.where(bad).select(F.col(id_col).alias("message_id"), F.col(payload_col).alias("payload"))


def read_message_log(
    spark: SparkSession,
    source_format: str,
    path: str | None = None,
    file_glob: str | None = None,
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The message log as a stream, from its earliest message.

    ``parquet``: landed log files below ``path`` (optionally matching
    ``file_glob``), taken in arrival order.  ``kafka``: a topic read from the
    earliest offsets; the offset becomes ``message_id`` and the broker time
    ``published_at``.
    """
    if source_format == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .options(**(options or {}))
            .load()
        )
        return raw.select(
            F.col("offset").alias("message_id"),
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("partition_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
            F.col("value").cast("string").alias("payload"),
        )
    reader = spark.readStream.schema(LOG_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
