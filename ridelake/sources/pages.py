"""Landed pages of a paged JSON API turned into one trip table.

Each page is one row (feed, page number, body); a body is a JSON array of
records.  Per feed, pages load from number 1 up to, not including, the first
page that is an empty array or missing; later pages of that feed are ignored.
A page that cannot be parsed ends nothing: it is set aside, and the pages after
it load (see :func:`unreadable_pages`).  The
stop page is found with a join and an aggregation over page numbers only, so
no feed's pages are ever gathered in one task, and records are exploded from
the bodies on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.lookups import bounded_broadcast
from ridelake.session import shared_folder

RECORD_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("pickup_datetime", T.StringType()),
            T.StructField("dropoff_datetime", T.StringType()),
            T.StructField("PULocationID", T.LongType()),
            T.StructField("DOLocationID", T.LongType()),
            T.StructField("passenger_count", T.LongType()),
            T.StructField("trip_distance", T.DoubleType()),
            T.StructField("payment_type", T.StringType()),
            T.StructField("fare_amount", T.DoubleType()),
            T.StructField("tip_amount", T.DoubleType()),
            T.StructField("total_amount", T.DoubleType()),
        ]
    )
)

PAGE_TRIP_COLUMNS = [
    "feed",
    "page_number",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
]


def _utc_wall_clock(text: F.Column) -> F.Column:
    # ISO text with a zone ("...Z") parsed as an instant, then stored as the
    # UTC wall-clock time.  The session runs in UTC, so the cast keeps it.
    return F.try_to_timestamp(text).cast("timestamp_ntz")


def loadable_pages(pages: DataFrame) -> DataFrame:
    """The pages that load: per feed, those numbered below the first empty or missing page."""
    meta = pages.select(
        "feed",
        "page_number",
        F.coalesce(F.col("body").rlike(r"^\s*\[\s*\]\s*$"), F.lit(False)).alias("_empty"),
    )
    numbers = meta.select("feed", "page_number").distinct()
    # First missing number: k is missing when k - 1 is present (or k = 1) and k is not.
    candidates = numbers.select("feed", (F.col("page_number") + 1).alias("page_number")).unionByName(
        numbers.select("feed", F.lit(1).alias("page_number"))
    )
    missing = candidates.join(numbers, ["feed", "page_number"], "left_anti")
    empty = meta.where("_empty").select("feed", "page_number")
    stops = missing.unionByName(empty).groupBy("feed").agg(F.min("page_number").alias("_stop"))
    # Finding the stops reads every body once; checkpointing them (in the
    # shared checkpoint folder) keeps the size check and the join from reading
    # the bodies again.  One row per feed: broadcast it so the page bodies
    # never shuffle by feed, where one large feed would land in one task.
    shared_folder(pages.sparkSession)
    stops = stops.checkpoint(eager=True)
    kept = pages.join(bounded_broadcast(stops), "feed", "left")
    return kept.where(
        (F.col("page_number") >= 1) & (F.col("_stop").isNull() | (F.col("page_number") < F.col("_stop")))
    ).drop("_stop")


def _records() -> F.Column:
    """The records of a page; NULL for a body that is no JSON array, such as an error message."""
    records = F.from_json("body", RECORD_SCHEMA, {"allowSingleQuotes": "false"})
    # a single object would be read as an array of one record
    return F.when(F.col("body").rlike(r"^\s*\["), F.filter(records, lambda record: record.isNotNull()))


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Those of the given pages whose body is no JSON array of records, with their identifying columns."""
    return pages.where(_records().isNull()).drop("body")


def page_records(pages: DataFrame) -> DataFrame:
    """One typed trip row per record of the given pages; repeats kept."""
    records = pages.select("feed", "page_number", F.inline(_records()))
    return records.select(
        "feed",
        F.col("page_number").cast("int").alias("page_number"),
        _utc_wall_clock(F.col("pickup_datetime")).alias("pickup_datetime"),
        _utc_wall_clock(F.col("dropoff_datetime")).alias("dropoff_datetime"),
        "PULocationID",
        "DOLocationID",
        "passenger_count",
        "trip_distance",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def ingest_json_pages(pages: DataFrame) -> DataFrame:
    """Trip rows of every loadable page (see :func:`loadable_pages`)."""
    return page_records(loadable_pages(pages))
