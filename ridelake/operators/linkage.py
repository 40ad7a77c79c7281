"""Finding records of one and the same trip whose values differ slightly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.tables import read_table, replace_table
from ridelake.session import new_workspace

#: What two records of a trip state, besides their ids.
RECORD_VALUES = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance", "total_amount"]


def _seconds(column: str) -> Column:
    return F.unix_seconds(F.col(column).cast("timestamp"))


def candidate_pairs(trips: DataFrame, records: DataFrame, seconds: int = 16, amount: float = 0.16) -> DataFrame:
    """``(record_id, trip_id, apart)`` of records and trips that may be the same.

    Both locations agree, both times lie within ``seconds`` and distance and
    total within ``amount``.  ``apart`` sums the four differences as shares of
    what is allowed.  Only rows of one pair of locations and about one span of
    ``seconds`` are compared.
    """
    span = F.floor(_seconds("pickup_datetime") / seconds)
    places = ["pickup_location_id", "dropoff_location_id"]
    side = lambda df, key, name, spans: df.select(key, *places, spans.alias("span"), *(
        value.alias(f"{name}_{i}") for i, value in enumerate(
            [_seconds("pickup_datetime"), _seconds("dropoff_datetime"), F.col("trip_distance").cast("double"), F.col("total_amount").cast("double")]
        )
    ))
    pairs = side(records, "record_id", "record", F.explode(F.array(span - 1, span, span + 1))).join(
        side(trips, "trip_id", "trip", span), [*places, "span"]
    )
    # sums of cents are not exact as floating-point numbers
    limits = [seconds, seconds, amount + 1e-6, amount + 1e-6]
    apart = [F.abs(F.col(f"record_{i}") - F.col(f"trip_{i}")) / limit for i, limit in enumerate(limits)]
    return pairs.where(F.greatest(*apart) <= 1).select("record_id", "trip_id", F.round(sum(apart), 6).alias("apart"))


def pair_records(trips: DataFrame, records: DataFrame) -> DataFrame:
    """``(record_id, trip_id)``: each record with the trip that it repeats, both at most once.

    A record and a trip are paired when each is the closest that the other has
    left.  Those that lost their closest one to another look again, until none
    has a candidate; every round pairs at least the closest two of all.
    """
    spark = trips.sparkSession
    folder = new_workspace(spark, "linkage")
    replace_table(candidate_pairs(trips, records), f"{folder}/candidates-0")
    left, number = read_table(spark, f"{folder}/candidates-0"), 0
    paired = []
    while not left.isEmpty():
        order = [F.col("apart"), F.col("record_id"), F.col("trip_id")]
        rank = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(*order))
        best = left.withColumn("_a", rank("record_id")).withColumn("_b", rank("trip_id")).where("_a = 1 AND _b = 1")
        replace_table(best.select("record_id", "trip_id"), f"{folder}/paired-{number}")
        paired.append(f"{folder}/paired-{number}")
        done = read_table(spark, paired[-1])
        number += 1
        rest = left.join(done.select("record_id"), "record_id", "left_anti").join(done.select("trip_id"), "trip_id", "left_anti")
        replace_table(rest, f"{folder}/candidates-{number}")
        left = read_table(spark, f"{folder}/candidates-{number}")
    return spark.read.parquet(*paired) if paired else left.select("record_id", "trip_id")
