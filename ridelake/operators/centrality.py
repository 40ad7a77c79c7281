"""Ranking of locations by the traffic that flows to them from busy destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.lookups import BROADCAST_ROW_LIMIT, bounded_broadcast
from ridelake.operators.tables import read_table, replace_table

#: Share of a score that follows the trips; the rest is spread over all locations.
FOLLOWED = 0.85
#: The scores are final once a step moves less than this in total.
TOLERANCE = 1e-11
#: Steps planned together, before their result is written and compared.
STEPS = 5


def _links(trips: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``(source, target, weight)``: what share of a source's score every target gets in one step.

    Scores of locations without departures go to the pool, the row with a NULL
    id, and from there in equal parts to all.  That takes one link for each
    location instead of one for each pair.
    """
    known = bounded_broadcast(ids)
    flows = (
        trips.groupBy(F.col("pickup_location_id").alias("source"), F.col("dropoff_location_id").alias("target"))
        .agg(F.count("*").alias("trips"))
        .join(known.withColumnRenamed("location_id", "source"), "source", "left_semi")
        .join(known.withColumnRenamed("location_id", "target"), "target", "left_semi")
    )
    departures = flows.groupBy("source").agg(F.sum("trips").alias("departures"))
    pool = F.lit(None).cast("int")
    return (
        flows.join(departures, "source").select("source", "target", (F.lit(FOLLOWED) * F.col("trips") / F.col("departures")).alias("weight"))
        .unionByName(ids.join(departures, ids["location_id"] == departures["source"], "left_anti").select(F.col("location_id").alias("source"), pool.alias("target"), F.lit(1.0).alias("weight")))
        .unionByName(ids.select(pool.alias("source"), F.col("location_id").alias("target"), F.lit(FOLLOWED / size).alias("weight")))
    )


def central_locations(trips: DataFrame, locations: DataFrame, folder: str) -> DataFrame:
    """``(location_id, score)`` for every distinct ``location_id`` of ``locations``; the scores sum to 1.

    A location passes its score on to where its trips go, in proportion to their
    number; trips that start or end elsewhere do not count.  The scores after
    every few steps are written below ``folder``, which all executors must reach,
    so a lost executor costs no more than these steps.
    """
    spark = trips.sparkSession
    ids = locations.select(F.col("location_id").cast("int").alias("location_id"))
    size = ids.count()
    if size == 0:
        return ids.withColumn("score", F.lit(0.0))
    replace_table(_links(trips, ids, size), f"{folder}/links")
    links = read_table(spark, f"{folder}/links")
    base = ids.select("location_id", F.lit((1 - FOLLOWED) / size).alias("score"))
    scores, moved, written = ids.select("location_id", F.lit(1 / size).alias("score")), 1.0, 0
    while moved > TOLERANCE:
        before = scores
        for _ in range(STEPS):
            before = scores
            passed = links.join(F.broadcast(scores) if size < BROADCAST_ROW_LIMIT else scores, links["source"].eqNullSafe(scores["location_id"]))
            passed = passed.select(F.col("target").alias("location_id"), (F.col("score") * F.col("weight")).alias("score"))
            scores = passed.unionByName(base).groupBy("location_id").agg(F.sum("score").alias("score"))
        both = scores.withColumn("before", F.lit(0.0)).unionByName(before.select("location_id", F.lit(0.0).alias("score"), F.col("score").alias("before")))
        replace_table(both.groupBy("location_id").agg(F.sum("score").alias("score"), F.sum("before").alias("before")), f"{folder}/scores-{written}")
        saved = read_table(spark, f"{folder}/scores-{written}")
        moved = saved.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores, written = saved.select("location_id", "score"), written + 1
    return scores.where("location_id IS NOT NULL")
