"""Joins against small lookup tables.

A lookup is broadcast only after its row count has been checked against a
bound; a lookup that has grown past the bound joins by shuffle instead, so a
mis-sized lookup slows a job down rather than exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``lookup`` marked for broadcast if it holds at most ``max_rows`` rows.

    Counting stops as soon as the bound is passed, so checking a large table
    costs one bounded scan, not a full count.
    """
    seen = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if seen <= max_rows else lookup


def _zones(zones: DataFrame, id_type: str) -> DataFrame:
    return bounded_broadcast(
        zones.select(F.col("LocationID").cast(id_type).alias("_zone_id"), "Borough", "Zone", "service_zone")
    )


def join_pickup_zone(trips: DataFrame, zones: DataFrame, location_col: str = "PULocationID") -> DataFrame:
    """Add the pickup ``Zone``; a trip whose id matches no zone keeps a NULL zone."""
    z = _zones(zones, "bigint").select("_zone_id", "Zone")
    return trips.join(z, trips[location_col] == z["_zone_id"], "left").drop("_zone_id")


def join_both_zones(trips: DataFrame, zones: DataFrame, pickup_col: str, dropoff_col: str) -> DataFrame:
    """Add borough and zone for both ends of a trip from one zone lookup.

    Adds ``pickup_borough``, ``pickup_zone``, ``dropoff_borough`` and
    ``dropoff_zone``; all NULL where no zone matches.
    """
    z = _zones(zones, "int")
    pu = z.select(F.col("_zone_id").alias("_pu_id"), F.col("Borough").alias("pickup_borough"), F.col("Zone").alias("pickup_zone"))
    do = z.select(F.col("_zone_id").alias("_do_id"), F.col("Borough").alias("dropoff_borough"), F.col("Zone").alias("dropoff_zone"))
    out = trips.join(pu, trips[pickup_col] == pu["_pu_id"], "left")
    return out.join(do, out[dropoff_col] == do["_do_id"], "left").drop("_pu_id", "_do_id")


def join_payment_description(trips: DataFrame, payment_types: DataFrame, code_col: str = "payment_type") -> DataFrame:
    """Add ``payment_type_description``; a code without a lookup row reads ``Unknown``.

    The code column is expected to be already defaulted (NULL read as 0).
    """
    p = bounded_broadcast(
        payment_types.select(F.col("payment_type").cast("int").alias("_payment_code"), F.col("description").alias("payment_type_description"))
    )
    out = trips.join(p, trips[code_col] == p["_payment_code"], "left").drop("_payment_code")
    return out.withColumn("payment_type_description", F.coalesce(F.col("payment_type_description"), F.lit("Unknown")))


def join_payment_name(trips: DataFrame, payment_names: DataFrame, code_col: str = "payment_type") -> DataFrame:
    """Add ``payment_type_name``; NULL for a NULL or unknown code (0 is a real code)."""
    p = bounded_broadcast(
        payment_names.select(F.col("payment_type_id").cast("bigint").alias("_payment_id"), F.col("payment_type_name"))
    )
    return trips.join(p, trips[code_col] == p["_payment_id"], "left").drop("_payment_id")


def join_zone_counts(counts: DataFrame, zones: DataFrame, location_col: str = "PULocationID") -> DataFrame:
    """Per-location counts with their zone row; locations without a zone are dropped."""
    z = _zones(zones, "int").select(F.col("_zone_id").alias("LocationID"), "Borough", "Zone", "service_zone")
    return counts.join(z, counts[location_col] == z["LocationID"], "inner")
