"""Staging: rename raw feed columns to snake case and cast them to the staged types.

Money and distance become ``decimal(18,3)`` so cents add up exactly.  Integer
codes become ``int``; codes that may hold junk use a lenient cast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import safe_cast

MONEY = "decimal(18,3)"

# Money columns of the staged taxi feeds, in staged order.
GREEN_MONEY = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]
YELLOW_MONEY = [c for c in GREEN_MONEY if c != "ehail_fee"]

GREEN_STAGED_COLUMNS = [
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *GREEN_MONEY,
    "payment_type",
]


def _stage_taxi(raw: DataFrame, prefix: str, money: list[str], with_trip_type: bool, carry: dict[str, str] | None) -> DataFrame:
    cols = [
        F.col("VendorID").cast("int").alias("vendor_id"),
        safe_cast("RatecodeID", "int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
        F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast(MONEY).alias("trip_distance"),
    ]
    if with_trip_type:
        cols.append(safe_cast("trip_type", "int").alias("trip_type"))
    cols += [F.col(m).cast(MONEY).alias(m) for m in money]
    cols.append(F.col("payment_type").cast("int").alias("payment_type"))
    cols += [F.col(name).cast(dtype).alias(name) for name, dtype in (carry or {}).items()]
    return raw.where(F.col("VendorID").isNotNull()).select(*cols)


def stage_green(raw: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """Staged green trips (19 columns); rows without a vendor are dropped.

    ``carry`` maps further raw columns to the type they are carried as, after
    the staged columns.
    """
    return _stage_taxi(raw, "lpep", GREEN_MONEY, with_trip_type=True, carry=carry)


def stage_yellow(raw: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """Staged yellow trips (17 columns); rows without a vendor are dropped.

    ``carry`` maps further raw columns to the type they are carried as.
    """
    return _stage_taxi(raw, "tpep", YELLOW_MONEY, with_trip_type=False, carry=carry)


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Staged for-hire trips: seven renamed and cast columns, every row kept."""
    return raw.select(
        F.col("dispatching_base_num"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").cast("int").alias("pickup_location_id"),
        F.col("DOlocationID").cast("int").alias("dropoff_location_id"),
        F.col("SR_Flag").cast("int").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: the zone lookup with lower-case names and ``location_id``."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


INGESTED_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "fare_amount",
    "payment_type",
    "passenger_count",
    "taxi_type",
    "extracted_at",
]


def conform_trips(raw: DataFrame, taxi_type: str, extracted_at: datetime) -> DataFrame:
    """Seven-column ingested trips from one raw taxi feed.

    The ``tpep_`` or ``lpep_`` prefix is stripped from the two times, the feed
    name is added in lower case, and ``extracted_at`` (the run's start, UTC)
    is the same on every row.  A NULL payment type keeps its row.
    """
    prefix = "tpep" if taxi_type == "yellow" else "lpep"
    return raw.select(
        F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
        F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("payment_type").cast("bigint").alias("payment_type"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.lit(taxi_type).alias("taxi_type"),
        F.lit(extracted_at).cast("timestamp").alias("extracted_at"),
    )
