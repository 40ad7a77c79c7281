"""Ad-hoc trip questions over the raw feeds.

These read the raw tables as delivered (no staging), so repeated rows and
rows without a vendor count.  Each job's parameters are keyword arguments
with the values of the standing report as defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import analytics as A
from ridelake.plans.catalog import read_input


def short_green_trips(spark: SparkSession, root: str, start: str = "2024-03-01 00:00:00", end: str = "2024-04-01 00:00:00", max_distance: float = 1.0) -> DataFrame:
    """Green trips of at most ``max_distance`` miles picked up in ``[start, end]``."""
    green = read_input(spark, root, "green_trips", ["lpep_pickup_datetime", "trip_distance"])
    return A.count_short_trips(green, "lpep_pickup_datetime", "trip_distance", start, end, max_distance)


def longest_green_trip(spark: SparkSession, root: str, cap: float = 100.0) -> DataFrame:
    """Pickup time and distance of the longest green trip under ``cap`` miles."""
    green = read_input(spark, root, "green_trips", ["lpep_pickup_datetime", "trip_distance"])
    return A.longest_trip(green, "lpep_pickup_datetime", "trip_distance", cap)


def top_green_zone_by_revenue(spark: SparkSession, root: str, day: str = "2024-03-18") -> DataFrame:
    """The pickup zone with the largest green total amount on ``day``."""
    green = read_input(spark, root, "green_trips", ["lpep_pickup_datetime", "PULocationID", "total_amount"])
    return A.top_zone_by_revenue(green, read_input(spark, root, "taxi_zones"), "lpep_pickup_datetime", day)


def largest_green_tip_from_zone(spark: SparkSession, root: str, zone: str = "Pelgate West") -> DataFrame:
    """The largest single green tip from pickup zone ``zone``, with both zone names."""
    green = read_input(spark, root, "green_trips", ["PULocationID", "DOLocationID", "tip_amount"])
    return A.largest_tip_from_zone(green, read_input(spark, root, "taxi_zones"), zone)


def zero_fare_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a fare of exactly zero."""
    return A.count_zero_fare(read_input(spark, root, "yellow_trips", ["fare_amount"]))


def yellow_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct yellow pickup location ids, reading only that column."""
    return A.distinct_values(read_input(spark, root, "yellow_trips", ["PULocationID"]), "PULocationID")


def yellow_trip_locations(spark: SparkSession, root: str) -> DataFrame:
    """Both location ids of every yellow trip, reading only those columns."""
    return A.project_columns(read_input(spark, root, "yellow_trips"), ["PULocationID", "DOLocationID"])


def yellow_vendors_by_dropoff(spark: SparkSession, root: str, first: str = "2024-03-01", last: str = "2024-03-15") -> DataFrame:
    """Vendor id of every yellow trip dropped off on a date in ``[first, last]``."""
    yellow = read_input(spark, root, "yellow_trips", ["VendorID", "tpep_dropoff_datetime"])
    return A.values_in_date_range(yellow, "tpep_dropoff_datetime", first, last, "VendorID")


def feed_file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per monthly source file of the yellow, green and for-hire feeds."""
    return A.rows_per_source_file(
        {
            "yellow": read_input(spark, root, "yellow_trips", ["source_file"]),
            "green": read_input(spark, root, "green_trips", ["source_file"]),
            "fhv": read_input(spark, root, "fhv_trips", ["source_file"]),
        }
    )


def late_rows_per_file(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of each monthly file were picked up before its month.

    Month-by-month loads that go by the newest pickup skip such rows.
    """
    feeds = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
    month = F.to_date(F.nullif(F.regexp_extract("source_file", r"([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet$", 1), F.lit("")), "yyyy-MM")
    late = F.when(month.isNotNull(), F.coalesce((F.col("pickup") < month.cast("timestamp_ntz")).cast("int"), F.lit(0)))
    rows = None
    for feed, pickup in feeds.items():
        own = read_input(spark, root, f"{feed}_trips", ["source_file", pickup]).select(F.lit(feed).alias("feed"), "source_file", F.col(pickup).alias("pickup"))
        rows = own if rows is None else rows.unionByName(own)
    return rows.groupBy("feed", "source_file").agg(F.count("*").alias("rows"), F.sum(late).alias("late_rows")).withColumn(
        "late_share", F.col("late_rows") / F.col("rows")
    )


def yellow_trips_on_date(spark: SparkSession, root: str, day: str = "2024-03-15") -> DataFrame:
    """Yellow trips picked up on ``day``."""
    return A.count_trips_on_date(read_input(spark, root, "yellow_trips", ["tpep_pickup_datetime"]), "tpep_pickup_datetime", day)


def longest_yellow_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    """The longest yellow trip in hours."""
    yellow = read_input(spark, root, "yellow_trips", ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    return A.max_trip_hours(yellow, "tpep_pickup_datetime", "tpep_dropoff_datetime")


def yellow_pickup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips per pickup location."""
    return A.pickup_counts_sql(read_input(spark, root, "yellow_trips", ["PULocationID"]))


def busiest_yellow_pickups(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` pickup locations with the most yellow trips."""
    return A.most_frequent_pickups(yellow_pickup_counts(spark, root), k)


def quietest_yellow_zones(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` zones with the fewest yellow pickups among zones with any."""
    return A.least_frequent_zones(yellow_pickup_counts(spark, root), read_input(spark, root, "taxi_zones"), k)


def yellow_routes_per_file(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup-dropoff pairs per monthly yellow file."""
    yellow = read_input(spark, root, "yellow_trips", ["source_file", "PULocationID", "DOLocationID"])
    return A.approx_distinct_pairs(yellow, "source_file", "PULocationID", "DOLocationID", rsd)


def fare_quantiles_per_feed(spark: SparkSession, root: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate fare median, 90th and 99th percentile per taxi feed."""
    return A.approx_quantiles(
        {
            "yellow": read_input(spark, root, "yellow_trips", ["fare_amount"]),
            "green": read_input(spark, root, "green_trips", ["fare_amount"]),
        },
        "fare_amount",
        qs,
    )


def monthly_file_profiles(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every column of every monthly file, which shows new columns, blank fields and impossible values."""
    profiles = [
        A.column_profile(read_input(spark, root, f"{feed}_trips"), "source_file").select(F.lit(feed).alias("feed"), "*")
        for feed in ("yellow", "green", "fhv")
    ]
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


# ------------------------------------------------------------ reference SQL

SHORT_GREEN_TRIPS_SQL = """
SELECT COUNT(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
  AND trip_distance <= 1
"""

LONGEST_GREEN_TRIP_SQL = """
SELECT lpep_pickup_datetime, trip_distance FROM green_trips
WHERE trip_distance < 100
ORDER BY trip_distance DESC, lpep_pickup_datetime NULLS LAST
LIMIT 1
"""

TOP_GREEN_ZONE_BY_REVENUE_SQL = """
SELECT g.PULocationID, z.Zone, SUM(g.total_amount) AS total_amount
FROM green_trips g LEFT JOIN taxi_zones z ON g.PULocationID = z.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-03-18 00:00:00'
  AND g.lpep_pickup_datetime < TIMESTAMP '2024-03-19 00:00:00'
GROUP BY g.PULocationID, z.Zone
ORDER BY total_amount DESC NULLS LAST, g.PULocationID
LIMIT 1
"""

LARGEST_GREEN_TIP_FROM_ZONE_SQL = """
SELECT pz.Zone AS pu_zone, dz.Zone AS doff_zone, g.tip_amount
FROM green_trips g
JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
WHERE pz.Zone = 'Pelgate West'
ORDER BY g.tip_amount DESC NULLS LAST, doff_zone NULLS LAST
LIMIT 1
"""

ZERO_FARE_YELLOW_TRIPS_SQL = "SELECT COUNT(*) AS trips FROM yellow_trips WHERE fare_amount = 0"

YELLOW_PICKUP_LOCATIONS_SQL = "SELECT DISTINCT PULocationID FROM yellow_trips"

YELLOW_TRIP_LOCATIONS_SQL = "SELECT PULocationID, DOLocationID FROM yellow_trips"

YELLOW_VENDORS_BY_DROPOFF_SQL = """
SELECT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
"""

FEED_FILE_ROW_COUNTS_SQL = """
SELECT 'yellow' AS feed, source_file, COUNT(*) AS rows FROM yellow_trips GROUP BY source_file
UNION ALL
SELECT 'green', source_file, COUNT(*) FROM green_trips GROUP BY source_file
UNION ALL
SELECT 'fhv', source_file, COUNT(*) FROM fhv_trips GROUP BY source_file
"""

LATE_ROWS_PER_FILE_SQL = r"""
WITH trips AS (
  SELECT 'yellow' AS feed, source_file, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT 'green', source_file, lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'fhv', source_file, pickup_datetime FROM fhv_trips
), dated AS (
  SELECT *, try_cast(nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1), '') || '-01' AS DATE) AS month FROM trips
)
SELECT feed, source_file, count(*) AS rows,
       sum(CASE WHEN month IS NOT NULL THEN coalesce((pickup < month)::INT, 0) END)::BIGINT AS late_rows,
       late_rows / rows AS late_share
FROM dated GROUP BY feed, source_file
"""

YELLOW_TRIPS_ON_DATE_SQL = """
SELECT COUNT(*) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-03-15 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-03-16 00:00:00'
"""

LONGEST_YELLOW_TRIP_HOURS_SQL = """
SELECT MAX((epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT) / 3600.0) AS max_hours
FROM yellow_trips
"""

YELLOW_PICKUP_COUNTS_SQL = "SELECT PULocationID, COUNT(*) AS frequent_pickup FROM yellow_trips GROUP BY PULocationID"

BUSIEST_YELLOW_PICKUPS_SQL = f"""
SELECT * FROM ({YELLOW_PICKUP_COUNTS_SQL}) c
ORDER BY frequent_pickup DESC, PULocationID NULLS LAST
LIMIT 20
"""

QUIETEST_YELLOW_ZONES_SQL = f"""
SELECT z.LocationID, c.frequent_pickup, z.Borough, z.Zone, z.service_zone
FROM ({YELLOW_PICKUP_COUNTS_SQL}) c JOIN taxi_zones z ON c.PULocationID = z.LocationID
ORDER BY c.frequent_pickup, z.LocationID
LIMIT 20
"""
