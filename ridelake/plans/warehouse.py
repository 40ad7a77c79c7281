"""Warehouse jobs: staging, union, cleaning, trip fact, dimensions, revenue mart.

The reference SQL constants state each result for DuckDB over the same input
tables; the tests compare the jobs with them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions import month_start
from ridelake.operators import quality as Q
from ridelake.operators.lookups import join_pickup_zone
from ridelake.operators.staging import dim_zones, stage_fhv, stage_green, stage_yellow
from ridelake.operators.tables import (
    append_table,
    correct_rows,
    finish_rewrites,
    in_partitions,
    load_after_high_water,
    merge_upsert,
    overwrite_partitions,
    read_table,
    replace_table,
)
from ridelake.operators.warehouse import (
    FACT_COLUMNS,
    REVENUE_COLUMNS,
    best_zone_month,
    clean_trips,
    dim_vendors,
    monthly_zone_revenue,
    revenue_groups,
    revenue_subtotals,
    trip_fact,
    trips_in_months,
    union_services,
)
from ridelake.plans.catalog import read_input
from ridelake.session import configure, new_workspace

log = logging.getLogger("ridelake.warehouse")

# Payment codes the fact's payment check accepts.
ACCEPTED_PAYMENT_CODES = [1, 2, 3, 4, 5]
SERVICE_TYPES = ["Green", "Yellow"]


def _log_report(report: Q.CheckReport) -> None:
    for r in report.rows:
        level = logging.INFO if r["passed"] else logging.WARNING
        log.log(level, "check %s.%s(%s): %s failures", r["table_name"], r["check_name"], r["column_name"], r["failures"])


# ----------------------------------------------------------------- staging

def staged_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw green trips staged to 19 typed columns, after not-null checks."""
    staged = stage_green(read_input(spark, root, "green_trips"))
    _log_report(Q.run_checks(spark, {"stg_green_tripdata": staged}, [
        Q.not_null("stg_green_tripdata", "vendor_id"),
        Q.not_null("stg_green_tripdata", "pickup_datetime"),
    ]))
    return staged


def staged_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw yellow trips staged to 17 typed columns, after not-null checks."""
    staged = stage_yellow(read_input(spark, root, "yellow_trips"))
    _log_report(Q.run_checks(spark, {"stg_yellow_tripdata": staged}, [
        Q.not_null("stg_yellow_tripdata", "vendor_id"),
        Q.not_null("stg_yellow_tripdata", "pickup_datetime"),
    ]))
    return staged


def staged_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips staged to seven typed columns; no row is dropped."""
    return stage_fhv(read_input(spark, root, "fhv_trips"))


def fhv_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips per pickup month (NULL pickups form a NULL month)."""
    staged = stage_fhv(read_input(spark, root, "fhv_trips", ["pickup_datetime", "dropOff_datetime", "dispatching_base_num", "PUlocationID", "DOlocationID", "SR_Flag", "Affiliated_base_number"]))
    return staged.groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def fhv_trips_per_base(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips per month and base, as dispatcher and as affiliate.

    Bases are written in many ways: white space around the number, case, and
    whatever follows a complete licence number do not count.
    """
    staged = staged_fhv_trips(spark, root)

    def trips(column: str, count: str, other: str) -> DataFrame:
        base = F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))
        number = F.regexp_extract(base, r"^(B[0-9]{5})(?![0-9])", 1)
        return staged.select(
            F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month"),
            F.when(number != "", number).when(base != "", base).alias("base_number"),
            F.lit(1).alias(count), F.lit(0).alias(other),
        )

    dispatched, affiliated = "dispatched_trips", "affiliated_trips"
    return (
        trips("dispatching_base_num", dispatched, affiliated)
        .unionByName(trips("affiliated_base_number", affiliated, dispatched))
        .groupBy("pickup_month", "base_number")
        .agg(F.sum(dispatched).alias(dispatched), F.sum(affiliated).alias(affiliated))
    )


def _unioned(spark: SparkSession, root: str) -> DataFrame:
    green = stage_green(read_input(spark, root, "green_trips"))
    yellow = stage_yellow(read_input(spark, root, "yellow_trips"))
    return union_services(green, yellow)


def unioned_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips stacked and tagged by service."""
    return _unioned(spark, root)


def _cleaned(spark: SparkSession, root: str, by_time: bool = False, held: DataFrame | None = None) -> DataFrame:
    return clean_trips(_unioned(spark, root), read_input(spark, root, "payment_types"), by_time=by_time, held=held)


def cleaned_trips(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated trips with trip id and payment description, after their checks."""
    path = new_workspace(spark, "warehouse") + "/int_trips"
    replace_table(_cleaned(spark, root), path)
    cleaned = read_table(spark, path)
    _log_report(Q.run_checks(spark, {"int_trips": cleaned}, [
        Q.unique("int_trips", "trip_id"),
        Q.not_null("int_trips", "trip_id"),
        Q.accepted_values("int_trips", "service_type", SERVICE_TYPES),
    ]))
    return cleaned


def trip_fact_rows(spark: SparkSession, root: str, by_time: bool = False, held: DataFrame | None = None) -> DataFrame:
    """The trip fact as one lazy plan over the input tables (not written).

    ``by_time`` deals the rows out by pickup time, ready for a table partitioned
    by date; trips in ``held`` are left out.
    """
    return trip_fact(_cleaned(spark, root, by_time, held), read_input(spark, root, "taxi_zones"))


def zone_pair_durations(spark: SparkSession, root: str, max_minutes: int = 24 * 60) -> DataFrame:
    """Trips and their median duration per pickup zone, dropoff zone and month.

    Negative durations and those of ``max_minutes`` or more are errors of the
    meter and left out.  Durations are whole minutes, so the exact median keeps
    no more than one count for each of them.
    """
    fact = trip_fact_rows(spark, root)
    name = lambda column: F.coalesce(column, F.lit("Unknown Zone")).alias(column)
    return (
        fact.where((F.col("trip_duration_minutes") >= 0) & (F.col("trip_duration_minutes") < max_minutes))
        .groupBy(name("pickup_zone"), name("dropoff_zone"), F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month"))
        .agg(F.count("*").alias("trips"), F.median("trip_duration_minutes").cast("double").alias("median_minutes"))
    )


def zone_service_share(spark: SparkSession, root: str) -> DataFrame:
    """Trips of each service per pickup zone and month, and their share of all trips there.

    For-hire trips count as delivered, repeats included; trips without a known
    zone fall under ``Unknown Zone``, and those without a pickup time under a
    NULL month.
    """
    columns = ["pickup_zone", "pickup_datetime", "service_type"]
    hired = join_pickup_zone(staged_fhv_trips(spark, root), read_input(spark, root, "taxi_zones"), "pickup_location_id")
    hired = hired.withColumnRenamed("Zone", "pickup_zone").withColumn("service_type", F.lit("FHV"))
    all_services = F.sum("trips").over(Window.partitionBy("pickup_zone", "pickup_month"))
    return (
        trip_fact_rows(spark, root).select(*columns).unionByName(hired.select(*columns))
        .groupBy(
            F.coalesce("pickup_zone", F.lit("Unknown Zone")).alias("pickup_zone"),
            F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month"), "service_type",
        )
        .agg(F.count("*").alias("trips"))
        .withColumn("share", F.col("trips") / all_services)
    )


def monthly_revenue_rows(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue mart as one lazy plan over the input tables (not written)."""
    return monthly_zone_revenue(trip_fact_rows(spark, root))


def zone_revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """One revenue report with every subtotal by place, month and service."""
    path = new_workspace(spark, "warehouse") + "/revenue_groups"
    replace_table(revenue_groups(trip_fact_rows(spark, root)), path)
    return revenue_subtotals(read_table(spark, path))


# ------------------------------------------------------------- fact loads

def load_fact(spark: SparkSession, rows: DataFrame, fact_path: str, high_water: bool = True, by_time: bool = False) -> None:
    """Load fact rows: keep pickups after the stored maximum, then merge on trip_id.

    The table is partitioned by pickup date, a function of trip_id, so a merge
    rewrites only the dates the batch touches.  Rows that are dealt out
    ``by_time`` are written where they are.
    """
    if high_water:
        rows = load_after_high_water(spark, rows, fact_path, "pickup_datetime", "pickup_date")
    rows = rows.withColumn("pickup_date", F.to_date("pickup_datetime"))
    merge_upsert(spark, rows, fact_path, ["trip_id"], "pickup_date", reject_duplicate_keys=False, gathered=by_time)


def read_fact(spark: SparkSession, fact_path: str, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """The fact table read back with its columns in fact order.

    Every file holds the 27 fact columns, so only a read that asks for added
    columns merges the schemas of all files.
    """
    return read_table(spark, fact_path, merge_schema=bool(extra_columns)).select(*FACT_COLUMNS, *extra_columns)


def build_trip_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the trip fact into a fresh table and check its payment codes."""
    configure(spark)
    fact_path = new_workspace(spark, "warehouse") + "/fct_trips"
    load_fact(spark, trip_fact_rows(spark, root, by_time=True), fact_path, by_time=True)
    fact = read_fact(spark, fact_path)
    _log_report(Q.run_checks(spark, {"fct_trips": fact}, [
        Q.accepted_values("fct_trips", "payment_type", ACCEPTED_PAYMENT_CODES),
    ]))
    return fact


REVENUE_CHECKS = [
    Q.unique_combination("fct_monthly_zone_revenue", ["pickup_zone", "revenue_month", "service_type"]),
    Q.not_null("fct_monthly_zone_revenue", "pickup_zone"),
    Q.not_null("fct_monthly_zone_revenue", "revenue_month"),
    Q.not_null("fct_monthly_zone_revenue", "service_type"),
    Q.not_null("fct_monthly_zone_revenue", "revenue_monthly_total_amount"),
    Q.not_null("fct_monthly_zone_revenue", "total_monthly_trips"),
    Q.accepted_values("fct_monthly_zone_revenue", "service_type", SERVICE_TYPES),
]


def build_monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Build the trip fact, then the monthly revenue table from it, and check the table."""
    configure(spark)
    base = new_workspace(spark, "warehouse")
    load_fact(spark, trip_fact_rows(spark, root, by_time=True), f"{base}/fct_trips", by_time=True)
    replace_table(monthly_zone_revenue(read_fact(spark, f"{base}/fct_trips")), f"{base}/fct_monthly_zone_revenue")
    revenue = read_table(spark, f"{base}/fct_monthly_zone_revenue")
    _log_report(Q.run_checks(spark, {"fct_monthly_zone_revenue": revenue}, REVENUE_CHECKS))
    return revenue


def refresh_revenue_months(spark: SparkSession, batch: DataFrame, fact_path: str, revenue_path: str) -> DataFrame:
    """Correct the revenue table after ``batch`` was merged into the fact, and return all of it.

    Months in which the batch has trips are summed again from the fact's
    partitions of these months; the others are neither read nor written.
    The revenue table is partitioned by ``revenue_month``.
    """
    finish_rewrites(spark, fact_path)
    finish_rewrites(spark, revenue_path)
    # one value a month, however many trips there are
    months = [row[0] for row in batch.select(month_start("pickup_datetime")).distinct().collect()]
    fact = read_table(spark, fact_path).withColumn("_month", month_start("pickup_date")).where(in_partitions("_month", months))
    if months:
        overwrite_partitions(spark, monthly_zone_revenue(fact), revenue_path, "revenue_month", months)
    revenue = read_table(spark, revenue_path)
    return revenue.withColumn("revenue_month", F.col("revenue_month").cast("date")).select(*REVENUE_COLUMNS)


def dim_zones_table(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension with unique, not-null location ids."""
    zones = dim_zones(read_input(spark, root, "taxi_zones"))
    _log_report(Q.run_checks(spark, {"dim_zones": zones}, [
        Q.unique("dim_zones", "location_id"),
        Q.not_null("dim_zones", "location_id"),
    ]))
    return zones


def dim_vendors_table(spark: SparkSession, root: str) -> DataFrame:
    """Vendor dimension of the trip fact, with unique, not-null vendor ids."""
    path = new_workspace(spark, "warehouse") + "/dim_vendors"
    replace_table(dim_vendors(trip_fact_rows(spark, root)), path)
    vendors = read_table(spark, path)
    _log_report(Q.run_checks(spark, {"dim_vendors": vendors}, [
        Q.unique("dim_vendors", "vendor_id"),
        Q.not_null("dim_vendors", "vendor_id"),
    ]))
    return vendors


def best_green_zone_month(spark: SparkSession, root: str) -> DataFrame:
    """The green zone-month of 2024 with the highest monthly revenue."""
    return best_zone_month(monthly_revenue_rows(spark, root), "Green", "2024-01-01", "2024-12-31")


def green_trips_in_april(spark: SparkSession, root: str) -> DataFrame:
    """Green trips of April 2024, summed from the monthly revenue mart."""
    return trips_in_months(monthly_revenue_rows(spark, root), "Green", "2024-04-01", "2024-04-30")


# ---------------------------------------------------------- full build

@dataclass
class WarehouseRun:
    """Where one warehouse build wrote its models, and its check report."""

    base: str
    report: Q.CheckReport

    @property
    def passed(self) -> bool:
        return self.report.passed


def build_warehouse(spark: SparkSession, root: str, base: str | None = None, fail_on_check: bool = False) -> WarehouseRun:
    """Build every model and run each model's checks after it is written.

    Models: int_trips, fct_trips, dim_zones, dim_vendors and
    fct_monthly_zone_revenue, below ``base``.  With ``fail_on_check`` a
    failing check raises :class:`QualityCheckFailed` after the report is made.
    """
    configure(spark)
    base = base or new_workspace(spark, "warehouse")
    green = stage_green(read_input(spark, root, "green_trips"))
    yellow = stage_yellow(read_input(spark, root, "yellow_trips"))
    payments = read_input(spark, root, "payment_types")
    zones = read_input(spark, root, "taxi_zones")
    replace_table(clean_trips(union_services(green, yellow), payments), f"{base}/int_trips")
    int_trips = read_table(spark, f"{base}/int_trips")
    load_fact(spark, trip_fact(int_trips, zones), f"{base}/fct_trips")
    fact = read_fact(spark, f"{base}/fct_trips")
    replace_table(dim_zones(zones), f"{base}/dim_zones")
    replace_table(dim_vendors(fact), f"{base}/dim_vendors")
    replace_table(monthly_zone_revenue(fact), f"{base}/fct_monthly_zone_revenue")
    tables = {
        "stg_green_tripdata": green,
        "stg_yellow_tripdata": yellow,
        "int_trips": int_trips,
        "dim_zones": read_table(spark, f"{base}/dim_zones"),
        "dim_vendors": read_table(spark, f"{base}/dim_vendors"),
        "fct_trips": fact,
        "fct_monthly_zone_revenue": read_table(spark, f"{base}/fct_monthly_zone_revenue"),
        "payment_type_lookup": payments,
    }
    checks = [
        Q.not_null("stg_green_tripdata", "vendor_id"),
        Q.not_null("stg_green_tripdata", "pickup_datetime"),
        Q.not_null("stg_yellow_tripdata", "vendor_id"),
        Q.not_null("stg_yellow_tripdata", "pickup_datetime"),
        Q.unique("int_trips", "trip_id"),
        Q.not_null("int_trips", "trip_id"),
        Q.not_null("int_trips", "vendor_id"),
        Q.not_null("int_trips", "service_type"),
        Q.not_null("int_trips", "pickup_datetime"),
        Q.not_null("int_trips", "total_amount"),
        Q.accepted_values("int_trips", "service_type", SERVICE_TYPES),
        Q.unique("dim_zones", "location_id"),
        Q.not_null("dim_zones", "location_id"),
        Q.unique("dim_vendors", "vendor_id"),
        Q.not_null("dim_vendors", "vendor_id"),
        Q.accepted_values("fct_trips", "payment_type", ACCEPTED_PAYMENT_CODES),
        *REVENUE_CHECKS,
        Q.unique("payment_type_lookup", "payment_type"),
        Q.not_null("payment_type_lookup", "payment_type"),
    ]
    report = Q.run_checks(spark, tables, checks)
    _log_report(report)
    run = WarehouseRun(base=base, report=report)
    if fail_on_check and not report.passed:
        raise Q.QualityCheckFailed("failed checks: " + ", ".join(report.failed_checks))
    return run


def warehouse_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 25 warehouse checks with their failure counts, after a full build."""
    return build_warehouse(spark, root).report.frame


# ------------------------------------------------------------ reference SQL


STAGED_GREEN_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
       TRY_CAST(trip_type AS INTEGER) AS trip_type,
       CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
       CAST(extra AS DECIMAL(18,3)) AS extra,
       CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
       CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
       CAST(payment_type AS INTEGER) AS payment_type
FROM green_trips
WHERE VendorID IS NOT NULL
"""

STAGED_YELLOW_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
       CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
       CAST(extra AS DECIMAL(18,3)) AS extra,
       CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
       CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips
WHERE VendorID IS NOT NULL
"""

UNIONED_TRIPS_SQL = f"""
SELECT *, 'Green' AS service_type FROM ({STAGED_GREEN_SQL}) g
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       CAST(1 AS INTEGER) AS trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       CAST(0 AS DECIMAL(18,3)) AS ehail_fee, improvement_surcharge, total_amount, payment_type,
       'Yellow' AS service_type
FROM ({STAGED_YELLOW_SQL}) y
"""

CLEANED_TRIPS_SQL = f"""
WITH keyed AS (
  SELECT md5(concat_ws('-',
           coalesce(CAST(vendor_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(CAST(pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(CAST(pickup_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(CAST(service_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_id,
         vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
         pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
         trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
         improvement_surcharge, total_amount, coalesce(payment_type, 0) AS payment_type
  FROM ({UNIONED_TRIPS_SQL}) u
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY trip_id
      ORDER BY dropoff_datetime NULLS LAST, vendor_id NULLS LAST, service_type NULLS LAST,
               rate_code_id NULLS LAST, pickup_location_id NULLS LAST,
               dropoff_location_id NULLS LAST, pickup_datetime NULLS LAST,
               store_and_fwd_flag NULLS LAST, passenger_count NULLS LAST,
               trip_distance NULLS LAST, trip_type NULLS LAST, fare_amount NULLS LAST,
               extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST,
               tolls_amount NULLS LAST, ehail_fee NULLS LAST,
               improvement_surcharge NULLS LAST, total_amount NULLS LAST,
               payment_type NULLS LAST) AS rn
  FROM keyed
)
SELECT r.trip_id, r.vendor_id, r.service_type, r.rate_code_id, r.pickup_location_id,
       r.dropoff_location_id, r.pickup_datetime, r.dropoff_datetime, r.store_and_fwd_flag,
       r.passenger_count, r.trip_distance, r.trip_type, r.fare_amount, r.extra, r.mta_tax,
       r.tip_amount, r.tolls_amount, r.ehail_fee, r.improvement_surcharge, r.total_amount,
       r.payment_type, coalesce(p.description, 'Unknown') AS payment_type_description
FROM ranked r LEFT JOIN payment_types p ON r.payment_type = p.payment_type
WHERE r.rn = 1
"""

TRIP_FACT_SQL = f"""
SELECT i.trip_id, i.vendor_id, i.service_type, i.rate_code_id,
       i.pickup_location_id, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       i.dropoff_location_id, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       i.pickup_datetime, i.dropoff_datetime, i.store_and_fwd_flag, i.passenger_count,
       i.trip_distance, i.trip_type,
       date_diff('minute', date_trunc('minute', i.pickup_datetime),
                 date_trunc('minute', i.dropoff_datetime)) AS trip_duration_minutes,
       i.fare_amount, i.extra, i.mta_tax, i.tip_amount, i.tolls_amount, i.ehail_fee,
       i.improvement_surcharge, i.total_amount, i.payment_type, i.payment_type_description
FROM ({CLEANED_TRIPS_SQL}) i
LEFT JOIN taxi_zones pz ON i.pickup_location_id = pz.LocationID
LEFT JOIN taxi_zones dz ON i.dropoff_location_id = dz.LocationID
"""

ZONE_REVENUE_SUBTOTALS_SQL = f"""
WITH trips AS (
  SELECT pickup_borough, coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, date_trunc('month', pickup_datetime)::DATE AS revenue_month,
         service_type, total_amount
  FROM ({TRIP_FACT_SQL})
)
SELECT CASE WHEN grouping(pickup_borough) = 1 THEN 'all' WHEN grouping(pickup_zone) = 1 THEN 'borough' ELSE 'zone' END AS place_level,
       pickup_borough, pickup_zone, grouping(revenue_month) = 1 AS all_months, revenue_month, service_type,
       count(*) AS trips, sum(total_amount)::DECIMAL(28,3) AS total_amount
FROM trips
GROUP BY GROUPING SETS (
  (pickup_borough, pickup_zone, revenue_month, service_type), (pickup_borough, pickup_zone, revenue_month),
  (pickup_borough, pickup_zone, service_type), (pickup_borough, pickup_zone),
  (pickup_borough, revenue_month, service_type), (pickup_borough, revenue_month), (pickup_borough, service_type), (pickup_borough),
  (revenue_month, service_type), (revenue_month), (service_type), ())
"""

ZONE_PAIR_DURATIONS_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, coalesce(dropoff_zone, 'Unknown Zone') AS dropoff_zone,
       date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trips,
       median(trip_duration_minutes)::DOUBLE AS median_minutes
FROM ({TRIP_FACT_SQL})
WHERE trip_duration_minutes >= 0 AND trip_duration_minutes < 1440
GROUP BY ALL
"""

ZONE_SERVICE_SHARE_SQL = f"""
WITH trips AS (
  SELECT pickup_zone, pickup_datetime, service_type FROM ({TRIP_FACT_SQL})
  UNION ALL
  SELECT z.Zone, f.pickup_datetime, 'FHV' FROM fhv_trips f LEFT JOIN taxi_zones z ON f.PUlocationID = z.LocationID
), counted AS (
  SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
         service_type, count(*) AS trips
  FROM trips GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_zone, pickup_month) AS share FROM counted
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       CAST(SUM(fare_amount) AS DECIMAL(28,3)) AS revenue_monthly_fare,
       CAST(SUM(extra) AS DECIMAL(28,3)) AS revenue_monthly_extra,
       CAST(SUM(mta_tax) AS DECIMAL(28,3)) AS revenue_monthly_mta_tax,
       CAST(SUM(tip_amount) AS DECIMAL(28,3)) AS revenue_monthly_tip_amount,
       CAST(SUM(tolls_amount) AS DECIMAL(28,3)) AS revenue_monthly_tolls_amount,
       CAST(SUM(ehail_fee) AS DECIMAL(28,3)) AS revenue_monthly_ehail_fee,
       CAST(SUM(improvement_surcharge) AS DECIMAL(28,3)) AS revenue_monthly_improvement_surcharge,
       CAST(SUM(total_amount) AS DECIMAL(28,3)) AS revenue_monthly_total_amount,
       COUNT(trip_id) AS total_monthly_trips,
       CASE WHEN COUNT(passenger_count) = 0 THEN NULL
            ELSE CAST(SUM(passenger_count) AS DOUBLE) / COUNT(passenger_count) END
         AS avg_monthly_passenger_count,
       CASE WHEN COUNT(trip_distance) = 0 THEN NULL
            ELSE CAST(SUM(trip_distance) AS DOUBLE) / COUNT(trip_distance) END
         AS avg_monthly_trip_distance
FROM ({TRIP_FACT_SQL}) f
GROUP BY 1, 2, 3
"""

BEST_GREEN_ZONE_MONTH_SQL = f"""
SELECT * FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Green' AND revenue_month BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY revenue_monthly_total_amount DESC NULLS LAST, pickup_zone NULLS LAST, revenue_month NULLS LAST
LIMIT 1
"""

GREEN_TRIPS_IN_APRIL_SQL = f"""
SELECT CAST(SUM(total_monthly_trips) AS BIGINT) AS total_trips FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Green' AND revenue_month BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
"""

VENDOR_DIMENSION_SQL = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({TRIP_FACT_SQL}) f
"""

ZONE_DIMENSION_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

STAGED_FHV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       CAST(PUlocationID AS INTEGER) AS pickup_location_id,
       CAST(DOlocationID AS INTEGER) AS dropoff_location_id,
       CAST(SR_Flag AS INTEGER) AS sr_flag,
       Affiliated_base_number AS affiliated_base_number
FROM fhv_trips
"""

FHV_TRIPS_PER_BASE_SQL = r"""
WITH bases AS (
  SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, dispatching_base_num AS raw, 1 AS d, 0 AS a FROM fhv_trips
  UNION ALL
  SELECT date_trunc('month', pickup_datetime)::DATE, Affiliated_base_number, 0, 1 FROM fhv_trips
), trimmed AS (
  SELECT pickup_month, upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS base, d, a FROM bases
)
SELECT pickup_month,
       CASE WHEN regexp_matches(base, '^B[0-9]{5}($|[^0-9])') THEN left(base, 6) ELSE nullif(base, '') END AS base_number,
       sum(d)::BIGINT AS dispatched_trips, sum(a)::BIGINT AS affiliated_trips
FROM trimmed GROUP BY ALL
"""

FHV_MONTHLY_TRIPS_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, COUNT(*) AS trips
FROM fhv_trips GROUP BY 1
"""


# ------------------------------------------------------- file-scoped fact runs

def monthly_source_files(feed: str, year: int, months) -> list[str]:
    """Names of a feed's monthly source files for the given months."""
    return [f"{feed}_tripdata_{year}-{m:02d}.parquet" for m in months]


def fact_rows_for_months(spark: SparkSession, root: str, year: int, months, carry: dict[str, str] | None = None) -> DataFrame:
    """Fact rows built from the given monthly files of both feeds only.

    Staging, union and deduplication see only those files' rows.  ``carry``
    maps raw columns to carry into the fact after its 27 columns.  The rows are
    dealt out by pickup time.
    """
    extra = list(carry or {})
    green = read_input(spark, root, "green_trips").where(F.col("source_file").isin(monthly_source_files("green", year, months)))
    yellow = read_input(spark, root, "yellow_trips").where(F.col("source_file").isin(monthly_source_files("yellow", year, months)))
    unioned = union_services(stage_green(green, carry), stage_yellow(yellow, carry), extra)
    cleaned = clean_trips(unioned, read_input(spark, root, "payment_types"), extra, by_time=True)
    return trip_fact(cleaned, read_input(spark, root, "taxi_zones"), extra)


def apply_restated_file(spark: SparkSession, root: str, source_file: str, restated: DataFrame, fact_path: str) -> DataFrame:
    """Bring the fact up to date with a yellow monthly file that was published again; return the trips that changed.

    ``restated`` has all rows of the new file.  The fact then is what a full
    build gives with them in place of the old file's: a trip that another file
    delivers too stays, with the values that win then.  Only the pickup dates of
    the two versions are built again, and only dates with a change are written.
    """
    configure(spark)
    yellow = read_input(spark, root, "yellow_trips")
    replaced = F.col("source_file").eqNullSafe(F.lit(source_file))
    day = F.to_date("tpep_pickup_datetime").alias("day")
    days = [row[0] for row in yellow.where(replaced).select(day).unionByName(restated.select(day)).distinct().collect()]
    delivered = yellow.where(~replaced).unionByName(restated).select("*", day).where(in_partitions("day", days)).drop("day")
    no_green = stage_green(read_input(spark, root, "green_trips")).where(F.lit(False))
    cleaned = clean_trips(union_services(no_green, stage_yellow(delivered)), read_input(spark, root, "payment_types"))
    rows = trip_fact(cleaned, read_input(spark, root, "taxi_zones")).withColumn("pickup_date", F.to_date("pickup_datetime"))
    changes = correct_rows(spark, rows, fact_path, "trip_id", "pickup_date", days, F.col("service_type") == "Yellow")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return changes.select(
        "trip_id", change.alias("change"),
        F.col("old.total_amount").alias("old_total_amount"), F.col("new.total_amount").alias("new_total_amount"),
    )


def incremental_fact_by_month(spark: SparkSession, root: str, year: int = 2024, months=range(1, 7), fact_path: str | None = None) -> DataFrame:
    """Load the fact one monthly file at a time, each run above the stored high-water mark.

    Late rows are never loaded, and a far-future pickup in an early file
    blocks later months; both are the documented behaviour of the load.
    """
    configure(spark)
    fact_path = fact_path or new_workspace(spark, "warehouse") + "/fct_trips"
    for m in months:
        load_fact(spark, fact_rows_for_months(spark, root, year, [m]), fact_path, by_time=True)
    return read_fact(spark, fact_path)


def recover_skipped(spark: SparkSession, root: str, fact_path: str) -> DataFrame:
    """Insert those trips of the full fact that the table lacks; return them.

    Rows already in the table stay as they are.  Run again, also after a run
    that stopped halfway, it inserts only what is still missing.
    """
    finish_rewrites(spark, fact_path)
    rows = trip_fact_rows(spark, root, by_time=True, held=read_table(spark, fact_path))
    pickup_date = F.to_date("pickup_datetime")
    # written out first, since the table they are compared with is about to change
    skipped_path = new_workspace(spark, "warehouse") + "/skipped_trips"
    replace_table(rows.withColumn("pickup_date", pickup_date), skipped_path, ["pickup_date"], gathered=True)
    skipped = read_table(spark, skipped_path).select(*FACT_COLUMNS)
    append_table(skipped.withColumn("pickup_date", pickup_date), fact_path, ["pickup_date"], gathered=True)
    return skipped


def recovered_trips(spark: SparkSession, root: str, fact_path: str | None = None) -> DataFrame:
    """Trips that the month-by-month load skipped as late and this job adds, per service and month.

    Without ``fact_path`` the fact is first loaded month by month into a fresh table.
    """
    configure(spark)
    if fact_path is None:
        fact_path = new_workspace(spark, "warehouse") + "/fct_trips"
        incremental_fact_by_month(spark, root, fact_path=fact_path)
    skipped = recover_skipped(spark, root, fact_path)
    return skipped.groupBy("service_type", F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month")).agg(
        F.count("*").alias("recovered_trips"), F.sum("total_amount").alias("recovered_amount")
    )


def widened_fact(spark: SparkSession, root: str, year: int = 2024, fact_path: str | None = None) -> DataFrame:
    """Build the fact from January-March, then merge April-June rows that carry ``cbd_congestion_fee``.

    The table gains the column; rows only from the first run read it as NULL.
    """
    configure(spark)
    fact_path = fact_path or new_workspace(spark, "warehouse") + "/fct_trips"
    load_fact(spark, fact_rows_for_months(spark, root, year, [1, 2, 3]), fact_path, by_time=True)
    carry = {"cbd_congestion_fee": "decimal(18,3)"}
    load_fact(spark, fact_rows_for_months(spark, root, year, [4, 5, 6], carry), fact_path, high_water=False, by_time=True)
    return read_fact(spark, fact_path, tuple(carry))


def _fact_sql_for_months(months) -> str:
    # The trip-fact SQL over only the given 2024 monthly files of both feeds.
    files = {feed: ", ".join(f"'{f}'" for f in monthly_source_files(feed, 2024, months)) for feed in ("green", "yellow")}
    return TRIP_FACT_SQL.replace(
        "FROM green_trips\n", f"FROM (SELECT * FROM green_trips WHERE source_file IN ({files['green']})) green_trips\n"
    ).replace(
        "FROM yellow_trips\n", f"FROM (SELECT * FROM yellow_trips WHERE source_file IN ({files['yellow']})) yellow_trips\n"
    )


def _incremental_fact_sql(months) -> str:
    # Each run loads its rows above the running high-water mark (all rows
    # while the mark is NULL); the latest run's row wins per trip_id.
    parts, marks = [], []
    for i, m in enumerate(months, start=1):
        prior = " UNION ALL ".join(f"SELECT pickup_datetime FROM loaded_{j}" for j in range(1, i))
        mark = f"(SELECT MAX(pickup_datetime) FROM ({prior}) p)" if prior else "NULL"
        parts.append(
            f"loaded_{i} AS (SELECT *, {i} AS run FROM ({_fact_sql_for_months([m])}) r "
            f"WHERE {mark} IS NULL OR pickup_datetime > {mark})"
        )
    union = " UNION ALL ".join(f"SELECT * FROM loaded_{i}" for i in range(1, len(months) + 1))
    return (
        "WITH " + ",\n".join(parts) + f"""
SELECT * EXCLUDE (run, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY run DESC) AS rn FROM ({union}) u
) x WHERE rn = 1
"""
    )


INCREMENTAL_FACT_SQL = _incremental_fact_sql(range(1, 7))

RECOVERED_TRIPS_SQL = f"""
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) AS recovered_trips, sum(total_amount)::DECIMAL(28,3) AS recovered_amount
FROM ({TRIP_FACT_SQL}) WHERE trip_id NOT IN (SELECT trip_id FROM ({INCREMENTAL_FACT_SQL}))
GROUP BY ALL
"""

WAREHOUSE_QUALITY_REPORT_SQL = f"""
WITH sg AS ({STAGED_GREEN_SQL}), sy AS ({STAGED_YELLOW_SQL}), it AS ({CLEANED_TRIPS_SQL}),
ft AS ({TRIP_FACT_SQL}), mr AS ({MONTHLY_ZONE_REVENUE_SQL}),
dz AS ({ZONE_DIMENSION_SQL}), dv AS ({VENDOR_DIMENSION_SQL}), checks AS (
  SELECT 1 AS o, 'stg_green_tripdata' AS table_name, 'not_null' AS check_name, 'vendor_id' AS column_name, COUNT(*) FILTER (WHERE vendor_id IS NULL) AS failures FROM sg
  UNION ALL SELECT 2, 'stg_green_tripdata', 'not_null', 'pickup_datetime', COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM sg
  UNION ALL SELECT 3, 'stg_yellow_tripdata', 'not_null', 'vendor_id', COUNT(*) FILTER (WHERE vendor_id IS NULL) FROM sy
  UNION ALL SELECT 4, 'stg_yellow_tripdata', 'not_null', 'pickup_datetime', COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM sy
  UNION ALL SELECT 5, 'int_trips', 'unique', 'trip_id', COUNT(*) FROM (SELECT trip_id FROM it WHERE trip_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) d
  UNION ALL SELECT 6, 'int_trips', 'not_null', 'trip_id', COUNT(*) FILTER (WHERE trip_id IS NULL) FROM it
  UNION ALL SELECT 7, 'int_trips', 'not_null', 'vendor_id', COUNT(*) FILTER (WHERE vendor_id IS NULL) FROM it
  UNION ALL SELECT 8, 'int_trips', 'not_null', 'service_type', COUNT(*) FILTER (WHERE service_type IS NULL) FROM it
  UNION ALL SELECT 9, 'int_trips', 'not_null', 'pickup_datetime', COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM it
  UNION ALL SELECT 10, 'int_trips', 'not_null', 'total_amount', COUNT(*) FILTER (WHERE total_amount IS NULL) FROM it
  UNION ALL SELECT 11, 'int_trips', 'accepted_values', 'service_type', COUNT(DISTINCT service_type) FILTER (WHERE service_type NOT IN ('Green', 'Yellow')) FROM it
  UNION ALL SELECT 12, 'dim_zones', 'unique', 'location_id', COUNT(*) FROM (SELECT location_id FROM dz WHERE location_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) d
  UNION ALL SELECT 13, 'dim_zones', 'not_null', 'location_id', COUNT(*) FILTER (WHERE location_id IS NULL) FROM dz
  UNION ALL SELECT 14, 'dim_vendors', 'unique', 'vendor_id', COUNT(*) FROM (SELECT vendor_id FROM dv WHERE vendor_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) d
  UNION ALL SELECT 15, 'dim_vendors', 'not_null', 'vendor_id', COUNT(*) FILTER (WHERE vendor_id IS NULL) FROM dv
  UNION ALL SELECT 16, 'fct_trips', 'accepted_values', 'payment_type', COUNT(DISTINCT payment_type) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5)) FROM ft
  UNION ALL SELECT 17, 'fct_monthly_zone_revenue', 'unique_combination', 'pickup_zone,revenue_month,service_type', COUNT(*) FROM (SELECT 1 FROM mr GROUP BY pickup_zone, revenue_month, service_type HAVING COUNT(*) > 1) d
  UNION ALL SELECT 18, 'fct_monthly_zone_revenue', 'not_null', 'pickup_zone', COUNT(*) FILTER (WHERE pickup_zone IS NULL) FROM mr
  UNION ALL SELECT 19, 'fct_monthly_zone_revenue', 'not_null', 'revenue_month', COUNT(*) FILTER (WHERE revenue_month IS NULL) FROM mr
  UNION ALL SELECT 20, 'fct_monthly_zone_revenue', 'not_null', 'service_type', COUNT(*) FILTER (WHERE service_type IS NULL) FROM mr
  UNION ALL SELECT 21, 'fct_monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount', COUNT(*) FILTER (WHERE revenue_monthly_total_amount IS NULL) FROM mr
  UNION ALL SELECT 22, 'fct_monthly_zone_revenue', 'not_null', 'total_monthly_trips', COUNT(*) FILTER (WHERE total_monthly_trips IS NULL) FROM mr
  UNION ALL SELECT 23, 'fct_monthly_zone_revenue', 'accepted_values', 'service_type', COUNT(DISTINCT service_type) FILTER (WHERE service_type NOT IN ('Green', 'Yellow')) FROM mr
  UNION ALL SELECT 24, 'payment_type_lookup', 'unique', 'payment_type', COUNT(*) FROM (SELECT payment_type FROM payment_types WHERE payment_type IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) d
  UNION ALL SELECT 25, 'payment_type_lookup', 'not_null', 'payment_type', COUNT(*) FILTER (WHERE payment_type IS NULL) FROM payment_types
)
SELECT table_name, check_name, column_name, failures, failures = 0 AS passed FROM checks
"""


def _widened_fact_sql() -> str:
    # Run 1: the fact over January-March.  Run 2: the fact over April-June,
    # each row carrying the cbd_congestion_fee of its source row (among exact
    # duplicates the smallest non-NULL fee, as deduplication orders them).
    files = {feed: ", ".join(f"'{f}'" for f in monthly_source_files(feed, 2024, [4, 5, 6])) for feed in ("green", "yellow")}
    cols = [
        "vendor_id", "service_type", "rate_code_id", "pickup_location_id", "dropoff_location_id",
        "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance",
        "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
        "improvement_surcharge", "total_amount", "payment_type",
    ]
    match = " AND ".join(f"s.{c} IS NOT DISTINCT FROM f.{c}" for c in cols)
    return f"""
WITH run1 AS ({_fact_sql_for_months([1, 2, 3])}),
run2 AS ({_fact_sql_for_months([4, 5, 6])}),
src AS (
  SELECT 'Green' AS service_type, vendor_id, rate_code_id, pickup_location_id, dropoff_location_id,
         pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
         total_amount, coalesce(payment_type, 0) AS payment_type, cbd_congestion_fee
  FROM (
    SELECT CAST(VendorID AS INTEGER) AS vendor_id, TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
           CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
           lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
           CAST(passenger_count AS INTEGER) AS passenger_count, CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
           TRY_CAST(trip_type AS INTEGER) AS trip_type, CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
           CAST(extra AS DECIMAL(18,3)) AS extra, CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
           CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount, CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
           CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee, CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
           CAST(total_amount AS DECIMAL(18,3)) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type,
           CAST(cbd_congestion_fee AS DECIMAL(18,3)) AS cbd_congestion_fee
    FROM green_trips WHERE VendorID IS NOT NULL AND source_file IN ({files['green']})) g
  UNION ALL
  SELECT 'Yellow', CAST(VendorID AS INTEGER), TRY_CAST(RatecodeID AS INTEGER), CAST(PULocationID AS INTEGER),
         CAST(DOLocationID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag,
         CAST(passenger_count AS INTEGER), CAST(trip_distance AS DECIMAL(18,3)), CAST(1 AS INTEGER),
         CAST(fare_amount AS DECIMAL(18,3)), CAST(extra AS DECIMAL(18,3)), CAST(mta_tax AS DECIMAL(18,3)),
         CAST(tip_amount AS DECIMAL(18,3)), CAST(tolls_amount AS DECIMAL(18,3)), CAST(0 AS DECIMAL(18,3)),
         CAST(improvement_surcharge AS DECIMAL(18,3)), CAST(total_amount AS DECIMAL(18,3)),
         coalesce(CAST(payment_type AS INTEGER), 0), CAST(cbd_congestion_fee AS DECIMAL(18,3))
  FROM yellow_trips WHERE VendorID IS NOT NULL AND source_file IN ({files['yellow']})
),
run2_fee AS (
  SELECT f.*, (SELECT MIN(s.cbd_congestion_fee) FROM src s WHERE {match}) AS cbd_congestion_fee
  FROM run2 f
)
SELECT *, CAST(NULL AS DECIMAL(18,3)) AS cbd_congestion_fee FROM run1 WHERE trip_id NOT IN (SELECT trip_id FROM run2)
UNION ALL
SELECT * FROM run2_fee
"""


WIDENED_FACT_SQL = _widened_fact_sql()
