"""Where and when taxis are wanted, and what a ride will cost: jobs over the trip fact.

The reference SQL constants state each exact result for DuckDB over the input tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import outliers
from ridelake.operators.centrality import central_locations
from ridelake.operators.fares import estimate_fares
from ridelake.operators.forecast import forecast_pickups
from ridelake.operators.staging import dim_zones
from ridelake.operators.tables import read_table, replace_table
from ridelake.operators.timelines import next_pickups, spans_under_way, trip_changes
from ridelake.plans.catalog import read_input
from ridelake.plans.warehouse import TRIP_FACT_SQL, trip_fact_rows
from ridelake.session import new_workspace

FORECAST_WEEK = datetime(2024, 6, 24)
JUDGED_FROM, JUDGED_TO = datetime(2024, 1, 29), datetime(2024, 7, 1)
FARES_FROM, FARES_TO = datetime(2024, 6, 1), datetime(2024, 7, 1)


def _fact_columns(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Some columns of the trip fact, written once, since these jobs read them several times."""
    path = new_workspace(spark, "demand") + "/trips"
    replace_table(trip_fact_rows(spark, root).select(*columns), path)
    return read_table(spark, path)


def zone_demand_forecast(spark: SparkSession, root: str, start: datetime = FORECAST_WEEK) -> DataFrame:
    """Trips expected per zone and hour of the week from ``start``, beside those that came."""
    trips = _fact_columns(spark, root, "pickup_location_id", "pickup_datetime")
    return forecast_pickups(trips, dim_zones(read_input(spark, root, "taxi_zones")), start)


def waits_for_next_pickup(spark: SparkSession, root: str) -> DataFrame:
    """How long after each dropoff the next trip starts in the same zone."""
    columns = ["trip_id", "pickup_location_id", "pickup_datetime", "dropoff_location_id", "dropoff_datetime"]
    return next_pickups(_fact_columns(spark, root, *columns))


def trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """How many trips from each pickup location are under way at any moment."""
    path = new_workspace(spark, "demand") + "/changes"
    replace_table(trip_changes(trip_fact_rows(spark, root)), path)
    return spans_under_way(read_table(spark, path))


def unusual_hours(spark: SparkSession, root: str, start: datetime = JUDGED_FROM, end: datetime = JUDGED_TO) -> DataFrame:
    """Hours in which a zone had far more or fewer trips than on the 28 days before."""
    return outliers.unusual_hours(trip_fact_rows(spark, root), dim_zones(read_input(spark, root, "taxi_zones")), start, end)


def fare_estimates(spark: SparkSession, root: str, start: datetime = FARES_FROM, end: datetime = FARES_TO) -> DataFrame:
    """What every trip of a month should cost by the trips before it, beside its fare."""
    return estimate_fares(_fact_columns(spark, root, "trip_id", "pickup_datetime", "trip_distance", "fare_amount"), start, end)


def central_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every zone with a score for the traffic it gets from zones that are busy destinations themselves."""
    zones = dim_zones(read_input(spark, root, "taxi_zones")).select("location_id", "zone")
    scores = central_locations(trip_fact_rows(spark, root), zones, new_workspace(spark, "demand"))
    return zones.join(scores, "location_id")


WAITS_FOR_NEXT_PICKUP_SQL = f"""
WITH fact AS ({TRIP_FACT_SQL})
SELECT t.trip_id, t.dropoff_location_id, t.dropoff_datetime, min(n.pickup_datetime) AS next_pickup_datetime,
       date_diff('minute', date_trunc('minute', t.dropoff_datetime), date_trunc('minute', min(n.pickup_datetime))) AS wait_minutes
FROM fact t
LEFT JOIN fact n ON n.pickup_location_id = t.dropoff_location_id
                AND n.pickup_datetime >= t.dropoff_datetime AND n.trip_id <> t.trip_id
GROUP BY t.trip_id, t.dropoff_location_id, t.dropoff_datetime
"""

TRIPS_UNDER_WAY_SQL = f"""
WITH fact AS (SELECT * FROM ({TRIP_FACT_SQL}) WHERE dropoff_datetime > pickup_datetime),
changes AS (
  SELECT pickup_location_id, moment, sum(change) AS change
  FROM (SELECT pickup_location_id, pickup_datetime AS moment, 1 AS change FROM fact
        UNION ALL SELECT pickup_location_id, dropoff_datetime, -1 FROM fact)
  GROUP BY pickup_location_id, moment HAVING sum(change) <> 0
), spans AS (
  SELECT pickup_location_id, moment AS from_time,
         lead(moment) OVER (PARTITION BY pickup_location_id ORDER BY moment) AS until_time,
         sum(change) OVER (PARTITION BY pickup_location_id ORDER BY moment) AS trips
  FROM changes
)
SELECT pickup_location_id, from_time, until_time, trips::BIGINT AS trips FROM spans WHERE trips > 0
"""

UNUSUAL_HOURS_SQL = f"""
WITH counts AS (
  SELECT pickup_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips
  FROM ({TRIP_FACT_SQL}) GROUP BY ALL
), grid AS (
  SELECT LocationID AS location_id, h AS hour_start, coalesce(trips, 0) AS trips
  FROM taxi_zones CROSS JOIN range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL '1 hour') r(h)
  LEFT JOIN counts c ON c.location_id = LocationID AND c.hour_start = h
), framed AS (
  SELECT *, list(trips) OVER (PARTITION BY location_id, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS past
  FROM grid
), usual AS (
  SELECT *, list_aggregate(past, 'median') AS usual_trips FROM framed WHERE hour_start >= TIMESTAMP '2024-01-29'
), judged AS (
  SELECT *, list_aggregate(list_transform(past, lambda x: abs(x - usual_trips)), 'median') AS spread FROM usual
)
SELECT location_id, hour_start, trips, usual_trips, spread FROM judged WHERE abs(trips - usual_trips) > 3 * greatest(spread, 1)
"""
