"""The trip warehouse: union of feeds, cleaned trips, trip fact and revenue mart.

Each step is a pure ``DataFrame -> DataFrame`` function, so a whole build is
one lazy plan: lookups are broadcast after a size check, deduplication is one
shuffle (with a partial per-key limit before it, so a hot key never gathers
all its rows in one task) and the mart is one partially aggregated shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.functions import code_to_label, duration_minutes, month_start, surrogate_key
from ridelake.operators.lookups import join_both_zones, join_payment_description
from ridelake.operators.staging import GREEN_MONEY, GREEN_STAGED_COLUMNS, MONEY

# Vendor codes and their names in the vendor dimension; other codes have no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}

UNIONED_COLUMNS = [*GREEN_STAGED_COLUMNS, "service_type"]

CLEANED_COLUMNS = [
    "trip_id",
    "vendor_id",
    "service_type",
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
    "payment_type_description",
]

FACT_COLUMNS = [
    "trip_id",
    "vendor_id",
    "service_type",
    "rate_code_id",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "dropoff_location_id",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "trip_duration_minutes",
    *GREEN_MONEY,
    "payment_type",
    "payment_type_description",
]

# The natural key of a trip: one row is kept per key.
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

REVENUE_COLUMNS = [
    "pickup_zone",
    "revenue_month",
    "service_type",
    "revenue_monthly_fare",
    "revenue_monthly_extra",
    "revenue_monthly_mta_tax",
    "revenue_monthly_tip_amount",
    "revenue_monthly_tolls_amount",
    "revenue_monthly_ehail_fee",
    "revenue_monthly_improvement_surcharge",
    "revenue_monthly_total_amount",
    "total_monthly_trips",
    "avg_monthly_passenger_count",
    "avg_monthly_trip_distance",
]


def union_services(green: DataFrame, yellow: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Staged green and yellow trips stacked and tagged ``Green``/``Yellow``.

    Yellow rows get trip type 1 and an e-hail fee of 0 (not NULL).  ``extra``
    names carried columns kept after ``service_type``.
    """
    g = green.withColumn("service_type", F.lit("Green"))
    y = yellow.withColumns(
        {
            "trip_type": F.lit(1).cast("int"),
            "ehail_fee": F.lit(0).cast(MONEY),
            "service_type": F.lit("Yellow"),
        }
    )
    cols = [*UNIONED_COLUMNS, *extra]
    return g.select(*cols).unionByName(y.select(*cols))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key under ``order_by``.

    Written as ``row_number() = 1`` so Spark plans a partial per-key limit on
    the map side: each task forwards at most one row per key to the shuffle,
    which keeps a heavily repeated key from landing whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def clean_trips(
    unioned: DataFrame, payment_types: DataFrame, extra: Sequence[str] = (), by_time: bool = False, held: DataFrame | None = None
) -> DataFrame:
    """Keyed, deduplicated trips with their payment description (22 columns).

    ``payment_type`` becomes ``coalesce(payment_type, 0)``; the description is
    ``Unknown`` for a code with no lookup row.  Per trip key the row with the
    earliest dropoff is kept (NULL dropoffs last), remaining ties going to the
    row smallest in the other columns in output order.

    With ``by_time`` each task gets the trips of a range of pickup times, so
    that a table partitioned by pickup date can be written without moving them
    again.  Trips whose key is in ``held``, a table with the key's columns, are
    left out.
    """
    keyed = unioned.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    tie_break = [c for c in CLEANED_COLUMNS if c not in ("trip_id", "payment_type_description")] + list(extra)
    order = [F.col("dropoff_datetime").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in tie_break if c != "dropoff_datetime"
    ]
    if held is not None:
        # a held row comes first among those of its key, and goes in the end
        keyed = keyed.withColumn("_held", F.lit(False)).unionByName(
            held.select(*TRIP_KEY, F.lit(True).alias("_held")), allowMissingColumns=True
        )
        order = [F.col("_held").desc(), *order]
    if by_time:
        keyed = keyed.repartitionByRange("pickup_datetime", *(c for c in TRIP_KEY if c != "pickup_datetime"))
    # by the key itself, not its hash, so that filters on key columns reach the scans
    deduped = dedupe_keep_first(keyed, TRIP_KEY, order)
    if held is not None:
        deduped = deduped.where(~F.col("_held"))
    # the id is long and hardly compresses, so only trips that stay get one
    deduped = deduped.withColumn("trip_id", surrogate_key(*TRIP_KEY))
    return join_payment_description(deduped, payment_types).select(*CLEANED_COLUMNS, *extra)


def trip_fact(cleaned: DataFrame, zones: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The trip fact (27 columns, then ``extra``): cleaned trips with both zones and a duration."""
    out = join_both_zones(cleaned, zones, "pickup_location_id", "dropoff_location_id")
    out = out.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    )
    return out.select(*FACT_COLUMNS, *extra)


def _mean(c: str) -> Column:
    # Exact sum divided by the count of non-NULL values: the same double for
    # any summation order.
    return F.try_divide(F.sum(F.col(c)).cast("double"), F.count(F.col(c)))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, pickup month and service (14 columns).

    A NULL zone reads ``Unknown Zone`` before grouping, so location ids that
    share a name form one group.  Money is summed in decimal, exactly.
    """
    sums = [
        F.sum(c).alias(f"revenue_monthly_{'fare' if c == 'fare_amount' else c}")
        for c in GREEN_MONEY
    ]
    grouped = fact.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *sums,
        F.count("trip_id").alias("total_monthly_trips"),
        _mean("passenger_count").alias("avg_monthly_passenger_count"),
        _mean("trip_distance").alias("avg_monthly_trip_distance"),
    )
    return grouped.select(*REVENUE_COLUMNS)


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Distinct vendors of the fact, named by :data:`VENDOR_NAMES`."""
    return (
        fact.select("vendor_id")
        .distinct()
        .withColumn("vendor_name", code_to_label("vendor_id", VENDOR_NAMES))
    )


def best_zone_month(revenue: DataFrame, service_type: str, first_month: str, last_month: str) -> DataFrame:
    """The one zone-month row with the highest total revenue, returned whole.

    Ties go to the smallest zone name, then the earliest month.
    """
    return (
        revenue.where(
            (F.col("service_type") == service_type)
            & F.col("revenue_month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"))
        )
        .orderBy(
            F.col("revenue_monthly_total_amount").desc_nulls_last(),
            F.col("pickup_zone").asc_nulls_last(),
            F.col("revenue_month").asc_nulls_last(),
        )
        .limit(1)
    )


def trips_in_months(revenue: DataFrame, service_type: str, first_month: str, last_month: str) -> DataFrame:
    """Total trips of one service over an inclusive range of months."""
    return revenue.where(
        (F.col("service_type") == service_type)
        & F.col("revenue_month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"))
    ).agg(F.sum("total_monthly_trips").cast("bigint").alias("total_trips"))


def revenue_groups(fact: DataFrame) -> DataFrame:
    """Trips and revenue by pickup borough and zone, month and service, the smallest groups of the subtotal report."""
    return fact.groupBy(
        "pickup_borough", F.coalesce("pickup_zone", F.lit("Unknown Zone")).alias("pickup_zone"),
        month_start("pickup_datetime").cast("date").alias("revenue_month"), "service_type",
    ).agg(F.count("*").alias("trips"), F.sum("total_amount").alias("total_amount"))


def revenue_subtotals(groups: DataFrame) -> DataFrame:
    """The groups of :func:`revenue_groups` with all their subtotals and the grand total.

    ``place_level`` and ``all_months`` tell a subtotal from a group whose borough,
    zone or month is NULL; ``service_type`` is NULL for all services together.
    """
    places = [["pickup_borough", "pickup_zone"], ["pickup_borough"], []]
    sets = [[*place, *month, *service] for place in places for month in (["revenue_month"], []) for service in (["service_type"], [])]
    listed = ", ".join(f"({', '.join(names)})" for names in sets)
    # without any trip the grand total would still be a group
    return groups.sparkSession.sql(
        f"""
        SELECT CASE WHEN grouping(pickup_borough) = 1 THEN 'all' WHEN grouping(pickup_zone) = 1 THEN 'borough' ELSE 'zone' END AS place_level,
               pickup_borough, pickup_zone, grouping(revenue_month) = 1 AS all_months, revenue_month, service_type,
               sum(trips) AS trips, CAST(sum(total_amount) AS DECIMAL(28,3)) AS total_amount
        FROM {{groups}} GROUP BY GROUPING SETS ({listed}) HAVING sum(trips) > 0
        """,
        groups=groups,
    )
