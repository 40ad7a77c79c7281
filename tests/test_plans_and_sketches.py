"""Physical plans prune and push down, and the sketches meet their error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelake.plans import adhoc
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_queries_read_only_their_columns(spark):
    root = data_dir("sf0.001")
    plan = _plan(adhoc.yellow_pickup_locations(spark, root))
    assert "ReadSchema: struct<PULocationID:bigint>" in plan
    plan = _plan(adhoc.yellow_trip_locations(spark, root))
    assert "ReadSchema: struct<PULocationID:bigint,DOLocationID:bigint>" in plan


def test_date_filters_reach_the_scan(spark):
    plan = _plan(adhoc.yellow_vendors_by_dropoff(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(tpep_dropoff_datetime), GreaterThanOrEqual(tpep_dropoff_datetime" in plan


def test_top_k_is_distributed(spark):
    assert "TakeOrderedAndProject" in _plan(adhoc.longest_green_trip(spark, data_dir("sf0.001")))


def test_route_estimates_within_five_percent(spark):
    root = data_dir("sf0.01")
    est = {r["source_file"]: r["routes"] for r in adhoc.yellow_routes_per_file(spark, root).collect()}
    yellow = spark.read.parquet(f"{root}/yellow_trips.parquet").where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
    exact = {r[0]: r[1] for r in yellow.groupBy("source_file").agg(F.count_distinct("PULocationID", "DOLocationID")).collect()}
    assert set(est) == set(exact)
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n, (f, est[f], n)


def test_fare_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    got = adhoc.fare_quantiles_per_feed(spark, root).collect()
    assert len(got) == 6
    for r in got:
        fares = spark.read.parquet(f"{root}/{r['feed']}_trips.parquet").where("fare_amount IS NOT NULL")
        total = fares.count()
        below = fares.where(F.col("fare_amount") < r["fare"]).count() / total
        at_or_below = fares.where(F.col("fare_amount") <= r["fare"]).count() / total
        assert below <= r["q"] + 0.01 and at_or_below >= r["q"] - 0.01


def test_page_bodies_are_not_shuffled(spark):
    from ridelake.plans import pages

    plan = _plan(pages.page_trips(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_monthly_revenue_plan_shape(spark):
    from ridelake.plans import warehouse

    plan = _plan(warehouse.monthly_revenue_rows(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") == 3
    assert "WindowGroupLimit" in plan and "partial_sum" in plan


def test_questions_about_green_trips_do_not_read_yellow_ones(spark):
    from ridelake.plans import warehouse

    for job in (warehouse.best_green_zone_month, warehouse.green_trips_in_april):
        assert "yellow_trips" not in _plan(job(spark, data_dir("sf0.001")))
