"""Jobs over trips landed as pages of a JSON API."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import analytics as A
from ridelake.operators.tables import read_table, replace_table
from ridelake.plans.catalog import read_input
from ridelake.session import configure, new_workspace
from ridelake.sources.pages import PAGE_TRIP_COLUMNS, ingest_json_pages, loadable_pages, page_records, unreadable_pages

log = logging.getLogger("ridelake.pages")


def page_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows of the loadable pages, as one lazy plan (not written)."""
    return ingest_json_pages(read_input(spark, root, "api_pages"))


def load_page_trips(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the page-trip table with this run's rows and return it.

    Pages that cannot be parsed are listed in a table beside it, whose name ends in ``_unreadable``.
    """
    configure(spark)
    target = target or new_workspace(spark, "pages") + "/page_trips"
    loadable = loadable_pages(read_input(spark, root, "api_pages"))
    replace_table(page_records(loadable), target)
    replace_table(unreadable_pages(loadable), f"{target}_unreadable")
    for page in read_table(spark, f"{target}_unreadable").limit(20).collect():
        log.warning("page %s of feed %s cannot be parsed and was set aside", page["page_number"], page["feed"])
    return read_table(spark, target).select(*PAGE_TRIP_COLUMNS)


def page_trip_date_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last pickup date among the page trips."""
    return A.date_span(page_trips(spark, root), "pickup_datetime")


def page_trip_card_share(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of page trips paid by credit card."""
    return A.share_of_trips(page_trips(spark, root), "payment_type", "credit")


def page_trip_tip_total(spark: SparkSession, root: str) -> DataFrame:
    """Total tips over the page trips."""
    return A.money_total(page_trips(spark, root), "tip_amount", "total_tips")


# ------------------------------------------------------------ reference SQL

PAGE_TRIPS_SQL = """
WITH meta AS (
  SELECT feed, page_number,
         coalesce(json_array_length(TRY_CAST(body AS JSON)), 0) <= 0 AS is_empty
  FROM api_pages
), nums AS (
  SELECT DISTINCT feed, page_number FROM api_pages
), cand AS (
  SELECT feed, page_number + 1 AS page_number FROM nums
  UNION ALL SELECT feed, 1 FROM nums
), missing AS (
  SELECT c.feed, c.page_number FROM cand c
  WHERE NOT EXISTS (SELECT 1 FROM nums n WHERE n.feed = c.feed AND n.page_number = c.page_number)
), stops AS (
  SELECT feed, MIN(page_number) AS stop_at FROM (
    SELECT feed, page_number FROM missing
    UNION ALL SELECT feed, page_number FROM meta WHERE is_empty) s
  GROUP BY feed
), loaded AS (
  SELECT p.feed, p.page_number, p.body FROM api_pages p LEFT JOIN stops s ON p.feed = s.feed
  WHERE p.page_number >= 1 AND (s.stop_at IS NULL OR p.page_number < s.stop_at)
), recs AS (
  SELECT feed, page_number, unnest(from_json(body,
    '[{"pickup_datetime":"VARCHAR","dropoff_datetime":"VARCHAR","PULocationID":"BIGINT",
       "DOLocationID":"BIGINT","passenger_count":"BIGINT","trip_distance":"DOUBLE",
       "payment_type":"VARCHAR","fare_amount":"DOUBLE","tip_amount":"DOUBLE",
       "total_amount":"DOUBLE"}]')) AS r
  FROM loaded
)
SELECT feed, CAST(page_number AS INTEGER) AS page_number,
       CAST(timezone('UTC', TRY_CAST(r.pickup_datetime AS TIMESTAMPTZ)) AS TIMESTAMP) AS pickup_datetime,
       CAST(timezone('UTC', TRY_CAST(r.dropoff_datetime AS TIMESTAMPTZ)) AS TIMESTAMP) AS dropoff_datetime,
       r.PULocationID, r.DOLocationID, r.passenger_count, r.trip_distance, r.payment_type,
       r.fare_amount, r.tip_amount, r.total_amount
FROM recs
"""

PAGE_TRIP_DATE_SPAN_SQL = f"""
SELECT MIN(CAST(pickup_datetime AS DATE)) AS first_date, MAX(CAST(pickup_datetime AS DATE)) AS last_date
FROM ({PAGE_TRIPS_SQL}) t
"""

PAGE_TRIP_CARD_SHARE_SQL = f"""
SELECT CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE lower(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g')) = 'credit')
                 / COUNT(*) END AS pct
FROM ({PAGE_TRIPS_SQL}) t
"""

PAGE_TRIP_TIP_TOTAL_SQL = f"SELECT SUM(tip_amount) AS total_tips FROM ({PAGE_TRIPS_SQL}) t"
