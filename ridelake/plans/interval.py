"""The interval job: ingest a date window's monthly files, stage the window,
report it per day, and check each stage.

Tables, all below one base folder and partitioned by date so a window
rewrites only its own dates:

* ``ingestion_trips`` -- appended on every run (a rerun appends again);
* ``staging_trips``   -- the window ``[start, end)`` replaced on every run;
* ``trips_report``    -- the window's dates replaced on every run.

Windows of the report must be whole days, since it is keyed by date.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import wall_clock
from ridelake.operators import quality as Q
from ridelake.operators.lookups import join_payment_name
from ridelake.operators.staging import INGESTED_COLUMNS
from ridelake.operators.warehouse import dedupe_keep_first
from ridelake.operators.tables import (
    append_table,
    days_in_window,
    read_table,
    replace_time_interval,
    table_exists,
)
from ridelake.session import configure
from ridelake.sources.monthly import MONTHLY_FILE, ingest_month_range

log = logging.getLogger("ridelake.interval")

STAGED_COLUMNS = [*INGESTED_COLUMNS, "payment_type_name"]
REPORT_COLUMNS = ["taxi_type", "trip_date", "trip_count", "total_fare"]

# Custom staging check: (pickup, dropoff) pairs that occur more than once.
REPEATED_TRIP_TIMES_SQL = """
SELECT pickup_datetime, dropoff_datetime FROM {this}
GROUP BY pickup_datetime, dropoff_datetime HAVING COUNT(*) > 1
"""

STAGING_CHECKS = [
    Q.not_null("staging", "pickup_datetime"),
    Q.not_null("staging", "dropoff_datetime"),
    Q.non_negative("staging", "fare_amount"),
    Q.non_negative("staging", "passenger_count"),
    Q.custom_sql("staging", "no_duplicate_trip_times", "pickup_datetime,dropoff_datetime", REPEATED_TRIP_TIMES_SQL),
]
REPORT_CHECKS = [
    Q.non_negative("report", "trip_count"),
    Q.non_negative("report", "total_fare"),
]


@dataclass(frozen=True)
class IntervalTables:
    """Locations of the interval job's three tables."""

    base: str

    @property
    def ingestion(self) -> str:
        return f"{self.base}/ingestion_trips"

    @property
    def staging(self) -> str:
        return f"{self.base}/staging_trips"

    @property
    def report(self) -> str:
        return f"{self.base}/trips_report"


def _window(df: DataFrame, ts_col: str, start: datetime, end: datetime, date_col: str) -> DataFrame:
    # The date predicate prunes partitions; the time predicate selects rows.
    dates = days_in_window(start, end)
    return df.where(
        F.col(date_col).isin(dates) & (F.col(ts_col) >= wall_clock(start)) & (F.col(ts_col) < wall_clock(end))
    )


def read_ingested(spark: SparkSession, tables: IntervalTables) -> DataFrame:
    # a table without rows has no folder that tells the type of its partition column
    return read_table(spark, tables.ingestion).withColumn("pickup_date", F.col("pickup_date").cast("date"))


def read_staged(spark: SparkSession, tables: IntervalTables) -> DataFrame:
    return read_table(spark, tables.staging).select(*STAGED_COLUMNS)


def read_report(spark: SparkSession, tables: IntervalTables) -> DataFrame:
    return read_table(spark, tables.report).withColumn("trip_date", F.col("trip_date").cast("date")).select(*REPORT_COLUMNS)


def ingest(spark: SparkSession, files_root: str, tables: IntervalTables, start: datetime, end: datetime,
           taxi_types: Sequence[str], file_pattern: str = MONTHLY_FILE, extracted_at: datetime | None = None):
    """Append the window's monthly files to the ingestion table."""
    result = ingest_month_range(spark, files_root, start, end, taxi_types, extracted_at, file_pattern)
    rows = result.rows.withColumn("pickup_date", F.to_date("pickup_datetime"))
    append_table(rows, tables.ingestion, ["pickup_date"])
    return result


def staged_rows(ingested: DataFrame, payment_names: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Ingested rows with pickups in ``[start, end)`` and their payment name.

    Nothing is deduplicated and negative fares stay; the checks report them.
    """
    window = _window(ingested, "pickup_datetime", start, end, "pickup_date")
    return join_payment_name(window, payment_names).select(*STAGED_COLUMNS, "pickup_date")


def stage(spark: SparkSession, tables: IntervalTables, payment_names: DataFrame, start: datetime, end: datetime,
          dedupe_keys: Sequence[str] | None = None) -> Q.CheckReport:
    """Replace the window in the staging table, then check the rows of the window.

    Staging keeps repeats by default (the checks report them); with
    ``dedupe_keys`` one row per key is kept, the earliest extracted first.
    """
    rows = staged_rows(read_ingested(spark, tables), payment_names, start, end)
    if dedupe_keys:
        order = [F.col("extracted_at").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in STAGED_COLUMNS if c not in dedupe_keys]
        rows = dedupe_keep_first(rows, list(dedupe_keys), order)
    replace_time_interval(spark, rows, tables.staging, "pickup_datetime", start, end, "pickup_date")
    replaced = _window(read_table(spark, tables.staging), "pickup_datetime", start, end, "pickup_date")
    return Q.run_checks(spark, {"staging": replaced.select(*STAGED_COLUMNS)}, STAGING_CHECKS)


def daily_rows(staged: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Trip count and fare total per feed and pickup date within ``[start, end)``."""
    window = staged.where((F.col("pickup_datetime") >= wall_clock(start)) & (F.col("pickup_datetime") < wall_clock(end)))
    return window.groupBy("taxi_type", F.to_date("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.col("fare_amount").cast("double")).alias("total_fare"),
    )


def report(spark: SparkSession, staged: DataFrame, tables: IntervalTables, start: datetime, end: datetime) -> Q.CheckReport:
    """Replace the window's dates in the report table, then check them."""
    rows = daily_rows(staged, start, end)
    replace_time_interval(spark, rows, tables.report, "trip_date", start, end, "trip_date")
    replaced = read_report(spark, tables).where(F.col("trip_date").isin(days_in_window(start, end)))
    return Q.run_checks(spark, {"report": replaced}, REPORT_CHECKS)


@dataclass
class IntervalRun:
    """Outcome of one interval run: per-stage checks, skipped files, status."""

    tables: IntervalTables
    checks: dict[str, Q.CheckReport] = field(default_factory=dict)
    skipped_files: list[tuple[str, str]] = field(default_factory=list)

    @property
    def status(self) -> str:
        return "success" if all(r.passed for r in self.checks.values()) else "failed"

    def check_rows(self, spark: SparkSession) -> DataFrame:
        """One row per check: stage, check name, column, failures, passed."""
        data = [
            (stage, r["check_name"], r["column_name"], r["failures"], r["passed"])
            for stage, rep in self.checks.items()
            for r in rep.rows
        ]
        return spark.createDataFrame(
            data, "stage string, check_name string, column_name string, failures bigint, passed boolean"
        )


def run_interval(
    spark: SparkSession,
    files_root: str,
    payment_names: DataFrame,
    tables: IntervalTables,
    start: datetime,
    end: datetime,
    taxi_types: Sequence[str] = ("yellow", "green"),
    file_pattern: str = MONTHLY_FILE,
    dedupe_keys: Sequence[str] | None = None,
) -> IntervalRun:
    """One dated run: ingest, stage, report, with each stage's checks after it.

    A failing check marks the run failed but later stages still run, so the
    report is always built.
    """
    configure(spark)
    run = IntervalRun(tables=tables)
    result = ingest(spark, files_root, tables, start, end, taxi_types, file_pattern)
    run.skipped_files = result.skipped_files
    run.checks["staging"] = stage(spark, tables, payment_names, start, end, dedupe_keys)
    run.checks["report"] = report(spark, read_staged(spark, tables), tables, start, end)
    for stage_name, rep in run.checks.items():
        for r in rep.rows:
            if not r["passed"]:
                log.warning("interval %s..%s %s check %s(%s) failed: %s", start, end, stage_name, r["check_name"], r["column_name"], r["failures"])
    log.info("interval %s..%s finished: %s", start, end, run.status)
    return run


def monthly_backfill(
    spark: SparkSession,
    files_root: str,
    payment_names: DataFrame,
    tables: IntervalTables,
    first_month: datetime,
    months: int,
    taxi_types: Sequence[str] = ("yellow", "green"),
    file_pattern: str = MONTHLY_FILE,
) -> list[IntervalRun]:
    """Run the interval job month by month, in order, each run on its own month."""
    runs = []
    start = first_month
    for _ in range(months):
        end = datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
        runs.append(run_interval(spark, files_root, payment_names, tables, start, end, taxi_types, file_pattern))
        start = end
    return runs


def tables_exist(spark: SparkSession, tables: IntervalTables) -> bool:
    return table_exists(spark, tables.report)
