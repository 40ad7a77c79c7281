"""Monthly trip files: choose the files a date window needs and ingest them whole."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.staging import INGESTED_COLUMNS, conform_trips
from ridelake.session import new_workspace

log = logging.getLogger("ridelake.monthly")

# Name of a feed's monthly file below the files root.
MONTHLY_FILE = "{taxi_type}_tripdata_{month:%Y-%m}.parquet"

INGESTED_SCHEMA = (
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, fare_amount double, "
    "payment_type bigint, passenger_count bigint, taxi_type string, extracted_at timestamp"
)


def months_in_window(start: datetime, end: datetime) -> list[date]:
    """First days of the months from ``start``'s month while the first day is before ``end``."""
    months, m = [], date(start.year, start.month, 1)
    while datetime(m.year, m.month, 1) < end:
        months.append(m)
        m = date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return months


@dataclass
class IngestResult:
    """Rows of one ingestion run and the files it read or skipped."""

    rows: DataFrame
    read_files: list[str] = field(default_factory=list)
    skipped_files: list[tuple[str, str]] = field(default_factory=list)


def ingest_month_range(
    spark: SparkSession,
    files_root: str,
    start: datetime,
    end: datetime,
    taxi_types: Sequence[str],
    extracted_at: datetime | None = None,
    file_pattern: str = MONTHLY_FILE,
) -> IngestResult:
    """Conformed rows of every monthly file the window ``[start, end)`` needs.

    Whole files are read: rows whose pickup lies outside the window are kept
    here and filtered by staging.  Each file is conformed on its own, so files
    whose column types drift still line up, and written to a folder of this run.
    One that cannot be written to its end, because it is missing, lacks a needed
    column or holds damaged data, is skipped and reported, and the others load.
    """
    extracted_at = extracted_at or datetime.now(timezone.utc)
    landed = new_workspace(spark, "monthly-files")
    wanted = [
        (taxi_type, f"{files_root.rstrip('/')}/{file_pattern.format(taxi_type=taxi_type, month=month)}")
        for taxi_type in taxi_types for month in months_in_window(start, end)
    ]

    def land(number: int) -> str | None:
        """Conform one file; the reason if that fails."""
        taxi_type, path = wanted[number]
        try:
            rows = conform_trips(spark.read.parquet(path), taxi_type, extracted_at)
            rows.select(*INGESTED_COLUMNS).write.parquet(f"{landed}/{number}")
        except (PySparkException, Py4JJavaError) as exc:
            # a damaged file surfaces as the plain Java error of the task that read it
            return str(getattr(exc, "java_exception", exc)).strip().splitlines()[0]
        return None

    with ThreadPoolExecutor(max_workers=8) as pool:
        reasons = list(pool.map(land, range(len(wanted))))
    result = IngestResult(rows=spark.createDataFrame([], INGESTED_SCHEMA))
    for (_, path), reason in zip(wanted, reasons):
        if reason is None:
            result.read_files.append(path)
        else:
            log.warning("skipping monthly file %s: %s", path, reason)
            result.skipped_files.append((path, reason))
    if result.read_files:
        folders = [f"{landed}/{number}" for number, reason in enumerate(reasons) if reason is None]
        result.rows = spark.read.schema(INGESTED_SCHEMA).parquet(*folders)
    return result
