"""Named input tables under a root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import configure


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read input table ``name``; ``columns`` prunes the scan to those columns."""
    configure(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
