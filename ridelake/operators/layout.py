"""Physical layouts for trip tables: evenly sized files, date partitions ordered
by a clustering column, and files that each hold a small range of two columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_repartitioned(df: DataFrame, path: str, n: int = 4) -> None:
    """Rewrite ``df`` as exactly ``n`` Parquet files of near-equal size.

    Round-robin repartitioning spreads rows evenly whatever their keys, and
    it is deterministic under task retries because Spark sorts each input
    partition before distributing it.
    """
    df.repartition(n).write.mode("overwrite").parquet(path)


def file_sizes(written: DataFrame) -> DataFrame:
    """Files, rows and smallest and largest rows per file of a written dataset."""
    per_file = written.groupBy(F.col("_metadata.file_path").alias("_file")).count()
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("count").cast("bigint").alias("rows"),
        F.min("count").alias("min_file_rows"),
        F.max("count").alias("max_file_rows"),
    )


def write_partitioned_clustered(
    df: DataFrame,
    path: str,
    ts_col: str,
    cluster_by: Sequence[str],
    partition_name: str = "pickup_date",
) -> None:
    """Write one partition per calendar date of ``ts_col``, rows ordered by ``cluster_by`` in each file.

    The rebalance step groups each date's rows into few tasks (fewer, larger
    files) and lets adaptive execution split a date holding a large share of
    rows across several tasks instead of one.  Ordering within files lets
    readers skip row groups by ``cluster_by`` statistics.
    """
    dated = df.withColumn(partition_name, F.to_date(F.col(ts_col)))
    (
        dated.hint("rebalance", partition_name)
        .sortWithinPartitions(partition_name, *cluster_by)
        .write.mode("overwrite")
        .partitionBy(partition_name)
        .parquet(path)
    )


def rows_per_partition(written: DataFrame, partition_name: str) -> DataFrame:
    """Rows per partition value of a written, partitioned dataset."""
    return written.groupBy(partition_name).agg(F.count(F.lit(1)).alias("rows"))


def interleaved_bits(first: str, second: str, bits: int = 31) -> Column:
    """A number whose bits come in turn from two integer columns, so that close pairs of values get close numbers."""
    def spread(column: str, offset: int) -> list[Column]:
        value = F.coalesce(F.col(column), F.lit(0)).cast("long")
        return [F.shiftleft(F.shiftright(value, bit).bitwiseAND(F.lit(1)), 2 * bit + offset) for bit in range(bits)]

    return sum(spread(first, 1) + spread(second, 0), F.lit(0).cast("long"))


def write_by_two_columns(df: DataFrame, path: str, first: str, second: str, spread_by: str, file_rows: int = 1_000_000, page_rows: int = 2_000) -> None:
    """Write ``df`` so that a filter on either of two integer columns reads a small part of the table.

    Rows are ordered along a curve through both columns.  Each file, and each
    page in it, then covers a small range of both, and readers skip those whose
    statistics rule a value out.  Rows of one pair of values are dealt by
    ``spread_by``, so a frequent pair does not end up in one task.
    """
    order = ["_curve", first, second, spread_by]
    (
        df.withColumn("_curve", interleaved_bits(first, second))
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("_curve")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", file_rows).option("parquet.page.row.count.limit", page_rows)
        .parquet(path)
    )
