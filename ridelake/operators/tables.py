"""Load strategies for Parquet tables: replace, append, merge, high-water,
time-window replace and delete-insert.

Plain Parquet has no ``MERGE``; partial rewrites are done per partition.
Merges write the batch once, list the partitions it
touches and read only those partitions of the table.  Merges, window replaces
and delete-inserts first write the complete new partitions into a folder of
the table that readers skip, then replace the old ones from there.  A load
that stops in between loses nothing: the next load of the table finishes the
replacement before it does anything else.  Until then readers may miss rows,
since plain files give no atomic switch.  One writer per table is assumed.
A table that does not exist yet is written directly, and one without rows
keeps its columns in an empty file.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ridelake.functions import wall_clock
from ridelake.session import new_workspace

HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Folder of a table with complete new partitions on their way in; Spark's readers skip names that start with ``_``.
REWRITES = "_rewrites"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a Parquet table; ``merge_schema`` unions the columns of all files."""
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), gathered: bool = False) -> None:
    """Full refresh: the table becomes exactly ``df``.

    Rows are first brought together by partition, unless they are ``gathered``:
    the rows of one partition already sit in few tasks.
    """
    if partition_by and not gathered:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    _keep_columns(df, path, partition_by)


def _keep_columns(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Give a partitioned table without any partition an empty file, so that it can be read."""
    if partition_by and not partition_dirs(df.sparkSession, path, partition_by[0]):
        folder = "/".join([path, *(_partition_dir(c, None) for c in partition_by)])
        df.limit(0).drop(*partition_by).write.mode("overwrite").parquet(folder)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), gathered: bool = False) -> None:
    """Add ``df``'s rows; running it twice adds them twice.  ``gathered`` as in :func:`replace_table`."""
    finish_rewrites(df.sparkSession, path)
    if partition_by and not gathered:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    _keep_columns(df, path, partition_by)


def append_new_columns(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows that may carry columns the table lacks.

    Files keep their own schema; reading with ``read_table(...,
    merge_schema=True)`` shows the union of columns, older rows reading NULL
    in new ones.  No column is dropped or retyped.
    """
    append_table(df, path, partition_by)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    except Exception:
        pass


def _partition_dir(column: str, value: object) -> str:
    if value is None:
        return f"{column}={HIVE_NULL_PARTITION}"
    return f"{column}={value.isoformat() if isinstance(value, (date, datetime)) else value}"


def in_partitions(column: str, values: Sequence[object]) -> F.Column:
    """Whether ``column`` is one of ``values``, which may hold None for NULL."""
    non_null = [v for v in values if v is not None]
    cond = F.col(column).isin(non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def overwrite_partitions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    partition_col: str,
    touched: Sequence[object] = (),
) -> None:
    """Make every partition of ``rows``, and every one in ``touched``, hold exactly ``rows``' rows of it.

    ``rows`` may read from the table itself: they are written out before the
    table is changed.
    """
    existing = partition_dirs(spark, path, partition_col)
    if not existing:
        # A new table: nothing to preserve, so the rows go straight in.
        replace_table(rows, path, [partition_col])
        return
    prepared = f"{path}/{REWRITES}/{uuid.uuid4().hex}"
    # Rebalancing by partition keeps one date's rows in few files, and lets
    # adaptive execution split a date that holds a large share of the rows.
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(f"{prepared}/filled")
    filled = partition_dirs(spark, f"{prepared}/filled", partition_col)
    for name in sorted({_partition_dir(partition_col, value) for value in touched}):
        if name in existing and name not in filled:
            rows.limit(0).drop(partition_col).write.parquet(f"{prepared}/emptied/{name}")
    _mark(spark, f"{prepared}/ready")
    _put_in_place(spark, prepared, path, partition_col)
    _delete_own(spark, prepared)


def _put_in_place(spark: SparkSession, prepared: str, path: str, partition_col: str) -> None:
    """Replace partitions of the table by the prepared ones; doing it again changes nothing."""
    filled = partition_dirs(spark, f"{prepared}/filled", partition_col)
    if filled:
        # Read as text, partition values keep the spelling of their folders.
        schema = spark.read.parquet(next(iter(filled.values()))).schema.add(partition_col, "string")
        (
            spark.read.schema(schema).parquet(f"{prepared}/filled")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
    for name, folder in partition_dirs(spark, f"{prepared}/emptied", partition_col).items():
        spark.read.parquet(folder).write.mode("overwrite").parquet(f"{path}/{name}")


def finish_rewrites(spark: SparkSession, path: str) -> None:
    """Finish the partition replacement of an earlier load that stopped in the middle of it.

    Every load calls this before it reads or changes the table.  What the
    earlier load prepared stays on disk, marked as done.
    """
    fs, root = _hadoop_fs(spark, f"{path}/{REWRITES}")
    if not fs.exists(root):
        return
    for status in fs.listStatus(root):
        prepared = status.getPath().toString()
        names = {f.getPath().getName() for f in fs.listStatus(status.getPath())}
        if "ready" not in names or "done" in names:
            continue
        folders = [*partition_dirs(spark, f"{prepared}/filled"), *partition_dirs(spark, f"{prepared}/emptied")]
        if folders:
            _put_in_place(spark, prepared, path, folders[0].split("=", 1)[0])
        _mark(spark, f"{prepared}/done")


def _mark(spark: SparkSession, path: str) -> None:
    fs, marker = _hadoop_fs(spark, path)
    fs.create(marker).close()


def _as_partition_of(old: DataFrame, new: DataFrame, partition_col: str) -> DataFrame:
    """``old`` with its partition column typed as in ``new``; a table without rows gives no hint of the type."""
    return old.withColumn(partition_col, F.col(partition_col).cast(new.schema[partition_col].dataType))


def _partition_values(df: DataFrame, partition_col: str) -> list[object]:
    # Distinct partition values of a batch: bounded by the number of
    # partitions it touches, never by its row count.
    return [r[0] for r in df.select(partition_col).distinct().collect()]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def partition_dirs(spark: SparkSession, path: str, partition_col: str = "") -> dict[str, str]:
    """Partition folder names (``col=value``) of a table, of any column unless one is given, mapped to their full paths.

    A listing of the table's top folder: metadata only, no Spark job.
    """
    fs, root = _hadoop_fs(spark, path)
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and "=" in name and partition_col in ("", name.split("=", 1)[0]):
            out[name] = status.getPath().toString()
    return out


def merge_upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    reject_duplicate_keys: bool = True,
    gathered: bool = False,
) -> None:
    """Replace target rows whose key is in ``batch`` and insert the rest.

    The partition column must be a function of the key, so a key's old row
    lives in the partition its new row goes to.  The batch is computed once,
    into the folder of partitions on their way in; the partitions it touches are
    found by listing that folder, and only their old rows are read (their file
    schemas alone are merged).  The old rows that stay are added there, and
    exactly those partitions are then replaced; every one of them receives batch
    rows, so none is emptied.
    Columns new in ``batch`` are added to the table; older rows read them as
    NULL.  A batch that repeats a key is rejected before anything is written.
    ``gathered`` as in :func:`replace_table`.
    """
    finish_rewrites(spark, path)
    existing = partition_dirs(spark, path, partition_col)
    if not reject_duplicate_keys and not existing:
        # A new table and a batch trusted to be unique: write it straight in.
        replace_table(batch, path, [partition_col], gathered)
        return
    prepared = f"{path}/{REWRITES}/{uuid.uuid4().hex}"
    filled, ready = f"{prepared}/filled", False
    try:
        rows = batch if gathered else batch.hint("rebalance", partition_col)
        rows.write.partitionBy(partition_col).parquet(filled)
        touched = partition_dirs(spark, filled, partition_col)
        if not touched and existing:
            return
        staged = spark.read.schema(batch.schema).parquet(filled)
        if reject_duplicate_keys:
            repeated = staged.groupBy(*keys).count().where("count > 1").limit(1).count()
            if repeated:
                raise ValueError(f"batch repeats a key of {list(keys)}; nothing was written")
        shared = [name for name in touched if name in existing]
        if not shared:
            # Only new partitions: no old row is at stake.
            append_table(staged, path, [partition_col], gathered=True)
            return
        old = spark.read.option("basePath", path).option("mergeSchema", "true").parquet(*(existing[name] for name in shared))
        replacing = spark.read.schema(batch.schema).option("basePath", filled).parquet(*(touched[name] for name in shared))
        kept = _as_partition_of(old, staged, partition_col).join(replacing.select(*keys).distinct(), list(keys), "left_anti")
        whole = kept.unionByName(staged, allowMissingColumns=True)
        if {(f.name, f.dataType) for f in whole.schema} != {(f.name, f.dataType) for f in staged.schema}:
            # The batch lacks a column of the table or has a narrower type: its rows are written again with all columns.
            overwrite_partitions(spark, whole, path, partition_col)
            return
        kept = kept.unionByName(staged.limit(0), allowMissingColumns=True)
        kept.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(filled)
        _mark(spark, f"{prepared}/ready")
        ready = True
        _put_in_place(spark, prepared, path, partition_col)
        ready = False
    finally:
        # once ready, a replacement that stopped halfway is left for the next load to finish
        if not ready:
            _delete_own(spark, prepared)


def high_water_mark(spark: SparkSession, path: str, ts_col: str, partition_col: str | None = None) -> object:
    """Largest ``ts_col`` in the table; None when the table is missing or empty.

    When the table is partitioned by the date of ``ts_col`` (``partition_col``),
    only the newest date partition is scanned: it is found by listing the
    table's folders, so the cost does not grow with the table.
    """
    finish_rewrites(spark, path)
    if partition_col:
        dirs = partition_dirs(spark, path, partition_col)
        dated = sorted(
            (name.split("=", 1)[1], full) for name, full in dirs.items() if not name.endswith(HIVE_NULL_PARTITION)
        )
        for _, full in reversed(dated):
            mark = spark.read.option("basePath", path).parquet(full).agg(F.max(ts_col)).first()[0]
            if mark is not None:
                return mark
        if dated:
            return None
    if not table_exists(spark, path):
        return None
    return read_table(spark, path).agg(F.max(ts_col)).first()[0]


def load_after_high_water(
    spark: SparkSession, rows: DataFrame, path: str, ts_col: str, partition_col: str | None = None
) -> DataFrame:
    """``rows`` strictly later than the table's largest ``ts_col``.

    A missing table, or one whose maximum is NULL, counts as a first run and
    takes every row.  Late rows are therefore never loaded.
    """
    mark = high_water_mark(spark, path, ts_col, partition_col)
    return rows if mark is None else rows.where(F.col(ts_col) > wall_clock(mark))


def days_in_window(start: datetime, end: datetime) -> list[date]:
    """Calendar dates that ``[start, end)`` touches."""
    last = (end - timedelta(microseconds=1)).date()
    out, d = [], start.date()
    while d <= last:
        out.append(d)
        d += timedelta(days=1)
    return out


def replace_time_interval(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    ts_col: str,
    start: datetime,
    end: datetime,
    partition_col: str,
) -> None:
    """Delete ``[start, end)`` from a date-partitioned table and insert ``rows`` of it.

    Rows of touched partitions outside the window are kept; a partition left
    empty is emptied.  Running the same load twice gives the same table.
    """
    finish_rewrites(spark, path)
    in_window = (F.col(ts_col) >= wall_clock(start)) & (F.col(ts_col) < wall_clock(end))
    new = rows.where(in_window)
    touched = days_in_window(start, end)
    if table_exists(spark, path):
        old = read_table(spark, path).where(in_partitions(partition_col, touched))
        old = _as_partition_of(old, rows, partition_col)
        new = old.where(~in_window | F.col(ts_col).isNull()).unionByName(new)
    overwrite_partitions(spark, new, path, partition_col, touched)


def delete_insert(
    spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str], partition_col: str
) -> None:
    """Delete target rows whose key occurs in ``batch``, then insert all of ``batch``.

    Keys may repeat on either side.  A key with a NULL part equals nothing, so
    such target rows stay and such batch rows are added.  ``partition_col``
    must be a function of the key.
    """
    finish_rewrites(spark, path)
    if not table_exists(spark, path):
        replace_table(batch, path, [partition_col])
        return
    touched = _partition_values(batch, partition_col)
    old = read_table(spark, path).where(in_partitions(partition_col, touched))
    kept = _as_partition_of(old, batch, partition_col).join(batch.select(*keys).distinct(), list(keys), "left_anti")
    overwrite_partitions(spark, kept.unionByName(batch), path, partition_col, touched)


def correct_rows(
    spark: SparkSession, rows: DataFrame, path: str, key: str, partition_col: str, touched: Sequence[object], within: F.Column
) -> DataFrame:
    """Make the table's rows that are ``within`` a condition, in the partitions ``touched``, exactly ``rows``.

    Returns ``(key, old, new)`` for every key gained, lost or held with another
    value; ``old`` and ``new`` are whole rows or NULL.  Only partitions with
    such a key are written.  Doing it again changes nothing and returns no rows.
    ``key`` is unique, and ``partition_col`` is a function of it.
    """
    finish_rewrites(spark, path)
    table = _as_partition_of(read_table(spark, path), rows, partition_col)
    whole = F.struct(*table.columns)
    old = table.where(in_partitions(partition_col, touched) & within).select(key, whole.alias("old"))
    differing = old.join(rows.select(key, whole.alias("new")), key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    # written out first, since the table they come from is about to change
    changes_path = new_workspace(spark, "changes")
    replace_table(differing, changes_path)
    changes = read_table(spark, changes_path)
    place = F.coalesce(F.col(f"new.{partition_col}"), F.col(f"old.{partition_col}")).alias(partition_col)
    changed = _partition_values(changes.select(place), partition_col)
    if changed:
        kept = table.where(in_partitions(partition_col, changed)).join(changes.select(key), key, "left_anti")
        overwrite_partitions(spark, kept.unionByName(changes.where("new IS NOT NULL").select("new.*")), path, partition_col, changed)
    return changes
