"""Streaming sinks: keyed upserts into Parquet tables, run to completion or continuously.

Every micro-batch is written idempotently, so a batch that is replayed after
a failure (Spark re-runs the last uncommitted batch on restart) replaces its
own rows instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.tables import merge_upsert, read_table, replace_table, table_exists

# Processing-time trigger of the continuously running jobs; each trigger
# commits offsets and state to the checkpoint.
CHECKPOINT_INTERVAL = "10 seconds"


def keyed_upsert(target: str, keys: Sequence[str], date_col: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch into ``target`` by ``keys``.

    The table is partitioned by the date of ``date_col`` (a key column), so a
    batch rewrites only the dates it touches.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times by the merge; keep it rather than
        # re-running the stateful aggregation for each read.
        rows = batch.withColumn("_date", F.to_date(F.col(date_col))).persist()
        try:
            if rows.isEmpty():
                return
            merge_upsert(batch.sparkSession, rows, target, list(keys), "_date", reject_duplicate_keys=False)
        finally:
            rows.unpersist()

    return upsert


def batch_overwrite(targets: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each derived frame under ``<target>/batch=<id>``.

    Writing by batch id makes a replayed batch overwrite its own output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        for target, derive in targets.items():
            derive(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def run_stream(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    until_drained: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into ``sink`` with its state and progress in ``checkpoint``.

    ``until_drained`` processes everything available and stops (and is
    waited for); otherwise the query runs on a 10-second trigger until
    stopped.  Restarting with the same checkpoint resumes where it stopped.
    """
    writer = stream.writeStream.foreachBatch(sink).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if until_drained:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=CHECKPOINT_INTERVAL).start()
    return query


def run_keyed_stream(
    stream: DataFrame,
    target: str,
    keys: Sequence[str],
    date_col: str,
    checkpoint: str,
    output_mode: str,
    until_drained: bool = True,
) -> StreamingQuery:
    """Run ``stream`` into a table kept by ``keys``; a drained log without rows leaves an empty table."""
    query = run_stream(stream, keyed_upsert(target, keys, date_col), checkpoint, output_mode, until_drained)
    spark = stream.sparkSession
    if until_drained and not table_exists(spark, target):
        empty = spark.createDataFrame([], stream.schema)
        replace_table(empty.withColumn("_date", F.to_date(date_col)), target, ["_date"])
    return query


def read_result(spark, target: str, columns: Sequence[str]) -> DataFrame:
    """A keyed result table read back with its own columns only."""
    return read_table(spark, target).select(*columns)
