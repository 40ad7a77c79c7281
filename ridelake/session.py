"""Session settings shared by every job, and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Trip times are wall-clock times without zone, so the session runs in UTC:
    casting them to zoned timestamps (needed for watermarks and epoch
    arithmetic) then keeps the wall-clock value.  Adaptive execution lets
    Spark coalesce small shuffles and split skewed join partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write tables or checkpoint lineage put their output below it, so
    every executor sees the same files.  Only a local-mode session, where the
    one machine's disk is shared by definition, gets a fresh folder when the
    setting is missing; on a cluster a missing setting is an error.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return f"{shared_folder(spark)}/ridelake/{name}-{uuid.uuid4().hex[:12]}"
