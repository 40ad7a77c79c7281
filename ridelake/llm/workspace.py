"""Intermediate tables of one run, kept in the folder that all executors share."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

import ridelake

from ridelake.session import configure, new_workspace


def send_package(spark: SparkSession) -> None:
    """Give this package to the session's Python workers, which need not have it installed."""
    archive = f"{ridelake.__name__}-workers.zip"
    if any(name.endswith(archive) for name in spark.sparkContext.listFiles):
        return
    source = os.path.dirname(ridelake.__file__)
    path = os.path.join(tempfile.mkdtemp(), archive)
    with zipfile.ZipFile(path, "w") as out:
        for folder, _, files in os.walk(source):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    out.write(full, os.path.relpath(full, os.path.dirname(source)))
    spark.sparkContext.addPyFile(path)


class Workspace:
    """Writes intermediate results below the shared folder and reads them back.

    A written table cuts lineage and outlives the executor that computed it.
    ``drop`` removes a table that this workspace wrote, once nothing reads it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = configure(spark)
        send_package(spark)
        self.folder = new_workspace(spark, name)
        self._written: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self._written)}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._written[len(self._written)] = (saved, path)
        return saved

    def drop(self, *tables: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        for saved, path in self._written.values():
            if any(saved is t for t in tables):
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
