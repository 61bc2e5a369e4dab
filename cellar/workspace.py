"""Where jobs keep the tables, models and checkpoints they write.

The session names the folder in ``spark.cellar.dir``; without that setting it is the one in
``spark.checkpoint.dir``, else a folder in the warehouse. All of these are shared by the machines of a
cluster and outlive the application, so a later one finds the runs and models of an earlier one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job output, the same for every application with the same settings."""
    for setting in ("spark.cellar.dir", "spark.checkpoint.dir"):
        if folder := spark.conf.get(setting, None):
            return folder.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cellar"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(name: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def table_path(folder: str, table: str) -> str:
    """Path of a stored table inside a data folder."""
    return os.path.join(folder, f"{table}.parquet")


DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files when they end, not when the driver next collects garbage."""
    before = spark.conf.get(DELETE_SHUFFLES)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for intermediate results that a job reads several times, so the input is scanned and
    aggregated once; a lost executor re-reads the checkpoint instead of recomputing the lineage.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{work_dir(df.sparkSession)}/checkpoints")
    with _shuffles_deleted(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a query keeps the setting that it was made with


def stored(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh path in the work folder, compressed, and read it back.

    Takes a fraction of the room of a checkpoint. Spark knows the size of a stored table, so a join
    broadcasts it if it is small, and only then.

    Tasks that write or read the table hold a hundred rows or more at a time. Where rows take megabytes
    each, ``rows_at_once`` bounds their number.
    """
    path = fresh_path(df.sparkSession, name)
    options = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    with _shuffles_deleted(df.sparkSession):
        df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that the caller wrote in the same run and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
