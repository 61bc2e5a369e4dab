"""Streaming ingest of invoice lines and streaming scoring of wine samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellar.operators.clean import clean_transactions
from cellar.operators.models import Model, score

# Landed invoice lines: every business column as text, plus where and when the line landed.
LANDING_SCHEMA = T.StructType(
    [
        *[
            T.StructField(c, T.StringType(), True)
            for c in [
                "InvoiceNo",
                "StockCode",
                "Description",
                "Quantity",
                "InvoiceDate",
                "UnitPrice",
                "CustomerID",
                "Country",
                "source_file",
            ]
        ],
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)


# Marks a folder whose batch is written completely.
COMPLETE = "_complete"


def _move(store, source, target) -> None:
    if not store.rename(source, target):
        raise OSError(f"{source} could not be moved to {target}")


def append_once(batch: DataFrame, number: int, table_path: str, staging: str) -> None:
    """Append a micro-batch to a Parquet table, however often it is tried.

    The batch is written to a folder of its own under ``staging``, which is marked once it is complete.
    Then its files are moved into the table. A repeated call finds the marked folder and moves what is
    still there, so it never writes a second copy. Folders of interrupted writes are left unmarked.
    """
    spark = batch.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    attempts, table = path(f"{staging.rstrip('/')}/{number}"), path(table_path)
    store = attempts.getFileSystem(spark._jsc.hadoopConfiguration())
    tried = [status.getPath() for status in store.listStatus(attempts)] if store.exists(attempts) else []
    complete = [attempt for attempt in tried if store.exists(path(attempt, COMPLETE))]
    if not complete:
        complete = [path(attempts, uuid.uuid4().hex)]
        batch.write.parquet(complete[0].toString())
        store.create(path(complete[0], COMPLETE)).close()
    store.mkdirs(table)
    for status in store.listStatus(complete[0]):
        name = status.getPath().getName()
        if name.startswith("part-") and not store.exists(path(table, name)):
            _move(store, status.getPath(), path(table, name))


def _sink(
    stream: DataFrame, change: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str, once: bool
) -> StreamingQuery:
    """Change every micro-batch and append it once to a plain Parquet table, so rows published before stay readable."""

    def append(batch: DataFrame, number: int) -> None:
        append_once(change(batch), number, table_path, f"{checkpoint.rstrip('/')}-staged")

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _source(spark: SparkSession, landing: str, schema: T.StructType, fmt: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def ingest_invoices(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    schema: T.StructType = LANDING_SCHEMA,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Cleanse invoice files as they land and append the sales lines to the table at ``table_path``.

    Files are taken in landing order; late lines are appended when they land, nothing is dropped
    for lateness. With ``once`` the query processes everything landed so far and stops; without it
    the query keeps running. The table may hold published rows already; they stay.
    """
    lines = _source(spark, landing, schema, fmt, files_per_batch)
    return _sink(lines, clean_transactions, table_path, checkpoint, once)


def score_arrivals(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    model: Model,
    features: Sequence[str],
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Score samples as they arrive with one fixed model and append them with their prediction."""
    arrivals = _source(spark, landing, schema, fmt, files_per_batch)
    return _sink(arrivals, lambda batch: score(batch, model, features), table_path, checkpoint, once)
