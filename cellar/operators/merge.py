"""Keyed upsert into a stored table without a table-format package.

The target is a Parquet folder partitioned by a hash bucket of the key. A merge rewrites only the
buckets that the incoming rows touch: it reads their current rows, drops the keys being replaced,
adds the new rows, cuts the lineage with a checkpoint (the target cannot be read and overwritten in
one job), and overwrites just those partitions. Re-running the same rows leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.sources.tables import table_exists
from cellar.workspace import materialize

# Partition columns: how many buckets the table has, and the bucket of the row's key.
BUCKETS, BUCKET = "key_buckets", "key_bucket"


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values (a partial aggregate, so copies
    of a hot key collapse inside each task)."""
    cols = [c for c in df.columns if c != key]
    pick = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in cols]))
    return df.groupBy(key).agg(pick.alias("p")).select(key, *[F.col(f"p.{c}").alias(c) for c in cols])


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: str,
    order: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` by ``key`` and return the table.

    Unseen keys are inserted, known keys get the new row. With ``order``, the row with the greatest of
    these values wins among incoming and stored rows of a key, so an older batch that is run again
    leaves newer rows in place; on a tie the incoming row wins.

    ``buckets`` holds for a new table: the more there are, the less of the table a small merge rewrites. The
    number is stored with the table, and later merges keep to it.
    """
    exists = table_exists(spark, path)
    if exists and (stored := spark.read.parquet(path).select(BUCKETS).first()):
        buckets = stored[0]
    incoming = latest_per_key(updates, key, list(order) or [key])
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    incoming = materialize(incoming.withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, bucket))
    if not exists:
        incoming.repartition(BUCKET).write.partitionBy(BUCKETS, BUCKET).parquet(path)
        return spark.read.parquet(path)
    current = spark.read.parquet(path)
    touched = current.join(incoming.select(BUCKET).distinct(), BUCKET, "left_semi")
    if order:
        both = touched.withColumn("_new", F.lit(0)).unionByName(incoming.withColumn("_new", F.lit(1)))
        merged = latest_per_key(both, key, [*order, "_new"]).drop("_new")
    else:
        merged = touched.join(incoming.select(key), key, "left_anti").unionByName(incoming)
    (
        materialize(merged.select(*current.columns))
        .repartition(BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKETS, BUCKET)
        .parquet(path)
    )
    return spark.read.parquet(path)
