"""File scans: folder inventory, CSV and Parquet.

All readers take any Hadoop-compatible URI (local paths, ``file:``, object-store schemes), so the
same call reads a laptop folder or a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def list_files(
    spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True
) -> DataFrame:
    """One row per regular, non-empty file under ``folder``: path (full URI), length, modification_time.

    The listing is Spark's own file index, so directories and files whose name starts with ``.`` or
    ``_`` are left out, and it runs in parallel on large folders. Only the three metadata columns
    are selected, so no file content is read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder)
    if not recursive:
        inside = F.regexp_replace(F.regexp_replace("path", "^[a-z0-9]+:/*", "/"), "/[^/]*$", "")
        files = files.where(F.endswith(inside, F.lit("/" + folder.split(":")[-1].strip("/"))))
    return files.select(
        F.col("path"),
        F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").alias("modification_time"),
    ).where(F.col("length") > 0)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    header: bool = False,
    sep: str = ",",
    infer: bool = False,
    schema: T.StructType | str | None = None,
    recursive: bool = True,
    multiline: bool = False,
    **options: str,
) -> DataFrame:
    """Scan delimited text files.

    Without a header the columns are ``_c0.._cN`` and a header line is read as data. Without
    inference every column is text. An explicit ``schema`` names and types the columns and skips
    both the header lookup and the inference pass. Empty fields read as NULL; values keep their
    white space. ``recursive`` reads nested folders without turning folder names into columns.
    """
    reader = (
        spark.read.option("header", str(header).lower())
        .option("sep", sep)
        .option("inferSchema", str(infer and schema is None).lower())
        .option("recursiveFileLookup", str(recursive).lower())
        .option("multiLine", str(multiline).lower())
        .option("mode", "PERMISSIVE")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan Parquet files or folders with the schema stored in the files."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def all_text_schema(names: list[str]) -> T.StructType:
    """A schema that reads every named column as text."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])
