"""Stored tables: write, replace, read by path, register in the catalog, describe, query.

Tables are Parquet folders by default. ``format`` is passed through, so a session that carries a
table-format package (for example Delta Lake) can use it without code changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as a table at ``path``.

    The default mode refuses an existing path and leaves it untouched; ``mode="overwrite"`` replaces
    whatever lies there, of any schema. The write is one stage of tasks, no shuffle.
    """
    writer = df.write.format(format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read the table stored at ``path`` with its stored names and types."""
    return spark.read.format(format).load(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def register_table(spark: SparkSession, name: str, path: str, format: str = "parquet") -> DataFrame:
    """Register ``path`` as an external catalog table ``name`` and return the table read by name.

    No data is copied; dropping the name leaves the files. An existing name is an error.
    """
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name!r} already exists")
    spark.catalog.createTable(name, path=path, source=format)
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a catalog table in table order: col_name, data_type (Spark SQL name), ordinal."""
    schema = spark.table(name).schema
    rows = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)]
    out = T.StructType(
        [
            T.StructField("col_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("ordinal", T.IntegerType(), False),
        ]
    )
    return spark.createDataFrame(rows, out)


def table_properties(spark: SparkSession, name: str) -> DataFrame:
    """Provider, location and type of a catalog table, as ``DESCRIBE TABLE EXTENDED`` reports them."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {spark.catalog.getTable(name).name}")
    return described.where(described.col_name.isin("Provider", "Location", "Type")).select(
        described.col_name.alias("property"), described.data_type.alias("value")
    )


def run_sql(spark: SparkSession, text: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run caller-written SQL with named parameter markers (``:name``) bound from ``args``.

    Table names can be passed as arguments through ``IDENTIFIER(:name)``. Binding values as
    arguments instead of pasting them into the text keeps the query safe from injection.
    """
    return spark.sql(text, args=dict(args or {}))
