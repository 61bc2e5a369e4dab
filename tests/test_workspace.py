import os
import tempfile
import time
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellar.workspace import materialize, stored


def shuffle_files(spark) -> set[Path]:
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return {path for top in folder.split(",") for path in Path(top).glob("**/blockmgr-*/*/shuffle_*.data")}


def test_intermediate_tables_leave_no_shuffle_files(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = shuffle_files(spark)
    counts.collect()
    assert shuffle_files(spark) - before
    before = shuffle_files(spark)
    tables = [stored(counts, "counts"), materialize(counts)]
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert all(table.agg(F.sum("count")).first()[0] == 1000 for table in tables)


def test_stored_tables_can_bound_the_rows_held_at_once(spark):
    def largest(df) -> int:
        groups = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in df.inputFiles()]
        return max(file.row_group(i).num_rows for file in groups for i in range(file.num_row_groups))

    rows = spark.range(0, 50, 1, 1)
    assert largest(stored(rows, "small-rows")) == 50
    large = stored(rows, "large-rows", rows_at_once=4)
    assert largest(large) == 4 and sorted(large.collect()) == rows.collect()
