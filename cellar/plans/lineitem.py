"""Profiling jobs over the shared order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.operators import profile
from cellar.workspace import table_path

# Numeric line columns profiled per return flag.
LINE_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of the numeric line columns per return flag (NULL flag its own group)."""
    lines = spark.read.parquet(table_path(folder, "lineitem"))
    return profile.box_stats(lines, LINE_MEASURES, ["l_returnflag"], exact=True)


LINEITEM_BOX_STATS_SQL = (
    "WITH l AS (SELECT l_returnflag, f.feature, f.value FROM lineitem, LATERAL (VALUES "
    + ", ".join(f"('{m}', CAST({m} AS DOUBLE))" for m in LINE_MEASURES)
    + ") AS f(feature, value) WHERE f.value IS NOT NULL AND NOT isnan(f.value)), "
    "s AS (SELECT feature, l_returnflag, count(*) AS n, quantile_cont(value, 0.25) AS q1, "
    "quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY feature, l_returnflag) "
    "SELECT s.feature, s.l_returnflag, s.n, s.q1, s.median, s.q3, "
    "min(l.value) FILTER (WHERE l.value >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_lo, "
    "max(l.value) FILTER (WHERE l.value <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_hi, "
    "count(*) FILTER (WHERE l.value < s.q1 - 1.5 * (s.q3 - s.q1) OR l.value > s.q3 + 1.5 * (s.q3 - s.q1)) AS n_outliers "
    "FROM s JOIN l ON s.feature = l.feature AND s.l_returnflag IS NOT DISTINCT FROM l.l_returnflag "
    "GROUP BY s.feature, s.l_returnflag, s.n, s.q1, s.median, s.q3"
)
