"""Ranks and quantiles of many groups at once, exact at any size.

Rows are partitioned by ranges of group and value. Adding up each partition gives the total before it,
from which the ranks inside a partition go on. So no task holds a group, however large it is, and equal
values should be counted first, so that a frequent value is one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.workspace import materialize


def running_totals(df: DataFrame, by: Sequence[str], order: str, sums: Sequence[str]) -> DataFrame:
    """``df`` with running and overall totals of each column in ``sums``, per group of ``by``.

    ``<name>_before`` adds up the rows of the group with a smaller ``order``, of which each group has
    every value once; ``<name>_all`` adds up the group. The rows are stored once, as their partitions
    must not change while they are added up.
    """
    by, places = list(by), F.spark_partition_id().alias("_part")
    rows = materialize(df.repartitionByRange(*by, order).select("*", places))
    parts = rows.groupBy(*by, "_part").agg(*[F.sum(c).alias(c) for c in sums])
    group = Window.partitionBy(*by)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *by,
        "_part",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums],
        *[F.sum(c).over(group).alias(f"{c}_all") for c in sums],
        F.lit(True).alias("_start"),
    )
    # The start of a partition is a row before its first one, which carries the total so far.
    both = rows.unionByName(starts, allowMissingColumns=True)
    part = Window.partitionBy(*by, "_part")
    so_far = part.orderBy(F.col("_start").desc_nulls_last(), order).rowsBetween(Window.unboundedPreceding, -1)
    totals = both.select(
        *df.columns,
        "_start",
        *[F.sum(c).over(so_far).alias(f"{c}_before") for c in sums],
        *[F.max(f"{c}_all").over(part).alias(f"{c}_all") for c in sums],
    )
    return totals.where(F.col("_start").isNull()).drop("_start")


def quantiles(ranked: DataFrame, by: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles (position (n-1)p) per group: by..., n, q0, q1 and so on.

    ``ranked`` has the columns value and cnt, the number of rows with that value, and their running totals.
    """
    n, before, upto = F.col("cnt_all"), F.col("cnt_before"), F.col("cnt_before") + F.col("cnt")

    def value_at(rank):
        return F.max(F.when((before <= rank) & (rank < upto), F.col("value")))

    found = [F.max(n).alias("n")]
    for i, p in enumerate(probs):
        place = (n - 1).cast("double") * F.lit(float(p))
        low = F.floor(place)
        found += [value_at(low).alias(f"low{i}"), value_at(F.least(low + 1, n - 1)).alias(f"high{i}")]
        found.append(F.max(place - low).alias(f"rest{i}"))
    values = [
        (F.col(f"low{i}") + (F.col(f"high{i}") - F.col(f"low{i}")) * F.col(f"rest{i}")).alias(f"q{i}") for i in range(len(probs))
    ]
    return ranked.groupBy(*by).agg(*found).select(*by, "n", *values)
