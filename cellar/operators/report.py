"""Counts, revenue roll-ups, top-k and ordered previews.

Aggregations are hash aggregates with a partial (map-side) step, so a hot key - such as the guest
customer that collects every anonymous sale - is summed inside each task before the shuffle and
costs one row per task, not one row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, predicate: Column | None = None, name: str = "n") -> DataFrame:
    """One row with the number of rows (optionally those matching ``predicate``)."""
    if predicate is not None:
        df = df.where(predicate)
    return df.agg(F.count(F.lit(1)).alias(name))


def revenue_by(
    df: DataFrame,
    key: str,
    value: str = "total",
    out: str = "total_sum",
    with_lines: bool = False,
) -> DataFrame:
    """Sum of non-NULL ``value`` per distinct ``key`` (NULL keys form a group), optionally with a line count."""
    aggs = [F.sum(value).alias(out)]
    if with_lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return df.groupBy(key).agg(*aggs)


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (NULL last), ties broken by ``tiebreak`` ascending.

    ``orderBy`` directly followed by ``limit`` plans as a per-partition top-k merged at the end, so
    nothing but ``k`` rows per partition moves.
    """
    order = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    return df.orderBy(*order).limit(k)


def sort_by(df: DataFrame, cols: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Full sort; ascending columns put NULL first, descending ones NULL last."""
    flags = [ascending] * len(cols) if isinstance(ascending, bool) else list(ascending)
    order = [
        F.col(c).asc_nulls_first() if up else F.col(c).desc_nulls_last() for c, up in zip(cols, flags)
    ]
    return df.orderBy(*order)


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a fixed order, so the same rows come back on every run."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
