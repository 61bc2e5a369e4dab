"""Column profiles: missing values, histograms and box-plot statistics.

Exact quantiles count each distinct value per group (a partial aggregate, so hot groups are reduced
map-side) and look up the wanted ranks among these counts, whose running totals no task computes alone.
The approximate variant reads them from a quantile sketch instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.operators.ranking import quantiles, running_totals
from cellar.workspace import stored

QUARTILES = [0.25, 0.5, 0.75]


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: column, has_missing, n_missing (NULL or NaN), in one pass over the data."""
    cols = list(cols or df.columns)
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}

    def missing(c: str):
        cond = F.col(c).isNull()
        if c in floating:
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond)

    counts = df.agg(*[missing(c).alias(f"m{i}") for i, c in enumerate(cols)])
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("n_missing")) for i, c in enumerate(cols)]
    )
    return counts.select(F.explode(entries).alias("e")).select(
        "e.column", (F.col("e.n_missing") > 0).alias("has_missing"), "e.n_missing"
    )


def feature_values(df: DataFrame, features: Sequence[str], by: Sequence[str]) -> DataFrame:
    """(by..., feature, value) for every non-NULL, non-NaN feature value."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return (
        df.select(*by, F.explode(entries).alias("e"))
        .select(*by, "e.feature", "e.value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def _whiskers(values: DataFrame, stats: DataFrame, keys: Sequence[str], weight: str | None) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    w = F.col(weight) if weight else F.lit(1)
    # One row per group, stored so that it is broadcast where it is small and no hot group is shuffled.
    few = stored(stats, "box-quartiles")
    renamed = few.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "n", "q1", "median", "q3")
    cond = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]
    joined = values.join(renamed, cond).drop(*[f"_s_{k}" for k in keys])
    return joined.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("whisker_hi"),
        F.sum(F.when((F.col("value") < lo_fence) | (F.col("value") > hi_fence), w).otherwise(0))
        .cast("bigint")
        .alias("n_outliers"),
    )


def box_stats(
    df: DataFrame, features: Sequence[str], by: Sequence[str], exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Box-plot statistics per (feature, group): n, q1, median, q3, whiskers and outlier count.

    Quartiles interpolate linearly at position (n-1)p. Whiskers are the extreme values within
    1.5 IQR of the box; outliers are the values beyond them. NULL and NaN are left out. With
    ``exact=False`` the quartiles come from ``percentile_approx`` (rank error about n/accuracy)
    and the whiskers follow exactly from them.
    """
    by = list(by)
    keys = [*by, "feature"]
    long = feature_values(df, features, by)
    if exact:
        counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))
        values = running_totals(counts, keys, "value", ["cnt"])
        stats = quantiles(values, keys, QUARTILES).select(
            *keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
        )
        weight = "cnt"
    else:
        values = long
        q = F.percentile_approx(F.col("value"), QUARTILES, accuracy)
        stats = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
            *keys,
            "n",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
        )
        weight = None
    out = _whiskers(values, stats, keys, weight)
    return out.select(
        "feature", *by, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    )


def histogram(df: DataFrame, col: str, max_bins: int = 50) -> DataFrame:
    """Equal-width histogram with the bin count from the Freedman-Diaconis rule, capped at ``max_bins``.

    Bin i covers [m + i(M-m)/k, m + (i+1)(M-m)/k); the maximum goes to the last bin and empty bins
    are kept. One aggregate gives n, min, max and the quartiles; the bin count is derived from those
    five numbers, then one more aggregate counts the values per bin.
    """
    spark = df.sparkSession
    integral = isinstance(df.schema[col].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    vals = df.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    if not integral:
        vals = vals.where(~F.isnan("x"))
    counts = vals.groupBy("x", F.col("x").cast("double").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = running_totals(counts, [], "value", ["cnt"])
    q = quantiles(ranked, [], [0.25, 0.75]).first()
    row = ranked.agg(F.min("x").alias("m"), F.max("x").alias("M")).first()
    n = q["n"] or 0
    schema = "bin int, lo double, hi double, n bigint"
    if n == 0:
        return spark.createDataFrame([], schema)
    m, M = row["m"], row["M"]
    iqr = q["q1"] - q["q0"]
    h = 2.0 * iqr / n ** (1.0 / 3.0)
    if M == m:
        k = 1
    elif h == 0:
        k = min(max_bins, int(math.floor(math.sqrt(n))))
    else:
        k = min(max_bins, int(math.ceil((M - m) / h)))
    k = max(k, 1)
    if M == m:
        bin_of = F.lit(0)
    elif integral:
        bin_of = F.least(F.floor(((F.col("x") - F.lit(m)) * F.lit(k)) / F.lit(M - m)), F.lit(k - 1))
    else:
        bin_of = F.least(F.floor((F.col("x") - F.lit(float(m))) * F.lit(float(k)) / F.lit(float(M - m))), F.lit(k - 1))
    per_bin = ranked.groupBy(bin_of.cast("int").alias("bin")).agg(F.sum("cnt").alias("n"))
    span, lo = float(M) - float(m), F.lit(float(m))
    bins = spark.range(k).select(
        F.col("id").cast("int").alias("bin"),
        (lo + F.col("id").cast("double") * F.lit(span) / F.lit(float(k))).alias("lo"),
        (lo + (F.col("id") + 1).cast("double") * F.lit(span) / F.lit(float(k))).alias("hi"),
    )
    return bins.join(per_bin, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    ).orderBy("bin")
