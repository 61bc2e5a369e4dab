"""Products that are bought together, and customers who come back."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.workspace import materialize


def item_pairs(lines: DataFrame, basket: str, item: str, min_support: float = 0.001) -> DataFrame:
    """Pairs of items found together in at least ``min_support`` of all baskets.

    Returns item_a, item_b (in code-point order), n_both, n_a, n_b, support, confidence_ab, confidence_ba and
    lift. A basket is a set, so repeated lines change nothing; lines without basket or item are left out.

    No pair is more frequent than its rarer item. So items below the support go first, and only what
    is left of each basket is paired. Pairs are added up in each task before they are shuffled.
    """
    held = lines.where(F.col(basket).isNotNull()).select(F.col(basket).alias("basket"), F.col(item).alias("item"))
    held = materialize(held.distinct())
    baskets = held.select(F.count_distinct("basket")).first()[0]
    needed = max(math.ceil(Fraction(str(min_support)) * baskets), 1)
    counts = held.where("item is not null").groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= needed)
    kept = held.join(counts, "item").select("basket", F.struct("item", "n").alias("item"))
    pairs = kept.select("basket", F.col("item").alias("a")).join(kept.select("basket", F.col("item").alias("b")), "basket")
    both = pairs.where("a.item < b.item").groupBy("a", "b").agg(F.count("*").alias("n_both"))

    def share(part: str, whole: Column) -> Column:
        return F.col(part).cast("double") / whole

    n_a, n_b, all_baskets = F.col("a.n"), F.col("b.n"), F.lit(baskets).cast("double")
    return both.where(F.col("n_both") >= needed).select(
        F.col("a.item").alias("item_a"),
        F.col("b.item").alias("item_b"),
        "n_both",
        n_a.alias("n_a"),
        n_b.alias("n_b"),
        share("n_both", all_baskets).alias("support"),
        share("n_both", n_a).alias("confidence_ab"),
        share("n_both", n_b).alias("confidence_ba"),
        (F.col("n_both") * all_baskets / (n_a * n_b)).alias("lift"),
    )


def cohort_retention(purchases: DataFrame, customer: str, date: str) -> DataFrame:
    """How many customers first seen in a month buy in each month from then on.

    Returns cohort_month, months_since, active, cohort_size and retention, one row per cohort and month
    with a purchase. A customer's months are a small set, however many lines they have, and their
    first month is taken from that set. Lines without customer or date are left out.
    """
    dated = purchases.where(F.col(customer).isNotNull() & F.col(date).isNotNull())
    months = F.collect_set(F.trunc(date, "month")).alias("months")
    bought = dated.groupBy(customer).agg(months).select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = bought.groupBy("cohort_month", since).agg(F.count("*").alias("active"))
    first = F.max(F.when(F.col("months_since") == 0, F.col("active")))
    sized = active.withColumn("cohort_size", first.over(Window.partitionBy("cohort_month")))
    return sized.withColumn("retention", F.col("active") / F.col("cohort_size"))
