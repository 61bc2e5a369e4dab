"""Mix documents of several sources so that each source supplies its target share of the words.

The words of every source are added up first. Its target over its size is the rate at which its
documents repeat: each is taken as often as the whole part of the rate says, and once more with a
chance equal to the rest. That draw is a hash of the document and a seed, so a mix can be made again.
All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cellar.workspace import stored


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]++")), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources`` with ``weight``, dealt in turn to the sources by code point, the null source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))


def share_targets(sources: DataFrame, most_repeats: float = 3) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the words that each shall supply.

    The targets add up to all words and follow the weights, but none exceeds ``most_repeats`` times the
    size of its source: what is over goes to the other sources by weight. With sources in the order
    of that limit per weight, those that reach it come first. What the limits before a source leave to it
    and the rest, per weight, is largest at the first source below its limit, and holds for all after.
    The windows hold one row per source.
    """
    limit = most_repeats * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) - before) / after
    level = F.max("left").over(everything)
    return sources.withColumn("left", left).withColumn("target", F.least(limit, level * F.col("weight"))).drop("left")


def plan_mix(docs: DataFrame, weights: list[float], most_repeats: float = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, text, size, source_size, target, copies.

    ``size`` counts words; null texts have none. Null is a source of its own. A source without words
    has target 0 and none of its documents is taken. Equal rows draw alike, so repeated rows of a
    document are taken equally often. An empty table gives an empty plan. Other columns are not read.
    """
    sized = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(share_targets(repeating_weights(sizes, weights), most_repeats), "mix-targets")
    # The stored table's size is known, so it is broadcast only where it is small.
    targets = targets.withColumnRenamed("source", "of").drop("weight")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "text"), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    planned = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return planned.withColumn("copies", copies)


def take_mix(plan: DataFrame) -> DataFrame:
    """The mixed documents: every row of a plan as often as ``copies`` says, numbered by ``copy``."""
    taken = plan.where("copies > 0")
    return taken.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copies")
