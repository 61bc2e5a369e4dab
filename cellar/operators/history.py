"""What sales add up to over time: periods of one price, and returned units matched to their sales.

Both order the events of a key in windows. Events of one day or minute are added up first, so the rows
of a window are bounded by the time that the data span, however many lines a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def most_common_value(lines: DataFrame, by: Sequence[str], value: str, witness: str) -> DataFrame:
    """For each ``by``, the ``value`` that most distinct ``witness`` values carry, the smallest on a tie."""
    counts = lines.groupBy(*by, value).agg(F.count_distinct(witness).alias("_n"))
    best = F.min(F.struct(-F.col("_n"), F.col(value).alias("value")))
    return counts.groupBy(*by).agg(best["value"].alias(value))


def value_periods(days: DataFrame, by: str, date: str, value: str) -> DataFrame:
    """Periods in which a value held: ``by``, valid_from, valid_to, ``value``, n_days.

    ``days`` has one value per key and date. A value holds until the day before another one is seen, the
    last one without end (NULL). ``n_days`` counts the dates of the period that ``days`` has.
    """
    key = Window.partitionBy(by)
    order = key.orderBy(date)
    numbered = days.select(
        by,
        date,
        value,
        F.row_number().over(order).alias("_at"),
        F.lag(value).over(order).alias("_before"),
        F.count("*").over(key).alias("_all"),
    )
    starts = numbered.where(~F.col(value).eqNullSafe(F.col("_before")) | (F.col("_at") == 1))
    following = F.coalesce(F.lead("_at").over(order), F.col("_all") + 1)
    return starts.select(
        by,
        F.col(date).alias("valid_from"),
        F.date_sub(F.lead(date).over(order), 1).alias("valid_to"),
        value,
        (following - F.col("_at")).cast("long").alias("n_days"),
    )


def match_returns(changes: DataFrame, by: Sequence[str], at: str, units: str) -> DataFrame:
    """Match returned units to the earliest units sold: ``by``, sold_at, returned_at, units.

    ``changes`` holds whole ``units`` at a time ``at``: positive ones were sold, negative ones returned. Returns
    are settled in order of time, each from the earliest units not yet taken that were sold by then.
    Returned units without a sale have no ``sold_at`` and stay unmatched, also if units are sold later.

    No loop is needed. The returns without a sale by some time are the most by which returns have ever
    been ahead of sales. The others take sold units in order, so numbering both from the start shows
    which belong together: a stretch of numbers between two ends lies in one sale and one return.
    Keys without a return are left out as soon as their events are in order.
    """
    by = list(by)
    key = Window.partitionBy(*by)
    so_far = key.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    sold, returned = (F.sum(F.greatest(sign * F.col(units), F.lit(0))).cast("long") for sign in (1, -1))
    events = changes.groupBy(*by, F.col(at).alias("at")).agg(sold.alias("sold"), returned.alias("returned"))
    totals = events.select(
        *by,
        "at",
        "sold",
        F.sum("sold").over(so_far).alias("sold_end"),
        F.sum("returned").over(so_far).alias("returned_end"),
        F.sum("returned").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("returned_all"),
    ).where("returned_all > 0")
    ahead = F.max(F.col("returned_end") - F.col("sold_end")).over(so_far)
    totals = totals.withColumn("lost_end", F.greatest(ahead, F.lit(0)))
    totals = totals.withColumn("matched_end", F.col("returned_end") - F.col("lost_end"))

    def added(total: str):
        return F.col(total) - F.coalesce(F.lag(total).over(key.orderBy("at")), F.lit(0))

    totals = totals.select(*by, "at", "sold", "sold_end", "matched_end", added("matched_end").alias("matched"), added("lost_end").alias("lost"))
    no_time = F.lit(None).cast("timestamp")
    unmatched = totals.where("lost > 0").select(*by, no_time.alias("sold_at"), F.col("at").alias("returned_at"), F.col("lost").alias("units"))

    sale = F.when(F.col("sold") > 0, F.struct(F.col("sold_end").alias("end"), F.col("at").alias("sold_at"), no_time.alias("returned_at")))
    back = F.when(F.col("matched") > 0, F.struct(F.col("matched_end").alias("end"), no_time.alias("sold_at"), F.col("at").alias("returned_at")))
    ends = totals.select(*by, F.inline(F.array_compact(F.array(sale, back))))
    # Seen from the last number, the latest end passed is that of the sale or return a number lies in.
    # A sale and a return with the same end see each other, and one of them has no numbers of its own.
    backwards = key.orderBy(F.col("end").desc())
    passed = backwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = ends.select(
        *by,
        F.last("sold_at", ignorenulls=True).over(passed).alias("sold_at"),
        F.last("returned_at", ignorenulls=True).over(passed).alias("returned_at"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("units"),
    )
    return stretches.where("returned_at is not null and units > 0").unionByName(unmatched)
