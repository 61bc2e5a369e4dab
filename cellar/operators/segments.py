"""Customers graded against each other by how recently, how often and for how much they bought."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.operators.ranking import running_totals
from cellar.workspace import materialize


def with_grades(df: DataFrame, measures: Mapping[str, Column], grades: int = 5) -> DataFrame:
    """``df`` with a grade from 1 to ``grades`` (best) for each measure, named by its key.

    A grade is 1 + floor(grades * worse / rows), where ``worse`` counts the rows with a smaller measure; equal
    measures get equal grades. Ranks are counted over distinct values. All that is gathered from them is the
    least value of each grade, so the rows themselves are neither sorted nor joined.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), c.cast("double").alias("value")) for name, c in measures.items()])
    counts = df.select(F.inline(pairs)).groupBy("measure", "value").agg(F.count("*").alias("cnt"))
    ranked = running_totals(counts, ["measure"], "value", ["cnt"])
    grade = F.floor(grades * F.col("cnt_before") / F.col("cnt_all")) + 1
    least = [F.min(F.when(grade >= g, F.col("value"))) for g in range(2, grades + 1)]
    bounds = {name: found for name, *found in ranked.groupBy("measure").agg(*least).collect()}

    def graded(name: str, value: Column) -> Column:
        reached = [(value.cast("double") >= F.lit(b)).cast("int") for b in bounds.get(name, []) if b is not None]
        return sum(reached, F.lit(1))

    return df.select("*", *[graded(name, c).alias(name) for name, c in measures.items()])


def customer_segments(sales: DataFrame, customer: str, date: str, invoice: str, total: str) -> DataFrame:
    """One row per customer: recency_days, invoices, revenue and a score from 1 to 5 (best) for each.

    ``recency_days`` counts from a customer's last purchase to the last one of all. Sales without a date or
    customer are left out.
    """
    dated = sales.where(F.col(customer).isNotNull() & F.col(date).isNotNull())
    per_invoice = dated.groupBy(customer, invoice).agg(F.max(date).alias("last"), F.sum(total).alias("revenue"))
    revenue = F.round(F.coalesce(F.sum("revenue"), F.lit(0.0)), 2).alias("revenue")
    found = per_invoice.groupBy(customer).agg(F.max("last").alias("last"), F.count(invoice).alias("invoices"), revenue)
    customers = materialize(found)
    latest = customers.agg(F.max("last")).first()[0]
    recency = F.date_diff(F.lit(latest).cast("date"), "last").alias("recency_days")
    measured = customers.select(customer, recency, "invoices", "revenue")
    return with_grades(
        measured,
        {
            "recency_score": -F.col("recency_days"),
            "frequency_score": F.col("invoices"),
            "revenue_score": F.col("revenue"),
        },
    )
