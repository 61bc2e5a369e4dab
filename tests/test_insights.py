"""Basket pairs, cohort retention and drift of new samples, against check SQL and worked examples."""

from __future__ import annotations

import pytest

from cellar.operators.baskets import cohort_retention, item_pairs
from cellar.plans import retail, wine
from tests.conftest import duck, rows_of, same_rows

CASES = [
    (retail.basket_pairs, retail.BASKET_PAIRS_SQL),
    (retail.retention_by_cohort, retail.RETENTION_BY_COHORT_SQL),
    (wine.batch_drift, wine.BATCH_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_job_matches_check_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    same_rows(rows_of(job(spark, folder)), duck(folder, sql))


def test_pairs_example(spark):
    baskets = {"1": "xy", "2": "xyz", "3": "x", "4": "zzz", None: "xy"}
    lines = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items] + [("3", None)], "b string, i string")
    (row,) = [r for r in item_pairs(lines, "b", "i").collect() if (r["item_a"], r["item_b"]) == ("x", "y")]
    assert (row["n_both"], row["support"], row["confidence_ba"]) == (2, 0.5, 1.0)
    assert (row["confidence_ab"], row["lift"]) == pytest.approx((2 / 3, 4 / 3))
    assert [(r["item_a"], r["item_b"]) for r in item_pairs(lines, "b", "i", min_support=0.5).collect()] == [("x", "y")]


def test_a_basket_of_thousands_of_products_finishes(spark):
    large = spark.range(20_000).selectExpr("'wholesale' AS b", "cast(id AS string) AS i")
    others = spark.range(60_000).selectExpr("cast(id % 3000 AS string) AS b", "cast((id + id div 3000) % 40 AS string) AS i")
    found = item_pairs(large.union(others), "b", "i", min_support=0.001)
    assert found.where("n_both < 4").isEmpty() and found.count() > 0


def test_cohorts_start_complete_and_count_calendar_months(spark):
    rows = [("a", "2024-01-31"), ("a", "2024-02-01"), ("a", "2024-02-01"), ("b", "2024-01-05"), ("c", "2024-03-09"), ("c", None)]
    df = spark.createDataFrame(rows, "who string, day string").selectExpr("who", "cast(day AS date) AS day")
    found = {(str(r[0]), r[1]): tuple(r)[2:] for r in cohort_retention(df, "who", "day").collect()}
    assert found == {("2024-01-01", 0): (2, 2, 1.0), ("2024-01-01", 1): (1, 2, 0.5), ("2024-03-01", 0): (1, 1, 1.0)}
