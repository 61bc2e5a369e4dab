"""Price periods, matched returns and customer scores, against check SQL, worked examples and brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque
from datetime import date, datetime, timedelta

import pytest

from cellar.operators.history import match_returns, most_common_value, value_periods
from cellar.operators.segments import customer_segments, with_grades
from cellar.plans import retail
from pyspark.sql import functions as F
from tests.conftest import duck, rows_of, same_rows

CASES = [
    (retail.segments, retail.SEGMENTS_SQL),
    (retail.price_history, retail.PRICE_HISTORY_SQL),
    (retail.matched_returns, retail.MATCHED_RETURNS_SQL),
]
START = datetime(2024, 5, 1)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_job_matches_check_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    found = rows_of(job(spark, folder))
    assert found
    same_rows(found, duck(folder, sql))


def test_price_periods_example(spark):
    rows = [("x", date(2024, 5, d), p) for d, p in [(1, 2.0), (4, 2.0), (5, 3.0), (9, 2.0)]] + [(None, date(2024, 5, 2), 1.0)]
    days = spark.createDataFrame(rows, "item string, day date, price double")
    assert {tuple(r) for r in value_periods(days, "item", "day", "price").collect()} == {
        ("x", date(2024, 5, 1), date(2024, 5, 4), 2.0, 2),
        ("x", date(2024, 5, 5), date(2024, 5, 8), 3.0, 1),
        ("x", date(2024, 5, 9), None, 2.0, 1),
        (None, date(2024, 5, 2), None, 1.0, 1),
    }


def test_price_of_a_day_is_that_of_most_invoices(spark):
    rows = [("x", 5.0, "a"), ("x", 5.0, "a"), ("x", 5.0, "a"), ("x", 4.0, "b"), ("x", 4.0, "c"), ("y", 2.0, "a"), ("y", 1.0, "b")]
    lines = spark.createDataFrame(rows, "item string, price double, invoice string")
    assert dict(map(tuple, most_common_value(lines, ["item"], "price", "invoice").collect())) == {"x": 4.0, "y": 1.0}


def first_in_first_out(changes: list[tuple]) -> Counter:
    """Settles one returned unit after the other."""
    found, by_item = Counter(), defaultdict(list)
    for item, at, units in changes:
        by_item[item].append((at, units < 0, units))
    for item, events in by_item.items():
        stock = deque()
        for at, is_return, units in sorted(events):
            if is_return:
                for _ in range(-units):
                    found[item, stock.popleft() if stock else None, at] += 1
            else:
                stock.extend([at] * units)
    return found


def matched(spark, changes: list[tuple]) -> dict:
    df = spark.createDataFrame(changes, "item string, at timestamp, units long")
    rows = match_returns(df, ["item"], "at", "units").collect()
    found = {(r["item"], r["sold_at"], r["returned_at"]): r["units"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_returns_example(spark):
    day = [START + timedelta(days=d) for d in range(5)]
    changes = [("x", day[1], 5), ("x", day[3], 3), ("x", day[0], -2), ("x", day[4], -6)]
    assert matched(spark, changes) == {("x", None, day[0]): 2, ("x", day[1], day[4]): 5, ("x", day[3], day[4]): 1}


def test_ordered_returns_are_not_aggregated_again(spark):
    """Each aggregation in the stage that orders the events takes memory of its own."""
    changes = spark.createDataFrame([("x", START, 1)], "item string, at timestamp, units long")
    plan = match_returns(changes, ["item"], "at", "units")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2  # one for each side of the union
    assert "returned_all" in plan


def test_returns_equal_settling_unit_by_unit(spark):
    rng = random.Random(7)
    changes = [
        (rng.choice([None, *"abcdefgh"]), START + timedelta(hours=rng.randrange(40)), rng.choice([-7, -3, -2, -1, 1, 2, 3, 6]))
        for _ in range(600)
    ]
    assert matched(spark, changes) == dict(first_in_first_out(changes))


def test_grades_example_and_ties(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (3,), (9,)], "n long")
    graded = with_grades(df, {"up": F.col("n"), "down": -F.col("n")})
    assert sorted(map(tuple, graded.collect())) == [(1, 1, 4), (1, 1, 4), (2, 3, 3), (3, 4, 2), (9, 5, 1)]


def test_segments_without_sales_are_empty(spark):
    none = spark.createDataFrame([("a", None, "1", 2.0)], "who string, day date, invoice string, total double")
    found = customer_segments(none, "who", "day", "invoice", "total")
    assert found.isEmpty() and found.columns[-1] == "revenue_score"
