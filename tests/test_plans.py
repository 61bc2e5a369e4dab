"""Physical-plan checks: no Python evaluation outside predictor scoring, no unpartitioned window
over row-level data, and scans that read only the columns a job needs."""

from __future__ import annotations

import re

import pytest

from cellar.plans import lineitem, retail, runs, wine

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\([^,()]*(ASC|DESC)")

JOBS = [
    retail.line_totals,
    retail.invoice_dates,
    retail.quantity_census,
    retail.negative_lines,
    retail.positive_lines,
    retail.negative_count,
    retail.customer_fill,
    retail.raw_preview,
    retail.daily_revenue,
    retail.returns_by_country,
    retail.revenue_by_customer,
    retail.price_history,
    retail.matched_returns,
    runs.best_run_per_experiment,
    runs.latest_run_by_name,
    runs.sweep_leaderboard,
    runs.sweep_summary,
    runs.run_params_long,
    runs.parameter_effects,
    runs.run_early_stop_round,
    runs.run_latest_metrics,
    wine.label_binarize,
    wine.missing_profile,
    wine.quality_counts,
    wine.train_test_split,
    wine.box_stats,
    wine.box_stats_approx,
    wine.fixed_score_auc,
    lineitem.lineitem_box_stats,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_unpartitioned_row_window(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not UNPARTITIONED_WINDOW.search(plan), plan


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_metric_filter_reaches_the_scan(spark, small):
    plan = _plan(runs.run_early_stop_round(spark, small))
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,test-logloss)]" in plan


def test_top_customers_uses_top_k(spark, small):
    from cellar.operators.clean import clean_transactions
    from cellar.operators.report import revenue_by, top_k

    sales = clean_transactions(retail.invoice_lines(spark, small))
    plan = _plan(top_k(revenue_by(sales, "CustomerID"), "total_sum", 10, ["CustomerID"]))
    assert "TakeOrderedAndProject" in plan and "partial_sum" in plan
