"""Run-record and metric-history jobs against check SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cellar.operators import runs as ops
from cellar.plans import runs
from tests.conftest import duck, rows_of, same_rows

CASES = [
    (runs.best_run_per_experiment, runs.BEST_RUN_PER_EXPERIMENT_SQL),
    (runs.latest_run_by_name, runs.LATEST_RUN_BY_NAME_SQL),
    (runs.sweep_leaderboard, runs.SWEEP_LEADERBOARD_SQL),
    (runs.sweep_summary, runs.SWEEP_SUMMARY_SQL),
    (runs.run_params_long, runs.RUN_PARAMS_LONG_SQL),
    (runs.parameter_effects, runs.PARAMETER_EFFECTS_SQL),
    (runs.run_latest_metrics, runs.RUN_LATEST_METRICS_SQL),
    (runs.run_early_stop_round, runs.RUN_EARLY_STOP_ROUND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_job_matches_check_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    same_rows(rows_of(job(spark, folder)), duck(folder, sql))


RUNS_SCHEMA = (
    "run_id string, experiment_id bigint, parent_run_id string, run_name string, status string, "
    "start_time timestamp, end_time timestamp, model_path string, params map<string,string>, "
    "metrics map<string,double>"
)


def _runs(spark):
    t0 = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 1, 2)
    rows = [
        # two baselines with the same name; the later one wins
        ("a1", 1, None, "untuned_random_forest", "FINISHED", t0, t0, "m/a1", {"n_estimators": "10"}, {"auc": 0.8}),
        ("a2", 1, None, "untuned_random_forest", "FINISHED", later, later, "m/a2", {"n_estimators": "10"}, {"auc": 0.7}),
        # sweep parent without a metric
        ("p", 1, None, "xgboost_models", "FINISHED", t0, later, None, {}, {}),
        # trials: two tie for the best auc, one failed with NaN, one without auc
        ("t1", 1, "p", "trial-1", "FINISHED", t0, t0, "m/t1", {"max_depth": "4", "learning_rate": " 0.1"}, {"auc": 0.9}),
        ("t0", 1, "p", "trial-0", "FINISHED", t0, t0, "m/t0", {"max_depth": "8", "learning_rate": "0.2"}, {"auc": 0.9}),
        ("t2", 1, "p", None, "FAILED", t0, None, None, {"max_depth": "x"}, {"auc": math.nan}),
        ("t3", 1, "p", "trial-3", "KILLED", t0, None, None, {"max_depth": "6"}, {}),
        # an experiment where no run has a metric
        ("z9", 2, None, "xgboost_models", "FINISHED", t0, t0, None, {}, {}),
        ("z1", 2, None, "xgboost_models", "FINISHED", t0, t0, None, {}, {}),
    ]
    return spark.createDataFrame(rows, RUNS_SCHEMA)


def test_best_run_ties_and_missing(spark):
    best = {r["experiment_id"]: r for r in ops.best_run(_runs(spark)).collect()}
    assert best[1]["run_id"] == "t0" and best[1]["auc"] == 0.9
    assert best[2]["run_id"] == "z1" and best[2]["auc"] is None


def test_latest_run_by_name(spark):
    (row,) = ops.latest_run(_runs(spark), "untuned_random_forest").collect()
    assert row["run_id"] == "a2"


def test_leaderboard_ranks_are_distinct(spark):
    ranks = {r["run_id"]: r["rank"] for r in ops.leaderboard(_runs(spark)).collect()}
    assert ranks == {"t0": 1, "t1": 2, "t2": 3, "t3": 4}


def test_sweep_summary_counts(spark):
    (row,) = ops.sweep_summary(_runs(spark)).collect()
    assert (row["trials"], row["finished"], row["failed"], row["killed"]) == (4, 2, 1, 1)
    assert row["best_auc"] == 0.9 and row["experiment_id"] == 1


def test_parameter_effects_two_usable_trials(spark):
    eff = {r["param"]: r for r in ops.parameter_effects(_runs(spark)).collect()}
    # both usable trials share the same auc, so there is no correlation to report
    assert eff["max_depth"]["n_trials"] == 2 and eff["max_depth"]["corr"] is None
    assert (eff["max_depth"]["top_min"], eff["max_depth"]["top_max"]) == (4.0, 8.0)
    assert eff["learning_rate"]["top_min"] == 0.1


def test_metric_history_rules(spark):
    t = dt.datetime(2024, 1, 1)
    t2 = dt.datetime(2024, 1, 2)
    rows = [
        ("r", "test-logloss", 0.5, 0, t),
        ("r", "test-logloss", 0.5, 0, t),  # identical repeat
        ("r", "test-logloss", 0.4, 1, t),
        ("r", "test-logloss", 0.3, 1, t),  # tie on time: larger value holds
        ("r", "test-logloss", 0.2, 2, t),
        ("r", "test-logloss", 0.9, 2, t2),  # logged again later: holds
        ("r", "test-logloss", math.nan, 3, t),
        ("r", "auc", 0.8, 0, t),
        ("n", "test-logloss", math.nan, 0, t),
    ]
    hist = spark.createDataFrame(rows, "run_id string, key string, value double, step long, timestamp timestamp")
    (es,) = ops.early_stop_rounds(hist).collect()
    assert (es["run_id"], es["rounds"], es["best_step"], es["best_value"], es["last_step"]) == ("r", 4, 1, 0.4, 3)
    assert es["patience_exhausted"] is False
    latest = {(r["run_id"], r["key"]): r for r in ops.latest_metrics(hist).collect()}
    assert latest[("r", "test-logloss")]["step"] == 3 and math.isnan(latest[("r", "test-logloss")]["value"])
    assert latest[("r", "auc")]["value"] == 0.8
