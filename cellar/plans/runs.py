"""Jobs over the experiment-tracking tables ``run_records`` and ``run_metrics``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.operators import runs as ops
from cellar.plans.duck import NUMBER_RE
from cellar.workspace import table_path

# Name under which untuned baseline forests are recorded.
BASELINE_RUN_NAME = "untuned_random_forest"


def run_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "run_records"))


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "run_metrics"))


def best_run_per_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """The run with the highest AUC in each experiment, baselines and trials alike."""
    return ops.best_run(run_records(spark, folder))


def latest_run_by_name(spark: SparkSession, folder: str, name: str = BASELINE_RUN_NAME) -> DataFrame:
    """The newest run with the given name in each experiment."""
    return ops.latest_run(run_records(spark, folder), name)


def sweep_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Trials of every sweep ranked by AUC."""
    return ops.leaderboard(run_records(spark, folder))


def sweep_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trial counts by outcome and best AUC per sweep."""
    return ops.sweep_summary(run_records(spark, folder))


def run_params_long(spark: SparkSession, folder: str) -> DataFrame:
    """Params and metrics of all runs, one row per run and name."""
    return ops.params_long(run_records(spark, folder))


def parameter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How each numeric hyperparameter of each sweep relates to AUC."""
    return ops.parameter_effects(run_records(spark, folder))


def run_early_stop_round(spark: SparkSession, folder: str) -> DataFrame:
    """Best boosting round per run from the logged validation loss."""
    return ops.early_stop_rounds(run_metrics(spark, folder))


def run_latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every metric of every run."""
    return ops.latest_metrics(run_metrics(spark, folder))


# --- check SQL (DuckDB) --------------------------------------------------------------------

_AUC = "(CASE WHEN isnan(metrics['auc']) THEN NULL ELSE metrics['auc'] END)"

BEST_RUN_PER_EXPERIMENT_SQL = (
    "SELECT experiment_id, run_id, run_name, parent_run_id, model_path, auc FROM ("
    f"SELECT *, {_AUC} AS auc, row_number() OVER (PARTITION BY experiment_id "
    f"ORDER BY {_AUC} DESC NULLS LAST, run_id) AS rn FROM run_records) WHERE rn = 1"
)
LATEST_RUN_BY_NAME_SQL = (
    "SELECT experiment_id, run_id, start_time, model_path, auc FROM ("
    f"SELECT *, {_AUC} AS auc, row_number() OVER (PARTITION BY experiment_id "
    "ORDER BY start_time DESC, run_id) AS rn FROM run_records "
    f"WHERE run_name = '{BASELINE_RUN_NAME}') WHERE rn = 1"
)
SWEEP_LEADERBOARD_SQL = (
    f"SELECT parent_run_id, run_id, status, {_AUC} AS auc, CAST(row_number() OVER ("
    f"PARTITION BY parent_run_id ORDER BY {_AUC} DESC NULLS LAST, run_id) AS INTEGER) AS rank "
    "FROM run_records WHERE parent_run_id IS NOT NULL"
)
SWEEP_SUMMARY_SQL = (
    "SELECT c.parent_run_id, p.experiment_id, c.trials, c.finished, c.failed, c.killed, c.best_auc, "
    "c.first_start, c.last_end FROM (SELECT parent_run_id, count(*) AS trials, "
    "count(*) FILTER (WHERE status = 'FINISHED') AS finished, "
    "count(*) FILTER (WHERE status = 'FAILED') AS failed, "
    "count(*) FILTER (WHERE status = 'KILLED') AS killed, "
    "max(CASE WHEN isfinite(metrics['auc']) THEN metrics['auc'] END) AS best_auc, "
    "min(start_time) AS first_start, max(end_time) AS last_end "
    "FROM run_records WHERE parent_run_id IS NOT NULL GROUP BY parent_run_id) c "
    "LEFT JOIN run_records p ON p.run_id = c.parent_run_id"
)
_PNUM = (
    f"(CASE WHEN regexp_matches(e.value, '{NUMBER_RE}') "
    f"THEN CAST(regexp_extract(e.value, '{NUMBER_RE}', 1) AS DOUBLE) END)"
)
RUN_PARAMS_LONG_SQL = (
    "SELECT run_id, 'param' AS kind, e.key AS name, e.value AS text_value, "
    f"{_PNUM} AS num_value FROM (SELECT run_id, unnest(map_entries(params)) AS e FROM run_records) "
    "UNION ALL SELECT run_id, 'metric' AS kind, e.key AS name, CAST(NULL AS VARCHAR) AS text_value, "
    "e.value AS num_value FROM (SELECT run_id, unnest(map_entries(metrics)) AS e FROM run_records)"
)
_PARAM_VALUE = (
    f"(CASE WHEN regexp_matches(params[p.param], '{NUMBER_RE}') "
    f"THEN CAST(regexp_extract(params[p.param], '{NUMBER_RE}', 1) AS DOUBLE) END)"
)
PARAMETER_EFFECTS_SQL = (
    "WITH t AS (SELECT parent_run_id, run_id, metrics['auc'] AS score, params FROM run_records "
    "WHERE parent_run_id IS NOT NULL AND isfinite(metrics['auc'])), "
    "l AS (SELECT parent_run_id, run_id, score, p.param, "
    f"{_PARAM_VALUE} AS value FROM t, (VALUES ('max_depth'), ('learning_rate'), ('reg_alpha'), "
    "('reg_lambda'), ('min_child_weight')) AS p(param)), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY parent_run_id, param ORDER BY score DESC, run_id) AS pos "
    "FROM l WHERE value IS NOT NULL) "
    "SELECT parent_run_id, param, count(*) AS n_trials, "
    "CASE WHEN count(*) >= 2 AND min(value) <> max(value) AND min(score) <> max(score) "
    "THEN corr(value, score) END AS corr, "
    "min(value) FILTER (WHERE pos <= 5) AS top_min, max(value) FILTER (WHERE pos <= 5) AS top_max "
    "FROM r GROUP BY parent_run_id, param"
)
_CURRENT = (
    "SELECT run_id, key, step, value, timestamp FROM (SELECT *, row_number() OVER ("
    "PARTITION BY run_id, key, step ORDER BY timestamp DESC, value DESC) AS rn FROM run_metrics {where}) "
    "WHERE rn = 1"
)
RUN_LATEST_METRICS_SQL = (
    "SELECT run_id, key, step, value, timestamp FROM (SELECT *, row_number() OVER ("
    f"PARTITION BY run_id, key ORDER BY step DESC) AS rn2 FROM ({_CURRENT.format(where='')})) WHERE rn2 = 1"
)
RUN_EARLY_STOP_ROUND_SQL = (
    "WITH c AS (" + _CURRENT.format(where="WHERE key = 'test-logloss'") + "), "
    "b AS (SELECT run_id, step AS best_step, value AS best_value FROM (SELECT *, row_number() OVER ("
    "PARTITION BY run_id ORDER BY value, step) AS rb FROM c WHERE NOT isnan(value)) WHERE rb = 1), "
    "a AS (SELECT run_id, count(*) AS rounds, max(step) AS last_step FROM c GROUP BY run_id) "
    "SELECT a.run_id, a.rounds, b.best_step, b.best_value, a.last_step, "
    "(a.last_step - b.best_step) >= 50 AS patience_exhausted FROM a JOIN b USING (run_id)"
)
