"""Experiment-run records and logged metric history.

A runs table has one row per fit (``run_id``, ``experiment_id``, ``parent_run_id``, ``run_name``,
``status``, times, ``model_path``, ``params`` map and ``metrics`` map). A metric history has one
row per logged value (``run_id``, ``key``, ``value``, ``step``, ``timestamp``).

"Pick one row per group" questions are answered with ``min``/``max`` over a struct whose leading
fields encode the order. That is a plain aggregate with a map-side partial step, so a group with
millions of rows is reduced inside every task before anything is shuffled; no window has to hold
a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellar.functions.numbers import is_number, parse_number

# Numeric tuning parameters of a boosted-tree sweep.
SWEEP_PARAMS = ["max_depth", "learning_rate", "reg_alpha", "reg_lambda", "min_child_weight"]


def metric(name: str = "auc", col: str = "metrics") -> Column:
    """A metric from the metrics map; an absent key or NaN reads as NULL."""
    value = F.col(col)[name]
    return F.when(~F.isnan(value), value)


def latest_run(runs: DataFrame, name: str, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Per group, the newest run whose ``run_name`` equals ``name`` exactly (ties by run_id)."""
    pick = F.min(
        F.struct(
            (-F.unix_micros("start_time")).alias("order"),
            F.col("run_id"),
            F.col("start_time"),
            F.col("model_path"),
            metric("auc").alias("auc"),
        )
    ).alias("pick")
    return (
        runs.where(F.col("run_name") == F.lit(name))
        .groupBy(*by)
        .agg(pick)
        .select(*by, "pick.run_id", "pick.start_time", "pick.model_path", "pick.auc")
    )


def best_run(runs: DataFrame, by: Sequence[str] = ("experiment_id",), name: str = "auc") -> DataFrame:
    """Per group, the run with the highest metric; missing metrics sort last, ties by run_id."""
    auc = metric(name)
    pick = F.min(
        F.struct(
            auc.isNull().alias("missing"),
            (-auc).alias("order"),
            F.col("run_id"),
            F.col("run_name"),
            F.col("parent_run_id"),
            F.col("model_path"),
            auc.alias(name),
        )
    ).alias("pick")
    return runs.groupBy(*by).agg(pick).select(
        *by, "pick.run_id", "pick.run_name", "pick.parent_run_id", "pick.model_path", f"pick.{name}"
    )


def leaderboard(runs: DataFrame, name: str = "auc") -> DataFrame:
    """Trials of every sweep ranked 1.. by metric (missing last, ties by run_id).

    The window is partitioned by sweep; a sweep holds its trials (tens to hundreds of rows).
    """
    trials = runs.where(F.col("parent_run_id").isNotNull()).withColumn(name, metric(name))
    order = Window.partitionBy("parent_run_id").orderBy(F.col(name).desc_nulls_last(), F.col("run_id"))
    return trials.select(
        "parent_run_id", "run_id", "status", name, F.row_number().over(order).cast("int").alias("rank")
    )


def sweep_summary(runs: DataFrame, name: str = "auc") -> DataFrame:
    """One row per sweep: trial counts by status, best finite metric, first start and last end."""
    children = runs.where(F.col("parent_run_id").isNotNull())
    value = F.col("metrics")[name]
    finite = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    summary = children.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("status") == "FINISHED").alias("finished"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "KILLED").alias("killed"),
        F.max(finite).alias(f"best_{name}"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )
    parents = runs.select(F.col("run_id").alias("parent_run_id"), "experiment_id")
    return summary.join(parents, "parent_run_id", "left").select(
        "parent_run_id",
        "experiment_id",
        "trials",
        "finished",
        "failed",
        "killed",
        f"best_{name}",
        "first_start",
        "last_end",
    )


def params_long(runs: DataFrame) -> DataFrame:
    """Params and metrics maps flattened to one row per run and name."""
    params = runs.select("run_id", F.explode("params").alias("name", "text_value")).select(
        "run_id",
        F.lit("param").alias("kind"),
        "name",
        "text_value",
        parse_number("text_value").alias("num_value"),
    )
    metrics = runs.select("run_id", F.explode("metrics").alias("name", "num_value")).select(
        "run_id",
        F.lit("metric").alias("kind"),
        "name",
        F.lit(None).cast("string").alias("text_value"),
        "num_value",
    )
    return params.unionByName(metrics)


def parameter_effects(
    runs: DataFrame, params: Sequence[str] = SWEEP_PARAMS, name: str = "auc", top_n: int = 5
) -> DataFrame:
    """Per sweep and numeric parameter: trials, Pearson correlation with the metric, and the
    parameter's range among the ``top_n`` best trials usable for that parameter."""
    value = F.col("metrics")[name]
    trials = runs.where(
        F.col("parent_run_id").isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    ).select("parent_run_id", "run_id", value.alias("score"), "params")
    long = (
        trials.select(
            "parent_run_id",
            "run_id",
            "score",
            F.explode(F.array(*[F.struct(F.lit(p).alias("param"), F.col("params")[p].alias("text")) for p in params])).alias("p"),
        )
        .where(is_number("p.text"))
        .select("parent_run_id", "run_id", "score", "p.param", parse_number("p.text").alias("value"))
    )
    order = Window.partitionBy("parent_run_id", "param").orderBy(F.col("score").desc(), F.col("run_id"))
    ranked = long.withColumn("pos", F.row_number().over(order))
    top = F.col("pos") <= top_n
    flat = (F.min("value") == F.max("value")) | (F.min("score") == F.max("score"))
    return ranked.groupBy("parent_run_id", "param").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.when(
            (F.count(F.lit(1)) >= 2) & ~flat,
            F.try_divide(
                F.covar_pop("value", "score"), F.stddev_pop("value") * F.stddev_pop("score")
            ),
        ).alias("corr"),
        F.min(F.when(top, F.col("value"))).alias("top_min"),
        F.max(F.when(top, F.col("value"))).alias("top_max"),
    )


def current_metric_rows(history: DataFrame) -> DataFrame:
    """The value that holds for each (run_id, key, step): the latest logged one, the larger on a tie.

    Identical repeats collapse to one row.
    """
    pick = F.max(F.struct("timestamp", "value")).alias("pick")
    return history.groupBy("run_id", "key", "step").agg(pick).select(
        "run_id", "key", "step", "pick.value", "pick.timestamp"
    )


def latest_metrics(history: DataFrame) -> DataFrame:
    """Per (run_id, key), the current value at the greatest step logged."""
    current = current_metric_rows(history)
    pick = F.max(F.struct("step", "value", "timestamp")).alias("pick")
    return current.groupBy("run_id", "key").agg(pick).select(
        "run_id", "key", "pick.step", "pick.value", "pick.timestamp"
    )


def early_stop_rounds(history: DataFrame, key: str = "test-logloss", patience: int = 50) -> DataFrame:
    """Per boosting run: rounds logged, best (least-loss) step, its value, last step, and whether
    ``patience`` rounds passed after the best one."""
    current = current_metric_rows(history.where(F.col("key") == F.lit(key)))
    usable = F.when(~F.isnan("value"), F.struct(F.col("value"), F.col("step")))
    per_run = current.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.min(usable).alias("best"),
        F.max("step").alias("last_step"),
    )
    return per_run.where(F.col("best").isNotNull()).select(
        "run_id",
        "rounds",
        F.col("best.step").alias("best_step"),
        F.col("best.value").alias("best_value"),
        "last_step",
        ((F.col("last_step") - F.col("best.step")) >= patience).alias("patience_exhausted"),
    )
