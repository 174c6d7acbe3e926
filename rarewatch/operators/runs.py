"""The run log: wide views of experiments, recovered tuning trials, the
champion's deployment threshold and the model version registry.

Run logs hold one row per fitted model or tuning trial; they are small
next to the transaction tables, so their per-model windows are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions import nan_to_null


class UnknownExperiment(ValueError):
    """The run log has no runs (or no trials) for the named experiment."""


def experiment_runs(runs: DataFrame, experiment: str) -> DataFrame:
    sel = runs.where(F.col("experiment") == experiment)
    if sel.limit(1).count() == 0:
        raise UnknownExperiment(f"no runs in experiment {experiment!r}")
    return sel


def wide_runs(runs: DataFrame, experiment: str) -> DataFrame:
    """One column per logged parameter (``params.<name>``, text) and metric
    (``metrics.<name>``, double) beside the run's identity and times."""
    sel = experiment_runs(runs, experiment)
    keys = sel.select(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("params"))))).alias("p"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("metrics"))))).alias("m"),
    ).first()
    base = ["run_id", "experiment", "parent_run_id", "run_name", "status", "start_time", "end_time"]
    return sel.select(
        *base,
        *[F.try_element_at("params", F.lit(k)).alias(f"params.{k}") for k in (keys["p"] or [])],
        *[F.try_element_at("metrics", F.lit(k)).alias(f"metrics.{k}") for k in (keys["m"] or [])],
    )


def _metric(name: str) -> Column:
    return nan_to_null(F.try_element_at("metrics", F.lit(name)))


def _number_param(name: str) -> Column:
    return nan_to_null(F.trim(F.try_element_at("params", F.lit(name))).try_cast("double"))


def recovered_trials(runs: DataFrame, experiment: str = "model_tuning") -> DataFrame:
    """Tuning trials as a flat table: runs whose params hold a trial number,
    status kept; thresholds from metrics, else from params as numbers."""
    sel = experiment_runs(runs, experiment)
    trials = sel.where(F.map_contains_key("params", F.lit("trial_number")))
    if trials.limit(1).count() == 0:
        raise UnknownExperiment(f"experiment {experiment!r} has no trial runs")
    return trials.select(
        F.try_element_at("params", F.lit("model_name")).alias("model_name"),
        "run_id",
        F.trim(F.try_element_at("params", F.lit("trial_number"))).try_cast("int").alias("trial_number"),
        "status",
        _metric("default_pr_auc").alias("objective_pr_auc"),
        F.coalesce(_metric("best_f1_threshold"), _number_param("best_f1_threshold")).alias("best_f1_threshold"),
        _metric("best_f1_f1_score").alias("best_f1_score"),
        F.coalesce(_metric("best_cost_threshold"), _number_param("best_cost_threshold")).alias(
            "best_cost_threshold"
        ),
        _metric("minimum_business_cost").alias("minimum_business_cost"),
    )


def best_trial_per_model(trials: DataFrame) -> DataFrame:
    """Each model's trial with the highest objective (ties: smaller trial
    number, then run id), ranked like the tuned leaderboard."""
    w = Window.partitionBy("model_name").orderBy(
        F.col("objective_pr_auc").desc_nulls_last(),
        F.col("trial_number").asc_nulls_last(),
        F.col("run_id").asc(),
    )
    best = trials.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    board = Window.orderBy(
        F.col("objective_pr_auc").desc_nulls_last(),
        F.col("best_f1_score").desc_nulls_last(),
        F.col("minimum_business_cost").asc_nulls_last(),
        F.col("model_name").asc_nulls_last(),
    )
    return best.withColumn("board_rank", F.row_number().over(board).cast("int"))


def deployment_threshold(trial: DataFrame) -> DataFrame:
    """Adds deployment_threshold and threshold_source: the cost threshold,
    else the F1 threshold, else 0.5."""
    return trial.withColumns(
        {
            "deployment_threshold": F.coalesce("best_cost_threshold", "best_f1_threshold", F.lit(0.5)),
            "threshold_source": F.when(F.col("best_cost_threshold").isNotNull(), F.lit("best_cost_threshold"))
            .when(F.col("best_f1_threshold").isNotNull(), F.lit("best_f1_threshold"))
            .otherwise(F.lit("default")),
        }
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """The highest version of each registered name."""
    w = Window.partitionBy("registered_name").orderBy(F.desc("version"), F.desc("version_id"))
    return versions.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
