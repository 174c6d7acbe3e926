"""Evaluation jobs over stored scoring runs (run_predictions).

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; reports named in a job's docstring are written to a fresh
folder under the session's shared output location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions import flag, present, risk_level as risk_level_expr
from rarewatch.operators import evaluation as ev
from rarewatch.operators.confidence import precision_intervals
from rarewatch.session import cut_lineage, output_dir
from rarewatch.sources import tables
from rarewatch.sources.reports import write_report


def unified_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's scores on one risk scale where higher means riskier."""
    return ev.unified_score(
        tables.run_predictions(spark, folder),
        tables.model_runs(spark, folder),
        tables.model_catalog(spark, folder),
    )


def _rows(spark: SparkSession, folder: str, split: str | None) -> DataFrame:
    return ev.evaluation_rows(unified_scores(spark, folder), split)


def unified_score(spark: SparkSession, folder: str) -> DataFrame:
    return unified_scores(spark, folder)


def normalize_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scale each run's raw scores over that run's own rows."""
    preds = tables.run_predictions(spark, folder)
    return ev.normalize_scores(preds).select("run_id", "row_id", "normalized_score")


def apply_threshold(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Flag each stored score at the threshold."""
    return ev.apply_threshold(tables.run_predictions(spark, folder), threshold)


def roc_auc(spark: SparkSession, folder: str, split: str = "valid") -> DataFrame:
    """Exact ROC area per run, ties counting half."""
    from rarewatch.operators.curves import ranking_metrics

    return ranking_metrics(_rows(spark, folder, split), ["run_id"]).select(
        "run_id", "positives", "negatives", "roc_auc"
    )


def approx_roc_auc(spark: SparkSession, folder: str, split: str = "valid") -> DataFrame:
    """ROC area per run from cells between score quantiles: bounded work per run."""
    return ev.approx_roc_auc(_rows(spark, folder, split)).select(
        "run_id", "positives", "negatives", "roc_auc"
    )


def average_precision(spark: SparkSession, folder: str, split: str = "valid") -> DataFrame:
    """Step-wise average precision per run."""
    from rarewatch.operators.curves import ranking_metrics

    return ranking_metrics(_rows(spark, folder, split), ["run_id"]).select(
        "run_id", "positives", "average_precision"
    )


def threshold_metrics(
    spark: SparkSession, folder: str, split: str = "valid", threshold: float = 0.5
) -> DataFrame:
    """The metric record of every run at one threshold."""
    return ev.threshold_metrics(_rows(spark, folder, split), threshold).select(
        "run_id",
        "threshold",
        "true_negatives",
        "false_positives",
        "false_negatives",
        "true_positives",
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        "roc_auc",
        "pr_auc",
    )


def threshold_sweep(spark: SparkSession, folder: str, split: str = "valid") -> DataFrame:
    """Metrics and business cost of every run at the 99 grid thresholds."""
    return ev.threshold_sweep(_rows(spark, folder, split)).drop("accuracy")


def best_f1_threshold(spark: SparkSession, folder: str, split: str = "valid") -> DataFrame:
    return ev.best_f1_threshold(ev.threshold_sweep(_rows(spark, folder, split)))


def best_cost_threshold(spark: SparkSession, folder: str, split: str = "valid") -> DataFrame:
    return ev.best_cost_threshold(ev.threshold_sweep(_rows(spark, folder, split)))


def cost_curve(spark: SparkSession, folder: str, split: str = "valid") -> DataFrame:
    """Cheapest threshold of every run for ten cost ratios, from 1 to 1000."""
    return ev.cost_curve(ev.threshold_sweep(_rows(spark, folder, split)))


def business_cost(
    spark: SparkSession, folder: str, split: str = "valid", threshold: float = 0.5
) -> DataFrame:
    return ev.business_cost(_rows(spark, folder, split), threshold)


def classification_report(
    spark: SparkSession, folder: str, split: str = "valid", threshold: float = 0.5
) -> DataFrame:
    return ev.classification_report(_rows(spark, folder, split), threshold)


def run_scorecards(spark: SparkSession, folder: str, split: str = "valid") -> DataFrame:
    """Scorecards of every run with its model name and catalog tags."""
    cards = ev.scorecard(_rows(spark, folder, split))
    tags = ev.run_models(tables.model_runs(spark, folder), tables.model_catalog(spark, folder))
    tags = tags.select("run_id", "model_name", "family", "imbalance_strategy", "model_type")
    out = cards.join(tags, "run_id", "left")
    head = ["run_id", "model_name", "family", "imbalance_strategy", "model_type"]
    return out.select(*head, *[c for c in cards.columns if c != "run_id"])


def model_scorecard(spark: SparkSession, folder: str, split: str = "valid") -> DataFrame:
    """One scorecard row per run; the scorecards are also written as a CSV report.
    The cards (one row per run) are checkpointed once, so the report and the
    returned frame read the same rows without computing them twice."""
    cards = cut_lineage(run_scorecards(spark, folder, split))
    write_report(cards, output_dir(spark, "model_scorecard"))
    return cards


def leaderboard(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Benchmark runs ranked by validation AP, best F1, then recall at the
    cost threshold; the top k rows."""
    cards = run_scorecards(spark, folder, "valid")
    runs = tables.model_runs(spark, folder).where(F.col("experiment") == "model_benchmark")
    cards = cards.join(runs.select("run_id"), "run_id")
    order = [
        F.col("default_pr_auc").desc_nulls_last(),
        F.col("best_f1_f1_score").desc_nulls_last(),
        F.col("best_cost_recall").desc_nulls_last(),
        F.col("model_name").asc_nulls_last(),
        F.col("run_id").asc(),
    ]
    from pyspark.sql import Window

    ranked = cards.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"),
        "run_id",
        "model_name",
        "default_pr_auc",
        "best_f1_f1_score",
        "best_cost_recall",
        "minimum_business_cost",
    )


def leaderboard_confidence(spark: SparkSession, folder: str, resamples: int = 2000) -> DataFrame:
    """How sure the ranking of the benchmark runs is: bootstrap intervals of each
    run's average precision and of its gap to the leader."""
    runs = tables.model_runs(spark, folder).where(F.col("experiment") == "model_benchmark").select("run_id")
    return precision_intervals(_rows(spark, folder, "valid").join(runs, "run_id", "left_semi"), resamples)


def _champion_predictions(spark: SparkSession, folder: str) -> DataFrame:
    preds = tables.run_predictions(spark, folder)
    champ = tables.champion_run_id(tables.model_runs(spark, folder))
    return preds.join(F.broadcast(champ), "run_id")


def risk_level(
    spark: SparkSession, folder: str, threshold: float = 0.12, high: float = 0.80
) -> DataFrame:
    """Risk label of every champion-scored transaction."""
    preds = _champion_predictions(spark, folder)
    pred = flag("score", threshold)
    return preds.select(
        "row_id",
        pred.alias("prediction"),
        risk_level_expr(F.col("score"), pred, high).alias("risk_level"),
    )


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored prediction beside the actual label of its transaction."""
    preds = tables.run_predictions(spark, folder).select("run_id", "row_id", "score")
    txn = tables.card_txn(spark, folder).select("row_id", F.col("Class").alias("actual_class"))
    return preds.join(txn, "row_id", "left").select("run_id", "row_id", "score", "actual_class")


def attach_predictions(spark: SparkSession, folder: str, threshold: float = 0.12) -> DataFrame:
    """The champion's stored probability and flag beside every transaction."""
    txn = tables.card_txn(spark, folder)
    champ = _champion_predictions(spark, folder).select(
        "row_id", F.when(present("score"), F.col("score")).alias("fraud_probability")
    )
    out = txn.join(champ, "row_id", "left")
    return out.select(
        *txn.columns,
        "fraud_probability",
        flag("fraud_probability", threshold).alias("prediction"),
    )
