"""Model selection jobs over the run log: wide run tables, recovered trials,
the champion's hold-out evaluation and its registration."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions import present
from rarewatch.operators import evaluation as ev
from rarewatch.operators import registry
from rarewatch.operators import runs as rn
from rarewatch.operators.curves import ranking_metrics
from rarewatch.operators.features import StandardScaling, raw_to_processed
from rarewatch.operators.search import trial_table as draw_trials
from rarewatch.plans.prepare_jobs import read_scaler, write_preprocessed
from rarewatch.session import cut_lineage, output_dir
from rarewatch.sources import tables
from rarewatch.sources.reports import write_report

FALSE_NEGATIVE_COST = 5000
FALSE_POSITIVE_COST = 100
EXAMPLES = 5


def scan_runs(spark: SparkSession, folder: str, experiment: str = "model_benchmark") -> DataFrame:
    """One experiment's runs with a column per logged parameter and metric."""
    return rn.wide_runs(tables.model_runs(spark, folder), experiment)


TRIAL_COLUMNS = [
    "model_name",
    "run_id",
    "trial_number",
    "status",
    "objective_pr_auc",
    "best_f1_threshold",
    "best_f1_score",
    "best_cost_threshold",
    "minimum_business_cost",
]


def best_trials(spark: SparkSession, folder: str, experiment: str = "model_tuning") -> DataFrame:
    trials = rn.recovered_trials(tables.model_runs(spark, folder), experiment)
    return rn.best_trial_per_model(trials).select(*TRIAL_COLUMNS, "board_rank")


def trial_recovery_report(spark: SparkSession, folder: str, experiment: str = "model_tuning") -> DataFrame:
    """Best recovered trial per model; all trials and the winners are written as reports."""
    trials = cut_lineage(rn.recovered_trials(tables.model_runs(spark, folder), experiment).select(*TRIAL_COLUMNS))
    base = output_dir(spark, "trial_recovery")
    write_report(trials, f"{base}/recovered_trials")
    best = rn.best_trial_per_model(trials).select(*TRIAL_COLUMNS, "board_rank")
    write_report(best, f"{base}/best_trials")
    return best


def champion_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The champion run's test rows with a present score, as (row_id, y_true, score)."""
    preds = tables.run_predictions(spark, folder)
    champ = tables.champion_run_id(tables.model_runs(spark, folder))
    rows = preds.join(F.broadcast(champ), "run_id").where((F.col("split") == "test") & present("score"))
    return rows.select("run_id", "row_id", "y_true", "score")


def champion_trial(spark: SparkSession, folder: str, family: str) -> Row:
    """The family's best recovered trial with its deployment threshold."""
    trial = best_trials(spark, folder).where(F.col("model_name") == family)
    trial = rn.deployment_threshold(trial).first()
    if trial is None:
        raise rn.UnknownExperiment(f"no recovered tuning trial for {family!r}")
    return trial


def _finalize(spark: SparkSession, folder: str, family: str):
    trial = champion_trial(spark, folder, family)
    t = float(trial["deployment_threshold"])
    rows = champion_test_rows(spark, folder).persist()
    conf = ev.confusion_at(rows, t, ["run_id"])
    rank = ranking_metrics(rows, ["run_id"]).select(
        "run_id", "roc_auc", F.col("average_precision").alias("pr_auc")
    )
    metrics = conf.join(rank, "run_id", "left").select(
        F.lit(family).alias("champion_model_name"),
        F.lit(trial["trial_number"]).cast("int").alias("selected_trial_number"),
        F.lit(trial["objective_pr_auc"]).cast("double").alias("validation_objective_pr_auc"),
        F.lit(t).alias("deployment_threshold"),
        F.lit(trial["threshold_source"]).alias("threshold_source"),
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
        (
            F.col("false_negatives") * F.lit(FALSE_NEGATIVE_COST)
            + F.col("false_positives") * F.lit(FALSE_POSITIVE_COST)
        )
        .cast("long")
        .alias("business_cost"),
    )
    return trial, t, rows, metrics


CONFIG_SCHEMA = (
    "champion_model_name string, champion_model_path string, selected_trial_number int, "
    "validation_objective_pr_auc double, deployment_threshold double, threshold_source string, "
    "false_negative_cost long, false_positive_cost long, selection_reason string"
)
METRICS_SCHEMA = (
    "true_negatives long, false_positives long, false_negatives long, true_positives long, accuracy double, "
    "precision double, recall double, f1_score double, roc_auc double, pr_auc double, business_cost long"
)


def _finalized(spark: SparkSession, folder: str, family: str) -> tuple[DataFrame, str]:
    """The evaluated champion, and the folder that holds its files."""
    trial, t, rows, metrics = _finalize(spark, folder, family)
    base = output_dir(spark, "champion")
    metrics = metrics.persist()
    config = metrics.select(
        "champion_model_name",
        F.concat(F.lit("runs/"), F.lit(trial["run_id"]), F.lit("/model")).alias("champion_model_path"),
        "selected_trial_number",
        "validation_objective_pr_auc",
        "deployment_threshold",
        "threshold_source",
        F.lit(FALSE_NEGATIVE_COST).cast("long").alias("false_negative_cost"),
        F.lit(FALSE_POSITIVE_COST).cast("long").alias("false_positive_cost"),
        F.lit("best validation average precision among the family's tuning trials").alias("selection_reason"),
    )
    config.coalesce(1).write.json(f"{base}/champion_config")
    tested = [f.split()[0] for f in METRICS_SCHEMA.split(", ")]
    metrics.select(*tested).coalesce(1).write.json(f"{base}/test_metrics")
    rows.select(
        "row_id", "y_true", F.col("score").alias("fraud_probability"),
        (F.col("score") >= F.lit(t)).cast("int").alias("prediction"),
    ).write.parquet(f"{base}/test_predictions")
    write_report(ev.classification_report(rows, t, ["run_id"]), f"{base}/classification_report")
    rows.unpersist()
    return metrics, base


def finalize_champion(spark: SparkSession, folder: str, family: str = "boost_depth5_weighted") -> DataFrame:
    """The named family's best trial, its deployment threshold and one
    evaluation of the champion run on the test rows. Writes the champion
    config and test metrics as JSON, the test predictions and the per-class
    report."""
    return _finalized(spark, folder, family)[0]


def champion_files(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(config, test metrics) of the champion as read from its JSON files in
    ``base``, however they are laid out. A missing file is an error."""
    return tuple(
        spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(f"{base}/{name}")
        for name, schema in (("champion_config", CONFIG_SCHEMA), ("test_metrics", METRICS_SCHEMA))
    )


def champion_summary(spark: SparkSession, base: str) -> DataFrame:
    """The champion's config with its test average precision and business cost, from its files alone."""
    config, tested = champion_files(spark, base)
    return config.crossJoin(tested.select("pr_auc", "business_cost"))  # one row each


def json_config_io(spark: SparkSession, folder: str, family: str = "boost_depth5_weighted") -> DataFrame:
    """Writes the finalised champion's config and test metrics as JSON files and returns what they say."""
    return champion_summary(spark, _finalized(spark, folder, family)[1])


def register_champion(
    spark: SparkSession, folder: str, registered_name: str = "fraud-boost", family: str = "boost_depth5_weighted",
    files: str | None = None,
) -> DataFrame:
    """Appends the finalised champion as the next version of a registered
    model, with signature, five example inputs and its test metrics, and
    returns the latest version of every registered name.

    The champion comes from the JSON files in ``files`` without a new
    evaluation; without ``files`` it is finalised first. Trees and scaling are
    those that the registry holds for the champion's run. Without any, the new
    version has no trees, and the scaling of the train split.
    """
    config, tested = champion_files(spark, files or _finalized(spark, folder, family)[1])
    chosen, metrics = config.first(), tested.first()
    versions = tables.model_versions(spark, folder)
    run_id = tables.champion_run_id(tables.model_runs(spark, folder)).first()["run_id"]
    same_run = versions.where(F.col("source_run_id") == run_id)
    stored = same_run.orderBy(F.col("model_id").isNull(), F.desc("version_id")).first()
    if stored:
        model_id, scaling = stored["model_id"], StandardScaling(stored["scaler_mean"], stored["scaler_scale"])
    else:
        model_id, scaling = None, read_scaler(spark, write_preprocessed(spark, folder))
    ids = champion_test_rows(spark, folder).select("row_id").orderBy("row_id").limit(EXAMPLES)
    examples = raw_to_processed(tables.card_txn(spark, folder).join(ids, "row_id"), scaling).orderBy("row_id")
    new = registry.next_version(
        versions, registered_name, source_run_id=run_id, model_id=model_id, threshold=chosen["deployment_threshold"],
        threshold_source=chosen["threshold_source"], stage="None", scaling=scaling, examples=examples,
    )
    base = output_dir(spark, "model_registry")
    versions.unionByName(new).write.parquet(f"{base}/model_versions")
    new.select("version_id", F.lit(json.dumps(metrics.asDict())).alias("test_metrics")).write.parquet(f"{base}/version_metrics")
    return rn.latest_versions(spark.read.parquet(f"{base}/model_versions")).select(
        "registered_name", "version", "version_id", "source_run_id", "threshold", "threshold_source", "stage"
    )


def trial_table(spark: SparkSession, folder: str, family: str = "boosting", n_trials: int = 50) -> DataFrame:
    """Seeded hyperparameter draws of a catalog family's search space."""
    catalog = tables.model_catalog(spark, folder)
    if catalog.where(F.col("family") == family).limit(1).count() == 0:
        raise ValueError(f"family {family!r} is not in the model catalog")
    return draw_trials(spark, family, n_trials)
