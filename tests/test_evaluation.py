"""Evaluation jobs against reference SQL, plus laws of the sweep."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from rarewatch.operators.curves import binned_roc_auc, ranking_metrics
from rarewatch.plans import evaluation_jobs as jobs
from rarewatch.plans import evaluation_sql as sql

CASES = [
    (jobs.unified_score, sql.UNIFIED_SCORE_SQL),
    (jobs.normalize_scores, sql.NORMALIZE_SCORES_SQL),
    (jobs.apply_threshold, sql.APPLY_THRESHOLD_SQL),
    (jobs.roc_auc, sql.ROC_AUC_SQL),
    (jobs.average_precision, sql.AVERAGE_PRECISION_SQL),
    (jobs.threshold_metrics, sql.THRESHOLD_METRICS_SQL),
    (jobs.threshold_sweep, sql.THRESHOLD_SWEEP_SQL),
    (jobs.best_f1_threshold, sql.BEST_F1_THRESHOLD_SQL),
    (jobs.best_cost_threshold, sql.BEST_COST_THRESHOLD_SQL),
    (jobs.cost_curve, sql.COST_CURVE_SQL),
    (jobs.business_cost, sql.BUSINESS_COST_SQL),
    (jobs.classification_report, sql.CLASSIFICATION_REPORT_SQL),
    (jobs.risk_level, sql.RISK_LEVEL_SQL),
    (jobs.attach_labels, sql.ATTACH_LABELS_SQL),
    (jobs.attach_predictions, sql.ATTACH_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, query, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), folder, query)


def test_sweep_laws(spark, sf001):
    sweep = jobs.threshold_sweep(spark, sf001).toPandas().sort_values(["run_id", "k"])
    assert (sweep.groupby("run_id").size() == 99).all()
    for _, g in sweep.groupby("run_id"):
        assert (g["true_positives"].diff().dropna() <= 0).all()
        assert (g["false_positives"].diff().dropna() <= 0).all()
        assert (g["true_positives"] + g["false_negatives"]).nunique() == 1


def test_approx_roc_close_to_exact(spark, sf001):
    exact = jobs.roc_auc(spark, sf001).toPandas().set_index("run_id")
    approx = jobs.approx_roc_auc(spark, sf001).toPandas().set_index("run_id")
    both = exact.join(approx, rsuffix="_a")
    assert (both["positives"] == both["positives_a"]).all()
    assert (both["roc_auc"].isna() == both["roc_auc_a"].isna()).all()
    d = (both["roc_auc"] - both["roc_auc_a"]).abs().dropna()
    assert (d <= 0.002).all()


def test_approximate_area_of_crowded_scores(spark):
    rows = spark.range(20000).select(
        F.when(F.col("id") % 2 == 0, "tiny").otherwise("tied").alias("run_id"),
        (F.col("id") >= 16000).cast("int").alias("y_true"), "id",
    ).withColumn("score", F.when(F.col("run_id") == "tiny", F.col("id") * 1e-12).otherwise(F.floor(F.col("id") / 9000) / 10))
    exact = {r["run_id"]: r["roc_auc"] for r in ranking_metrics(rows, ["run_id"]).collect()}
    near = {r["run_id"]: r["roc_auc"] for r in binned_roc_auc(rows, ["run_id"]).collect()}
    assert near == pytest.approx(exact, abs=0.002) and near["tied"] == pytest.approx(exact["tied"], abs=1e-12)
