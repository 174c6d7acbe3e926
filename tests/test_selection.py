"""Run-log jobs against reference SQL; trial tables and wide runs."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from rarewatch.operators.runs import UnknownExperiment
from rarewatch.plans import selection_jobs as jobs
from rarewatch.plans import selection_sql as sql

CASES = [
    (jobs.trial_recovery_report, sql.TRIAL_RECOVERY_REPORT_SQL),
    (jobs.finalize_champion, sql.FINALIZE_CHAMPION_SQL),
    (jobs.register_champion, sql.REGISTER_CHAMPION_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, query, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), folder, query)


def test_unknown_experiment_fails(spark, sf001):
    with pytest.raises(UnknownExperiment):
        jobs.scan_runs(spark, sf001, "no_such_experiment")
    with pytest.raises(UnknownExperiment):
        jobs.trial_recovery_report(spark, sf001, "model_benchmark")


def test_scan_runs_is_wide(spark, sf001):
    wide = jobs.scan_runs(spark, sf001, "model_benchmark")
    assert "params.model_name" in wide.columns and "metrics.default_pr_auc" in wide.columns
    assert wide.count() == wide.select("run_id").distinct().count()
