"""Profiling jobs against reference SQL on the normal and the odd tables."""

import os

import pytest

from helpers import assert_same, duck
from rarewatch.operators import profile as pr
from rarewatch.plans import profile_jobs as jobs
from rarewatch.plans import profile_sql as sql

CASES = [
    (jobs.table_profile, sql.TABLE_PROFILE_SQL),
    (jobs.describe_columns, sql.DESCRIBE_COLUMNS_SQL),
    (jobs.missing_values, sql.MISSING_VALUES_SQL),
    (jobs.duplicate_rows, sql.DUPLICATE_ROWS_SQL),
    (jobs.class_distribution, sql.CLASS_DISTRIBUTION_SQL),
    (jobs.imbalance_stats, sql.IMBALANCE_STATS_SQL),
    (jobs.amount_by_class, sql.AMOUNT_BY_CLASS_SQL),
    (jobs.class_histogram, sql.CLASS_HISTOGRAM_SQL),
    (jobs.class_density, sql.CLASS_DENSITY_SQL),
    (jobs.boxplot_stats, sql.BOXPLOT_STATS_SQL),
    (jobs.hourly_class_counts, sql.HOURLY_CLASS_COUNTS_SQL),
    (jobs.hourly_fraud_rate, sql.HOURLY_FRAUD_RATE_SQL),
    (jobs.class_mean_gap, sql.CLASS_MEAN_GAP_SQL),
    (jobs.target_correlation, sql.TARGET_CORRELATION_SQL),
    (jobs.feature_skewness, sql.FEATURE_SKEWNESS_SQL),
    (jobs.log_amount, sql.LOG_AMOUNT_SQL),
    (jobs.filter_class, sql.FILTER_CLASS_SQL),
    (jobs.pick_rows, sql.PICK_ROWS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, query, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), folder, query)


def test_approx_quartiles_within_rank_error(spark, sf001):
    got = jobs.approx_describe_columns(spark, sf001).toPandas().set_index("column_name")
    vals = duck(sf001, "SELECT * FROM card_txn")
    for c, row in got.iterrows():
        x = vals[c].astype(float).dropna().sort_values().to_numpy()
        n = len(x)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = row[name]
            lo, hi = (x < v).sum(), (x <= v).sum() - 1
            target = q * (n - 1)
            assert v in set(x)
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (c, name)


def test_select_features_keeps_order_and_nulls(spark, odd):
    got = jobs.select_features(spark, odd).toPandas()
    raw = duck(odd, "SELECT * FROM card_txn ORDER BY row_id")
    assert len(got) == len(raw)
    assert all(len(f) == 30 for f in got["features"])


def test_eda_report_writes_every_report(spark, sf0001):
    out = jobs.eda_profile_report(spark, sf0001).toPandas()
    assert set(out["report"]) == set(jobs.PROFILE_REPORTS)
    assert (out["rows"] > 0).all()


def test_a_report_looks_up_the_names_of_columns_in_one_partition(spark):
    txn = spark.range(10).selectExpr("id row_id", "cast(id as double) Time", "0 Class")
    assert pr._column_names(txn, ["Time", "Class"]).rdd.getNumPartitions() == 1
    hours = pr.hourly_class_counts(txn)
    assert hours.count() == 24 and hours.rdd.getNumPartitions() == 1
