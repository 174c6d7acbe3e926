"""Preparation jobs against reference SQL; split properties."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from rarewatch.operators import sampling
from rarewatch.operators.sampling import split_quotas
from rarewatch.plans import prepare_jobs as jobs
from rarewatch.plans import prepare_sql as sql
from rarewatch.sources import tables

CASES = [
    (jobs.preprocess, sql.PREPROCESS_SQL),
    (jobs.scan_splits, sql.SCAN_SPLITS_SQL),
    (jobs.split_audit, sql.SPLIT_AUDIT_SQL),
    (jobs.class_weights, sql.CLASS_WEIGHTS_SQL),
    (jobs.random_undersample, sql.RANDOM_UNDERSAMPLE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, query, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), folder, query)


def test_published_split_sizes():
    q = split_quotas(284807, 492)
    assert q["test"] == {1: 98, 0: 56962 - 98}
    assert q["valid"] == {1: 79, 0: 45569 - 79}


def test_split_is_independent_of_partitioning(spark, sf001):
    from rarewatch.operators.sampling import stratified_split
    from rarewatch.sources.tables import card_txn

    raw = card_txn(spark, sf001)
    a = stratified_split(raw).select("row_id", "split")
    b = stratified_split(raw.repartition(13)).select("row_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scaler_uses_train_only(spark, sf001):
    out = jobs.write_preprocessed(spark, sf001)
    sc = jobs.read_scaler(spark, out)
    train = jobs.read_splits(spark, out, ["train"])
    m = train.agg(F.avg("Time"), F.stddev_pop("Time")).first()
    assert abs(m[0]) < 1e-9 and abs(m[1] - 1) < 1e-9
    assert set(sc.columns) == {"Time", "Amount", "Hour", "Day"}


def test_missing_column_fails(spark, sf001):
    from rarewatch.operators.features import SchemaMismatch
    from rarewatch.sources.tables import card_txn

    with pytest.raises(SchemaMismatch):
        jobs.preprocess_frame(card_txn(spark, sf001).drop("V3"))
    with pytest.raises(SchemaMismatch):
        jobs.preprocess_frame(card_txn(spark, sf001).withColumn("Amount", F.col("Amount").cast("string")))


def test_split_and_undersampling_shuffle_no_rows(spark, sf001):
    """The same rows as by rank, without an exchange in the plan."""
    txn = tables.card_txn(spark, sf001)
    split, few = sampling.stratified_split(txn), sampling.random_undersample(txn)
    for df in (split, few):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    ranks = {r["row_id"]: (r["Class"], r["_rank"]) for r in sampling.hash_rank(txn).select("row_id", "Class", "_rank").collect()}
    frauds = sum(c for c, _ in ranks.values())
    assert {r[0] for r in few.select("row_id").collect()} == {i for i, (c, k) in ranks.items() if c == 1 or k <= frauds}
    quotas = sampling.split_quotas(len(ranks), frauds)
    ends = {c: (quotas["test"][c], quotas["test"][c] + quotas["valid"][c]) for c in (0, 1)}
    want = {i: "test" if k <= ends[c][0] else "valid" if k <= ends[c][1] else "train" for i, (c, k) in ranks.items()}
    assert {r["row_id"]: r["split"] for r in split.select("row_id", "split").collect()} == want


def test_audit_reads_what_was_written(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "_written", {})
    monkeypatch.setattr(jobs, "PROCESSED_FEATURES", [*jobs.PROCESSED_FEATURES, "Class"])
    with pytest.raises(jobs.AuditFailure, match="Class"):
        jobs.split_audit(spark, sf0001)


def test_a_changed_table_is_prepared_again(spark, sf0001, tmp_path):
    txn = tables.card_txn(spark, sf0001)
    path = f"{tmp_path}/card_txn.parquet"
    txn.write.parquet(path)
    first = jobs.preprocess(spark, str(tmp_path)).count()
    assert jobs.write_preprocessed(spark, str(tmp_path)) == jobs.write_preprocessed(spark, str(tmp_path))
    txn.withColumn("row_id", -F.col("row_id") - 1).write.mode("append").parquet(path)
    assert jobs.preprocess(spark, str(tmp_path)).count() == 2 * first
