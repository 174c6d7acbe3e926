"""Learner laws: a fitted model scores the same after save and load, every
valid row gets one score, and rows with a missing feature get a null score."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarewatch.operators import learners as ln
from rarewatch.operators.boosting import equal_draw
from rarewatch.plans.model_jobs import train_valid


def _sorted(df):
    return df.toPandas().sort_values("row_id").reset_index(drop=True)


@pytest.mark.parametrize("build", [
    lambda n: ln.decision_tree(),
    lambda n: ln.logistic_regression(n, max_iter=50),
    lambda n: ln.random_forest(20, 6),
    lambda n: ln.linear_svc(n, max_iter=50),
], ids=["decision_tree", "logistic_regression", "random_forest", "linear_svc"])
def test_mllib_scores_survive_save_and_load(spark, sf001, build):
    train, valid = train_valid(spark, sf001)
    n = train.where(ln.complete()).count()
    learner = build(n).fit(train)
    path = os.path.join(tempfile.mkdtemp(prefix="learner-"), "model")
    learner.save(path)
    again = build(n).load(path)
    a, b = _sorted(learner.score(valid)), _sorted(again.score(valid))
    assert a["row_id"].tolist() == b["row_id"].tolist()
    np.testing.assert_allclose(a["score"].fillna(-1), b["score"].fillna(-1))


def test_every_valid_row_scored_once_and_missing_rows_null(spark, odd):
    train, valid = train_valid(spark, odd)
    out = ln.decision_tree().fit(train).score(valid)
    ids = sorted(r[0] for r in out.select("row_id").collect())
    assert ids == sorted(r[0] for r in valid.select("row_id").collect())
    missing = valid.where(~ln.complete()).select("row_id")
    nulls = out.join(missing, "row_id", "left_semi")
    assert nulls.where(F.col("score").isNotNull()).count() == 0
    scored = out.where(F.col("score").isNotNull())
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_gram_matrix_partials_equal_direct_sums(spark, sf001):
    train, _ = train_valid(spark, sf001)
    moments = ln.class_moments(train)
    pdf = train.where(ln.complete()).select(*ln.FEATURES, "Class").toPandas()
    assert set(moments) == set(pdf["Class"].unique())
    for k, (n, s, g) in moments.items():
        x = pdf[pdf["Class"] == k][ln.FEATURES].to_numpy(float)
        assert n == len(x)
        np.testing.assert_allclose(s, x.sum(axis=0), rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(g, x.T @ x, rtol=1e-9, atol=1e-7)


def test_every_round_draws_as_many_rows_as_the_small_class():
    for total, size in ((10, 4), (997, 5), (1000, 1), (6, 6), (3, 9)):
        for round_no in range(20):
            assert equal_draw(np.arange(total), size, total, round_no, 42).sum() == min(size, total)
