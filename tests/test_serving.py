"""Stored-tree scoring, contributions and request parsing."""

import itertools
import math
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from rarewatch.operators.trees import Node, TreeEnsemble
from rarewatch.plans import serving_jobs as jobs
from rarewatch.plans import serving_sql as sql

CASES = [
    (jobs.score_transactions, sql.SCORE_TRANSACTIONS_SQL),
    (jobs.model_bundle_io, sql.MODEL_BUNDLE_IO_SQL),
    (jobs.upload_scoring_report, sql.UPLOAD_SCORING_REPORT_SQL),
    (jobs.prepare_input, sql.PREPARE_INPUT_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, query, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), folder, query)


def _brute_force(model: TreeEnsemble, x: np.ndarray) -> tuple[np.ndarray, float]:
    """Shapley values by enumerating every coalition of the used features."""
    used = sorted({n.feature for t in model.trees.values() for n in t.values() if n.feature is not None})

    def value(subset):
        total = 0.0
        for nodes in model.trees.values():
            def walk(i):
                n = nodes[i]
                if n.feature is None:
                    return n.leaf
                if n.feature in subset:
                    v = x[n.feature]
                    go_left = (not math.isnan(v)) and v < n.split
                    return walk(n.left if go_left else n.right)
                lc, rc = nodes[n.left], nodes[n.right]
                return (lc.cover * walk(n.left) + rc.cover * walk(n.right)) / n.cover
            total += walk(0)
        return total

    d = len(x)
    phi = np.zeros(d)
    m = len(used)
    for i in used:
        others = [f for f in used if f != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi, value(set())


def _small_model():
    # A feature used twice on one path (feature 0), an unused feature (2).
    t0 = {
        0: Node(0, 0.5, 1, 2, None, 100.0),
        1: Node(1, -1.0, 3, 4, None, 60.0),
        2: Node(None, None, None, None, 0.7, 40.0),
        3: Node(0, 0.1, 5, 6, None, 20.0),
        4: Node(None, None, None, None, -0.2, 40.0),
        5: Node(None, None, None, None, 0.05, 5.0),
        6: Node(None, None, None, None, -0.4, 15.0),
    }
    t1 = {
        0: Node(3, 0.0, 1, 2, None, 100.0),
        1: Node(None, None, None, None, 0.3, 30.0),
        2: Node(1, 2.0, 3, 4, None, 70.0),
        3: Node(None, None, None, None, -0.1, 50.0),
        4: Node(None, None, None, None, 0.0, 20.0),
    }
    return TreeEnsemble({0: t0, 1: t1}, ["a", "b", "c", "d"])


def test_contributions_equal_brute_force_shapley():
    model = _small_model()
    rng = np.random.default_rng(7)
    x = rng.normal(size=(25, 4))
    x[3, 0] = np.nan  # a missing value goes right
    phi, base = model.contributions(x)
    for r in range(len(x)):
        want, want_base = _brute_force(model, x[r])
        assert np.allclose(phi[r], want, atol=1e-12)
        assert abs(base - want_base) < 1e-12
    assert np.all(phi[:, 2] == 0)


def test_contributions_of_many_rows_take_little_memory():
    model = _small_model()
    x = np.random.default_rng(8).normal(size=(50_000, 4))
    tracemalloc.start()
    phi, _ = model.contributions(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * phi.nbytes
    single = [model.contributions(x[i : i + 1])[0] for i in range(0, len(x), 5000)]
    np.testing.assert_allclose(phi[::5000], np.concatenate(single))


def test_contributions_sum_to_margin(spark, sf001):
    contrib = jobs.tree_contributions(spark, sf001)
    sums = contrib.groupBy("row_id").agg(
        (F.sum("shap_value") + F.first("base_value")).alias("total"), F.count(F.lit(1)).alias("n")
    )
    scored = jobs.score_transactions(spark, sf001).select("row_id", "margin")
    j = sums.join(scored, "row_id").toPandas()
    assert len(j) == duck(sf001, "SELECT count(*) AS n FROM card_txn")["n"][0]
    assert (j["n"] == 32).all()
    assert np.allclose(j["total"], j["margin"], atol=1e-9)


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, received_at timestamp, endpoint string, body string"
    )


def test_validate_strict_fails(spark, sf001):
    with pytest.raises(Exception):
        jobs.validate_features(spark, sf001, strict=True).collect()
    lax = jobs.validate_features(spark, sf001).toPandas()
    bad = lax[~lax["valid"]]
    assert all(e == f"Expected 32 features, got {n}." for e, n in zip(bad["error"], bad["n_features"]))


def test_explain_top_features(spark, sf001):
    out = jobs.explain_top_features(spark, sf001).toPandas()
    ok = out[out["error"].isna()]
    assert (ok.groupby(["request_id", "received_at"]).size() == 8).all()
    for _, g in ok.groupby(["request_id", "received_at"]):
        a = g.sort_values("rank")["shap_value"].abs().to_numpy()
        assert (np.diff(a) <= 1e-15).all()
    assert out[out["error"].notna()]["rank"].isna().all()


def test_batch_walk_equals_expression(spark):
    model = _small_model()
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 4))
    x[5, 0] = np.nan
    df = spark.createDataFrame([tuple(float(v) for v in r) for r in x], "a double, b double, c double, d double")
    by_expr = df.select(model.margin(["a", "b", "c", "d"]).alias("m")).toPandas()["m"].to_numpy()
    assert np.allclose(by_expr, model.predict_margin(x))
