"""What learners and scorecards return, against NumPy on the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarewatch.operators import evaluation as ev
from rarewatch.operators import learners as ln
from rarewatch.operators.boosting import StumpBoost, balanced_bags, bins_of
from rarewatch.plans import evaluation_jobs, model_jobs


@pytest.fixture(scope="module")
def data(spark, sf001):
    train, valid = model_jobs.train_valid(spark, sf001)
    return train.where(ln.complete()).persist(), valid.where(ln.complete()).persist()


def arrays(rows):
    frame = rows.orderBy("row_id").toPandas()
    return frame[ln.FEATURES].to_numpy(float), frame["Class"].to_numpy()


def scores(learner, rows):
    return learner.score(rows).orderBy("row_id").toPandas()["score"].to_numpy()


def test_ridge_solves_the_weighted_normal_equations(data):
    train, valid = data
    (x, y), (new, _) = arrays(train), arrays(valid)
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    centre, middle = np.average(x, 0, weight), np.average(2 * y - 1, weights=weight)
    left = (x - centre).T @ ((x - centre) * weight[:, None]) + np.eye(x.shape[1])
    margin = (new - centre) @ np.linalg.solve(left, (x - centre).T @ (weight * (2 * y - 1 - middle)))
    np.testing.assert_allclose(scores(model_jobs.fit_ridge(train), valid), (margin - margin.min()) / np.ptp(margin), atol=1e-6)


def test_ensemble_of_bags_is_their_mean(data):
    train, valid = data
    bags = balanced_bags(train, 3)
    both = StumpBoost(12, 0.3, bags=3).fit(train, bags)
    x, _ = arrays(valid)
    alone = []
    for b in range(3):
        rows = train.join(bags.where(F.col("_bag") == b).select("row_id"), "row_id")
        frauds = rows.where("Class = 1").count()
        assert rows.count() == 2 * frauds > 0
        one = StumpBoost(12, 0.3)
        one.edges, one.stumps = both.edges, [both.stumps[b]]
        alone.append(one.decision(bins_of(x, one.edges)))
    assert len({tuple(map(tuple, s)) for s in both.stumps}) == 3
    np.testing.assert_allclose(scores(both, valid), np.mean(alone, axis=0))


def test_scorecard_equals_a_plain_sweep(spark):
    rng = np.random.default_rng(5)
    y = (rng.random(500) < 0.1).astype(int)
    s = np.clip(y * 0.3 + rng.random(500) * 0.7, 0, 1).round(3)
    rows = spark.createDataFrame([("a", i, int(c), float(v)) for i, (c, v) in enumerate(zip(y, s))],
                                 "run_id string, row_id long, y_true int, score double")
    card = ev.scorecard(rows).first()
    grid = [(k - 1) * 0.01 + 0.01 for k in range(1, 100)]

    def at(t):
        tp, fp, fn = (int((f & (y == c)).sum()) for f, c in ((s >= t, 1), (s >= t, 0), (s < t, 1)))
        return 2 * tp / max(2 * tp + fp + fn, 1), 5000 * fn + 100 * fp, fp, fn

    f1 = max(grid, key=lambda t: (round(at(t)[0], 12), -t))
    cost = min(grid, key=lambda t: (at(t)[1], t))
    assert (card["best_f1_threshold"], card["best_f1_f1_score"]) == pytest.approx((f1, at(f1)[0]))
    assert (card["best_cost_threshold"], card["minimum_business_cost"]) == (pytest.approx(cost), at(cost)[1])
    assert (card["default_false_positives"], card["default_false_negatives"]) == at(0.5)[2:]


def test_leaderboard_is_sorted_and_complete(spark, sf001):
    cards = [c for c in evaluation_jobs.run_scorecards(spark, sf001).collect() if c["default_pr_auc"] is not None]
    got = evaluation_jobs.leaderboard(spark, sf001).orderBy("rank").collect()
    benchmark = {r["run_id"] for r in evaluation_jobs.tables.model_runs(spark, sf001).where("experiment = 'model_benchmark'").collect()}
    order = sorted((c for c in cards if c["run_id"] in benchmark), key=lambda c: (
        -c["default_pr_auc"], -c["best_f1_f1_score"], -c["best_cost_recall"], c["model_name"], c["run_id"]))
    assert [(r["rank"], r["run_id"]) for r in got] == [(i, c["run_id"]) for i, c in enumerate(order[:20], 1)]
