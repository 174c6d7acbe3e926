"""Bootstrap intervals against plain resampling."""

import numpy as np
import pytest

from rarewatch.operators import confidence
from rarewatch.plans import evaluation_jobs


def average_precision(score, fraud, times):
    if not times[fraud].sum():
        return None
    value = 0.0
    for s in np.unique(score[fraud]):
        above = score >= s
        value += times[(score == s) & fraud].sum() * times[above & fraud].sum() / max(times[above].sum(), 1)
    return value / times[fraud].sum()


@pytest.fixture(scope="module")
def runs():
    """Made-up scores with ties; one run has no fraud."""
    rng = np.random.default_rng(1)
    fraud = rng.random(400) < 0.05
    return fraud, {"good": (fraud + rng.normal(size=400)).round(1), "poor": (fraud * 0.5 + rng.normal(size=400)).round(1),
                   "flat": np.zeros(400)}


@pytest.fixture(scope="module")
def table(spark, runs):
    fraud, scores = runs
    rows = [(r, i, int(y), float(s)) for r, own in scores.items() for i, (y, s) in enumerate(zip(fraud, own))]
    rows += [("none", i, 0, 0.5) for i in range(9)]
    return spark.createDataFrame(rows, "run_id string, row_id long, y_true int, score double").repartition(5)


def test_each_resample_has_the_average_precision_of_its_rows(spark, runs, table):
    fraud, scores = runs
    got = {(x.run_id, x.resample): x.value for x in confidence.resampled_precision(table, 130, 7).collect()}
    times = np.hstack([confidence.draws(np.arange(400), c, 7) for c in (0, 1)])
    want = {(r, k): average_precision(s, fraud, times[:, k]) for r, s in scores.items() for k in range(130)}
    assert got.keys() == {k for k, v in want.items() if v is not None}
    np.testing.assert_allclose([got[k] for k in got], [want[k] for k in got])


def test_intervals_agree_with_plain_resampling(spark, runs, table):
    fraud, scores = runs
    rng = np.random.default_rng(2)
    drawn = [np.bincount(rng.integers(0, 400, 400), minlength=400) for _ in range(3000)]
    plain = {r: np.array([average_precision(s, fraud, t) for t in drawn]) for r, s in scores.items()}
    got = {x.run_id: x for x in confidence.precision_intervals(table).collect()}
    assert got["none"].pr_auc is None and got["none"].lower is None and got["none"].gap_upper is None
    assert got["good"].gap == got["good"].gap_lower == got["good"].gap_upper == 0
    for r, values in plain.items():
        for found, exact in (((got[r].lower, got[r].upper), values), ((got[r].gap_lower, got[r].gap_upper), plain["good"] - values)):
            low = np.quantile(exact, (0.005, 0.045)), np.quantile(exact, (0.955, 0.995))
            assert all(a - 1e-9 <= x <= b + 1e-9 for x, (a, b) in zip(found, low))


def test_job_covers_every_run(spark, sf001):
    exact = {x.run_id: x.average_precision for x in evaluation_jobs.average_precision(spark, sf001).collect()}
    got = evaluation_jobs.leaderboard_confidence(spark, sf001, 200).collect()
    assert len(got) > 30 and all(x.pr_auc == pytest.approx(exact[x.run_id]) for x in got)
    assert all(x.lower <= x.upper and x.gap >= -1e-9 for x in got)
