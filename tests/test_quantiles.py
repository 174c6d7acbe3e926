"""Exact quantiles of groups large enough to be bracketed by a sketch first."""

import numpy as np
import pandas as pd

from rarewatch.operators.quantiles import bracketed, exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.501, 0.75, 1.0]


def test_bracketed_quantiles_are_exact_and_shuffle_few_values(spark):
    rng = np.random.default_rng(1)
    groups = {
        "smooth": rng.normal(size=60_000),
        "half zeros": rng.lognormal(size=50_000) * (rng.random(50_000) < 0.5),
        None: rng.integers(0, 3, 40_000).astype(float),
        "small": rng.normal(size=11),
    }
    rows = pd.concat([pd.DataFrame({"g": [g] * len(x), "x": x}) for g, x in groups.items()])
    df = spark.createDataFrame(rows.sample(frac=1.0, random_state=0), "g string, x double").repartition(7)
    names = [f"q{i}" for i in range(len(PROBS))]
    got = {r["g"]: [r[n] for n in names] for r in exact_quantiles(df, ["g"], "x", PROBS, names).collect()}
    assert got.keys() == groups.keys()
    for g, x in groups.items():
        np.testing.assert_allclose(got[g], np.quantile(x, PROBS), rtol=1e-12)

    left = bracketed(df.where("g = 'smooth'"), ["g"], "x", [0.25, 0.5, 0.75])
    assert left.count() == 60_000
    assert left.select("_v").distinct().count() < 0.02 * 60_000
