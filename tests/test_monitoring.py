"""Monitoring jobs: brute-force values and the rules that every result keeps."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarewatch.columns import PROCESSED_FEATURES
from rarewatch.operators.features import raw_to_processed
from rarewatch.operators.ordered import GROUP, running_sums
from rarewatch.operators.sampling import stratified_split
from rarewatch.plans import monitor_jobs, serving_jobs
from rarewatch.sources import tables


def test_running_sums_of_a_hot_group(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 10 > 0, "hot").otherwise("cold").alias(GROUP), "id", (F.col("id") % 3).alias("w")
    ).repartition(7)
    got = running_sums(rows, "id", ["w"]).toPandas().sort_values("id")
    assert (got["cum_w"] == got.groupby(GROUP)["w"].cumsum()).all()


def test_score_drift_counts_every_served_vector(spark, odd):
    got = monitor_jobs.score_drift(spark, odd).toPandas()
    assert got["served_count"].sum() == monitor_jobs.served_vectors(spark, odd).count()
    assert (got["psi"] >= 0).all()


def test_feature_drift_equals_brute_force(spark, odd):
    got = monitor_jobs.feature_drift(spark, odd).toPandas()
    raw = stratified_split(tables.card_txn(spark, odd)).where("split = 'train'")
    train = raw_to_processed(raw, serving_jobs.production_scaling(spark, odd)).toPandas()
    served = monitor_jobs.served_vectors(spark, odd).select("arrival_date", "features").toPandas()
    assert len(got) == 32 * served["arrival_date"].nunique()
    for day, rows in served.groupby("arrival_date"):
        x = np.array(rows["features"].tolist(), dtype=float)
        mine = got[got["arrival_date"] == day].set_index("feature")
        for i in (0, 1, 8, 29, 31):
            base = np.sort(train[PROCESSED_FEATURES[i]].dropna().to_numpy(float))
            sample = np.sort(x[:, i][~np.isnan(x[:, i])])
            at = np.union1d(base, sample)
            gap = np.abs(np.searchsorted(base, at, "right") / len(base) - np.searchsorted(sample, at, "right") / len(sample))
            assert mine.loc[PROCESSED_FEATURES[i], "ks_statistic"] == pytest.approx(gap.max(), abs=1e-9)


def test_error_analysis_has_equal_totals(spark, odd):
    got = monitor_jobs.champion_error_analysis(spark, odd).toPandas()
    both = got.groupby("dimension")[["transactions", "frauds", "missed_frauds", "false_alarms", "business_cost"]].sum()
    assert (both.loc["hour"] == both.loc["amount"]).all()


def test_review_queue_keeps_the_riskiest(spark, odd):
    got = monitor_jobs.flagged_review_queue(spark, odd, budget=3).toPandas()
    scored = serving_jobs.production_scorer(spark, odd).score_raw(
        tables.card_txn(spark, odd).withColumn("_day", F.floor(F.col("Time") / 86400).cast("int"))
    ).where("prediction = 1").select("_day", "row_id", "fraud_probability").toPandas()
    scored["p"] = -scored["fraud_probability"].round(9)
    want = scored.sort_values(["_day", "p", "row_id"]).groupby("_day").head(3)
    first = got[got["contribution_rank"] == 1]
    assert set(first["row_id"]) == set(want["row_id"]) and len(got) == 8 * len(want)
    sizes = first.groupby("day")["flagged_that_day"].first()
    assert (sizes == scored.groupby("_day").size()).all()
    size = got.sort_values(["row_id", "contribution_rank"]).assign(a=lambda d: d["shap_value"].abs().round(9))
    assert (size.groupby("row_id")["a"].diff().dropna() <= 0).all()


def test_promotion_leaves_one_version_in_production(spark, odd):
    got = monitor_jobs.promote_best_version(spark, odd).toPandas()
    scorable = got[got["business_cost"].notna()]
    for name, rows in scorable.groupby("registered_name"):
        winner = got[(got["registered_name"] == name) & (got["stage_after"] == "Production")]
        assert len(winner) == 1 and winner["business_cost"].iloc[0] == rows["business_cost"].min()


def test_replay_agrees_where_production_answered(spark, odd):
    got = monitor_jobs.replay_requests(spark, odd).toPandas()
    assert len(got) == monitor_jobs.served_vectors(spark, odd).count()
    current = serving_jobs.production_version(tables.model_versions(spark, odd))["version_id"]
    assert not got[got["version_id"] == current]["decision_changed"].astype(bool).any()
    assert got[got["version_id"].isna()]["answered_probability"].isna().all()
