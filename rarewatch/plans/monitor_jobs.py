"""Monitoring jobs: is the serving model still fit for the transactions it sees?

They compare served requests with the data the champion was trained and
validated on, replay requests and test rows with other registered versions, and
show where the champion's errors lie and which flagged transactions to review.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.columns import LABEL, PROCESSED_FEATURES
from rarewatch.functions import flag, hour_of_day, present
from rarewatch.operators.features import StandardScaling, raw_to_processed
from rarewatch.operators.ordered import GROUP, running_sums
from rarewatch.operators.sampling import stratified_split
from rarewatch.operators.serving import TreeScorer, production_version, valid_vectors
from rarewatch.operators.trees import TreeEnsemble, contribution_arrays
from rarewatch.plans.selection_jobs import (
    FALSE_NEGATIVE_COST,
    FALSE_POSITIVE_COST,
    champion_test_rows,
    champion_trial,
)
from rarewatch.plans.serving_jobs import production_scaling, production_scorer
from rarewatch.session import cut_lineage, output_dir
from rarewatch.sources import requests as rq
from rarewatch.sources import tables
from rarewatch.streaming.serving_stream import HISTOGRAM_BOUNDS, deliveries


def _business_cost() -> Column:
    missed = F.col("false_negatives") * F.lit(FALSE_NEGATIVE_COST)
    return (missed + F.col("false_positives") * F.lit(FALSE_POSITIVE_COST)).cast("long")


def served_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid vector of the single and batch endpoints with its UTC date."""
    requests = deliveries(tables.score_requests(spark, folder), ["/predict", rq.BATCH_ENDPOINT])
    valid = valid_vectors(rq.scan_requests(requests)).where(F.col("error").isNull())
    return valid.select(
        "request_id",
        "received_at",
        F.coalesce("item", F.lit(0)).cast("int").alias("item"),
        F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())).alias("arrival_date"),
        "features",
    )


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index of each day's served probabilities against the
    champion's validation scores. Half a row is added to each of the 11 bins, so
    that an empty bin stays finite; the index is null without validation scores."""
    bins = len(HISTOGRAM_BOUNDS)

    def counts(score: str) -> list[Column]:
        cell = sum(((F.col(score) > F.lit(b)).cast("int") for b in HISTOGRAM_BOUNDS), F.lit(0))
        return [F.count_if(cell == i).alias(f"_{i}") for i in range(bins)]

    runs = tables.champion_run_id(tables.model_runs(spark, folder))
    scores = tables.run_predictions(spark, folder).join(runs, "run_id", "left_semi")
    base = scores.where((F.col("split") == "valid") & present("score")).agg(*counts("score")).first()
    total = sum(base)
    served = production_scorer(spark, folder).score_vectors(served_vectors(spark, folder))
    days = served.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("served_count"), *counts("fraud_probability"))
    psi = F.lit(0.0)
    for i in range(bins):
        share = (F.col(f"_{i}") + F.lit(0.5)) / (F.col("served_count") + F.lit(bins / 2))
        expected = F.lit((base[i] + 0.5) / (total + bins / 2))
        psi = psi + (share - expected) * F.log(share / expected)
    return days.select("arrival_date", "served_count", (psi if total else F.lit(None).cast("double")).alias("psi"))


def _feature_values(rows: DataFrame, values: Column, *keys: str) -> DataFrame:
    """One row per present feature value: its position, the value and the keys."""
    long = rows.select(*keys, F.posexplode(values).alias("_feature", "_value"))
    return long.where(present("_value"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Kolmogorov-Smirnov distance between each day's served values of a feature
    and the training rows, and the day's features ranked by it.

    Between two served values the served share is constant and the training share
    only rises, so the largest distance lies at a served value or just below one:
    only the training counts there are needed, which running sums over the sorted
    distinct values give exactly. The distance is null when either side has no
    value of the feature."""
    raw = stratified_split(tables.card_txn(spark, folder)).where(F.col("split") == "train")
    train = raw_to_processed(raw, production_scaling(spark, folder))
    base = _feature_values(train, F.array(*PROCESSED_FEATURES)).groupBy("_feature", "_value").agg(
        F.count(F.lit(1)).alias("_base"), F.lit(False).alias("_served")
    )
    vectors = cut_lineage(served_vectors(spark, folder).select("arrival_date", "features"))
    served = _feature_values(vectors, F.col("features"), "arrival_date").groupBy(
        "arrival_date", "_feature", "_value"
    ).agg(F.count(F.lit(1)).alias("_count"))
    points = served.select("_feature", "_value", F.lit(0).cast("long").alias("_base"), F.lit(True).alias("_served"))
    both = base.unionByName(points).groupBy("_feature", "_value").agg(
        F.sum("_base").alias("_base"), F.max("_served").alias("_served")
    )
    ranks = running_sums(both.withColumn(GROUP, F.col("_feature").cast("string")), "_value", ["_base"])
    sizes = base.groupBy("_feature").agg(F.sum("_base").alias("_base_total"))
    at_served = ranks.where("_served").select("_feature", "_value", "_base", "cum__base")
    joined = served.join(at_served, ["_feature", "_value"]).withColumn(
        GROUP, F.concat_ws("|", F.col("arrival_date").cast("string"), F.col("_feature").cast("string"))
    )
    steps = running_sums(joined, "_value", ["_count"])
    totals = served.groupBy("arrival_date", "_feature").agg(F.sum("_count").alias("_total"))
    steps = steps.join(sizes, "_feature").join(totals, ["arrival_date", "_feature"])
    at = F.abs(F.col("cum__base") / F.col("_base_total") - F.col("cum__count") / F.col("_total"))
    below = F.abs(
        (F.col("cum__base") - F.col("_base")) / F.col("_base_total")
        - (F.col("cum__count") - F.col("_count")) / F.col("_total")
    )
    distance = steps.groupBy("arrival_date", "_feature").agg(F.max(F.greatest(at, below)).alias("ks_statistic"))
    names = F.array(*[F.lit(c) for c in PROCESSED_FEATURES])
    days = vectors.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("served_count"))
    cells = days.select("arrival_date", "served_count", F.posexplode(names).alias("_feature", "feature"))
    order = Window.partitionBy("arrival_date").orderBy(F.round("ks_statistic", 9).desc_nulls_last(), "_feature")
    return cells.join(distance, ["arrival_date", "_feature"], "left").select(
        "arrival_date", "feature", "served_count", "ks_statistic",
        F.row_number().over(order).cast("int").alias("drift_rank"),
    )


def champion_error_analysis(
    spark: SparkSession, folder: str, family: str = "boost_depth5_weighted"
) -> DataFrame:
    """The champion's errors on the test rows at its deployment threshold, by hour
    of day and by size of the amount (segments start at 0, 1, 10, 100 and 1000;
    a missing amount has a segment of its own, null)."""
    threshold = float(champion_trial(spark, folder, family)["deployment_threshold"])
    txn = tables.card_txn(spark, folder).select("row_id", "Time", "Amount")
    rows = champion_test_rows(spark, folder).join(txn, "row_id")
    amount = F.col("Amount")
    size = F.when(present("Amount"), F.when(amount < 1, 0).when(amount < 10, 1).when(amount < 100, 10)
                  .when(amount < 1000, 100).otherwise(1000))
    segments = F.array(
        F.struct(F.lit("hour").alias("dimension"), hour_of_day("Time").cast("int").alias("segment")),
        F.struct(F.lit("amount").alias("dimension"), size.cast("int").alias("segment")),
    )
    flagged = flag("score", threshold)
    missed = (F.col("y_true") == 1) & (flagged == 0)
    seen = rows.select(
        F.explode(segments).alias("s"), "y_true", missed.alias("_missed"),
        ((F.col("y_true") == 0) & (flagged == 1)).alias("_alarm"),
        F.when(missed & present("Amount"), amount).otherwise(0.0).alias("_lost"),
    )
    out = seen.groupBy("s.dimension", "s.segment").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("y_true") == 1).alias("frauds"),
        F.count_if("_missed").alias("false_negatives"),
        F.count_if("_alarm").alias("false_positives"),
        F.sum("_lost").alias("missed_amount"),
    ).withColumn("business_cost", _business_cost())
    whole = F.sum("business_cost").over(Window.partitionBy("dimension"))
    return out.select(
        "dimension", "segment", "transactions", "frauds",
        F.col("false_negatives").alias("missed_frauds"), F.col("false_positives").alias("false_alarms"),
        "missed_amount", "business_cost",
        F.when(whole > 0, F.col("business_cost") / whole).otherwise(0.0).alias("cost_share"),
    )


def flagged_review_queue(spark: SparkSession, folder: str, budget: int = 20, top_n: int = 8) -> DataFrame:
    """Each day's ``budget`` riskiest flagged transactions for analysts, with the
    ``top_n`` features that moved each score most. The number of all flagged
    transactions of the day stands beside them."""
    scorer = production_scorer(spark, folder)
    txn = tables.card_txn(spark, folder).withColumn("_day", F.floor(F.col("Time") / F.lit(86400.0)).cast("int"))
    flagged = cut_lineage(
        scorer.score_raw(txn).where(F.col("prediction") == 1)
        .select("row_id", "_day", "fraud_probability", *PROCESSED_FEATURES)
    )
    order = Window.partitionBy("_day").orderBy(F.round("fraud_probability", 9).desc(), "row_id")
    queue = flagged.withColumn("queue_rank", F.row_number().over(order).cast("int")).where(
        F.col("queue_rank") <= budget
    )
    sizes = flagged.groupBy("_day").agg(F.count(F.lit(1)).alias("flagged_that_day"))
    keys = ["_day", "queue_rank", "row_id", "fraud_probability", "flagged_that_day"]
    queue = queue.join(sizes, "_day").withColumn("_values", F.array(*PROCESSED_FEATURES))
    explained = contribution_arrays(queue, scorer.model, [*keys, "_values"])
    names = F.array(*[F.lit(c) for c in PROCESSED_FEATURES])
    entries = F.transform(
        F.arrays_zip(names.alias("feature"), F.col("_values").alias("value"), F.col("shap").alias("shap")),
        lambda e, i: F.struct((-F.abs(F.round(e["shap"], 9))).alias("size"), i.alias("position"),
                              e["feature"].alias("feature"), e["value"].alias("value"), e["shap"].alias("shap")),
    )
    top = explained.select(*keys, F.posexplode(F.slice(F.sort_array(entries), 1, top_n)).alias("_rank", "e"))
    return top.select(
        F.col("_day").alias("day"), "queue_rank", "row_id", "fraud_probability", "flagged_that_day",
        (F.col("_rank") + 1).cast("int").alias("contribution_rank"),
        "e.feature", "e.value", F.col("e.shap").alias("shap_value"),
        F.when(F.round("e.shap", 9) > 0, "increases fraud risk").otherwise("decreases fraud risk").alias("impact"),
    )


def _stored_models(spark: SparkSession, folder: str, model_ids: set[str]) -> dict[str, TreeEnsemble]:
    """The stored trees of the given models; models without any are left out."""
    nodes = tables.fitted_trees(spark, folder).where(F.col("model_id").isin(sorted(model_ids)))
    stored = [r["model_id"] for r in nodes.select("model_id").distinct().collect()]
    return {m: TreeEnsemble.from_nodes(nodes, m) for m in stored}


def promote_best_version(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the test transactions with every registered version that has trees
    and moves the cheapest of each registered name to Production. Ties go to a
    version in Production, then to the newer one. The versions table is written
    with its new stages."""
    versions = tables.model_versions(spark, folder)
    registry = versions.select(
        "version_id", "model_id", "threshold", "scaler_mean", "scaler_scale"
    ).where(F.col("model_id").isNotNull()).collect()
    models = _stored_models(spark, folder, {v["model_id"] for v in registry})
    split = stratified_split(tables.card_txn(spark, folder))
    test = cut_lineage(split.where(F.col("split") == "test").drop("split"))
    names = {(1, 1): "true_positives", (0, 1): "false_positives", (1, 0): "false_negatives", (0, 0): "true_negatives"}
    counted = spark.createDataFrame([], "version_id long, " + ", ".join(f"{n} long" for n in names.values()))
    for v in registry:
        if v["model_id"] not in models:
            continue
        scaling = StandardScaling.from_maps(dict(v["scaler_mean"]), dict(v["scaler_scale"]))
        scored = TreeScorer(scaling, models[v["model_id"]], v["threshold"]).score_raw(test)
        counted = counted.unionByName(scored.agg(
            F.lit(v["version_id"]).cast("long").alias("version_id"),
            *[F.count_if((F.col(LABEL) == y) & (F.col("prediction") == p)).alias(n) for (y, p), n in names.items()],
        ))
    out = versions.join(counted, "version_id", "left").withColumn("business_cost", _business_cost())
    order = Window.partitionBy("registered_name").orderBy(
        F.col("business_cost").asc_nulls_last(), (F.col("stage") == "Production").desc(),
        F.desc("version"), F.desc("version_id"),
    )
    scorable = F.max(F.col("business_cost").isNotNull()).over(Window.partitionBy("registered_name"))
    stage = (
        F.when(~scorable, F.col("stage"))
        .when(F.row_number().over(order) == 1, "Production")
        .when(F.col("stage") == "Production", "Archived")
        .otherwise(F.col("stage"))
    )
    out = cut_lineage(out.withColumn("stage_after", stage))
    moved = out.select(*[F.col("stage_after" if c == "stage" else c).alias(c) for c in versions.columns])
    moved.write.parquet(output_dir(spark, "promoted_versions"))
    return out.select(
        "version_id", "registered_name", "version", "threshold", *names.values(), "business_cost",
        F.col("stage").alias("stage_before"), "stage_after",
    )


def replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every served vector scored by the version that answered it and by today's
    Production version, to show which decisions would change. The answer is null
    when the version is unknown or its trees are not stored."""
    versions = tables.model_versions(spark, folder)
    registry = {v["version_id"]: (v["model_id"], float(v["threshold"]))
                for v in versions.select("version_id", "model_id", "threshold").collect()}
    models = _stored_models(spark, folder, {m for m, _ in registry.values() if m is not None})
    current = production_version(versions)["version_id"]
    vectors = served_vectors(spark, folder).join(
        tables.served_versions(spark, folder), ["request_id", "received_at"], "left"
    )

    def probabilities(x: np.ndarray, version: int) -> np.ndarray:
        model = models.get(registry.get(version, (None, 0.0))[0])
        return np.full(len(x), np.nan) if model is None else 1.0 / (1.0 + np.exp(-model.predict_margin(x)))

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.array(b["features"].tolist(), dtype=np.float64).reshape(len(b), -1)
            answered = np.full(len(b), np.nan)
            for version in b["version_id"].dropna().unique():
                rows = (b["version_id"] == version).to_numpy()
                answered[rows] = probabilities(x[rows], int(version))
            yield b.drop(columns="features").assign(_answered=answered, _current=probabilities(x, current))

    columns = vectors.select("request_id", "received_at", "item", "version_id", "features")
    schema = T.StructType([*columns.drop("features").schema.fields,
                           T.StructField("_answered", T.DoubleType()), T.StructField("_current", T.DoubleType())])
    scored = columns.mapInPandas(replay, schema)
    limits = F.create_map(*[F.lit(x) for v, (_, t) in registry.items() for x in (v, t)])
    then, now = F.nanvl("_answered", F.lit(None).cast("double")), F.nanvl("_current", F.lit(None).cast("double"))
    return scored.select(
        "request_id", "received_at", "item", "version_id",
        then.alias("answered_probability"), flag("_answered", limits[F.col("version_id")]).alias("answered_prediction"),
        now.alias("current_probability"), flag("_current", registry[current][1]).alias("current_prediction"),
    ).withColumn("decision_changed", F.col("answered_prediction") != F.col("current_prediction"))
