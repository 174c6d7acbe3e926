"""Serving jobs: score transactions and requests with the registered model,
explain them, and prepare uploaded or typed input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.columns import PROCESSED_FEATURES, RAW_FEATURES
from rarewatch.operators.features import (
    FORMAT_PROCESSED,
    FORMAT_RAW,
    StandardScaling,
    prepare_input as prepare_frame,
    time_features,
)
from rarewatch.operators.serving import TreeScorer, production_version, score_requests
from rarewatch.operators.trees import contribution_arrays
from rarewatch.session import output_dir
from rarewatch.sources import requests as rq
from rarewatch.sources import tables
from rarewatch.sources.reports import write_report


def production_scorer(spark: SparkSession, folder: str) -> TreeScorer:
    return TreeScorer.from_registry(tables.model_versions(spark, folder), tables.fitted_trees(spark, folder))


def production_scaling(spark: SparkSession, folder: str) -> StandardScaling:
    v = production_version(tables.model_versions(spark, folder))
    return StandardScaling.from_maps(dict(v["scaler_mean"]), dict(v["scaler_scale"]))


SCORE_COLUMNS = ["row_id", "margin", "fraud_probability", "prediction", "risk_level", "threshold"]


def score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction scored by the production model; also written as Parquet."""
    scorer = production_scorer(spark, folder)
    scored = scorer.score_raw(tables.card_txn(spark, folder)).select(*SCORE_COLUMNS)
    path = output_dir(spark, "scored_transactions")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tree_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Per (transaction, feature): value, exact tree contribution and base value."""
    scorer = production_scorer(spark, folder)
    prepared = scorer.prepare(tables.card_txn(spark, folder)).select(
        "row_id", F.array(*PROCESSED_FEATURES).alias("_vals"), *PROCESSED_FEATURES
    )
    # The values ride along through the Arrow pass: no join back on row_id.
    j = contribution_arrays(prepared, scorer.model, ["row_id", "_vals"])
    names = F.array(*[F.lit(c) for c in PROCESSED_FEATURES])
    return j.select(
        "row_id",
        "base_value",
        F.posexplode(F.arrays_zip(names.alias("feature"), F.col("_vals").alias("value"), F.col("shap").alias("shap_value"))),
    ).select("row_id", "col.feature", "col.value", "col.shap_value", "base_value")


def scan_requests(spark: SparkSession, folder: str) -> DataFrame:
    return rq.scan_requests(tables.score_requests(spark, folder))


def parse_feature_text(spark: SparkSession, folder: str) -> DataFrame:
    return rq.parse_feature_text(tables.score_requests(spark, folder))


def validate_features(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Length check of each parsed vector (32 expected)."""
    parsed = scan_requests(spark, folder).where(F.col("features").isNotNull()).drop("error")
    return rq.validate_lengths(parsed, 32, strict).select(
        "request_id", "received_at", "item", "n_features", "valid", "error"
    )


def vector_to_features(spark: SparkSession, folder: str) -> DataFrame:
    """Typed form vectors of 32 processed or 30 raw values as named columns."""
    parsed = parse_feature_text(spark, folder).where(
        F.col("error").isNull() & F.col("n_values").isin(30, 32)
    )
    scaling = production_scaling(spark, folder)
    proc = parsed.where(F.col("n_values") == 32).select(
        "request_id",
        "received_at",
        F.lit(FORMAT_PROCESSED).alias("format"),
        *[F.col("values")[i].alias(c) for i, c in enumerate(PROCESSED_FEATURES)],
    )
    raw = parsed.where(F.col("n_values") == 30).select(
        "request_id",
        "received_at",
        F.lit(FORMAT_RAW).alias("format"),
        *[F.col("values")[i].alias(c) for i, c in enumerate(RAW_FEATURES)],
    )
    raw = scaling.transform(time_features(raw)).select(
        "request_id", "received_at", "format", *PROCESSED_FEATURES
    )
    return proc.unionByName(raw)


def prepare_input(spark: SparkSession, folder: str) -> DataFrame:
    """card_txn taken as an uploaded table: detected format, model-ready columns."""
    return prepare_frame(tables.card_txn(spark, folder), production_scaling(spark, folder))


def serve_batch_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """One answer per item of each batch request; scored and flagged counts are
    written as a monitoring table."""
    reqs = tables.score_requests(spark, folder).where(F.col("endpoint") == rq.BATCH_ENDPOINT)
    parsed = rq.scan_requests(reqs)
    scored = score_requests(parsed, production_scorer(spark, folder)).select(
        "request_id", "received_at", "item", "fraud_probability", "prediction", "risk_level", "threshold", "error"
    )
    scored = scored.persist()
    counts = scored.agg(
        F.count_if(F.col("error").isNull()).alias("predictions_total"),
        F.count_if(F.col("prediction") == 1).alias("fraud_flags_total"),
    )
    counts.write.mode("overwrite").parquet(output_dir(spark, "batch_prediction_counters"))
    return scored


def explain_top_features(spark: SparkSession, folder: str, top_n: int = 8) -> DataFrame:
    """For each valid '/explain' request, the top contributions with direction."""
    reqs = tables.score_requests(spark, folder).where(F.col("endpoint") == "/explain")
    scorer = production_scorer(spark, folder)
    scored = score_requests(rq.scan_requests(reqs), scorer)
    ok = scored.where(F.col("error").isNull())
    keep = ["request_id", "received_at", "item", "features", "fraud_probability", "prediction", "risk_level", "threshold"]
    named = ok.select(*keep, *[F.col("features")[i].alias(c) for i, c in enumerate(PROCESSED_FEATURES)])
    contrib = contribution_arrays(named, scorer.model, keep)
    names = F.array(*[F.lit(c) for c in PROCESSED_FEATURES])
    ranked = contrib.withColumn(
        "_entries",
        F.transform(
            F.arrays_zip(names.alias("feature"), F.col("features").alias("value"), F.col("shap").alias("shap_value")),
            lambda e, i: F.struct(
                (-F.abs(e["shap_value"])).alias("k1"),
                i.alias("k2"),
                e["feature"].alias("feature"),
                e["value"].alias("value"),
                e["shap_value"].alias("shap_value"),
            ),
        ),
    )
    top = ranked.select(
        "request_id",
        "received_at",
        "fraud_probability",
        "prediction",
        "risk_level",
        "threshold",
        "base_value",
        F.posexplode(F.slice(F.sort_array("_entries"), 1, top_n)).alias("_pos", "_e"),
    ).select(
        "request_id",
        "received_at",
        "fraud_probability",
        "prediction",
        "risk_level",
        "threshold",
        "base_value",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e.feature").alias("feature"),
        F.col("_e.value").alias("value"),
        F.col("_e.shap_value").alias("shap_value"),
        F.when(F.col("_e.shap_value") > 0, F.lit("increases fraud risk"))
        .otherwise(F.lit("decreases fraud risk"))
        .alias("impact"),
        F.lit(None).cast("string").alias("error"),
    )
    bad = scored.where(F.col("error").isNotNull()).select(
        "request_id",
        "received_at",
        F.lit(None).cast("double").alias("fraud_probability"),
        F.lit(None).cast("int").alias("prediction"),
        F.lit(None).cast("string").alias("risk_level"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("double").alias("base_value"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("feature"),
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("shap_value"),
        F.lit(None).cast("string").alias("impact"),
        "error",
    )
    return top.unionByName(bad)


def upload_scoring_report(spark: SparkSession, folder: str) -> DataFrame:
    """card_txn as an uploaded file: format, rows scored, flags and accuracy.
    Per-row predictions with the actual class are written as CSV."""
    scorer = production_scorer(spark, folder)
    prepared = prepare_frame(tables.card_txn(spark, folder), scorer.scaling)
    scored = scorer.score_processed(prepared).select(
        "row_id", "format", "fraud_probability", "prediction", "risk_level", "actual_class"
    )
    write_report(scored, output_dir(spark, "upload_predictions"), small=False)
    agg = scored.groupBy("format").agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.count_if(F.col("prediction") == 1).alias("flagged"),
        F.count_if(F.col("prediction") == F.col("actual_class")).alias("correct"),
    )
    return agg.select(
        "format",
        F.col("rows_scored").cast("long").alias("rows_scored"),
        F.col("flagged").cast("long").alias("flagged"),
        (F.col("flagged") / F.col("rows_scored")).alias("flag_rate"),
        F.col("correct").cast("long").alias("correct"),
        (F.col("correct") / F.col("rows_scored")).alias("accuracy"),
    )


def model_bundle_io(spark: SparkSession, folder: str) -> DataFrame:
    """Save the production scaling and trees as one unit, reload it from the
    folder alone and score every transaction with the reloaded unit."""
    path = output_dir(spark, "scoring_unit")
    production_scorer(spark, folder).save(spark, path)
    loaded = TreeScorer.load(spark, path)
    return loaded.score_raw(tables.card_txn(spark, folder)).select("row_id", "fraud_probability", "prediction")
