"""Serving: the registered production model, batch and request scoring, and
a saved scoring unit (scaling plus trees) that reloads without the original
objects."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rarewatch.columns import PROCESSED_FEATURES, RAW_FEATURES
from rarewatch.functions import risk_level
from rarewatch.operators.features import StandardScaling, raw_to_processed
from rarewatch.operators.trees import TreeEnsemble, margin_batches


def production_version(versions: DataFrame, stage: str = "Production") -> Row:
    """The version in ``stage`` with the highest version number, then the
    latest registration: one small configuration row."""
    row = (
        versions.where(F.col("stage") == stage)
        .orderBy(F.desc("version"), F.desc("registered_at"), F.desc("version_id"))
        .limit(1)
        .first()
    )
    if row is None:
        raise ValueError(f"no model version in stage {stage}")
    return row


class TreeScorer:
    """Scaling of the raw columns plus a stored tree ensemble and a threshold."""

    # Models up to this many nodes are compiled into nested CASE column
    # expressions (JVM-side). Larger ones would exceed the 64 KB limit of
    # generated methods, so their trees walk level by level in Arrow batches.
    expression_node_limit = 400

    def __init__(self, scaling: StandardScaling, model: TreeEnsemble, threshold: float, high: float = 0.80):
        self.scaling = scaling
        self.model = model
        self.threshold = float(threshold)
        self.high = float(high)

    @classmethod
    def from_registry(cls, versions: DataFrame, nodes: DataFrame, stage: str = "Production") -> "TreeScorer":
        v = production_version(versions, stage)
        if v["model_id"] is None:
            raise ValueError(f"version {v['version_id']} has no stored trees")
        scaling = StandardScaling.from_maps(dict(v["scaler_mean"]), dict(v["scaler_scale"]))
        return cls(scaling, TreeEnsemble.from_nodes(nodes, v["model_id"]), v["threshold"])

    def prepare(self, raw: DataFrame) -> DataFrame:
        """Raw transactions to the 32 processed features."""
        return raw_to_processed(raw, self.scaling)

    def score_processed(self, df: DataFrame, feature_cols=PROCESSED_FEATURES) -> DataFrame:
        """Adds margin, fraud_probability, prediction, risk_level, threshold."""
        prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
        pred = (F.col("fraud_probability") >= F.lit(self.threshold)).cast("int")
        if self.model.node_count() > self.expression_node_limit:
            with_margin = margin_batches(df, self.model, list(feature_cols))
        else:
            with_margin = df.withColumn("margin", self.model.margin(list(feature_cols)))
        return (
            with_margin
            .withColumn("fraud_probability", prob)
            .withColumn("prediction", pred)
            .withColumn("risk_level", risk_level("fraud_probability", "prediction", self.high))
            .withColumn("threshold", F.lit(self.threshold))
        )

    def score_vectors(self, df: DataFrame, vector: str = "features") -> DataFrame:
        """Scores a column of 32-value processed vectors (no scaling)."""
        named = df.withColumns({c: F.col(vector)[i] for i, c in enumerate(PROCESSED_FEATURES)})
        return self.score_processed(named).drop(*PROCESSED_FEATURES)

    def score_raw(self, raw: DataFrame) -> DataFrame:
        return self.score_processed(self.prepare(raw))

    # A saved unit: three small tables written with Spark.
    def save(self, spark: SparkSession, path: str) -> str:
        self.scaling.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaling")
        spark.createDataFrame(
            self.model.to_records(),
            "tree_id int, node_id int, feature_index int, split_value double, "
            "left_child int, right_child int, leaf_value double, cover double",
        ).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
        meta = {
            "threshold": self.threshold,
            "high": self.high,
            "features": self.model.feature_names,
            "raw_features": RAW_FEATURES,
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite"
        ).json(f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeScorer":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        scaling = StandardScaling.from_frame(spark.read.parquet(f"{path}/scaling"))
        recs = [tuple(r) for r in spark.read.parquet(f"{path}/trees").collect()]
        model = TreeEnsemble.from_records(recs, meta["features"])
        return cls(scaling, model, meta["threshold"], meta["high"])


def valid_vectors(parsed: DataFrame, expected: int = 32) -> DataFrame:
    """Adds ``error`` for anything but a list of exactly ``expected`` numbers."""
    bad_len = F.concat(
        F.lit(f"Expected {expected} features, got "), F.col("n_features").cast("string"), F.lit(".")
    )
    return parsed.withColumn(
        "error",
        F.when(F.col("features").isNull(), F.coalesce(F.col("error"), F.lit("unreadable request")))
        .when(F.col("n_features") != expected, bad_len),
    )


def score_requests(parsed: DataFrame, scorer: TreeScorer, expected: int = 32) -> DataFrame:
    """Scores valid vectors; invalid ones keep null results and an error."""
    checked = valid_vectors(parsed, expected)
    ok = F.col("error").isNull()
    vec = F.when(ok, F.col("features"))
    scored = scorer.score_vectors(checked.withColumn("_vec", vec), "_vec").drop("_vec")
    out_cols = ["margin", "fraud_probability", "prediction", "risk_level", "threshold"]
    return scored.withColumns({c: F.when(ok, F.col(c)) for c in out_cols})
