"""New versions in the model registry: the table of versions and the stored trees."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.columns import PROCESSED_FEATURES
from rarewatch.operators.features import StandardScaling
from rarewatch.operators.trees import NODE_TABLE, TreeEnsemble

SIGNATURE = json.dumps({
    "inputs": [{"name": c, "type": "double"} for c in PROCESSED_FEATURES],
    "outputs": [{"name": "fraud_probability", "type": "double"}],
})


def next_version(
    versions: DataFrame, name: str, *, source_run_id: str, model_id: str | None, threshold: float, threshold_source: str,
    stage: str, scaling: StandardScaling, examples: DataFrame,
) -> DataFrame:
    """One row like those of ``versions``: the version after the highest that
    ``name`` has, or version 1. ``examples`` are a few processed rows."""
    top = versions.agg(
        F.max("version_id").alias("id"), F.max(F.when(F.col("registered_name") == name, F.col("version"))).alias("version")
    ).first()
    row = {
        "version_id": (top["id"] or 0) + 1, "registered_name": name, "version": (top["version"] or 0) + 1,
        "source_run_id": source_run_id, "model_id": model_id, "threshold": float(threshold),
        "threshold_source": threshold_source, "stage": stage, "registered_at": datetime.now(timezone.utc),
        "signature": SIGNATURE, "input_example": json.dumps([list(r) for r in examples.select(*PROCESSED_FEATURES).collect()]),
        "scaler_mean": scaling.mean, "scaler_scale": scaling.scale,
    }
    return versions.sparkSession.createDataFrame([tuple(row[c] for c in versions.columns)], versions.schema)


def promoted(versions: DataFrame, new: DataFrame) -> DataFrame:
    """``versions`` with ``new`` in Production in place of the version of its name that was there."""
    name = new.first()["registered_name"]
    leaves = (F.col("registered_name") == name) & (F.col("stage") == "Production")
    return versions.withColumn("stage", F.when(leaves, "Archived").otherwise(F.col("stage"))).unionByName(
        new.withColumn("stage", F.lit("Production"))
    )


def stored_trees(nodes: DataFrame, model: TreeEnsemble, model_id: str) -> DataFrame:
    """The nodes of a newly fitted model, like the rows of ``nodes``."""
    names = F.array(*map(F.lit, model.feature_names))
    found = nodes.sparkSession.createDataFrame(model.to_records(), NODE_TABLE)
    return found.withColumns({"model_id": F.lit(model_id), "feature_name": F.get(names, "feature_index")}).select(*nodes.columns)
