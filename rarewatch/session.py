"""Session helpers: shared checkpoint and output folders.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``. Only a local session (tests, a laptop) gets a
folder of our own when that setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a shared folder is required on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="rarewatch-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's reports, beside the shared checkpoints."""
    base = spark.conf.get("spark.rarewatch.output.dir", None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "rarewatch-output")
    return os.path.join(base, f"{job}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint so that recomputation after
    an executor loss reads the same rows in the same partitions."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Input for a CPU-heavy Arrow pass. A small table scanned into fewer
    partitions than the cluster has cores is spread round-robin over the
    cores; a large input keeps its scan partitions and is not shuffled.
    A streaming frame keeps the partitioning of its micro-batches."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
