"""Readers for the Parquet tables of a data folder.

Each reader is a lazy scan, so filters and projections applied later reach
the Parquet reader (pushed filters, pruned columns).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "card_txn",
    "run_predictions",
    "score_requests",
    "served_versions",
    "model_catalog",
    "model_runs",
    "model_versions",
    "fitted_trees",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def card_txn(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txn")


def run_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scores; an exactly repeated row counts once."""
    return read_table(spark, folder, "run_predictions").dropDuplicates(["run_id", "row_id"])


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The run log; a run exported twice counts once."""
    return read_table(spark, folder, "model_runs").dropDuplicates(["run_id"])


def model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_catalog")


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_versions")


def fitted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fitted_trees").dropDuplicates(["model_id", "tree_id", "node_id"])


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests as received; an exact re-delivery counts once."""
    return read_table(spark, folder, "score_requests").dropDuplicates()


def served_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The version that answered each delivery; a repeated row counts once."""
    return read_table(spark, folder, "served_versions").dropDuplicates(["request_id", "received_at"])


def champion_run_id(runs: DataFrame) -> DataFrame:
    """One-row frame with the run of the champion hold-out experiment."""
    return runs.where(F.col("experiment") == "champion_holdout").select("run_id")
