"""Streaming jobs over the request log: each runs its stream to the end of
the available input and returns the state it wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rarewatch.plans.serving_jobs import production_scorer
from rarewatch.session import output_dir
from rarewatch.sources.tables import table_path
from rarewatch.streaming import serving_stream as st


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score '/predict' requests as a stream; one result per delivery."""
    base = output_dir(spark, "stream_score")
    sink, ckpt = os.path.join(base, "scores"), os.path.join(base, "checkpoint")
    q = st.start_scoring(spark, table_path(folder, "score_requests"), sink, ckpt, production_scorer(spark, folder))
    st.run_to_end(q)
    return spark.read.parquet(sink)


def prediction_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of vectors scored and flagged by the serving endpoints."""
    base = output_dir(spark, "prediction_counters")
    sink, ckpt = os.path.join(base, "totals"), os.path.join(base, "checkpoint")
    q = st.start_counters(spark, table_path(folder, "score_requests"), sink, ckpt, production_scorer(spark, folder))
    st.run_to_end(q)
    return spark.read.parquet(sink)


def probability_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative histogram of served fraud probabilities."""
    base = output_dir(spark, "probability_histogram")
    sink, ckpt = os.path.join(base, "histogram"), os.path.join(base, "checkpoint")
    q = st.start_histogram(spark, table_path(folder, "score_requests"), sink, ckpt, production_scorer(spark, folder))
    st.run_to_end(q)
    return spark.read.parquet(sink)
