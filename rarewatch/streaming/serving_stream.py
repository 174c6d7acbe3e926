"""Request scoring and serving monitors as Structured Streaming queries.

Requests are read as a file stream with a declared schema. An exact
re-delivery (same request id and arrival time) is dropped with streaming
de-duplication; a retry arrives later and is answered again. The state keeps
every delivery's id and time, without a watermark, since a request counts
however late its file comes. It lies in a disk-based store that writes its
changes to the checkpoint, so it may outgrow the executors' memory. Scores go to a Parquet sink
(exactly once through the sink log and the checkpoint); the counters and the
probability histogram are streaming aggregates whose state lives in the
checkpoint and whose totals are published after every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.operators.serving import TreeScorer, score_requests
from rarewatch.sources import requests as rq

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

HISTOGRAM_BOUNDS = [0.01, 0.05, 0.10, 0.20, 0.40, 0.60, 0.80, 0.90, 0.95, 0.99, float("inf")]


STATE = "spark.sql.streaming.stateStore."
ON_DISK = {
    f"{STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE}rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk. A query that has a
    checkpoint goes on with the kind of store that it began with."""
    before = {name: spark.conf.get(name, None) for name in ON_DISK}
    for name, value in ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def request_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Request files as a stream: ``source`` is a folder, a glob, or one file."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_as_glob(source))


def _as_glob(path: str) -> str:
    """A file stream takes a plain path as its partition base, which must be
    a folder; a one-character class turns a single file's path into a glob
    that matches exactly that file."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def deliveries(requests: DataFrame, endpoints) -> DataFrame:
    """One row per distinct (request id, arrival) of the given endpoints."""
    sel = requests.where(F.col("endpoint").isin(*endpoints))
    return sel.dropDuplicates(["request_id", "received_at"])


def scored_single_requests(requests: DataFrame, scorer: TreeScorer) -> DataFrame:
    """'/predict' deliveries scored; anything but 32 numbers gets an error."""
    parsed = rq.scan_requests(deliveries(requests, ["/predict"]))
    return score_requests(parsed, scorer).select(
        "request_id", "received_at", "fraud_probability", "prediction", "risk_level", "threshold", "error"
    )


def served_vectors(requests: DataFrame, scorer: TreeScorer) -> DataFrame:
    """Every valid vector scored by the single and batch endpoints."""
    parsed = rq.scan_requests(deliveries(requests, ["/predict", rq.BATCH_ENDPOINT]))
    scored = score_requests(parsed, scorer)
    return scored.where(F.col("error").isNull()).select("fraud_probability", "prediction")


def start_scoring(
    spark: SparkSession, source: str, sink: str, checkpoint: str, scorer: TreeScorer, max_files: int | None = None
):
    """Append one scored row per delivery to ``sink``; returns the started query."""
    out = scored_single_requests(request_stream(spark, source, max_files), scorer)
    with disk_state(spark):
        return (
            out.writeStream.format("parquet")
            .option("path", sink)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )


def _publish(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path)

    return write


def start_counters(
    spark: SparkSession, source: str, sink: str, checkpoint: str, scorer: TreeScorer, max_files: int | None = None
):
    """Running totals of vectors scored and flagged, published each micro-batch."""
    vecs = served_vectors(request_stream(spark, source, max_files), scorer)
    totals = vecs.agg(
        F.count(F.lit(1)).alias("predictions_total"),
        F.count_if(F.col("prediction") == 1).alias("fraud_flags_total"),
    )
    with disk_state(spark):
        return (
            totals.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(_publish(sink))
            .trigger(availableNow=True)
            .start()
        )


def start_histogram(
    spark: SparkSession, source: str, sink: str, checkpoint: str, scorer: TreeScorer, max_files: int | None = None
):
    """Cumulative counts of served probabilities at fixed bounds, with sum and count."""
    vecs = served_vectors(request_stream(spark, source, max_files), scorer)
    p = F.col("fraud_probability")
    aggs = [F.count_if(p <= F.lit(b)).alias(f"le_{i}") for i, b in enumerate(HISTOGRAM_BOUNDS)]
    state = vecs.agg(*aggs, F.sum(p).alias("sum"), F.count(p).alias("count"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = F.array(
            *[
                F.struct(F.lit(b).alias("le"), F.col(f"le_{i}").alias("cumulative_count"))
                for i, b in enumerate(HISTOGRAM_BOUNDS)
            ]
        )
        long = batch.select(F.explode(rows).alias("h"), "sum", "count").select(
            F.col("h.le").alias("le"),
            F.col("h.cumulative_count").cast("long").alias("cumulative_count"),
            F.coalesce(F.col("sum"), F.lit(0.0)).alias("sum"),
            F.col("count").cast("long").alias("count"),
        )
        long.coalesce(1).write.mode("overwrite").parquet(sink)

    with disk_state(spark):
        return (
            state.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write)
            .trigger(availableNow=True)
            .start()
        )


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
