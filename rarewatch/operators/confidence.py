"""How sure average precision is: bootstrap intervals for many runs at once.

Average precision only changes at the scores of frauds, so each run's rows are
counted in cells between these. Every row stands for a vector: how often each
resample draws it. Partial sums of the vectors by cell and one pass over the
cells in score order give the value of every resample. A row's draws depend on
its id alone, so all runs see the same resamples and their gaps are paired.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.operators.boosting import _mix
from rarewatch.operators.curves import ranking_metrics
from rarewatch.operators.ordered import GROUP, running_sums
from rarewatch.session import cut_lineage

CHUNK = 100
"""Resamples that one vector covers."""
STEP = 2_000
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])


def draws(ids: np.ndarray, chunk: int, seed: int) -> np.ndarray:
    """[row, resample]: how often each resample of a chunk draws a row. Counts of
    rows drawn with replacement are independent and Poisson(1) once there are many rows."""
    numbers = _mix(np.arange(chunk * CHUNK, (chunk + 1) * CHUNK, dtype=np.uint64) ^ np.uint64(seed << 32))
    uniform = (_mix(ids.astype(np.int64).view(np.uint64)[:, None] ^ numbers) >> np.uint64(11)) / 2.0**53
    return np.searchsorted(_POISSON, uniform, "right").astype(np.float64)


def _cells(rows: DataFrame) -> DataFrame:
    """(run_id, row_id, y_true, cell): how many different scores of frauds are
    needed, from the highest down, to reach the row. Rows that none reaches are left out."""
    scores = rows.groupBy("run_id", "score").agg(F.max("y_true").alias("fraud")).withColumn(GROUP, F.col("run_id"))
    ranked = running_sums(scores.withColumn("_down", -F.col("score")), "_down", ["fraud"])
    last = scores.groupBy("run_id").agg(F.sum("fraud").alias("last"))
    cell = (F.col("cum_fraud") + 1 - F.col("fraud")).cast("long")
    known = ranked.select("run_id", "score", cell.alias("cell")).join(last, "run_id").where("cell <= last").drop("last")
    return rows.join(known, ["run_id", "score"]).select("run_id", "row_id", "y_true", "cell")


def resampled_precision(rows: DataFrame, resamples: int = 2000, seed: int = 42) -> DataFrame:
    """(run_id, resample, value): the average precision of each run in each
    resample that draws one of its frauds. ``rows`` has (run_id, row_id, y_true, score)."""
    chunks = -(-resamples // CHUNK)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begun in range(0, batch.num_rows, STEP):
                part = pa.Table.from_batches([batch.slice(begun, STEP)]).sort_by(
                    [("run_id", "ascending"), ("cell", "ascending")])
                runs, cells = (part[c].to_numpy(zero_copy_only=False) for c in ("run_id", "cell"))
                at = np.flatnonzero(np.r_[True, (runs[1:] != runs[:-1]) | (cells[1:] != cells[:-1])])
                fraud, ids = part["y_true"].to_numpy()[:, None] == 1, part["row_id"].to_numpy()
                for chunk in range(chunks):
                    drawn = draws(ids, chunk, seed)
                    sums = np.hstack([np.add.reduceat(drawn * fraud, at), np.add.reduceat(drawn, at)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(runs[at]), pa.array([chunk] * len(at), pa.int32()), pa.array(cells[at]),
                         pa.array([s.tobytes() for s in sums], pa.binary())], names=["run_id", "chunk", "cell", "sums"])

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, cell, reached, inside, value = None, None, None, None, None

        def close_cell() -> None:
            nonlocal reached, value
            reached = reached + inside
            value = value + inside[:CHUNK] * reached[:CHUNK] / np.maximum(reached[CHUNK:], 1)

        def result() -> pa.RecordBatch:
            close_cell()
            drawn = np.flatnonzero(reached[:CHUNK])
            return pa.RecordBatch.from_arrays(
                [pa.array([now[0]] * len(drawn), pa.string()), pa.array(now[1] * CHUNK + drawn), pa.array(value[drawn] / reached[drawn])],
                names=["run_id", "resample", "value"])

        for batch in batches:
            for *key, place, sums in zip(*(batch[c].to_pylist() for c in ("run_id", "chunk", "cell", "sums"))):
                if key != now:
                    if now:
                        yield result()
                    now, cell, reached, inside, value = key, place, np.zeros(2 * CHUNK), np.zeros(2 * CHUNK), np.zeros(CHUNK)
                elif place != cell:
                    close_cell()
                    cell, inside = place, np.zeros(2 * CHUNK)
                inside = inside + np.frombuffer(sums)
        if now:
            yield result()

    parts = _cells(rows).mapInArrow(summed, "run_id string, chunk int, cell long, sums binary")
    ordered = parts.repartition("run_id", "chunk").sortWithinPartitions("run_id", "chunk", "cell")
    return ordered.mapInArrow(passed, "run_id string, resample long, value double").where(F.col("resample") < resamples)


def precision_intervals(rows: DataFrame, resamples: int = 2000, seed: int = 42) -> DataFrame:
    """(run_id, pr_auc, lower, upper, gap, gap_lower, gap_upper) for every run.

    The leader has the highest average precision, compared at nine decimals,
    ties to the smaller run id; the gap is what a run lacks to it. Bounds are the
    2.5 and 97.5 percent quantiles over the resamples that draw frauds of both.
    A run without frauds has nulls.
    """
    exact = cut_lineage(ranking_metrics(rows, ["run_id"]).select("run_id", F.col("average_precision").alias("pr_auc")))
    leader = exact.where("pr_auc is not null").orderBy(F.desc(F.round("pr_auc", 9)), "run_id").first()
    if leader is None:
        return exact.select("run_id", "pr_auc", *(F.lit(None).cast("double").alias(c)
                                                  for c in ("lower", "upper", "gap", "gap_lower", "gap_upper")))
    values = resampled_precision(rows, resamples, seed)
    first = F.max(F.when(F.col("run_id") == leader["run_id"], F.col("value"))).over(Window.partitionBy("resample"))
    paired = values.withColumn("gap", first - F.col("value")).where("gap is not null")
    ends = F.array(F.lit(0.025), F.lit(0.975))
    bounds = paired.groupBy("run_id").agg(F.percentile("value", ends).alias("v"), F.percentile("gap", ends).alias("g"))
    return exact.join(bounds, "run_id", "left").select(
        "run_id", "pr_auc", F.col("v")[0].alias("lower"), F.col("v")[1].alias("upper"),
        (F.lit(leader["pr_auc"]) - F.col("pr_auc")).alias("gap"), F.col("g")[0].alias("gap_lower"), F.col("g")[1].alias("gap_upper"),
    )
