"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become bits by the signs of their principal components after a learned
rotation. The codes are cut into substrings, each with an index of its own. Two
codes within a radius agree up to a fraction of it in at least one substring,
so probing each index for all such substrings finds every code in the radius.
These candidates are then ranked by the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .base import stored

BITS = 64
PARTS = 4
PART_BITS = BITS // PARTS
SAMPLE_ROWS = 10_000
BLOCK_ROWS = 25_000
_WEIGHT = np.bitwise_count(np.arange(1 << PART_BITS, dtype=np.uint16))


class Rotation(NamedTuple):
    """Bits are the signs of (unit vector - mean) @ axes."""

    mean: np.ndarray
    axes: np.ndarray


def learn_rotation(vectors: np.ndarray, passes: int = 30, seed: int = 5) -> Rotation:
    """Principal components, rotated so that they lie close to their signs."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    mean, width = unit.mean(0), vectors.shape[1]
    _, axes = np.linalg.eigh((unit - mean).T @ (unit - mean))
    axes = axes[:, ::-1][:, :BITS]
    if width < BITS:  # fewer dimensions than bits: the other bits come from random directions
        axes = np.hstack([axes, np.random.default_rng(seed).normal(size=(width, BITS - width))])
    flat = (unit - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(BITS, BITS)))[0]
    for _ in range(passes):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    return Rotation(mean, axes @ turn)


def binary_codes(vectors: np.ndarray, rotation: Rotation) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.packbits((unit - rotation.mean) @ rotation.axes > 0, axis=1).view(np.uint64)[:, 0]


class SubstringIndex:
    """One table per substring: rows sorted by its value."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.tables = []
        for part in codes.view(np.uint16).reshape(-1, PARTS).T:
            order = np.argsort(part, kind="stable")
            self.tables.append((order, np.searchsorted(part[order], np.arange((1 << PART_BITS) + 1))))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        near = np.zeros(len(self.codes), bool)
        flips = np.flatnonzero(_WEIGHT <= radius // PARTS)
        for part, (order, starts) in zip(np.array([code]).view(np.uint16), self.tables):
            values = flips ^ int(part)
            first, size = starts[values], starts[values + 1] - starts[values]
            first, size = first[size > 0], size[size > 0]
            steps = np.repeat(first - np.r_[0, np.cumsum(size)[:-1]], size) if len(size) else first
            near[order[steps + np.arange(len(steps))]] = True
        rows = np.flatnonzero(near)
        return rows[np.bitwise_count(self.codes[rows] ^ code) <= radius]


def _searched(dealt: DataFrame, rotation: Rotation, k: int, radius: int) -> DataFrame:
    """The ``k`` nearest of each query within each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, rows, index = None, [], [], None
        for batch in batches:
            out = []
            for now, query, own, vector in zip(*(batch[c].to_pylist() for c in ("block", "query", "ids", "vector"))):
                if now != block:
                    block, ids, rows, index = now, [], [], None
                if not query:
                    ids.append(own)
                    rows.append(vector)
                    continue
                if index is None:
                    if not rows:
                        continue
                    base = np.array(rows, np.float64)
                    size = np.linalg.norm(base, axis=1)
                    index = SubstringIndex(binary_codes(base, rotation))
                target = np.array([vector], np.float64)
                code = binary_codes(target, rotation)[0]
                reach = radius
                while True:
                    near = index.within(code, reach)
                    if len(near) > k or reach >= BITS:
                        break
                    reach += PARTS
                cosine = base[near] @ target[0] / (size[near] * np.linalg.norm(target[0]))
                least = np.partition(cosine, -k - 1)[-k - 1] if len(near) > k else -np.inf
                best = [(c, r) for c, r in zip(cosine.tolist(), near.tolist()) if c >= least - 1e-12]
                pairs = sorted((-c, i) for c, r in best for i in ids[r] if i != own[0])
                out += [(own[0], i, -c) for c, i in pairs[:k]]
            columns = list(zip(*out)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                names=["query_id", "vec_id", "score"],
            )

    return dealt.mapInArrow(run, "query_id long, vec_id long, score double")


def nearest_vectors(
    vectors: DataFrame,
    queries: str = "id % 50 = 0",
    k: int = 5,
    radius: int = 30,
    block_rows: int = BLOCK_ROWS,
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest cosine found for each query.

    ``queries`` is a condition on ``id``. Every other row is a candidate; ties
    go to the smaller id. The codes of the candidates lie within ``radius`` of
    64 bits, which widens until there are more than ``k``. The rotation is
    learned on at most ``sample_rows`` rows, but every row is indexed, in
    blocks of about ``block_rows``. Rows take no part if their id is null, or
    if their vector is null, zero, holds a null or non-finite component, or has
    another length than most (of lengths equally frequent, the longest counts).
    A repeated id counts by the largest of its vectors that take part.
    """
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0)
    )
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == common.width).groupBy("id").agg(F.max("vector").alias("vector"))
    rows = stored(rows, "vectors")
    sample = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()]
    rotation = learn_rotation(np.array(sample))
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of a query.
    order = Window.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    blocks = rows.count() // block_rows + 1
    base = distinct.select(
        F.pmod(F.xxhash64("vector"), F.lit(blocks)).alias("block"), F.lit(False).alias("query"), "ids", "vector"
    )
    asked = rows.where(queries).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("query"),
        F.array("id").alias("ids"), "vector",
    )
    dealt = base.unionByName(asked).repartition("block").sortWithinPartitions("block", "query")
    found = _searched(dealt, rotation, k, radius)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
