"""Hard negatives for contrastive training, from blocks chosen by zone maps.

Vectors are stored in Parquet blocks along a Hilbert curve, label by label. A
zone map knows the smallest and largest component of a block in each
dimension, and interval arithmetic turns them into bounds on every score that
an anchor can reach in the block. An anchor meets only blocks that can hold
one of its positives, and then only those that can hold a negative in one of
its score windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .base import stored
from .hilbert import hilbert_positions

BLOCK_ROWS = 16_384
ANCHOR_ROWS = 50_000
SAMPLE_ROWS = 10_000
CURVE_AXES, CURVE_BITS = 8, 7
STEP = 256
EXACT = 2.0**53


class Rows(NamedTuple):
    """Rows of a block, or anchors with ``windows``: the positives found so far as {id, score}."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    windows: list


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; they must fit 64 bits."""
    size = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return (a @ b.T).astype(np.int64) if size < EXACT else a.astype(np.int64) @ b.astype(np.int64).T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest score of each anchor in each block, given the blocks' smallest and largest components."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, largest first, ties to the first."""
    at = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
    return at[np.argsort(-scores[at], kind="stable")][:k]


def _rows(batch: pa.RecordBatch) -> Rows:
    vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
    return Rows(batch["id"].to_numpy(), batch["label"].to_numpy(), vectors, batch["windows"].to_pylist())


def _met(base: DataFrame, asked: DataFrame, shards: int, work: Callable[[Rows, Rows], Iterator[tuple]], schema: str) -> DataFrame:
    """``work`` on each block that anchors ask for, and its anchors, a few at a time.

    ``asked`` has (block, id, label, vector, windows), ``base`` the same without
    windows. A block stays in memory while its anchors stream by. Each of
    ``shards`` copies of a block takes its share of them.
    """
    names = [f.split()[0] for f in schema.split(", ")]
    wanted = base.join(asked.select("block").distinct(), "block", "left_semi")
    held = wanted.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(False).alias("asks"),
        "id", "label", "vector", F.lit(None).cast(asked.schema["windows"].dataType).alias("windows"),
    )
    asking = asked.select(
        "block", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(True).alias("asks"),
        "id", "label", "vector", "windows",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, block = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].cast(pa.int64()).to_numpy() for c in ("block", "shard", "asks")], 1)
            edges = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1), True]) if len(keys) else []
            for first, stop in zip(edges, edges[1:]):
                *key, asks = keys[first].tolist()
                if key != now:
                    now, parts, block = key, [], None
                if not asks:
                    parts.append(_rows(batch.slice(first, stop - first)))
                    continue
                block = block or Rows(*(np.concatenate(x) for x in zip(*(p[:3] for p in parts))), [])
                for at in range(first, stop, STEP):
                    columns = list(zip(*work(block, _rows(batch.slice(at, min(STEP, stop - at)))))) or [[]] * len(names)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    dealt = held.unionByName(asking).repartition("block", "shard").sortWithinPartitions("block", "shard", "asks", "id")
    return dealt.mapInArrow(run, schema)


def usable_vectors(vectors: DataFrame, scale: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """(id, label, vector): each id once, with whole-number components floor(scale * x)."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd)
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths:
        rows = rows.where(F.size("vector") == widths.width)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    return rows.select("id", "label", whole.alias("vector")).groupBy("id").agg(
        F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def curve_blocks(rows: DataFrame, block_rows: int, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(block, id, label, vector), stored along a Hilbert curve within each label.

    The curve runs through the dimensions of the largest variance, measured on
    at most ``sample_rows`` rows; every row gets a place on it.
    """
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()])
    axes = np.argsort(-sample.var(0), kind="stable")[:CURVE_AXES]
    low, high = np.quantile(sample[:, axes], (0.01, 0.99), axis=0)
    steps = (1 << CURVE_BITS) / np.maximum(high - low, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, len(sample[0]))
            cells = np.clip((vectors[:, axes] - low) * steps, 0, (1 << CURVE_BITS) - 1)
            yield batch.append_column("place", pa.array(hilbert_positions(cells, CURVE_BITS)))

    placed = rows.mapInArrow(run, "id long, label long, vector array<double>, place long")
    blocks = -(-rows.count() // block_rows)
    # The id parts equal vectors, however many there are.
    ranged = placed.repartitionByRange(blocks, "label", "place", "id").sortWithinPartitions("label", "place")
    return stored(ranged.select(F.spark_partition_id().cast("long").alias("block"), "id", "label", "vector"), "vector-blocks")


def zone_maps(blocks: DataFrame) -> DataFrame:
    """(id, label, vector): the block ``id`` of some rows that share a label, and
    their smallest components followed by their largest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, labels = batch["block"].to_numpy(), batch["label"].to_numpy()
            vectors = batch["vector"].flatten().to_numpy().reshape(len(keys), -1)
            at = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (labels[1:] != labels[:-1])])
            ranges = np.hstack([np.minimum.reduceat(vectors, at), np.maximum.reduceat(vectors, at)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[at]), pa.array(labels[at]), pa.array(list(ranges))], names=["id", "label", "vector"]
            )

    return blocks.mapInArrow(run, "id long, label long, vector array<double>")


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: str = "id % 100 = 0",
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
    anchor_rows: int = ANCHOR_ROWS,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components become whole numbers, floor(``scale`` * x), and a score is their
    exact inner product. The positives of an anchor (``anchors`` is a condition
    on ``id``) are the ``positives`` other rows of its label with the highest
    scores. Each positive then gets the best ``negatives`` rows of other labels
    that score between ``least`` and ``most`` percent of it. Ties go to the
    smaller id.

    Rows take no part if their id or label is null, or if their vector is null,
    holds a null or non-finite component, or has another length than most. A
    repeated id counts by the largest of its (label, vector).
    """
    rows = stored(usable_vectors(vectors, scale, id_col, label_col, vector_col), "whole-vectors")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    asking = rows.where(anchors).withColumn("windows", F.lit(None).cast("array<struct<id: bigint, score: bigint>>"))
    shards = asking.count() // anchor_rows + 1
    if rows.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = curve_blocks(rows, block_rows)
    zones = stored(zone_maps(blocks), "zone-maps")
    groups = zones.count() // block_rows + 1
    zones = zones.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(groups)))

    def reading(anchors: DataFrame, choose: Callable[[Rows, Rows], Iterator[tuple]], job: str) -> DataFrame:
        """The anchors, once for each block that they must read."""
        asked = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("block"), "*")
        return stored(anchors.join(_met(zones, asked, shards, choose, "id long, block long").distinct(), "id"), job)

    def with_own_label(zone: Rows, asked: Rows) -> Iterator[tuple]:
        for i, label in zip(asked.ids.tolist(), asked.labels):
            yield from ((i, b) for b in np.unique(zone.ids[zone.labels == label]).tolist())

    def nearest_of_label(block: Rows, asked: Rows) -> Iterator[tuple]:
        for i, label, scores in zip(asked.ids.tolist(), asked.labels, products(asked.vectors, block.vectors)):
            own = np.flatnonzero((block.labels == label) & (block.ids != i))
            for k in own[best(scores[own], positives)].tolist():
                yield i, block.ids[k], scores[k]

    def with_window(zone: Rows, asked: Rows) -> Iterator[tuple]:
        width = asked.vectors.shape[1]
        bounds = score_bounds(asked.vectors, zone.vectors[:, :width], zone.vectors[:, width:])
        for i, label, windows, low, high in zip(asked.ids.tolist(), asked.labels, asked.windows, *bounds):
            reached = np.zeros(len(low), bool)
            for p in windows:
                reached |= (100 * high >= least * p["score"]) & (100 * low <= most * p["score"])
            yield from ((i, b) for b in np.unique(zone.ids[reached & (zone.labels != label)]).tolist())

    def best_in_windows(block: Rows, asked: Rows) -> Iterator[tuple]:
        for i, label, windows, scores in zip(
            asked.ids.tolist(), asked.labels, asked.windows, products(asked.vectors, block.vectors)
        ):
            other = block.labels != label
            for p in windows:
                own = np.flatnonzero(other & (100 * scores >= least * p["score"]) & (100 * scores <= most * p["score"]))
                for k in own[best(scores[own], negatives)].tolist():
                    yield i, p["id"], p["score"], block.ids[k], scores[k]

    near = _met(blocks, reading(asking, with_own_label, "positive-blocks"), shards, nearest_of_label,
                "id long, positive long, score long")
    order = Window.partitionBy("id").orderBy(F.desc("score"), "positive")
    windows = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).groupBy("id").agg(
        F.collect_list(F.struct(F.col("positive").alias("id"), "score")).alias("windows")
    )
    asking = stored(asking.drop("windows").join(windows, "id"), "anchors")
    hard = _met(blocks, reading(asking, with_window, "negative-blocks"), shards, best_in_windows,
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
