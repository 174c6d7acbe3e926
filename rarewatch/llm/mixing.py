"""Interleaving sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of about the same number of characters. Block i
of a source with weight w is released at i / w and due at (i + 1) / w, and each
slot goes to the released block that is due first. Until it runs out, no source
is then ever a whole block ahead of or behind its weight, however long the mix.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .base import stored

BLOCK_CHARS = 200_000
PLAN_ROWS = 1 << 16
ROWS_A_PART = 1_000
HASHES = 2**31


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> Iterator[tuple[str, int, int]]:
    """(source, block, slot) of every block, earliest deadline first.

    ``blocks`` has the number of blocks of each source. A source that has run
    out leaves its slots empty. Sources of weight zero follow after all others,
    in equal parts. Weights are compared as whole numbers, so nothing is rounded.
    """
    slot = 0
    weighted = {s: Fraction(weights[s]) for s in sorted(blocks) if weights[s] > 0}
    for group in (weighted, {s: Fraction(1) for s in sorted(blocks) if s not in weighted}):
        scale = lcm(*(w.denominator for w in group.values()))
        shares = {s: int(w * scale) for s, w in group.items()}
        total, begun = sum(shares.values()), slot
        waiting = [(begun, s, 0) for s in shares]
        ready: list[tuple[int, str, int]] = []
        while waiting or ready:
            if not ready:
                slot = max(slot, waiting[0][0])
            while waiting and waiting[0][0] <= slot:
                _, s, i = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(i + 1) * total // shares[s]), s, i))
            _, s, i = heapq.heappop(ready)
            yield s, i, slot
            slot += 1
            if i + 1 < blocks[s]:
                heapq.heappush(waiting, (begun + (i + 1) * total // shares[s], s, i + 1))


def scheduled_blocks(spark: SparkSession, blocks: Mapping[str, int], weights: Mapping[str, float]) -> DataFrame:
    """The schedule as a table. One task works it out and needs memory only for the sources."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            pass
        places = schedule(blocks, weights)
        while part := list(islice(places, PLAN_ROWS)):
            source, block, slot = zip(*part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(source, pa.string()), pa.array(block, pa.int64()), pa.array(slot, pa.int64())],
                names=["source", "block", "slot"],
            )

    return stored(spark.range(0, 1, 1, 1).mapInArrow(run, "source string, block long, slot long"), "mix-slots")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    evenness: float = 0.5,
    block_chars: int = BLOCK_CHARS,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    carry: list[str] | None = None,
) -> DataFrame:
    """A place in the mix for every document: (row, source, block, slot, start).

    Reading by ``slot`` and then ``start`` gives the mix. ``weights`` are the
    target shares by source, in characters; by default a source weighs as its
    characters to the power ``evenness``. A source without a weight gets the
    smallest one given. Every document appears once: a source that has run out
    leaves its slots empty, and the others go on at their own rates. ``row``
    holds the columns ``carry`` (default: the id). A null source counts as an
    empty name, a null or empty text as one character. Order within a source
    follows a hash of the id. What the driver gathers is a row per source.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*(carry or [id_col])).alias("row"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.pmod(F.xxhash64(id_col), F.lit(HASHES)).alias("hash"),
        F.greatest(F.length(F.coalesce(text_col, F.lit(""))), F.lit(1)).cast("long").alias("size"),
    )
    totals = {r.source: (r.n, r.size) for r in
              rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()}
    if weights:
        target = {s: weights.get(s, min(weights.values())) for s in totals}
    else:
        target = {s: float(size) ** evenness for s, (_, size) in totals.items()}
    blocks = {s: (size - 1) // block_chars + 1 for s, (_, size) in totals.items()}
    plan = scheduled_blocks(spark, blocks, target)

    parts = max((n for n, _ in totals.values()), default=0) // ROWS_A_PART + 1
    rows = rows.withColumn("part", F.floor(F.col("hash") * parts / HASHES))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "part").agg(F.sum("size").alias("chars")).select(
        "source", "part", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("source", "part").orderBy("hash", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inner", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        offsets, ["source", "part"]
    ).withColumn("start", F.col("offset") + F.col("inner")).withColumn(
        "block", F.floor(F.col("start") / block_chars)
    )
    return placed.join(plan, ["source", "block"]).select("row", "source", "block", "slot", "start")
