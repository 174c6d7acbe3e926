"""Spans of documents whose windows also start somewhere else in the corpus.

Documents first emit the runs of windows that share an anchor (``windows``).
A run whose anchor stands nowhere else is unique, and one whose anchor always
has the same surroundings repeats as a whole; both are settled by counting.
For the other anchors one copy of each different surrounding goes to a block,
where a matcher compares the texts themselves. Anchors with very many
different surroundings are dealt over several blocks, whose windows meet again
by digest, so no group has to fit one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .base import stored
from .windows import Units, anchor_runs, chunks

BLOCK_BYTES = 1 << 19
SHARD_RUNS = 20_000

Matcher = Callable[[list[bytes], int], list[np.ndarray]]


def _signed(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def window_runs(texts: DataFrame, split: Callable[[list[bytes]], Units], length: int, gram: int) -> DataFrame:
    """(id, version, first, last, anchor, digest) of each run of windows that share an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch["id"].to_numpy(), batch["version"].to_numpy()
            for begun, part in chunks(batch["data"]):
                units = split(part)
                first, last, anchor = anchor_runs(units, length, gram)
                doc = np.searchsorted(units.ends, first, side="right")
                base = np.r_[0, units.ends][doc]
                digest = [
                    xxhash.xxh3_64_intdigest(units.cut(a, b))
                    for a, b in zip(first.tolist(), (last + length).tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[begun + doc]), pa.array(versions[begun + doc]),
                     pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32)),
                     _signed(anchor), _signed(digest)],
                    names=["id", "version", "first", "last", "anchor", "digest"],
                )

    return texts.mapInArrow(run, "id long, version long, first int, last int, anchor long, digest long")


def _surroundings(texts: DataFrame, wanted: DataFrame, split, length: int) -> DataFrame:
    """The text of each wanted run, from its first window to the end of its last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch["runs"]
            for i, data in enumerate(batch["data"]):
                units = split([data.as_py()])
                own = runs[i].values
                cut = [units.cut(a, b + length) for a, b in
                       zip(own.field("first").to_pylist(), own.field("last").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [own.field("anchor"), own.field("digest"), own.field("shards"), pa.array(cut, pa.binary())],
                    names=["anchor", "digest", "shards", "content"],
                )

    per_doc = wanted.groupBy("id", "version").agg(
        F.collect_list(F.struct("first", "last", "anchor", "digest", "shards")).alias("runs")
    )
    return texts.join(per_doc, ["id", "version"]).select("data", "runs").mapInArrow(
        run, "anchor long, digest long, shards int, content binary"
    )


def _matched(contents: DataFrame, split, match: Matcher, length: int) -> DataFrame:
    """Runs of repeated windows inside each surrounding. Windows of an anchor
    that is dealt over several blocks come with a digest instead."""

    def block(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        out = []
        for (anchor, digest, shards, content), found in zip(rows, match([r[3] for r in rows], length)):
            if shards > 1:
                units = split([content])
                for k in range(len(found)):
                    out.append((anchor, digest, k, k, xxhash.xxh3_128_digest(units.cut(k, k + length))))
                continue
            edges = np.flatnonzero(np.diff(np.r_[False, found, False]))
            out += [(anchor, digest, a, b - 1, None) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
        columns = list(zip(*out)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "digest", "from", "to", "window"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, group = [], 0, None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "digest", "shards", "content", "shard"))):
                if size > BLOCK_BYTES and (row[0], row[4]) != group:
                    yield block(rows)
                    rows, size = [], 0
                group = (row[0], row[4])
                rows.append(row[:4])
                size += len(row[3])
        if rows:
            yield block(rows)

    dealt = contents.withColumn("shard", F.pmod(F.hash("digest"), F.col("shards")))
    return dealt.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", "digest").mapInArrow(
        run, "anchor long, digest long, from int, to int, window binary"
    )


def repeated_windows(
    texts: DataFrame,
    split: Callable[[list[bytes]], Units],
    match: Matcher,
    length: int,
    gram: int,
    shard_runs: int = SHARD_RUNS,
) -> DataFrame:
    """(id, version, spans): per document, runs (first, last) of starts of
    windows that also start elsewhere; documents without any are absent.

    ``texts`` has (id, version, data) without nulls. ``match`` gets the texts
    of a block and tells for each of their windows whether it starts twice or
    more in the block. ``shard_runs`` bounds how many runs of one anchor meet
    in a block; it does not change the result.
    """
    runs = stored(window_runs(texts, split, length, gram), "window-runs")
    # Written on its own, so that the join below can split an anchor with very many runs.
    anchors = stored(
        runs.groupBy("anchor").agg(
            F.count(F.lit(1)).alias("n"), (F.min("digest") < F.max("digest")).alias("mixed")
        ).where("n > 1"),
        "shared-anchors",
    )
    shared = stored(
        runs.join(anchors, "anchor").withColumn("shards", F.ceil(F.col("n") / shard_runs).cast("int")).drop("n"),
        "shared-runs",
    )
    whole = shared.where("not mixed").select("id", "version", "first", "last")
    mixed = shared.where("mixed")
    kinds = mixed.groupBy("anchor", "digest", "shards").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "version", "first", "last")).alias("one")
    )
    wanted = kinds.select("one.*", "anchor", "digest", "shards")
    found = stored(_matched(_surroundings(texts, wanted, split, length), split, match, length), "matched-runs")
    far = found.where("window is not null")
    again = far.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    inner = found.where("window is null").unionByName(far.join(again, "window")).select("anchor", "digest", "from", "to")
    copies = kinds.where("n > 1").select(
        "anchor", "digest", F.lit(0).alias("from"), (F.col("one.last") - F.col("one.first")).alias("to")
    )
    part = mixed.join(inner.unionByName(copies), ["anchor", "digest"]).select(
        "id", "version", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last")
    )
    return whole.unionByName(part).groupBy("id", "version").agg(
        F.collect_list(F.struct("first", "last")).alias("spans")
    )


def covered(spans, count: int, length: int) -> np.ndarray:
    """Which of ``count`` units lie in a window that starts in one of the spans (first, last)."""
    steps = np.zeros(count + 1, np.int64)
    if spans is not None and len(spans):
        np.add.at(steps, spans.field("first").to_numpy(), 1)
        np.add.at(steps, spans.field("last").to_numpy() + length, -1)
    return np.cumsum(steps[:-1]) > 0
