"""Iterative fits over blocks of rows.

A learner packs its rows into blocks of NumPy arrays and describes its fit as a
generator: it yields what it needs from the blocks next, a ``Total`` or a
``Change``, and receives the answer. Rows that fit one task are fitted inside
it, without a Spark job for each step. For more rows every step is a job whose
sums are added up in a task for each fit, and fits that run together share the jobs. The
learner is the same either way.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.session import checkpoint_dir

TASK_ROWS = 100_000
"""Rows that one task fits by itself."""
PART_ROWS = 20_000
STORED_CHANGES = 8
"""Changes of the blocks from one checkpoint to the next."""


class Total(NamedTuple):
    """Asks for the sum of ``of(block)``, a tuple of arrays or numbers, over all blocks."""

    of: Callable[[Any], tuple]


class Change(NamedTuple):
    """Asks for every block to become ``to(block)``."""

    to: Callable[[Any], Any]


Steps = Generator[Total | Change, Any, Any]


class Fit(NamedTuple):
    """The steps over some blocks. ``steps`` is told whether one task has all the
    rows, in which case a change costs next to nothing."""

    blocks: RDD
    rows: int
    steps: Callable[[bool], Steps]


def blocks_of(rows: DataFrame, cols: Sequence[str], key: str, pack: Callable[[np.ndarray, np.ndarray], Any], count: int) -> RDD:
    """Blocks ``pack(values, keys)`` of about PART_ROWS rows: ``values`` has the
    columns ``cols`` as doubles. Equal keys stay together, in the order of the key."""

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.stack([batch[f"c{i}"].to_numpy() for i in range(len(cols))], 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in (values, batch["key"].to_numpy())], names=["values", "keys"]
                )

    checkpoint_dir(rows.sparkSession)
    parts = 1 if count <= TASK_ROWS else min(
        count // PART_ROWS + 1, 2 * rows.sparkSession.sparkContext.defaultParallelism)
    numbered = rows.select(F.col(key).cast("long").alias("key"), *(F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)))
    packed = numbered.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(arrays, "values binary, keys binary")
    width = len(cols)
    return packed.rdd.map(lambda r: pack(np.frombuffer(r["values"]).reshape(-1, width), np.frombuffer(r["keys"], np.int64)))


def added(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b))


def fitted_here(blocks: Iterable, steps: Steps) -> Any:
    """The result of the steps over blocks in memory."""
    blocks, answer = list(blocks), None
    while True:
        try:
            asked = steps.send(answer)
        except StopIteration as end:
            return end.value
        if isinstance(asked, Change):
            blocks, answer = [asked.to(b) for b in blocks], None
        else:
            answer = reduce(added, map(asked.of, blocks))


def kept(blocks: RDD, stored: bool = True) -> RDD:
    """Kept on the executors and, if ``stored``, also in a checkpoint, from which
    the blocks of a lost executor are made again."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    if stored:
        blocks.checkpoint()
    blocks.count()
    return blocks


def _in_lockstep(fits: Sequence[Fit]) -> list:
    """Fits over blocks of many tasks: each job answers what all of them ask for.
    A fit that asks for a change waits until the others do too."""
    spark_context = fits[0].blocks.context
    blocks = kept(spark_context.union([f.blocks.map(lambda b, i=i: (i, b)) for i, f in enumerate(fits)]))
    running = {i: f.steps(False) for i, f in enumerate(fits)}
    results: dict[int, Any] = {}
    asked: dict[int, Total | Change] = {}
    answers: dict[int, Any] = dict.fromkeys(running)
    changed = 0
    while running:
        for i in list(answers):
            try:
                asked[i] = running[i].send(answers.pop(i))
            except StopIteration as end:
                results[i] = end.value
                del running[i]
                asked.pop(i, None)
        totals = {i: a.of for i, a in asked.items() if isinstance(a, Total)}
        if totals:
            found = blocks.filter(lambda b: b[0] in totals).map(lambda b: (b[0], totals[b[0]](b[1])))
            answers = found.reduceByKey(added, min(len(totals), spark_context.defaultParallelism)).collectAsMap()
        elif asked:
            changes = {i: a.to for i, a in asked.items()}
            changed += 1
            later = kept(blocks.filter(lambda b: b[0] in changes).map(lambda b: (b[0], changes[b[0]](b[1]))),
                          changed % STORED_CHANGES == 0)
            blocks.unpersist()
            blocks, answers = later, dict.fromkeys(changes)
    blocks.unpersist()
    return [results[i] for i in range(len(fits))]


def fit_together(fits: Sequence[Fit]) -> list:
    """The results of all fits, each the same as if it ran alone."""
    if not fits:
        return []
    context = fits[0].blocks.context
    small = [i for i, f in enumerate(fits) if f.rows <= TASK_ROWS]
    large = [i for i, f in enumerate(fits) if f.rows > TASK_ROWS]

    def alone(fit: Fit, i: int) -> RDD:
        steps = fit.steps
        return fit.blocks.mapPartitions(lambda blocks: [(i, fitted_here(blocks, steps(True)))])

    results = dict(context.union([alone(fits[i], i) for i in small]).collect()) if small else {}
    results |= zip(large, _in_lockstep([fits[i] for i in large])) if large else {}
    return [results[i] for i in range(len(fits))]


def fit_alone(blocks: RDD, rows: int, steps: Callable[[bool], Steps]) -> Any:
    return fit_together([Fit(blocks, rows, steps)])[0]

