"""Distributed running sums over a sort order, shared by ranking metrics and
exact quantiles.

A window partitioned by a group key would put a hot group (a run or a class
holding a third of the rows) into one task. Instead the table is
range-partitioned and sorted by (group, order), which Spark balances by
sampling the whole sort key, then checkpointed so partition numbers survive
recomputation. Totals per (partition, group) slice - a table bounded by the
number of partitions plus groups - give each slice its offset, and one
vectorised pass per partition continues the sums from there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.session import cut_lineage

GROUP = "_group"
PID = "_pid"


def group_key(group_cols: Sequence[str]) -> Column:
    """One string key for a list of group columns."""
    return F.to_json(F.struct(*[F.col(c) for c in group_cols]))


class SortedSlices:
    """A table sorted by (GROUP, order) with stable partitions and the offsets
    of each (partition, group) slice for the given weight columns."""

    def __init__(self, df: DataFrame, order: Column, weights: Sequence[str]):
        self.weights = list(weights)
        ordered = cut_lineage(df.orderBy(F.col(GROUP), order))
        self.frame = ordered.withColumn(PID, F.spark_partition_id())
        sums = [F.sum(w).alias(w) for w in self.weights]
        slices = self.frame.groupBy(PID, GROUP).agg(*sums).toPandas()
        self.offsets: dict[tuple[int, str], tuple[float, ...]] = {}
        self.totals: dict[str, tuple[float, ...]] = {}
        if len(slices):
            slices = slices.sort_values([GROUP, PID])
            before = {w: slices.groupby(GROUP)[w].cumsum() - slices[w] for w in self.weights}
            for i, (pid, key) in enumerate(zip(slices[PID], slices[GROUP])):
                self.offsets[(int(pid), key)] = tuple(float(before[w].iloc[i]) for w in self.weights)
            tot = slices.groupby(GROUP)[self.weights].sum()
            for key, row in tot.iterrows():
                self.totals[key] = tuple(float(row[w]) for w in self.weights)


def running_sums(df: DataFrame, order: str, weights: Sequence[str]) -> DataFrame:
    """Adds ``cum_<weight>`` columns: the sum of each weight over the rows of the
    same GROUP up to and including this one, in ascending ``order``."""
    sliced = SortedSlices(df, F.col(order), weights)
    offsets, names = sliced.offsets, list(weights)
    schema = T.StructType([*df.schema.fields, *[T.StructField(f"cum_{w}", T.DoubleType()) for w in names]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, reached = None, np.zeros(len(names))
        for b in batches:
            if b.empty:
                continue
            pid, groups = int(b[PID].iloc[0]), b[GROUP].to_numpy()
            values = b[names].to_numpy(dtype=np.float64)
            cum = np.empty_like(values)
            starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            for s, e in zip(starts, np.r_[starts[1:], len(groups)]):
                if groups[s] != last:
                    last, reached = groups[s], np.array(offsets[(pid, groups[s])])
                cum[s:e] = reached + np.cumsum(values[s:e], axis=0)
                reached = cum[e - 1]
            yield b.drop(columns=PID).assign(**{f"cum_{w}": cum[:, i] for i, w in enumerate(names)})

    return sliced.frame.mapInPandas(run, schema)
