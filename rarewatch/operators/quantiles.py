"""Exact quantiles with linear interpolation, per group, at any scale.

The value at position (n - 1) * q of the sorted present values, interpolated
between neighbours. A sketch first brackets each quantile of a large group; the
values outside the brackets only count, so few values are shuffled. They are
counted per (group, distinct value), so repeats cost nothing; the sorted counts
are walked with the distributed prefix sum of ``rarewatch.operators.ordered`` and
each partition emits only the values whose rank ranges hold a target position. No
group is ever gathered into one task and no value map is held in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.operators.ordered import GROUP, PID, SortedSlices, group_key


SKETCH_ROWS = 20_000  # smaller groups are sorted whole
SKETCH_ACCURACY = 1_000  # a sketched value's rank is off by at most rows / SKETCH_ACCURACY


def bracketed(
    df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float], least_rows: int = SKETCH_ROWS
) -> DataFrame:
    """``df`` with a column ``_v`` whose quantiles at ``probs`` are those of ``value``.

    A bracket is as wide as four times the sketch's largest error, so it holds the
    quantile and its neighbours. Values outside all brackets become the nearest
    bracket edge below (or the lowest edge), which leaves every rank inside as it was.
    """
    v, margin = F.col(value).cast("double"), 2.0 / SKETCH_ACCURACY
    ends = [e for q in sorted(probs) for e in (max(0.0, q - margin), min(1.0, q + margin))]
    sketched = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(v, ends, SKETCH_ACCURACY).alias("_ends")
    )
    large = sketched.where(F.col("_n") >= least_rows).drop("_n")
    # One row a group, made a local table so that Spark knows its size when it plans the join.
    large = df.sparkSession.createDataFrame(large.toArrow(), large.schema)
    large = large.select(F.col("_ends"), *[F.col(c).alias(f"_of_{i}") for i, c in enumerate(group_cols)])
    same = F.lit(True)
    for i, c in enumerate(group_cols):
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{i}"))
    edge = [F.col("_ends")[i] for i in range(len(ends))]
    inside = F.lit(False)
    below = edge[0]
    for low, high in zip(edge[::2], edge[1::2]):
        inside = inside | v.between(low, high)
        below = F.when(v > high, high).otherwise(below)
    return df.join(large, same, "left").withColumn("_v", F.when(F.col("_ends").isNull() | inside, v).otherwise(below))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group with a column per probability (named by ``names``).

    ``df`` holds only present values (no null, no NaN) in ``value``.
    """
    group_cols = list(group_cols)
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    counts = (
        bracketed(df, group_cols, value, probs)
        .groupBy(*group_cols, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn(GROUP, group_key(group_cols))
    )
    keys = counts.select(GROUP, *group_cols).distinct()
    sliced = SortedSlices(counts.select(GROUP, "_v", "_c"), F.asc("_v"), ["_c"])
    offsets = sliced.offsets
    # Target 0-based ranks per group: floor and ceiling of (n - 1) * q.
    targets: dict[str, list[tuple[int, int, int, float]]] = {}
    for key, (n,) in sliced.totals.items():
        n = int(n)
        if n == 0:
            continue
        lst = []
        for qi, q in enumerate(probs):
            pos = (n - 1) * float(q)
            lo = int(math.floor(pos))
            hi = min(lo + 1, n - 1)
            lst.append((qi, lo, hi, pos - lo))
        targets[key] = lst

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run: dict[str, float] = {}
        out = []
        for b in batches:
            if b.empty:
                continue
            pid = int(b[PID].iloc[0])
            g = b[GROUP].to_numpy()
            v = b["_v"].to_numpy(dtype=np.float64)
            c = b["_c"].to_numpy(dtype=np.float64)
            starts = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
            ends = np.r_[starts[1:], len(g)]
            for s, e in zip(starts, ends):
                key = g[s]
                if key not in run:
                    run[key] = offsets.get((pid, key), (0.0,))[0]
                end_rank = run[key] + np.cumsum(c[s:e])  # exclusive end rank of each value
                start_rank = end_rank - c[s:e]
                for qi, lo, hi, part in targets.get(key, []):
                    for which, r in ((0, lo), (1, hi)):
                        idx = np.searchsorted(end_rank, r, side="right")
                        if idx < len(end_rank) and start_rank[idx] <= r:
                            out.append((key, qi, which, float(v[s + idx]), part))
                run[key] = end_rank[-1]
        if out:
            yield pd.DataFrame(out, columns=[GROUP, "_qi", "_which", "_val", "_f"])

    found = sliced.frame.mapInPandas(locate, f"{GROUP} string, _qi int, _which int, _val double, _f double")
    lo_hi = found.groupBy(GROUP, "_qi").agg(
        F.max(F.when(F.col("_which") == 0, F.col("_val"))).alias("_lo"),
        F.max(F.when(F.col("_which") == 1, F.col("_val"))).alias("_hi"),
        F.max("_f").alias("_f"),
    )
    interp = lo_hi.select(
        GROUP,
        "_qi",
        (F.col("_lo") + F.col("_f") * (F.col("_hi") - F.col("_lo"))).alias("_q"),
    )
    wide = interp.groupBy(GROUP).agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(nm) for i, nm in enumerate(names)]
    )
    return keys.join(wide, GROUP, "left").drop(GROUP)
