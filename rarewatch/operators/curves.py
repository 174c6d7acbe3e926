"""Exact ranking metrics (ROC area, average precision) per group of scored rows.

Both need running sums of positives and negatives over the distinct scores of
a group in descending order. Scores are first aggregated to one row per
(group, distinct score) - map-side partial aggregation, so hot groups cost no
more - and the running sums are then taken with the distributed prefix sum
of ``rarewatch.operators.ordered``; each partition emits partial ROC and AP
numerators that are summed per group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.operators.ordered import GROUP, PID, SortedSlices, group_key


def score_counts(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    """One row per (group, distinct score): positives _p and negatives _n."""
    y = F.col(label).cast("long")
    return df.groupBy(*group_cols, F.col(score).alias("_s")).agg(
        F.sum(y).alias("_p"), F.sum(F.lit(1) - y).alias("_n")
    )


def ranking_metrics(
    df: DataFrame, group_cols: Sequence[str], score: str = "score", label: str = "y_true"
) -> DataFrame:
    """Per group: positives, negatives, roc_auc (ties count half) and
    average_precision (step-wise, no interpolation).

    ``df`` must hold no null scores. roc_auc is null when a class is absent;
    average_precision is null when there are no positives.
    """
    group_cols = list(group_cols)
    counts = score_counts(df, group_cols, score, label).withColumn(GROUP, group_key(group_cols))
    totals = counts.groupBy(GROUP, *group_cols).agg(
        F.sum("_p").alias("positives"), F.sum("_n").alias("negatives")
    )
    sliced = SortedSlices(counts.select(GROUP, "_s", "_p", "_n"), F.desc("_s"), ["_p", "_n"])
    offsets = sliced.offsets

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run_p: dict[str, float] = {}
        run_n: dict[str, float] = {}
        out_roc: dict[str, float] = {}
        out_ap: dict[str, float] = {}
        for b in batches:
            if b.empty:
                continue
            pid = int(b[PID].iloc[0])
            g = b[GROUP].to_numpy()
            p = b["_p"].to_numpy(dtype=np.float64)
            n = b["_n"].to_numpy(dtype=np.float64)
            # Rows arrive sorted by group, then score descending.
            starts = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
            ends = np.r_[starts[1:], len(g)]
            for s, e in zip(starts, ends):
                key = g[s]
                if key not in run_p:
                    run_p[key], run_n[key] = offsets.get((pid, key), (0.0, 0.0))
                    out_roc[key], out_ap[key] = 0.0, 0.0
                pp, nn = p[s:e], n[s:e]
                tp = run_p[key] + np.cumsum(pp)
                fp = run_n[key] + np.cumsum(nn)
                out_roc[key] += float(np.sum(nn * (tp - pp / 2.0)))
                out_ap[key] += float(np.sum(pp * tp / (tp + fp)))
                run_p[key], run_n[key] = tp[-1], fp[-1]
        if out_roc:
            keys = list(out_roc)
            yield pd.DataFrame(
                {
                    GROUP: keys,
                    "roc_num": [out_roc[k] for k in keys],
                    "ap_num": [out_ap[k] for k in keys],
                }
            )

    schema = T.StructType(
        [
            T.StructField(GROUP, T.StringType()),
            T.StructField("roc_num", T.DoubleType()),
            T.StructField("ap_num", T.DoubleType()),
        ]
    )
    partials = (
        sliced.frame.mapInPandas(partial_sums, schema)
        .groupBy(GROUP)
        .agg(F.sum("roc_num").alias("roc_num"), F.sum("ap_num").alias("ap_num"))
    )
    p = F.col("positives").cast("double")
    n = F.col("negatives").cast("double")
    return totals.join(partials, GROUP, "left").select(
        *group_cols,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when((p > 0) & (n > 0), F.col("roc_num") / (p * n)).alias("roc_auc"),
        F.when(p > 0, F.col("ap_num") / p).alias("average_precision"),
    )


def binned_roc_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    label: str = "y_true",
    bins: int = 1000,
) -> DataFrame:
    """ROC area from scores counted in cells between ``bins`` quantiles of each
    group, wherever its scores crowd.

    A score equal to a quantile has a cell of its own, so that heavy ties count
    exactly; any other cell holds about one part in ``bins`` of the group's rows.
    Pairs inside a cell count half, which keeps the error near 1 / ``bins``. The
    driver holds the quantiles: ``bins`` numbers per group."""
    group_cols = list(group_cols)
    y = F.col(label).cast("long")
    rows = df.select(*group_cols, group_key(group_cols).alias(GROUP), F.col(score).cast("double").alias("_s"), y.alias("_y"))
    cuts = F.percentile_approx("_s", [i / bins for i in range(bins + 1)], 10 * bins).alias("cuts")
    bounds = {r[GROUP]: np.unique(r["cuts"]) for r in rows.groupBy(GROUP).agg(cuts).collect()}

    @F.pandas_udf("int")
    def cell(group: pd.Series, value: pd.Series) -> pd.Series:
        out = np.zeros(len(value), dtype=np.int32)
        s = value.to_numpy(np.float64)
        for key, at in group.groupby(group).indices.items():
            below = np.searchsorted(bounds[key], s[at], side="left")
            out[at] = below + np.searchsorted(bounds[key], s[at], side="right")
        return pd.Series(out)

    cells = rows.withColumn("_cell", cell(GROUP, "_s")).groupBy(*group_cols, "_cell").agg(
        F.sum("_y").alias("_p"), F.sum(F.lit(1) - F.col("_y")).alias("_n")
    )
    w = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc("_cell"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    curve = cells.withColumn("_tp", F.sum("_p").over(w))
    p = F.sum("_p").cast("double")
    n = F.sum("_n").cast("double")
    num = F.sum(F.col("_n") * (F.col("_tp") - F.col("_p") / F.lit(2.0)))
    return curve.groupBy(*group_cols).agg(
        p.cast("long").alias("positives"),
        n.cast("long").alias("negatives"),
        F.when((p > 0) & (n > 0), num / (p * n)).alias("roc_auc"),
    )
