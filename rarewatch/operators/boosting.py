"""Adaptive boosting of decision stumps (discrete SAMME), with bags and
per-round undersampling.

Features are binned once on train quantiles. Each round sums the weighted class
histograms per (bag, feature, bin) over all rows and picks each bag's stump by
Gini gain and its vote from the weighted error (``steps`` runs the sums). Row
weights are a function of the stumps so far and are brought up to date every
``refresh`` rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.columns import LABEL, PROCESSED_FEATURES, ROW_ID
from rarewatch.functions import seeded_hash
from rarewatch.operators.learners import StoredParameters, complete
from rarewatch.operators.sampling import hash_rank
from rarewatch.operators.steps import Change, Steps, Total, blocks_of, fit_alone

BINS = 32
MOST_BAGS = 52


def bin_edges(train: DataFrame, cols: Sequence[str], bins: int = BINS) -> list[list[float]]:
    probs = F.lit([i / bins for i in range(1, bins)])
    row = train.agg(*[F.percentile_approx(c, probs, 10000).alias(c) for c in cols]).first()
    return [sorted(set(row[c] or [])) for c in cols]


def bins_of(values: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Per row and feature, the number of edges below the value."""
    return np.stack([np.searchsorted(np.array(e, float), x) for e, x in zip(edges, values.T)], 1)


def _mix(a: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser: a uniform 64-bit hash of integer keys."""
    with np.errstate(over="ignore"):
        z = (a.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def equal_draw(position: np.ndarray, size: int, total: int, round_no: int, seed: int) -> np.ndarray:
    """Which rows a round draws: exactly ``size`` of ``total`` rows that are
    numbered from 0 in random order. Each round renumbers them by a random
    multiplier without a common factor with ``total`` and a random shift."""
    if size >= total:
        return np.ones(len(position), dtype=bool)
    rng = np.random.default_rng([seed, round_no])
    limit = min(total, (1 << 62) // total)
    step = int(rng.integers(1, limit + 1))
    while math.gcd(step, total) > 1:
        step = int(rng.integers(1, limit + 1))
    return (position * step + int(rng.integers(total))) % total < size


class StumpRows(NamedTuple):
    """Bins [row, feature], labels, which bags hold each row, its number in a
    random order of its class, and its log-weight in each bag."""

    bins: np.ndarray
    label: np.ndarray
    member: np.ndarray
    position: np.ndarray
    logw: np.ndarray


def missed(rows: StumpRows, stump: tuple, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    f, b, left, right, _ = stump
    return np.where(rows.bins[at, f] <= b, left, right) != rows.label[at]


def reweighted(rows: StumpRows, recent: Sequence[Sequence[tuple]]) -> StumpRows:
    """The rows with the votes of each bag's recent stumps in their weights."""
    logw = rows.logw.copy()
    for b, stumps in enumerate(recent):
        for stump in stumps:
            logw[:, b] += stump[4] * missed(rows, stump)
    return rows._replace(logw=logw)


def class_weights_by_bin(rows: StumpRows, recent, bins: int, sampled: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Weight by bag, feature, bin and class of all rows; with ``sampled``, also of those rows only."""
    width, bags = rows.bins.shape[1], rows.member.shape[1]
    out = [np.zeros((bags, width, bins, 2)) for _ in range(1 if sampled is None else 2)]
    for b in range(bags):
        at = np.flatnonzero(rows.member[:, b])
        logw = rows.logw[at, b]
        for stump in recent[b]:
            logw = logw + stump[4] * missed(rows, stump, at)
        cell = ((np.arange(width) * bins + rows.bins[at]) * 2 + rows.label[at, None]).ravel()
        weight = np.exp(logw)
        for total, w in zip(out, (weight, None if sampled is None else weight * sampled[at])):
            total[b] = np.bincount(cell, np.repeat(w, width), width * bins * 2).reshape(width, bins, 2)
    return tuple(out)


def best_stump(drawn: np.ndarray, every: np.ndarray, rate: float) -> tuple | None:
    """(feature, last bin of the left side, class left, class right, vote): the
    best split of the ``drawn`` weights [feature, bin, class] by Gini impurity;
    its vote comes from its error on ``every`` row."""
    sums = drawn.cumsum(1)
    left, right = sums[:, :-1], sums[:, -1:] - sums[:, :-1]
    n_left, n_right = left.sum(2), right.sum(2)
    impure = sum(n - (side**2).sum(2) / np.maximum(n, 1e-300) for n, side in ((n_left, left), (n_right, right)))
    impure = np.where((n_left > 0) & (n_right > 0), impure, np.inf)
    if not np.isfinite(impure).any():
        return None
    f, b = (int(i) for i in np.unravel_index(impure.argmin(), impure.shape))
    lc, rc = int(left[f, b, 1] > left[f, b, 0]), int(right[f, b, 1] > right[f, b, 0])
    sums = every[f].cumsum(0)
    total = sums[-1].sum()
    error = (sums[b][1 - lc] + (sums[-1] - sums[b])[1 - rc]) / total if total > 0 else 0.5
    if error >= 0.5:
        return None
    return f, b, lc, rc, float(rate * np.log((1 - error) / max(error, 1e-10)))


def _rounds(rounds: int, rate: float, bags: int, bins: int, refresh: int, draw: tuple | None) -> Steps:
    """Steps to the stumps of each bag. ``draw`` = (larger class, rows of the
    smaller class, rows of the larger, seed) draws as many rows of both for each round."""
    stumps, recent = [[] for _ in range(bags)], [[] for _ in range(bags)]
    for t in range(rounds):
        since = [tuple(s) for s in recent]

        def weights(rows: StumpRows, t=t, since=since) -> tuple[np.ndarray, ...]:
            if draw is None:
                return class_weights_by_bin(rows, since, bins, None)
            major, small, large, seed = draw
            return class_weights_by_bin(
                rows, since, bins, (rows.label != major) | equal_draw(rows.position, small, large, t, seed))

        every, *drawn = yield Total(weights)
        found = [best_stump(d, e, rate) for d, e in zip(drawn[0] if drawn else every, every)]
        for b, stump in enumerate(found):
            if stump:
                stumps[b].append(stump)
                recent[b].append(stump)
        if draw is None and not any(found):
            break  # the weights no longer change
        if (t + 1) % refresh == 0 and t + 1 < rounds:
            done, recent = recent, [[] for _ in range(bags)]
            yield Change(lambda rows, done=done: reweighted(rows, done))
    return stumps


class StumpBoost(StoredParameters):
    """``bags`` independent boosted stump ensembles over the same rows."""

    fitted = ("edges", "stumps")

    def __init__(self, rounds: int = 300, rate: float = 0.05, bags: int = 1, undersample_each_round: bool = False,
                 refresh: int = 25, seed: int = 42, cols: Sequence[str] = PROCESSED_FEATURES):
        if bags > MOST_BAGS:
            raise ValueError(f"at most {MOST_BAGS} bags, not {bags}")
        self.rounds = rounds
        self.rate = rate
        self.bags = bags
        self.rus = undersample_each_round
        self.refresh = refresh
        self.seed = seed
        self.cols = list(cols)
        self.edges = None
        self.stumps: list[list[tuple]] = [[] for _ in range(bags)]

    def fit(self, train: DataFrame, membership: DataFrame | None = None) -> "StumpBoost":
        """``membership``: optional (row_id, _bag) rows naming each bag's rows;
        without it every bag holds every row."""
        rows = train.where(complete(self.cols))
        self.edges = bin_edges(rows, self.cols)
        counts = rows.agg(F.count_if(F.col(LABEL) == 0).alias("n0"), F.count_if(F.col(LABEL) == 1).alias("n1")).first()
        small, large = sorted((int(counts["n0"]), int(counts["n1"])))
        if not large:
            return self
        data = rows.select(ROW_ID, LABEL, *self.cols)
        if membership is not None:
            held = membership.groupBy(ROW_ID).agg(F.bit_or(F.expr("shiftleft(1L, _bag)")).alias("_in"))
            data = data.join(held, ROW_ID)
        else:
            data = data.withColumn("_in", F.lit((1 << self.bags) - 1))
        draw = None
        if self.rus:
            data = hash_rank(data, LABEL, ROW_ID, self.seed)
            draw = (0 if counts["n1"] <= counts["n0"] else 1, small, large, self.seed)
        else:
            data = data.withColumn("_rank", F.lit(1))
        edges, bags = self.edges, self.bags

        def pack(values: np.ndarray, keys: np.ndarray) -> StumpRows:
            bins = bins_of(values, edges)
            label, held, rank = values[:, len(edges):].astype(np.int64).T
            member = (held[:, None] >> np.arange(bags) & 1).astype(bool)
            return StumpRows(bins, label, member, rank - 1, np.zeros((len(keys), bags)))

        blocks = blocks_of(data, [*self.cols, LABEL, "_in", "_rank"], ROW_ID, pack, small + large)
        plan = (self.rounds, self.rate, bags, max(map(len, edges)) + 1)
        refresh = self.refresh
        self.stumps = fit_alone(blocks, small + large, lambda alone: _rounds(*plan, 1 if alone else refresh, draw))
        return self

    def decision(self, bins: np.ndarray) -> np.ndarray:
        """Mean over bags of each bag's probability of Class 1."""
        probs = []
        for stumps in self.stumps:
            if not stumps:
                probs.append(np.full(len(bins), 0.5))
                continue
            votes = np.zeros(len(bins))
            total = 0.0
            for f, b, lc, rc, a in stumps:
                pred = np.where(bins[:, f] <= b, lc, rc)
                votes += a * (2 * pred - 1)
                total += a
            probs.append(1.0 / (1.0 + np.exp(-2.0 * votes / max(total, 1e-12))))
        return np.mean(probs, axis=0)

    def score(self, rows: DataFrame) -> DataFrame:
        data = rows.where(complete(self.cols)).select(ROW_ID, LABEL, *self.cols)
        model = self

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for bt in batches:
                bins = bins_of(bt[model.cols].to_numpy(float), model.edges)
                yield pd.DataFrame({ROW_ID: bt[ROW_ID], "y_true": bt[LABEL], "score": model.decision(bins)})

        schema = T.StructType(
            [T.StructField(ROW_ID, T.LongType()), T.StructField("y_true", T.IntegerType()),
             T.StructField("score", T.DoubleType())]
        )
        ok = data.mapInPandas(run, schema)
        missing = rows.where(~complete(self.cols)).select(
            ROW_ID, F.col(LABEL).alias("y_true"), F.lit(None).cast("double").alias("score")
        )
        return ok.unionByName(missing)


def balanced_bags(train: DataFrame, bags: int, seed: int = 42) -> DataFrame:
    """(row_id, _bag): every minority row in every bag, plus per bag as many
    majority rows, the ones first in that bag's hash order. Only rows below a
    hash bound are ranked; the bound leaves at least 60 rows to spare on
    average, so that a bag never runs short."""
    rows = train.where(complete())
    c = rows.agg(F.count_if(F.col(LABEL) == 0).alias("n0"), F.count_if(F.col(LABEL) == 1).alias("n1")).first()
    n0, n1 = int(c["n0"]), int(c["n1"])
    bag = F.explode(F.sequence(F.lit(0), F.lit(bags - 1))).alias("_bag")
    minority = rows.where(F.col(LABEL) == 1).select(ROW_ID, bag)
    rate = 1.0 if n0 == 0 else min(1.0, (2.0 * n1 + 60.0) / n0)
    major = rows.where(F.col(LABEL) == 0).select(ROW_ID, bag)
    key = F.concat(F.col("_bag").cast("string"), F.lit(":"), F.col(ROW_ID).cast("string"))
    if rate < 1:  # as hash_uniform(key, seed + 1) < rate, but without a number for each row and bag
        bound = f"{math.ceil(rate * 16**13):013x}"
        major = major.where(F.substring(seeded_hash(key, seed + 1), 1, 13) < bound)
    major = major.withColumn("_k", key)
    ranked = hash_rank(major, "_bag", "_k", seed).where(F.col("_rank") <= n1)
    return minority.unionByName(ranked.select(ROW_ID, "_bag"))
