"""Deterministic stratified splitting and resampling.

Randomness comes from the md5 of ``'<seed>:<row_id>'`` (``seeded_hash``), so a
split or sample is a pure function of the data and the seed, independent of
partitioning and reproducible in any engine.

A split or sample takes the rows that come first in this order within their
class. Counts per (class, hash prefix) bucket - at most 16^5 buckets per class
whatever the data size - tell in which bucket a quota ends, and only that
bucket's ids are ranked to find the last hash that still belongs to it. Rows are
then labelled by comparing hashes and never shuffled. ``hash_rank`` gives every
row its rank where that is needed, with the same buckets.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.columns import LABEL, ROW_ID
from rarewatch.functions import seeded_hash

PREFIX_DIGITS = 5


def hash_rank(
    df: DataFrame,
    group: str = LABEL,
    key: str = ROW_ID,
    seed: int = 42,
    prefix_digits: int = PREFIX_DIGITS,
) -> DataFrame:
    """Adds ``_rank``: 1-based position of each row within its group in
    ascending order of seeded_hash(key), ties broken by key."""
    h = df.withColumn("_h", seeded_hash(key, seed)).withColumn(
        "_bucket", F.substring("_h", 1, prefix_digits)
    )
    counts = h.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    # One row per non-empty bucket: at most 16^prefix_digits rows per group.
    w = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0))).drop("_c")
    ranked = h.join(offsets, [group, "_bucket"])
    inner = Window.partitionBy(group, "_bucket").orderBy("_h", key)
    return ranked.withColumn("_rank", F.col("_off") + F.row_number().over(inner)).drop(
        "_h", "_bucket", "_off"
    )


def last_hashes(
    df: DataFrame, ranks: dict[int, list[int]], group: str = LABEL, key: str = ROW_ID, seed: int = 42
) -> dict[int, list[str]]:
    """For each group and rank, the hash of the row with that rank: as many rows
    of the group have a hash up to it. Below the first rank it is below every
    hash. A rank has to be in the group, and keys have to be unique."""
    h = df.select(F.col(group).alias("_group"), seeded_hash(key, seed).alias("_h")).withColumn(
        "_bucket", F.substring("_h", 1, PREFIX_DIGITS))
    counts = h.groupBy("_group", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    upto = counts.withColumn("_end", F.sum("_c").over(Window.partitionBy("_group").orderBy("_bucket")))
    asked = F.create_map(*[x for g, own in ranks.items() for x in (F.lit(g), F.array(*map(F.lit, own)))])
    ends = upto.select("_group", "_bucket", F.explode(asked[F.col("_group")]).alias("_rank"), (F.col("_end") - F.col("_c")).alias("_off"), "_end")
    ends = ends.where((F.col("_rank") > F.col("_off")) & (F.col("_rank") <= F.col("_end"))).collect()
    found = {(g, 0): "" for g in ranks}
    if ends:
        inside = reduce(Column.__or__, [(F.col("_group") == e["_group"]) & (F.col("_bucket") == e["_bucket"]) for e in ends])
        place = F.row_number().over(Window.partitionBy("_group", "_bucket").orderBy("_h"))
        wanted = reduce(Column.__or__, [
            (F.col("_group") == e["_group"]) & (F.col("_bucket") == e["_bucket"]) & (F.col("_place") == e["_rank"] - e["_off"])
            for e in ends])
        hashes = {}
        for r in h.where(inside).withColumn("_place", place).where(wanted).collect():
            hashes[r["_group"], r["_bucket"], r["_place"]] = r["_h"]
        found |= {(e["_group"], e["_rank"]): hashes[e["_group"], e["_bucket"], e["_rank"] - e["_off"]] for e in ends}
    return {g: [found[g, rank] for rank in own] for g, own in ranks.items()}


def _round_half_up(x: float) -> int:
    return int(math.floor(x + 0.5))


def split_quotas(n: int, positives: int, test_size: float = 0.2, valid_size: float = 0.2) -> dict:
    """Exact per-class quotas: test takes ceil(test_size * n) rows, valid
    ceil(valid_size * rest), each keeping the class share (halves round up)."""
    t = math.ceil(test_size * n)
    test_pos = positives - _round_half_up(positives * (n - t) / n) if n else 0
    m, q = n - t, positives - test_pos
    v = math.ceil(valid_size * m)
    valid_pos = q - _round_half_up(q * (m - v) / m) if m else 0
    return {
        "test": {1: test_pos, 0: t - test_pos},
        "valid": {1: valid_pos, 0: v - valid_pos},
    }


def stratified_split(
    df: DataFrame, test_size: float = 0.2, valid_size: float = 0.2, seed: int = 42, label: str = LABEL
) -> DataFrame:
    """Adds ``split``: 'test', 'valid' or 'train', with exact class-preserving quotas.

    Within each class, rows in hash order fill the test quota, then the
    valid quota; the rest is train.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("p")
    ).first()
    quotas = split_quotas(int(counts["n"]), int(counts["p"]), test_size, valid_size)
    ends = last_hashes(df, {c: [quotas["test"][c], quotas["test"][c] + quotas["valid"][c]] for c in (0, 1)}, label, ROW_ID, seed)
    test, valid = (F.when(F.col(label) == 1, ends[1][i]).otherwise(ends[0][i]) for i in (0, 1))
    h = seeded_hash(ROW_ID, seed)
    return df.where(F.col(label).isNotNull()).withColumn(
        "split", F.when(h <= test, F.lit("test")).when(h <= valid, F.lit("valid")).otherwise(F.lit("train"))
    )


def random_undersample(train: DataFrame, seed: int = 42, label: str = LABEL) -> DataFrame:
    """Keeps every row of the smaller class and the same number of rows of the
    larger class, the ones first in hash order (without replacement)."""
    c = train.agg(
        F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")
    ).first()
    n0, n1 = int(c["n0"]), int(c["n1"])
    minority, m = (1, n1) if n1 <= n0 else (0, n0)
    ((last,),) = last_hashes(train, {1 - minority: [m]}, label, ROW_ID, seed).values()
    return train.where((F.col(label) == minority) | (F.col(label) == 1 - minority) & (seeded_hash(ROW_ID, seed) <= last))


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Per class: rows, balanced weight n / (2 n_c) and the positive weight
    negatives / positives (1 for Class 0)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy()
    n = F.sum("rows").over(total)
    neg = F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(total)
    pos = F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(total)
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("rows").cast("long").alias("rows"),
        (n / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, F.try_divide(neg.cast("double"), pos.cast("double")))
        .otherwise(F.lit(1.0))
        .alias("pos_weight"),
    )


def with_balanced_weight(df: DataFrame, train: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """Adds the balanced class weight of each row (from ``train``'s class sizes)."""
    c = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 0).alias("n0"),
        F.count_if(F.col(label) == 1).alias("n1"),
    ).first()
    n, n0, n1 = int(c["n"]), int(c["n0"]), int(c["n1"])
    w0 = n / (2.0 * n0) if n0 else 1.0
    w1 = n / (2.0 * n1) if n1 else 1.0
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0)))


def with_pos_weight(df: DataFrame, train: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """Adds weight negatives / positives on positive rows and 1 on the rest."""
    c = train.agg(
        F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")
    ).first()
    n0, n1 = int(c["n0"]), int(c["n1"])
    w1 = n0 / n1 if n1 else 1.0
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(1.0)))
