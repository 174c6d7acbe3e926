"""Stored boosted-tree models: scoring and exact per-feature contributions.

A stored model is a node table (tree, node, split feature and value,
children, leaf value, cover). It is small and bounded by the model, not the
data, so it is read once on the driver:

* scoring compiles every tree into a nested CASE expression over the feature
  columns, so scoring is a narrow, JVM-side projection with no Python and no
  shuffle;
* contributions (path-dependent TreeSHAP: Shapley values of the game where
  unknown features average their children by cover) run in Arrow batches:
  each leaf's value is a product over the distinct features on its path, and
  the Shapley value of such a product game has a closed form from polynomial
  coefficients, computed with NumPy for a whole batch of rows at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.columns import PROCESSED_FEATURES
from rarewatch.session import spread

MAX_NODES = 2_000_000
CHUNK_ROWS = 1024
"""Rows whose contributions are computed at once."""
NODE_TABLE = ("tree_id int, node_id int, feature_index int, split_value double, "
              "left_child int, right_child int, leaf_value double, cover double")


@dataclass
class Node:
    feature: int | None
    split: float | None
    left: int | None
    right: int | None
    leaf: float | None
    cover: float


class TreeEnsemble:
    """An additive ensemble of binary trees over positional features.

    A row goes to the left child when its feature value is < split, else to
    the right child; null and NaN values, and a missing split value, go
    right. A node without a feature or without both children is a leaf whose
    value (0 when missing) is added. The margin is the sum of reached leaf
    values (log-odds).
    """

    def __init__(self, trees: dict[int, dict[int, Node]], feature_names: Sequence[str] = PROCESSED_FEATURES):
        self.trees = trees
        self.feature_names = list(feature_names)

    @classmethod
    def from_nodes(cls, nodes: DataFrame, model_id: str, feature_names=PROCESSED_FEATURES) -> "TreeEnsemble":
        sel = nodes.where(F.col("model_id") == model_id)
        n = sel.count()
        if n == 0:
            raise ValueError(f"no stored trees for model {model_id}")
        if n > MAX_NODES:
            raise ValueError(f"model {model_id} has {n} nodes, above the {MAX_NODES} node limit")
        trees: dict[int, dict[int, Node]] = {}
        for r in sel.collect():
            trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
                None if r["feature_index"] is None else int(r["feature_index"]),
                None if r["split_value"] is None else float(r["split_value"]),
                None if r["left_child"] is None else int(r["left_child"]),
                None if r["right_child"] is None else int(r["right_child"]),
                None if r["leaf_value"] is None else float(r["leaf_value"]),
                float(r["cover"]),
            )
        return cls(trees, feature_names)

    def node_count(self) -> int:
        return sum(len(nodes) for nodes in self.trees.values())

    def to_records(self) -> list[tuple]:
        return [
            (t, i, n.feature, n.split, n.left, n.right, n.leaf, n.cover)
            for t, nodes in sorted(self.trees.items())
            for i, n in sorted(nodes.items())
        ]

    @classmethod
    def from_records(cls, records, feature_names=PROCESSED_FEATURES) -> "TreeEnsemble":
        trees: dict[int, dict[int, Node]] = {}
        for t, i, f, s, lc, rc, lv, cv in records:
            trees.setdefault(int(t), {})[int(i)] = Node(
                None if f is None or (isinstance(f, float) and math.isnan(f)) else int(f),
                None if s is None or (isinstance(s, float) and math.isnan(s)) else float(s),
                None if lc is None or (isinstance(lc, float) and math.isnan(lc)) else int(lc),
                None if rc is None or (isinstance(rc, float) and math.isnan(rc)) else int(rc),
                None if lv is None or (isinstance(lv, float) and math.isnan(lv)) else float(lv),
                float(cv),
            )
        return cls(trees, feature_names)

    def save(self, path: str) -> None:
        """Writes the nodes as a table to a new folder."""
        SparkSession.active().createDataFrame(self.to_records(), NODE_TABLE).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, feature_names=PROCESSED_FEATURES) -> "TreeEnsemble":
        return cls.from_records(spark.read.parquet(path).orderBy("tree_id", "node_id").collect(), feature_names)

    # Scoring as a column expression.
    def _node_expr(self, nodes: dict[int, Node], i: int, cols: list[Column]) -> Column:
        n = nodes[i]
        if n.left is None or n.right is None or n.feature is None:
            return F.lit(float(n.leaf if n.leaf is not None else 0.0))
        x = cols[n.feature]
        split = F.lit(None).cast("double") if n.split is None else F.lit(float(n.split))
        return F.when(x < split, self._node_expr(nodes, n.left, cols)).otherwise(
            self._node_expr(nodes, n.right, cols)
        )

    def tree_columns(self, feature_cols: Sequence[str] | None = None) -> list[Column]:
        cols = [F.col(c) for c in (feature_cols or self.feature_names)]
        return [self._node_expr(nodes, 0, cols) for _, nodes in sorted(self.trees.items())]

    def margin(self, feature_cols: Sequence[str] | None = None) -> Column:
        out = None
        for c in self.tree_columns(feature_cols):
            out = c if out is None else out + c
        return out

    # Scoring in Arrow batches: every tree walks level by level for a whole
    # batch of rows at once.
    def _arrays(self):
        if getattr(self, "_flat", None) is not None:
            return self._flat
        out = []
        for _, nodes in sorted(self.trees.items()):
            size = max(nodes) + 1
            feat = np.zeros(size, dtype=np.int64)
            thr = np.full(size, np.nan)
            left = np.arange(size)
            right = np.arange(size)
            leaf = np.zeros(size)
            is_leaf = np.ones(size, dtype=bool)
            depth = 0
            for i, n in nodes.items():
                if n.left is None or n.right is None or n.feature is None:
                    leaf[i] = n.leaf if n.leaf is not None else 0.0
                else:
                    is_leaf[i] = False
                    feat[i], left[i], right[i] = n.feature, n.left, n.right
                    thr[i] = np.nan if n.split is None else n.split
            # Longest root-to-leaf path bounds the number of steps.
            stack = [(0, 0)]
            while stack:
                i, d = stack.pop()
                depth = max(depth, d)
                if not is_leaf[i]:
                    stack += [(left[i], d + 1), (right[i], d + 1)]
            out.append((feat, thr, left, right, leaf, is_leaf, depth))
        self._flat = out
        return out

    def predict_margin(self, x: np.ndarray) -> np.ndarray:
        """Margin per row of a [n, d] feature matrix (NaN goes right)."""
        n = x.shape[0]
        rows = np.arange(n)
        total = np.zeros(n)
        for feat, thr, left, right, leaf, is_leaf, depth in self._arrays():
            node = np.zeros(n, dtype=np.int64)
            for _ in range(depth):
                go_left = x[rows, feat[node]] < thr[node]
                node = np.where(is_leaf[node], node, np.where(go_left, left[node], right[node]))
            total += leaf[node]
        return total

    # Exact contributions.
    def leaf_paths(self):
        """Per tree, per leaf: value and per-feature (zero fraction, conditions)."""
        out = []
        for _, nodes in sorted(self.trees.items()):
            leaves = []
            stack = [(0, [])]
            while stack:
                i, path = stack.pop()
                n = nodes[i]
                if n.left is None or n.right is None or n.feature is None:
                    leaves.append((float(n.leaf or 0.0), path))
                    continue
                for child, go_left in ((n.left, True), (n.right, False)):
                    ratio = nodes[child].cover / n.cover if n.cover > 0 else 0.0
                    thr = math.nan if n.split is None else n.split
                    stack.append((child, path + [(n.feature, thr, go_left, ratio)]))
            out.append(leaves)
        return out

    def contributions(self, x: np.ndarray) -> tuple[np.ndarray, float]:
        """Shapley values [n, d] of the path-dependent game and the base value.
        A few rows at a time, so that what a tree needs stays in the processor's cache."""
        parts = [self._contributed(x[s : s + CHUNK_ROWS]) for s in range(0, max(len(x), 1), CHUNK_ROWS)]
        return np.concatenate([phi for phi, _ in parts]), parts[0][1]

    def _contributed(self, x: np.ndarray) -> tuple[np.ndarray, float]:
        columns = np.ascontiguousarray(x.T)
        phi = np.zeros(columns.shape)
        base = 0.0
        for vals, feats, zero, steps in self._compiled():
            n_leaves, width = zero.shape
            one = np.ones((width, n_leaves, len(x)))
            for li, slot, f, thr, go_left in steps:
                one[slot, li] *= (columns[f] < thr) if go_left else ~(columns[f] < thr)
            base += float(np.sum(vals * np.prod(zero, axis=1)))
            weights = _shapley_weights(width)
            # Coefficients of the product over all slots of (zero + one * t);
            # each slot's own factor is then divided out: exactly, top-down,
            # when its condition holds (one = 1), else by the constant zero.
            full = [np.ones((n_leaves, len(x)))]
            for j in range(width):
                z, o = zero[:, j, None], one[j]
                full = [full[0] * z, *(high * z + low * o for low, high in zip(full, full[1:])), full[-1] * o]
            flat = sum(w * c for w, c in zip(weights, full))
            for i in range(width):
                z, o = zero[:, i, None], one[i]
                top = full[width]
                s = weights[width - 1] * top
                for k in range(width - 1, 0, -1):
                    top = full[k] - z * top
                    s += weights[k - 1] * top
                s = np.where(o > 0, s, flat / np.where(z > 0, z, 1.0))
                phi += (feats[:, i] == np.arange(len(phi))[:, None]).astype(float) @ (vals[:, None] * (o - z) * s)
        return phi.T, base

    def _compiled(self):
        if getattr(self, "_cache", None) is not None:
            return self._cache
        compiled = []
        for leaves in self.leaf_paths():
            width = max([len({f for f, *_ in p}) for _, p in leaves] + [1])
            n_leaves = len(leaves)
            vals = np.zeros(n_leaves)
            feats = -np.ones((n_leaves, width), dtype=np.int64)
            zero = np.ones((n_leaves, width))
            steps = []
            for li, (v, path) in enumerate(leaves):
                vals[li] = v
                slots: dict[int, int] = {}
                for f, thr, go_left, ratio in path:
                    if f not in slots:
                        slots[f] = len(slots)
                        feats[li, slots[f]] = f
                    zero[li, slots[f]] *= ratio
                    steps.append((li, slots[f], f, thr, go_left))
            compiled.append((vals, feats, zero, steps))
        self._cache = compiled
        return compiled


def margin_batches(df: DataFrame, model: TreeEnsemble, feature_cols=PROCESSED_FEATURES) -> DataFrame:
    """Adds ``margin`` computed in Arrow batches with NumPy."""
    records = model.to_records()
    names = list(feature_cols)
    schema = T.StructType(df.schema.fields + [T.StructField("margin", T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = TreeEnsemble.from_records(records, names)
        for b in batches:
            x = b[names].to_numpy(dtype=np.float64, na_value=np.nan)
            b["margin"] = m.predict_margin(x) if len(b) else np.zeros(0)
            yield b

    return spread(df).mapInPandas(run, schema)


def _shapley_weights(width: int) -> np.ndarray:
    """w[k] = k! (width - k - 1)! / width! for coalitions of size k."""
    return np.array(
        [math.factorial(k) * math.factorial(width - k - 1) / math.factorial(width) for k in range(width)]
    )


def contribution_arrays(df: DataFrame, model: TreeEnsemble, keys: Sequence[str], feature_cols=PROCESSED_FEATURES) -> DataFrame:
    """The key columns, the contributions as an array in feature order and the
    base value, per row, computed in Arrow batches."""
    records = model.to_records()
    names = list(feature_cols)
    keys = list(keys)
    src = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in names])
    schema = T.StructType(
        [src.schema[k] for k in keys]
        + [
            T.StructField("shap", T.ArrayType(T.DoubleType())),
            T.StructField("base_value", T.DoubleType()),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = TreeEnsemble.from_records(records, names)
        for b in batches:
            if b.empty:
                continue
            x = b[names].to_numpy(dtype=np.float64, na_value=np.nan)
            phi, base = m.contributions(x)
            out = b[keys].copy()
            out["shap"] = list(phi)
            out["base_value"] = base
            yield out

    return spread(src).mapInPandas(run, schema)
