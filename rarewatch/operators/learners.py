"""Learners fitted on the train split and scored on other rows.

Every learner follows one interface: fit on train rows whose 32 processed
features are all present, score rows as the probability of Class 1 (margin
learners: the margin min-max normalised over the scored rows), and give a
null score to rows with a null or NaN feature. MLlib estimators carry the
distributed fitting; closed-form learners (naive Bayes, discriminant
analysis) are one wide aggregate each, solved on the driver in feature
space (32 x 32) and scored as column expressions or Arrow batches.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.columns import LABEL, PROCESSED_FEATURES, ROW_ID
from rarewatch.functions import hash_uniform, present
from rarewatch.operators.sampling import with_balanced_weight, with_pos_weight

FEATURES = PROCESSED_FEATURES
VECTOR = "features_vec"
SEED = 42


def complete(cols: Sequence[str] = FEATURES) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(c)
    return cond


def assemble(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=VECTOR).transform(df)


def scored_frame(scored_complete: DataFrame, rows: DataFrame, score: Column,
                 cols: Sequence[str] = FEATURES) -> DataFrame:
    """(row_id, y_true, score) for every row; incomplete rows get a null score."""
    ok = scored_complete.select(ROW_ID, F.col(LABEL).alias("y_true"), score.alias("score"))
    missing = rows.where(~complete(cols)).select(
        ROW_ID, F.col(LABEL).alias("y_true"), F.lit(None).cast("double").alias("score")
    )
    return ok.unionByName(missing)


def minmax(df: DataFrame, col: str) -> DataFrame:
    """Min-max normalise a column over the frame's rows (0 for a constant column)."""
    b = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    if lo is None or hi is None or hi <= lo:
        return df.withColumn(col, F.when(F.col(col).isNotNull(), F.lit(0.0)))
    return df.withColumn(col, (F.col(col) - F.lit(lo)) / F.lit(hi - lo))


def positive_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def margin_score() -> Column:
    return vector_to_array(F.col("rawPrediction"))[1]


class StoredParameters:
    """Save and load for learners whose fitted state is a few small arrays: the
    attributes named in ``fitted``, written as one JSON text."""

    fitted: tuple[str, ...] = ()

    def save(self, path: str) -> str:
        text = json.dumps({name: getattr(self, name) for name in self.fitted}, default=lambda a: a.tolist())
        frame = SparkSession.active().createDataFrame([(text,)], "parameters string")
        frame.coalesce(1).write.parquet(path)
        return path

    def load(self, path: str):
        text = SparkSession.active().read.parquet(path).first()["parameters"]
        for name, value in json.loads(text).items():
            setattr(self, name, value)
        return self


class MLlibLearner:
    """An MLlib estimator on the assembled features, with its weighting rule."""

    def __init__(self, name: str, estimator, weighting: str = "none", kind: str = "probability", label_map=None):
        self.name = name
        self.estimator = estimator
        self.weighting = weighting
        self.kind = kind
        self.label_map = label_map
        self.model = None

    def _weighted(self, df: DataFrame, train: DataFrame) -> DataFrame:
        if self.weighting == "balanced":
            return with_balanced_weight(df, train)
        if self.weighting == "pos_weight":
            return with_pos_weight(df, train)
        return df.withColumn("weight", F.lit(1.0))

    def fit(self, train: DataFrame) -> "MLlibLearner":
        fit_rows = train.where(complete())
        fit_rows = self._weighted(fit_rows, fit_rows)
        if self.label_map == "signed":
            fit_rows = fit_rows.withColumn("_y", F.when(F.col(LABEL) == 1, 1.0).otherwise(-1.0))
        else:
            fit_rows = fit_rows.withColumn("_y", F.col(LABEL).cast("double"))
        self.model = self.estimator.fit(assemble(fit_rows))
        return self

    def save(self, path: str) -> str:
        """Writes the fitted MLlib model with its own writer."""
        self.model.write().save(path)
        return path

    def load(self, path: str) -> "MLlibLearner":
        """Reads a model saved by ``save``; its stored class names the reader."""
        cls = DefaultParamsReader.loadMetadata(path, SparkSession.active().sparkContext)["class"]
        module, name = cls.rsplit(".", 1)
        module = module.replace("org.apache.spark.ml", "pyspark.ml", 1)
        self.model = getattr(importlib.import_module(module), name).load(path)
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        out = self.model.transform(assemble(rows.where(complete())))
        if self.kind == "probability":
            s = positive_probability()
        elif self.kind == "regression":
            s = F.col("prediction")
        else:
            s = margin_score()
        scored = scored_frame(out, rows, s)
        if self.kind != "probability":
            scored = minmax(scored, "score")
        return scored


def _common(est):
    return est.setFeaturesCol(VECTOR).setLabelCol("_y")


def logistic_regression(n_train: int, c: float = 1.0, max_iter: int = 2000) -> MLlibLearner:
    # sklearn-style C with balanced weights (which sum to n): regParam = 1 / (C * n).
    est = _common(LogisticRegression(maxIter=max_iter, regParam=1.0 / (c * max(n_train, 1)),
                                     elasticNetParam=0.0, standardization=False, weightCol="weight", tol=1e-6))
    return MLlibLearner("logistic_regression", est, "balanced")


def ridge_classifier(n_train: int, alpha: float = 1.0) -> MLlibLearner:
    est = _common(LinearRegression(regParam=alpha / max(n_train, 1), elasticNetParam=0.0, solver="normal",
                                   standardization=False, weightCol="weight"))
    return MLlibLearner("ridge_classifier", est, "balanced", kind="regression", label_map="signed")


def linear_svc(n_train: int, c: float = 1.0, max_iter: int = 5000) -> MLlibLearner:
    est = _common(LinearSVC(maxIter=max_iter, regParam=1.0 / (c * max(n_train, 1)), standardization=False,
                            weightCol="weight", tol=1e-4))
    return MLlibLearner("linear_svc", est, "balanced", kind="margin")


def decision_tree(max_depth: int = 10) -> MLlibLearner:
    est = _common(DecisionTreeClassifier(maxDepth=max_depth, impurity="gini", weightCol="weight", seed=SEED))
    return MLlibLearner("decision_tree", est, "balanced")


def random_forest(trees: int = 300, max_depth: int = 12, subset: str = "sqrt", weighting: str = "balanced", least_rows: int = 1):
    """Bootstrap trees; see ``BootstrapForest``."""
    from rarewatch.operators.forest import BootstrapForest  # which needs this module

    return BootstrapForest(trees, max_depth, subset, weighting, least_rows, SEED)


# Baselines.
class MajorityClass(StoredParameters):
    """Always predicts the most frequent training class."""

    fitted = ("probability",)

    def fit(self, train: DataFrame) -> "MajorityClass":
        c = train.where(complete()).agg(
            F.count_if(F.col(LABEL) == 1).alias("n1"), F.count_if(F.col(LABEL) == 0).alias("n0")
        ).first()
        self.probability = 1.0 if c["n1"] > c["n0"] else 0.0
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        return scored_frame(rows.where(complete()), rows, F.lit(self.probability))


class StratifiedGuess(StoredParameters):
    """Predicts fraud at random with the training positive rate."""

    fitted = ("prior", "seed")

    def __init__(self, seed: int = SEED):
        self.seed = seed

    def fit(self, train: DataFrame) -> "StratifiedGuess":
        c = train.where(complete()).agg(
            F.count_if(F.col(LABEL) == 1).alias("n1"), F.count(F.lit(1)).alias("n")
        ).first()
        self.prior = c["n1"] / c["n"] if c["n"] else 0.0
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        guess = (hash_uniform(ROW_ID, self.seed) < F.lit(self.prior)).cast("double")
        return scored_frame(rows.where(complete()), rows, guess)


# Closed-form learners from class moments.
def class_moments(train: DataFrame, cols: Sequence[str] = FEATURES) -> dict:
    """Per class: count, feature sums and the Gram matrix of the features.

    Each partition forms its partial sums with NumPy (X^T X per class) and
    emits them as (class, index, value) rows; Spark sums the rows by index,
    so the aggregate is a narrow map-side combine of 1 + d + d(d+1)/2 numbers
    per class and partition, never a wide row of hundreds of buffers."""
    d = len(cols)
    iu = np.triu_indices(d)
    schema = T.StructType([
        T.StructField("k", T.IntegerType()), T.StructField("i", T.IntegerType()), T.StructField("v", T.DoubleType()),
    ])
    names = list(cols)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, np.ndarray] = {}
        for b in batches:
            if b.empty:
                continue
            x = b[names].to_numpy(dtype=np.float64)
            y = b[LABEL].to_numpy(np.int64)
            for k in np.unique(y):
                xk = x[y == k]
                vec = np.concatenate([[len(xk)], xk.sum(axis=0), (xk.T @ xk)[iu]])
                acc[int(k)] = acc[int(k)] + vec if int(k) in acc else vec
        for k, vec in acc.items():
            yield pd.DataFrame({"k": np.full(len(vec), k, dtype=np.int32),
                                "i": np.arange(len(vec), dtype=np.int32), "v": vec})

    rows = train.where(complete(cols)).select(*names, F.col(LABEL).cast("int").alias(LABEL))
    sums = rows.mapInPandas(partial, schema).groupBy("k", "i").agg(F.sum("v").alias("v")).toPandas()
    out = {}
    for k, grp in sums.groupby("k"):
        vec = np.zeros(1 + d + len(iu[0]))
        vec[grp["i"].to_numpy()] = grp["v"].to_numpy()
        g = np.zeros((d, d))
        g[iu] = vec[1 + d:]
        g = g + np.triu(g, 1).T
        out[int(k)] = (float(vec[0]), vec[1:1 + d], g)
    return out


class GaussianNaiveBayes(StoredParameters):
    """Independent normal features within each class; a class absent from the
    training rows has probability 0."""

    fitted = ("shares", "means", "variances")

    def __init__(self, cols: Sequence[str] = FEATURES):
        self.cols = list(cols)

    def fit(self, train: DataFrame) -> "GaussianNaiveBayes":
        fit = train.where(complete(self.cols))
        spread = [F.var_pop(c).alias(f"v{i}") for i, c in enumerate(self.cols)]
        centre = [F.avg(c).alias(f"m{i}") for i, c in enumerate(self.cols)]
        per = {int(r[LABEL]): r for r in fit.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"), *centre, *spread).collect()}
        overall = fit.agg(*spread).first()
        eps = 1e-9 * max(float(v or 0.0) for v in overall)
        total = sum(r["n"] for r in per.values())
        every = range(len(self.cols))
        self.shares = [per[k]["n"] / total if k in per else 0.0 for k in (0, 1)]
        self.means = [[float(per[k][f"m{i}"]) for i in every] if k in per else [] for k in (0, 1)]
        self.variances = [[float(per[k][f"v{i}"]) + eps for i in every] if k in per else [] for k in (0, 1)]
        return self

    def _log_joint(self, k: int) -> Column:
        total = F.lit(float(np.log(self.shares[k])))
        for c, m, v in zip(self.cols, self.means[k], self.variances[k]):
            total = total - F.lit(0.5 * float(np.log(2 * np.pi * v))) - (F.col(c) - F.lit(m)) ** 2 / F.lit(2 * v)
        return total

    def score(self, rows: DataFrame) -> DataFrame:
        if 0.0 in self.shares:
            s = F.lit(float(self.shares[1] > 0))
        else:
            s = F.lit(1.0) / (F.lit(1.0) + F.exp(self._log_joint(0) - self._log_joint(1)))
        return scored_frame(rows.where(complete(self.cols)), rows, s, self.cols)


def _both_classes(train: DataFrame, cols: Sequence[str]) -> dict:
    moments = class_moments(train, cols)
    if 0 not in moments or 1 not in moments:
        raise ValueError("discriminant analysis needs train rows of both classes")
    return moments


class LinearDiscriminant(StoredParameters):
    """Class means with one pooled covariance: the posterior of Class 1 is a
    logistic function of a linear score."""

    fitted = ("weights", "intercept")

    def __init__(self, cols: Sequence[str] = FEATURES):
        self.cols = list(cols)

    def fit(self, train: DataFrame) -> "LinearDiscriminant":
        mom = _both_classes(train, self.cols)
        n = sum(m[0] for m in mom.values())
        means = {k: m[1] / m[0] for k, m in mom.items()}
        scatter = sum(m[2] - m[0] * np.outer(means[k], means[k]) for k, m in mom.items())
        inv = np.linalg.pinv(scatter / (n - len(mom)))
        self.weights = (inv @ (means[1] - means[0])).tolist()
        gap = means[1] @ inv @ means[1] - means[0] @ inv @ means[0]
        self.intercept = float(-0.5 * gap + np.log(mom[1][0] / mom[0][0]))
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        z = F.lit(self.intercept)
        for c, w in zip(self.cols, self.weights):
            z = z + F.lit(w) * F.col(c)
        s = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        return scored_frame(rows.where(complete(self.cols)), rows, s, self.cols)


class SingularCovariance(ValueError):
    """A class covariance matrix is singular, so its density is undefined."""


class QuadraticDiscriminant(StoredParameters):
    """One covariance matrix per class, without regularisation; scored in Arrow
    batches."""

    fitted = ("means", "inverses", "constants")

    def __init__(self, cols: Sequence[str] = FEATURES):
        self.cols = list(cols)

    def fit(self, train: DataFrame) -> "QuadraticDiscriminant":
        mom = _both_classes(train, self.cols)
        n = sum(m[0] for m in mom.values())
        self.means, self.inverses, self.constants = [], [], []
        for k in (0, 1):
            nk, s, g = mom[k]
            mu = s / nk
            cov = (g - nk * np.outer(mu, mu)) / max(nk - 1.0, 1.0)
            sign, logdet = np.linalg.slogdet(cov)
            if nk < 2 or sign <= 0 or np.linalg.cond(cov) > 1e12:
                raise SingularCovariance(f"class {k} covariance is singular")
            self.means.append(mu)
            self.inverses.append(np.linalg.inv(cov))
            self.constants.append(float(np.log(nk / n) - 0.5 * logdet))
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        names = self.cols
        params = [(np.asarray(m), np.asarray(v), c) for m, v, c in zip(self.means, self.inverses, self.constants)]

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                x = b[names].to_numpy(dtype=float)
                log = [c - 0.5 * np.einsum("ij,jk,ik->i", x - mu, inv, x - mu) for mu, inv, c in params]
                score = 1.0 / (1.0 + np.exp(np.clip(log[0] - log[1], -700, 700)))
                yield pd.DataFrame({ROW_ID: b[ROW_ID], LABEL: b[LABEL], "_s": score})

        schema = f"{ROW_ID} long, {LABEL} int, _s double"
        ok = rows.where(complete(names)).select(ROW_ID, LABEL, *names).mapInPandas(run, schema)
        return scored_frame(ok, rows, F.col("_s"), names)
