"""Learner jobs: fit on the train split of the preprocessed transactions and
score every valid row as (row_id, y_true, score).

Each ``fit_*`` function takes train rows and returns a fitted learner with
``score`` and ``save``; the benchmark fits its configurations with the same ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.columns import LABEL
from rarewatch.operators import learners as ln
from rarewatch.operators import boosted_trees as bt
from rarewatch.operators.anomaly import IsolationForest, OneClassBoundary
from rarewatch.operators.boosting import StumpBoost, balanced_bags
from rarewatch.operators.forest import LevelForest, balanced_bootstrap_table, fit_table
from rarewatch.operators.network import NeuralNetwork
from rarewatch.operators.online import RULES, OnlineLinear
from rarewatch.plans.prepare_jobs import processed


def train_valid(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return processed(spark, folder, ["train"]), processed(spark, folder, ["valid"])


def _scored(spark: SparkSession, folder: str, fit) -> DataFrame:
    train, valid = train_valid(spark, folder)
    return fit(train).score(valid)


def _variants(spark: SparkSession, folder: str, column: str, fits: dict) -> DataFrame:
    """The scores of several fits, which run at the same time."""
    train, valid = train_valid(spark, folder)
    with ThreadPoolExecutor(len(fits)) as pool:
        learners = dict(zip(fits, pool.map(lambda fit: fit(train), fits.values())))
    out = None
    for name, learner in learners.items():
        scored = learner.score(valid).select(F.lit(name).alias(column), "row_id", "y_true", "score")
        out = scored if out is None else out.unionByName(scored)
    return out


def _complete_rows(train: DataFrame) -> int:
    return train.where(ln.complete()).count()


def fit_logistic_regression(train: DataFrame) -> ln.MLlibLearner:
    return ln.logistic_regression(_complete_rows(train)).fit(train)


def fit_ridge(train: DataFrame) -> ln.MLlibLearner:
    return ln.ridge_classifier(_complete_rows(train)).fit(train)


def fit_linear_svc(train: DataFrame) -> ln.MLlibLearner:
    return ln.linear_svc(_complete_rows(train)).fit(train)


def fit_bagged_trees(train: DataFrame) -> LevelForest:
    return ln.random_forest(100, 10, "all").fit(train)


def fit_isolation_forest(train: DataFrame) -> IsolationForest:
    """Isolation forest on the legitimate rows."""
    return IsolationForest().fit(train.where(F.col(LABEL) == 0))


def fit_one_class(train: DataFrame) -> OneClassBoundary:
    """One-class boundary around the legitimate rows. The share outside is the
    share of fraud; gamma is one over the features' number times their variance."""
    rows = train.where(ln.complete())
    stats = rows.agg(F.count_if(F.col(LABEL) == 1).alias("p"), F.count(F.lit(1)).alias("n")).first()
    values = rows.select(F.explode(F.array(*ln.FEATURES)).alias("v"))
    var = values.agg(F.var_pop("v")).first()[0] or 1.0
    nu = stats["p"] / stats["n"] if stats["n"] else 0.01
    return OneClassBoundary(nu=nu, gamma=1.0 / (len(ln.FEATURES) * var)).fit(train.where(F.col(LABEL) == 0))


def fit_adaboost(train: DataFrame, rounds: int = 300, rate: float = 0.05) -> StumpBoost:
    return StumpBoost(rounds, rate).fit(train)


def fit_easy_ensemble(train: DataFrame, bags: int = 20, rounds: int = 300, rate: float = 0.05) -> StumpBoost:
    return StumpBoost(rounds, rate, bags=bags).fit(train, balanced_bags(train, bags))


def fit_rusboost(train: DataFrame, rounds: int = 300, rate: float = 0.05) -> StumpBoost:
    return StumpBoost(rounds, rate, undersample_each_round=True).fit(train)


def fit_random_splits(train: DataFrame, trees: int, depth: int, weighting: str = "balanced", features: int = 5,
                      least_rows: int = 1) -> LevelForest:
    """Randomised-split trees: sqrt(32) features tried per split, every row in
    every tree."""
    return LevelForest(trees, depth, max_features=features, splitter="random", least_rows=least_rows).fit(fit_table(train, weighting=weighting))


def fit_balanced_forest(train: DataFrame, trees: int = 300) -> LevelForest:
    """Depth-12 trees, each grown on its own class-balanced bootstrap sample."""
    table = balanced_bootstrap_table(train, trees)
    return LevelForest(trees, 12, max_features=5, splitter="binned").fit(table, stacked=True)


def baseline_majority(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, lambda t: ln.MajorityClass().fit(t))


def baseline_stratified(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, lambda t: ln.StratifiedGuess().fit(t))


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, fit_logistic_regression)


def ridge_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, fit_ridge)


def linear_svc(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, fit_linear_svc)


def gaussian_nb(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, lambda t: ln.GaussianNaiveBayes().fit(t))


def lda_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, lambda t: ln.LinearDiscriminant().fit(t))


def qda_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, lambda t: ln.QuadraticDiscriminant().fit(t))


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, lambda t: ln.decision_tree().fit(t))


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, lambda t: ln.random_forest().fit(t))


def bagged_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, fit_bagged_trees)


def mlp_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, lambda t: NeuralNetwork().fit(t))


def isolation_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, fit_isolation_forest)


def one_class_boundary(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, fit_one_class)


def adaboost(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, fit_adaboost)


def easy_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, fit_easy_ensemble)


def rusboost(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, fit_rusboost)


def balanced_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, fit_balanced_forest)


def _boosters(spark: SparkSession, folder: str, column: str, boosters: dict[str, bt.BoostedTrees]) -> DataFrame:
    """The scores of several boosters that grow together."""
    train, valid = train_valid(spark, folder)
    bt.fit_boosters([(b, train) for b in boosters.values()])
    scored = [b.score(valid).select(F.lit(name).alias(column), "row_id", "y_true", "score") for name, b in boosters.items()]
    return reduce(DataFrame.unionByName, scored)


def gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _boosters(spark, folder, "variant", {v: bt.gradient_boosting(v) for v in ("exact", "histogram")})


def weighted_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _boosters(spark, folder, "preset", {p: bt.weighted_boosting(p) for p in bt.PRESETS})


def online_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic-loss, passive-aggressive and perceptron learners, one fit per rule."""
    return _variants(spark, folder, "rule", {r: lambda t, r=r: OnlineLinear(r).fit(t) for r in RULES})


def extra_trees(spark: SparkSession, folder: str) -> DataFrame:
    """One randomised-split tree of depth 10 ('single') and 300 of depth 12
    ('ensemble')."""
    sizes = {"single": (1, 10), "ensemble": (300, 12)}
    return _variants(spark, folder, "variant", {v: lambda t, s=s: fit_random_splits(t, *s) for v, s in sizes.items()})
