"""Scoring-run evaluation: unified scores, confusion metrics, threshold sweeps,
cost-optimal and F1-optimal thresholds, per-class reports and scorecards.

Every operator takes a scored table and group columns, so one job evaluates
many runs (or trials) at once. Per-group aggregates use partial aggregation;
the only per-group windows run over at most 99 grid rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions import flag, grid_bucket, grid_threshold, nan_to_null, present, safe_ratio
from rarewatch.operators.curves import binned_roc_auc, ranking_metrics

GRID_SIZE = 99
FALSE_NEGATIVE_COST = 5000
FALSE_POSITIVE_COST = 100
COST_RATIOS = (1, 2, 5, 10, 20, 50, 100, 200, 500, 1000)


def normalize_scores(
    preds: DataFrame, group_cols: Sequence[str] = ("run_id",), score: str = "score"
) -> DataFrame:
    """Adds ``normalized_score``: min-max scaling within each group over its
    present scores; 0 for a constant group; null for a null or NaN score."""
    group_cols = list(group_cols)
    s = nan_to_null(score)
    bounds = preds.groupBy(*group_cols).agg(F.min(s).alias("_lo"), F.max(s).alias("_hi"))
    out = preds.join(bounds, group_cols, "left")
    return out.withColumn(
        "normalized_score",
        F.when(
            present(score),
            F.when(
                F.col("_hi") > F.col("_lo"),
                (F.col(score) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")),
            ).otherwise(F.lit(0.0)),
        ),
    ).drop("_lo", "_hi")


def run_models(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per run: its model name, experiment, catalog tags and score kind
    ('probability' when the model is not in the catalog)."""
    r = runs.select(
        "run_id",
        "experiment",
        F.col("params").getItem("model_name").alias("model_name"),
    )
    c = catalog.select("model_name", "family", "imbalance_strategy", "model_type", "score_kind")
    return r.join(c, "model_name", "left").withColumn(
        "score_kind", F.coalesce(F.col("score_kind"), F.lit("probability"))
    )


def unified_score(preds: DataFrame, runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One risk score per (run, row) where higher always means riskier.

    probability: as stored. margin: min-max normalised per run. anomaly: the
    negated score min-max normalised per run (stored anomaly scores rise with
    normality). Null or NaN scores give null.
    """
    kinds = run_models(runs, catalog).select("run_id", "score_kind")
    p = preds.join(kinds, "run_id", "left").withColumn(
        "score_kind", F.coalesce(F.col("score_kind"), F.lit("probability"))
    )
    raw = nan_to_null("score")
    oriented = F.when(F.col("score_kind") == "anomaly", -raw).otherwise(raw)
    p = p.withColumn("_oriented", oriented)
    bounds = (
        p.where(F.col("score_kind") != "probability")
        .groupBy("run_id")
        .agg(F.min("_oriented").alias("_lo"), F.max("_oriented").alias("_hi"))
    )
    p = p.join(bounds, "run_id", "left")
    scaled = F.when(
        F.col("_hi") > F.col("_lo"),
        (F.col("_oriented") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")),
    ).otherwise(F.lit(0.0))
    value = F.when(F.col("_oriented").isNull(), F.lit(None).cast("double")).when(
        F.col("score_kind") == "probability", F.col("_oriented")
    ).otherwise(scaled)
    return p.select("run_id", "row_id", "split", "y_true", value.alias("unified_score"))


def evaluation_rows(unified: DataFrame, split: str | None = "valid") -> DataFrame:
    """Rows of one split with a non-null unified score, as (run_id, row_id, y_true, score)."""
    df = unified if split is None else unified.where(F.col("split") == split)
    return df.where(F.col("unified_score").isNotNull()).select(
        "run_id", "row_id", "y_true", F.col("unified_score").alias("score")
    )


def _rates(tp, fp, fn, tn):
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
    accuracy = safe_ratio(tp + tn, tp + fp + fn + tn)
    return accuracy, precision, recall, f1


def confusion_at(
    rows: DataFrame, threshold: float = 0.5, group_cols: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Confusion counts and rates per group at one threshold (flag: score >= t)."""
    group_cols = list(group_cols)
    flagged = F.col("score") >= F.lit(float(threshold))
    pos = F.col("y_true") == 1
    agg = rows.groupBy(*group_cols).agg(
        F.count_if(flagged & pos).alias("true_positives"),
        F.count_if(flagged & ~pos).alias("false_positives"),
        F.count_if(~flagged & pos).alias("false_negatives"),
        F.count_if(~flagged & ~pos).alias("true_negatives"),
    )
    tp, fp, fn, tn = (
        F.col("true_positives"),
        F.col("false_positives"),
        F.col("false_negatives"),
        F.col("true_negatives"),
    )
    accuracy, precision, recall, f1 = _rates(tp, fp, fn, tn)
    return agg.select(
        *group_cols,
        F.lit(float(threshold)).alias("threshold"),
        tn.cast("long").alias("true_negatives"),
        fp.cast("long").alias("false_positives"),
        fn.cast("long").alias("false_negatives"),
        tp.cast("long").alias("true_positives"),
        accuracy.alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1_score"),
    )


def threshold_metrics(
    rows: DataFrame, threshold: float = 0.5, group_cols: Sequence[str] = ("run_id",)
) -> DataFrame:
    """The metric record per group at one threshold, with ROC area and AP."""
    group_cols = list(group_cols)
    conf = confusion_at(rows, threshold, group_cols)
    rank = ranking_metrics(rows, group_cols).select(
        *group_cols, "roc_auc", F.col("average_precision").alias("pr_auc")
    )
    return conf.join(rank, group_cols, "left")


def threshold_sweep(
    rows: DataFrame,
    group_cols: Sequence[str] = ("run_id",),
    false_negative_cost: int = FALSE_NEGATIVE_COST,
    false_positive_cost: int = FALSE_POSITIVE_COST,
) -> DataFrame:
    """Metrics and business cost per group at the 99 grid thresholds.

    Each row is bucketed once by the number of grid points at or below its
    score; a group's table then has at most 100 cells, which are expanded to
    the grid indexes they flag and summed. All 99 indexes appear for every
    group with rows.
    """
    group_cols = list(group_cols)
    y = F.col("y_true").cast("long")
    cells = rows.groupBy(*group_cols, grid_bucket("score").alias("_b")).agg(
        F.sum(y).alias("_p"), F.sum(F.lit(1) - y).alias("_n")
    )
    totals = cells.groupBy(*group_cols).agg(F.sum("_p").alias("_P"), F.sum("_n").alias("_N"))
    flagged = (
        cells.where(F.col("_b") >= 1)
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("_b"))))
        .groupBy(*group_cols, "k")
        .agg(F.sum("_p").alias("_tp"), F.sum("_n").alias("_fp"))
    )
    grid = totals.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(GRID_SIZE))))
    sweep = grid.join(flagged, [*group_cols, "k"], "left").fillna(0, subset=["_tp", "_fp"])
    tp = F.col("_tp")
    fp = F.col("_fp")
    fn = F.col("_P") - tp
    tn = F.col("_N") - fp
    accuracy, precision, recall, f1 = _rates(tp, fp, fn, tn)
    return sweep.select(
        *group_cols,
        F.col("k").cast("int").alias("k"),
        grid_threshold("k").alias("threshold"),
        tp.cast("long").alias("true_positives"),
        fp.cast("long").alias("false_positives"),
        fn.cast("long").alias("false_negatives"),
        tn.cast("long").alias("true_negatives"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1_score"),
        accuracy.alias("accuracy"),
        (fn * F.lit(int(false_negative_cost)) + fp * F.lit(int(false_positive_cost)))
        .cast("long")
        .alias("business_cost"),
    )


def best_f1_threshold(sweep: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group, the grid row with the highest F1; ties go to the smallest k."""
    group_cols = list(group_cols)
    w = Window.partitionBy(*group_cols).orderBy(F.desc("f1_score"), F.asc("k"))
    best = sweep.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select(
        *group_cols,
        "k",
        F.col("threshold").alias("best_f1_threshold"),
        "f1_score",
        "precision",
        "recall",
        "true_positives",
        "false_positives",
    )


def best_cost_threshold(sweep: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group, the grid row with the lowest business cost; ties go to the smallest k."""
    group_cols = list(group_cols)
    w = Window.partitionBy(*group_cols).orderBy(F.asc("business_cost"), F.asc("k"))
    best = sweep.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select(
        *group_cols,
        "k",
        F.col("threshold").alias("best_cost_threshold"),
        F.col("business_cost").alias("minimum_business_cost"),
        "false_negatives",
        "false_positives",
        "true_positives",
        "precision",
        "recall",
        "f1_score",
    )


def cost_curve(
    sweep: DataFrame,
    ratios: Sequence[int] = COST_RATIOS,
    group_cols: Sequence[str] = ("run_id",),
    false_positive_cost: int = FALSE_POSITIVE_COST,
) -> DataFrame:
    """Per group and cost ratio, the grid threshold with the lowest cost.

    A ratio is the cost of a missed fraud divided by that of a false alarm.
    Ties go to the smallest k.
    """
    ratio = F.explode(F.array(*map(F.lit, ratios))).alias("cost_ratio")
    priced = sweep.select(*group_cols, "k", "threshold", "false_negatives", "false_positives", ratio)
    cost = (F.col("false_negatives") * F.col("cost_ratio") + F.col("false_positives")) * F.lit(false_positive_cost)
    row = F.struct(cost.cast("long").alias("cost"), "k", "threshold", "false_negatives", "false_positives")
    best = priced.groupBy(*group_cols, "cost_ratio").agg(F.min(row).alias("b"))
    return best.select(
        *group_cols,
        "cost_ratio",
        "b.k",
        F.col("b.threshold").alias("best_cost_threshold"),
        F.col("b.cost").alias("minimum_business_cost"),
        "b.false_negatives",
        "b.false_positives",
    )


def business_cost(
    rows: DataFrame,
    threshold: float = 0.5,
    group_cols: Sequence[str] = ("run_id",),
    false_negative_cost: int = FALSE_NEGATIVE_COST,
    false_positive_cost: int = FALSE_POSITIVE_COST,
) -> DataFrame:
    """FN x false_negative_cost + FP x false_positive_cost at one threshold."""
    conf = confusion_at(rows, threshold, group_cols)
    return conf.select(
        *group_cols,
        "threshold",
        "false_negatives",
        "false_positives",
        (
            F.col("false_negatives") * F.lit(int(false_negative_cost))
            + F.col("false_positives") * F.lit(int(false_positive_cost))
        )
        .cast("long")
        .alias("business_cost"),
    )


def classification_report(
    rows: DataFrame, threshold: float = 0.5, group_cols: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    weighted averages, per group: five rows per group."""
    group_cols = list(group_cols)
    conf = confusion_at(rows, threshold, group_cols)
    tp, fp = F.col("true_positives"), F.col("false_positives")
    fn, tn = F.col("false_negatives"), F.col("true_negatives")
    rows_n = tp + fp + fn + tn
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1 = safe_ratio(F.lit(2.0) * p1 * r1, p1 + r1)
    f1_0 = safe_ratio(F.lit(2.0) * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp

    def wavg(a, b):
        return safe_ratio(a * s0 + b * s1, rows_n)

    entries = [
        ("0", p0, r0, f1_0, s0),
        ("1", p1, r1, f1_1, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"),
         safe_ratio(tp + tn, rows_n), rows_n),
        ("macro avg", (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f1_0 + f1_1) / 2.0, rows_n),
        ("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), rows_n),
    ]
    structs = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                p.cast("double").alias("precision"),
                r.cast("double").alias("recall"),
                f.cast("double").alias("f1_score"),
                s.cast("long").alias("support"),
            )
            for label, p, r, f, s in entries
        ]
    )
    return conf.select(*group_cols, F.explode(structs).alias("_e")).select(*group_cols, "_e.*")


_RECORD = [
    "accuracy",
    "precision",
    "recall",
    "f1_score",
    "roc_auc",
    "pr_auc",
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
]


def scorecard(
    rows: DataFrame,
    group_cols: Sequence[str] = ("run_id",),
    default_threshold: float = 0.5,
) -> DataFrame:
    """One row per group: the metric record at the default threshold, at the
    best-F1 and at the best-cost grid thresholds, and the minimum cost."""
    group_cols = list(group_cols)
    rows = rows.persist()
    rank = ranking_metrics(rows, group_cols).select(
        *group_cols, "roc_auc", F.col("average_precision").alias("pr_auc")
    )
    default = confusion_at(rows, default_threshold, group_cols).join(rank, group_cols, "left")
    sweep = threshold_sweep(rows, group_cols)
    f1_pick = best_f1_threshold(sweep, group_cols).select(*group_cols, F.col("k").alias("_kf"))
    cost_pick = best_cost_threshold(sweep, group_cols).select(
        *group_cols, F.col("k").alias("_kc"), "minimum_business_cost"
    )
    sw = sweep.join(rank, group_cols, "left")

    def at(pick: DataFrame, kcol: str, prefix: str) -> DataFrame:
        renamed = sw.select(
            *group_cols,
            F.col("k").alias(kcol),
            F.col("threshold").alias(f"{prefix}threshold"),
            *[F.col(m).alias(f"{prefix}{m}") for m in _RECORD],
        )
        return pick.join(renamed, [*group_cols, kcol]).drop(kcol)

    d = default.select(
        *group_cols,
        F.col("threshold").alias("default_threshold"),
        *[F.col(m).alias(f"default_{m}") for m in _RECORD],
    )
    out = d.join(at(f1_pick, "_kf", "best_f1_"), group_cols).join(
        at(cost_pick, "_kc", "best_cost_"), group_cols
    )
    ordered = [
        *group_cols,
        "default_threshold",
        "best_f1_threshold",
        "best_cost_threshold",
        "minimum_business_cost",
        *[f"{p}{m}" for p in ("default_", "best_f1_", "best_cost_") for m in _RECORD],
    ]
    return out.select(*ordered)


def approx_roc_auc(rows: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    return binned_roc_auc(rows, group_cols)


def apply_threshold(preds: DataFrame, threshold: float = 0.5) -> DataFrame:
    return preds.select("run_id", "row_id", flag("score", threshold).alias("prediction"))
