"""Reference SQL (DuckDB dialect) for the evaluation jobs.

Each constant states, over the tables registered as views under their own
names, what the job of the same name returns. They are written from the
definitions (pairwise ROC area, per-score average precision) rather than
from the Spark plans, so that a comparison checks one against the other.
"""

# Stored scores on one scale where higher means riskier.
UNIFIED_CTE = """
preds AS (SELECT DISTINCT * FROM run_predictions),
runs AS (SELECT DISTINCT run_id, params['model_name'] AS model_name FROM model_runs),
kinds AS (
  SELECT r.run_id, coalesce(c.score_kind, 'probability') AS kind
  FROM runs r LEFT JOIN model_catalog c ON c.model_name = r.model_name
),
oriented AS (
  SELECT p.run_id, p.row_id, p.split, p.y_true, coalesce(k.kind, 'probability') AS kind,
         CASE WHEN coalesce(k.kind, 'probability') = 'anomaly'
              THEN -(CASE WHEN isnan(p.score) THEN NULL ELSE p.score END)
              ELSE (CASE WHEN isnan(p.score) THEN NULL ELSE p.score END) END AS so
  FROM preds p LEFT JOIN kinds k ON k.run_id = p.run_id
),
bounds AS (
  SELECT run_id, min(so) AS lo, max(so) AS hi FROM oriented WHERE kind <> 'probability' GROUP BY run_id
),
unified AS (
  SELECT o.run_id, o.row_id, o.split, o.y_true,
         CASE WHEN o.so IS NULL THEN NULL
              WHEN o.kind = 'probability' THEN o.so
              WHEN b.hi > b.lo THEN (o.so - b.lo) / (b.hi - b.lo)
              ELSE 0.0 END AS unified_score
  FROM oriented o LEFT JOIN bounds b ON b.run_id = o.run_id
),
scored AS (
  SELECT run_id, row_id, y_true, unified_score AS s FROM unified
  WHERE split = 'valid' AND unified_score IS NOT NULL
)
"""

UNIFIED_SCORE_SQL = "WITH " + UNIFIED_CTE + " SELECT run_id, row_id, split, y_true, unified_score FROM unified"

NORMALIZE_SCORES_SQL = """
WITH preds AS (SELECT DISTINCT * FROM run_predictions),
v AS (SELECT run_id, row_id, CASE WHEN isnan(score) THEN NULL ELSE score END AS s FROM preds),
b AS (SELECT run_id, min(s) AS lo, max(s) AS hi FROM v GROUP BY run_id)
SELECT v.run_id, v.row_id,
       CASE WHEN v.s IS NULL THEN NULL WHEN b.hi > b.lo THEN (v.s - b.lo) / (b.hi - b.lo) ELSE 0.0 END
         AS normalized_score
FROM v JOIN b ON b.run_id = v.run_id
"""

APPLY_THRESHOLD_SQL = """
SELECT DISTINCT run_id, row_id,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score >= 0.5::DOUBLE THEN 1 ELSE 0 END::INTEGER
         AS prediction
FROM run_predictions
"""

# Share of (positive, negative) pairs ordered correctly, ties counting half.
ROC_AUC_SQL = "WITH " + UNIFIED_CTE + """,
pos AS (SELECT run_id, s FROM scored WHERE y_true = 1),
neg AS (SELECT run_id, s FROM scored WHERE y_true = 0),
pairs AS (
  SELECT pos.run_id, sum(CASE WHEN pos.s > neg.s THEN 1.0 WHEN pos.s = neg.s THEN 0.5 ELSE 0.0 END) AS w
  FROM pos JOIN neg ON pos.run_id = neg.run_id GROUP BY pos.run_id
),
totals AS (
  SELECT run_id, count(*) FILTER (WHERE y_true = 1) AS P, count(*) FILTER (WHERE y_true = 0) AS N
  FROM scored GROUP BY run_id
)
SELECT t.run_id, t.P::BIGINT AS positives, t.N::BIGINT AS negatives,
       CASE WHEN t.P > 0 AND t.N > 0 THEN p.w / (t.P * t.N) END AS roc_auc
FROM totals t LEFT JOIN pairs p ON p.run_id = t.run_id
"""

# Sum over distinct scores v (descending) of (p_v / P) * precision at v.
AVERAGE_PRECISION_SQL = "WITH " + UNIFIED_CTE + """,
steps AS (
  SELECT run_id, s, count(*) FILTER (WHERE y_true = 1) AS p FROM scored GROUP BY run_id, s
),
at_v AS (
  SELECT st.run_id, st.s, st.p,
         (SELECT count(*) FROM scored x WHERE x.run_id = st.run_id AND x.s >= st.s AND x.y_true = 1) AS tp,
         (SELECT count(*) FROM scored x WHERE x.run_id = st.run_id AND x.s >= st.s) AS flagged
  FROM steps st
),
totals AS (SELECT run_id, count(*) FILTER (WHERE y_true = 1) AS P FROM scored GROUP BY run_id)
SELECT t.run_id, t.P::BIGINT AS positives,
       CASE WHEN t.P > 0 THEN (SELECT sum(a.p * a.tp / a.flagged) FROM at_v a WHERE a.run_id = t.run_id) / t.P END
         AS average_precision
FROM totals t
"""

_CONFUSION = """
conf AS (
  SELECT run_id,
         count(*) FILTER (WHERE s >= {t} AND y_true = 1) AS tp,
         count(*) FILTER (WHERE s >= {t} AND y_true = 0) AS fp,
         count(*) FILTER (WHERE s < {t} AND y_true = 1) AS fn,
         count(*) FILTER (WHERE s < {t} AND y_true = 0) AS tn
  FROM scored GROUP BY run_id
),
rates AS (
  SELECT *,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS prec,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rec,
         (tp + tn) / (tp + fp + fn + tn) AS acc
  FROM conf
)
"""

BUSINESS_COST_SQL = "WITH " + UNIFIED_CTE + "," + _CONFUSION.format(t="0.5::DOUBLE") + """
SELECT run_id, 0.5::DOUBLE AS threshold, fn::BIGINT AS false_negatives, fp::BIGINT AS false_positives,
       (5000 * fn + 100 * fp)::BIGINT AS business_cost
FROM rates
"""

THRESHOLD_METRICS_CONFUSION_SQL = "WITH " + UNIFIED_CTE + "," + _CONFUSION.format(t="0.5::DOUBLE") + """
SELECT run_id, 0.5::DOUBLE AS threshold, tn::BIGINT AS true_negatives, fp::BIGINT AS false_positives,
       fn::BIGINT AS false_negatives, tp::BIGINT AS true_positives, acc AS accuracy,
       prec AS precision, rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1_score
FROM rates
"""

THRESHOLD_SWEEP_SQL = "WITH " + UNIFIED_CTE + """,
grid AS (SELECT k::INTEGER AS k, ((k - 1)::DOUBLE * 0.01::DOUBLE + 0.01::DOUBLE) AS t FROM range(1, 100) g(k)),
run_ids AS (SELECT DISTINCT run_id FROM scored),
conf AS (
  SELECT r.run_id, g.k, g.t,
         (SELECT count(*) FROM scored x WHERE x.run_id = r.run_id AND x.s >= g.t AND x.y_true = 1) AS tp,
         (SELECT count(*) FROM scored x WHERE x.run_id = r.run_id AND x.s >= g.t AND x.y_true = 0) AS fp,
         (SELECT count(*) FROM scored x WHERE x.run_id = r.run_id AND x.s < g.t AND x.y_true = 1) AS fn,
         (SELECT count(*) FROM scored x WHERE x.run_id = r.run_id AND x.s < g.t AND x.y_true = 0) AS tn
  FROM run_ids r, grid g
),
rates AS (
  SELECT *,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS prec,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rec
  FROM conf
)
SELECT run_id, k, t AS threshold, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
       fn::BIGINT AS false_negatives, tn::BIGINT AS true_negatives, prec AS precision, rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1_score,
       (5000 * fn + 100 * fp)::BIGINT AS business_cost
FROM rates
"""

BEST_F1_THRESHOLD_SQL = """
WITH sweep AS (""" + THRESHOLD_SWEEP_SQL + """),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1_score DESC, k ASC) AS r FROM sweep)
SELECT run_id, k, threshold AS best_f1_threshold, f1_score, precision, recall, true_positives, false_positives
FROM ranked WHERE r = 1
"""

BEST_COST_THRESHOLD_SQL = """
WITH sweep AS (""" + THRESHOLD_SWEEP_SQL + """),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY business_cost ASC, k ASC) AS r FROM sweep)
SELECT run_id, k, threshold AS best_cost_threshold, business_cost AS minimum_business_cost,
       false_negatives, false_positives, true_positives, precision, recall, f1_score
FROM ranked WHERE r = 1
"""

COST_CURVE_SQL = """
WITH sweep AS (""" + THRESHOLD_SWEEP_SQL + """),
priced AS (
  SELECT *, 100 * (cost_ratio * false_negatives + false_positives) AS cost
  FROM sweep, unnest([1, 2, 5, 10, 20, 50, 100, 200, 500, 1000]) AS r(cost_ratio)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, cost_ratio ORDER BY cost, k) AS r FROM priced)
SELECT run_id, cost_ratio, k, threshold AS best_cost_threshold, cost AS minimum_business_cost,
       false_negatives, false_positives
FROM ranked WHERE r = 1
"""

CLASSIFICATION_REPORT_SQL = "WITH " + UNIFIED_CTE + "," + _CONFUSION.format(t="0.5::DOUBLE") + """,
per AS (
  SELECT run_id, tp, fp, fn, tn, tp + fp + fn + tn AS n,
         prec AS p1, rec AS r1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0
  FROM rates
),
f AS (
  SELECT *,
         CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1,
         CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
         tp + fn AS s1, tn + fp AS s0
  FROM per
)
SELECT run_id, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, s0::BIGINT AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, (tp + tn) / n, n::BIGINT FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT run_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n::BIGINT FROM f
"""

RISK_LEVEL_SQL = """
WITH champ AS (SELECT DISTINCT run_id FROM model_runs WHERE experiment = 'champion_holdout'),
p AS (SELECT DISTINCT r.row_id, r.score FROM run_predictions r JOIN champ c ON c.run_id = r.run_id)
SELECT row_id,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score >= 0.12::DOUBLE THEN 1 ELSE 0 END::INTEGER
         AS prediction,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL
            WHEN score >= 0.8::DOUBLE THEN 'high'
            WHEN score >= 0.12::DOUBLE THEN 'medium' ELSE 'low' END AS risk_level
FROM p
"""

ATTACH_LABELS_SQL = """
WITH p AS (SELECT DISTINCT run_id, row_id, score FROM run_predictions)
SELECT p.run_id, p.row_id, p.score, t.Class AS actual_class
FROM p LEFT JOIN card_txn t ON t.row_id = p.row_id
"""

ATTACH_PREDICTIONS_SQL = """
WITH champ AS (SELECT DISTINCT run_id FROM model_runs WHERE experiment = 'champion_holdout'),
p AS (
  SELECT DISTINCT r.row_id, CASE WHEN isnan(r.score) THEN NULL ELSE r.score END AS s
  FROM run_predictions r JOIN champ c ON c.run_id = r.run_id
)
SELECT t.*, p.s AS fraud_probability,
       CASE WHEN p.s IS NULL THEN NULL WHEN p.s >= 0.12::DOUBLE THEN 1 ELSE 0 END::INTEGER AS prediction
FROM card_txn t LEFT JOIN p ON p.row_id = t.row_id
"""

THRESHOLD_METRICS_SQL = (
    "SELECT c.*, r.roc_auc, a.average_precision AS pr_auc FROM ("
    + THRESHOLD_METRICS_CONFUSION_SQL
    + ") c LEFT JOIN ("
    + ROC_AUC_SQL
    + ") r ON r.run_id = c.run_id LEFT JOIN ("
    + AVERAGE_PRECISION_SQL
    + ") a ON a.run_id = c.run_id"
)
