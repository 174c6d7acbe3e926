"""Reference SQL (DuckDB dialect) for scoring with the registered tree model.

Each transaction walks every tree with a recursive query: at an inner node
it goes left when its feature is below the split value, otherwise right
(null and NaN go right); the margin sums the leaf values reached.
"""

from rarewatch.columns import V_COLUMNS

_HOUR = "(((floor(Time / 3600) % 24) + 24) % 24)::DOUBLE"
_DAY = "floor(Time / 86400)::DOUBLE"


def _scaled(c: str, expr: str) -> str:
    return f"(({expr}) - v.scaler_mean['{c}']) / v.scaler_scale['{c}']"


_VECTOR = (
    "["
    + ", ".join(
        [_scaled("Time", "Time")]
        + V_COLUMNS
        + [_scaled("Amount", "Amount"), _scaled("Hour", _HOUR), _scaled("Day", _DAY)]
    )
    + "]"
)

SCORE_CTE = f"""
v AS (
  SELECT * FROM model_versions WHERE stage = 'Production'
  ORDER BY version DESC, registered_at DESC, version_id DESC LIMIT 1
),
t AS (SELECT DISTINCT f.* FROM fitted_trees f, v WHERE f.model_id = v.model_id),
x AS (SELECT c.row_id, {_VECTOR} AS f FROM card_txn c, v),
walk AS (
  SELECT x.row_id, tr.tree_id, 0 AS node_id FROM x, (SELECT DISTINCT tree_id FROM t) tr
  UNION ALL
  SELECT w.row_id, w.tree_id,
         CASE WHEN x.f[n.feature_index + 1] < n.split_value THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN t n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN x ON x.row_id = w.row_id
  WHERE n.left_child IS NOT NULL AND n.right_child IS NOT NULL AND n.feature_index IS NOT NULL
),
m AS (
  SELECT w.row_id, sum(coalesce(n.leaf_value, 0)) AS margin
  FROM walk w JOIN t n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child IS NULL OR n.right_child IS NULL OR n.feature_index IS NULL GROUP BY w.row_id
),
scored AS (
  SELECT m.row_id, m.margin, 1 / (1 + exp(-m.margin)) AS p, v.threshold FROM m, v
)
"""

SCORE_TRANSACTIONS_SQL = "WITH RECURSIVE " + SCORE_CTE + """
SELECT row_id, margin, p AS fraud_probability, (p >= threshold)::INTEGER AS prediction,
       CASE WHEN p >= 0.8::DOUBLE THEN 'high' WHEN p >= threshold THEN 'medium' ELSE 'low' END AS risk_level,
       threshold
FROM scored
"""

MODEL_BUNDLE_IO_SQL = "WITH RECURSIVE " + SCORE_CTE + """
SELECT row_id, p AS fraud_probability, (p >= threshold)::INTEGER AS prediction FROM scored
"""

UPLOAD_SCORING_REPORT_SQL = "WITH RECURSIVE " + SCORE_CTE + """
SELECT 'raw_30_features_scaled' AS format, count(*)::BIGINT AS rows_scored,
       count(*) FILTER (WHERE p >= threshold)::BIGINT AS flagged,
       count(*) FILTER (WHERE p >= threshold) / count(*) AS flag_rate,
       count(*) FILTER (WHERE (p >= threshold)::INTEGER = c.Class)::BIGINT AS correct,
       count(*) FILTER (WHERE (p >= threshold)::INTEGER = c.Class) / count(*) AS accuracy
FROM scored s JOIN card_txn c ON c.row_id = s.row_id
"""

PREPARE_INPUT_SQL = f"""
WITH v AS (
  SELECT * FROM model_versions WHERE stage = 'Production'
  ORDER BY version DESC, registered_at DESC, version_id DESC LIMIT 1
)
SELECT c.row_id, 'raw_30_features_scaled' AS format, {_scaled("Time", "Time")} AS Time,
       {", ".join(V_COLUMNS)}, {_scaled("Amount", "Amount")} AS Amount,
       {_scaled("Hour", _HOUR)} AS Hour, {_scaled("Day", _DAY)} AS Day, c.Class::INTEGER AS actual_class
FROM card_txn c, v
"""
