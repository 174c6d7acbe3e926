"""Reference SQL (DuckDB dialect) for the run-log selection jobs."""


def _nn(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


TRIALS_CTE = f"""
runs AS (SELECT DISTINCT * FROM model_runs),
trials AS (
  SELECT params['model_name'] AS model_name, run_id,
         TRY_CAST(trim(params['trial_number']) AS INTEGER) AS trial_number, status,
         {_nn("metrics['default_pr_auc']")} AS objective_pr_auc,
         coalesce({_nn("metrics['best_f1_threshold']")},
                  {_nn("TRY_CAST(trim(params['best_f1_threshold']) AS DOUBLE)")}) AS best_f1_threshold,
         {_nn("metrics['best_f1_f1_score']")} AS best_f1_score,
         coalesce({_nn("metrics['best_cost_threshold']")},
                  {_nn("TRY_CAST(trim(params['best_cost_threshold']) AS DOUBLE)")}) AS best_cost_threshold,
         {_nn("metrics['minimum_business_cost']")} AS minimum_business_cost
  FROM runs WHERE experiment = 'model_tuning' AND map_contains(params, 'trial_number')
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name
                                 ORDER BY objective_pr_auc DESC NULLS LAST, trial_number ASC NULLS LAST, run_id) AS r
    FROM trials
  ) WHERE r = 1
),
board AS (
  SELECT * EXCLUDE (r),
         row_number() OVER (ORDER BY objective_pr_auc DESC NULLS LAST, best_f1_score DESC NULLS LAST,
                                     minimum_business_cost ASC NULLS LAST, model_name ASC NULLS LAST)::INTEGER
           AS board_rank
  FROM best
)
"""

TRIAL_RECOVERY_REPORT_SQL = "WITH " + TRIALS_CTE + " SELECT * FROM board"

FINALIZE_CHAMPION_SQL = "WITH " + TRIALS_CTE + """,
pick AS (
  SELECT model_name, trial_number, objective_pr_auc,
         coalesce(best_cost_threshold, best_f1_threshold, 0.5) AS t,
         CASE WHEN best_cost_threshold IS NOT NULL THEN 'best_cost_threshold'
              WHEN best_f1_threshold IS NOT NULL THEN 'best_f1_threshold' ELSE 'default' END AS src
  FROM board WHERE model_name = 'boost_depth5_weighted'
),
champ AS (SELECT DISTINCT run_id FROM runs WHERE experiment = 'champion_holdout'),
rows AS (
  SELECT DISTINCT p.row_id, p.y_true, p.score FROM run_predictions p JOIN champ c ON c.run_id = p.run_id
  WHERE p.split = 'test' AND p.score IS NOT NULL AND NOT isnan(p.score)
),
conf AS (
  SELECT count(*) FILTER (WHERE score >= t AND y_true = 1) AS tp,
         count(*) FILTER (WHERE score >= t AND y_true = 0) AS fp,
         count(*) FILTER (WHERE score < t AND y_true = 1) AS fn,
         count(*) FILTER (WHERE score < t AND y_true = 0) AS tn
  FROM rows, pick
),
pairs AS (
  SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS w
  FROM rows a JOIN rows b ON a.y_true = 1 AND b.y_true = 0
),
steps AS (SELECT score AS s, count(*) FILTER (WHERE y_true = 1) AS p FROM rows GROUP BY score),
ap AS (
  SELECT sum(st.p * (SELECT count(*) FROM rows x WHERE x.score >= st.s AND x.y_true = 1)
             / (SELECT count(*) FROM rows x WHERE x.score >= st.s)) AS num
  FROM steps st
),
r AS (
  SELECT conf.*,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS prec,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rec
  FROM conf
)
SELECT pick.model_name AS champion_model_name, pick.trial_number AS selected_trial_number,
       pick.objective_pr_auc AS validation_objective_pr_auc, pick.t AS deployment_threshold,
       pick.src AS threshold_source, tn::BIGINT AS true_negatives, fp::BIGINT AS false_positives,
       fn::BIGINT AS false_negatives, tp::BIGINT AS true_positives,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0.0 END AS accuracy,
       prec AS precision, rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1_score,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN pairs.w / ((tp + fn) * (tn + fp)) END AS roc_auc,
       CASE WHEN tp + fn > 0 THEN ap.num / (tp + fn) END AS pr_auc,
       (5000 * fn + 100 * fp)::BIGINT AS business_cost
FROM pick, r, pairs, ap
"""

REGISTER_CHAMPION_SQL = """
WITH v AS (SELECT * FROM model_versions),
""" + TRIALS_CTE.strip().rstrip(",") + """,
pick AS (
  SELECT coalesce(best_cost_threshold, best_f1_threshold, 0.5) AS t,
         CASE WHEN best_cost_threshold IS NOT NULL THEN 'best_cost_threshold'
              WHEN best_f1_threshold IS NOT NULL THEN 'best_f1_threshold' ELSE 'default' END AS src
  FROM board WHERE model_name = 'boost_depth5_weighted'
),
champ AS (SELECT DISTINCT run_id FROM runs WHERE experiment = 'champion_holdout'),
new AS (
  SELECT 'fraud-boost' AS registered_name,
         (SELECT coalesce(max(version), 0) + 1 FROM v WHERE registered_name = 'fraud-boost')::INTEGER AS version,
         (SELECT max(version_id) + 1 FROM v)::BIGINT AS version_id,
         (SELECT run_id FROM champ) AS source_run_id, pick.t AS threshold, pick.src AS threshold_source,
         'None' AS stage
  FROM pick
),
allv AS (
  SELECT registered_name, version, version_id, source_run_id, threshold, threshold_source, stage FROM v
  UNION ALL SELECT * FROM new
)
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY registered_name ORDER BY version DESC, version_id DESC) AS r FROM allv
) WHERE r = 1
"""
