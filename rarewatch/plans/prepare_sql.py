"""Reference SQL (DuckDB dialect) for the preparation jobs over ``card_txn``.

The split ranks rows within each class by the md5 hex of '42:' || row_id and
cuts at the exact quotas; scaling uses train means and population deviations.
"""

from rarewatch.columns import PROCESSED_FEATURES, V_COLUMNS

_HOUR = "(((floor(Time / 3600) % 24) + 24) % 24)::DOUBLE"
_DAY = "floor(Time / 86400)::DOUBLE"

SPLIT_CTE = f"""
base AS (SELECT *, {_HOUR} AS Hour, {_DAY} AS Day, md5('42:' || row_id::VARCHAR) AS h FROM card_txn),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE Class = 1) AS p FROM base),
q1 AS (SELECT n, p, ceil(0.2 * n)::BIGINT AS t FROM tot),
q2 AS (SELECT *, p - floor(p * (n - t) / n + 0.5)::BIGINT AS tp FROM q1),
q3 AS (SELECT *, n - t AS m, p - tp AS q FROM q2),
q4 AS (SELECT *, ceil(0.2 * m)::BIGINT AS v FROM q3),
quota AS (SELECT *, q - floor(q * (m - v) / m + 0.5)::BIGINT AS vp FROM q4),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Class ORDER BY h, row_id) AS r FROM base),
split AS (
  SELECT ranked.*,
         CASE WHEN r <= (CASE WHEN Class = 1 THEN tp ELSE t - tp END) THEN 'test'
              WHEN r <= (CASE WHEN Class = 1 THEN tp + vp ELSE t - tp + v - vp END) THEN 'valid'
              ELSE 'train' END AS split
  FROM ranked, quota
),
stats AS (
  SELECT {", ".join(
      f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS m_{c}, "
      f"coalesce(nullif(stddev_pop(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0), 1) AS s_{c}"
      for c in ("Time", "Amount", "Hour", "Day"))}
  FROM split WHERE split = 'train'
),
processed AS (
  SELECT row_id, split,
         (Time - m_Time) / s_Time AS Time, {", ".join(V_COLUMNS)},
         (Amount - m_Amount) / s_Amount AS Amount, (Hour - m_Hour) / s_Hour AS Hour,
         (Day - m_Day) / s_Day AS Day, Class
  FROM split, stats
)
"""

PREPROCESS_SQL = "WITH " + SPLIT_CTE + " SELECT * FROM processed"

SCAN_SPLITS_SQL = "WITH " + SPLIT_CTE + " SELECT * FROM processed WHERE split IN ('train', 'valid')"

SPLIT_AUDIT_SQL = "WITH " + SPLIT_CTE + f"""
SELECT split, count(*)::BIGINT AS rows, {len(PROCESSED_FEATURES)}::INTEGER AS n_features,
       count(*) FILTER (WHERE Class = 1)::BIGINT AS positives,
       100.0 * count(*) FILTER (WHERE Class = 1) / count(*) AS fraud_percent
FROM processed GROUP BY split
"""

CLASS_WEIGHTS_SQL = "WITH " + SPLIT_CTE + """,
tr AS (SELECT Class FROM processed WHERE split = 'train'),
c AS (SELECT Class, count(*) AS rows FROM tr GROUP BY Class)
SELECT Class::INTEGER AS Class, rows::BIGINT AS rows,
       (SELECT count(*) FROM tr) / (2.0 * rows) AS balanced_weight,
       CASE WHEN Class = 1 THEN (SELECT count(*) FROM tr WHERE Class = 0)::DOUBLE / rows ELSE 1.0 END
         AS pos_weight
FROM c
"""

RANDOM_UNDERSAMPLE_SQL = "WITH " + SPLIT_CTE + """,
tr AS (SELECT row_id, Class, md5('42:' || row_id::VARCHAR) AS h FROM processed WHERE split = 'train'),
sizes AS (SELECT count(*) FILTER (WHERE Class = 0) AS n0, count(*) FILTER (WHERE Class = 1) AS n1 FROM tr),
pick AS (SELECT CASE WHEN n1 <= n0 THEN 1 ELSE 0 END AS minority, least(n0, n1) AS m FROM sizes),
r AS (SELECT tr.*, row_number() OVER (PARTITION BY Class ORDER BY h, row_id) AS rk FROM tr)
SELECT row_id, Class FROM r, pick WHERE Class = minority OR rk <= m
"""
