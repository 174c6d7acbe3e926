"""Reference SQL (DuckDB dialect) for neighbour jobs, by brute force over all pairs."""

from rarewatch.columns import PROCESSED_FEATURES, V_COLUMNS
from rarewatch.plans.prepare_sql import SPLIT_CTE


def _present(alias: str, cols) -> str:
    return " AND ".join(f"{alias}.{c} IS NOT NULL AND NOT isnan({alias}.{c})" for c in cols)


def _dist(a: str, b: str, cols) -> str:
    return "sqrt(" + " + ".join(f"pow({a}.{c} - {b}.{c}, 2)" for c in cols) + ")"


KNN_JOIN_SQL = f"""
WITH base AS (SELECT * FROM card_txn t WHERE {_present("t", V_COLUMNS)}),
q AS (SELECT * FROM base WHERE Class = 1),
pairs AS (
  SELECT q.row_id AS query_row_id, b.row_id AS neighbor_row_id, {_dist("q", "b", V_COLUMNS)} AS distance
  FROM q JOIN base b ON b.row_id <> q.row_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_row_id ORDER BY distance, neighbor_row_id) AS rank FROM pairs
)
SELECT query_row_id, rank::INTEGER AS rank, neighbor_row_id, distance FROM ranked WHERE rank <= 7
"""

KNN_CLASSIFIER_SQL = "WITH " + SPLIT_CTE + f""",
tr AS (SELECT * FROM processed p WHERE split = 'train' AND {_present("p", PROCESSED_FEATURES)}),
va AS (SELECT * FROM processed WHERE split = 'valid'),
vc AS (SELECT * FROM va p WHERE {_present("p", PROCESSED_FEATURES)}),
pairs AS (
  SELECT v.row_id AS q, t.row_id AS b, t.Class AS c, {_dist("v", "t", PROCESSED_FEATURES)} AS d
  FROM vc v, tr t
),
nn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY q ORDER BY d, b) AS r FROM pairs) WHERE r <= 7),
s AS (
  SELECT q,
         CASE WHEN count(*) FILTER (WHERE d = 0) > 0
              THEN count(*) FILTER (WHERE d = 0 AND c = 1)::DOUBLE / count(*) FILTER (WHERE d = 0)
              ELSE coalesce(sum(1 / d) FILTER (WHERE c = 1), 0) / sum(1 / d) END AS score
  FROM nn GROUP BY q
)
SELECT va.row_id, va.Class AS y_true, s.score FROM va LEFT JOIN s ON s.q = va.row_id
"""

LOCAL_OUTLIER_FACTOR_SQL = "WITH " + SPLIT_CTE + f""",
b AS (SELECT * FROM processed p WHERE split = 'train' AND Class = 0 AND {_present("p", PROCESSED_FEATURES)}),
va AS (SELECT * FROM processed WHERE split = 'valid'),
vc AS (SELECT * FROM va p WHERE {_present("p", PROCESSED_FEATURES)}),
own AS (
  SELECT * FROM (
    SELECT x.row_id AS q, y.row_id AS o, {_dist("x", "y", PROCESSED_FEATURES)} AS d,
           row_number() OVER (PARTITION BY x.row_id ORDER BY {_dist("x", "y", PROCESSED_FEATURES)}, y.row_id) AS r
    FROM b x JOIN b y ON x.row_id <> y.row_id
  ) WHERE r <= 35
),
kd AS (SELECT q AS o, max(d) AS kdist FROM own GROUP BY q),
lrd_b AS (
  SELECT own.q AS o, CASE WHEN avg(greatest(kd.kdist, own.d)) > 0 THEN 1 / avg(greatest(kd.kdist, own.d))
                          ELSE 'inf'::DOUBLE END AS lrd
  FROM own JOIN kd ON kd.o = own.o GROUP BY own.q
),
vnn AS (
  SELECT * FROM (
    SELECT v.row_id AS q, y.row_id AS o, {_dist("v", "y", PROCESSED_FEATURES)} AS d,
           row_number() OVER (PARTITION BY v.row_id ORDER BY {_dist("v", "y", PROCESSED_FEATURES)}, y.row_id) AS r
    FROM vc v, b y
  ) WHERE r <= 35
),
lrd_v AS (
  SELECT vnn.q, CASE WHEN avg(greatest(kd.kdist, vnn.d)) > 0 THEN 1 / avg(greatest(kd.kdist, vnn.d))
                     ELSE 'inf'::DOUBLE END AS lrd
  FROM vnn JOIN kd ON kd.o = vnn.o GROUP BY vnn.q
),
lof AS (
  SELECT vnn.q, avg(lb.lrd) / lv.lrd AS lof
  FROM vnn JOIN lrd_b lb ON lb.o = vnn.o JOIN lrd_v lv ON lv.q = vnn.q GROUP BY vnn.q, lv.lrd
)
SELECT va.row_id, va.Class AS y_true, lof.lof FROM va LEFT JOIN lof ON lof.q = va.row_id
"""
