"""Reference SQL (DuckDB dialect) for the profiling jobs over ``card_txn``.

The per-column statements are generated from the column lists, one SELECT per
column joined by UNION ALL, so each states its statistic plainly.
"""

from rarewatch.columns import RAW_FEATURES, V_COLUMNS

_ALL = ["row_id", *RAW_FEATURES, "Class"]
_TYPES = {"row_id": "bigint", "Class": "int"}
_DESCRIBED = [*RAW_FEATURES, "Class"]


def _clean(c: str) -> str:
    return f'(CASE WHEN isnan("{c}"::DOUBLE) THEN NULL ELSE "{c}"::DOUBLE END)'


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1}::INTEGER AS position, '{_TYPES.get(c, 'double')}' AS data_type, "
    f"count(*)::BIGINT AS row_count, count({_clean(c)})::BIGINT AS non_missing FROM card_txn"
    for i, c in enumerate(_ALL)
)

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(x)::BIGINT AS count, avg(x) AS mean, "
    f"CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, "
    f"quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, "
    f"max(x) AS max FROM (SELECT {_clean(c)} AS x FROM card_txn)"
    for c in _DESCRIBED
)

MISSING_VALUES_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_clean(c)} IS NULL)::BIGINT AS missing_count, "
        f"100.0 * count(*) FILTER (WHERE {_clean(c)} IS NULL) / count(*) AS missing_percent FROM card_txn"
        for c in _ALL
    )
    + "\n) WHERE missing_count > 0"
)

_NON_ID = ", ".join(f'"{c}"' for c in [*RAW_FEATURES, "Class"])
DUPLICATE_ROWS_SQL = f"""
SELECT count(*)::BIGINT AS rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_NON_ID} FROM card_txn)))::BIGINT AS duplicate_count,
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_NON_ID} FROM card_txn))) / count(*)
         AS duplicate_percent
FROM card_txn
"""

CLASS_DISTRIBUTION_SQL = """
SELECT Class::INTEGER AS Class, count(*)::BIGINT AS Count,
       100.0 * count(*) / (SELECT count(*) FROM card_txn) AS Percentage
FROM card_txn GROUP BY Class
"""

IMBALANCE_STATS_SQL = """
SELECT count(*) FILTER (WHERE Class = 0)::BIGINT AS negatives,
       count(*) FILTER (WHERE Class = 1)::BIGINT AS positives,
       CASE WHEN count(*) FILTER (WHERE Class = 1) > 0
            THEN count(*) FILTER (WHERE Class = 0)::DOUBLE / count(*) FILTER (WHERE Class = 1) END
         AS scale_pos_weight,
       count(*) FILTER (WHERE Class = 1)::DOUBLE / count(*) AS contamination
FROM card_txn
"""

AMOUNT_BY_CLASS_SQL = f"""
SELECT Class::INTEGER AS Class, count(x)::BIGINT AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM (SELECT Class, {_clean('Amount')} AS x FROM card_txn) GROUP BY Class
"""


def _bins_sql(long_sql: str) -> str:
    """Equal-width bins per (feature, Class) of a long (feature, Class, x) relation."""
    return f"""
WITH long AS ({long_sql}),
present AS (SELECT * FROM long WHERE x IS NOT NULL),
b0 AS (SELECT feature, Class, min(x) AS lo0, max(x) AS hi0, count(*) AS n FROM present GROUP BY feature, Class),
b AS (
  SELECT feature, Class, n,
         CASE WHEN hi0 > lo0 THEN lo0 ELSE lo0 - 0.5 END AS lo,
         CASE WHEN hi0 > lo0 THEN (hi0 - lo0) / 100.0 ELSE 1.0 / 100 END AS w
  FROM b0
),
e AS (
  SELECT p.feature, p.Class, p.x, b.lo, b.w,
         least(99, greatest(0, floor((p.x - b.lo) / b.w)::INTEGER)) AS est
  FROM present p JOIN b ON b.feature = p.feature AND b.Class = p.Class
),
placed AS (
  SELECT feature, Class,
         CASE WHEN est > 0 AND x < lo + est::DOUBLE * w THEN est - 1
              WHEN est < 99 AND x >= lo + (est + 1)::DOUBLE * w THEN est + 1
              ELSE est END AS bin
  FROM e
),
counts AS (SELECT feature, Class, bin, count(*) AS c FROM placed GROUP BY ALL),
grid AS (SELECT b.*, g.bin::INTEGER AS bin FROM b, range(0, 100) g(bin))
SELECT g.feature, g.Class::INTEGER AS Class, g.bin, g.lo + g.bin::DOUBLE * g.w AS bin_low,
       g.lo + (g.bin + 1)::DOUBLE * g.w AS bin_high, coalesce(c.c, 0)::BIGINT AS count, g.n, g.w
FROM grid g LEFT JOIN counts c ON c.feature = g.feature AND c.Class = g.Class AND c.bin = g.bin
"""


_LOG_AMOUNT = (
    "CASE WHEN Amount IS NULL OR isnan(Amount) OR Amount <= -1 THEN NULL ELSE ln(1 + Amount) END"
)

CLASS_HISTOGRAM_SQL = (
    "SELECT feature, Class, bin, bin_low, bin_high, count FROM ("
    + _bins_sql(
        f"SELECT 'Amount' AS feature, Class, {_clean('Amount')} AS x FROM card_txn "
        f"UNION ALL SELECT 'LogAmount', Class, {_LOG_AMOUNT} FROM card_txn"
    )
    + ")"
)

_MEANS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {i} AS pos, avg(x) FILTER (WHERE Class = 0) AS mean_legit, "
    f"avg(x) FILTER (WHERE Class = 1) AS mean_fraud FROM (SELECT Class, {_clean(c)} AS x FROM card_txn)"
    for i, c in enumerate(V_COLUMNS)
)

CLASS_MEAN_GAP_SQL = f"""
WITH m AS ({_MEANS}),
d AS (SELECT *, mean_fraud - mean_legit AS difference FROM m),
r AS (SELECT *, row_number() OVER (ORDER BY abs(difference) DESC NULLS LAST, pos) AS rank FROM d)
SELECT feature, mean_legit, mean_fraud, difference, rank::INTEGER AS rank FROM r WHERE rank <= 10
"""

CLASS_DENSITY_SQL = f"""
WITH m AS ({_MEANS}),
d AS (SELECT *, mean_fraud - mean_legit AS difference FROM m),
top AS (
  SELECT feature FROM (
    SELECT feature, row_number() OVER (ORDER BY abs(difference) DESC NULLS LAST, pos) AS rank FROM d
  ) WHERE rank <= 8
),
h AS ({_bins_sql(" UNION ALL ".join(f"SELECT '{c}' AS feature, Class, {_clean(c)} AS x FROM card_txn" for c in V_COLUMNS))})
SELECT h.feature, h.Class, h.bin, h.bin_low, h.bin_high, h.count / (h.n * h.w) AS density
FROM h JOIN top ON top.feature = h.feature
"""

BOXPLOT_STATS_SQL = f"""
WITH v AS (SELECT Class, {_clean('Amount')} AS x FROM card_txn),
p AS (SELECT * FROM v WHERE x IS NOT NULL),
q AS (
  SELECT Class, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM p GROUP BY Class
),
w AS (
  SELECT q.Class, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
         (SELECT min(x) FROM p WHERE p.Class = q.Class AND p.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
         (SELECT max(x) FROM p WHERE p.Class = q.Class AND p.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
  FROM q
)
SELECT w.Class::INTEGER AS Class, w.q1, w.median, w.q3, w.iqr, w.lower_whisker, w.upper_whisker,
       (SELECT count(*) FROM p WHERE p.Class = w.Class AND (p.x < w.lower_whisker OR p.x > w.upper_whisker))::BIGINT
         AS n_outliers
FROM w
"""

_HOUR = "(((floor(Time / 3600) % 24) + 24) % 24)::INTEGER"

HOURLY_CLASS_COUNTS_SQL = f"""
WITH h AS (SELECT {_HOUR} AS Hour, Class FROM card_txn)
SELECT g.Hour::INTEGER AS Hour,
       (SELECT count(*) FROM h WHERE h.Hour = g.Hour AND Class = 0)::BIGINT AS class_0,
       (SELECT count(*) FROM h WHERE h.Hour = g.Hour AND Class = 1)::BIGINT AS class_1
FROM range(0, 24) g(Hour)
"""

HOURLY_FRAUD_RATE_SQL = f"""
SELECT {_HOUR} AS Hour, count(*)::BIGINT AS rows,
       100.0 * count(*) FILTER (WHERE Class = 1) / count(*) AS fraud_rate_percent
FROM card_txn GROUP BY 1
"""

_PROFILED_EXPR = {
    **{c: _clean(c) for c in [*RAW_FEATURES, "Class"]},
    "LogAmount": _LOG_AMOUNT,
    "Hour": f"{_HOUR}::DOUBLE",
    "Day": "floor(Time / 86400)::DOUBLE",
}

TARGET_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 "
    f"THEN greatest(-1.0, least(1.0, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)))) END AS correlation "
    f"FROM (SELECT {e} AS x, Class::DOUBLE AS y FROM card_txn) WHERE x IS NOT NULL"
    for c, e in _PROFILED_EXPR.items()
)

FEATURE_SKEWNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CASE WHEN n < 3 THEN NULL WHEN m2 <= 0 THEN 0.0 "
    f"ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skewness FROM ("
    f"SELECT count(x)::DOUBLE AS n, avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3 FROM ("
    f"SELECT x, avg(x) OVER () AS mu FROM (SELECT {e} AS x FROM card_txn) WHERE x IS NOT NULL))"
    for c, e in _PROFILED_EXPR.items()
)

LOG_AMOUNT_SQL = f"SELECT row_id, {_LOG_AMOUNT} AS LogAmount FROM card_txn"

FILTER_CLASS_SQL = "SELECT * FROM card_txn WHERE Class = 0"

PICK_ROWS_SQL = "SELECT * FROM card_txn ORDER BY row_id LIMIT 5"
