"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(c: Column | str) -> Column:
    """True when a value is neither null nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def hour_of_day(time: Column | str) -> Column:
    """Whole hours of elapsed seconds, modulo 24, as a double in 0..23."""
    time = F.col(time) if isinstance(time, str) else time
    return F.pmod(F.floor(time / F.lit(3600.0)), F.lit(24)).cast("double")


def day_number(time: Column | str) -> Column:
    """Whole days of elapsed seconds, as a double."""
    time = F.col(time) if isinstance(time, str) else time
    return F.floor(time / F.lit(86400.0)).cast("double")


def seeded_hash(key: Column | str, seed: int = 42) -> Column:
    """Lower-case md5 hex of ``'<seed>:<key>'``: the deterministic order used
    for splitting and sampling, reproducible in any engine with md5."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hash_uniform(key: Column | str, seed: int = 42) -> Column:
    """A uniform draw in [0, 1) from the first 13 hex digits of seeded_hash."""
    return F.conv(F.substring(seeded_hash(key, seed), 1, 13), 16, 10).cast("double") / F.lit(
        float(16**13)
    )


def flag(score: Column | str, threshold: Column | float) -> Column:
    """1 when score >= threshold, else 0; null or NaN score gives null."""
    score = F.col(score) if isinstance(score, str) else score
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(present(score), (score >= t).cast("int"))


def risk_level(probability: Column | str, prediction: Column | str, high: float = 0.80) -> Column:
    """'high' at probability >= high (the flag is ignored), else 'medium' when
    flagged, else 'low'; null for a null probability."""
    probability = F.col(probability) if isinstance(probability, str) else probability
    prediction = F.col(prediction) if isinstance(prediction, str) else prediction
    return (
        F.when(~present(probability), F.lit(None).cast("string"))
        .when(probability >= F.lit(float(high)), F.lit("high"))
        .when(prediction == 1, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def grid_threshold(k: Column | str) -> Column:
    """Threshold number k of the 99-point grid, (k - 1) * 0.01 + 0.01 in double."""
    k = F.col(k) if isinstance(k, str) else k
    return (k.cast("double") - F.lit(1.0)) * F.lit(0.01) + F.lit(0.01)


def grid_bucket(score: Column | str) -> Column:
    """Number of grid thresholds at or below a score (0..99); a row is flagged at
    grid index k exactly when its bucket is >= k."""
    score = F.col(score) if isinstance(score, str) else score
    est = F.least(F.lit(99), F.greatest(F.lit(0), F.floor(score * F.lit(100.0)).cast("int")))
    up = F.when((est < 99) & (grid_threshold(est + 1) <= score), est + 1).otherwise(est)
    return F.when((up >= 1) & (grid_threshold(up) > score), up - 1).otherwise(up)
