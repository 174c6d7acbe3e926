"""Profiling of a transaction table: shape, missing values, duplicates, class
balance, distributions per class, hourly patterns, correlation and skewness.

Column statistics are computed in one wide aggregate per table (no job per
column); exact quantiles and histograms go through long (column, value)
forms that Spark partitions and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.columns import LABEL, RAW_FEATURES, ROW_ID, V_COLUMNS
from rarewatch.functions import day_number, hour_of_day, nan_to_null, present
from rarewatch.operators.quantiles import exact_quantiles

DESCRIBED = [*RAW_FEATURES, LABEL]
DERIVED = ["LogAmount", "Hour", "Day"]


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _present(df: DataFrame, c: str):
    return present(c) if _is_float(df, c) else F.col(c).isNotNull()


def _clean(df: DataFrame, c: str):
    """The column as a double with NaN turned into null."""
    return nan_to_null(c) if _is_float(df, c) else F.col(c).cast("double")


def log_amount(amount) -> F.Column:
    """ln(1 + Amount); null when Amount is null, NaN or at most -1."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(present(amount) & (amount > F.lit(-1.0)), F.log1p(amount))


def with_derived(df: DataFrame) -> DataFrame:
    """Adds LogAmount, Hour and Day, the profiling-only derived columns."""
    return df.withColumns(
        {
            "LogAmount": log_amount("Amount"),
            "Hour": hour_of_day("Time"),
            "Day": day_number("Time"),
        }
    )


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows of present values."""
    cast = df.select(*keep, *[_clean(df, c).alias(c) for c in columns])
    long = cast.unpivot(list(keep), list(columns), "column_name", "value")
    return long.where(F.col("value").isNotNull())


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type name, row count and present values."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_present(df, c)).alias(f"_nm_{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"_nm_{i}").alias("non_missing"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return wide.select(F.col("_rows").alias("row_count"), F.explode(entries).alias("e")).select(
        "e.column_name",
        F.col("e.position").cast("int").alias("position"),
        "e.data_type",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("e.non_missing").cast("long").alias("non_missing"),
    )


def _column_names(df: DataFrame, columns: Sequence[str], name: str = "column_name") -> DataFrame:
    """A small table of the column names and their positions. It has one partition, as
    a report's only task would look up broadcast rows once for each."""
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], f"{name} string, _pos int").coalesce(1)


def _per_column(df: DataFrame, long: DataFrame, columns: Sequence[str], name: str, *aggs) -> DataFrame:
    """Aggregates of unpivoted (name, value) rows grouped by column: a few
    aggregation buffers per group keep the aggregate in generated code,
    where one wide row of a hundred buffers would not be. Columns without
    rows are kept (their aggregates are null)."""
    per = long.groupBy(name).agg(*aggs)
    return _column_names(df, columns, name).join(F.broadcast(per), name, "left").orderBy("_pos").drop("_pos")


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min and max of present values, one row per column."""
    long = long_values(df, columns)
    out = _per_column(
        df, long, columns, "column_name",
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "max",
    )


_DESCRIBE_ORDER = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def describe_columns(df: DataFrame, columns: Sequence[str] = DESCRIBED) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    stats = _moments(df, columns)
    quart = exact_quantiles(
        long_values(df, columns), ["column_name"], "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]
    )
    return stats.join(quart, "column_name", "left").select(*_DESCRIBE_ORDER)


def approx_describe_columns(
    df: DataFrame, columns: Sequence[str] = DESCRIBED, accuracy: int = 10000
) -> DataFrame:
    """describe_columns with quartiles from one-pass quantile sketches
    (rank error at most n / accuracy); the other statistics are exact."""
    stats = _moments(df, columns)
    aggs = [
        F.percentile_approx(_clean(df, c), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}").alias("q"))
            for i, c in enumerate(columns)
        ]
    )
    quart = wide.select(F.explode(entries).alias("e")).select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.q")[0].alias("p25"),
        F.col("e.q")[1].alias("p50"),
        F.col("e.q")[2].alias("p75"),
    )
    return stats.join(quart, "column_name", "left").select(*_DESCRIBE_ORDER)


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with at least one null or NaN: count and percent of all rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(~_present(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    out = wide.select("_rows", F.explode(entries).alias("e")).select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.missing_count").cast("long").alias("missing_count"),
        (F.lit(100.0) * F.col("e.missing_count") / F.col("_rows")).alias("missing_percent"),
    )
    return out.where(F.col("missing_count") > 0)


def duplicate_rows(df: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    """Rows repeating an earlier row in every column but the id (null equals
    null and NaN equals NaN, as in Spark grouping)."""
    cols = [c for c in df.columns if c != id_col]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    out = groups.agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("_distinct"))
    return out.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("rows") - F.col("_distinct"), F.lit(0)).cast("long").alias("duplicate_count"),
        F.coalesce(
            F.lit(100.0) * (F.col("rows") - F.col("_distinct")) / F.col("rows"), F.lit(0.0)
        ).alias("duplicate_percent"),
    )


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("Count"))
    total = F.sum("Count").over(Window.partitionBy())
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("Count").cast("long").alias("Count"),
        (F.lit(100.0) * F.col("Count") / total).alias("Percentage"),
    )


def imbalance_stats(df: DataFrame, label: str = LABEL) -> DataFrame:
    neg = F.count_if(F.col(label) == 0)
    pos = F.count_if(F.col(label) == 1)
    out = df.agg(neg.alias("negatives"), pos.alias("positives"), F.count(F.lit(1)).alias("_n"))
    return out.select(
        F.col("negatives").cast("long").alias("negatives"),
        F.col("positives").cast("long").alias("positives"),
        F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")).alias(
            "scale_pos_weight"
        ),
        F.try_divide(F.col("positives").cast("double"), F.col("_n").cast("double")).alias("contamination"),
    )


def grouped_describe(df: DataFrame, column: str, group: str = LABEL) -> DataFrame:
    """describe_columns of one column within each value of ``group``."""
    x = _clean(df, column)
    stats = df.groupBy(group).agg(
        F.count(x).cast("long").alias("count"),
        F.avg(x).alias("mean"),
        F.when(F.count(x) >= 2, F.stddev_samp(x)).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    vals = df.select(group, x.alias("_x")).where(F.col("_x").isNotNull())
    quart = exact_quantiles(vals, [group], "_x", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return stats.join(quart, group, "left").select(
        F.col(group).cast("int").alias(group), "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def class_bins(df: DataFrame, features: Sequence[str], bins: int = 100, label: str = LABEL) -> DataFrame:
    """Equal-width bins of each feature over each class's own range.

    One row per (feature, Class, bin) with bin edges, the bin's count and the
    class's present values n; empty bins appear with count 0. A zero-width
    range becomes [lo - 0.5, lo + 0.5]. The last bin also holds the maximum;
    a value on an inner edge belongs to the higher bin.
    """
    long = long_values(df, features, keep=[label]).withColumnRenamed("column_name", "feature")
    bounds = long.groupBy("feature", label).agg(
        F.min("value").alias("_lo0"), F.max("value").alias("_hi0"), F.count(F.lit(1)).alias("n")
    )
    bounds = bounds.select(
        "feature",
        label,
        "n",
        F.when(F.col("_hi0") > F.col("_lo0"), F.col("_lo0")).otherwise(F.col("_lo0") - 0.5).alias("_lo"),
        F.when(F.col("_hi0") > F.col("_lo0"), (F.col("_hi0") - F.col("_lo0")) / F.lit(float(bins)))
        .otherwise(F.lit(1.0 / bins))
        .alias("_w"),
    )
    # One row per (feature, class): a small side for the join back.
    b = long.join(F.broadcast(bounds), ["feature", label])
    est = F.least(
        F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int"))
    )
    def low(i):
        return F.col("_lo") + i.cast("double") * F.col("_w")

    b = b.withColumn("_e", est)
    b = b.withColumn(
        "bin",
        F.when((F.col("_e") > 0) & (F.col("value") < low(F.col("_e"))), F.col("_e") - 1)
        .when((F.col("_e") < bins - 1) & (F.col("value") >= low(F.col("_e") + 1)), F.col("_e") + 1)
        .otherwise(F.col("_e")),
    )
    counts = b.groupBy("feature", label, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, ["feature", label, "bin"], "left")
    return out.select(
        "feature",
        F.col(label).cast("int").alias(label),
        F.col("bin").cast("int").alias("bin"),
        low(F.col("bin")).alias("bin_low"),
        low(F.col("bin") + 1).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("n").cast("long").alias("n"),
        F.col("_w").alias("width"),
    )


def class_histogram(df: DataFrame, bins: int = 100) -> DataFrame:
    d = df.withColumn("LogAmount", log_amount("Amount"))
    return class_bins(d, ["Amount", "LogAmount"], bins).drop("n", "width")


def class_mean_gap(df: DataFrame, k: int = 10, columns: Sequence[str] = V_COLUMNS) -> DataFrame:
    """Class means of each column ranked by their absolute difference."""
    long = long_values(df, columns, keep=[LABEL]).withColumnRenamed("column_name", "feature")
    long = _per_column(
        df, long, columns, "feature",
        F.avg(F.when(F.col(LABEL) == 0, F.col("value"))).alias("mean_legit"),
        F.avg(F.when(F.col(LABEL) == 1, F.col("value"))).alias("mean_fraud"),
    )
    pos = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("feature"))
    long = long.withColumn("pos", pos)
    long = long.withColumn("difference", F.col("mean_fraud") - F.col("mean_legit"))
    # Ranking over one row per column: a tiny table, not transaction rows.
    w = Window.orderBy(F.abs("difference").desc_nulls_last(), F.col("pos"))
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "feature", "mean_legit", "mean_fraud", "difference", "rank"
    )


def class_density(df: DataFrame, top: int = 8, bins: int = 100) -> DataFrame:
    """Per-class density histograms of the columns whose class means differ most."""
    chosen = [r["feature"] for r in class_mean_gap(df, top).collect()]
    h = class_bins(df, chosen, bins)
    return h.select(
        "feature",
        LABEL,
        "bin",
        "bin_low",
        "bin_high",
        (F.col("count") / (F.col("n") * F.col("width"))).alias("density"),
    )


def boxplot_stats(df: DataFrame, column: str = "Amount", group: str = LABEL) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts."""
    vals = df.select(group, _clean(df, column).alias("_x")).where(F.col("_x").isNotNull())
    q = exact_quantiles(vals, [group], "_x", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = vals.join(F.broadcast(q), group)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    wh = j.groupBy(group).agg(
        F.min(F.when(F.col("_x") >= lo_fence, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= hi_fence, F.col("_x"))).alias("upper_whisker"),
    )
    j2 = j.join(F.broadcast(wh), group)
    out = j2.groupBy(group, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker").agg(
        F.count_if(
            (F.col("_x") < F.col("lower_whisker")) | (F.col("_x") > F.col("upper_whisker"))
        ).alias("n_outliers")
    )
    return out.select(
        F.col(group).cast("int").alias(group),
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def _hours(df: DataFrame) -> DataFrame:
    return df.select(hour_of_day("Time").cast("int").alias("Hour"), LABEL)


def hourly_class_counts(df: DataFrame) -> DataFrame:
    counts = _hours(df).groupBy("Hour").agg(
        F.count_if(F.col(LABEL) == 0).alias("class_0"), F.count_if(F.col(LABEL) == 1).alias("class_1")
    )
    hours = df.sparkSession.range(0, 24, 1, 1).select(F.col("id").cast("int").alias("Hour"))
    out = hours.join(counts, "Hour", "left")
    return out.select(
        "Hour",
        F.coalesce("class_0", F.lit(0)).cast("long").alias("class_0"),
        F.coalesce("class_1", F.lit(0)).cast("long").alias("class_1"),
    )


def hourly_fraud_rate(df: DataFrame) -> DataFrame:
    out = _hours(df).groupBy("Hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("_f")
    )
    return out.select(
        "Hour",
        F.col("rows").cast("long").alias("rows"),
        (F.lit(100.0) * F.col("_f") / F.col("rows")).alias("fraud_rate_percent"),
    )


PROFILED = [*RAW_FEATURES, LABEL, *DERIVED]


def target_correlation(df: DataFrame, columns: Sequence[str] = PROFILED, label: str = LABEL) -> DataFrame:
    """Pearson r of each column with the label over rows where both are present;
    null for a zero-variance column."""
    d = with_derived(df)
    pairs = d.select(
        _clean(d, label).alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), _clean(d, c).alias("_x")) for c in columns])).alias("e"),
    ).select("e.feature", "e._x", "_y").where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    out = _per_column(
        d, pairs, columns, "feature",
        F.covar_pop("_x", "_y").alias("_c"), F.stddev_pop("_x").alias("_sx"), F.stddev_pop("_y").alias("_sy"),
    )
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_c") / (F.col("_sx") * F.col("_sy"))))
    return out.select("feature", F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), r).alias("correlation"))


def feature_skewness(df: DataFrame, columns: Sequence[str] = PROFILED) -> DataFrame:
    """Bias-adjusted skewness (m3 / m2^1.5) * sqrt(n(n-1)) / (n-2) per column;
    0 when m2 = 0, null when n < 3. One pass: Spark's central-moment
    aggregates update m2 and m3 around a running mean, which stays accurate
    for columns with a large offset such as Time."""
    d = with_derived(df)
    long = long_values(d, columns).withColumnRenamed("column_name", "feature")
    out = _per_column(
        d, long, columns, "feature",
        F.count("value").alias("_n"), F.var_pop("value").alias("_m2"), F.skewness("value").alias("_g"),
    )
    n = F.col("_n").cast("double")
    sk = (
        F.when(F.coalesce(F.col("_n"), F.lit(0)) < 3, F.lit(None).cast("double"))
        .when(F.col("_m2") <= 0, F.lit(0.0))
        .otherwise(F.col("_g") * F.sqrt(n * (n - 1)) / (n - 2))
    )
    return out.select("feature", sk.alias("skewness"))


def select_features(df: DataFrame) -> DataFrame:
    return df.select(
        ROW_ID,
        F.array(*[F.col(c).cast("double") for c in RAW_FEATURES]).alias("features"),
        F.col(LABEL).alias("label"),
    )


def filter_class(df: DataFrame, k: int = 0) -> DataFrame:
    return df.where(F.col(LABEL) == k)


def pick_rows(df: DataFrame, n: int = 5, offset: int = 0, fraud_only: bool = False) -> DataFrame:
    """Rows at positions offset .. offset + n - 1 in row id order (top-k, no full sort)."""
    d = df.where(F.col(LABEL) == 1) if fraud_only else df
    return d.orderBy(ROW_ID).offset(offset).limit(n) if offset else d.orderBy(ROW_ID).limit(n)
