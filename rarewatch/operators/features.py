"""Feature preparation: schema checks, time features, standardisation, and
the conversion between named columns and positional vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.columns import PROCESSED_FEATURES, RAW_FEATURES, RAW_SCHEMA, SCALED_COLUMNS
from rarewatch.functions import day_number, hour_of_day, nan_to_null


class SchemaMismatch(ValueError):
    """An input lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, schema: T.StructType = RAW_SCHEMA) -> None:
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    wrong = [
        f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in schema.fields
        if f.name in have and have[f.name] != f.dataType
    ]
    if missing or wrong:
        raise SchemaMismatch(
            "; ".join(
                ([f"missing columns: {', '.join(missing)}"] if missing else []) + wrong
            )
        )


def time_features(df: DataFrame, time: str = "Time") -> DataFrame:
    """Adds Hour (whole hours modulo 24) and Day (whole days) as doubles."""
    return df.withColumns({"Hour": hour_of_day(time), "Day": day_number(time)})


class StandardScaling:
    """Mean and population standard deviation of chosen columns, fitted on
    one set of rows and applied to any; a zero deviation scales by 1."""

    def __init__(self, mean: Mapping[str, float], scale: Mapping[str, float]):
        self.mean = {k: float(v) for k, v in mean.items()}
        self.scale = {k: float(v) for k, v in scale.items()}

    @property
    def columns(self) -> list[str]:
        return list(self.mean)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = SCALED_COLUMNS) -> "StandardScaling":
        aggs = []
        for c in columns:
            x = nan_to_null(c)
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        mean, scale = {}, {}
        for c in columns:
            m, s = row[f"m_{c}"], row[f"s_{c}"]
            mean[c] = 0.0 if m is None else float(m)
            scale[c] = 1.0 if (s is None or s == 0.0) else float(s)
        return cls(mean, scale)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: (F.col(c) - F.lit(self.mean[c])) / F.lit(self.scale[c]) for c in self.columns}
        )

    def to_frame(self, spark) -> DataFrame:
        rows = [(c, self.mean[c], self.scale[c]) for c in self.columns]
        return spark.createDataFrame(rows, "column string, mean double, scale double")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "StandardScaling":
        rows = df.collect()
        return cls({r["column"]: r["mean"] for r in rows}, {r["column"]: r["scale"] for r in rows})

    @classmethod
    def from_maps(cls, mean: Mapping[str, float], scale: Mapping[str, float]) -> "StandardScaling":
        cols = [c for c in SCALED_COLUMNS if c in mean]
        return cls({c: mean[c] for c in cols}, {c: scale[c] for c in cols})


def raw_to_processed(df: DataFrame, scaling: StandardScaling) -> DataFrame:
    """Raw columns (Time, V1..V28, Amount) to the 32 processed features."""
    return scaling.transform(time_features(df))


def vector_column(df: DataFrame, names: Sequence[str] = PROCESSED_FEATURES, out: str = "features") -> DataFrame:
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in names]))


def name_vector(arr: str, names: Sequence[str]) -> list:
    """Columns naming each position of an array column."""
    return [F.col(arr)[i].alias(n) for i, n in enumerate(names)]


FORMAT_PROCESSED = "processed_32_features"
FORMAT_RAW = "raw_30_features_scaled"


def detect_format(columns: Sequence[str]) -> str:
    """'processed_32_features' when all 32 processed names are present, else
    'raw_30_features_scaled' when the 30 raw names are; otherwise an error
    naming the missing columns."""
    have = set(columns)
    if all(c in have for c in PROCESSED_FEATURES):
        return FORMAT_PROCESSED
    if all(c in have for c in RAW_FEATURES):
        return FORMAT_RAW
    missing = [c for c in RAW_FEATURES if c not in have]
    raise SchemaMismatch(f"missing columns: {', '.join(missing)}")


def prepare_input(df: DataFrame, scaling: StandardScaling, id_col: str = "row_id") -> DataFrame:
    """Model-ready columns from an uploaded table: format detection, time
    features and scaling for raw input, label set aside as actual_class."""
    fmt = detect_format(df.columns)
    d = df if fmt == FORMAT_PROCESSED else raw_to_processed(df, scaling)
    keep = [id_col] if id_col in df.columns else []
    label = (
        [F.col("Class").cast("int").alias("actual_class")]
        if "Class" in df.columns
        else [F.lit(None).cast("int").alias("actual_class")]
    )
    return d.select(
        *keep,
        F.lit(fmt).alias("format"),
        *[F.col(c).cast("double").alias(c) for c in PROCESSED_FEATURES],
        *label,
    )
