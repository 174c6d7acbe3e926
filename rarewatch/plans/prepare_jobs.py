"""Preparation jobs: raw transactions to scaled, stratified splits; audits,
class weights and undersampling over the written splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.columns import LABEL, PROCESSED_FEATURES, RAW_SCHEMA, ROW_ID, SPLITS
from rarewatch.operators import sampling
from rarewatch.operators.features import StandardScaling, check_schema, time_features
from rarewatch.session import output_dir
from rarewatch.sources import tables

PROCESSED_ORDER = [ROW_ID, "split", *PROCESSED_FEATURES, LABEL]

_written: dict[tuple, str] = {}


def table_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Changes whenever a file of the table does: (files, hash of their names, times and sizes)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return found[0], found[1]


def preprocess_frame(raw: DataFrame, seed: int = 42) -> tuple[DataFrame, StandardScaling]:
    """Time features, stratified 64/16/20 split, train-fitted scaling."""
    check_schema(raw, RAW_SCHEMA)
    feats = time_features(raw.select(*[f.name for f in RAW_SCHEMA.fields]))
    split = sampling.stratified_split(feats, seed=seed).persist()
    scaling = StandardScaling.fit(split.where(F.col("split") == "train"))
    return scaling.transform(split).select(*PROCESSED_ORDER), scaling


def write_preprocessed(spark: SparkSession, folder: str, seed: int = 42) -> str:
    """Run preprocessing over the folder's card_txn; write the rows partitioned
    by split, the scaler (column, mean, scale) and the names of the features;
    return the output folder. A session prepares a table once until it changes."""
    key = (spark.sparkContext.applicationId, folder, seed, table_state(spark, tables.table_path(folder, "card_txn")))
    if key in _written:
        return _written[key]
    out = output_dir(spark, "preprocess")
    processed, scaling = preprocess_frame(tables.card_txn(spark, folder), seed)
    processed.write.mode("overwrite").partitionBy("split").parquet(f"{out}/splits")
    scaling.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{out}/scaler")
    spark.createDataFrame([(c,) for c in PROCESSED_FEATURES], "feature string").coalesce(1).write.parquet(f"{out}/features")
    _written[key] = out
    return out


def read_splits(spark: SparkSession, out: str, splits: Sequence[str] | None = None) -> DataFrame:
    """Processed rows of the chosen splits; the split filter prunes partitions."""
    df = spark.read.parquet(f"{out}/splits")
    if splits is not None:
        df = df.where(F.col("split").isin(list(splits)))
    return df.select(*PROCESSED_ORDER)


def read_scaler(spark: SparkSession, out: str) -> StandardScaling:
    return StandardScaling.from_frame(spark.read.parquet(f"{out}/scaler"))


def processed(spark: SparkSession, folder: str, splits: Sequence[str] | None = None) -> DataFrame:
    return read_splits(spark, write_preprocessed(spark, folder), splits)


def preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """All processed rows, read back from the written split folders."""
    return processed(spark, folder)


def scan_splits(spark: SparkSession, folder: str, splits: Sequence[str] = ("train", "valid")) -> DataFrame:
    """Rows of the requested splits only, read from the written folder."""
    return processed(spark, folder, list(splits))


class AuditFailure(ValueError):
    """Written splits break a structural rule."""


def split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: rows, feature width, positives and fraud percent. Fails when
    the label is among the features or the splits disagree on features."""
    out = write_preprocessed(spark, folder)
    features = {r["feature"] for r in spark.read.parquet(f"{out}/features").collect()}
    if LABEL in features:
        raise AuditFailure(f"label {LABEL} is among the feature columns")
    for s in SPLITS:
        columns = set(spark.read.parquet(f"{out}/splits/split={s}").columns) - {ROW_ID, LABEL}
        if columns != features:
            raise AuditFailure(f"split {s} differs from the features in {', '.join(sorted(columns ^ features))}")
    n_features = len(features)
    rows = read_splits(spark, out)
    agg = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives")
    )
    return agg.select(
        "split",
        F.col("rows").cast("long").alias("rows"),
        F.lit(n_features).cast("int").alias("n_features"),
        F.col("positives").cast("long").alias("positives"),
        (F.lit(100.0) * F.col("positives") / F.col("rows")).alias("fraud_percent"),
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.class_weights(processed(spark, folder, ["train"]))


def random_undersample(spark: SparkSession, folder: str) -> DataFrame:
    train = processed(spark, folder, ["train"])
    return sampling.random_undersample(train).select(ROW_ID, LABEL)
