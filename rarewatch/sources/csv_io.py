"""Headed CSV exports of raw transactions, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rarewatch.columns import RAW_SCHEMA


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def scan_raw_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Rows exactly as exported. A missing path fails at once; a header that
    lacks or renames a declared column, or a value that does not parse as its
    declared type, fails the job instead of becoming null."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no such path: {path}")
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("nanValue", "NaN")
        .csv(path)
    )


def write_raw_csv(df: DataFrame, path: str) -> str:
    """Export raw transactions as headed CSV (nulls empty, NaN as 'NaN')."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path
