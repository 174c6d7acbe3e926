"""Profiling jobs over the raw transaction table (card_txn)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarewatch.operators import profile as pr
from rarewatch.session import output_dir
from rarewatch.sources import tables
from rarewatch.sources.reports import write_report


def _txn(spark: SparkSession, folder: str) -> DataFrame:
    return tables.card_txn(spark, folder)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return pr.table_profile(_txn(spark, folder))


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    return pr.describe_columns(_txn(spark, folder))


def approx_describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    return pr.approx_describe_columns(_txn(spark, folder))


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    return pr.missing_values(_txn(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return pr.duplicate_rows(_txn(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return pr.class_distribution(_txn(spark, folder))


def imbalance_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pr.imbalance_stats(_txn(spark, folder))


def amount_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return pr.grouped_describe(_txn(spark, folder), "Amount")


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return pr.class_histogram(_txn(spark, folder))


def class_density(spark: SparkSession, folder: str) -> DataFrame:
    return pr.class_density(_txn(spark, folder))


def boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pr.boxplot_stats(_txn(spark, folder))


def hourly_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pr.hourly_class_counts(_txn(spark, folder))


def hourly_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    return pr.hourly_fraud_rate(_txn(spark, folder))


def class_mean_gap(spark: SparkSession, folder: str) -> DataFrame:
    return pr.class_mean_gap(_txn(spark, folder))


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return pr.target_correlation(_txn(spark, folder))


def feature_skewness(spark: SparkSession, folder: str) -> DataFrame:
    return pr.feature_skewness(_txn(spark, folder))


def log_amount(spark: SparkSession, folder: str) -> DataFrame:
    return _txn(spark, folder).select("row_id", pr.log_amount("Amount").alias("LogAmount"))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return pr.select_features(_txn(spark, folder))


def filter_class(spark: SparkSession, folder: str, k: int = 0) -> DataFrame:
    return pr.filter_class(_txn(spark, folder), k)


def pick_rows(
    spark: SparkSession, folder: str, n: int = 5, offset: int = 0, fraud_only: bool = False
) -> DataFrame:
    return pr.pick_rows(_txn(spark, folder), n, offset, fraud_only)


# Each report of the end-to-end profile, as an operator on the table.
PROFILE_REPORTS = {
    "table_profile": pr.table_profile,
    "missing_values": pr.missing_values,
    "duplicate_rows": pr.duplicate_rows,
    "class_distribution": pr.class_distribution,
    "imbalance_stats": pr.imbalance_stats,
    "describe_columns": pr.describe_columns,
    "amount_by_class": lambda d: pr.grouped_describe(d, "Amount"),
    "boxplot_stats": pr.boxplot_stats,
    "class_histogram": pr.class_histogram,
    "class_density": pr.class_density,
    "hourly_class_counts": pr.hourly_class_counts,
    "hourly_fraud_rate": pr.hourly_fraud_rate,
    "class_mean_gap": pr.class_mean_gap,
    "target_correlation": pr.target_correlation,
    "feature_skewness": pr.feature_skewness,
}


def eda_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run every profile over the table, write each as a CSV report, and
    return one row per report with its row count and location."""
    base = output_dir(spark, "eda_profile")
    txn = _txn(spark, folder).persist()
    out = []
    for name, op in PROFILE_REPORTS.items():
        path = f"{base}/{name}"
        write_report(op(txn), path)
        out.append((name, spark.read.option("header", True).csv(path).count(), path))
    txn.unpersist()
    return spark.createDataFrame(out, "report string, rows long, path string")
