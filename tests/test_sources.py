"""Files that jobs read and write: strict CSV exports, reports, predictions, run logs and form vectors."""

import glob
import math
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rarewatch.columns import PROCESSED_FEATURES, RAW_FEATURES
from rarewatch.plans import selection_jobs, serving_jobs
from rarewatch.sources import tables
from rarewatch.sources.csv_io import scan_raw_csv, write_raw_csv


@pytest.fixture
def written(spark, tmp_path):
    """Jobs write below this folder."""
    spark.conf.set("spark.rarewatch.output.dir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("spark.rarewatch.output.dir")


def test_raw_csv_comes_back_as_it_was(spark, odd, tmp_path):
    txn = tables.card_txn(spark, odd)
    back = scan_raw_csv(spark, write_raw_csv(txn, f"{tmp_path}/csv"))
    assert back.schema == txn.schema and back.exceptAll(txn).count() == txn.exceptAll(back).count() == 0


def test_raw_csv_with_a_wrong_shape_fails(spark, sf0001, tmp_path):
    txn = tables.card_txn(spark, sf0001).limit(20)
    with pytest.raises(FileNotFoundError):
        scan_raw_csv(spark, f"{tmp_path}/none")
    for name, changed in (("missing", txn.drop("V7")), ("renamed", txn.withColumnRenamed("V7", "W7")),
                          ("text", txn.withColumn("Amount", F.lit("much")))):
        with pytest.raises((PySparkException, Py4JJavaError)):
            scan_raw_csv(spark, write_raw_csv(changed, f"{tmp_path}/{name}")).collect()


def test_written_predictions_give_the_reported_errors(spark, sf001, written):
    metrics = selection_jobs.finalize_champion(spark, sf001).first()
    (path,) = glob.glob(f"{written}/champion-*/test_predictions")
    counts = {(r["y_true"], r["prediction"]): r["count"] for r in spark.read.parquet(path).groupBy("y_true", "prediction").count().collect()}
    names = {(0, 0): "true_negatives", (0, 1): "false_positives", (1, 0): "false_negatives", (1, 1): "true_positives"}
    assert {n: counts.get(k, 0) for k, n in names.items()} == {n: metrics[n] for n in names.values()}


def test_form_vectors_get_names_and_scaling(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = {(r["request_id"], r["received_at"]): r for r in serving_jobs.vector_to_features(spark, folder).collect()}
    parsed = serving_jobs.parse_feature_text(spark, folder).where("error is null and n_values in (30, 32)").collect()
    scaling = serving_jobs.production_scaling(spark, folder)
    assert {(r["request_id"], r["received_at"]) for r in parsed} == set(got) and {r["n_values"] for r in parsed} == {30, 32}
    for r in parsed:
        row = dict(zip(PROCESSED_FEATURES if r["n_values"] == 32 else RAW_FEATURES, r["values"]))
        if r["n_values"] == 30:
            row |= {"Hour": math.floor(row["Time"] / 3600) % 24, "Day": math.floor(row["Time"] / 86400)}
            row |= {c: (row[c] - scaling.mean[c]) / scaling.scale[c] for c in scaling.columns}
        assert all(got[r["request_id"], r["received_at"]][c] == pytest.approx(v, nan_ok=True) for c, v in row.items())
