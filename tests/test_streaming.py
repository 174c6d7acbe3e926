"""Streaming jobs: stream equals batch, restarts neither lose nor repeat."""

import os
import tempfile

import pandas as pd
import pytest

from helpers import duck
from rarewatch.plans.serving_jobs import production_scorer
from rarewatch.sources.tables import table_path
from rarewatch.streaming import serving_stream as st


@pytest.mark.parametrize("order", ["ASC", "DESC"])
def test_restart_between_files(spark, sf001, order):
    """Every delivery is scored once, also when the newer file comes first."""
    raw = duck(sf001, f"SELECT * FROM score_requests ORDER BY received_at {order}, request_id")
    root = tempfile.mkdtemp(prefix="stream-restart-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    half = len(raw) // 2
    scorer = production_scorer(spark, sf001)
    sink, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    spark.createDataFrame(raw.iloc[:half]).coalesce(1).write.parquet(os.path.join(src, "part1"))
    st.run_to_end(st.start_scoring(spark, os.path.join(src, "*"), sink, ckpt, scorer))
    first = spark.read.parquet(sink).count()
    spark.createDataFrame(raw.iloc[half:]).coalesce(1).write.parquet(os.path.join(src, "part2"))
    st.run_to_end(st.start_scoring(spark, os.path.join(src, "*"), sink, ckpt, scorer))
    out = spark.read.parquet(sink).toPandas()
    singles = raw[raw["endpoint"] == "/predict"].drop_duplicates(["request_id", "received_at"])
    assert 0 < first < len(out)
    assert len(out) == len(singles)
    assert len(out.drop_duplicates(["request_id", "received_at"])) == len(out)


def test_many_deliveries_do_not_fill_the_memory(spark, sf001, tmp_path):
    """Thirty times as many made-up requests, the same memory for what was seen."""
    used = []
    for n in (2_000, 60_000):
        source, sink, checkpoint = (f"{tmp_path}/{name}{n}" for name in ("in", "out", "checkpoint"))
        spark.range(n).selectExpr("id AS request_id", "timestamp_seconds(id) AS received_at", "'/predict' AS endpoint",
                                  "'{}' AS body").write.parquet(source)
        query = st.start_scoring(spark, source, sink, checkpoint, production_scorer(spark, sf001))
        st.run_to_end(query)
        (state,) = [p["stateOperators"][0] for p in query.recentProgress if p["numInputRows"]]
        assert state["numRowsTotal"] == spark.read.parquet(sink).count() == n
        used.append(state["memoryUsedBytes"])
    assert used[1] < 2 * used[0]
