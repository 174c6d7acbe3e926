"""Fitting a model on a bounded sample of labelled documents, in one Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fitted_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    rows: int,
    fit: Callable[[list[bytes], np.ndarray], bytes],
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> bytes:
    """The model that ``fit`` makes of the texts and labels of at most ``rows`` documents.

    The sample holds the smallest hashes of the ids, so it does not depend on
    how the tables are partitioned. Labels without an id or a value are left
    out; an id with several labels counts by the largest. With no labelled
    document, ``fit`` gets empty lists.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    chosen = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("data"))
    sample = texts.join(F.broadcast(chosen), "id").select("id", "label", "data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, data, marks = [], [], []
        for batch in batches:
            ids += batch["id"].to_pylist()
            data += batch["data"].to_pylist()
            marks += batch["label"].to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i], data[i]))
        model = fit([data[i] for i in order], np.array([marks[i] for i in order], np.float64))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])

    model = sample.repartition(1).mapInArrow(run, "model binary").first()
    return bytes(model["model"]) if model else fit([], np.empty(0))
