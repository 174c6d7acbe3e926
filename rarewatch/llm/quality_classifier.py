"""Quality classifier: a factorisation machine over hashed words and structure.

Beside a weight, each feature has a short vector, and the product of two
vectors weighs the pair. The sum over all pairs is half of (square of the sum
less sum of the squares), so a text is scored in time linear in its features.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


from .fitting import fitted_on_sample
from .text_stats import STATS, counts, structure

WORD_CELLS = 2048
SAMPLE_ROWS = 6_000
ROWS_AT_ONCE = 512


def features(texts: list[bytes]) -> np.ndarray:
    """A row per text: hashed words of unit length, then STATS and the text's size in bytes as metadata."""
    out = np.zeros((len(texts), WORD_CELLS + len(STATS) + 1), np.float32)
    for row, text in zip(out, texts):
        words = text.split()
        if words:
            found = Counter(words)
            cells = np.fromiter(map(xxhash.xxh32_intdigest, found), np.int64, len(found)) % WORD_CELLS
            weight = np.bincount(cells, np.log1p(np.fromiter(found.values(), np.float64, len(found))), WORD_CELLS)
            row[:WORD_CELLS] = weight / np.linalg.norm(weight)
            row[WORD_CELLS:-1] = structure(text, words, counts(text, words))
            row[-1] = np.log1p(len(text))
    return out


def machine_scores(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Log-odds of label 1."""
    sums = x @ model["vectors"]
    pairs = (sums**2 - (x**2) @ (model["vectors"] ** 2)).sum(1) / 2
    return model["bias"] + x @ model["weights"] + pairs


def scaled(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Structure columns in standard deviations from the sample's mean, at most 4."""
    x[:, WORD_CELLS:] = np.clip((x[:, WORD_CELLS:] - model["mean"]) / model["spread"], -4, 4)
    return x


def fit_machine(
    texts: list[bytes], y: np.ndarray, rank: int = 8, passes: int = 12, rate: float = 0.01, l2: float = 1e-3
) -> dict[str, np.ndarray]:
    """Minimises the log loss with Adam. With a single label or no text, only the bias differs from zero."""
    x = features(texts)
    width = x.shape[1]
    tail = x[:, WORD_CELLS:]
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    rng = np.random.default_rng(11)
    model = {
        "bias": np.float32(np.log(share / (1 - share))),
        "weights": np.zeros(width, np.float32),
        "vectors": np.zeros((width, rank), np.float32),
        "mean": tail.mean(0) if len(y) else np.zeros(width - WORD_CELLS, np.float32),
        "spread": tail.std(0) + 1e-3 if len(y) else np.ones(width - WORD_CELLS, np.float32),
    }
    if len(np.unique(y)) < 2:
        return model
    x = scaled(model, x)
    model["vectors"] = rng.normal(0, 0.02, (width, rank)).astype(np.float32)
    learned = ("bias", "weights", "vectors")
    moment = {k: (np.zeros_like(model[k]), np.zeros_like(model[k])) for k in learned}
    step = 0
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(len(y)), max(len(y) // 64, 1)):
            step += 1
            part = x[rows]
            error = (1 / (1 + np.exp(-machine_scores(model, part))) - y[rows]).astype(np.float32) / len(rows)
            sums = part @ model["vectors"]
            slopes = {
                "bias": error.sum(),
                "weights": part.T @ error + l2 * model["weights"],
                "vectors": part.T @ (error[:, None] * sums) - ((part**2).T @ error)[:, None] * model["vectors"]
                + l2 * model["vectors"],
            }
            for k in learned:
                first = 0.9 * moment[k][0] + 0.1 * slopes[k]
                second = 0.99 * moment[k][1] + 0.01 * slopes[k] ** 2
                moment[k] = (first, second)
                model[k] = (model[k] - rate * first / (1 - 0.9**step)
                            / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, label_col: str = "quality"
) -> dict[str, np.ndarray]:
    """A machine fitted on at most ``rows`` of the labelled documents."""
    return pickle.loads(
        fitted_on_sample(docs, labels, rows, lambda texts, y: pickle.dumps(fit_machine(texts, y)), label_col)
    )


def score_quality(docs: DataFrame, model: dict[str, np.ndarray], *keep: str, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and ``score``, the probability of label 1 for its whole text.

    A null text is scored as an empty one.
    """
    rows = docs.select(*keep, F.coalesce(text_col, F.lit("")).cast("binary").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                x = scaled(model, features(part["__text"].to_pylist()))
                odds = np.clip(machine_scores(model, x).astype(np.float64), -500, 500)
                yield part.drop_columns(["__text"]).append_column("score", pa.array(1 / (1 + np.exp(-odds))))

    schema = docs.select(*keep).schema.add("score", "double")
    return rows.mapInArrow(run, schema)
