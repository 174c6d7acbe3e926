"""Quality rules learned as gradient-boosted trees over document statistics.

The trees are grown on histograms of a bounded labelled sample. On chosen
statistics the score may only fall as they rise, whatever the sample says. The
fitted trees are flat node arrays, which a batch of documents descends at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .base import keyed_texts, real_id
from .fitting import fitted_on_sample
from .text_stats import STATS, counts, structure

#: Statistics that may only lower the score.
FALLING = ("capitals", "symbols", "exclamations", "stutter", "repeated_lines", "repeated_words")
SAMPLE_ROWS = 20_000


def fit_trees(
    x: np.ndarray, y: np.ndarray, falling: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
    bins: int = 64, l2: float = 1.0, least: float = 5.0,
) -> dict[str, np.ndarray]:
    """Trees for the log-odds of y = 1 as flat arrays: feature, threshold, left, right, value, roots.

    A row goes left if its value is at most the threshold. Leaves point to
    themselves. Without both labels there is no tree and the base stands alone.
    """
    nodes: list[list] = []
    roots = []
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) > 1:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        cell = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1)
        score = np.full(len(y), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, np.maximum(p * (1 - p), 1e-9)
            roots.append(len(nodes))
            nodes.append([0, 0.0, 0, 0, 0.0])
            todo = [(roots[-1], np.arange(len(y)), -np.inf, np.inf, 0)]
            while todo:
                node, rows, low, high, level = todo.pop()
                g, h = slope[rows], curve[rows]
                value = float(np.clip(g.sum() / (h.sum() + l2), low, high))
                best = (1e-6, None)
                for f in range(x.shape[1]) if level < depth else ():
                    gl = np.cumsum(np.bincount(cell[rows, f], g, len(cuts[f]) + 1))
                    hl = np.cumsum(np.bincount(cell[rows, f], h, len(cuts[f]) + 1))
                    gr, hr, gl, hl = gl[-1] - gl[:-1], hl[-1] - hl[:-1], gl[:-1], hl[:-1]
                    left, right = np.clip(gl / (hl + l2), low, high), np.clip(gr / (hr + l2), low, high)
                    gain = gl * left - (hl + l2) * left**2 / 2 + gr * right - (hr + l2) * right**2 / 2
                    gain = gain - (g.sum() * value - (h.sum() + l2) * value**2 / 2)
                    gain[(hl < least / 4) | (hr < least / 4) | (falling[f] & (right > left))] = 0
                    if len(gain) and gain.max() > best[0]:
                        k = int(gain.argmax())
                        best = (gain[k], (f, k, (left[k] + right[k]) / 2))
                if best[1] is None:
                    nodes[node] = [0, np.inf, node, node, rate * value]
                    score[rows] += rate * value
                    continue
                f, k, middle = best[1]
                down = cell[rows, f] <= k
                nodes[node] = [f, float(cuts[f][k]), len(nodes), len(nodes) + 1, 0.0]
                nodes += [[0, 0.0, 0, 0, 0.0], [0, 0.0, 0, 0, 0.0]]
                bounds = ((middle, high), (low, middle)) if falling[f] else ((low, high), (low, high))
                todo.append((nodes[node][2], rows[down], *bounds[0], level + 1))
                todo.append((nodes[node][3], rows[~down], *bounds[1], level + 1))
    columns = list(zip(*nodes)) or [()] * 5
    kinds = (np.int32, np.float64, np.int32, np.int32, np.float64)
    names = ("feature", "threshold", "left", "right", "value")
    model = {n: np.array(c, k) for n, c, k in zip(names, columns, kinds)}
    return model | {"roots": np.array(roots, np.int32), "base": np.array(base), "depth": np.array(depth)}


def tree_scores(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Probability of y = 1 for each row: every row descends every tree at once."""
    at = np.tile(model["roots"], (len(x), 1))
    rows = np.arange(len(x))[:, None]
    for _ in range(int(model["depth"]) if len(model["roots"]) else 0):
        left = x[rows, model["feature"][at]] <= model["threshold"][at]
        at = np.where(left, model["left"][at], model["right"][at])
    return 1 / (1 + np.exp(-(model["base"] + model["value"][at].sum(1))))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, label_col: str = "quality") -> dict:
    """Trees fitted on at most ``rows`` labelled documents."""

    def fit(texts: list[bytes], y: np.ndarray) -> bytes:
        x = [structure(t, w, counts(t, w)) for t in texts for w in [t.split()]]
        falling = np.array([s in FALLING for s in STATS])
        return pickle.dumps(fit_trees(np.array(x).reshape(-1, len(STATS)), y, falling))

    return pickle.loads(fitted_on_sample(docs, labels, rows, fit, label_col))


def apply_quality_rules(
    docs: DataFrame, model: dict, least_words: int = 20, most_repeated: int = 30, least_score: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Counts of every whole text, and whether the document is worth keeping.

    A text fails outright (``base_failed``) with fewer than ``least_words``
    words or with more than ``most_repeated`` percent of them in repeated
    windows; else it is kept if the trees score it at ``least_score`` or more.
    A null text counts as empty.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, stats = [], []
            for data in batch["data"]:
                text = data.as_py()
                words = text.split()
                found.append(counts(text, words))
                stats.append(structure(text, words, found[-1]))
            n = np.array(found, np.int64).reshape(-1, len(names))
            score = tree_scores(model, np.array(stats).reshape(-1, len(STATS)))
            failed = (n[:, 0] < least_words) | (100 * n[:, 4] > most_repeated * n[:, 0])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *map(pa.array, n.T.copy()), pa.array(failed), pa.array(score),
                 pa.array(~failed & (score >= least_score))],
                names=["id", *names, "base_failed", "score", "kept"],
            )

    schema = f"id long, {', '.join(f'{x} long' for x in names)}, base_failed boolean, score double, kept boolean"
    texts = keyed_texts(docs, id_col, text_col).select("id", "data")
    return texts.mapInArrow(run, schema).select(real_id(id_col), *names, "base_failed", "score", "kept")
