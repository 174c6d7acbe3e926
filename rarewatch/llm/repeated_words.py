"""Removal of long word sequences that occur more than once, by relative Lempel-Ziv parsing.

A block of texts is indexed by the hash of each window. Every text is then
factored greedily against the whole block: what follows is compared with the next
place that starts alike, and what they share is one factor. Factors of at least a
window are duplicate spans. The windows that cross a factor's end are looked
up on their own, since another source may hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .base import keyed_texts, real_id
from .repeats import SHARD_RUNS, covered, repeated_windows
from .windows import gram_hashes, word_units

GRAM_WORDS = 8


def shared_length(codes: np.ndarray, a: int, b: int, most: int) -> int:
    """How many codes from ``a`` and ``b`` on are equal, up to ``most``."""
    differ = np.flatnonzero(codes[a:a + most] != codes[b:b + most])
    return int(differ[0]) if len(differ) else most


def factor_repeats(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` words start at two or more places of the block."""
    units = word_units(texts)
    codes, ends = units.codes, units.ends
    starts = np.r_[0, ends[:-1]].astype(np.int64)
    counts = np.maximum(ends - starts - length + 1, 0)
    place = np.repeat(starts - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
    if not len(place):
        return [np.zeros(0, bool) for _ in texts]
    text_end = np.repeat(ends, counts)
    seeds = gram_hashes(codes, length)[place]
    order = np.argsort(seeds, kind="stable")
    ranked = seeds[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    # Each window points to the next place of its seed, the last one back to the first.
    group = np.flatnonzero(new)
    following = np.r_[order[1:], 0]
    following[np.r_[group[1:] - 1, len(order) - 1]] = order[group]
    source = np.empty(len(order), np.int64)
    source[order] = following
    found = np.zeros(len(place), bool)
    repeated = np.flatnonzero(source != np.arange(len(source)))
    covered_to = -1
    for k in repeated.tolist():
        if k <= covered_to:
            continue
        a, b = int(place[k]), int(place[source[k]])
        factor = shared_length(codes, a, b, int(min(text_end[k] - a, text_end[source[k]] - b)))
        if factor >= length:
            covered_to = k + factor - length
            found[k:covered_to + 1] = True
    edges = np.cumsum(counts)
    return np.split(found, edges[:-1])


def remove_repeated_words(
    docs: DataFrame,
    length: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_runs: int = SHARD_RUNS,
) -> DataFrame:
    """Take out each word covered by ``length`` consecutive words that also start elsewhere.

    Returns a row per input row: the id, ``n_words``, ``removed`` (first and
    end word of each maximal removed run) and ``kept`` (the remaining words,
    joined by one space). Windows are judged on the input and do not cross
    documents. Null texts have no words; texts with fewer than ``length``
    words keep them all; rows that repeat a text lose it in every copy.
    ``length`` is at least 8.
    """
    texts = keyed_texts(docs, id_col, text_col)
    spans = repeated_windows(texts, word_units, factor_repeats, length, GRAM_WORDS, shard_runs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for data, own in zip(batch["data"], batch["spans"]):
                words = data.as_py().split()
                gone = covered(own.values, len(words), length)
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).tolist()
                left = zip([0, *edges[1::2]], [*edges[::2], len(words)])
                sizes.append(len(words))
                runs.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(b" ".join([w for a, b in left for w in words[a:b]]))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary())],
                names=["id", "n_words", "removed", "kept"],
            )

    out = texts.join(spans, ["id", "version"], "left").select("id", "data", "spans").mapInArrow(
        cut, "id long, n_words long, removed array<struct<start:long,end:long>>, kept binary"
    )
    return out.select(real_id(id_col), "n_words", "removed", out["kept"].cast("string").alias("kept"))
