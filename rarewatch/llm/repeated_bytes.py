"""Removal of long byte strings that occur more than once, by suffix sorting.

A block of texts is sorted in two stages. Only suffixes smaller than their
successor are sorted directly; scans over the buckets of first bytes place
every other suffix behind the one that follows it in the text. Neighbours in
this order whose common prefix is as long as a window are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .base import keyed_texts, real_id
from .repeats import SHARD_RUNS, covered, repeated_windows
from .windows import byte_units

GRAM_BYTES = 64


def suffix_order(data: bytes, depth: int, wanted: np.ndarray) -> np.ndarray:
    """The wanted positions of ``data``, and those needed to place them, in an
    order in which suffixes that agree in their first ``depth`` bytes are
    neighbours."""
    text = np.frombuffer(data, np.uint8)
    n = len(text)
    if n == 0:
        return np.empty(0, np.int64)
    spot = np.arange(n)
    run_ends = np.flatnonzero(np.r_[text[1:] != text[:-1], True])
    run_end = run_ends[np.searchsorted(run_ends, spot)]
    after = np.r_[text.astype(np.int16), -1][run_end + 1]
    larger = (after < text) & (run_end - spot + 1 < depth)  # than its successor
    direct = np.flatnonzero(~larger)
    anchor = np.r_[direct, n][np.searchsorted(direct, spot[wanted])]
    steps = np.bincount(spot[wanted], minlength=n + 2) - np.bincount(anchor + 1, minlength=n + 2)
    needed = np.cumsum(steps)[:n] > 0
    larger &= needed

    direct = direct[needed[direct]].tolist()
    prefixes = [data[i:i + depth] for i in direct]
    smaller = np.array([direct[k] for k in sorted(range(len(direct)), key=prefixes.__getitem__)], np.int64)
    bounds = np.searchsorted(text[smaller], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    if larger[n - 1]:
        buckets[text[n - 1]].append(np.array([n - 1]))

    def induce(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Append the scanned suffixes' larger predecessors to their buckets; those of this bucket are returned."""
        before = scanned[scanned > 0] - 1
        before = before[larger[before]]
        before = before[np.argsort(text[before], kind="stable")]
        first = text[before]
        for part in np.split(before, np.flatnonzero(first[1:] != first[:-1]) + 1):
            if len(part) and text[part[0]] != byte:
                buckets[text[part[0]]].append(part)
        return before[first == byte]

    order = []
    for byte in range(256):
        wave = np.concatenate(buckets[byte]) if buckets[byte] else smaller[:0]
        while len(wave):
            order.append(wave)
            wave = induce(wave, byte)
        wave = smaller[bounds[byte]:bounds[byte + 1]]
        if len(wave):
            order.append(wave)
            induce(wave, byte)
    return np.concatenate(order) if order else smaller


def suffix_repeats(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` bytes start at two or more places of the block."""
    data = b"".join(texts)
    ends = np.cumsum([len(x) for x in texts])
    starts = np.r_[0, ends[:-1]].astype(np.int64)
    window = np.zeros(len(data) + 1, bool)
    for a, b in zip(starts.tolist(), ends.tolist()):
        window[a:max(b - length + 1, a)] = True
    window = window[:-1]
    order = suffix_order(data, length, window)
    order = order[window[order]]
    prefixes = [data[a:a + length] for a in order.tolist()]
    same = np.fromiter(map(eq, prefixes, prefixes[1:]), bool, max(len(prefixes) - 1, 0))
    found = np.zeros(len(data), bool)
    found[order[:-1][same]] = True
    found[order[1:][same]] = True
    return [found[a:max(b - length + 1, a)] for a, b in zip(starts.tolist(), ends.tolist())]


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    shorter: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_runs: int = SHARD_RUNS,
) -> DataFrame:
    """Take out each byte covered by a ``length``-byte string that also starts elsewhere.

    Returns a row per input row: the id, ``n_bytes``, ``removed`` (start and
    end of each maximal removed run, in bytes), ``kept`` (the remaining bytes)
    and ``n_repeated``. The latter counts the bytes covered by a string of only
    ``shorter`` bytes that also starts elsewhere: passages too short to be
    removed, but worth a look if they make up much of a document. Strings are judged on the input, may overlap, and do not cross
    documents. Null texts count as empty; texts shorter than ``length`` stay
    whole; rows that repeat a text lose it in every copy. Both lengths
    are at least 64.
    """
    texts = keyed_texts(docs, id_col, text_col)
    spans, more = (repeated_windows(texts, byte_units, suffix_repeats, n, GRAM_BYTES, shard_runs) for n in (length, shorter))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept, repeated = [], [], [], []
            for data, own, others in zip(batch["data"], batch["spans"], batch["more"]):
                data = data.as_py()
                repeated.append(int(covered(others.values, len(data), shorter).sum()))
                gone = covered(own.values, len(data), length)
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                sizes.append(len(data))
                runs.append([{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary()),
                 pa.array(repeated, pa.int64())],
                names=["id", "n_bytes", "removed", "kept", "n_repeated"],
            )

    found = texts.join(spans, ["id", "version"], "left").join(more.withColumnRenamed("spans", "more"), ["id", "version"], "left")
    out = found.select("id", "data", "spans", "more").mapInArrow(
        cut, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary, n_repeated long"
    )
    return out.select(real_id(id_col), "n_bytes", "removed", "kept", "n_repeated")
