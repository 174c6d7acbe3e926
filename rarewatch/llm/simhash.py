"""Near-duplicate documents by SimHash, linked with BK-trees.

Each document gets a 64-bit fingerprint that changes little when the text
does. Different fingerprints are dealt to shards such that any two within the
radius meet in one. A shard's BK-tree keys a node's children by their distance
to it, so a search follows only the edges within the radius. Links then join
into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .base import NULL_ID, keyed_texts, stored
from .components import component_roots

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's word shingles, each counted as often as it stands there."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle, len(words))
    parts = [joined[a:b] for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), ">u8", len(parts))
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(parts), 1 << 16):
        ones += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(parts)).tobytes(), "big")


class BKTree:
    """Different fingerprints, each below its parent under their Hamming distance."""

    def __init__(self) -> None:
        self.codes: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, code: int, radius: int) -> list[int]:
        """Insert ``code`` and return the nodes within ``radius`` of it."""
        found, todo = [], [0] if self.codes else []
        while todo:
            node = todo.pop()
            distance = (self.codes[node] ^ code).bit_count()
            if distance <= radius:
                found.append(node)
            below = self.children[node]
            todo += [below[d] for d in range(distance - radius, distance + radius + 1) if d in below]
        node, new = 0, len(self.codes)
        self.codes.append(code)
        self.children.append({})
        while new:
            distance = (self.codes[node] ^ code).bit_count()
            if distance not in self.children[node]:
                self.children[node][distance] = new
                break
            node = self.children[node][distance]
        return found


def shard_links(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """A link from each code to the first of its component within the shard."""
    tree, top = BKTree(), []

    def root(x: int) -> int:
        while top[x] != x:
            top[x] = top[top[x]]
            x = top[x]
        return x

    for new, code in enumerate(codes):
        top.append(new)
        for near in tree.add(code, radius):
            a, b = sorted((root(near), root(new)))
            top[b] = a
    return [(codes[k], codes[root(k)]) for k in range(len(codes)) if root(k) != k]


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, version, code): the fingerprint of every whole text, zero without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(data.as_py(), shingle) for data in batch["data"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["version"], pa.array(codes.view(np.int64))], names=["id", "version", "code"]
            )

    return keyed_texts(docs, id_col, text_col).mapInArrow(run, "id long, version long, code long")


def linked_codes(codes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all different codes within ``radius`` bits.

    The bits are cut into ``radius`` + 2 pieces. Two codes within the radius
    agree in at least two of them, so a shard for every pair of pieces and
    their value brings them together.
    """
    cuts = np.linspace(0, BITS, radius + 3).astype(int).tolist()
    masks = [sum(1 << b for b in range(*span)) for span in zip(cuts, cuts[1:])]
    signed = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(masks, 2)]
    keys = F.array(*(F.struct(F.lit(k).alias("pieces"), F.col("code").bitwiseAND(F.lit(m)).alias("bits"))
                     for k, m in enumerate(signed)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = None, []

        def close() -> list[tuple[int, int]]:
            return shard_links(members, radius) if len(members) > 1 else []

        for batch in batches:
            links = []
            for *now, code in zip(*(batch[c].to_pylist() for c in ("pieces", "bits", "code"))):
                if now != key:
                    links += close()
                    key, members = now, []
                members.append(code & (2**BITS - 1))
            yield _link_batch(links)
        yield _link_batch(close())

    shards = codes.select("code", F.explode(keys).alias("key")).select("key.*", "code")
    return shards.repartition("pieces", "bits").sortWithinPartitions("pieces", "bits", "code").mapInArrow(
        run, "a long, b long"
    )


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, version, code, root, component): the near-duplicate component of every document.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits, and ``component`` is the smallest id that links reach, the document's
    own included. Texts without words share fingerprint zero and are linked
    like any other. ``id`` is never null here: a null id counts as the smallest
    (``base.NULL_ID``). Rows that repeat an id each have their own result, so
    different components may have the same smallest id; ``root``, the smallest
    fingerprint of a component, tells them apart.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    codes = prints.groupBy("code").agg(F.min("id").alias("least"))
    roots = component_roots(linked_codes(codes.select("code"), radius))
    members = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "least", F.coalesce("root", "code").alias("root")
    )
    members = stored(members, "fingerprint-components")
    smallest = members.groupBy("root").agg(F.min("least").alias("component"))
    return prints.join(members.join(smallest, "root").select("code", "root", "component"), "code")


def one_of_each(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` for one document of each component: the one with the smallest id."""
    stay = found.groupBy("root").agg(F.min(F.struct("id", "version")).alias("one"))
    rows = keyed_texts(docs, id_col, text_col, row=F.struct(*docs.columns)).drop("data")
    return rows.join(stay.select("one.*"), ["id", "version"]).dropDuplicates(["id", "version"]).select("row.*")
