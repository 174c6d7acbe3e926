"""Removal of lines that many documents share, with a keep bitmap per document.

Hashes of the lines are range-partitioned and sorted by hash, then document
and position. Each run of equal hashes is streamed once: its first occurrence
stays and the others go. Only hashes and positions are shuffled here, and what
comes back is a compressed bitmap per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .base import keyed_texts, stored

BLANKS = b" \t\n\x0b\x0c\r"
PARTS = 64  # over which the lines of a frequent run are dealt


def line_keys(text: bytes, least: int) -> Iterator[tuple[int, bytes]]:
    """(position, 128-bit hash) of each line whose stripped form has ``least`` code points."""
    for i, line in enumerate(text.lower().split(b"\n")):
        if len(line) >= least:
            line = line.strip(BLANKS)
            if len(line) >= 4 * least or len(line) >= least and len(line.decode()) >= least:
                yield i, xxhash.xxh3_128_digest(line)


def _lines(texts: DataFrame, least: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, rows = [], [], []
            for i, data in enumerate(batch["data"]):
                for place, key in line_keys(data.as_py(), least):
                    keys.append(key)
                    places.append(place)
                    rows.append(i)
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch["id"].take(rows), batch["version"].take(rows),
                 pa.array(places, pa.int32())],
                names=["key", "key2", "id", "version", "line"],
            )

    return texts.mapInArrow(run, "key long, key2 long, id long, version long, line int")


def _stream(lines: DataFrame, docs: int) -> DataFrame:
    """Lines to drop, and lines of runs that a batch or partition border cuts (``open``).

    ``first`` marks a document's first line of a run. Partitions never divide the
    lines that one document has in a run, so each is marked once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, key2, ids = (batch[c].to_numpy() for c in ("key", "key2", "id"))
            new = np.r_[True, (key[1:] != key[:-1]) | (key2[1:] != key2[:-1])]
            group = np.cumsum(new) - 1
            other_doc = new | np.r_[True, ids[1:] != ids[:-1]]
            other_doc[0] = last != (key[0], key2[0], ids[0])
            last = key[-1], key2[-1], ids[-1]
            first_doc = ids[np.flatnonzero(new)][group] == ids
            cut = (group == 0) | (group == group[-1])
            drop = (np.bincount(group, other_doc)[group] >= docs) & ~first_doc & ~cut
            marked = batch.append_column("open", pa.array(cut)).append_column("first", pa.array(other_doc))
            yield marked.filter(pa.array(cut | drop))

    return lines.mapInArrow(run, "key long, key2 long, id long, version long, line int, open boolean, first boolean")


def common_line_bitmaps(
    docs: DataFrame, least_chars: int = 40, least_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Which lines of each document stay when shared lines are kept once.

    A line counts by its text without surrounding blanks and with A-Z in lower
    case. Lines of at least ``least_chars`` code points that stand in at least
    ``least_docs`` documents stay only in the document with the largest id,
    where every occurrence stays. Returns (id, version, dropped, keep) for
    documents that lose lines: ``keep`` is a zlib-compressed bitmap of the
    lines up to the last dropped one, most significant bit first; later lines
    stay. A null id counts as the smallest; rows with the same id count as one
    document.
    """
    lines = _lines(keyed_texts(docs, id_col, text_col), least_chars)
    ranged = lines.repartitionByRange("key", "key2", F.desc("id")).sortWithinPartitions(
        "key", "key2", F.desc("id"), "line"
    )
    found = stored(_stream(ranged, least_docs), "common-lines")
    cut = found.where("open")
    totals = cut.groupBy("key", "key2").agg(F.count_if("first").alias("n"), F.max("id").alias("keeper"))
    # A batch cuts two runs at most, so copies of the totals are few beside the lines of a frequent one.
    totals = totals.where(F.col("n") >= least_docs).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = cut.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int"))
    late = dealt.join(totals, ["key", "key2", "part"]).where("id < keeper")
    gone = found.where("not open").select("id", "version", "line").unionByName(late.select("id", "version", "line"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps, counts = [], []
            for lines in batch["lines"]:
                places = lines.values.to_numpy()
                keep = np.ones((int(places.max()) // 8 + 1) * 8, bool)  # whole bytes, so that no padding drops lines
                keep[places] = False
                counts.append(int((~keep).sum()))
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["version"], pa.array(counts, pa.int64()), pa.array(maps, pa.binary())],
                names=["id", "version", "dropped", "keep"],
            )

    return gone.groupBy("id", "version").agg(F.collect_list("line").alias("lines")).mapInArrow(
        pack, "id long, version long, dropped long, keep binary"
    )


def kept_lines(text: bytes, keep: bytes | None) -> bytes:
    """The text without the lines that its bitmap drops."""
    if keep is None:
        return text
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).astype(bool)
    lines = text.split(b"\n")
    bits = np.r_[bits[:len(lines)], np.ones(max(len(lines) - len(bits), 0), bool)]
    return b"\n".join([line for line, stays in zip(lines, bits.tolist()) if stays])


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without its dropped lines: (row, text, n_lines, n_dropped).

    ``row`` holds the other columns of the input row, so none can clash, and
    ``text`` what is left of its text. ``n_lines`` counts the lines before; a null or
    empty text has one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch["data"].to_pylist()
            kept = [kept_lines(text, keep) for text, keep in zip(data, batch["keep"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.binary()), pa.array([x.count(b"\n") + 1 for x in data], pa.int64()),
                 batch["n_dropped"]],
                names=["row", "kept", "n_lines", "n_dropped"],
            )

    others = [c for c in docs.columns if c != text_col]
    texts = keyed_texts(docs, id_col, text_col, row=F.struct(*others))
    joined = texts.join(bitmaps, ["id", "version"], "left").select(
        "row", "data", "keep", F.coalesce("dropped", F.lit(0)).alias("n_dropped")
    )
    kind = joined.schema["row"].dataType.simpleString()
    out = joined.mapInArrow(run, f"row {kind}, kept binary, n_lines long, n_dropped long")
    return out.select("row", F.col("kept").cast("string").alias("text"), "n_lines", "n_dropped")
