"""SentencePiece encoding and decoding with a streaming Viterbi search.

The best split of a text into pieces is the one with the largest sum of piece
scores. The search keeps a window of a few times the longest piece. The last
boundary that all surviving paths lead through is final: the ids before it are
given out and the window moves on, so a text of any length needs little memory.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame

from .base import keyed_texts, real_id

SPACE = "▁"  # how the vocabulary writes a space
KNOWN_UNITS = 400_000
LOWEST = float("-inf")


class PieceCodec(dict):
    """Encodes and decodes with the vocabulary of a SentencePiece model.

    As a dict it remembers the packed ids of short units, which no piece can
    join; when it is full it starts anew.
    """

    def __init__(self, model: bytes) -> None:
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = loaded.get_piece_size()
        self.scores: dict[str, tuple[float, int]] = {}
        self.bytes = [loaded.unk_id()] * 256
        self.texts = [b""] * size
        for i in range(size):
            piece = loaded.id_to_piece(i)
            if loaded.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                self.texts[i] = bytes([int(piece[3:-1], 16)])
            elif not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i)):
                piece = piece.replace(SPACE, " ")
                self.scores[piece] = (loaded.get_score(i), i)
                self.texts[i] = piece.encode()
        self.pieces = ahocorasick.Automaton()
        for p, (score, i) in self.scores.items():
            self.pieces.add_word(p, (len(p), score, i))
        self.pieces.make_automaton()
        self.known = {p for p in self.scores if len(p) == 1}
        self.longest = max(map(len, self.scores))
        self.unknown = min(s for s, _ in self.scores.values()) - 10
        closed = not any(" " in p.lstrip(" ") or "\n" in p for p in self.scores)
        self.units = re.compile(r" +[^ \n]*|[^ \n]+|\n" if closed else r"[\s\S]+")

    def paths(self, text: str, begun: int, stop: int) -> tuple[list[int], list[int]]:
        """For each boundary from ``begun`` to ``stop``, the length and id of the best last piece before it.

        A character without a piece has the id -1.
        """
        edges = self.pieces.iter(text, begun, stop)
        if not self.known.issuperset(text):
            strange = ((i, (1, self.unknown, -1)) for i in range(begun, stop) if text[i] not in self.known)
            edges = merge(edges, strange, key=itemgetter(0))
        best = [0.0] + [LOWEST] * (stop - begun)
        sizes, found = [0] * len(best), [-1] * len(best)
        for last, (size, more, piece) in edges:
            end = last + 1 - begun
            score = best[end - size] + more
            if score > best[end]:
                best[end], sizes[end], found[end] = score, size, piece
        return sizes, found

    def search(self, text: str) -> Iterator[int]:
        """Ids of the best split. Of equal splits, the one whose last piece starts first wins."""
        done, window = 0, 4 * self.longest
        while done < len(text):
            stop = min(done + window, len(text))
            sizes, found = self.paths(text, done, stop)
            common = stop - done
            if stop < len(text):  # the next piece starts at one of the last boundaries
                ways = []
                for end in range(common - self.longest + 1, common + 1):
                    ways.append({end})
                    while end:
                        end -= sizes[end]
                        ways[-1].add(end)
                common = max(set.intersection(*ways))
                if not common:
                    window *= 2
                    continue
            ids, end = [], common
            while end:
                start = end - sizes[end]
                if found[end] >= 0:
                    ids.append(found[end])
                else:
                    ids += [self.bytes[x] for x in reversed(text[done + start].encode())]
                end = start
            yield from reversed(ids)
            done, window = done + common, 4 * self.longest

    def __missing__(self, unit: str) -> bytes:
        packed = array("i", self.search(unit)).tobytes()
        if len(unit) <= 64:
            if len(self) >= KNOWN_UNITS:
                self.clear()
            self[unit] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text, with the leading space that the vocabulary expects; none for an empty text."""
        units = self.units.findall(" " + text) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, units)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text, in UTF-8, that was encoded."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model; a worker keeps it, and the units it knows, from task to task."""
    return PieceCodec(model)


def encode_texts(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", **more: Column
) -> DataFrame:
    """(id, ids, exact) for every whole text; a null or empty text has no ids.

    ``model`` is the content of a SentencePiece model file. ``exact`` tells
    whether decoding the ids gives the text back, byte for byte. ``more`` adds
    columns of the input by name.
    """
    others = list(more)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                data = part["data"].to_pylist()
                ids = [codec.encode(x.decode()) for x in data]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([codec.decode(x) == text for x, text in zip(ids, data)], pa.bool_()),
                     *(part[c] for c in others)],
                    names=["id", "ids", "exact", *others],
                )

    texts = keyed_texts(docs, id_col, text_col, **more).drop("version")
    kinds = "".join(f", `{c}` {texts.schema[c].dataType.simpleString()}" for c in others)
    out = texts.mapInArrow(run, f"id long, ids array<int>, exact boolean{kinds}")
    return out.select(real_id(id_col), "ids", "exact", *others)


def decode_ids(tokens: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, text) of encoded texts; null ids give a null text."""
    kind = tokens.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            texts = [None if x is None else codec.decode(np.array(x, np.int32)) for x in batch[ids_col].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(texts, pa.binary()).cast(pa.string())],
                                             names=[id_col, "text"])

    return tokens.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {kind.simpleString()}, text string")
