"""Content-defined anchors for finding long windows that occur more than once.

Every window of ``length`` units (bytes or words) holds one anchor: the start
of the gram with the smallest hash, leftmost on ties. Equal windows therefore
have equal anchors at the same offset, wherever they stand, so only windows
whose anchors meet again need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

POS_BITS = 24
SLICE = 1 << POS_BITS
CHUNK_BYTES = 1 << 17  # arrays of a few times this size stay in a core's cache
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Units(NamedTuple):
    """The units of some texts, one text after the other.

    ``codes`` has a 64-bit code for each unit, ``ends`` the number of units up
    to the end of each text. Unit i stands in ``data`` from ``starts[i]`` up to
    ``starts[i + 1] - gap``.
    """

    codes: np.ndarray
    ends: np.ndarray
    data: bytes
    starts: np.ndarray
    gap: int

    def cut(self, first: int, stop: int) -> bytes:
        return self.data[self.starts[first]:self.starts[stop] - self.gap]


def byte_units(texts: list[bytes]) -> Units:
    data = b"".join(texts)
    ends = np.cumsum([len(x) for x in texts], dtype=np.int64)
    return Units(_BYTE_CODES[np.frombuffer(data, np.uint8)], ends, data, np.arange(len(data) + 1), 0)


def word_units(texts: list[bytes]) -> Units:
    """Words are runs of bytes other than space and \\t to \\r."""
    split = [x.split() for x in texts]
    words = [w for x in split for w in x]
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    return Units(codes, np.cumsum([len(x) for x in split], dtype=np.int64), b" ".join(words), starts, 1)


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first, texts) of about ``most`` bytes each; a longer text stands alone."""
    texts, size, begun = [], 0, 0
    for i, value in enumerate(column):
        text = value.as_py()
        if texts and size + len(text) > most:
            yield begun, texts
            texts, size, begun = [], 0, i
        texts.append(text)
        size += len(text)
    if texts:
        yield begun, texts


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` codes from each position on."""
    count = max(len(codes) - size + 1, 0)
    out, start, power, width = np.zeros(count, np.uint64), 0, codes, 1
    while size:
        if size & 1:
            out = out * _MIX + power[start:start + count]
            start += width
        size >>= 1
        if size:
            power = power[:-width] * _ODD + (power[width:] ^ (power[width:] >> np.uint64(29)))
            width *= 2
    out = (out ^ (out >> np.uint64(32))) * _MIX
    return out ^ (out >> np.uint64(29))


def sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` keys from each position on."""
    out, have = keys, 1
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    count = len(keys) - width + 1
    return np.minimum(out[:count], out[width - have:width - have + count])


def anchor_runs(units: Units, length: int, gram: int):
    """Runs of window starts that share an anchor: (first start, last start,
    hash of the gram at the anchor). Windows do not cross texts, and a text
    shorter than a window has none. Units are read in slices that overlap by a
    window, so that positions fit the low bits of a key.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    low = np.uint64(SLICE - 1)
    inside = np.zeros(max(len(units.codes) - length + 1, 0), bool)
    begun = 0
    for end in units.ends.tolist():
        inside[begun:max(end - length + 1, begun)] = True
        begun = end
    for base in range(0, len(inside), SLICE - length + 1):
        grams = gram_hashes(units.codes[base:base + SLICE], gram)
        keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        at = (sliding_min(keys, length - gram + 1) & low).astype(np.int64)
        at[~inside[base:base + len(at)]] = -1
        edges = np.flatnonzero(np.r_[True, at[1:] != at[:-1], True])
        first, last = edges[:-1], edges[1:] - 1
        real = at[first] >= 0
        found.append((first[real] + base, last[real] + base, grams[at[first[real]]]))
    return tuple(np.concatenate(x) for x in zip(*found))
