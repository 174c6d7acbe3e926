"""Fingerprints of texts by the phrases that a Lempel-Ziv parser finds in them.

The parser reads a text word by word and cuts it into phrases: each is the
longest phrase already in its dictionary, with one more word, and joins the
dictionary. Texts that would help to compress each other share many phrases.
Hashes of the phrases fall into slots, and a fingerprint keeps the smallest
hash of each slot, so the share of equal slots estimates the share of common
phrases.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

SLOT_BITS = 7
SLOTS = 1 << SLOT_BITS
LONGEST_WORD = 32
SLICE = 1 << 20
MOST_PHRASES = 1 << 20
_EDGES = np.arange(SLOTS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS)
_NONE = np.uint64(2**64 - 1)
_BLANK = re.compile(rb"[ \t-\r]")


def _words(text: bytes):
    """Lists of the text's words, from about ``SLICE`` bytes each. A word above
    ``LONGEST_WORD`` bytes, as in scripts without spaces, counts as its code points."""
    begun = 0
    while begun < len(text):
        blank = _BLANK.search(text, begun + SLICE)
        end = blank.start() if blank else len(text)
        words = text[begun:end].split()
        if max(map(len, words), default=0) > LONGEST_WORD:
            words = [p for w in words for p in ([w] if len(w) <= LONGEST_WORD else map(str.encode, w.decode()))]
        yield words
        begun = end


def _smallest(phrases: set[bytes], known: np.ndarray) -> np.ndarray:
    """The smallest hash in each slot, those of ``known`` included."""
    hashes = np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), np.uint64, len(phrases)))
    first = np.r_[hashes, _NONE][np.searchsorted(hashes, _EDGES)]
    own = first >> np.uint64(64 - SLOT_BITS) == np.arange(SLOTS, dtype=np.uint64)
    return np.minimum(known, np.where(own, first, _NONE))


def fingerprint(text: bytes) -> bytes:
    """Two bytes for each slot, zero where no phrase fell.

    The dictionary starts anew after ``MOST_PHRASES`` phrases, which bounds the
    memory for any text.
    """
    least = np.full(SLOTS, _NONE)
    phrases: set[bytes] = set()
    phrase = b""
    for words in _words(text):
        for word in words:
            phrase += word
            if phrase in phrases:
                phrase += b" "
            else:
                phrases.add(phrase)
                phrase = b""
        if len(phrases) > MOST_PHRASES:
            least, phrases = _smallest(phrases, least), set()
    least = _smallest(phrases, least)
    return np.where(least == _NONE, 0, least % np.uint64(2**16 - 1) + np.uint64(1)).astype("<u2").tobytes()


def phrase_fingerprint(text: Column) -> Column:
    """The fingerprint (binary) of a string column. Equal texts have equal
    fingerprints; a null text counts as empty, whose fingerprint is all zero."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py()) for t in texts], pa.binary())

    return F.arrow_udf(run, BinaryType())(F.coalesce(text, F.lit("")).cast("binary"))


def likeness_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the share of equal slots among those that either side fills; 1 if neither fills any."""
    used = ((a != 0) | (b != 0)).sum(1)
    return np.where(used == 0, 1.0, ((a == b) & (a != 0)).sum(1) / np.maximum(used, 1))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common phrases (0 to 1) behind two fingerprint columns; null counts as an empty text."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = (np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, SLOTS) for x in (left, right))
        return pa.array(likeness_of(*sides), pa.float64())

    empty = F.lit(bytes(2 * SLOTS))
    return F.arrow_udf(run, DoubleType())(F.coalesce(a, empty), F.coalesce(b, empty))
