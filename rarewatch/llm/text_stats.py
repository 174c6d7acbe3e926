"""Counts and ratios that describe a text's form, for the quality models."""

from __future__ import annotations

import numpy as np

from .windows import gram_hashes

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))
DIGITS = b"0123456789"
FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of a code point after its first
WINDOW = 8

STATS = (
    "log_words", "word_length", "capitals", "symbols", "exclamations", "distinct_words", "stutter",
    "repeated_lines", "repeated_words", "digits", "full_stops", "lines",
)


def count_of(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found twice or more in the text, the first one included."""
    if len(words) <= window:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = gram_hashes(codes, window)
    ranked = np.sort(grams)
    again = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(again):
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(np.isin(grams, again))
    steps[at] += 1
    steps[at + window] -= 1
    return int((np.cumsum(steps) > 0).sum())


def counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """(words, code points in words, symbols, lines with a word that repeat an earlier one, repeated words)."""
    seen, repeated_lines = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(BLANKS):
            seen.add(line)
    return (len(words), len(text.translate(None, BLANKS + FOLLOWING)), count_of(text, SYMBOLS), repeated_lines,
            repeated_words(words))


def structure(text: bytes, words: list[bytes], known: tuple[int, int, int, int, int]) -> list[float]:
    """The values of STATS, given the text's ``counts``. An empty text has zeros."""
    n, chars, symbols, repeated_lines, repeated = known
    if not n:
        return [0.0] * len(STATS)
    lines = text.count(b"\n") + 1
    stutter = sum(map(bytes.__eq__, words, words[1:]))
    return [
        float(np.log1p(n)), chars / n, count_of(text, CAPITALS) / (count_of(text, LETTERS) + 1), symbols / n,
        text.count(b"!") / n, len(set(words)) / n, stutter / n, repeated_lines / lines, repeated / n,
        count_of(text, DIGITS) / chars, text.count(b".") / n, lines / n,
    ]
