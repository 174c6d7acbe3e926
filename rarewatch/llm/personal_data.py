"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass finds at-signs, plus signs, digits, scheme marks and
identifier cues. At each, a local parser expands to the boundaries of an email
address, network address, card, phone, web address or account and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from .base import keyed_texts, real_id

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
#: Words that announce an account, its number or its key.
CUES = ("account", "acct", "iban", "login", "username", "passport", "password", "passwd", "api_key", "secret", "token")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{1,15}\Z")
ADDRESS = re.compile(r"://[A-Za-z0-9\[][^\s<>\"']*[A-Za-z0-9/]")
IDENTIFIER = re.compile(r"(?: (?:number|no\.?|id))?[ ]?[=:#][ ]?[\"']?([A-Za-z0-9][A-Za-z0-9._/+-]{5,})")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in "@+0123456789":
        found.add_word(mark, (mark if mark in "@+" else "digit", 1))
    found.add_word("://", ("scheme", 3))
    for cue in CUES:
        for word in (cue, cue.capitalize(), cue.upper()):
            found.add_word(word, ("cue", len(word)))
    found.make_automaton()
    return found


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and then by the order of KINDS.

    Spans of one kind never overlap. A candidate that fails its validation is
    passed over as a whole.
    """
    spans = []
    free = dict.fromkeys(KINDS, 0)
    digits_end = 0

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans.append((start, end, kind))

    for last, (mark, size) in automaton.iter(text):
        at = last - size + 1
        if mark == "digit":
            if at < digits_end:
                continue
            digits_end = DIGITS.match(text, at).end()
            if at >= free["ip"] and (m := IP.match(text, at)):
                take("ip", at, m.end(), all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m[0].split(".")))
            if at >= free["card"] and (m := CARD.match(text, at)):
                number = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 12 <= len(number) <= 19 and luhn(number))
        elif mark == "@":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif mark == "+":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif mark == "scheme":
            begun = SCHEME.search(text, max(free["url"], at - 16), at)
            if begun and (m := ADDRESS.match(text, at)):
                take("url", begun.start(), m.end(), True)
        elif at >= free["account"] and (m := IDENTIFIER.match(text, at + size)):
            take("account", m.start(1), m.end(1), any(c.isdigit() for c in m[1]))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every span of personal data of every whole text.

    Returns a row per input row: the id and ``spans`` (kind, start, end), in
    code points with the end exclusive. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for a, b, k in find_spans(data.as_py().decode(), automaton)]
                for data in batch["data"]
            ]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, kind)], names=["id", "spans"])

    texts = keyed_texts(docs, id_col, text_col).select("id", "data")
    return texts.mapInArrow(run, "id long, spans array<struct<kind:string,start:int,end:int>>").select(
        real_id(id_col), "spans"
    )
