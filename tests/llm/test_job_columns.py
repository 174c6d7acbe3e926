"""Every column that the text jobs return, over whole tables, against plain Python.

The tables get repeated rows, a null text and columns with names that the
operators use inside.
"""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rarewatch.llm import jobs, personal_data

BLANKS = " \t\n\v\f\r"


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    docs = jobs.table(spark, sf0001, "documents")
    again = docs.where("doc_id % 40 = 0").unionByName(docs.limit(1).withColumn("doc_id", F.lit(10**6).cast("long")).withColumn(
        "text", F.lit(None).cast("string")))
    clashing = {name: F.lit(1) for name in ("id", "version", "data", "row", "spans", "key", "n", "score", "block", "slot", "code")}
    docs.unionByName(again).withColumns(clashing).write.parquet(f"{path}/documents.parquet")
    jobs.table(spark, sf0001, "labels").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text or "") for r in jobs.table(spark, folder, "documents").select("doc_id", "text").collect()]


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def covered(units: list, length: int) -> list[np.ndarray]:
    """Which units lie in a window that starts at two or more places."""
    keys = [[hash(tuple(u[i:i + length]) if isinstance(u, list) else u[i:i + length]) for i in range(len(u) - length + 1)] for u in units]
    seen = Counter(k for own in keys for k in own)
    out = []
    for u, own in zip(units, keys):
        steps = np.zeros(len(u) + 1, int)
        for i, k in enumerate(own):
            if seen[k] > 1:
                steps[i] += 1
                steps[i + length] -= 1
        out.append(np.cumsum(steps)[:-1] > 0)
    return out


def test_repeated_strings(spark, folder, texts):
    data = [t.encode() for _, t in texts]
    want = Counter()
    for (doc, _), b, gone, short in zip(texts, data, covered(data, 400), covered(data, 200)):
        starts = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(b) else 0
        want[doc, len(b), int(gone.sum()), starts, sha(np.frombuffer(b, np.uint8)[~gone].tobytes()), int(short.sum())] += 1
    assert rows(jobs.repeated_strings(spark, folder)) == want


def test_repeated_passages(spark, folder, texts):
    split = [words(t) for _, t in texts]
    want = Counter((doc, len(w), int(gone.sum()), sha(" ".join(x for x, g in zip(w, gone) if not g)))
                   for (doc, _), w, gone in zip(texts, split, covered(split, 35)))
    assert rows(jobs.repeated_passages(spark, folder)) == want


def test_common_lines(spark, folder, texts):
    holders = defaultdict(set)
    for doc, t in texts:
        for line in t.split("\n"):
            holders[lower(line.strip(BLANKS))].add(doc)
    want = Counter()
    for doc, t in texts:
        lines = t.split("\n")
        keys = [lower(x.strip(BLANKS)) for x in lines]
        gone = [len(k) >= 40 and len(holders[k]) >= 5 and doc != max(holders[k]) for k in keys]
        want[doc, len(lines), sum(gone), sha("\n".join(x for x, g in zip(lines, gone) if not g))] += 1
    assert rows(jobs.common_lines_removed(spark, folder)) == want


def test_personal_data_spans(spark, folder, texts):
    automaton, kinds = personal_data.anchors(), ("email", "ip", "card", "phone")
    want = Counter()
    for doc, t in texts:
        found = sorted(personal_data.find_spans(t, automaton), key=lambda s: s[0])
        joined = {base: ",".join(f"{k}:{a}:{b}" for a, b, k in found if k in kinds or not base) for base in (True, False)}
        want[(doc, *(sum(k == kind for *_, k in found) for kind in kinds), sha(joined[True]), joined[False])] += 1
    assert rows(jobs.personal_data_spans(spark, folder)) == want


def test_quality_rules(spark, folder, texts):
    want = Counter()
    for doc, t in texts:
        own, seen, again = words(t), set(), 0
        for line in t.split("\n"):
            again += line in seen and bool(words(line))
            seen.add(line)
        repeated = sum(self_covered(own, 8))
        want[doc, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", t)), again, repeated,
             len(own) < 20 or 100 * repeated > 30 * len(own)] += 1
    got = jobs.quality_rule_verdicts(spark, folder)
    named = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert rows(got.select(*named)) == want and got.where("kept and base_failed").isEmpty()


def self_covered(own: list[str], length: int) -> np.ndarray:
    return covered([own], length)[0]


def test_simhash(spark, folder, texts):
    prints = []
    for _, t in texts:
        own = words(lower(t))
        size = min(3, len(own))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + size]), 42) for i in range(len(own) - size + 1)] if own else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    top = [doc for doc, _ in texts]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(top[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed |= least < top[i]
            top[i] = least
    want = Counter((doc, f"{p:016x}", c) for (doc, _), p, c in zip(texts, prints, top))
    assert rows(jobs.simhash_components(spark, folder)) == want


def test_other_jobs_return_each_row_once(spark, folder, texts):
    ids = Counter(doc for doc, _ in texts)
    for job in (jobs.piece_ids, jobs.source_mix, jobs.quality_scores):
        assert Counter(r.doc_id for r in job(spark, folder).collect()) == ids
    assert jobs.piece_ids(spark, folder).where("not exact or n_ids != size(ids)").isEmpty()
