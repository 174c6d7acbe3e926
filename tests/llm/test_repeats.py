"""Repeated byte strings and word windows against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rarewatch.llm.repeated_bytes import remove_repeated_bytes, suffix_repeats
from rarewatch.llm.repeated_words import factor_repeats, remove_repeated_words


def brute(units: list, length: int) -> list[list[bool]]:
    seen = Counter(tuple(u[i:i + length]) for u in units for i in range(len(u) - length + 1))
    gone = []
    for u in units:
        mark = [False] * len(u)
        for i in range(len(u) - length + 1):
            if seen[tuple(u[i:i + length])] > 1:
                mark[i:i + length] = [True] * length
        gone.append(mark)
    return gone


def odd_texts(seed: int, words: int = 40) -> list:
    """Made-up texts with shared passages, edited copies, runs of one letter, nulls and repeats."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abé") for _ in range(r.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base = text(words), text(4 * words)
    out = [None, "", " \t\n", "a" * 300, "a" * 150 + "b", "a" * 150 + " ", base, base, base.replace("a", "b", 3)]
    for _ in range(12):
        out.append(text(r.randint(0, 60)) + " " + passage[r.randint(0, 9):] + "\n" + text(r.randint(0, 60)))
    edited = base.split()
    edited[len(edited) // 2] = "zz"
    return [*out, " ".join(edited), passage + " " + passage]


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("match,joint", [(suffix_repeats, b""), (factor_repeats, b" ")])
def test_block_matchers(seed, match, joint):
    r = random.Random(seed)
    texts = [joint.join(r.choice([b"a", b"b"]) for _ in range(r.randint(0, 90))) for _ in range(7)] + [joint.join([b"a"] * 40)]
    units = [list(t) if not joint else t.split() for t in texts]
    seen = Counter(tuple(u[i:i + 9]) for u in units for i in range(len(u) - 8))
    want = [[seen[tuple(u[i:i + 9])] > 1 for i in range(len(u) - 8)] for u in units]
    assert [np.asarray(x).tolist() for x in match(texts, 9)] == want


@pytest.mark.parametrize("shard_runs", [20_000, 2])
def test_bytes_equal_brute_force(spark, shard_runs):
    texts = odd_texts(1)
    docs = spark.createDataFrame([Row(doc_id=i if i else None, text=t, id=1, data="x", version=2) for i, t in enumerate(texts)],
                                 "doc_id long, text string, id int, data string, version int")
    raw = [(t or "").encode() for t in texts]
    want = sorted(
        (i, len(b), bytes(x for x, g in zip(b, gone) if not g), sum(more))
        for i, (b, gone, more) in enumerate(zip(raw, *(brute([list(b) for b in raw], n) for n in (160, 66))))
    )
    got = remove_repeated_bytes(docs, 160, 66, shard_runs=shard_runs).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept), r.n_repeated) for r in got) == want
    assert any(n > size - len(kept) for _, size, kept, n in want)
    assert all(sum(x.end - x.start for x in r.removed) == r.n_bytes - len(r.kept) for r in got)


@pytest.mark.parametrize("shard_runs", [20_000, 2])
def test_words_equal_brute_force(spark, shard_runs):
    texts = odd_texts(2)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    words = [(t or "").encode().split() for t in texts]
    want = sorted(
        (i, len(w), b" ".join(x for x, g in zip(w, gone) if not g).decode())
        for i, (w, gone) in enumerate(zip(words, brute(words, 12)))
    )
    got = remove_repeated_words(docs, 12, shard_runs=shard_runs).collect()
    assert sorted((r.doc_id, r.n_words, r.kept) for r in got) == want


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_table_and_repeated_rows(spark, remove):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove(none).collect() == []
    text = " ".join(f"word{i}" for i in range(90))
    twice = spark.createDataFrame([(1, text), (1, text), (1, "other"), (2, None)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in remove(twice).collect()) == [0, 0, 0, 5]


def test_texts_without_ids_keep_their_own_spans(spark):
    """The numbers are chosen so that both texts have the same 32-bit hash."""
    shared, other = (" ".join(f"{name}{i}" for i in range(20))[:100] for name in ("common", "other"))
    rows = [(None, f"{shared}00002805"), (None, f"{other}00083508"), (5, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert docs.where("doc_id is null").select(F.hash("text")).distinct().count() == 1
    kept = {bytes(r.kept) for r in remove_repeated_bytes(docs, 70).collect()}
    assert kept == {b"00002805", rows[1][1].encode(), b""}
