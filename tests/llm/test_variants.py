"""Phrase fingerprints, spelling variants and hard negatives against plain Python."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarewatch.llm import hard_negatives, hilbert, phrases, spelling


def plain_phrases(text: str) -> set[tuple]:
    found, phrase = set(), ()
    for word in text.split():
        phrase += (word,)
        if phrase not in found:
            found.add(phrase)
            phrase = ()
    return found


def test_likeness_estimates_common_phrases(spark, monkeypatch):
    r = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [r.choice(vocabulary) for _ in range(6000)]
    rows = []
    for changed in (0, 0.001, 0.01, 0.1, 1):
        other = [r.choice(vocabulary) if r.random() < changed else w for w in base]
        rows.append((" ".join(base), "\n".join(other)))
    rows += [(None, ""), ("", "a"), (None, None), ("one", "one")]
    found = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", phrases.likeness(phrases.phrase_fingerprint(F.col("a")), phrases.phrase_fingerprint(F.col("b"))).alias("near")
    ).collect()
    for x in found[:5]:
        a, b = plain_phrases(x.a), plain_phrases(x.b)
        assert abs(x.near - len(a & b) / len(a | b)) < 0.15
    assert [x.near for x in found[5:]] == [1, 0, 1, 1] and found[0].near == 1
    whole = phrases.fingerprint(rows[0][0].encode())
    monkeypatch.setattr(phrases, "SLICE", 100)
    assert phrases.fingerprint(rows[0][0].encode()) == whole
    monkeypatch.setattr(phrases, "MOST_PHRASES", 100)  # a dictionary that starts anew finds more short phrases
    assert phrases.fingerprint(rows[0][0].encode()) != whole


def test_texts_without_spaces_have_phrases():
    r = random.Random(2)
    text = "".join(chr(0x4E00 + r.randrange(200)) for _ in range(2000))
    a, b = (np.frombuffer(phrases.fingerprint(t.encode()), "<u2")[None] for t in (text, text[:1900]))
    assert phrases.likeness_of(a, b)[0] > 0.7


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    r = random.Random(3)
    words = ["".join(r.choice("abÉé") for _ in range(r.randint(4, 7))) for _ in range(400)]
    texts = [None, "", "ABabab ababab×x"] + [" ".join(r.choice(words[:r.randint(5, 400)]) for _ in range(60)) for _ in range(80)]
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    n = Counter(w for t in texts if t for w in t.translate(lower).split())
    n = {w: k for w, k in n.items() if k >= 3 and len(w) >= 5}
    want, forms = {}, {}
    for w, k in n.items():
        others = sorted((-n[o], o) for o in n if near(w, o))
        if others and -others[0][0] >= 2 * k:
            forms[w] = others[0][1]
        want[w] = (k, len(others))
    got = spelling.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()
    assert {x.word: (x.n, x.n_near) for x in got} == want and len(got) == len(want) > 100
    for x in got:
        root = x.word
        while root in forms:
            root = forms[root]
        assert (x.form, x.root, x.form_n) == (forms.get(x.word), root, n.get(forms.get(x.word)))
    assert any(x.form and x.root != x.form for x in got)


def test_hilbert_neighbours_share_a_side():
    for width, bits in ((2, 4), (3, 3), (4, 2)):
        grid = np.indices([1 << bits] * width).reshape(width, -1).T
        place = hilbert.hilbert_positions(grid, bits)
        assert sorted(place.tolist()) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(1) == 1).all()


def plain_negatives(rows: dict[int, tuple[int, np.ndarray]]) -> dict[tuple[int, int], list]:
    want = {}
    for a, (label, v) in rows.items():
        if a % 100:
            continue
        score = {i: int(v @ w) for i, (_, w) in rows.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][0] == label][:5]:
            hard = [i for i in order if rows[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            if hard:
                want[a, p] = [(k + 1, i, score[p], score[i]) for k, i in enumerate(hard[:10])]
    return want


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 60, "anchor_rows": 3}])
def test_hard_negatives_equal_brute_force(spark, sizes):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 12))
    x = centres[rng.integers(0, 9, 1500)] + rng.normal(size=(1500, 12)) * 0.3
    x[200:500] = x[100]  # many equal vectors
    labels = rng.integers(0, 4, 1500).tolist()
    rows = [(i, v.tolist(), c) for i, (v, c) in enumerate(zip(x, labels))]
    odd = [(9000, None, 1), (9100, x[0].tolist(), None), (9200, [None] * 12, 1), (9300, [float("inf")] * 12, 1), (9400, [1.0], 1),
           (None, x[0].tolist(), 1), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("block", F.lit(1))
    got = {}
    for g in hard_negatives.mine_hard_negatives(table, **sizes).collect():
        got.setdefault((g.anchor_id, g.positive_id), []).append((g.rank, g.negative_id, g.positive_score, g.negative_score))
    want = plain_negatives({i: (c, np.floor(np.array(v) * 256)) for i, v, c in rows})
    assert {k: sorted(v) for k, v in got.items()} == want and len(want) > 40


def test_zone_maps_leave_blocks_out(spark):
    rng = np.random.default_rng(5)
    low = rng.normal(size=(50, 8)).round()
    high = low + rng.integers(0, 3, (50, 8))
    inside = np.where(rng.random((50, 8)) < 0.5, low, high)
    anchors = rng.normal(size=(30, 8)).round(0) * 5
    least, most = hard_negatives.score_bounds(anchors, low, high)
    score = anchors @ inside.T
    assert (least <= score).all() and (score <= most).all() and (least.max(1) > most.min(1)).all()


def test_empty_inputs(spark):
    texts = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(texts).collect() == []
    assert texts.select(phrases.phrase_fingerprint(F.col("text"))).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors).collect() == []
