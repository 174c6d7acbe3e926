"""The text operators against brute force, round trips and held-out labels."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from rarewatch.llm import (
    common_lines,
    jobs,
    mixing,
    personal_data,
    pieces,
    quality_classifier,
    quality_rules,
    simhash,
    text_stats,
    vector_search,
)

SCHEMA = "doc_id long, text string"


def test_spans_hold_every_pattern_match():
    """Made-up text of the characters that the patterns use."""
    r = random.Random(3)
    text = "".join(r.choice("ab1234567890@@..++- -()%é\n") for _ in range(60_000)) + " 4111 1111-1111 1111 x@y.z@w.v"
    text += "".join(r.choice("0123456789......a+") for _ in range(20_000))
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and personal_data.luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    want = {(m.start(), m.end(), k) for k, (p, ok) in patterns.items() for m in re.finditer(p, text) if ok(m[0])}
    found = personal_data.find_spans(text, personal_data.anchors())
    assert {s for s in found if s[2] in patterns} == want
    assert {k for *_, k in want} == set(patterns)


def test_addresses_and_accounts():
    """The credentials are made up."""
    text = 'see https://a.example/x?y=1. password=b7db7aa4 token = "1beb58b8" the token was lost'
    found = personal_data.find_spans(text, personal_data.anchors())
    assert [(k, text[a:b]) for a, b, k in found] == [
        ("url", "https://a.example/x?y=1"), ("account", "b7db7aa4"), ("account", "1beb58b8")
    ]
    assert not personal_data.luhn("4111111111111112")


def test_common_lines_equal_brute_force(spark):
    r = random.Random(5)
    lines = ["é" * 12, "A common line", "  a COMMON line\t", "short", "", "another common line\r"]
    texts = {i: "\n".join(r.choice([*lines, f"line of its own {r.random()}"]) for _ in range(r.randint(0, 9))) for i in range(300)}
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\v\f\r"))
    holders = {}
    for i, text in texts.items():
        for x in text.split("\n"):
            holders.setdefault(key(x), set()).add(i)
    want = {}
    for i, text in texts.items():
        own = text.split("\n")
        gone = [len(key(x)) >= 12 and len(holders[key(x)]) >= 5 and i != max(holders[key(x)]) for x in own]
        want[i] = ("\n".join(x for x, g in zip(own, gone) if not g), len(own), sum(gone))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        docs = spark.createDataFrame([*texts.items()], SCHEMA)
        got = common_lines.apply_bitmaps(docs, common_lines.common_line_bitmaps(docs, 12, 5)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {x.row.doc_id: (x.text, x.n_lines, x.n_dropped) for x in got} == want


def test_a_line_in_most_documents_over_many_batches(spark):
    # Four documents hold the other line, twice each, so it stays everywhere.
    often, rare = "a line that most documents hold", "a line that four documents hold"
    texts = {i: "\n".join([often, f"only here {i}", often] + [rare] * 2 * (i < 4)) for i in range(600)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        got = common_lines.apply_bitmaps(docs, common_lines.common_line_bitmaps(docs, 20, 5)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    kept = {r["row"]["doc_id"]: r["text"] for r in got}
    assert kept.pop(599) == texts[599]
    assert kept == {i: texts[i].replace(often + "\n", "", 1).replace("\n" + often, "") for i in range(599)}


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 32)).round(3)
    x[100:140] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32), (5150, [None] * 32), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, block_rows=700).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        own = sorted((g for g in got if g.query_id == q), key=lambda g: g.rank)
        assert [g.rank for g in own] == [1, 2, 3, 4, 5] and q not in {g.vec_id for g in own}
        assert all(abs(g.score - unit[q] @ unit[g.vec_id]) < 1e-12 for g in own)
        cosine = unit @ unit[q]
        cosine[q] = -2
        hits += len({g.vec_id for g in own} & set(np.argsort(-cosine, kind="stable")[:5].tolist()))
        if q == 50:
            assert [g.vec_id for g in own] == [100, 101, 102, 103, 104]
    assert hits >= 0.9 * 300 and {g.query_id for g in got} == set(range(0, 3000, 50))


def test_vectors_of_odd_length_leave_the_others_in(spark):
    x = np.random.default_rng(7).normal(size=(300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, [1.0] * 9), (1001, [1.0] * 3), (0, [9.0] * 9)]
    got, want = (vector_search.nearest_vectors(spark.createDataFrame(r, "vec_id long, embedding array<double>")).collect()
                 for r in (rows + odd, rows))
    assert len(want) == 30 and sorted(got) == sorted(want)


def test_substring_index_finds_the_whole_radius():
    codes = np.random.default_rng(2).integers(0, 2**63, 4000, dtype=np.uint64)
    index = vector_search.SubstringIndex(codes)
    for radius in (0, 9, 24, 30):
        want = np.flatnonzero(np.bitwise_count(codes ^ codes[7]) <= radius)
        assert index.within(codes[7], radius).tolist() == want.tolist()


def test_form_counts():
    text = "a b\n\n#x é\na b\nA b c d e f g h A b c d e f g h z".encode()
    words = text.split()
    assert text_stats.counts(text, words) == (23, 24, 1, 1, 16)
    assert text_stats.counts(b"", []) == (0, 0, 0, 0, 0)


def test_trees_fall_where_they_must_and_fit():
    rng = np.random.default_rng(4)
    x = rng.random((3000, 3))
    y = ((x[:, 0] < 0.6) & (x[:, 1] > 0.2)).astype(float)
    y = np.where(rng.random(3000) < 0.1, 1 - y, y)
    model = quality_rules.fit_trees(x, y, np.array([True, False, True]))
    assert ((quality_rules.tree_scores(model, x) >= 0.5) == y).mean() > 0.85
    for f in (0, 2):
        line = np.repeat(rng.random((50, 3)), 40, 0)
        line[:, f] = np.tile(np.linspace(0, 1, 40), 50)
        assert (np.diff(quality_rules.tree_scores(model, line).reshape(50, 40), axis=1) <= 1e-12).all()
    alone = quality_rules.fit_trees(np.empty((0, 3)), np.empty(0), np.array([True] * 3))
    assert quality_rules.tree_scores(alone, x[:2]).tolist() == [0.5, 0.5]


def test_machine_sums_all_pairs():
    rng = np.random.default_rng(6)
    model = {"bias": 0.3, "weights": rng.normal(size=9), "vectors": rng.normal(size=(9, 4))}
    x = rng.normal(size=(1, 9))
    pairs = sum(model["vectors"][i] @ model["vectors"][j] * x[0, i] * x[0, j] for i, j in combinations(range(9), 2))
    assert np.isclose(quality_classifier.machine_scores(model, x)[0], 0.3 + x[0] @ model["weights"] + pairs)


@pytest.mark.parametrize("name,column", [("quality_scores", "score"), ("quality_rule_verdicts", "score")])
def test_quality_on_labels(spark, sf001, name, column):
    docs, labels = jobs.table(spark, sf001, "documents"), jobs.table(spark, sf001, "labels")
    if name == "quality_scores":
        scored = jobs.quality_scores(spark, sf001).where("held_out")
    else:
        model = quality_rules.fit_quality_rules(docs, labels.where("doc_id % 3 != 0"))
        scored = quality_rules.apply_quality_rules(docs, model).where("doc_id % 3 = 0")
    rows = scored.join(labels, "doc_id").select(column, "quality").collect()
    good, bad = ([r[0] for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.9


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints_and_components_equal_brute_force(spark):
    r = random.Random(8)
    base = [" ".join(r.choice(["Ab", "cd", "é", "gh", "ij"]) + str(r.randint(0, 99)) for _ in range(300)) for _ in range(12)]
    texts = [None, "", "one", "One two"]
    for b in base:
        for _ in range(15):
            words = b.split()
            for _ in range(r.randint(0, 3)):
                words[r.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(t or "") for t in texts]
    top = list(range(len(texts)))
    for _ in top:
        for i, j in combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                top[i] = top[j] = min(top[i], top[j])
        if all(top[i] == top[j] for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2):
            break
    docs = spark.createDataFrame([*enumerate(texts)], SCHEMA)
    found = simhash.near_duplicates(docs)
    got = {x.id: (x.code & (2**64 - 1), x.component) for x in found.collect()}
    assert got == {i: (p, t) for i, (p, t) in enumerate(zip(prints, top))}
    assert 12 < len(set(top)) < len(set(prints))
    assert {x.doc_id for x in simhash.one_of_each(docs, found).collect()} == set(top)


def test_one_of_each_keeps_different_texts_under_one_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[4]),
            (None, texts[5]), (3, texts[5])]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = simhash.one_of_each(docs, simhash.near_duplicates(docs)).collect()
    want = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[5])]
    assert Counter(map(tuple, left)) == Counter(want)


def test_mix_stays_within_a_block_of_its_weights(spark):
    for weights in ({"a": 500, "b": 300, "c": 1, "d": 200}, {"big": 19} | {f"s{i}": 1 for i in range(19)}):
        total, done = sum(weights.values()), Counter()
        order = list(mixing.schedule({s: 5000 * w // total + 2 for s, w in weights.items()}, weights))
        for t, (source, block, slot) in enumerate(order[:5000]):
            assert (block, slot) == (done[source], t)
            done[source] += 1
            assert all(abs(done[s] * total - w * (t + 1)) < total for s, w in weights.items())
    late = list(mixing.schedule({"a": 2, "b": 3, "none": 2}, {"a": 1, "b": 1, "none": 0}))
    assert [s for s, *_ in late] == ["a", "b", "a", "b", "b", "none", "none"]
    assert [t for *_, t in late] == [0, 1, 2, 3, 4, 5, 6] and list(mixing.schedule({}, {})) == []
    docs = spark.createDataFrame(
        [(i if i else None, "x" * (i % 50), "big" if i % 3 else None, i) for i in range(3000)] * 2,
        SCHEMA + ", source string, slot int",
    )
    rows = mixing.mix_sources(docs, {"big": 3, "": 1}, block_chars=1000).collect()
    assert Counter(x.row.doc_id for x in rows) == Counter(x.doc_id for x in docs.collect())
    blocks = {(x.slot, x.source, x.block) for x in rows}
    assert len({s for s, *_ in blocks}) == len(blocks)
    for source, share in (("big", 0.75), ("", 0.25)):
        own = sorted((b, s) for s, x, b in blocks if x == source)
        assert all(abs(b - s * share) < 1.01 for b, s in own)


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(jobs.piece_model())


def test_pieces_equal_full_search_and_come_back(codec):
    r = random.Random(9)
    loaded = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    texts = ["", " ", "▁ a▁", "\n\n  two  spaces\t", "naïve 你好 😀", "x" * 500, "thethethe" * 300,
             *("".join(r.choice("the an\né😀") for _ in range(80)) for _ in range(20))]
    for text in texts:
        ids = codec.encode(text)
        assert codec.decode(ids).decode() == text
        if "▁" not in text:
            assert loaded.decode(ids.tolist()) == text
        spaced = " " + text if text else ""
        best = [0.0] + [-np.inf] * len(spaced)
        for i in range(len(spaced)):
            for j in range(i + 1, min(i + codec.longest, len(spaced)) + 1):
                score = codec.scores.get(spaced[i:j], (codec.unknown if j == i + 1 else -np.inf,))[0]
                best[j] = max(best[j], best[i] + score)
        total, known = 0.0, {i: s for s, i in codec.scores.values()}
        total = sum(known[i] for i in ids.tolist() if i in known)
        strange = sum(c not in codec.scores for c in spaced)
        assert np.isclose(total + strange * codec.unknown, best[-1])


def test_decoded_table(spark):
    docs = spark.createDataFrame([(1, "The same.\n"), (2, None), (None, "ü")], SCHEMA)
    found = pieces.encode_texts(docs, jobs.piece_model())
    assert all(x.exact for x in found.collect())
    back = pieces.decode_ids(found, jobs.piece_model())
    assert {x.doc_id: x.text for x in back.collect()} == {1: "The same.\n", 2: "", None: "ü"}


JOBS = ["personal_data_spans", "repeated_strings", "repeated_passages", "piece_ids", "source_mix", "common_lines_removed",
        "quality_rule_verdicts", "quality_scores", "simhash_components"]


@pytest.mark.parametrize("name", JOBS)
def test_every_document_has_a_row(spark, odd, name):
    ids = Counter(x.doc_id for x in jobs.table(spark, odd, "documents").collect())
    assert Counter(x.doc_id for x in getattr(jobs, name)(spark, odd).collect()) == ids


@pytest.mark.parametrize("name", [*JOBS, "nearest_embeddings"])
def test_empty_tables(spark, tmp_path, name):
    spark.createDataFrame([], SCHEMA + ", source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert getattr(jobs, name)(spark, str(tmp_path)).collect() == []


def test_pipeline_keeps_columns_and_clean_documents(spark, odd):
    docs = jobs.table(spark, odd, "documents")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, odd)
        assert left.columns == docs.columns
    labels = jobs.table(spark, odd, "labels").where("quality = 1")
    good = corpus_pipeline.drop_low_quality(spark, docs, odd).join(labels, "doc_id").count()
    assert good >= 0.95 * docs.join(labels, "doc_id").count()
    final = corpus_pipeline.run(spark, odd)
    assert final.columns == ["doc_id", "ids", "position"] and final.count() == left.count()
    assert sorted(x.position for x in final.collect()) == list(range(left.count()))


def test_encoded_documents_know_their_place_in_the_mix(spark, tmp_path):
    docs = spark.createDataFrame(
        [(i, "word " * (1 + i % 7 * (i % 3) ** 6), "abc"[i % 3]) for i in range(3000)], SCHEMA + ", source string"
    )
    placed = mixing.mix_sources(docs).orderBy("slot", "start").collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        corpus_pipeline.mix(spark, docs, "").write.parquet(f"{tmp_path}/mix")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    mixed = spark.read.parquet(f"{tmp_path}/mix")
    assert len(mixed.inputFiles()) > 1
    found = corpus_pipeline.encode(spark, mixed, "").orderBy("position").collect()
    assert [x.position for x in found] == list(range(3000))
    assert [x.doc_id for x in found] == [x.row.doc_id for x in placed]
