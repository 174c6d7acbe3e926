"""Text jobs over a folder of tables: ``documents``, ``labels`` and ``embeddings``.

Each job applies one operator to a whole table and returns a row per document
or query. Removed or found text comes back as counts and digests, which suffice
to compare runs; the operators themselves return texts and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    common_lines,
    mixing,
    personal_data,
    pieces,
    quality_classifier,
    quality_rules,
    repeated_bytes,
    repeated_words,
    simhash,
    vector_search,
)

BASE_KINDS = ("email", "ip", "card", "phone")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model at ``path``, by default the one in TOKENIZER_DIR; it has a fixed size."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the four basic kinds."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 400 that also start
    elsewhere, and how much of it lies in such strings of 200."""
    cut = repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "n_repeated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without sequences of 35 words that also start elsewhere."""
    cut = repeated_words.remove_repeated_words(table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its exact text."""
    found = pieces.encode_texts(table(spark, folder, "documents"), piece_model())
    return found.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "exact")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a mix where a source weighs as the square root of its size."""
    placed = mixing.mix_sources(table(spark, folder, "documents"))
    return placed.select("row.doc_id", "source", "block", "slot", "start")


def common_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when lines shared by five or more stand only in one."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cut = common_lines.apply_bitmaps(docs, common_lines.common_line_bitmaps(docs))
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest_vectors(table(spark, folder, "embeddings"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Form counts of every document and whether the learned rules keep it."""
    docs = table(spark, folder, "documents")
    model = quality_rules.fit_quality_rules(docs, table(spark, folder, "labels"))
    return quality_rules.apply_quality_rules(docs, model)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a classifier that has seen no label of the held-out third."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = table(spark, folder, "documents")
    model = quality_classifier.fit_quality_classifier(docs, table(spark, folder, "labels").where(~held_out))
    scored = quality_classifier.score_quality(docs, model, "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    null = F.lit(simhash.NULL_ID)
    return found.select(
        F.nullif(F.col("id"), null).alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.nullif(F.col("component"), null).alias("component_id"),
    )
