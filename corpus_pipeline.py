"""A training corpus from raw documents, in stages that each write their result.

Each stage takes (spark, docs, folder) and returns the documents for the next,
with the same columns; the last returns their SentencePiece ids and their
position in the mix.
"""

from __future__ import annotations

import re
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm import common_lines, jobs, mixing, pieces, quality_classifier, simhash
from rarewatch.session import output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.fit_quality_classifier(
        jobs.table(spark, folder, "documents"), jobs.table(spark, folder, "labels")
    )
    scored = quality_classifier.score_quality(docs.select(F.struct(*docs.columns).alias("row"), "text"), model, "row")
    return scored.where("score >= 0.5").select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without lines that many documents share."""
    cut = common_lines.apply_bitmaps(docs, common_lines.common_line_bitmaps(docs))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate component."""
    return simhash.one_of_each(docs, simhash.near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, in the order of the mix."""
    placed = mixing.mix_sources(docs, carry=docs.columns)
    return placed.repartitionByRange("slot", "start").sortWithinPartitions("slot", "start").select("row.*")


def numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, text, position) of a table just read from Parquet files.

    ``position`` counts the documents in the order in which they were written.
    Spark reads files by size and not in that order, so it comes from the file
    names and the rows' places in the files. The driver gathers a row per file.
    """
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n")).collect()
    files.sort(key=lambda f: [int(x) if x.isdigit() else x for x in re.split("([0-9]+)", f.file)])
    before = accumulate((f.n for f in files), initial=0)
    starts = docs.sparkSession.createDataFrame([(f.file, n) for f, n in zip(files, before)], "file string, before long")
    return rows.join(F.broadcast(starts), "file").select("doc_id", "text", (F.col("before") + F.col("row")).alias("position"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and its ``position`` in the mix, whose files ``docs`` reads."""
    found = pieces.encode_texts(numbered(docs), jobs.piece_model(), position=F.col("position"))
    return found.select("doc_id", "ids", "position")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``. Each result is written as
    Parquet to the shared output folder and read again by the next stage."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
