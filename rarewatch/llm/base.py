"""What the text operators share: rows with a safe key, stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.session import output_dir

NULL_ID = -(2**63)


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **more: Column) -> DataFrame:
    """(id, version, data): the texts as UTF-8 bytes under a key without nulls.

    A null id counts as the smallest one, a null text as an empty one. Rows
    that repeat an id are told apart by a hash of their text. Other columns
    are left out, so none can clash; ``more`` adds columns by name.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID)).alias("id"),
        F.xxhash64(text).alias("version"),
        text.cast("binary").alias("data"),
        *(column.alias(name) for name, column in more.items()),
    )


def real_id(name: str = "doc_id") -> Column:
    """The id column as it was, null again where it was null."""
    return F.nullif(F.col("id"), F.lit(NULL_ID)).alias(name)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that later passes
    and lost executors do not repeat the work before it."""
    path = output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
