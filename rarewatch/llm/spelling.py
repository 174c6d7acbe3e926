"""Spelling variants of the words of a corpus, found by rotating them.

A word with an end marker can be rotated so that any of its letters comes last
(permuterm rotations). Words that differ by one replaced letter then agree in
all but the last letter of a rotation, and a word that lacks the letter has a
rotation that equals the rest. So all rotations are sorted by what is left
without the last letter, and each group is scanned once. A group has at most
one word for each letter of the alphabet and one without, however many words
there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .base import stored

MOST_COUNTED = 1 << 17
# Latin-1 bytes: A-Z to lower case, a-z and U+00C0 to U+00FF as they are, everything else to a space.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def letter_runs(text: str) -> list[bytes]:
    """Runs of Latin letters with A-Z in lower case, as Latin-1 bytes."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) for words of enough letters that occur often enough in all texts; null texts have none."""

    def counted(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([w.decode("latin-1") for w in seen], pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update([w for w in letter_runs(text.as_py()) if len(w) >= least_letters])
                if len(seen) > MOST_COUNTED:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    found = texts.mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for words with others one edit away: how many, and
    the most frequent of them as (less, word), where ``less`` is its negative count."""
    place = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    head, rest = F.expr("left(word, i)"), F.expr("substr(word, i + 2)")
    whole = place.select(F.concat(F.expr("substr(word, i + 1)"), F.lit("$"), head).alias("key"), F.lit("").alias("letter"), "n")
    without = place.where(F.col("i") < F.length("word")).select(
        F.concat(rest, F.lit("$"), head).alias("key"), F.expr("substr(word, i + 1, 1)").alias("letter"), "n"
    )
    end, start = F.substring_index("key", "$", 1), F.substring_index("key", "$", -1)
    rows = whole.unionByName(without).repartition("key").select(
        "key", (F.col("letter") == "").alias("full"),
        # A letter may be dropped anywhere in a run of equal ones: only the first place counts.
        ((F.col("letter") != "") & ~F.endswith("key", "letter")).alias("fresh"),
        F.struct((-F.col("n")).alias("less"), F.concat(start, "letter", end).alias("word")).alias("own"),
    )
    group = Window.partitionBy("key")
    ranked = group.orderBy("full", "own").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = rows.select(
        "own", "full", "fresh",
        F.count(F.when(~F.col("full"), 1)).over(ranked).alias("replaced"),
        F.count(F.when(F.col("fresh"), 1)).over(ranked).alias("longer"),
        F.first("own").over(ranked).alias("first"), F.nth_value("own", 2).over(ranked).alias("second"),
        F.min(F.when(F.col("full"), F.col("own"))).over(ranked).alias("shorter"),
        F.min(F.when(F.col("fresh"), F.col("own"))).over(ranked).alias("longest"),
    )
    other = F.when(F.col("replaced") > 1, F.when(F.col("first") == F.col("own"), F.col("second")).otherwise(F.col("first")))
    shorter = F.when(F.col("fresh"), F.col("shorter"))
    found = seen.select(
        F.col("own.word").alias("word"),
        F.when(F.col("full"), F.col("longer")).otherwise(F.col("replaced") - 1 + shorter.isNotNull().cast("long")).alias("n_near"),
        F.when(F.col("full"), F.col("longest")).otherwise(F.least(other, shorter)).alias("best"),
    )
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends. Each pass doubles the steps."""
    links = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-forms")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3, times: int = 2
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the corpus.

    Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z in
    lower case. Two words are near if one inserted, deleted or replaced letter
    tells them apart; ``n_near`` counts them. The most frequent near word, ties
    to the first in code-point order, is a word's ``form`` if it occurs at
    least ``times`` (2 or more) as often. ``root`` is the last word that forms
    lead to, or the word itself. Null and empty texts have no words.
    """
    words = stored(word_counts(docs, text_col, least_letters, least_count), "words")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")).alias("best"),
    )
    found = stored(found.select("word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n")),
                   "near-words")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
