"""Removal of lines that repeat across a corpus.

Each line is normalised (lower case, marks and blanks folded) and digested.  All
digests are grouped at once and the earliest line of each, by document and
place, stays; the others go.  A short line proves nothing alone, so it is digested
with the lines before it and with those after it: it goes with a repeated passage
and stays where only the line itself recurs.  What goes is reported by its place in the original
text, so a decision can be audited or applied to another copy.

The grouping adds occurrences up before it shuffles them, so a line that every
document holds is one row per task there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.llm.tables import read_documents, written

# Shorter lines ("Yes.", "See below.") recur without being copied, so neighbours must recur too.
MIN_WORDS = 5

WORD = re.compile(r"\w+")
# Chinese and Japanese put no blanks between words; two characters count as a word there.
UNSPACED = "\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
COUNTED = re.compile(rf"[{UNSPACED}]{{1,2}}|[^\W{UNSPACED}]+")
PLACES = "array<struct<start: int, length: int>>"


def count_words(line: str) -> int:
    return len((WORD if line.isascii() else COUNTED).findall(line))


def line_digests(text: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """``(start, length, digest)`` of the lines of ``text``, by their words in lower case.

    A line of fewer than ``min_words`` words has up to two digests: with as many lines
    before it as make up that number, and with as many after it.  Lines without
    words are passed over.
    """
    lines, start = [], 0
    for line in text.split("\n"):
        words = " ".join(WORD.findall(line.lower()))
        if words:
            lines.append((start, len(line), words, count_words(line)))
        start += len(line) + 1
    for number, (start, length, words, size) in enumerate(lines):
        if size >= min_words:
            yield start, length, hashlib.blake2b(words.encode(), digest_size=16).digest()
            continue
        for mark, step in (("<", -1), (">", 1)):
            passage, total, other = [mark, words], size, number + step
            while total < min_words and 0 <= other < len(lines):
                passage.append(lines[other][2])
                total += lines[other][3]
                other += step
            if total >= min_words:
                yield start, length, hashlib.blake2b("\n".join(passage).encode(), digest_size=16).digest()


def text_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The digests of all lines: ``doc_id``, ``version``, ``start``, ``length``, ``digest``.

    Places are in code points and leave out the line break.
    """
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, places = [], []
            for row, text in enumerate(frame.text):
                for place in line_digests(text, min_words):
                    keys.append(row)
                    places.append(place)
            lines = pd.DataFrame(places, columns=["start", "length", "digest"])
            for name in ("doc_id", "version"):
                lines[name] = frame[name].values[keys]
            yield lines

    return docs.select("doc_id", "version", "text").mapInPandas(
        split, "start int, length int, digest binary, doc_id long, version long")


@F.pandas_udf(T.StringType())
def without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Each text without the lines at the places ``removed``, their line breaks included."""
    results = []
    for text, places in zip(texts, removed):
        if places is not None and text is not None:
            starts, start, kept = {place["start"] for place in places}, 0, []
            for line in text.split("\n"):
                if start not in starts:
                    kept.append(line)
                start += len(line) + 1
            text = "\n".join(kept)
        results.append(text)
    return pd.Series(results, dtype=object)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame,
                          min_words: int = MIN_WORDS) -> DataFrame:
    """The texts of ``docs`` (``doc_id``, ``text``) without lines found earlier in the corpus.

    Returns ``doc_id``, the remaining ``text``, ``n_removed`` and ``removed``, the
    places of the removed lines in the original text.  A repeated row counts as
    one document, so both copies keep the same lines; rows that share an id but
    not the text are told apart.  A null text stays null.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    filled = docs.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    lines = written(spark, text_lines(filled, min_words), "lines")
    repeated = (lines.groupBy("digest")
                .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "start")).alias("first"))
                .where("n > 1").select("digest", "first"))
    later = lines.join(repeated, "digest").where(
        F.struct("doc_id", "version", "start") != F.col("first"))
    removed = later.groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("removed"))
    return docs.join(removed, ["doc_id", "version"], "left").select(
        "doc_id", without_lines("text", "removed").alias("text"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array().cast(PLACES)).alias("removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one already has."""
    return remove_repeated_lines(spark, read_documents(spark, data_dir))
