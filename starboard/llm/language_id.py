"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts up to ``MAX_ORDER`` bytes long.  The
code length of a byte is that of its frequency after the longest known context;
a byte new to a context costs an escape and is looked up in the next shorter
one.  Statistics are frozen after training, so the code length of a byte
depends on the few bytes before it only, and a text's length is a sum over its
bytes.  The text belongs to the language that codes it shortest.

Frozen statistics allow whole batches to be scored with array look-ups: all
positions walk down one trie together, one level per context byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_documents

MAX_ORDER = 3
UNKNOWN = "und"
# A text that takes so many times the bits per byte of a language's usual text is not in it.
# Over 200 bytes, 99 in 100 texts of the language itself stay below 1.4; other languages begin at 1.8.
FOREIGN = 1.6
# Scored at a time, so that a very long text takes no more memory than others.
SCORED_BYTES = 128 * 1024
# Texts are counted together until they have so many bytes.
COUNTED_BYTES = 1024 * 1024


@dataclass
class ContextTrees:
    """One trie of byte strings shared by all languages, with code lengths in bits.

    ``children[node, letter[byte]]`` is the node of a longer string, 0 if unseen; node 0
    is a dead end and node 1 the empty string.  Bytes that no text has share one
    letter.  ``bits[node, language]`` is the cost of the string's last byte after the bytes before it;
    ``escape[node, language]`` the cost of leaving the string as a context.
    """

    languages: list[str]
    letter: np.ndarray
    children: np.ndarray
    bits: np.ndarray
    escape: np.ndarray

    def code_lengths(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits per text and language; text ``i`` starts at ``starts[i]`` and is not empty."""
        total = np.zeros((len(starts), len(self.languages)))
        for low in range(0, len(data), SCORED_BYTES):
            # Bytes before the block are the context of its first ones.
            begin, end = max(0, low - MAX_ORDER), min(low + SCORED_BYTES, len(data))
            first, last = np.searchsorted(starts, low, side="right") - 1, np.searchsorted(starts, end)
            here = starts[first:last]
            place = np.arange(begin, end)
            place -= starts[np.searchsorted(starts, place, side="right") - 1]
            bits = self.byte_lengths(data[begin:end], place)[low - begin:]
            total[first:last] += np.add.reduceat(bits, np.maximum(here - low, 0), axis=0, dtype=np.float64)
        return total

    def byte_lengths(self, data: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Bits per byte and language; byte ``i`` has ``place[i]`` bytes of its text before it."""
        size, depth, data = len(data), MAX_ORDER + 1, self.letter[data]
        inner = len(self.children)
        # levels[k]: the node of the k + 1 bytes that end here, 0 where they are unseen.
        levels = [self.children[1, data]]
        for k in range(1, depth):
            before = np.zeros(size, dtype=np.int32)
            before[1:] = levels[-1][:-1]
            before[(place < k) | (before >= inner)] = 0
            levels.append(self.children[before, data])
        total = np.zeros((size, len(self.languages)), dtype=np.float32)
        waiting = np.arange(size)
        for k in reversed(range(depth)):
            node = levels[k][waiting]
            known = node > 0
            total[waiting[known]] += self.bits[node[known]]
            waiting = waiting[~known]
            if k:
                waiting_on = waiting[place[waiting] >= k]
                total[waiting_on] += self.escape[levels[k - 1][waiting_on - 1]]
        total[waiting] += 8 + self.escape[1]
        return total


def build_trees(counts: pd.DataFrame) -> ContextTrees:
    """Build the trees from rows ``(lang, gram, n)``, grams of 1 to ``MAX_ORDER + 1`` bytes."""
    languages = sorted(counts.lang.unique())
    column = {lang: k for k, lang in enumerate(languages)}
    grams = sorted(counts.gram.map(bytes).unique(), key=lambda gram: (len(gram), gram))
    node = {b"": 1} | {gram: k for k, gram in enumerate(grams, start=2)}
    inner = 2 + sum(len(gram) <= MAX_ORDER for gram in grams)
    used = sorted({gram[0] for gram in grams})
    letter = np.zeros(256, dtype=np.int16)
    letter[used] = np.arange(1, len(used) + 1)
    children = np.zeros((inner, len(used) + 1), dtype=np.int32)
    seen = np.zeros((len(grams) + 2, len(languages)))
    for lang, gram, n in zip(counts.lang, counts.gram, counts.n):
        seen[node[bytes(gram)], column[lang]] += n
    parents = np.array([0, 0] + [node[gram[:-1]] for gram in grams])
    suffixes = np.array([0, 0] + [node[gram[1:]] for gram in grams])
    last = np.array([0, 0] + [gram[-1] for gram in grams])
    children[parents[2:], letter[last[2:]]] = np.arange(2, len(grams) + 2)
    # After a context: all occurrences, and how many different bytes.
    after, kinds = np.zeros((inner, len(languages))), np.zeros((inner, len(languages)))
    np.add.at(after, parents[2:], seen[2:])
    np.add.at(kinds, parents[2:], seen[2:] > 0)
    both = after + kinds
    with np.errstate(divide="ignore", invalid="ignore"):
        escape = np.where(both > 0, np.log2(both / kinds), 0)
        own = np.log2(both[parents] / seen)
    bits = np.zeros_like(seen)
    lengths = np.array([0, 0] + [len(gram) for gram in grams])
    for length in range(1, MAX_ORDER + 2):
        here = np.flatnonzero(lengths == length)
        shorter = bits[suffixes[here]] if length > 1 else 8
        bits[here] = np.where(seen[here] > 0, own[here], escape[parents[here]] + shorter)
    return ContextTrees(languages, letter, children, bits.astype(np.float32), escape.astype(np.float32))


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each language's texts (``lang``, ``text``) hold each short byte string."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block = batch.text.str.len().cumsum() // COUNTED_BYTES
            for (lang, _), part in batch.groupby(["lang", block]):
                for length in range(1, MAX_ORDER + 2):
                    keys = []
                    for text in part.text:
                        data = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint32)
                        key = np.zeros(max(0, len(data) - length + 1), dtype=np.uint32)
                        for k in range(length):
                            key = (key << np.uint32(8)) | data[k:k + len(key)]
                        keys.append(key)
                    found, n = np.unique(np.concatenate(keys), return_counts=True)
                    yield pd.DataFrame({
                        "lang": lang, "n": n,
                        "gram": [int(key).to_bytes(length, "big") for key in found]})

    grams = texts.select("lang", "text").mapInPandas(count, "lang string, n long, gram binary")
    return grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def labelled(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a text and a language."""
    return docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())


def train(docs: DataFrame) -> ContextTrees | None:
    """Learn from all labelled rows of ``docs`` (``lang``, ``text``).

    The trees grow with the number of different strings of ``MAX_ORDER + 1`` bytes, far more slowly than
    the texts.  Without labelled text there is no model.
    """
    # As Arrow tables, whatever the session is set to: rows as Python objects take many times the memory.
    counts = count_grams(labelled(docs)).toArrow().to_pandas()
    return build_trees(counts) if len(counts) else None


def predict(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``byte_bits`` to ``docs``, from ``text`` alone.

    ``score`` is the share of the best language if each language weighs
    ``2 ** -bits`` with the text's mean bits per byte times its letters, up to
    one hundred.  ``byte_bits`` is that mean for the best language.  A text that is
    null or has no letter is ``und`` with score 0.  Columns of these names that are
    there already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double, byte_bits double")
    def best(texts: pd.Series) -> pd.DataFrame:
        trees = shared.value
        result = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "byte_bits": 0.0},
                              index=range(len(texts)))
        if trees is None:
            return result
        known = [k for k, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        for low in range(0, len(known), 64):
            part = known[low:low + 64]
            data = [texts.iloc[k].encode() for k in part]
            sizes = np.array([len(x) for x in data])
            bits = trees.code_lengths(np.frombuffer(b"".join(data), dtype=np.uint8),
                                      np.cumsum(sizes) - sizes)
            bits *= (np.minimum(sizes, 100) / sizes)[:, None]
            weights = np.exp2(bits.min(axis=1, keepdims=True) - bits)
            result.iloc[part, 0] = np.array(trees.languages, dtype=object)[bits.argmin(axis=1)]
            result.iloc[part, 1] = 1 / weights.sum(axis=1)
            result.iloc[part, 2] = bits.min(axis=1) / np.minimum(sizes, 100)
        return result

    return (docs.withColumn("_language", best("text"))
            .select(*docs.drop("lang_pred", "score", "byte_bits").columns, F.col("_language.lang").alias("lang_pred"),
                    F.col("_language.score").alias("score"),
                    F.col("_language.byte_bits").alias("byte_bits")))


def held_out() -> Column:
    """A quarter of the documents, by checksum of their id, never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def known_language_filter(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is clearly in one of the languages labelled there.

    The score only compares those languages with each other.  A text in none of them
    shows by its code length, far above the median of the best language's own texts.
    """
    trees = train(docs)
    if trees is None:
        return docs.limit(0)
    own = predict(labelled(docs).select("lang", "text"), trees)
    # Rounded, so that the median has few different values to count.
    usual = own.where("lang = lang_pred").groupBy("lang").agg(
        F.median(F.round("byte_bits", 3)).alias("bits")).collect()
    # A language none of whose texts is taken for its own sets no limit.
    most = F.create_map(F.lit(UNKNOWN), F.lit(0.0),
                        *[F.lit(x) for r in usual for x in (r.lang, FOREIGN * r.bits)])
    named = predict(docs.select(F.struct("*").alias("row"), "text"), trees)
    return named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)
                       & (F.col("byte_bits") <= F.coalesce(most[F.col("lang_pred")], F.lit(float("inf"))))
                       ).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; trained on those not held out."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    trees = train(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text", held_out().alias("held_out")), trees).drop(
        "text", "byte_bits")
