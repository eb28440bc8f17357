"""Join of texts whose sets of five-word n-grams overlap by four fifths or more.

1. Texts with equal n-gram sets form a class, and one text stands for it.
2. MinHash values, cut into bands, bring similar texts together: two texts meet
   if a whole band agrees.  The number of bands and of rows in each follow from
   the recall wanted at the threshold.
3. Texts that meet are compared on their full n-gram sets.

Groups of texts that meet can be large, where thousands of near copies exist.
They are compared in blocks of limited size, each block against each, with
matrix products; a pair that meets in several bands counts in the first.  Only
totals per text leave a block, never its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.components import connected_components
from starboard.llm.tables import read_documents, written

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
BLOCK = 1000

MIX = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, most_values: int = 100) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``similarity`` with probability ``recall``.

    More rows bring fewer chance meetings, so it takes as many as ``most_values``
    MinHash values allow.
    """
    best = (1, 1)
    for rows in range(1, most_values + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows > most_values:
            break
        best = (bands, rows)
    return best


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a limited number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def word_ngrams(text: str, hashes: WordHashes, words: int = WORDS) -> np.ndarray:
    """The set of hashed n-grams of ``text``, sorted; a shorter text is one n-gram."""
    found = text.split()
    values = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    if not len(values):
        return values
    size = min(words, len(values))
    grams = np.zeros(len(values) - size + 1, dtype=np.uint64)
    for k in range(size):
        grams = mix(grams + values[k:k + len(grams)])
    return np.unique(grams)


def sign_texts(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id``, a digest of the text's n-gram set, and one hash per band of its MinHash values."""
    factors = np.random.default_rng(1).integers(1, 2 ** 63, bands * rows, dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            digests, keys = [], []
            for text in frame.text:
                grams = word_ngrams(text, hashes)
                if not len(grams):
                    digests.append(None)
                    keys.append(None)
                    continue
                least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
                for low in range(0, len(grams), 2000):
                    part = grams[low:low + 2000, None] * factors
                    np.minimum(least, part.min(axis=0), out=least)
                band = np.zeros(bands, dtype=np.uint64)
                for column in least.reshape(bands, rows).T:
                    band = mix(band + column)
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                keys.append(band.view(np.int64))
            yield pd.DataFrame({"doc_id": frame.doc_id, "digest": digests, "bands": keys})

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, digest binary, bands array<long>")


def shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = counts[column] > 1
    owner, column = owner[often], (np.cumsum(counts > 1) - 1)[column[often]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int((counts > 1).sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    return shared


def compare_block(ids: np.ndarray, copies: np.ndarray, half: np.ndarray, meets: np.ndarray,
                  band: int, across: bool, sets: list[np.ndarray],
                  similarity: float) -> Iterator[tuple]:
    """Rows ``(node, n_links, root)`` for the texts of a block that have a similar one there.

    ``meets[i]`` has the groups of text ``i`` by band, 0 for none.  With ``across``,
    only pairs from different halves count.
    """
    sizes = np.array([len(x) for x in sets])
    shared = shared_grams(sets)
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
    np.fill_diagonal(linked, False)
    if across:
        linked &= half[:, None] != half
    for earlier in range(band):
        groups = meets[:, earlier]
        linked &= (groups[:, None] != groups) | (groups == 0)
    links = linked @ copies
    roots = np.where(links > 0, ids, np.iinfo(np.int64).max)
    while True:
        lower = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(axis=1))
        if (lower == roots).all():
            break
        roots = lower
    for k in np.flatnonzero(links):
        yield int(ids[k]), int(links[k]), int(roots[k])


def compare_groups(members: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts of each block of ``members``, a partition's blocks one after another."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        rows = (row for frame in frames for row in frame.itertuples(index=False))
        for _, block in groupby(rows, key=lambda row: (row.band, row.key, row.low, row.high)):
            # Rows that share an id count once.
            block = list({row.node: row for row in block}.values())
            found = compare_block(
                np.array([row.node for row in block]), np.array([row.copies for row in block]),
                np.array([row.half for row in block]), np.array([row.meets for row in block]),
                block[0].band, block[0].low != block[0].high,
                [word_ngrams(row.text, hashes) for row in block], similarity)
            yield pd.DataFrame(found, columns=["node", "n_links", "root"])

    keys = ["band", "key", "low", "high"]
    return (members.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(compare, "node long, n_links long, root long"))


def similar_texts(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY,
                  recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """Join ``docs`` (``doc_id``, ``text``) with itself on n-gram similarity.

    One row per input row: ``doc_id``; ``class_id``, the smallest id among the
    texts it is linked to, directly or through others, and its own; and ``n_links``,
    the number of other rows at least that similar.  Words are split at blanks
    and compared as they are.  A text without words, or a row without id, has no
    links.
    """
    bands, rows = choose_bands(similarity, recall)
    filled = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = written(spark, sign_texts(filled, bands, rows), "signatures")
    classes = written(spark, signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"),
        F.first("bands").alias("bands")), "text_classes")

    keys = classes.select("node", "copies", F.posexplode("bands").alias("band", "key"))
    groups = keys.groupBy("band", "key").agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("node") % 2 ** 40).alias("content"))
    # A band in which the same texts meet as in an earlier one adds nothing.
    groups = groups.where("size > 1").groupBy("size", "content").agg(
        F.min(F.struct("band", "key")).alias("group")).select("group.*", "size")
    meetings = keys.join(groups, ["band", "key"]).groupBy("node", "copies").agg(
        F.collect_list(F.struct("band", "key", "size")).alias("groups"))
    by_band = F.map_from_entries(F.transform("groups", lambda g: F.struct(g.band, g.key)))
    members = (filled.withColumnRenamed("doc_id", "node").join(meetings, "node")
               .withColumn("by_band", by_band)
               .withColumn("meets", F.expr(f"transform(sequence(0, {bands - 1}), "
                                           "band -> coalesce(by_band[band], 0))"))
               .select("node", "copies", "text", "meets", F.explode("groups").alias("group"))
               .select("node", "copies", "text", "meets", "group.*"))
    blocks = F.ceil(F.col("size") / block)
    members = (members.withColumn("half", F.pmod(F.xxhash64("node"), blocks))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
               .withColumn("low", F.least("half", "other"))
               .withColumn("high", F.greatest("half", "other")).drop("other", "size"))
    found = written(spark, compare_groups(members, similarity), "similar")

    links = found.groupBy("node").agg(F.sum("n_links").alias("linked"))
    roots = connected_components(spark, found.select("node", "root"))
    classes = (classes.select("digest", "node", "copies").join(links, "node", "left")
               .join(roots, "node", "left"))
    joined = signed.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id", F.coalesce("root", "node", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    unnamed = docs.where("doc_id IS NULL").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return joined.unionByName(unnamed)


def first_of_each_class(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of similar texts: that with the smallest id.

    Rows are told apart by a number of their own, so repeated rows and rows without
    id are copies like any others, and different texts may share an id.  Rows
    without id come last; ties go by the text's hash.
    """
    numbered = written(spark, docs.select(
        F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    classes = similar_texts(spark, numbered.select(F.col("number").alias("doc_id"), "row.text"))
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id",
                     F.xxhash64("row.text").alias("hash"), "number")
    linked = written(spark, classes.where("n_links > 0").select(
        F.col("doc_id").alias("number"), "class_id").join(
        numbered.select("number", order.alias("order")), "number"), "linked_texts")
    first = linked.groupBy("class_id").agg(F.min("order").alias("first")).select("first.number")
    later = linked.select("number").join(first, "number", "left_anti")
    return numbered.join(later, "number", "left_anti").select("row.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_texts(spark, read_documents(spark, data_dir))
