"""Byte-level BPE encoding and decoding of whole corpora.

A corpus repeats its words, so each distinct word is encoded once for all texts:

1. every batch of texts lists its distinct words, and keeps for every text the
   places of its words in that list;
2. the lists are shuffled by a hash of the word, and each word is encoded once;
3. the ids return to their batch and are set in the place of the words.

Only distinct words travel, packed by the thousand, never single occurrences, so
a word that every text contains is no hot key.  A *word* here is a stretch of
text that starts at a space after a non-blank.  No pre-token crosses such a
point, so words can be encoded apart.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_documents
from starboard.llm.tokenizers import encoding, read_ranks

BATCH_CHARS = 16_000_000

# Marks a word without the leading space that all others have; never part of a valid text.
NO_SPACE = "\ud800"
# Between words; never part of UTF-8.
BETWEEN = b"\xff"

BLANK_BEFORE_SPACE = re.compile(r"\s ")
WORD_START = re.compile(r"(?<=\S) ")

BATCHES = ("batch string, bucket int, words binary, doc_ids array<long>, sizes array<int>, "
           "places binary, buckets binary")


class Numbering(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def split_words(text: str) -> list[str]:
    """The words of ``text`` without their leading space, or marked if they have none."""
    words = text.split(" ") if not BLANK_BEFORE_SPACE.search(text) else WORD_START.split(text)
    words[0] = NO_SPACE + words[0]
    return words


def squeeze(data: bytes) -> bytes:
    """``data`` compressed, after its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def pack(values: np.ndarray) -> bytes:
    """``values`` as compressed unsigned 32-bit integers: all low bytes first, all high ones last."""
    return squeeze(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(expand(data), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``values[start:start + size]``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def list_words(docs: DataFrame, buckets: int, batch_chars: int) -> DataFrame:
    """Split texts into words: a row per batch with its texts, and one per bucket of its words."""
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list]]:
        ids, texts, size = [], [], 0
        for frame in frames:
            for doc_id, text in zip(frame.doc_id.astype(object), frame.text):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(text or "")
                size += len(texts[-1])
                if size >= batch_chars:
                    yield ids, texts
                    ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, (ids, texts) in enumerate(batches(frames)):
            content = xxhash.xxh3_128()
            for text in texts:
                content.update(text.encode() + BETWEEN)
            batch = f"{TaskContext.get().partitionId()}-{number}-{content.hexdigest()}"
            numbers, places, sizes = Numbering(), [], []
            for text in texts:
                words = split_words(text)
                places.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                sizes.append(len(words))
            words = [word.encode("utf-8", "surrogatepass") for word in numbers]
            bucket = np.fromiter((zlib.crc32(word) % buckets for word in words), np.int32, len(words))
            rows = [(batch, None, None, ids, sizes, pack(np.concatenate(places)), pack(bucket))]
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for k in range(buckets):
                if cuts[k] < cuts[k + 1]:
                    own = squeeze(BETWEEN.join([words[w] for w in order[cuts[k]:cuts[k + 1]]]))
                    rows.append((batch, k, own, None, None, None, None))
            yield pd.DataFrame(rows, columns=["batch", "bucket", "words", "doc_ids", "sizes",
                                              "places", "buckets"])

    return docs.select("doc_id", "text").mapInPandas(split, BATCHES)


def encode_words(listed: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every distinct word of a bucket once; ids and their number per word, by batch."""
    shared = listed.sparkSession.sparkContext.broadcast(ranks)

    def encode(frame: pd.DataFrame) -> pd.DataFrame:
        ids_of = encoding(shared.value).encode_ordinary
        known: dict[bytes, list[int]] = {}
        rows = []
        for batch, bucket, words in zip(frame.batch, frame.bucket, frame.words):
            found = []
            for word in expand(words).split(BETWEEN):
                ids = known.get(word)
                if ids is None:
                    text = word.decode("utf-8", "surrogatepass")
                    text = text[1:] if text[:1] == NO_SPACE else " " + text
                    ids = known[word] = ids_of(text)
                found.append(ids)
            sizes = np.fromiter(map(len, found), np.uint32, len(found))
            flat = np.fromiter((x for ids in found for x in ids), np.uint32, int(sizes.sum()))
            rows.append((batch, bucket, pack(flat), pack(sizes)))
        return pd.DataFrame(rows, columns=["batch", "bucket", "ids", "sizes"])

    return (listed.where(F.col("bucket").isNotNull()).select("batch", "bucket", "words")
            .groupBy("bucket").applyInPandas(
                encode, "batch string, bucket int, ids binary, sizes binary"))


class TokenTable:
    """The bytes of every token, to decode ids with."""

    def __init__(self, ranks: dict[bytes, int]):
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        table = [b""] * len(self.sizes)
        for token, rank in ranks.items():
            self.sizes[rank], table[rank] = len(token), token
        self.data = np.frombuffer(b"".join(table), dtype=np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: bytes) -> bytes:
        found = np.frombuffer(ids, dtype="<u4")
        return gather(self.data, self.starts[found], self.sizes[found]).tobytes()


def set_ids(listed: DataFrame, encoded: DataFrame, ranks: dict[bytes, int] | None) -> DataFrame:
    """Put the words' ids in their places: ``doc_id``, ``n_tokens`` and ``ids`` per text.

    With ``ranks``, ``decoded`` has the bytes that the ids stand for.
    """
    shared = listed.sparkSession.sparkContext.broadcast(ranks) if ranks else None

    def join(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        if texts.empty or words.empty:
            raise RuntimeError("the texts came in another order when read again; store them first")
        words = words.sort_values("bucket")
        ids = np.concatenate([unpack(x) for x in words.ids])
        in_order = np.concatenate([unpack(x) for x in words.sizes]).astype(np.int64)
        text = texts.iloc[0]
        order = np.argsort(unpack(text.buckets), kind="stable")
        sizes, starts = np.empty_like(in_order), np.empty_like(in_order)
        sizes[order], starts[order] = in_order, np.cumsum(in_order) - in_order
        places, done, rows = unpack(text.places), 0, []
        for doc_id, n in zip(text.doc_ids, text.sizes):
            own = places[done:done + n]
            found = gather(ids, starts[own], sizes[own])
            rows.append((doc_id, len(found), found.tobytes()))
            done += n
        result = pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids"])
        if shared:
            result["decoded"] = list(map(TokenTable(shared.value).decode, result.ids))
        return result.astype({"doc_id": "Int64"})

    texts = listed.where(F.col("bucket").isNull()).select(
        "batch", "doc_ids", "sizes", "places", "buckets")
    return texts.groupBy("batch").cogroup(encoded.groupBy("batch")).applyInPandas(
        join, "doc_id long, n_tokens long, ids binary" + (", decoded binary" if ranks else ""))


def encode_texts(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int],
                 decoded: bool = False, buckets: int | None = None,
                 batch_chars: int = BATCH_CHARS) -> DataFrame:
    """Encode the texts of ``docs`` (``doc_id``, ``text``) without special tokens.

    One row per input row, repeated and null ids included: ``ids`` holds the
    token ids as little-endian unsigned 32-bit integers.  A null text is empty.
    With ``decoded``, the ids are decoded at once, as ``decode_ids`` would.

    The texts are split twice, for their words and for the words' places, which
    costs less than storing the places in between.  ``docs`` must therefore give its
    rows in the same order each time, as a stored table does; if not, this fails.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = list_words(docs, buckets, batch_chars)
    return set_ids(listed, encode_words(listed, ranks), ranks if decoded else None)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, from the table of token bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = TokenTable(shared.value)
        for column in columns:
            yield column.map(table.decode)

    return encoded.withColumn("decoded", decode("ids"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them, per document."""
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    return encode_texts(spark, read_documents(spark, data_dir), ranks, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
