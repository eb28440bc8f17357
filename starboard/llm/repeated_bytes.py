"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts somewhere
else, be it in the same text.  The search sorts suffixes by induction:

1. *Sample.*  Of each string, one place inside is chosen by its content alone: the
   start of the shorter string with the least hash.  Equal strings therefore choose
   the same place, some hundred bytes apart on average, and only texts around
   places that occur twice are looked at further.  Equal surroundings are counted
   before they are shuffled, and one of them stands for all.
2. *Sort.*  Spark's external sort, which spills sorted runs to disk and merges them
   with a priority queue, orders the suffixes that start at the sampled places.
   Their common prefixes with their neighbours are noted.
3. *Induce.*  The suffixes one byte further left are in order once these are dealt
   out, stably, by that byte, and a common prefix grows by one or ends.  Repeated
   step by step this reaches every string around a sampled place, and a common
   prefix of ``LENGTH`` bytes tells that it is repeated.

A task holds the suffixes that share one sampled string.  Where those are too many,
their strings are counted by digest instead, which any number of tasks can share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.llm.tables import read_documents, written

LENGTH = 400
SAMPLED = 200
# Texts are searched in stretches of this many bytes; strings across the border are in the first.
STRETCH = 128 * 1024
# Suffixes sorted together at least, and at most before their strings are counted instead.
TOGETHER = 5_000
LARGE_GROUP = 100_000
# Byte strings that leave a task together.
STRINGS = 5_000

PLACE_BITS = np.uint64(24)
SPANS = "array<struct<start: int, end: int>>"


class RollingHash:
    """64-bit hashes of any stretch of a byte array, from running sums."""

    def __init__(self, size: int):
        random = np.random.default_rng(7)
        self.table = random.integers(0, 2 ** 64, 256, dtype=np.uint64)
        base = int(random.integers(2 ** 61, 2 ** 62)) * 2 + 1
        self.powers, self.inverse = (np.full(size + 1, x, dtype=np.uint64)
                                     for x in (base, pow(base, -1, 2 ** 64)))
        for factors in (self.powers, self.inverse):
            factors[0] = 1
            np.cumprod(factors, out=factors)

    def sums(self, data: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.table[data] * self.powers[:len(data)], out=total[1:])
        return total

    def of(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (sums[ends] - sums[starts]) * self.inverse[starts]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` values in a row."""
    count = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[size - 1:size - 1 + count])


def sample_places(data: np.ndarray, rolling: RollingHash, length: int, sampled: int) -> tuple:
    """Sampled places of ``data`` and, for each, the strings that chose it.

    Returns arrays ``start``, ``before``, ``size``, ``key`` and ``digest``: the strings
    cover ``size`` bytes from ``start``, the place is ``before`` bytes into them, ``key``
    hashes the sampled string and ``digest`` all that is covered.
    """
    sums = rolling.sums(data)
    starts = np.arange(len(data) - sampled + 1)
    hashes = rolling.of(sums, starts, starts + sampled)
    ranked = (hashes >> PLACE_BITS << PLACE_BITS) | starts.astype(np.uint64)
    chosen = least_in_windows(ranked, length - sampled + 1)
    place = (chosen & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    end = np.append(first[1:], len(place)) - 1 + length
    before = place[first] - first
    digest = rolling.of(sums, first, end) + before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (first, before, end - first, hashes[place[first]].view(np.int64), digest.view(np.int64))


def sample_texts(docs: DataFrame, length: int, sampled: int) -> DataFrame:
    """``sample_places`` of every text in ``docs`` (``text_id``, ``text``)."""
    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash(STRETCH + length)
        for frame in frames:
            parts = []
            for text_id, text in zip(frame.text_id, frame.text):
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                for low in range(0, len(data) - length + 1, STRETCH):
                    found = sample_places(data[low:low + STRETCH + length - 1], rolling, length, sampled)
                    parts.append((np.full(len(found[0]), text_id), found[0] + low, *found[1:]))
            if parts:
                yield pd.DataFrame(dict(zip(["text_id", "start", "before", "size", "key", "digest"],
                                            map(np.concatenate, zip(*parts)))))

    return docs.mapInPandas(
        sample, "text_id long, start int, before int, size int, key long, digest long")


def induce(texts: list[bytes], before: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` bytes in ``texts`` also occur in another of them.

    ``texts`` are sorted by what follows the sampled place, ``before[i]`` bytes into
    text ``i``.  ``result[i, k]`` is about the string that starts ``k`` bytes before it.
    """
    sizes = np.array([len(text) for text in texts])
    after, most = sizes - before, int(before.max())
    # One row per text, all with the sampled place in the same column.
    rows = np.zeros((len(texts), most + int(after.max())), dtype=np.uint8)
    for row, text, left in zip(rows, texts, before):
        row[most - left:most - left + len(text)] = np.frombuffer(text, dtype=np.uint8)
    right = rows[:, most:]
    common = np.zeros(len(texts) + 1, dtype=np.int64)
    differ = right[1:] != right[:-1]
    common[1:-1] = np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), right.shape[1]),
                              np.minimum(after[1:], after[:-1]))
    repeated = np.zeros((len(texts), most + 1), dtype=bool)
    order = np.arange(len(texts))
    for step in range(most + 1):
        # ``common[k]``: the prefix that the suffixes ranked ``k - 1`` and ``k`` share.
        longest = np.maximum(common[:-1], common[1:])
        repeated[order[longest >= length], step] = True
        keep = np.flatnonzero((before[order] > step)
                              & (longest + before[order] - step >= length))
        if not len(keep):
            break
        byte = rows[order[keep], most - step - 1]
        rank = np.argsort(byte, kind="stable")
        keep, byte = keep[rank], byte[rank]
        shared = np.zeros(len(keep) + 1, dtype=np.int64)
        same = np.flatnonzero(byte[1:] == byte[:-1])
        if len(same):
            pairs = np.stack([keep[same] + 1, keep[same + 1] + 1], axis=1).ravel()
            shared[same + 1] = np.minimum.reduceat(common, pairs)[::2] + 1
        order, common = order[keep], shared
    return repeated


def spans_of(repeated: np.ndarray, before: int, length: int) -> list[tuple[int, int]]:
    """The bytes that the repeated strings cover, counted from the text's start."""
    starts = before - np.flatnonzero(repeated)[::-1]
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, cut + 1)].tolist(),
                    (starts[np.append(cut, len(starts) - 1)] + length).tolist()))


def sort_surroundings(surroundings: DataFrame, length: int) -> DataFrame:
    """Find the repeated parts of different texts around equal sampled strings.

    Takes ``key``, ``digest``, ``before`` and ``data``; returns ``key``, ``digest``, ``spans``.
    """
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def batches() -> Iterator[list]:
            batch = []
            for frame in frames:
                for row in frame.itertuples(index=False):
                    if len(batch) >= TOGETHER and row.key != batch[-1].key:
                        yield batch
                        batch = []
                    batch.append(row)
            if batch:
                yield batch

        for batch in batches():
            before = np.array([row.before for row in batch])
            found = induce([row.data for row in batch], before, length)
            spans = [spans_of(*pair, length) for pair in zip(found, before)]
            yield pd.DataFrame({"key": [row.key for row in batch], "spans": spans,
                                "digest": [row.digest for row in batch]})

    rows = (surroundings.withColumn("suffix", F.expr("substring(data, before + 1)"))
            .repartition("key").sortWithinPartitions("key", "suffix"))
    return rows.select("key", "digest", "before", "data").mapInPandas(
        search, f"key long, digest long, spans {SPANS}").where("size(spans) > 0")


def count_strings(surroundings: DataFrame, length: int) -> DataFrame:
    """As ``sort_surroundings``, for sampled strings with very many different surroundings."""
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash(2 * length)
        for frame in frames:
            for row in frame.itertuples(index=False):
                starts = np.arange(len(row.data) - length + 1)
                sums = rolling.sums(np.frombuffer(row.data, dtype=np.uint8))
                yield pd.DataFrame({"key": row.key, "digest": row.digest, "start": starts,
                                    "place": row.before - starts,
                                    "string": rolling.of(sums, starts, starts + length).view(np.int64)})

    strings = surroundings.select("key", "digest", "before", "data").mapInPandas(
        split, "key long, digest long, start int, place int, string long")
    same = ["key", "place", "string"]
    often = strings.groupBy(*same).count().where("count > 1").drop("count")
    span = F.struct("start", (F.col("start") + length).alias("end"))
    return strings.join(often, same).groupBy("key", "digest").agg(F.collect_list(span).alias("spans"))


def surrounding_bytes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Cut the bytes that ``wanted`` (``text_id``, ``start``, ``size``, ...) names out of the texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, parts = batch.columns
            owners, parts = pc.list_parent_indices(parts).to_pylist(), pc.list_flatten(parts)
            for low in range(0, len(parts), STRINGS):
                key, digest, before, start, size = parts.slice(low, STRINGS).flatten()
                data = [texts[owner].as_buffer().slice(*place).to_pybytes() for owner, *place in
                        zip(owners[low:low + STRINGS], start.to_pylist(), size.to_pylist())]
                yield pa.RecordBatch.from_arrays([key, digest, before, pa.array(data, pa.binary())],
                                                 ["key", "digest", "before", "data"])

    parts = wanted.groupBy("text_id").agg(F.collect_list(
        F.struct("key", "digest", "before", "start", "size")).alias("parts"))
    return docs.dropDuplicates(["text_id"]).join(parts, "text_id").select("text", "parts").mapInArrow(
        cut, "key long, digest long, before int, data binary")


def merge_spans(spans: np.ndarray | None) -> list[list[int]]:
    """``spans`` (``start``, ``end``) in order, those that touch made one."""
    merged = []
    for start, end in sorted((x["start"], x["end"]) for x in spans) if spans is not None else ():
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def pieces_between(text: str, spans: np.ndarray | None) -> list[bytes]:
    """The bytes of ``text`` before, between and after ``spans``."""
    data, merged = text.encode(), merge_spans(spans)
    return [data[start:end] for start, end in zip([0, *(end for _, end in merged)],
                                                  [*(start for start, _ in merged), len(data)])]


@F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def merged_spans(spans: pd.Series) -> pd.Series:
    return spans.map(merge_spans)


@F.pandas_udf(T.BinaryType())
def kept_bytes(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([b"".join(pieces_between(*pair)) for pair in zip(texts, spans)], dtype=object)


@F.pandas_udf(T.StringType())
def kept_text(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """As ``kept_bytes``, without characters of which only some bytes remain."""
    return pd.Series(["".join(x.decode("utf-8", "ignore") for x in pieces_between(*pair))
                      for pair in zip(texts, spans)], dtype=object)


def find_repeated_bytes(spark: SparkSession, docs: DataFrame, length: int = LENGTH,
                        sampled: int = SAMPLED, large_group: int = LARGE_GROUP) -> DataFrame:
    """Each row of ``docs`` as ``row``, its ``text`` (empty for null) and the repeated ``spans`` in it.

    The spans (``start``, ``end``) may overlap; null stands for none.
    """
    text = F.coalesce("row.text", F.lit("")).alias("text")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("text_id"))
    texts = rows.select("text_id", text)
    places = written(spark, sample_texts(texts, length, sampled), "sampled_places")
    counts = places.groupBy("key", "digest").agg(
        F.count("*").alias("n"), F.min("text_id").alias("text_id"),
        *[F.min_by(name, "text_id").alias(name) for name in ("start", "before", "size")])
    keys = counts.groupBy("key").agg(F.count("*").alias("different"), F.sum("n").alias("places"))
    shared = written(spark, counts.join(keys.where("places > 1"), "key"), "shared_places")
    around = written(spark, surrounding_bytes(texts, shared.where("different > 1")), "surroundings")
    large = shared.where(F.col("different") > large_group).select("key").distinct()
    parts = sort_surroundings(around.join(large, "key", "left_anti"), length)
    if not large.isEmpty():
        parts = parts.unionByName(count_strings(around.join(large, "key", "left_semi"), length))
    whole = shared.where("n > 1").select("key", "digest", F.array(
        F.struct(F.lit(0).alias("start"), F.col("size").alias("end"))).alias("spans"))
    found = (places.join(whole.unionByName(parts), ["key", "digest"])
             .select("text_id", "start", F.explode("spans").alias("span"))
             .select("text_id", (F.col("start") + F.col("span.start")).alias("start"),
                     (F.col("start") + F.col("span.end")).alias("end")))
    spans = found.groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return rows.join(spans, "text_id", "left").select("row", text, "spans")


def fields(docs: DataFrame, **new: Column) -> list[Column]:
    """The columns of ``docs`` out of ``row``, those named in ``new`` replaced."""
    return [new.get(name, F.col("row")[name]).alias(name) for name in docs.columns]


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, length: int = LENGTH,
                          sampled: int = SAMPLED, large_group: int = LARGE_GROUP) -> DataFrame:
    """Add ``cut`` to the rows of ``docs``: ``kept`` (bytes), ``text`` and ``spans`` (start, end).

    Repeated rows are repeated text, so both lose what they share.  A null text
    is an empty one.  Strings are judged on the input, not on what is left.  A
    column ``cut`` that is there already is replaced.
    """
    found = find_repeated_bytes(spark, docs, length, sampled, large_group)
    return found.select(*fields(docs.drop("cut")), F.struct(
        kept_bytes("text", "spans").alias("kept"), kept_text("text", "spans").alias("text"),
        merged_spans("spans").alias("spans")).alias("cut"))


def without_repeated_bytes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their texts cut; ``n_chars``, if there, is counted anew."""
    found = find_repeated_bytes(spark, docs).select("row", kept_text("text", "spans").alias("left"))
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("left")),
           "n_chars": F.length("left").cast("long")}
    return found.select(*fields(docs, **new))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated text, and a digest of the rest."""
    cut = remove_repeated_bytes(spark, read_documents(spark, data_dir).select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("cut.kept")).alias("n_removed"),
        F.size("cut.spans").cast("long").alias("n_spans"), F.sha2("cut.kept", 256).alias("kept_sha256"))
