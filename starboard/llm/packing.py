"""Packing tokenised documents into fixed-length training sequences.

Best-fit decreasing places each piece, longest first, into the open sequence
with the least room that still holds it.  Only a piece's length matters for
that, and lengths are bounded by the sequence length, so the placement is
decided on the count of pieces of each length: a segment tree over the
remaining room finds the tightest open sequence, and all equal cases move in one
step.  The result is exactly that of placing the pieces one by one, yet what
the driver handles is bounded by the sequence length, not by the data.
Executors then number the pieces of each length and look their place up.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.llm.tables import read_documents, written
from starboard.llm.tokenizers import END_OF_TEXT, encoding, read_ranks

SEQUENCE_TOKENS = 1024
# Ends each document where pieces are compared by checksum.
CHECKSUM_END = 2
PIECES = "doc_id long, piece int, start long, length long, ids binary"
PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                          ("length", pa.int64()), ("ids", pa.binary())])
# About as many pieces are numbered together.
BUCKET_PIECES = 20_000


class RoomTree:
    """How many open sequences have each amount of room, as a segment tree."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)

    def add(self, room: int, count: int) -> None:
        node = self.size + room
        while node:
            self.counts[node] += count
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that some open sequence has."""
        node = self.size + length
        if self.counts[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.counts[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.counts[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length by best-fit decreasing.

    Returns runs ``(length, first, n, sequence, offset)``: the pieces of that
    length numbered ``first`` to ``first + n - 1`` go, one each, to ``n``
    consecutive sequences from ``sequence`` on, at ``offset``.
    """
    tree, runs, opened = RoomTree(capacity), [], 0
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, number)

    def leave(room: int, sequence: int, n: int) -> None:
        if room and n:
            rooms[room].append((sequence, n))
            tree.add(room, n)

    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                each = capacity // length
                full, rest = divmod(left, each)
                for k in range(each):
                    if full:
                        runs.append((length, placed, full, opened, k * length))
                        placed += full
                leave(capacity - each * length, opened, full)
                opened += full
                for k in range(rest):
                    runs.append((length, placed, 1, opened, k * length))
                    placed += 1
                leave(capacity - rest * length, opened, min(rest, 1))
                opened += min(rest, 1)
                break
            sequence, n = rooms[room].pop()
            tree.add(room, -n)
            # A sequence that takes a piece is now the tightest, so it is filled up first.
            each = room // length
            full, rest = divmod(min(left, n * each), each)
            for k in range(each):
                if full:
                    runs.append((length, placed, full, sequence, capacity - room + k * length))
                    placed += full
            leave(room - each * length, sequence, full)
            for k in range(rest):
                runs.append((length, placed, 1, sequence + full, capacity - room + k * length))
                placed += 1
            leave(room - rest * length, sequence + full, min(rest, 1))
            used = full + min(rest, 1)
            leave(room, sequence + used, n - used)
            left -= full * each + rest
    return runs


def id_type(ranks: dict[bytes, int], end_id: int) -> str:
    """How token ids are stored, lowest byte first: two bytes each if all of them fit, else four."""
    return "<u2" if max(end_id, *ranks.values()) < 2 ** 16 else "<u4"


def cut_documents(docs: DataFrame, ranks: dict[bytes, int], end_id: int = END_OF_TEXT,
                  capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode each text, append ``end_id`` and cut what exceeds ``capacity``.

    ``ids`` has a piece's token ids, stored as :func:`id_type` says.
    Only the first piece of a long document may be shorter than ``capacity``.
    A null text is an empty one: a single piece holding ``end_id``.  A null ``doc_id``
    stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    stored = id_type(ranks, end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(shared.value).encode_to_numpy
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns):
                ids = np.append(encode(text.as_py() or ""), end_id).astype(stored)
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id.as_py(), piece, start, end - start, ids[start:end].tobytes()))
                    start = end
            columns = zip(*rows) if rows else [[]] * len(PIECES_ARROW)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, PIECES_ARROW.types)], schema=PIECES_ARROW)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_pieces(spark: SparkSession, pieces: DataFrame,
                capacity: int = SEQUENCE_TOKENS, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    ``pieces`` should be stored, since it is read more than once.  Pieces of one length are
    numbered within hash buckets of about ``bucket_pieces``, so a length that a third of all
    pieces share is spread over many tasks.  Repeated rows are packed as often as they occur.
    """
    buckets = max(1, math.ceil(pieces.count() / bucket_pieces))
    names = pieces.columns
    pieces = pieces.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    sizes = written(spark, pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")),
                    "piece_counts")
    totals = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_packing(totals, capacity)), dtype=np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, first, _, sequence, offset = shared.value.T
        run = np.searchsorted((lengths << 48) + first, (length.values << 48) + number.values,
                              side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + number.values - first[run],
                             "offset": offset[run]})

    earlier = Window.partitionBy("length").orderBy("bucket")
    sizes = sizes.select("length", "bucket", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("number", F.row_number().over(within) - F.lit(1))
              .join(sizes, ["length", "bucket"])
              .withColumn("place", place("length", F.col("before") + F.col("number"))))
    return ranked.select(*names, "place.sequence_id", "place.offset")


def pack_documents(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int],
                   end_id: int = END_OF_TEXT) -> DataFrame:
    """Cut and pack the texts of ``docs``: one row per piece with its token ids and place.

    A training sequence is the ``ids`` of its ``sequence_id``, in order of ``offset``.
    """
    return pack_pieces(spark, written(spark, cut_documents(docs, ranks, end_id), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 1024 tokens, with checksums of their ids."""
    ranks = read_ranks("byte_bpe_50k.tiktoken")
    stored = id_type(ranks, CHECKSUM_END)

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        """Of ids of four bytes each, however they are stored."""
        return ids.map(lambda x: zlib.crc32(np.frombuffer(x, dtype=stored).astype("<u4").tobytes()))

    packed = pack_documents(spark, read_documents(spark, data_dir), ranks, CHECKSUM_END)
    return packed.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
