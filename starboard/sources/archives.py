"""Delivered zip archives and extracted ``.dat`` files as DataFrames.

:func:`read_zip_lines` turns a folder of zip archives into the line table the
ingest jobs parse (``archive, member, line_no, received_at, line``), so the
same jobs run on the archives as delivered.  Spark's ``binaryFile`` source
lists and reads the archives, one row per archive; ``mapInArrow`` opens each
one on an executor and streams its members' lines out in bounded Arrow
batches.  Archives are spread over tasks like any file source, so many
archives decode in parallel; one archive is decoded by one task, as a zip
file cannot be split, and must fit in that task's memory (``binaryFile``
holds the whole file in one row).  :func:`unpacked` does the same for archives
that are rows of a table, and says what is wrong with those that are damaged.

:func:`read_rating_text` and :func:`read_catalogue_text` read extracted
``ratings.dat`` and ``movies.dat`` files with the text source, which splits
large files across tasks, and parse them with the archive-line parsers.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.operators.drops import (MOVIES_MEMBER, RATINGS_MEMBER, catalogue_fields,
                                       parse_rating_lines)

ARCHIVE_LINE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType(), False),
    T.StructField("member", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("line", T.StringType(), False),
])

# As above, with the member's full name, and with ``problem`` for a file that is not sound.
UNPACKED_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
    T.StructField("problem", T.StringType()),
])

_ARROW_SCHEMA = pa.schema([
    pa.field("archive", pa.string()),
    pa.field("member", pa.string()),
    pa.field("line_no", pa.int64()),
    pa.field("received_at", pa.timestamp("us", tz="UTC")),
    pa.field("line", pa.string()),
    pa.field("problem", pa.string()),
])

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

# Lines and bytes of text per Arrow batch handed back to Spark; bounds executor memory per task.
LINES_PER_BATCH = 65_536
BYTES_PER_BATCH = 1 << 24


def archive_problem(content: bytes) -> str | None:
    """Why ``content`` is not a complete zip archive of undamaged members, or None if it is.

    Every member is decompressed once and held against its checksum, a piece at a time.
    """
    if not content:
        return "empty"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            damaged = archive.testzip()
    except MemoryError:
        raise
    # Damaged bytes can make the reader fail in any way; none may stop the other archives.
    except Exception as error:
        return f"{type(error).__name__}: {error}"
    return f"damaged member: {damaged}" if damaged is not None else None


def _member_lines(archive: str, received_at, content: bytes, members: frozenset[str],
                  batch_rows: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the wanted members' lines, read through the decompressor."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            if info.is_dir() or posixpath.basename(info.filename) not in members:
                continue
            with zf.open(info) as fh:
                lines: list[str] = []
                first, size = 1, 0
                for line_no, raw in enumerate(fh, start=1):
                    lines.append(raw.removesuffix(b"\n").decode("utf-8", errors="replace"))
                    size += len(raw)
                    if len(lines) == batch_rows or size > BYTES_PER_BATCH:
                        yield _batch(archive, info.filename, first, received_at, lines)
                        first, size, lines = line_no + 1, 0, []
                if lines:
                    yield _batch(archive, info.filename, first, received_at, lines)


def _batch(archive: str, member: str | None, first: int | None, received_at,
           lines: list[str | None], problem: str | None = None) -> pa.RecordBatch:
    n = len(lines)
    numbers = [None] * n if first is None else range(first, first + n)
    return pa.RecordBatch.from_arrays([
        pa.array([archive] * n, pa.string()),
        pa.array([member] * n, pa.string()),
        pa.array(numbers, pa.int64()),
        pa.array([received_at] * n, pa.timestamp("us", tz="UTC")),
        pa.array(lines, pa.string()),
        pa.array([problem] * n, pa.string()),
    ], schema=_ARROW_SCHEMA)


def unpacked(files: DataFrame, members: Iterable[str] = (RATINGS_MEMBER, MOVIES_MEMBER),
             batch_rows: int = LINES_PER_BATCH) -> DataFrame:
    """The lines of the named members of every sound archive, and one row per other file.

    ``files`` has ``archive`` (a name), ``received_at`` and ``content`` (the file's
    bytes).  A member matches on its base name, wherever it sits inside the
    archive; ``member`` is its full name.  Lines lose their ``\\n`` only (a ``\\r``
    stays for the parsers to strip); bytes that are not UTF-8 become U+FFFD.  A
    file that is empty, cut short, damaged in any member or no zip archive gives a
    single row, with the reason in ``problem`` and no line.  A sound archive is
    decompressed twice, so that no line of it has to wait in memory for the checksums.
    """
    wanted = frozenset(members)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, received_at, content in zip(*batch.columns):
                name, received_at, content = name.as_py(), received_at.as_py(), content.as_py()
                problem = archive_problem(content)
                if problem:
                    yield _batch(name, None, None, received_at, [None], problem)
                else:
                    yield from _member_lines(name, received_at, content, wanted, batch_rows)

    return files.select("archive", "received_at", "content").mapInArrow(decode, UNPACKED_SCHEMA)


def archive_lines(files: DataFrame, members: Iterable[str] = (RATINGS_MEMBER, MOVIES_MEMBER),
                  batch_rows: int = LINES_PER_BATCH) -> DataFrame:
    """The line table of the archives in a ``binaryFile`` DataFrame, batch or streaming.

    ``received_at`` is the archive's modification time and ``member`` the member's base
    name.  Damaged files give no lines; see :func:`unpacked` for their reasons.
    """
    named = files.select(F.element_at(F.split("path", "/"), -1).alias("archive"),
                         F.col("modificationTime").alias("received_at"), "content")
    return unpacked(named, members, batch_rows).where("problem IS NULL").select(
        "archive", F.element_at(F.split("member", "/"), -1).alias("member"), "line_no",
        "received_at", "line")


def read_zip_lines(spark: SparkSession, path: str,
                   members: Iterable[str] = (RATINGS_MEMBER, MOVIES_MEMBER)) -> DataFrame:
    """Read every ``*.zip`` below ``path`` into the archive line table."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", "true").load(path))
    return archive_lines(files, members)


def stream_zip_lines(spark: SparkSession, path: str,
                     members: Iterable[str] = (RATINGS_MEMBER, MOVIES_MEMBER),
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The archive line table as a stream: each new zip in ``path`` is read once."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.zip"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return archive_lines(reader.load(path), members)


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of extracted ``ratings.dat`` text files.

    Columns: ``source`` (the file), ``line``, ``reason`` (null when the line
    parses, else the first failed check) and ``user_id, movie_id, rating,
    ts_epoch`` (null unless it parses).  Lines split on ``::`` or on tabs, as
    in delivered archives.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("source"),
                                         F.col("value").alias("line"))
    return parse_rating_lines(lines)


def read_catalogue_text(spark: SparkSession, path: str) -> DataFrame:
    """``source, line, movie_id, raw_title, genres`` of extracted ``movies.dat`` files.

    Only the first two ``::`` split, so surplus separators stay in the genres
    text; ``movie_id`` is null when the first field is not a decimal integer.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("source"),
                                         F.col("value").alias("line"))
    return lines.select("source", "line", *catalogue_fields(F.col("line")))
