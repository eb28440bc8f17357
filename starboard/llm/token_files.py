"""Document lengths from flat token files.

Such a file holds nothing but token ids of a fixed width, one document after
another, each closed by a separator id; there is no index.  Files are read in
blocks, in parallel, and every block reports where it has separators.  A running
total over the blocks' short summaries then tells each block how many documents
came before it and where the one open at its start began, so documents that
span blocks are measured without reading anything twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.llm.tables import written

BLOCK_TOKENS = 8_000_000


def find_separators(blocks: DataFrame, separator: int, dtype: str) -> DataFrame:
    """Add ``ends``, the places of separators in the file, to ``path``, ``block``, ``first``, ``n``.

    ``last`` marks a file's last block; if tokens follow its last separator, its
    end counts as one.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = np.dtype(dtype).itemsize
        for frame in frames:
            for row in frame.itertuples(index=False):
                store, path = fs.FileSystem.from_uri(row.path.replace("file:/", "file:///", 1)
                                                     if not row.path.startswith("file://") else row.path)
                with store.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(row.n * width, row.first * width), dtype=dtype)
                ends = np.flatnonzero(tokens == separator) + row.first
                if row.last and len(tokens) and tokens[-1] != separator:
                    ends = np.append(ends, row.first + len(tokens))
                yield pd.DataFrame({"path": [row.path], "block": [row.block], "ends": [ends]})

    return blocks.mapInPandas(scan, "path string, block long, ends array<long>")


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens of every document in the ``.bin`` files of ``folder``, separators left out.

    Returns ``path``, ``number`` (from 0 within the file), ``start`` and
    ``n_tokens``.  Two separators in a row enclose an empty document; an empty
    file has none.  A last document may lack its separator.
    """
    width = np.dtype(dtype).itemsize
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder)
             .select("path", F.expr(f"length DIV {width}").alias("tokens")).where("tokens > 0"))
    blocks = files.select("path", "tokens", F.explode(F.expr(
        f"sequence(0L, (tokens - 1) DIV {block_tokens})")).alias("block"))
    first = F.col("block") * block_tokens
    blocks = blocks.select("path", "block", first.alias("first"),
                           F.least(F.lit(block_tokens), F.col("tokens") - first).alias("n"),
                           (first + block_tokens >= F.col("tokens")).alias("last"))
    found = written(spark, find_separators(blocks.repartition("path", "block"), separator, dtype),
                    "separators")
    earlier = (Window.partitionBy("path").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = found.select("path", "block", F.size("ends").alias("n"),
                           F.try_element_at("ends", F.lit(-1)).alias("end")).select(
        "path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.last("end", ignorenulls=True).over(earlier), F.lit(-1)) + 1).alias("open"))
    documents = found.join(carried, ["path", "block"]).select(
        "path", "before", "open", "ends", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("open")).otherwise(
        F.try_element_at("ends", F.greatest("k", F.lit(1))) + 1)
    return documents.select("path", (F.col("before") + F.col("k")).alias("number"),
                            start.alias("start"), (F.col("end") - start).alias("n_tokens"))
