"""From raw documents to packed training sequences, in five steps.

Each step takes ``(spark, docs, data_dir)`` and works on all rows that the one
before it kept.  All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starboard.llm.language_id import known_language_filter
from starboard.llm.packing import pack_documents
from starboard.llm.quality_rules import quality_filter
from starboard.llm.repeated_bytes import without_repeated_bytes
from starboard.llm.similar_texts import first_of_each_class
from starboard.llm.tables import read_documents, written
from starboard.llm.tokenizers import read_ranks


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules together find bad."""
    return quality_filter(spark, docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones are in."""
    return known_language_filter(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are copies or near copies of each other, keep the first."""
    return first_of_each_class(spark, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that other documents have as well out of the texts."""
    return without_repeated_bytes(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences of equal length."""
    return pack_documents(spark, docs, read_ranks("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("similar texts", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the ``documents`` table of ``data_dir``, each stored before the next."""
    docs = read_documents(spark, data_dir)
    for number, (_, step) in enumerate(STAGES):
        docs = written(spark, step(spark, docs, data_dir), f"pipeline-{uuid4().hex}/{number}")
    return docs
