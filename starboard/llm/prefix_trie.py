"""The trie of conversations that begin alike.

A node stands for all conversations whose first turns are the same.  Telling prefixes
apart turn by turn would take as many steps as the longest conversation has turns, so
sequences are cut at half their depth: the upper trie and the forests below the cut are
built at the same time, each in the same way, and a forest is then joined to the name of the
prefix that it hangs from.  The steps are as many as the depth can be halved.  Totals
go the other way: halves are summed from the last turn up, and each cut hands
the total below it to all turns above.

Names are 256-bit digests; conversations are never gathered, so one that has most of the
turns, or a first turn that most of them share, is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import written
from starboard.operators.order import with_place
from starboard.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"

JOINED_NAMES = "unhex(sha2(concat(before, value), 256))"
ADDED_TOTALS = "struct(before.leaves + value.leaves AS leaves, before.saved + value.saved AS saved)"


def running(spark: SparkSession, rows: DataFrame, joined: str, name: str) -> DataFrame:
    """Replace each ``value`` by that of all places up to its own, in every conversation.

    ``rows`` has ``conv_id``, ``place`` (from 0, without gaps) and ``value``; ``joined`` is the SQL
    for the value of two neighbouring stretches, ``before`` and ``value``.  Stretches
    of 1, 2, 4, ... places are finished together; the second half of each pair
    takes on the last value of the first.
    """
    columns = rows.columns
    rows = written(spark, rows, name)
    deepest = rows.agg(F.max("place")).first()[0] or 0
    half = 1
    while half <= deepest:
        pair, within = F.floor(F.col("place") / (2 * half)), F.col("place") % (2 * half)
        cuts = rows.where(within == half - 1).select("conv_id", pair.alias("pair"), F.col("value").alias("before"))
        value = F.when(within >= half, F.expr(joined)).otherwise(F.col("value"))
        rows = written(spark, rows.withColumn("pair", pair).join(cuts, ["conv_id", "pair"], "left").select(
            *[value.alias(c) if c == "value" else c for c in columns]), name)
        half *= 2
    return rows


def numbered_turns(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns of each conversation, numbered from 1.

    They are ordered by ``turn`` (null first), then role and text.  A null role or text is
    empty; rows without ``conv_id`` belong to no conversation and are left out.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col(c) for c in ("conv_id", "turn", "role", "text")]
    placed = with_place(spark, turns, order, f"{work_dir(spark)}/starboard-llm/sorted_turns")
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"))
    return placed.join(first, "conv_id").select(
        "conv_id", (F.col("place") - F.col("first") + 1).alias("place"), "role", "text")


def end_digests(ends: DataFrame) -> DataFrame:
    """``name, ends_sha256``: the digest of the ids of each node's conversations, in order.

    A digest of a list cannot be split, so a node's ids pass through one task, but one by one.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, state = None, None
        for frame in frames:
            done = []
            for own, conv_id in zip(frame["name"], frame["conv_id"]):
                if own == name:
                    state.update(f",{conv_id}".encode())
                    continue
                if state:
                    done.append((name, state.hexdigest()))
                name, state = own, hashlib.sha256(str(conv_id).encode())
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if state:
            yield pd.DataFrame([(name, state.hexdigest())], columns=["name", "ends_sha256"])

    return (ends.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
            .mapInPandas(digest, "name binary, ends_sha256 string"))


def prefix_trie(spark: SparkSession, conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conversations`` has each ``conv_id`` once; ``turns`` has ``conv_id``, ``place`` (from 1, without
    gaps), ``role`` and ``text``, none null.  Returns ``conv_id``, the smallest conversation that
    begins so, ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    from here down), ``saved_tokens`` (words that need not be processed again when
    each prefix is computed once, from here down) and ``ends_sha256``, a digest of the ids of
    the conversations that end here.  Without conversations there is no row.
    """
    said = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    steps = turns.select("conv_id", "place", F.unhex(F.sha2(said, 256)).alias("value"),
                         F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    roots = conversations.select("conv_id", F.lit(0).cast("long").alias("place"),
                                 F.unhex(F.sha2(F.lit(""), 256)).alias("value"),
                                 F.lit(0).cast("long").alias("words"))
    rows = running(spark, roots.unionByName(steps), JOINED_NAMES, "trie_names").withColumnRenamed("value", "name")

    nodes = rows.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.first("place").alias("place"),
        F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"))
    above = rows.select("conv_id", (F.col("place") + 1).alias("place"), F.col("name").alias("parent"))
    nodes = written(spark, nodes.join(above, ["conv_id", "place"], "left"), "trie_nodes")
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(spark, nodes.join(children, "name", "left").fillna(0, ["n_children"]), "trie_nodes")

    # Each node is counted by the conversation that names it; all that pass through a
    # node of the trie also pass through its ancestors.
    last = rows.groupBy("conv_id").agg(F.max("place").alias("last"))
    own = nodes.select("conv_id", "place", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    counted = rows.select("conv_id", "place", "name").join(own, ["conv_id", "place"], "left").join(last, "conv_id")
    upward = counted.select(
        "conv_id", (F.col("last") - F.col("place")).alias("place"), "name",
        F.struct(F.coalesce("leaves", F.lit(0)).alias("leaves"),
                 F.coalesce("saved", F.lit(0)).alias("saved")).alias("value"))
    totals = running(spark, upward, ADDED_TOTALS, "trie_totals").groupBy("name").agg(
        F.sum("value.leaves").alias("n_leaves"), F.sum("value.saved").alias("saved_tokens"))
    ends = end_digests(counted.where("place = last"))

    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "name").join(ends, "name", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("place").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
