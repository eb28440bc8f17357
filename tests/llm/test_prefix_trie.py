"""The conversation trie against one built turn by turn, on made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

from starboard.llm.prefix_trie import numbered_turns, prefix_trie


def trie_by_hand(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[child] for child in children[node]]
        totals[node] = (sum(x[0] for x in below) or 1, (len(members[node]) - 1) * words + sum(x[1] for x in below))
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
             *totals[node], hashlib.sha256(",".join(
                 str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest())
            for node, ids in members.items()}


def test_trie_equals_one_built_turn_by_turn(spark):
    draw = random.Random(9)
    said = [("user", "hello there"), ("user", "hello"), ("assistant", ""), ("assistant", "yes  it\tis"), ("", "user")]
    talks = {k: [draw.choice(said[:2] if draw.random() < .8 else said) for _ in range(draw.randint(0, 9))]
             for k in range(2, 90)}
    talks |= {100: [said[0]] * 37, 101: [said[0]] * 37, 102: [said[0]] * 36 + [said[1]]}
    turns = [(k, n, *turn) for k, own in talks.items() for n, turn in enumerate(own, 1)]
    found = prefix_trie(spark, spark.createDataFrame([(k,) for k in talks], "conv_id long"),
                        spark.createDataFrame(turns, "conv_id long, place long, role string, text string"))
    rows = [tuple(r) for r in found.collect()]
    expected = trie_by_hand(talks)
    assert len(rows) == len(expected) and set(rows) == expected


def test_nothing_and_only_empty_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, place long, role string, text string")
    ids = spark.createDataFrame([(4,), (12,)], "conv_id long")
    assert prefix_trie(spark, ids.limit(0), turns).count() == 0
    digest = hashlib.sha256(b"4,12").hexdigest()
    assert [tuple(r) for r in prefix_trie(spark, ids, turns).collect()] == [(4, 0, None, 2, 0, 1, 0, digest)]


def test_turns_are_numbered_in_order(spark):
    rows = [(1, 5, "user", "c"), (1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "a"), (None, 1, "user", "x"),
            (2, 9, "user", "d"), (2, 9, "user", "d")]
    turns = numbered_turns(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, turns.collect())) == [
        (1, 1, "", ""), (1, 2, "user", "a"), (1, 3, "user", "b"), (1, 4, "user", "c"), (2, 1, "user", "d"), (2, 2, "user", "d")]
