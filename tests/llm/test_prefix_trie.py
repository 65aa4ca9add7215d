"""The prefix trie against one that is built node by node. All turns here are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from basketrank.llm import prefix_trie
from basketrank.llm.prefix_trie import conversation_paths, turn_texts


def by_hand(conversations):
    """{(smallest member, depth): (parent, members, children, leaves, saved words, digest of ends)}"""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out[min(convs), len(node)] = (min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                                      saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def nodes_of(df):
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in df.collect()}


@pytest.fixture(scope="module")
def made():
    rng = random.Random(1)
    texts = ["yes", "no  thanks", "", "a b\tc", "é x y"]
    made = {c: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for c in range(-3, 150)}
    made |= {c: [("user", "hello there")] * 3 for c in range(200, 320)}  # many copies, so that a path spans shards
    made |= {c: [("user", "hello there")] * 4 for c in range(190, 200)}
    made[500] = [("user", f"line {i}") for i in range(300)]
    return made


@pytest.mark.parametrize("shards", [1, 5, 40, None])
def test_trie_equals_one_built_by_hand(spark, made, shards):
    rows = [(c, i, r, t, 0) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    assert nodes_of(prefix_trie.prefix_trie(conversation_paths(turns), shards)) == by_hand(made)


def test_long_lists_of_ids_are_hashed_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 7)
    same = {c: [("user", "x")] for c in range(95, 205)}
    turns = spark.createDataFrame([(c, 0, "user", "x") for c in same], "conv_id long, turn long, role string, text string")
    assert nodes_of(prefix_trie.prefix_trie(conversation_paths(turns), 6)) == by_hand(same)


def test_odd_turns(spark):
    rows = [(1, None, "user", None), (1, 0, None, "b c"), (1, 0, None, "b c"), (2, 3, "user", ""), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = prefix_trie.prefix_trie(conversation_paths(turns), 2)
    assert nodes_of(nodes) == by_hand({1: [("user", ""), ("", "b c"), ("", "b c")], 2: [("user", "")]})
    texts = {(r["conv_id"], r["depth"]): (r["role"], r["text"]) for r in turn_texts(nodes, turns).collect()}
    assert texts == {(1, 0): (None, None), (1, 1): ("user", ""), (1, 2): ("", "b c"), (1, 3): ("", "b c")}
    empty = prefix_trie.prefix_trie(conversation_paths(turns.limit(0)), 2)
    assert empty.count() == 0 and empty.columns == nodes.columns


def test_conversations_without_turns_end_at_the_root(spark):
    paths = conversation_paths(spark.createDataFrame([(1, 0, "user", "x"), (4, 0, "user", "x")], "conv_id long, turn long, role string, text string"))
    bare = paths.withColumn("turns", F.when(F.col("conv_id") == 1, F.col("turns")).otherwise(F.slice("turns", 1, 0)))
    assert nodes_of(prefix_trie.prefix_trie(bare, 2)) == by_hand({1: [("user", "x")], 4: []})
