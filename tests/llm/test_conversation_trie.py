"""The trie of conversations against a brute-force version."""

import hashlib
import random
from collections import defaultdict

from tablesmith.llm.conversation_trie import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    """Rows of the trie from ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return sorted(((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node],
                    saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, ids in members.items()), key=str)


def trie(spark, conversations, partitions=6):
    rows = [(c, at, role, text) for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(partitions)
    found = conversation_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    return sorted((tuple(row[name] for name in COLUMNS) for row in found.collect()), key=str)


def test_trie_matches_brute_force(spark):
    rng = random.Random(3)
    # Made-up chats over few different turns, so that many begin alike; some are long, one fills partitions by itself.
    turn = lambda: (rng.choice(["user", "bot"]), rng.choice(["hi", "é", ""]))
    stem = [turn() for _ in range(150)]
    chats = {c: [turn() for _ in range(rng.randrange(5))] for c in range(60)}
    chats |= {c: stem[:rng.randrange(150)] + [turn()] for c in range(100, 130)}
    chats |= {c: [("user", "hello")] for c in range(200, 290)} | {300: [], 301: stem * 8}
    assert trie(spark, chats) == brute_force(chats)


def test_nulls_repeated_turns_and_missing_ids(spark):
    rows = [(1, None, None, None), (1, 2, "user", "a"), (2, 1, "", ""), (2, 3, "user", "a"), (3, 5, "x", "y"), (3, 5, "x", "y"),
            (None, 1, "lost", "turn")]
    turns = spark.createDataFrame([(*row, 0, "k") for row in rows], "conv_id long, turn int, role string, text string, depth int, node string")
    found = conversation_trie(turns, turns.select("conv_id"))
    chats = {1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a")], 3: [("x", "y"), ("x", "y")]}
    assert sorted((tuple(row[name] for name in COLUMNS) for row in found.collect()), key=str) == brute_force(chats)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(turns, turns.select("conv_id")).count() == 0
