"""The tree of shared openings against a plain one, on conversations that the tests make up."""

import hashlib
import os
import random
from collections import defaultdict
from zlib import crc32

import pytest
from flatstream.llm import turn_tree


def plain_tree(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(own.items()):
        h = crc32(str(c).encode()) % 6
        path = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
        ends[path].append(str(c))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(ends[n]).encode()).hexdigest()) for n, m in members.items())


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("seed,at_once", [(1, 500_000), (2, 20), (3, 3)])
def test_same_tree_as_a_plain_one(spark, seed, at_once):
    rng = random.Random(seed)
    texts = ["hello", "", None, "é日本😀", "how are you " * 3]
    rows = []
    for conv in rng.sample(range(0, 1000), 150) + ([0, 100, 200] if seed > 1 else []):
        copy = rng.random() < 0.4
        for turn in range(1 if copy else rng.randrange(1, 9)):
            rows.append((conv, turn if turn else None, None if copy else rng.choice(["user", "bot"]), "same" if copy else rng.choice(texts)))
    rows = list({(r[0], r[1]): r for r in rows}.values())
    rows += [(7, 100 + i, "user", f"long {i}") for i in range(300)] + [(307, 5, "user", "x")] * 3
    rows = [r for r in rows if r[0] != 307 or r[1] == 5]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, depth int, path string")
    assert found(turn_tree.opening_tree(turns.repartition(4), at_once)) == plain_tree(rows)


def test_given_conversations(spark, sf01):
    turns = spark.read.parquet(os.path.join(sf01, "conversations.parquet"))
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    assert found(turn_tree.opening_tree(turns)) == plain_tree(rows)


def test_no_conversations_and_one_without_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert turn_tree.opening_tree(spark.createDataFrame([], schema)).collect() == []
    # Conversation 101 takes over up to five turns of a missing one, so none of its own is left.
    alone = next(c for c in range(101, 200) if crc32(str(c).encode()) % 6)
    assert found(turn_tree.opening_tree(spark.createDataFrame([(alone, 1, "user", "hi")], schema))) == plain_tree([(alone, 1, "user", "hi")])
