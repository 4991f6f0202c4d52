"""The tree of conversations' beginnings against one built turn by turn, on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm.prefixes import Slots, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, a string"


def brute_force(talks: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for conv, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    found = Counter()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        children = [o for o in below if len(o) == len(node) + 1]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[:-1] == o for p in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        parent = members[node[:-1]][0] if node else None
        found[(convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())] += 1
    return found


@pytest.mark.parametrize("block_rows", [1, 40, 500_000])
def test_tree_equals_brute_force(spark, block_rows):
    pick = random.Random(3)
    talks = {c: [("user", f"é{pick.randint(0, 2)}") for _ in range(pick.randint(1, 6))] for c in range(60)}
    talks[70] = talks[71] = [("user", "same"), ("", "")]
    talks[100_000] = [("user", "é0")] * 90  # a long one
    rows = [(c, k if k else None, r or None, t or None, "x") for c, talk in talks.items() for k, (r, t) in enumerate(talk)]
    talks |= {80: [], 81: []}
    rows.append((None, 1, "user", "of no conversation", "x"))
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in (80, 81, 3, None)], "conv_id long")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, min(block_rows, 10_000))
    try:
        out = prefix_tree(spark.createDataFrame(rows, TURNS).repartition(4), ids, block_rows=block_rows)
        assert Counter(tuple(r) for r in out.collect()) == brute_force(talks)
    finally:
        spark.conf.set(batch, before)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_slots_are_minimal_and_know_their_keys():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    slots = Slots(keys)
    assert sorted(slots.find(keys).tolist()) == list(range(5000))
    assert (slots.find(keys + np.uint64(1)) == -1).all()
