"""The manifest against trees built row by row, on made-up documents."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.manifest import address, folded, nodes_in, row_digest, siblings_digest, with_proofs


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def grown(level):
    """Root over ``level``, and the siblings before and after the way of each leaf."""
    ways, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for way, k in zip(ways, at):
            way.append((level[k // 3 * 3 : k], level[k + 1 : k // 3 * 3 + 3]))
        at = [k // 3 for k in at]
        level = [sha(*level[k : k + 3]) for k in range(0, len(level), 3)]
    return level[0], ways


def test_every_node_has_its_own_place():
    for levels in range(1, 7):
        places = np.concatenate([address(levels, depth, np.arange(3**depth)) for depth in range(levels)])
        assert sorted(places.tolist()) == list(range(nodes_in(levels)))
    # Half the height above, then one lower tree after the other.
    assert address(4, 2, np.arange(3)).tolist() == [4, 8, 12] and address(4, 3, np.arange(3)).tolist() == [5, 6, 7]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_equal_brute_force(spark, levels):
    sources = [None, "", "b", "é", "z"]
    rows = [(i, sources[min(i % 17, 4)], None if i % 7 == 0 else f"text {i}\n", i) for i in range(150)]
    rows += [(None, "b", "no id", 0), (3, "é", "text 3\n", 3), (200, "one", "", 1)]  # a null id, a repeated row, a source of one
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root int").repartition(5)
    leaves = docs.withColumn("leaf", row_digest("doc_id", "source", "text"))
    out = with_proofs(leaves, levels=levels).withColumns({"back": folded("leaf"), "changed": folded(F.sha2("leaf", 256)), "beside": siblings_digest()})
    found = defaultdict(list)
    for r in out.collect():
        found[r.leaf].append(r)
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, source, text, _ in rows:
        groups[source].append(((i is not None, i), sha(part(i), part(source), part(text))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grown([leaf for _, leaf in sorted(groups[s])]) for s in order}
    root, tops = grown([trees[s][0] for s in order])
    for s, top in zip(order, tops):
        for (_, leaf), way in zip(sorted(groups[s]), trees[s][1]):
            beside = sha(*[x for before, after in way + top for x in before + after])
            r = next(r for r in found[leaf] if r.beside == beside)
            found[leaf].remove(r)
            assert (r.subroot, r.root, r.back) == (trees[s][0], root, root) and r.changed != root
    assert not any(found.values())


def test_empty_table(spark):
    out = with_proofs(spark.createDataFrame([], "doc_id long, source string, leaf string"))
    assert out.columns == ["doc_id", "source", "leaf", "subroot", "root", "proof"] and out.count() == 0
