"""A Merkle manifest of a dataset: one hash that any change of a document changes, and a proof for each.

Each row's digest is a leaf.  The leaves of a group (a source, say) stand in the
order of their ids; up to three neighbours at a time become one node until one
is left, and the groups' last nodes form a tree likewise.  Trees are cut into
aligned subtrees of a few levels (eight by default), so that one task holds a few
thousand digests; the roots of these blocks are the leaves of further blocks.

A block is stored in van Emde Boas order: a tree is split at half its height, the
upper part is followed by the lower ones, and each is stored likewise.  Places
come from arithmetic alone, and a path touches few stretches of memory,
whatever the size of a cache line or page.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import saved

FAN = 3

#: Stands for the node itself in a step of a proof, between the siblings before and after it.
SELF = "*"


def row_digest(*columns: str | Column) -> Column:
    """Hex SHA-256 of a row: ``-`` for a null, else the length in UTF-8 bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def nodes_in(levels: int) -> int:
    """Nodes of a complete tree of so many levels."""
    return (FAN**levels - 1) // (FAN - 1)


def address(levels: int, depth: int, number: np.ndarray) -> np.ndarray:
    """Where a tree of ``levels`` levels keeps the nodes with these numbers at ``depth`` (the root's is 0)."""
    if levels == 1:
        return np.zeros_like(number)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, number)
    lower, width = levels - upper, FAN ** (depth - upper)
    return nodes_in(upper) + number // width * nodes_in(lower) + address(lower, depth - upper, number % width)


def _height(leaves: int, levels: int) -> int:
    """Levels above the leaves in a block of at most ``levels``, of a tree that has so many leaves in all."""
    return next(h for h in range(levels + 1) if FAN**h >= leaves or h == levels)


def _counts(leaves: int, height: int) -> list[int]:
    """Nodes of each level of a block, from its leaves to its root."""
    return [-(-leaves // FAN**h) for h in range(height + 1)]


def _build(table: pa.Table, levels: int) -> pa.Table:
    """The block of nodes over the leaves of one block."""
    table = table.sort_by("place")
    height = _height(table["total"][0].as_py(), levels)
    level = table["digest"].to_pylist()
    nodes = np.zeros((nodes_in(height + 1), 32), np.uint8)
    for depth in range(height, -1, -1):
        nodes[address(height + 1, depth, np.arange(len(level)))] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        if depth:
            level = [hashlib.sha256("".join(level[k : k + FAN]).encode()).hexdigest() for k in range(0, len(level), FAN)]
    first = table.slice(0, 1).select(["key", "block", "total"])
    return first.append_column("leaves", pa.array([len(table)])).append_column("top", pa.array(level)).append_column(
        "nodes", pa.array([nodes.tobytes()], pa.binary())
    )


_BLOCKS = "key string, block long, total long, leaves long, top string, nodes binary"


def _steps(rows: pa.Table, block: pa.Table, levels: int) -> pa.Table:
    """Each row's way from its leaf to the root: the siblings in its block, then the way above the block."""
    block = block.to_pylist()[0]
    height = _height(block["total"], levels)
    nodes = np.frombuffer(block["nodes"], np.uint8).reshape(-1, 32)
    steps = []
    for h, count in enumerate(_counts(block["leaves"], height)[:-1]):
        text = nodes[address(height + 1, height - h, np.arange(count))].tobytes().hex()
        ends = [min(k // FAN * FAN + FAN, count) for k in range(count)]
        steps.append([text[k // FAN * FAN * 64 : k * 64] + SELF + text[k * 64 + 64 : e * 64] for k, e in enumerate(ends)])
    ways = [[step[p // FAN**h] for h, step in enumerate(steps)] + block["above"] for p in rows["place"].to_pylist()]
    rows = rows.append_column("way", pa.array(ways, pa.list_(pa.string())))
    return rows.append_column("base", pa.array([block["base"]] * len(rows), pa.string()))


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``position`` in their ``key`` by ``rank`` and ``digest``, and the key's ``total``.

    Rows are sorted over all tasks, so a key may spread over many of them.
    """
    order = ["key", "rank", "digest"]
    lines = saved(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("line", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("line", 33)), "leaves",
    )
    parts = lines.groupBy("key", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    every = Window.partitionBy("key")
    before = F.sum("n").over(every.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    parts = parts.select("key", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(every).alias("total"))
    return lines.join(parts, ["key", "part"]).withColumn("position", F.col("line") + F.col("shift")).drop("line", "part", "shift")


def _in_blocks(rows: DataFrame, levels: int) -> DataFrame:
    width = FAN**levels
    return rows.withColumn("block", F.expr(f"position div {width}")).withColumn("place", F.col("position") % width).drop("position")


def _grow(rows: DataFrame, levels: int) -> list[DataFrame]:
    """The blocks over ``rows``, those over their roots, and so on until each key has one root."""
    tiers = []
    while True:
        leaves = _in_blocks(rows, levels).select("key", "block", "place", "total", "digest")
        blocks = leaves.groupBy("key", "block").applyInArrow(lambda table: _build(table, levels), _BLOCKS)
        tiers.append(saved(blocks.withColumn("last", F.col("total") <= FAN**levels), "blocks"))
        open_ = tiers[-1].where("not last")
        if open_.isEmpty():
            return tiers
        rows = open_.select(
            "key", F.col("block").alias("position"), F.ceil(F.col("total") / FAN**levels).alias("total"), F.col("top").alias("digest")
        )


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """Each key and its root."""
    return reduce(DataFrame.unionByName, [t.where("last").select("key", F.col("top").alias("digest")) for t in tiers])


def _ways(rows: DataFrame, tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """``rows`` with the ``way`` to the root; ``above`` holds each key's way above its own root, and that root as ``base``."""

    def climb(lower: DataFrame, blocks: DataFrame) -> DataFrame:
        lower = _in_blocks(lower, levels)
        schema = lower.withColumns({"way": F.lit(None).cast("array<string>"), "base": F.lit("")}).schema
        both = lower.groupBy("key", "block").cogroup(blocks.groupBy("key", "block"))
        return both.applyInArrow(lambda a, b: _steps(a, b, levels), schema)

    upper = None
    for tier in reversed(tiers):
        blocks = tier.where("last").join(above, "key")
        if upper is not None:
            inner = tier.where("not last").withColumns({"position": F.col("block"), "own": F.col("block")}).drop("block")
            inner = climb(inner, upper).withColumnRenamed("way", "above")
            blocks = blocks.unionByName(inner.withColumn("block", F.col("own")).drop("own", "place"))
        upper = blocks
    return climb(rows, upper)


def with_proofs(docs: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id", levels: int = 8) -> DataFrame:
    """``docs`` with ``subroot`` (the root of the row's group), ``root`` (of all groups) and ``proof``.

    ``leaf`` names a column of hex digests (see :func:`row_digest`).  Within a
    group, rows stand by ``order``, then by digest, null first; groups follow one
    another by UTF-8 bytes, null first.  Every row takes part, repeated ones too.
    ``proof`` lists, from leaf to root, the digests beside the node on its way
    with ``*`` for the node: see :func:`folded` and :func:`siblings_digest`.
    One task builds a block of up to ``levels`` levels above 3 ** ``levels`` leaves.
    Other columns stay, but for those named like the three new ones.  An empty
    table gives an empty one.
    """
    kept = [c for c in docs.columns if c not in ("subroot", "root", "proof")]
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("key"),
        F.col(order).alias("rank"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row"),
    )
    rows = _placed(rows)
    tiers = _grow(rows, levels)
    groups = _placed(_roots(tiers).select(F.lit("").alias("key"), F.col("key").alias("rank"), "digest"))
    upper = _grow(groups, levels)
    root = _roots(upper).first()
    start = upper[0].select("key").distinct().select("key", F.array().cast("array<string>").alias("above"), F.lit("").alias("base"))
    above = _ways(groups, upper, start, levels).select(F.col("rank").alias("key"), F.col("way").alias("above"), F.col("digest").alias("base"))
    proven = _ways(rows.drop("rank", "digest"), tiers, saved(above, "groups"), levels)
    return proven.select(
        "row.*", F.col("base").alias("subroot"), F.lit(root and root["digest"]).cast("string").alias("root"), F.col("way").alias("proof")
    )


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that ``leaf`` and the siblings in ``proof`` lead to: the manifest's only if the row is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(SELF), node), 256))


def siblings_digest(proof: str | Column = "proof") -> Column:
    """Hex SHA-256 of all digests in ``proof``, in order."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(SELF), F.lit("")), 256)
