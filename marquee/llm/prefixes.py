"""The tree of all beginnings that conversations share, with what training on each turn only once would save.

A beginning of d turns is known by the sum of d hashes, each of a turn and its
place, so one pass over sorted turns finds them all.  Tasks take the
conversations of a shard in blocks: a minimal perfect hash gives each distinct
beginning of a block its slot in flat arrays, counts are scattered there and
added up through an array of parents' slots, deepest first.  A beginning counts
for its smallest conversation only; so shards' sums add up to those of the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import mix
from marquee.llm.tables import saved

NODE = ["a", "b"]  # the two halves of a beginning's digest
PARENT = ["pa", "pb"]

#: Parts over which the children of one node are spread while they look up their parent.
SPREAD = 64


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


class Slots:
    """A minimal perfect hash: n distinct 128-bit digests to the slots 0 to n-1.

    Digests that fall alone on a place of the first level get its slot; the
    others go on to the next, smaller level.  The digests are kept by slot, so
    a digest that isn't among them is told from one that is.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, int]] = []
        self.digests = np.zeros_like(digests)
        rest, taken = digests, 0
        while len(rest):
            place = self._place(rest, len(self.levels), len(rest) + 1)
            alone = np.bincount(place, minlength=len(rest) + 1) == 1
            slot = np.where(alone, np.cumsum(alone) - 1 + taken, -1)
            self.levels.append((slot, len(rest) + 1))
            own = slot[place]
            self.digests[own[own >= 0]] = rest[own >= 0]
            taken, rest = taken + int(alone.sum()), rest[own < 0]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] + mix(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for others than those given at first."""
        found = np.full(len(digests), -1)
        for level, (slot, size) in enumerate(self.levels):
            rest = np.flatnonzero(found < 0)
            found[rest] = slot[self._place(digests[rest], level, size)]
        known = found >= 0
        known[known] = (self.digests[found[known]] == digests[known]).all(1)
        return np.where(known, found, -1)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each beginning; each conversation's turns follow a row without a digest that holds their number."""
    depth, turns, total = 0, 0, np.zeros(2, np.uint64)  # of the conversation at hand, so far
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes = batch.column("digest")
        first = hashes.is_null().to_numpy(zero_copy_only=False)
        row = np.arange(len(first))
        begin = np.maximum.accumulate(np.where(first, row, -1))
        depths = np.where(begin >= 0, row - begin, row + depth + 1)
        own = np.zeros((len(first), 2), np.uint64)
        own[~first] = np.frombuffer(b"".join(hashes.drop_null().to_pylist()), np.uint64).reshape(-1, 2)
        own[~first] = mix(own[~first] + mix(depths[~first].astype(np.uint64))[:, None])
        sums = np.cumsum(own, 0, dtype=np.uint64)
        digests = np.where(begin[:, None] >= 0, sums - sums[begin], sums + total)
        parents = digests - own
        number = np.where(begin >= 0, _column(batch, "turns")[begin], turns)
        halves = [*digests.T, *parents.T]
        yield pa.record_batch(
            [batch.column("conv_id"), pa.array(depths), *(pa.array(np.ascontiguousarray(x).view(np.int64)) for x in halves),
             batch.column("bytes"), pa.array(depths == number)],
            names=["conv_id", "depth", *NODE, *PARENT, "bytes", "ends"],
        )
        depth, turns, total = int(depths[-1]), int(number[-1]), digests[-1]


def _add_up(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """Sums of ``leaves`` and ``saved`` over each beginning's subtree, from rows sorted by conversation, deepest first.

    Where a block ends within a conversation, its sums go on to the next block.
    """
    carried: tuple[np.ndarray, np.ndarray] | None = None
    held: list[pa.RecordBatch] = []

    def block() -> pa.RecordBatch:
        nonlocal carried
        rows = pa.Table.from_batches(held).combine_chunks()
        pair = lambda names: np.stack([rows[c].to_numpy() for c in names], 1).view(np.uint64)
        digests, parents, depth = pair(NODE), pair(PARENT), rows["depth"].to_numpy()
        slots = Slots(np.unique(digests, axis=0))
        slot = slots.find(digests)
        size = len(slots.digests)
        sums, depth_of, parent_of = np.zeros((size, 2), np.int64), np.zeros(size, np.int64), np.full(size, -1)
        np.add.at(sums, slot, np.stack([rows["leaves"].to_numpy(), rows["saved"].to_numpy()], 1))
        depth_of[slot] = depth
        parent_of[slot] = np.where(depth > 0, slots.find(parents), -1)
        passing = np.zeros(2, np.int64)
        if carried:
            parent = slots.find(carried[0])[0]
            if parent < 0:  # the block holds only further rows of the node from which the sums come
                passing = carried[1]
            else:
                sums[parent] += carried[1]
        order = np.argsort(-depth_of, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth_of[order])) + 1):
            inner = level[parent_of[level] >= 0]
            np.add.at(sums, parent_of[inner], sums[inner])
        # Only the last row's parent may still be missing.
        carried = (parents[-1:], sums[slot[-1]] + passing) if depth[-1] and parent_of[slot[-1]] < 0 else None
        known = np.flatnonzero(sums.any(1))
        halves = [pa.array(np.ascontiguousarray(x).view(np.int64)) for x in slots.digests[known].T]
        return pa.record_batch([*halves, *map(pa.array, sums[known].T)], names=[*NODE, "leaves", "saved"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= block_rows:
            yield block()
            held = []
    if sum(b.num_rows for b in held):
        yield block()


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's comma-joined texts, from rows sorted by node; holds one text at a time."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, text in zip(*(batch.column(c) for c in (*NODE, "text"))):
            if (a, b) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(text.as_py().encode())
            else:
                digest.update(b"," + text.as_py().encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    long = lambda values: pa.array([v.as_py() for v in values], pa.int64())
    return pa.record_batch([long(a), long(b), pa.array(digest, pa.string())], names=[*NODE, "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ids in order."""
    # An id range holds few ids, so a node at which very many end is never gathered whole.
    chunks = paths.where("ends").groupBy(*NODE, F.expr("conv_id div 50000").alias("chunk")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("text")
    )
    return chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").mapInArrow(_joined_digests, "a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = 500_000) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns``, from the empty one (depth 0).

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ids, of conversations without turns.
    Turns stand by ``turn``, null first, then by role and digest; null roles and
    texts count as empty, repeated rows as turns of their own.  Rows without
    ``conv_id`` are left out; other columns are ignored.  No conversation gives no row.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id`` (null for the empty beginning), ``n_convs``, ``n_children``,
    ``n_leaves`` (beginnings within the subtree that nothing follows),
    ``saved_tokens`` (UTF-8 bytes of text in the subtree that are there more than
    once, the first time not counted) and ``ends_sha256`` (of the ids of the
    conversations that end here, ascending, joined by commas).
    A task holds ``block_rows`` rows, whatever the length of a conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)
    rows = saved(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"),
        F.substring(F.unhex(whole), 1, 16).alias("digest"), F.octet_length(text).cast("long").alias("bytes"),
    ), "turns")
    ids = rows.select("conv_id", F.lit(1).alias("n"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).alias("n")))
    heads = ids.groupBy("conv_id").agg(F.sum("n").alias("turns")).withColumn("bytes", F.lit(0).cast("long"))
    lines = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    lines = lines.sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "role", "digest")
    paths = saved(lines.select("conv_id", "digest", "bytes", "turns").mapInArrow(
        _beginnings, "conv_id long, depth long, a long, b long, pa long, pb long, bytes long, ends boolean"
    ), "paths")

    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("depth", *PARENT, "bytes")]
    )
    nodes = saved(nodes, "nodes")
    inner = nodes.where("depth > 0")
    children = inner.groupBy(*PARENT).agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    nodes = saved(nodes.join(children, NODE, "left").fillna(0, "n_children"), "nodes")

    path = ["conv_id", "depth", *NODE, *PARENT]
    zero = F.lit(0).cast("long")
    own = nodes.select(*path, (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    shards = own.unionByName(paths.select(*path, zero.alias("leaves"), zero.alias("saved")))
    sums = shards.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")).mapInArrow(
        lambda batches: _add_up(batches, block_rows), "a long, b long, leaves long, saved long"
    ).groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    # Children ask for their parent in parts, so that one with very many doesn't gather them.
    part = F.pmod("a", F.lit(SPREAD)).alias("part")
    parents = inner.select(*PARENT, part).distinct().join(nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id")), PARENT)
    found = nodes.withColumn("part", part).join(parents, [*PARENT, "part"], "left").join(sums, NODE).join(_ends(paths), NODE, "left")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

