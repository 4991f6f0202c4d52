"""Documents linked by nearly equal sets of word n-grams (an exact Jaccard join).

Sets whose symmetric difference is at most H, cut into segments by hash range,
agree in at least one of H + 1 segments.  Each band of set sizes has its own
segments.  A segment may also be compared through its one-deletion neighbours:
it then counts for two, which leaves fewer and longer segments.  The cheaper
split is taken for each band.  Sets that share a segment are compared exactly.

Most documents of a corpus have many shingles that no other one holds.  Where
these alone are more than linked sets can differ by, the document links with
nothing and isn't cut into segments (see ``_may_have_links``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import arrays
from marquee.llm.tables import load, rows_of, saved
from marquee.operators.components import connected_components
from marquee.sources.sinks import ensure_checkpoint_dir

#: Chance assumed for two unrelated documents to agree on one shingle.
CHANCE = 0.3

#: 64-bit columns that hold the parity of a set's elements in as many buckets as they have bits.
PARITIES = [f"p{i}" for i in range(8)]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a text of fewer words has its whole sequence as one."""
    words = arrays.words(texts, lower=True)
    whole = arrays.shingles(words.hash, size)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(whole[a : b - size + 1])
        else:
            yield arrays.shingles(words.hash[a:b], b - a) + np.uint64(b - a) if b > a else whole[:0]


def most_difference(sizes: int | Column, percent: int) -> int | Column:
    """The largest symmetric difference of two sets of together ``sizes`` elements that still link them."""
    if isinstance(sizes, int):
        return (100 - percent) * sizes // (100 + percent)
    return F.floor((100 - percent) * sizes / (100 + percent))


class Bands:
    """Size bands, each as wide as linked sets can differ, and how each is cut into segments."""

    def __init__(self, percent: int, documents: int, largest: int):
        self.percent = percent
        lows = [1]
        while lows[-1] <= 2 * largest:
            lows.append(lows[-1] * 100 // percent + 1)
        self.lows = np.array(lows)
        self.segments = [self._cheapest(a, b - 1, documents / len(lows)) for a, b in zip(lows, lows[1:])]

    def _cheapest(self, low: int, high: int, documents: float) -> tuple[int, int, int]:
        """Segments in all, how many of them are compared with their neighbours, and how many are spare."""
        needed = most_difference(2 * high, self.percent) + 1
        if needed == 1:
            return 0, 0, 0  # only equal sets link

        def cost(near: int) -> float:
            segments = needed - near
            return segments + near * low / segments + documents * segments * CHANCE ** (low / segments)

        near = min(range(min(needed // 2, 4) + 1), key=cost)
        # As many spare segments as a small set of the band may leave empty (see ``keys``).
        spare = 0
        for _ in range(5):
            empty = (needed + spare) * np.exp(-low * self.percent / 100 / (needed + spare))
            spare = int(np.ceil(empty + 3 * np.sqrt(empty)))
        return needed - near + spare, near, spare

    def keys(self, elements: np.ndarray) -> np.ndarray:
        """Keys of which two linked, different sets share at least one.

        Linked sets agree in one segment more than are spare.  So a set with no
        more empty segments than that agrees with each linked one in a segment
        that isn't empty, and leaves out the keys of empty ones, which very
        many sets would share.
        """
        own = int(np.searchsorted(self.lows, len(elements), "right")) - 1
        total = np.concatenate([[np.uint64(0)], np.cumsum(arrays.mix(elements))])
        found = []
        for band in (own, own + 1):
            segments, near, spare = self.segments[band]
            if not segments or band > own and len(elements) * 100 // self.percent < self.lows[band]:
                continue
            edges = np.array([s * 2**64 // segments for s in range(1, segments)], np.uint64)
            cut = np.concatenate([[0], np.searchsorted(elements, edges), [len(elements)]])
            salt = arrays.mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
            sums = total[cut[1:]] - total[cut[:-1]]
            empty = (np.diff(cut) == 0) & (np.arange(segments) >= near)
            found.append(arrays.mix(sums ^ salt)[~empty if empty.sum() <= spare else slice(None)])
            for s in range(near):
                without = sums[s] - np.diff(total[cut[s] : cut[s + 1] + 1])
                found.append(arrays.mix(without ^ salt[s]))
        return np.concatenate(found) if found else total[:0]


def _part(elements: np.ndarray, percent: int) -> np.ndarray:
    """The elements in the lowest part of the hash range, which is twice as large as the share that linked sets may differ by."""
    return elements[: np.searchsorted(elements, np.uint64(min(2 * (100 - percent) * 2**64 // 100, 2**64 - 1)))]


def _parity(spread: np.ndarray, bits: int) -> np.ndarray:
    """Whether each of ``2 ** bits`` buckets holds an odd number of hashes, packed into bytes."""
    return np.packbits(np.bincount((spread >> np.uint64(64 - bits)).astype(int), minlength=2**bits) & 1)


def _fingerprints(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Each document's set size, two hashes of the set, and the parity of its elements in 512 and in at least ``2 * n`` buckets.

    ``part`` counts the elements that ``_part`` takes.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            out, finer = np.zeros((batch.num_rows, 4 + len(PARITIES)), np.int64), []
            for row, elements in zip(out, shingle_sets(batch.column("text"), shingle)):
                spread = arrays.mix(elements)
                row[0] = len(elements)
                row[1:3] = np.array([spread.sum(), arrays.mix(spread).sum()], np.uint64).view(np.int64)
                row[3] = len(_part(elements, percent))
                row[4:] = _parity(spread, 9).view(np.int64)
                finer.append(_parity(spread, max(3, len(elements).bit_length() + 1)).tobytes())
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, out.T), pa.array(finer, pa.binary())],
                                  names=["doc_id", "n", "set", "check", "part", *PARITIES, "finer"])

    schema = f"doc_id long, n long, set long, check long, part long, {' long, '.join(PARITIES)} long, finer binary"
    return docs.mapInArrow(rows, schema)


def _shared_keys(docs: DataFrame, shingle: int, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``key`` and ``id`` (hash of a set) of all keys that different sets share."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            ids, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for elements in shingle_sets(batch.column("text"), shingle):
                if len(elements):
                    own = keys_of(elements)
                    keys.append(own)
                    ids.append(np.full(len(own), arrays.mix(elements).sum(), np.uint64))
            columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (keys, ids)]
            yield pa.record_batch(columns, names=["key", "id"])

    keyed = docs.select("text").mapInArrow(rows, "key long, id long")
    return keyed.repartition("key").sortWithinPartitions("key", "id").mapInArrow(
        arrays.shared_runs, "key long, id long, first long, before long"
    )


def _may_have_links(docs: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``classes`` without those that have more elements of their own than a linked set can lack.

    Only a part of the hash range is looked at, the same one for all sets.  The
    elements of a set there that no other set holds are missing in every other set.
    """
    shared = _shared_keys(docs, shingle, lambda elements: _part(elements, percent)).groupBy(F.col("id").alias("set")).count()
    own = F.col("part") - F.coalesce("count", F.lit(0))
    return classes.join(shared, "set", "left").where(100 * own <= (100 - percent) * F.col("n")).select(classes.columns)


def _differences(a: bytes, b: bytes) -> int:
    """In how many buckets two parities differ; the finer one is taken at the other's width."""
    x, y = sorted((np.unpackbits(np.frombuffer(p, np.uint8)) for p in (a, b)), key=len)
    return int(np.count_nonzero(x != np.bitwise_xor.reduce(y.reshape(len(x), -1), 1)))


def _near(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``u``, ``v`` that may be linked by their finer parities, which take a fraction of the room of texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*(batch.column(c).to_pylist() for c in ("n", "m", "a", "b")))
            near = [_differences(a, b) <= most_difference(n + m, percent) for n, m, a, b in both]
            yield batch.select(["u", "v"]).filter(pa.array(near, pa.bool_()))

    prints = classes.select("node", "n", "finer")
    joined = pairs.join(prints.toDF("u", "n", "a"), "u").join(prints.toDF("v", "m", "b"), "v")
    return saved(joined.mapInArrow(rows, "u long, v long"), "near")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Of pairs ``u``, ``v`` of documents, those whose sets are linked."""
    pairs = _near(pairs, classes, percent)
    ids = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    texts = rows_of(docs, ids).groupBy("doc_id").agg(F.first("text").alias("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "a"):
            linked = []
            for a, b in zip(shingle_sets(batch.column("a"), shingle), shingle_sets(batch.column("b"), shingle)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["u", "v"]).filter(pa.array(linked))

    joined = pairs.join(texts.toDF("u", "a"), "u").join(texts.toDF("v", "b"), "v")
    return saved(joined.select("u", "v", "a", "b").mapInArrow(rows, "u long, v long"), "links")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets may be linked, by their sizes and parities.

    The parity of two sets differs in at most as many buckets as the sets have elements apart.
    """
    differ = sum((F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITIES), F.lit(0))
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (differ <= most_difference(n + m, percent)) & (100 * F.least(n, m) >= percent * F.greatest(n, m))


def _candidates(left: DataFrame, right: DataFrame, apart: str, percent: int, tried: DataFrame) -> DataFrame:
    """Pairs ``u`` > ``v`` of nodes with a common key that may still be linked and weren't tried."""
    a, b = left.alias("a"), right.alias("b")
    return (
        a.join(b, F.expr(f"a.key = b.key and a.component <> b.component and ({apart})"))
        .where(_may_link("a", "b", percent))
        .select(F.greatest("a.node", "b.node").alias("u"), F.least("a.node", "b.node").alias("v")).distinct()
        .join(tried, ["u", "v"], "left_anti")
    )


def _unjoined(placed: DataFrame, member: DataFrame) -> DataFrame:
    """Rows of the keys whose nodes are in several components; ``main`` is the one with most of the key's nodes."""
    placed = placed.join(member, "node")
    groups = placed.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups")
    )
    return saved(placed.join(groups.where("groups > 1").drop("groups"), "key"), "unjoined")


def _heads_met(apart: DataFrame) -> DataFrame:
    """Pairs ``u`` > ``v`` of the smallest nodes of a key's components, each with the one of the main component."""
    heads = apart.groupBy("key", "component", "main").agg(F.min("node").alias("node"))
    mains = heads.where("component = main").select("key", F.col("node").alias("other"))
    pairs = heads.where("component <> main").join(mains, "key")
    return pairs.select(F.greatest("node", "other").alias("u"), F.least("node", "other").alias("v")).distinct()


def link_similar(docs: DataFrame, percent: int = 90, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets share at least ``percent`` of their union;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Null and
    empty texts link with nothing.  Equal sets count as one.

    Large groups are joined through few comparisons: each set with the one it
    shares most keys with, then one pair for each two components that meet in a
    key, while that joins any.  At last every pair that shares a key and is
    still apart is compared, so no link between components is lost.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    prints = saved(_fingerprints(docs, shingle, percent), "sets")
    size = prints.agg(F.count("*").alias("documents"), F.max("n").alias("largest")).first()
    bands = Bands(percent, size["documents"], size["largest"] or 1)
    same = ["n", "set", "check"]
    every = prints.where("n > 0").groupBy(*same, "part", *PARITIES).agg(F.min("doc_id").alias("node"), F.max("finer").alias("finer"))
    every = saved(every, "classes")
    classes = saved(_may_have_links(docs, every, shingle, percent), "classes")
    docs = rows_of(docs, classes.select(F.col("node").alias("doc_id")).distinct())
    keys = saved(_shared_keys(docs, shingle, bands.keys), "keys")

    nodes = classes.select(F.col("set").alias("id"), F.struct("node", "n", *PARITIES).alias("node"))
    stars = (
        keys.where("id <> first").groupBy("id", "first").count()
        .join(nodes.toDF("id", "a"), "id").join(nodes.toDF("first", "b"), "first")
        .where(_may_link("a", "b", percent))
        .groupBy("a.node").agg(F.max_by("b.node", F.struct("count", "b.node")).alias("other"))
        .select(F.greatest("node", "other").alias("u"), F.least("node", "other").alias("v")).distinct()
    )
    tried = saved(stars, "pairs")
    links = _verified(tried, classes, docs, shingle, percent)
    # Sizes and parities are many times wider than a key and a node, so they are joined only to what is compared.
    parities = classes.select("node", F.struct("n", *PARITIES).alias("print"))
    apart = saved(keys.select("key", "id").join(classes.select(F.col("set").alias("id"), "node"), "id").drop("id"), "placed")
    while True:
        member = connected_components(classes.select("node"), links)
        apart = _unjoined(apart.select("key", "node"), member)  # components only grow, so joined keys stay joined
        met = _heads_met(apart).join(tried, ["u", "v"], "left_anti")
        met = met.join(parities.toDF("u", "a"), "u").join(parities.toDF("v", "b"), "v").where(_may_link("a", "b", percent))
        pairs = saved(met.select("u", "v"), "pairs")
        found = _verified(pairs, classes, docs, shingle, percent)
        tried = tried.unionByName(pairs)
        if found.isEmpty():
            break
        links = links.unionByName(found)
    apart = apart.join(classes.select("node", "n", *PARITIES), "node")
    others = apart.where("component <> main")
    rest = saved(_candidates(others, apart, "b.component = b.main or a.node < b.node", percent, tried), "pairs")
    if not rest.isEmpty():
        links = links.unionByName(_verified(rest, classes, docs, shingle, percent))
        member = connected_components(classes.select("node"), links)

    # Null-safe: documents without shingles are in no class.
    component = every.join(member, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return prints.join(component, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return link_similar(load(spark, data_dir, "documents"))
