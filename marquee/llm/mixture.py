"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is counted in blocks of equally many words.  Blocks go to shards (a
source, or a part of a large one) by highest quotients, so every shard gets an
integer quota.  Within its shard, documents follow one another in a seeded
order, and the quota takes whole rounds of the shard and then its first blocks.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import load, saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def capped_targets(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Share the sum of ``sizes`` by weight; what exceeds ``most`` times a size is shared again among the rest."""
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    while open_.any():
        left = sizes.sum() - (most * sizes[~open_]).sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (targets > most * sizes)
        if not above.any():
            break
        targets[above] = most * sizes[above]
        open_ &= ~above
    return targets


def sainte_lague(claims: np.ndarray, seats: int) -> np.ndarray:
    """Seats by highest quotients ``claim / (2 * seats so far + 1)``; ties go to the first claim."""
    if not claims.sum():
        return np.zeros(len(claims), np.int64)
    won = np.floor(claims * (seats / claims.sum()) + 0.5).astype(np.int64)
    missing = seats - int(won.sum())
    if missing > 0:
        heap = [(-c / (2 * w + 1), i) for i, (c, w) in enumerate(zip(claims, won))]
    else:
        heap = [(c / (2 * w - 1), -i) for i, (c, w) in enumerate(zip(claims, won)) if w]
    heapq.heapify(heap)
    for _ in range(abs(missing)):
        _, i = heap[0]
        i = abs(i)
        won[i] += 1 if missing > 0 else -1
        if missing > 0:
            heapq.heapreplace(heap, (-claims[i] / (2 * won[i] + 1), i))
        elif won[i]:
            heapq.heapreplace(heap, (claims[i] / (2 * won[i] - 1), -i))
        else:
            heapq.heappop(heap)
    return won


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    weights: tuple[float, ...] = (1, 2, 3),
    most_repeats: int = 3,
    block_words: int = 64,
    shard_words: int = 250_000,
    seed: int = 1,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``docs`` has an id, ``source`` and ``text``.  Sources in code-point order,
    null last, weigh ``weights`` in turn; no document is taken more than
    ``most_repeats`` times.  Returns the id, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words asked of the source) and ``taken``.
    Repeated rows count as documents of their own; those without words get 0.

    The driver holds one number for each source and shard.  Shards hold at least
    ``shard_words`` words, and more where there would be over 100,000 of them;
    source names are taken to be fewer than that too.
    """
    spark = docs.sparkSession
    sized = saved(docs.select(F.col(id_column).alias("id"), "source", word_count("text").alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = np.array([r["size"] for r in totals], float)
    targets = capped_targets(sizes, np.resize(np.array(weights, float), len(sizes)), most_repeats)
    shard_words = max(shard_words, int(sizes.sum()) // 100_000)
    sources = spark.createDataFrame(
        [
            (r.source, i, int(s), float(t), int(s) // shard_words + 1)
            for i, (r, s, t) in enumerate(zip(totals, sizes, targets))
        ],
        "name string, number int, source_size long, target double, shards long",
    )
    order = F.xxhash64("id", "size", F.lit(seed))
    dealt = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumns(
        {"order": order, "shard": F.pmod(F.xxhash64(order), F.col("shards"))}
    )
    shards = dealt.groupBy("number", "shard").agg(F.sum("size").alias("n")).orderBy("number", "shard").collect()
    number, held = np.array([r.number for r in shards], int), np.array([r.n for r in shards], float)
    claims = held * targets[number] / np.maximum(sizes[number], 1) if shards else held
    quotas = sainte_lague(claims, round(claims.sum() / block_words))
    quota_rows = [
        (r.number, r.shard, r.n, min(int(q) * block_words, most_repeats * r.n)) for r, q in zip(shards, quotas)
    ]
    quota = spark.createDataFrame(quota_rows, "number int, shard long, held long, quota long")
    before = F.sum("size").over(
        Window.partitionBy("number", "shard").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    )
    rest = F.expr("quota % held") - F.coalesce(before, F.lit(0))
    taken = F.expr("quota div held") * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return dealt.join(quota, ["number", "shard"]).select(
        F.col("id").alias(id_column),
        "source",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, with sources weighing 1, 2 and 3 in turn."""
    return mix_sources(load(spark, data_dir, "documents")).drop("source")
