"""Benchmark passages in training documents.

Each shard of the corpus gets an FM-index, in which all phrases of the benchmark
are searched at once.  Words that no benchmark item uses only part the pieces
of the index, and pieces shorter than the shortest phrase are left out; neither
can hold an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import arrays
from marquee.llm.fm_index import FMIndex
from marquee.llm.tables import load, saved

#: Symbols that the index of one shard holds, or a little more.
SHARD_SYMBOLS = 1_000_000


@dataclass
class Phrases:
    """Phrases of benchmark items in symbols, which are places (from 1) in the sorted ``vocabulary`` of word hashes."""

    vocabulary: np.ndarray
    symbols: np.ndarray  # a row for each phrase, filled up with -1 in front
    length: np.ndarray
    items: list[list[str]]  # the items that hold each phrase

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def benchmark_phrases(items: list[tuple[object, str]], window: int) -> Phrases | None:
    """All windows of ``window`` words of the items; a shorter item is one phrase. None without any word."""
    words = arrays.words(pa.array([text for _, text in items], pa.string()), arrays.NOT_LETTER, lower=True)
    if not len(words.hash):
        return None
    vocabulary, symbols = np.unique(words.hash, return_inverse=True)
    held: dict[tuple[int, ...], set[str]] = {}
    for (item, _), a, b in zip(items, words.first, words.first[1:]):
        own = (symbols[a:b] + 1).tolist()
        for start in range(max(len(own) - window, 0) + 1 if own else 0):
            held.setdefault(tuple(own[start : start + window]), set()).update([] if item is None else [str(item)])
    length = np.array([len(p) for p in held])
    rows = np.array([(-1,) * (window - len(p)) + p for p in held])
    return Phrases(vocabulary, rows, length, [sorted(x) for x in held.values()])


def _blocks(benchmark: DataFrame, most_chars: int) -> Iterator[list[tuple[object, str]]]:
    """Items in blocks of bounded size, read one after another."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= most_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(phrases: Phrases, shard: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]):
    """For each batch of the shard, the word spans and items found: arrays of (text, start, end) and (text, phrase)."""
    symbols = np.concatenate([s for _, _, s, _ in shard])
    sizes = np.cumsum([0] + [len(s) for _, _, s, _ in shard])
    phrase, at = FMIndex(symbols, len(phrases.vocabulary)).find(phrases.symbols) if len(symbols) else (np.zeros(0, int),) * 2
    part = np.searchsorted(sizes, at, "right") - 1
    for k, (batch, first, _, places) in enumerate(shard):
        own = part == k
        start = places[at[own] - sizes[k]]
        yield batch, first, start, start + phrases.length[phrase[own]], phrase[own]


def _pieces(symbols: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least ``least`` known words within a text, each followed by 0, and the word that each symbol stands for."""
    known = symbols > 0
    cut = np.zeros(len(symbols) + 1, bool)
    cut[first] = True
    begins = np.flatnonzero(known & (cut[:-1] | ~np.concatenate([[False], known[:-1]])))
    ends = np.flatnonzero(known & (cut[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    long_ = ends - begins >= least
    begins, sizes = begins[long_], (ends - begins)[long_] + 1
    total = np.cumsum(sizes)
    places = np.arange(total[-1] if len(total) else 0) + np.repeat(begins - (total - sizes), sizes)
    padded = np.append(symbols, 0)[places]
    padded[total - 1] = 0
    return padded, places


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_chars: int = 5_000_000) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` (start and end word of merged hits) and ``items`` of every document.

    A hit is an occurrence of ``window`` consecutive words of an item, or of all
    words of a shorter one.  Items are searched in blocks of about
    ``block_chars`` characters, so the driver and tasks hold one block whatever
    the size of the benchmark; with several blocks, the hits of each are saved
    before the next is built.  Null texts and items have no words.  Every row
    gives one, also where rows or their ids repeat.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_words long, hits array<struct<start: long, end: long>>, items array<string>"
    hit_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def scan(rows_in: DataFrame, phrases: Phrases) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, size = [], 0

            def found() -> Iterator[pa.RecordBatch]:
                for batch, first, start, end, phrase in _search(phrases, shard):
                    hits: list[list] = [[] for _ in range(batch.num_rows)]
                    items: list[set] = [set() for _ in range(batch.num_rows)]
                    order = np.argsort(start)
                    text = np.searchsorted(first, start, "right") - 1
                    for t, a, b, p in zip(*(x[order].tolist() for x in (text, start, end, phrase))):
                        a, b = a - int(first[t]), b - int(first[t])
                        if hits[t] and a <= hits[t][-1]["end"]:
                            hits[t][-1]["end"] = max(b, hits[t][-1]["end"])
                        else:
                            hits[t].append({"start": a, "end": b})
                        items[t].update(phrases.items[p])
                    columns = [*batch.columns, pa.array(np.diff(first)), pa.array(hits, hit_type)]
                    columns.append(pa.array([sorted(x) for x in items], pa.list_(pa.string())))
                    yield pa.record_batch(columns, names=["row", "doc_id", "n_words", "hits", "items"])

            for batch in arrays.slices(batches, "text"):
                words = arrays.words(batch.column("text"), arrays.NOT_LETTER, lower=True)
                symbols, places = _pieces(phrases.encode(words.hash), words.first, int(phrases.length.min()))
                shard.append((batch.select(["row", "doc_id"]), words.first, symbols, places))
                size += len(symbols) + batch.num_rows
                if size >= SHARD_SYMBOLS:
                    yield from found()
                    shard, size = [], 0
            if shard:
                yield from found()

        return rows_in.mapInArrow(rows, schema)

    nothing = Phrases(np.zeros(1, np.uint64), np.zeros((0, window), int), np.ones(1, int), [])
    blocks = _blocks(benchmark, block_chars)
    first_block, block = next(blocks, []), next(blocks, None)
    if block is None:
        found = scan(docs.select(F.lit(0).cast("long").alias("row"), "doc_id", "text"), benchmark_phrases(first_block, window) or nothing)
        return found.select("doc_id", "n_words", F.col("hits").alias("spans"), "items")
    keyed = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "keyed")
    every = saved(scan(keyed, benchmark_phrases(first_block, window) or nothing), "hits")
    while block is not None:
        more = scan(keyed, benchmark_phrases(block, window) or nothing).where(F.size("hits") > 0)
        every = every.unionByName(saved(more, "hits"))
        block = next(blocks, None)
    merged = """aggregate(array_sort(flatten(collect_list(hits))),
        cast(array() as array<struct<start: bigint, `end`: bigint>>),
        (a, h) -> if(size(a) > 0 and h.start <= element_at(a, -1).`end`,
            array_append(slice(a, 1, size(a) - 1), named_struct('start', element_at(a, -1).start,
                'end', greatest(element_at(a, -1).`end`, h.`end`))),
            array_append(a, h)))"""
    return every.groupBy("row", "doc_id", "n_words").agg(
        F.expr(merged).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    ).drop("row")


def judge_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hits in every document; ``contaminated`` where they cover a twentieth of its words or more."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return find_benchmark_passages(docs, benchmark).withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document, with a digest of the items."""
    judged = judge_contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans",
    )
