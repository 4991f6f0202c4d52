"""Quality rules for texts: counts of repeats and symbols, and bands of n-gram perplexity.

Spark counts the character n-grams of the whole corpus and turns the counts into
a modified Kneser-Ney model, so the model grows with the corpus.  Tasks look
n-grams up in arrays sorted by a 64-bit key.  Texts are kept whose perplexity lies
in the band of their language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import arrays
from marquee.llm.tables import load, saved

#: Characters in an n-gram.  A key holds them as UTF-16 units of 16 bits each, so no two n-grams share one.
ORDER = 4
#: What the model says of each n-gram: its count, that of its context, the weight and the probability of the shorter n-gram.
MODEL = ["n", "total", "leave", "lower"]
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: In n-grams, every ASCII digit counts as 0 and every symbol as #.
_FOLDED = np.arange(65536, dtype=np.uint64)
_FOLDED[48:58] = 48
_FOLDED[:256][_SYMBOL] = 35
_LINE_BREAK = np.arange(256) == 10


def gram_keys(text: bytes | None) -> np.ndarray:
    """Keys of all n-grams of a text in lower case."""
    units = _FOLDED[np.frombuffer((text or b"").decode("utf-8", "replace").lower().encode("utf-16-le"), "<u2")]
    n = max(len(units) - ORDER + 1, 0)
    keys = np.zeros(n, np.uint64)
    for k in range(ORDER):
        keys = keys << np.uint64(16) | units[k : k + n]
    return keys


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    together = np.concatenate(keys)
    order = np.argsort(together)
    together = together[order]
    begins = np.flatnonzero(np.concatenate([[True], together[1:] != together[:-1]]))
    return together[begins], np.add.reduceat(np.concatenate(counts)[order], begins)


def count_grams(docs: DataFrame, most_held: int = 2_000_000) -> DataFrame:
    """``gram`` and its ``n`` occurrences in all texts; a task adds up about ``most_held`` rows before it passes them on."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def row_batch() -> pa.RecordBatch:
            grams, n = _add_up(keys, counts)
            return pa.record_batch([pa.array(grams.view(np.int64)), pa.array(n)], names=["gram", "n"])

        for batch in arrays.slices(batches, "text"):
            found = np.concatenate([gram_keys(t) for t in batch.column("text").cast(pa.binary()).to_pylist()])
            if len(found):
                grams, n = np.unique(found, return_counts=True)
                keys.append(grams), counts.append(n)
            if sum(map(len, keys)) > most_held:
                yield row_batch()
                keys, counts = [], []
        if keys:
            yield row_batch()

    return docs.select("text").mapInArrow(rows, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of 1, 2, and 3 or more, from how many n-grams have small counts."""
    few = {r.n: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (few.get(k, 0) or 1 for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return [min(max(k - (k + 1) * y * after / now, 0.1), k) for k, now, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def _model(counts: DataFrame, order: int, discounts: dict[int, list[float]]) -> DataFrame:
    """``gram`` and the columns of ``MODEL``; shorter n-grams count the different characters before them."""
    suffix = F.col("gram").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1))
    followed = counts.groupBy(suffix.alias("suffix")).agg(F.count("*").alias("n"))
    if order == 2:
        all_of_them = followed.agg(F.sum("n").alias("all"), F.count("*").alias("kinds"))
        share = (F.col("n") + 0.5) / (F.col("all") + 0.5 * F.col("kinds"))
        shorter = followed.join(F.broadcast(all_of_them)).select("suffix", share.alias("lower"))
    else:
        below = followed.withColumnRenamed("suffix", "gram")
        discounts[order - 1] = _discounts(below)
        shorter = _model(below, order - 1, discounts).select(
            F.col("gram").alias("suffix"), probability(discounts[order - 1]).alias("lower")
        )
    taken = _discount(discounts[order])
    context = F.shiftrightunsigned("gram", 16)
    contexts = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("leave"))
    keyed = counts.select("gram", "n", context.alias("context"), suffix.alias("suffix"))
    return keyed.join(contexts, "context").join(shorter, "suffix").select("gram", *MODEL)


def _discount(discounts: list[float]) -> Column:
    return F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])


def probability(discounts: list[float]) -> Column:
    """Interpolated probability of an n-gram's last character after the others."""
    return (F.col("n") - _discount(discounts)) / F.col("total") + F.col("leave") * F.col("lower")


def kneser_ney(counts: DataFrame) -> tuple[DataFrame, list[float]]:
    """Modified Kneser-Ney model of counted n-grams, saved, and its discounts."""
    discounts = {ORDER: _discounts(counts)}
    return saved(_model(counts, ORDER, discounts), "model"), discounts[ORDER]


def text_bits(text: bytes | None, grams: np.ndarray, model: np.ndarray, discounts: list[float]) -> tuple[int, float]:
    """Number of n-grams in a text, and its bits per n-gram under a model (a row for each of ``MODEL``) that holds them all.

    The text's own occurrences are taken off the counts, or rare texts would foretell themselves.
    """
    keys, own = np.unique(gram_keys(text), return_counts=True)
    if not len(keys):
        return 0, 0.0
    n, total, leave, lower = model[:, np.searchsorted(grams, keys)]
    contexts = keys >> np.uint64(16)
    begins = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
    total = total - np.repeat(np.add.reduceat(own, begins), np.diff(np.append(begins, len(keys))))
    n = n - own
    seen = np.maximum(n - np.array([0, *discounts])[np.minimum(n, 3).astype(int)], 0) / np.maximum(total, 1)
    chance = np.where(total > 0, seen + leave * lower, lower)
    return int(own.sum()), float(-(own * np.log2(chance)).sum() / own.sum())


def _distinct(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that differ between texts even where they are equal."""
    return arrays.mix(keys ^ (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def text_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """For each text: words, their characters, symbols, repeated lines, and words in repeated runs of five."""
    n = len(texts)
    w = arrays.words(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[w.texts[1:]] - total[w.texts[:-1]]

    text = np.repeat(np.arange(n), w.counts())
    runs = arrays.shingles(w.hash, 5)
    whole = np.flatnonzero(text[: len(runs)] == text[4:]) if len(runs) else np.zeros(0, int)
    keys = _distinct(runs[whole], text[whole])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(text) + 5, bool)
    again[whole[order[1:][same]]] = again[whole[order[:-1][same]]] = True
    covered = np.zeros(len(text), bool)
    for k in range(5):
        covered[k:] |= again[: len(text) - k]

    lines = arrays.words(texts, _LINE_BREAK)
    solid = np.concatenate([[0], np.cumsum(~arrays.SPACE[lines.data])])
    line_text = np.repeat(np.arange(n), lines.counts())
    worded = solid[lines.end] > solid[lines.start]
    _, first = np.unique(_distinct(lines.hash[worded], line_text[worded]), return_index=True)
    return {
        "n_words": w.counts(),
        "word_chars": per_text(~arrays.SPACE[w.data] & ((w.data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[w.data]),
        "n_dup_lines": np.bincount(line_text[worded], minlength=n) - np.bincount(line_text[worded][first], minlength=n),
        "n_repeat_words": np.bincount(text[covered], minlength=n),
    }


def measure_documents(docs: DataFrame, most_broadcast: int = 3_000_000, shard_chars: int = 30_000_000) -> DataFrame:
    """``doc_id``, ``lang``, the measures of every text, and its ``bits`` per n-gram under a model of all texts.

    A model of up to ``most_broadcast`` n-grams goes to every task.  A larger one is joined to shards of about
    ``shard_chars`` characters, each of which gets the n-grams that it holds.  Results are the same.
    Null and empty texts have no words; texts without an n-gram have null bits.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.col("lang").cast("string"), "text")
    schema = (
        f"doc_id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, n_grams long, bits double"
    )
    counts = saved(count_grams(docs), "grams")
    model, discounts = kneser_ney(counts)

    def measured(batch: pa.RecordBatch, grams: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        texts = batch.column("text")
        scores = [text_bits(t, grams, values, discounts) for t in texts.cast(pa.binary()).to_pylist()]
        n = np.array([k for k, _ in scores], np.int64)
        columns = {name: pa.array(values.astype(np.int64)) for name, values in text_measures(texts).items()}
        columns |= {"n_grams": pa.array(n), "bits": pa.array(np.array([b for _, b in scores], float), mask=n == 0)}
        return pa.record_batch([batch.column("doc_id"), batch.column("lang"), *columns.values()], names=["doc_id", "lang", *columns])

    def sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        grams = table.column("gram").to_numpy().view(np.uint64)
        order = np.argsort(grams)
        return grams[order], np.array([table.column(c).to_numpy()[order] for c in MODEL], np.float64).reshape(len(MODEL), -1)

    if counts.count() <= most_broadcast:
        everything = sorted_arrays(model.toArrow())

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slices(batches, "text"):
                yield measured(batch, *everything)

        return docs.mapInArrow(rows, schema)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            shards = batch.column("shard").to_numpy()
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for shard in np.unique(shards):
                grams = np.unique(np.concatenate([gram_keys(texts[k]) for k in np.flatnonzero(shards == shard)]))
                yield pa.record_batch([pa.array(np.full(len(grams), shard)), pa.array(grams.view(np.int64))], names=["shard", "gram"])

    def shard_rows(texts: pa.Table, part: pa.Table) -> pa.Table:
        own = sorted_arrays(part)
        batches = arrays.slices(iter(texts.to_batches()), "text")
        return pa.Table.from_batches([measured(batch, *own) for batch in batches])

    n_shards = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // shard_chars + 1
    sharded = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards))).repartition(n_shards, "shard")
    parts = sharded.select("shard", "text").mapInArrow(held, "shard long, gram long").distinct().join(model, "gram")
    return sharded.groupBy("shard").cogroup(parts.groupBy("shard")).applyInArrow(shard_rows, schema)


def keep_by_quality_rules(docs: DataFrame, width: float = 8.0, short: int = 400) -> DataFrame:
    """Measures of every document, ``base_failed``, and whether it is ``kept``.

    The band of a language reaches ``width`` median deviations to either side of
    its median, and further for texts of about ``short`` characters or fewer,
    whose perplexity varies more.  Null languages share a band.
    """
    measured = saved(measure_documents(docs), "measures")
    middle = measured.groupBy("lang").agg(F.percentile_approx("bits", 0.5, 1000).alias("middle"))
    language = F.col("lang").eqNullSafe(F.col("_lang"))
    with_middle = measured.join(middle.withColumnRenamed("lang", "_lang"), language).drop("_lang")
    off = F.abs(F.col("bits") - F.col("middle")) / F.sqrt(1 + short / F.greatest("n_grams", F.lit(1)))
    spread = with_middle.groupBy("lang").agg(F.percentile_approx(off, 0.5, 1000).alias("spread"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    inside = F.coalesce(off <= width * F.greatest("spread", F.lit(0.01)), F.lit(True))
    return (
        with_middle.join(spread.withColumnRenamed("lang", "_lang"), language)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & inside)
        .drop("_lang", "spread")
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and the verdict on every document."""
    return keep_by_quality_rules(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "bits"
    )
