"""A text-quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over standardised
statistics.  Partitions sum the normal equations of a ridge regression, whose
scores isotonic regression turns into probabilities on rows kept back for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import arrays
from marquee.llm.tables import load, saved

_BYTES = np.arange(256)
#: Groups of bytes whose shares of a text are statistics.
GROUPS = {
    "capital": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "symbol": np.isin(_BYTES, list(b"#*$%&|<>{}[]=_\\^~@/+")),
    "stop": np.isin(_BYTES, list(b".,;:")),
    "cry": np.isin(_BYTES, list(b"!?")),
    "newline": _BYTES == 10,
    "other": _BYTES >= 128,
}
STATISTICS = ("bytes", "words", "word_length", "distinct_words", "repeated_runs", "short_words", *GROUPS)


def _distinct(keys: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Number of different keys in each text."""
    _, at = np.unique(arrays.mix(keys ^ text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return np.bincount(text[at], minlength=texts)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of :data:`STATISTICS` for each text; all 0 for an empty or null one."""
    w = arrays.words(texts)
    n, size, count = len(texts), np.diff(w.texts), w.counts()
    text = np.repeat(np.arange(n), count)
    length = w.end - w.start
    runs = arrays.shingles(w.hash, 5)
    whole = text[: len(runs)] == text[4:] if len(runs) else np.zeros(0, bool)
    n_runs = np.bincount(text[: len(runs)][whole], minlength=n)
    per_word, per_byte = np.maximum(count, 1), np.maximum(size, 1)
    columns = [
        np.log1p(size),
        np.log1p(count),
        np.log1p(np.bincount(text, length, n) / per_word),
        _distinct(w.hash, text, n) / np.sqrt(per_word),
        1 - (_distinct(runs[whole], text[: len(runs)][whole], n) + (n_runs == 0)) / np.maximum(n_runs, 1),
        np.bincount(text, length <= 3, n) / per_word,
    ]
    for group in GROUPS.values():
        total = np.concatenate([[0], np.cumsum(group[w.data])])
        columns.append(np.sqrt((total[w.texts[1:]] - total[w.texts[:-1]]) / per_byte))
    return np.column_stack(columns)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            values = text_statistics(batch.column("text"))
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                names=["doc_id", "statistics"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, statistics array<double>")


@dataclass
class QualityModel:
    """Scores from 0 to 1 that a text is good, from its statistics."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(x)), x, waves])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, *self.knots)


def isotonic(x: np.ndarray, good: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the rising curve nearest to ``good / rows`` over rising ``x`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for a, g, n in zip(x, good, rows):
        pools.append([a * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last)]
    pooled = np.array(pools)
    total = pooled[:, 2].sum()
    # All values draw near to a half alike, which keeps their order.
    return pooled[:, 0] / pooled[:, 2], (pooled[:, 1] / pooled[:, 2] * total + 0.5) / (total + 1)


def fit_quality(train: DataFrame, waves: int = 256, width: float = 3.0, ridge: float = 1.0, parts: int = 16) -> QualityModel:
    """Fit on rows of ``statistics``, ``label`` (0 or 1) and ``calibrate``.

    Rows marked ``calibrate`` only serve the isotonic step.  The driver gets one
    matrix from each of ``parts`` partitions and at most 2,001 score bins.
    Without labelled rows every score is 0.5.
    """
    k = len(STATISTICS)
    moments = train.select(
        F.count("*").alias("n"),
        *(f(F.col("statistics")[i]).alias(f"{f.__name__}{i}") for i in range(k) for f in (F.avg, F.stddev_pop)),
    ).first()
    random = np.random.default_rng(1)
    model = QualityModel(
        np.array([moments[f"avg{i}"] or 0.0 for i in range(k)]),
        np.array([moments[f"stddev_pop{i}"] or 1.0 for i in range(k)]),
        random.normal(size=(k, waves)) / width,
        random.uniform(0, 2 * np.pi, waves),
        np.zeros(1 + k + waves),
    )
    if not moments["n"]:
        model.knots = (np.array([0.0, 1.0]), np.array([0.5, 0.5]))
        return model
    size = len(model.weights)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for frame in frames:
            x = model.features(np.stack(frame["statistics"]))
            total += x.T @ np.column_stack([x, frame["label"]])
        yield pd.DataFrame({"total": [total.tobytes()]})

    fitted = train.where(~F.col("calibrate")).repartition(parts).mapInPandas(sums, "total binary")
    total = sum(np.frombuffer(r.total).reshape(size, size + 1) for r in fitted.toLocalIterator())
    model.weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(size), total[:, -1])

    def bins(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            raw = model.features(np.stack(frame["statistics"])) @ model.weights
            yield pd.DataFrame({"bin": np.clip(np.round(raw * 1000), -500, 1500).astype(int), "label": frame["label"]})

    scored = train.where("calibrate").mapInPandas(bins, "bin long, label double")
    pooled = scored.groupBy("bin").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas()
    if len(pooled):
        model.knots = isotonic(*(pooled[c].to_numpy(float) / d for c, d in (("bin", 1000), ("good", 1), ("n", 1))))
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of every row of ``docs``.

    Learns ``labels.quality`` from documents whose ``crc32(doc_id) % 4`` is not 2;
    those where it is 2 are ``held_out``.  Null and empty texts are scored like any other.
    """
    statistics = saved(document_statistics(docs), "statistics")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label")).distinct()
    train = saved(
        statistics.join(known, "doc_id").where(fold != 2).select("statistics", "label", (fold == 3).alias("calibrate")),
        "labelled",
    )
    model = fit_quality(train)

    def scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = np.stack(frame.pop("statistics")) if len(frame) else np.zeros((0, len(STATISTICS)))
            yield frame.assign(score=model.score(values))

    kind = docs.schema["doc_id"].dataType.simpleString()
    held_out = F.coalesce(fold == 2, F.lit(False))
    return statistics.select("doc_id", held_out.alias("held_out"), "statistics").mapInPandas(
        scores, f"doc_id {kind}, held_out boolean, score double"
    )


#: Documents that score less are rejected.
LEAST_SCORE = 0.7


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    scored = score_quality(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
