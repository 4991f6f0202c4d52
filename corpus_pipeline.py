"""Preparation of a training corpus, from raw documents to a mix of sources.

Each stage takes the documents that the stage before it kept, and is written to
the cluster's shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.contamination import judge_contamination
from marquee.llm.jaccard import link_similar
from marquee.llm.lines import remove_shared_lines
from marquee.llm.mixture import mix_sources
from marquee.llm.quality import LEAST_SCORE, score_quality
from marquee.llm.tables import load, saved


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not in ``rejected``."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = score_quality(docs, load(spark, data_dir, "labels"))
    return _without(docs, saved(scores.where(F.col("score") < LEAST_SCORE), "rejected"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many sources share out of the texts; drop documents that held nothing else."""
    cleaned = remove_shared_lines(docs)
    return cleaned.where((F.col("lines_removed") == 0) | (F.trim("text") != "")).drop("lines_removed")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    return _without(docs, saved(link_similar(docs, percent=80, shingle=5).where("doc_id <> component_id"), "similar"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    judged = judge_contamination(docs, load(spark, data_dir, "benchmark"))
    return _without(docs, saved(judged.where("contaminated"), "contaminated"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words of each remaining document the training mix takes."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("shared_lines", drop_shared_lines),
    ("similar_documents", keep_one_of_similar),
    ("contamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
