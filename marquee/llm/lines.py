"""Removal of boilerplate lines that many sites share.

A HyperLogLog sketch for each line estimates on how many sites it stands; the
sketches merge by aggregation, so a line on every page costs no more than
another.  Lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load, saved


def _line_hash(line):
    return F.xxhash64(F.trim(line))


def shared_lines(docs: DataFrame, least_sites: int, near: float = 0.1, log_registers: int = 12) -> DataFrame:
    """Hashes of the lines on at least ``least_sites`` sites, each with its ``first`` document.

    Sketches of 2**12 registers err by 1.6 % (one standard deviation), so the
    lines within ``near`` of the threshold include all that they could misjudge.
    """
    lines = (
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
        .where(F.trim("line") != "")
        .select("doc_id", "site", _line_hash(F.col("line")).alias("line"))
    )
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", log_registers)).alias("sites"), F.min("doc_id").alias("first")
    )
    margin = max(1, near * least_sites)
    likely = saved(spread.where(F.col("sites") >= least_sites - margin), "lines")
    unsure = likely.where(F.col("sites") <= least_sites + margin)
    exact = (
        lines.join(unsure.select("line"), "line", "left_semi")
        .groupBy("line", "site").agg(F.lit(1).alias("one"))
        .groupBy("line").agg(F.count("one").alias("exact"))
    )
    sites = F.coalesce("exact", "sites")
    return saved(likely.join(exact, "line", "left").where(sites >= least_sites).select("line", "first"), "lines")


def remove_shared_lines(docs: DataFrame, least_sites: int = 10) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and their number as ``lines_removed``.

    A line (trimmed) is shared if it stands in documents of ``least_sites``
    different values of ``source``, null being one of them.  The document with
    the smallest ``doc_id`` that holds it keeps it, so no text disappears from
    the corpus.  Null texts stay null; blank lines and rows without ``doc_id`` stay as they are.
    """
    shared = shared_lines(docs, least_sites)
    held = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))).alias("line")
    )
    extra = (
        held.join(shared, "line").where(F.col("doc_id") > F.col("first"))
        .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_extra"))
    )
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_extra", _line_hash(line)))
    return docs.join(extra, F.col("doc_id") == F.col("_doc"), "left").select(
        *(
            F.when(F.col("_extra").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
            if c == "text" else F.col(f"`{c}`")
            for c in docs.columns
        ),
        F.when(F.col("_extra").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("long").alias("lines_removed"),
    )


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that at least ten sources share."""
    return remove_shared_lines(load(spark, data_dir, "documents"))
