"""Report runs: all reports at once, rerun-safe merges and incremental updates.

``all_reports_run`` reads each export once (it is staged to Parquet first, which
also makes a multi-line CSV export splittable), builds the ten saved reports
from the staged copy and writes each to its table.  Report tables are
partitioned by run id: each report's write is one Spark job whose commit is
all-or-nothing, and a rerun of the same run id replaces that run's partition
instead of adding rows twice.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.plans import reports
from marquee.plans.staging import MOVIE_LIST_COLUMNS, decode_failure_counts
from marquee.schemas import REPORT_TABLES
from marquee.sources import snapshots
from marquee.sources.sinks import new_run_id, shared_dir, write_run_partition


def stage_exports(movies: DataFrame, keywords: DataFrame, staging_dir: str) -> tuple[dict, dict]:
    """Write both exports to Parquet once, counting undecodable list cells while writing.

    Returns the decode counts of the movie and keyword exports.
    """
    m_obs, k_obs = Observation("movie_lists"), Observation("keyword_lists")
    movies.observe(m_obs, *decode_failure_counts(movies, MOVIE_LIST_COLUMNS)).write.mode("overwrite").parquet(
        os.path.join(staging_dir, "movies")
    )
    keywords.observe(k_obs, *decode_failure_counts(keywords, ["keywords"])).write.mode("overwrite").parquet(
        os.path.join(staging_dir, "movie_keywords")
    )
    return m_obs.get, k_obs.get


def parquet_report_writer(out_dir: str, run_id: str):
    """Writer storing a report as partition ``run_id`` of ``<out_dir>/<table>`` (replaced on rerun)."""

    def write(report: DataFrame, table: str) -> None:
        write_run_partition(report, os.path.join(out_dir, table), run_id)

    return write


def jdbc_report_writer(url: str, properties: dict[str, str] | None = None, mode: str = "append",
                       num_partitions: int | None = None):
    """Writer appending each report to the database table of the same name over JDBC."""
    from marquee.sources.sinks import append_jdbc

    def write(report: DataFrame, table: str) -> None:
        append_jdbc(report, url, table, properties, mode=mode, num_partitions=num_partitions)

    return write


def all_reports_run(
    spark: SparkSession,
    movies: DataFrame,
    keywords: DataFrame,
    out_dir: str,
    run_id: str | None = None,
    only: list[str] | None = None,
    writer=None,
    parallel_jobs: int = 4,
) -> DataFrame:
    """Build and save the reports; return ``(report, rows)`` with the rows written per table.

    By default report ``X`` is written to ``<out_dir>/<table of X>`` as
    partition ``run_id=<run_id>``; pass ``writer`` (for example
    :func:`jdbc_report_writer`) to write elsewhere, and ``only`` to run a
    subset of the reports.  Up to ``parallel_jobs`` reports are written at
    the same time.  Row counts come from observations taken during the
    writes, so no report is computed twice.
    """
    run_id = run_id or new_run_id()
    write = writer or parquet_report_writer(out_dir, run_id)
    staging_dir = os.path.join(out_dir, "_staging", f"run_id={run_id}")
    m_counts, k_counts = stage_exports(movies, keywords, staging_dir)
    staged = {
        "movies": spark.read.parquet(os.path.join(staging_dir, "movies")),
        "keywords": spark.read.parquet(os.path.join(staging_dir, "movie_keywords")),
    }
    def build_and_write(name: str) -> tuple[str, int]:
        fn, source = reports.SAVED_REPORTS[name]
        table = REPORT_TABLES[name]
        obs = Observation(table)
        write(fn(staged[source]).observe(obs, F.count(F.lit(1)).alias("rows")), table)
        return table, int(obs.get["rows"])

    # The reports are independent Spark jobs; submitting them from a few
    # threads lets the scheduler run them side by side.
    chosen = [n for n in reports.SAVED_REPORTS if not only or n in only]
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_jobs, len(chosen)))) as pool:
        written = list(pool.map(build_and_write, chosen))
    decode = {**m_counts, **k_counts}
    result = spark.createDataFrame(written, "report string, rows bigint")
    return result.withMetadata("report", {"run_id": run_id, "decode_counts": {k: int(v) for k, v in decode.items()}})


def read_report(spark: SparkSession, out_dir: str, table: str, run_id: str | None = None) -> DataFrame:
    """Rows of a saved report table, optionally of one run only."""
    df = spark.read.parquet(os.path.join(out_dir, table))
    return df.where(F.col("run_id") == run_id) if run_id else df


def merge_by_key(fresh: DataFrame, table_path: str, key: list[str]) -> DataFrame:
    """Merge a freshly computed keyed report into a saved keyed table.

    Existing keys take the fresh values, new keys are inserted and keys absent
    from the fresh report are deleted, so the saved table ends equal to the
    fresh report whatever state an earlier (possibly stopped) run left.  The
    merged result is written as a new snapshot; running twice changes nothing.
    """
    spark = fresh.sparkSession
    old = snapshots.read_latest(spark, table_path)
    cols = fresh.columns
    if old is None:
        merged = fresh
    else:
        tagged_old = old.select(*key).withColumn("_old", F.lit(True))
        joined = fresh.withColumn("_new", F.lit(True)).join(tagged_old, key, "full_outer")
        merged = joined.where(F.col("_new")).select(*cols)
    snapshots.write_snapshot(merged, table_path)
    return snapshots.read_latest(spark, table_path)


def report_rerun_upsert(spark: SparkSession, movies: DataFrame, table_path: str) -> DataFrame:
    """Recompute genre counts and merge them by name into the saved ``movies_type_num`` table."""
    return merge_by_key(reports.genre_counts(movies), table_path, ["name"])


def _genre_counts_with_order(movies: DataFrame) -> DataFrame:
    """Genre counts keeping the (export_line, pos) of each name's last element."""
    from marquee.operators.unnest import list_elements

    e = list_elements(movies, "genres", keep=["export_line"]).where(F.col("e.name").isNotNull())
    return e.groupBy(F.col("e.name").alias("name")).agg(
        F.max_by(F.struct(F.col("e.id").alias("id"), "export_line", "pos"), F.struct("export_line", "pos")).alias("last"),
        F.count(F.lit(1)).alias("num"),
    ).select("name", F.col("last.id").alias("id"), "num", F.col("last.export_line").alias("last_line"), F.col("last.pos").alias("last_pos"))


def incremental_genre_counts(movies: DataFrame, state_path: str) -> DataFrame:
    """Add genre counts of export lines above the recorded high line to the saved counts.

    The saved state holds ``(name, id, num, last_line, last_pos, high_line)``;
    ``high_line`` is the highest export_line already counted (0 before the
    first run).  Only rows above it are read - the filter reaches the Parquet
    scan - so reprocessing never counts a line twice.  Returns ``(name, id, num)``.
    """
    spark = movies.sparkSession
    state = snapshots.read_latest(spark, state_path)
    high = 0
    if state is not None:
        high = state.agg(F.max("high_line")).first()[0] or 0
    fresh = movies.where(F.col("export_line") > F.lit(high))
    delta = _genre_counts_with_order(fresh)
    new_high = fresh.agg(F.max("export_line")).first()[0]
    if new_high is None:
        merged = state.drop("high_line") if state is not None else delta
        new_high = high
    elif state is None:
        merged = delta
    else:
        old = state.drop("high_line").alias("o")
        d = delta.alias("d")
        j = old.join(d, "name", "full_outer")
        newer = F.col("d.last_line").isNotNull() & (
            F.col("o.last_line").isNull()
            | (F.struct("d.last_line", "d.last_pos") > F.struct("o.last_line", "o.last_pos"))
        )
        merged = j.select(
            "name",
            F.when(newer, F.col("d.id")).otherwise(F.col("o.id")).alias("id"),
            (F.coalesce(F.col("o.num"), F.lit(0)) + F.coalesce(F.col("d.num"), F.lit(0))).alias("num"),
            F.when(newer, F.col("d.last_line")).otherwise(F.col("o.last_line")).alias("last_line"),
            F.when(newer, F.col("d.last_pos")).otherwise(F.col("o.last_pos")).alias("last_pos"),
        )
    snapshots.write_snapshot(merged.withColumn("high_line", F.lit(new_high).cast("bigint")), state_path)
    return snapshots.read_latest(spark, state_path).select("name", "id", "num")


def dataset_key(data_dir: str) -> str:
    """Stable folder name for state that belongs to one input folder."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]


# Layout version of saved tables and streaming checkpoints.  Streaming state
# can only be resumed by the plan that wrote it, so a change of a stateful
# plan moves its folders to a new version instead of resuming old state.
STATE_LAYOUT = "v3"


def state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder for a job's saved tables under the shared checkpoint folder."""
    return shared_dir(spark, "marquee", STATE_LAYOUT, job, dataset_key(data_dir))


DEFAULT_VIEW_SQL = """
SELECT c.name AS genre, c.num AS occurrences, r.revenue, v.vote
FROM genre_counts c
LEFT JOIN genre_revenue r ON r.type = c.name
LEFT JOIN genre_votes v ON v.type = c.name
"""


def register_views(spark: SparkSession, movies: DataFrame, keywords: DataFrame, ratings: DataFrame | None = None) -> list[str]:
    """Register the exports and the saved reports as temporary views; return the view names."""
    views = {"movies": movies, "movie_keywords": keywords}
    if ratings is not None:
        views["ratings"] = ratings
    views.update(
        genre_counts=reports.genre_counts(movies),
        yearly_counts=reports.yearly_count_revenue(movies),
        genre_year_counts=reports.genre_year_counts(movies),
        country_counts=reports.country_counts(movies),
        country_counts_named=reports.country_counts_named(movies),
        genre_revenue=reports.genre_revenue(movies),
        genre_votes=reports.genre_avg_vote(movies),
        runtime_revenue=reports.runtime_revenue(movies),
        runtime_votes=reports.runtime_vote(movies),
        keyword_counts=reports.keyword_counts(keywords),
        country_company_counts=reports.country_company_counts(movies),
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_over_views(spark: SparkSession, movies: DataFrame, keywords: DataFrame, sql: str = DEFAULT_VIEW_SQL,
                   ratings: DataFrame | None = None) -> DataFrame:
    """Answer ad hoc SQL over the registered export and report views."""
    register_views(spark, movies, keywords, ratings)
    return spark.sql(sql)
