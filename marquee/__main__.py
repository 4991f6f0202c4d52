"""Command line: run one job over a folder of Parquet tables.

    python -m marquee JOB DATA_DIR [--show N] [--out PATH] [--checkpoint-dir DIR] [--master URL]
    python -m marquee reports-to-database DATA_DIR --jdbc-url URL [--jdbc-property KEY=VALUE ...]
    python -m marquee sql DATA_DIR --sql "SELECT ... FROM genre_counts ..." [--show N]

``--out`` writes the result as Parquet; ``--show`` prints the first rows.
``reports-to-database`` builds the ten saved reports from one read of each
export and appends each to the database table of its name.  ``sql`` registers
the exports (``movies``, ``movie_keywords``, ``ratings``) and the reports
(``genre_counts``, ``yearly_counts``, ``genre_year_counts``, ``country_counts``,
``country_counts_named``, ``genre_revenue``, ``genre_votes``,
``runtime_revenue``, ``runtime_votes``, ``keyword_counts``,
``country_company_counts``) as views and runs the given query.
"""

from __future__ import annotations

import argparse
import inspect

from marquee import jobs
from marquee.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def reports_to_database(spark, data_dir: str, url: str, properties: dict[str, str]):
    """Run all saved reports and append them to the database at ``url``."""
    from marquee.plans import runs
    from marquee.sources.exports import keywords, movies

    writer = runs.jdbc_report_writer(url, properties)
    out_dir = runs.state_dir(spark, "reports", data_dir)
    return runs.all_reports_run(spark, movies(spark, data_dir), keywords(spark, data_dir), out_dir, writer=writer)


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="marquee", description="Run a movie-catalogue job.")
    parser.add_argument("job", choices=sorted(registry) + ["reports-to-database", "sql"])
    parser.add_argument("data_dir", help="folder holding movies.parquet, movie_keywords.parquet, ratings.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and saved tables")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--jdbc-url", help="database URL for reports-to-database")
    parser.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE",
                        help="JDBC connection property, e.g. driver=..., user=...")
    parser.add_argument("--sql", help="query for the sql command")
    args = parser.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, app_name=f"marquee-{args.job}", conf=conf)
    if args.job == "sql":
        if not args.sql:
            parser.error("sql needs --sql")
        from marquee.plans.runs import sql_over_views
        from marquee.sources.exports import keywords, movies, ratings

        result = sql_over_views(spark, movies(spark, args.data_dir), keywords(spark, args.data_dir), args.sql,
                                ratings=ratings(spark, args.data_dir))
    elif args.job == "reports-to-database":
        if not args.jdbc_url:
            parser.error("reports-to-database needs --jdbc-url")
        props = dict(p.split("=", 1) for p in args.jdbc_property)
        result = reports_to_database(spark, args.data_dir, args.jdbc_url, props)
    else:
        result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
