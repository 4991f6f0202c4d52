"""CSV exports read end to end: small hand-built files with hand-traced results.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from marquee.plans import reports
from marquee.sources.exports import load_csv_exports, read_keywords_csv, read_movies_csv
from marquee.sources.sinks import append_jdbc, read_jdbc, write_csv
from tests.helpers import bag

HEADER = "id,overview,genres,production_companies,production_countries,release_date,revenue,runtime,vote_average\n"

CLEAN = HEADER + """1,"two
lines","[{'id': 14, 'name': 'Fantasy'}, {'id': 35, 'name': 'Comedy'}]","[{'name': 'Alder', 'id': 1}, {'name': 'Birch', 'id': 2}]","[{'iso_3166_1': 'US', 'name': 'USA'}, {'iso_3166_1': 'CN', 'name': 'China'}]",1995/10/30,3000000000,81,7.5
2,plain,"[{'id': 35, 'name': 'Comedy'}]","[{'name': 'Alder', 'id': 1}]","[{'iso_3166_1': 'US', 'name': 'USA'}]",1995/1/2,0,81,7.5
3,plain,"[{'id': 18, 'name': 'Drama'}]",[],"[{'iso_3166_1': 'US', 'name': 'United States'}]",2020/5/6,200,0,0
4,plain,[],"[{'name': 'Birch', 'id': 2}]",[],2020/7/8,50,,6
5,plain,"[{'id': 18, 'name': 'Drama'}, {'id': 17, 'name': 'Drama'}]","[{'name': 'Cedar', 'id': 3}]","[{'iso_3166_1': 'CN', 'name': 'China'}]",2001/3/4,n/a,120,6
6,plain,"[{'id': 14, 'name': 'Fantasy'}]",[],[],1995/12/1,10,95,n/a
"""

DIRTY = HEADER + """1,null date,"[{'id': 18, 'name': 'Drama'}]","[{'name': ""O'Hara Films"", 'id': 4}]","[{'iso_3166_1': 'IE', 'name': 'Ireland'}]",,5,81.0,1.2.3
2,null cells,,,,1999/1/1,,90,
3,bad lists,not a list,False,4.3,1999-02-03,7,abc,5
4,overflow,"[{'id': 18, 'name': 'Drama'}, null]","[{'name': 'Café', 'id': 5}]","[{'iso_3166_1': 'FR', 'name': 'France'}]",1999/4/5,9999999999999999999,-3,.5
5,missing keys,[{'id': 9}],[],[{'name': 'Nowhere'}],1999/6/7,-1,100,8
"""

KEYWORDS = """1,"[{'id': 90, 'name': 'Paris'}, {'id': 7, 'name': ""kid's toy""}]"
2,[]
3,"[{'id': 91, 'name': 'paris'}, {'id': 8, 'name': 'rome, italy'}, {'id': 7, 'name': ""kid's toy""}]"
4,"[{""id"": 90, ""name"": ""Paris""}]"
"""

EXPECTED_CLEAN = {
    "genre_counts": [("Fantasy", 14, 2), ("Comedy", 35, 2), ("Drama", 17, 3)],
    "yearly_count_revenue": [("1995", 3, 3000000010), ("2020", 2, 250)],
    "genre_year_counts": [("Fantasy", "1995", 2), ("Comedy", "1995", 2), ("Drama", "2020", 1), ("Drama", "2001", 2)],
    "country_counts": [("US", 3), ("CN", 2)],
    "country_counts_named": [("US", "United States", 3), ("CN", "China", 2)],
    "genre_revenue": [("Fantasy", 3000000010), ("Comedy", 3000000000), ("Drama", 200)],
    "genre_avg_vote": [("Fantasy", 7.5), ("Comedy", 7.5), ("Drama", 4.0)],
    "runtime_revenue": [(81, 3000000000), (81, 0), (95, 10)],
    "runtime_vote": [(81, 7.5), (81, 7.5), (120, 6.0)],
    "country_company_counts": [("USA", "Alder", 2), ("China", "Cedar", 1)],
}

EXPECTED_DIRTY = {
    "genre_counts": [("Drama", 18, 2)],
    "yearly_count_revenue": [("1999-02-03", 1, 7)],
    "genre_year_counts": [("Drama", "1999", 1), (None, "1999", 1)],
    "country_counts": [("IE", 1), ("FR", 1), (None, 1)],
    "country_counts_named": [("IE", "Ireland", 1), ("FR", "France", 1)],
    "genre_revenue": [("Drama", 5)],
    "genre_avg_vote": [("Drama", 0.5), (None, 8.0)],
    "runtime_revenue": [(81, 5)],
    "runtime_vote": [(100, 8.0)],
    "country_company_counts": [("Ireland", "O'Hara Films", 1), ("France", "Café", 1)],
}


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.mark.parametrize("text,expected", [(CLEAN, EXPECTED_CLEAN), (DIRTY, EXPECTED_DIRTY)], ids=["clean", "dirty"])
def test_reports_over_csv_movies(spark, scratch_dir, text, expected):
    movies = read_movies_csv(spark, _write(scratch_dir, "movies.csv", text))
    assert movies.count() == text.count("\n") - 1 - text.count('"two\nlines"')
    for fn, rows in expected.items():
        assert bag(getattr(reports, fn)(movies)) == bag(spark.createDataFrame(rows, getattr(reports, fn)(movies).schema)), fn


def test_multiline_cell_is_kept_whole(spark, scratch_dir):
    movies = read_movies_csv(spark, _write(scratch_dir, "movies.csv", CLEAN))
    assert movies.where("id = 1").first().overview == "two\nlines"
    assert movies.columns[:2] == ["export_line", "id"]


def test_keyword_csv_counts(spark, scratch_dir):
    kw = read_keywords_csv(spark, _write(scratch_dir, "keywords.csv", KEYWORDS))
    got = {r.keyword: r.num for r in reports.keyword_counts(kw).collect()}
    assert got == {"Paris": 2, "paris": 1, "kid's toy": 2, "rome, italy": 1}


def test_empty_export_gives_empty_reports(spark, scratch_dir):
    movies = read_movies_csv(spark, _write(scratch_dir, "movies.csv", HEADER))
    for name, (fn, source) in reports.SAVED_REPORTS.items():
        if source == "movies":
            assert fn(movies).count() == 0, name


def test_report_round_trip_through_embedded_database(spark, scratch_dir):
    movies = read_movies_csv(spark, _write(scratch_dir, "movies.csv", CLEAN))
    url = "jdbc:derby:memory:reports;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    report = reports.genre_counts(movies)
    append_jdbc(report, url, "movies_type_num", props)
    append_jdbc(report, url, "movies_type_num", props)
    back = read_jdbc(spark, url, "movies_type_num", props)
    rows = sorted(tuple(r) for r in back.collect())
    once = sorted(tuple(r) for r in report.collect())
    assert rows == sorted(once + once)


def test_every_cell_survives_csv(spark, scratch_dir):
    """Line breaks, quotes, backslashes, outer spaces and the difference between null and empty text."""
    cells = [None, "", " ", " a ", "\n", "two\nlines", "\r\n", "a\rb", "\\", "a\\", '\\"', '"', '""', "','", "a,b", '"a",\n"b"', "#c", "null", "\t", "é😀", "81.0", "﻿"]
    rows = [(10 * i, i, c, cells[(i + 3) % len(cells)], cells[(i + 7) % len(cells)]) for i, c in enumerate(cells)]
    movies = spark.createDataFrame(rows, "export_line long, id long, title string, overview string, genres string")
    keywords = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "id long, keywords string")
    write_csv(movies.select("genres", "title", "id", "overview", "export_line").repartition(3), f"{scratch_dir}/movies.csv")
    write_csv(keywords.repartition(2), f"{scratch_dir}/movie_keywords.csv", header=False)
    read = load_csv_exports(spark, scratch_dir, f"{scratch_dir}/tables")
    assert bag(read.select(movies.columns)) == bag(movies)
    assert bag(spark.read.parquet(f"{scratch_dir}/tables/movie_keywords.parquet")) == bag(keywords)
