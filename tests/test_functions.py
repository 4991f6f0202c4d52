"""Column functions on small made-up cells, including malformed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.functions import decode_list, decode_raw, rating, release_year, runtime_minutes, whole_number
from marquee.functions.lists import is_unusable
from marquee.plans import reports

CELLS = [
    ("[{'id': 18, 'name': 'Drama'}, None]", [(18, "Drama"), None]),
    ('[{"id": 18, "name": "Drama"}, null]', [(18, "Drama"), None]),
    ("[{'id': 35, 'name': None}]", [(35, None)]),
    ("{'id': 35, 'name': 'Comedy'}", [(35, "Comedy")]),
    ("[{'id': '18', 'name': 'Drama'}]", [(None, "Drama")]),
    ("[{'id': 7, 'name': \"kid's toy\"}]", [(7, "kid's toy")]),
    ("[{'id': 1, 'name': 'None of, None]'}]", [(1, "None of, None]")]),
    ("[{'id': 1, 'name': 'x', 'extra': [1, 2]}]", [(1, "x")]),
    ("[]", []),
    ("[{'id': 18, 'name': 'Dra", "unusable"),
    ("[{id: 28, name: 'Action'}]", "unusable"),
    ("[{'id': 5,}]", "unusable"),
    ("not a list", "unusable"),
    ("False", "unusable"),
    ("4.3", "unusable"),
    ("nan", "unusable"),
    ("None", "unusable"),
    ("", "unusable"),
    ("[1, 2]", "unusable"),
    ("[{'id': 1, 'name': 3}, {'id': 2, 'name': true}, {'id': 3, 'name': ['x']}]", [(1, None), (2, None), (3, None)]),
    ("[{'id': 1, 'name': True}]", "unusable"),
    ('[{"id": 4, "name": {"first": "x"}}, {"id": 5.5, "name": "y"}]', [(4, None), (None, "y")]),
]


@pytest.mark.parametrize("cell,expected", CELLS)
def test_decode_genre_cells(spark, cell, expected):
    df = spark.createDataFrame([(cell,)], "genres string")
    row = df.select(decode_raw("genres", "genres").alias("raw"), is_unusable("genres").alias("bad")).first()
    if expected == "unusable":
        assert row.raw is None and row.bad
    else:
        got = [None if e is None else (e.id, e.name) for e in row.raw]
        assert got == expected and not row.bad
        kept = df.select(decode_list("genres").alias("l")).first().l
        assert [(e.id, e.name) for e in kept] == [e for e in expected if e is not None]


def test_null_cell_is_not_a_failure(spark):
    df = spark.createDataFrame([(None,)], "genres string")
    row = df.select(decode_raw("genres", "genres").alias("raw"), is_unusable("genres").alias("bad")).first()
    assert row.raw is None and row.bad is False


@pytest.mark.parametrize("text,whole,vote,minutes", [
    ("81", 81, 81.0, 81),
    ("81.0", None, 81.0, 81),
    ("81.5", None, 81.5, None),
    ("-3", None, None, -3),
    ("+5", None, None, 5),
    (" 300", None, None, None),
    ("1.5e6", None, None, None),
    ("12,000", None, None, None),
    ("NaN", None, None, None),
    (".5", None, 0.5, None),
    ("5.", None, 5.0, None),
    ("1.2.3", None, None, None),
    ("9223372036854775807", 9223372036854775807, 9.223372036854776e18, None),
    ("99999999999999999999", None, 1e20, None),
    ("120 min", None, None, None),
    ("81\n", None, None, None),
    ("", None, None, None),
])
def test_number_cells(spark, text, whole, vote, minutes):
    row = spark.createDataFrame([(text,)], "c string").select(
        whole_number("c").alias("w"), rating("c").alias("v"), runtime_minutes("c").alias("m")
    ).first()
    assert (row.w, row.v, row.m) == (whole, vote, minutes)


@pytest.mark.parametrize("date,year", [("1995/10/30", "1995"), ("1995-10-30", "1995-10-30"), ("10/30/1995", "10"),
                                       ("", ""), (None, None)])
def test_release_year(spark, date, year):
    assert spark.createDataFrame([(date,)], "d string").select(release_year("d").alias("y")).first().y == year


def test_last_label_can_be_null(spark):
    # Made-up rows: the later element of each name lacks the labelled field.
    df = spark.createDataFrame([
        (1, 1, "[{'id': 18, 'name': 'Drama'}]", "[{'iso_3166_1': 'US', 'name': 'USA'}]"),
        (2, 2, "[{'name': 'Drama'}]", "[{'iso_3166_1': 'US'}]"),
    ], "export_line long, id long, genres string, production_countries string")
    assert [tuple(r) for r in reports.genre_counts(df).collect()] == [("Drama", None, 2)]
    assert [tuple(r) for r in reports.country_counts_named(df).collect()] == [("US", None, 2)]


def test_last_label_ignores_partitioning(spark):
    rows = [(i, i, f"[{{'id': {i}, 'name': 'Drama'}}]") for i in range(1, 200)]
    df = spark.createDataFrame(rows, "export_line long, id long, genres string")
    for parts in (1, 7, 13):
        shuffled = df.repartition(parts, F.rand(seed=parts))
        assert reports.genre_counts(shuffled).first().id == 199


def test_revenue_sum_overflow_is_an_error(spark):
    from pyspark.errors import PySparkException

    df = spark.createDataFrame(
        [(1, 1, "1995/1/1", "9223372036854775807"), (2, 2, "1995/2/2", "1")],
        "export_line long, id long, release_date string, revenue string",
    )
    with pytest.raises((PySparkException, Exception), match="(?i)overflow"):
        reports.yearly_count_revenue(df).collect()
