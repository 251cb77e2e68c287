"""Raw-line parsers against plain-Python parsers, on made-up tricky lines and on the delivered lines."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from reelstats.sources import lines, tables
from tests import brute
from tests.conftest import bag

# Made-up delivery lines covering each rule.
RATING_LINES = [
    "1,2,3.5,1700000000",
    "1,2,3.5",
    "1,2,3.5,",
    " 1 , 2 ,\t3.5\t, 1700000000 ",
    '"1","2","3.5","1700000000"',
    '"1","2","3.5"x',
    '"1,2,3.5',
    "user_id,movie_id,rating,ts",
    "",
    "1,2",
    "tt1,2,3.5",
    "1,2,NaN",
    "1,2,",
    "1,2,3.5,1700000000.0",
    "1;2;3.5;1700000000",
    "99999999999999999999,2,3.5",
    "-1,-1,-1.0,0",
    "1,2,3.5,1700000000,extra,more",
    "1,2,3.5,1700000000\r",
    "1,2,3.5\r\r",
    "1,2,+3.5",
    '1,2,"3.5 "',
    '"1""",2,3',
]

MOVIE_LINES = [
    '10,"Title, with comma","say ""hi""",2001-01-01,,100,200,1.5',
    "11,Plain,summary,2001,,,,",
    '12,"Needless",s,2001-01-01,x,1,2,3',
    "13,T,s,2001-01-01,,123.0,200,1",
    "14,T,s,2001-01-01,,1,n/a,1",
    "15,T,s,2001-01-01",
    '16,"unterminated,s,2001-01-01,,1,2,3',
    "17,T, lead and trail ,2001-01-01,,1,2,3,extra,more",
    "",
    ",T,s,2001,,1,2,3",
    "18,T,s,2001,,1,2,abc",
    '19,"",s,2001,,1,2,-0.5',
]


def test_rating_lines_match_plain_parser(spark):
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(RATING_LINES)], tables.LINES_SCHEMA)
    got = bag(
        lines.parse_rating_lines(df).where("valid").select("user_id", "movie_id", "rating", "rated_at").collect()
    )
    expected = bag([r for r in map(brute.rating_line, RATING_LINES) if r])
    assert got == expected
    assert len(expected) == 10


def test_movie_lines_match_plain_parser(spark):
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(MOVIE_LINES)], tables.LINES_SCHEMA)
    cols = [f.name for f in tables.MOVIES_SCHEMA.fields]
    got = bag(lines.parse_movie_lines(df).where("valid").select(*cols).collect())
    expected = bag([r for r in map(brute.movie_line, MOVIE_LINES) if r])
    assert got == expected
    assert {r[0] for r in expected} == {10, 11, 12, 17, 19}


def test_split_lines_match_plain_split(spark):
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(RATING_LINES)], tables.LINES_SCHEMA)
    got = bag(lines.split_rating_lines(df).select("user_id", "movie_id", "rating", "n_fields").collect())
    assert got == bag([brute.split_line(s) for s in RATING_LINES])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivered_lines(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rl = [r["line"] for r in pq.read_table(tables.table_path(root, "rating_lines")).to_pylist()]
    ml = [r["line"] for r in pq.read_table(tables.table_path(root, "movie_lines")).to_pylist()]
    got = lines.parse_rating_lines(tables.load_table(spark, root, "rating_lines"))
    assert bag(got.where("valid").select("user_id", "movie_id", "rating", "rated_at").collect()) == bag(
        [r for r in map(brute.rating_line, rl) if r]
    )
    assert got.count() == len(rl)
    cols = [f.name for f in tables.MOVIES_SCHEMA.fields]
    got_m = lines.parse_movie_lines(tables.load_table(spark, root, "movie_lines")).where("valid").select(*cols)
    assert bag(got_m.collect()) == bag([r for r in map(brute.movie_line, ml) if r])
    split = lines.split_rating_lines(tables.load_table(spark, root, "rating_lines"))
    assert bag(split.select("user_id", "movie_id", "rating", "n_fields").collect()) == bag(map(brute.split_line, rl))
