"""Small hand-built tables with the awkward cases the jobs must handle.

All rows are made up for the tests: quoted commas, a doubled quote, non-ASCII
text, a date with a time-zone offset, missing dates and summaries, zero money,
revenue above 2^31, a repeated catalogue row, a genre without a catalogue movie,
tied users and an orphan rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources import tables

MOVIES = [
    (1, "Alpha, Part 1", "a b c", "2000-06-01", None, 100, 300, 5.0),
    (2, "Beta", None, "2000-07-01", None, 50, 150, 9.0),
    (3, "千の海", "a  b", "2005-01-01T00:00:00.000+02:00", None, 0, 500, 9.0),
    (4, "Delta", 'say "hi, you"', "2019-12-31", None, 1000, 3000000000, 1.0),
    (5, "Epsilon", "x", "1999-12-31", None, 10, 20, 2.0),
    (6, "Zeta", "x y", None, None, 10, 20, 2.0),
    (7, "Eta", "x y z w", "2020-01-01", None, 10, 0, 3.0),
    (8, "Theta", "p q", "2004-12-31", None, 200, 100, 4.0),
    (8, "Theta", "p q", "2004-12-31", None, 200, 100, 4.0),
]

MOVIE_GENRES = [
    (1, "Drama"),
    (1, "Comedy"),
    (2, "Drama"),
    (3, "Drama"),
    (4, "Drama"),
    (4, "Comedy"),
    (5, "Drama"),
    (6, "Drama"),
    (7, "Drama"),
    (8, "Comedy"),
    (9, "Western"),
]

RATINGS = [
    (10, 1, 5.0),
    (10, 2, 5.0),
    (10, 3, 1.0),
    (10, 4, 1.0),
    (20, 1, 4.0),
    (20, 8, 3.5),
    (30, 9, 0.5),
    (40, 99, 4.5),
]


def movies(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MOVIES, tables.MOVIES_SCHEMA)


def movie_genres(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MOVIE_GENRES, tables.MOVIE_GENRES_SCHEMA)


def ratings(spark: SparkSession) -> DataFrame:
    import datetime as dt

    t0 = dt.datetime(2010, 1, 1)
    rows = [(u, m, r, t0 + dt.timedelta(hours=i)) for i, (u, m, r) in enumerate(RATINGS)]
    return spark.createDataFrame(rows, tables.RATINGS_SCHEMA)
