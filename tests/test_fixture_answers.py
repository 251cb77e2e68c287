"""Hand-worked answers over the small made-up tables in ``tests/fixtures.py``."""

from __future__ import annotations

import pytest

from reelstats.plans import catalogue, genres
from tests import fixtures as fx
from tests.conftest import bag


@pytest.fixture(scope="module")
def t(spark):
    return {"movies": fx.movies(spark), "movie_genres": fx.movie_genres(spark), "ratings": fx.ratings(spark)}


def test_most_profitable_keeps_all_ties_and_losses(t):
    got = bag(catalogue.most_profitable_by_year(t["movies"], ties="all").collect())
    assert got == bag(
        [
            (2000, "Alpha, Part 1", 200.0),
            (2000, "Beta", 200.0),
            (2004, "Theta", -50.0),
            (2004, "Theta", -50.0),
            (2019, "Delta", 299999900.0),
        ]
    )


def test_most_profitable_one_per_year(t):
    got = bag(catalogue.most_profitable_by_year(t["movies"], ties="one").collect())
    assert got == bag(
        [(2000, 1, "Alpha, Part 1", 200.0), (2004, 8, "Theta", -50.0), (2019, 4, "Delta", 299999900.0)]
    )


def test_genre_stats_weighs_movies_equally(t):
    got = bag(genres.genre_rating_stats(t["ratings"], t["movie_genres"]).collect())
    assert got == bag([("Comedy", 3.0, 3), ("Drama", 2.875, 4), ("Western", 0.5, 1)])


def test_summary_length_missing_as_zero(t):
    got = bag(catalogue.summary_length_by_period(t["movies"], t["movie_genres"]).collect())
    assert got == bag([(1, 1.5), (2, 3.0), (4, 3.0), (5, 4.0)])


def test_summary_length_missing_as_one(t):
    got = dict(catalogue.summary_length_by_period(t["movies"], t["movie_genres"], missing="one").collect())
    assert got[1] == 2.0


def test_summary_length_capped_pools_late_years(t):
    got = dict(catalogue.summary_length_by_period(t["movies"], t["movie_genres"], n_periods=4).collect())
    assert 5 not in got and got[0] == 4.0


def test_top_reviewer_ties_and_popularity(t):
    got = bag(genres.top_reviewer_by_genre(t["ratings"], t["movie_genres"], t["movies"]).collect())
    assert got == bag(
        [
            ("Comedy", 10, 2, "Alpha, Part 1", 5.0, "Delta", 1.0),
            ("Drama", 10, 4, "Beta", 5.0, "千の海", 1.0),
        ]
    )


def test_top_reviewer_counting_after_join(t):
    got = {
        r["genre"]: tuple(r)
        for r in genres.top_reviewer_by_genre(t["ratings"], t["movie_genres"], t["movies"], count_after_join=True).collect()
    }
    assert got["Comedy"] == ("Comedy", 20, 3, "Alpha, Part 1", 4.0, "Theta", 3.5)


def test_movies_in_genre_multiplies_repeats(spark, t):
    doubled = t["movie_genres"].unionByName(spark.createDataFrame([(2, "Drama")], t["movie_genres"].schema))
    got = catalogue.movies_in_genre(t["movies"], doubled, "Drama").where("movie_id = 2").count()
    assert got == 2


def test_genre_user_extremes_null_popularity_loses(spark):
    from reelstats.sources import tables

    # made-up rows: two movies tied on rating, one with a null popularity
    movies = spark.createDataFrame(
        [(1, "A", None, None, None, 0, 0, None), (2, "B", None, None, None, 0, 0, 0.0)], tables.MOVIES_SCHEMA
    )
    bridge_rows = spark.createDataFrame([(1, "G"), (2, "G")], tables.MOVIE_GENRES_SCHEMA)
    rat = spark.createDataFrame([(5, 1, 3.0, None), (5, 2, 3.0, None)], tables.RATINGS_SCHEMA)
    row = genres.genre_user_extremes(rat, bridge_rows, movies).first()
    assert (row["best_title"], row["worst_title"]) == ("B", "B")


def test_audit_operators(t):
    from reelstats.operators.audits import count_keys, duplicate_keys

    assert count_keys(t["movie_genres"], "movie_id").first()[0] == 9
    assert bag(duplicate_keys(t["movies"], ["movie_id"]).collect()) == [(8, 2)]
    assert duplicate_keys(t["ratings"], ["user_id", "movie_id"]).count() == 0
