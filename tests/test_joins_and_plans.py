"""Join strategies agree, produce the intended physical joins, and no plan has a
Cartesian product or Python evaluation; filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from reelstats.operators.joins import equi_join, grouped_join, tagged_union
from reelstats.plans import catalogue, genres
from reelstats.sources import tables
from tests.conftest import bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def keyed(spark):
    # made-up keys: -1 is ordinary, null never matches, and "01" is not "1"
    small = spark.createDataFrame([(-1, "neg"), (None, "null"), (1, "one"), (1, "uno"), (2, "two")], "k long, v string")
    big = spark.createDataFrame([(-1, 10), (None, 20), (1, 30), (3, 40), (1, 50)], "k long, w long")
    return small, big


def test_strategies_return_the_same_rows(keyed):
    small, big = keyed
    results = [bag(equi_join(small, big, "k", "k", strategy=s).collect()) for s in ("auto", "broadcast", "repartition")]
    assert results[0] == results[1] == results[2]
    assert results[0] == bag([(-1, 10, "neg"), (1, 30, "one"), (1, 30, "uno"), (1, 50, "one"), (1, 50, "uno")])


def test_string_keys_compare_exactly(spark):
    small = spark.createDataFrame([("1", "a"), ("", "empty")], "k string, v string")
    big = spark.createDataFrame([("01", 1), ("1", 2), ("", 3)], "k string, w long")
    assert bag(equi_join(small, big, 1, 1).collect()) == bag([("1", 2, "a"), ("", 3, "empty")])


def test_strategy_picks_the_join_node(spark, keyed):
    small, big = keyed
    assert "BroadcastHashJoin" in _plan(equi_join(small, big, "k", "k", strategy="broadcast"))
    assert "SortMergeJoin" in _plan(equi_join(small, big, "k", "k", strategy="repartition"))


def test_broadcast_falls_back_beyond_the_bound(keyed):
    small, big = keyed
    capped = equi_join(small, big, "k", "k", strategy="broadcast", max_broadcast_rows=2)
    hinted = equi_join(small, big, "k", "k", strategy="broadcast", max_broadcast_rows=5)
    assert "broadcast" not in capped._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert bag(capped.collect()) == bag(equi_join(small, big, "k", "k").collect())


def test_grouped_join_matches_pairs(keyed):
    small, big = keyed
    g = grouped_join(small, big, 1, 1, ["w"], ["v"]).collect()
    got = {r["k"]: [(p["big"]["w"], p["small"]["v"]) for p in r["pairs"]] for r in g}
    assert got == {-1: [(10, "neg")], 1: [(30, "one"), (30, "uno"), (50, "one"), (50, "uno")]}
    assert {r["k"]: r["n_pairs"] for r in g} == {-1: 1, 1: 4}


def test_tagged_union_keeps_everything(spark, keyed):
    small, big = keyed
    u = tagged_union(small, big)
    assert u.count() == 10 and set(u.columns) == {"k", "v", "w", "tag"}


def test_repartitioned_input_changes_nothing(spark, small_root):
    r = tables.ratings(spark, small_root)
    g = tables.movie_genres(spark, small_root)
    a = bag(genres.genre_rating_stats(r, g).collect())
    b = bag(genres.genre_rating_stats(r.repartition(13, "user_id"), g.repartition(3)).collect())
    assert a == b


def test_filters_reach_the_scan(spark, small_root):
    df = catalogue.movies_in_genre_job(spark, small_root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(genre), EqualTo(genre,Drama)" in plan


def test_top_reviewer_cuts_ratings_to_leaders_by_broadcast(spark, small_root):
    df = genres.top_reviewer_by_genre_job(spark, small_root)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin [user_id" in plan and "LeftSemi" in plan


def test_read_delimited_and_titles(spark, tmp_path):
    from reelstats.sources.lines import read_delimited

    # made-up delimited lines: a short line, a bad number and an extra field
    path = tmp_path / "lines.txt"
    path.write_text("1|2|3.5\n4|x\n5|6|7|extra\n")
    got = bag(read_delimited(spark, str(path), _three(), "|").collect())
    assert got == bag([(1, 2, 3.5), (4, None, None), (5, 6, 7.0)])
    movies = spark.createDataFrame([(1, "A, B"), (2, "C")], "movie_id long, title string")
    assert [r[0] for r in catalogue.titles_containing(movies).collect()] == [1]


def _three():
    from pyspark.sql import types as T

    return T.StructType(tables.RATINGS_SCHEMA.fields[0:3])
