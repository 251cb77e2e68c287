"""Refreshes of the catalogue and the log, and joins and products in blocks, against plain comparisons."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from reelstats.operators.joins import blocked_join
from reelstats.plans import refresh
from reelstats.session import new_run_dir
from reelstats.sources import lines, tables
from tests.conftest import bag


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_catalogue_takes_the_newest_version_of_each_movie(spark, scale, request):
    root = request.getfixturevalue(scale)
    movies, delivered = tables.movies(spark, root), tables.load_table(spark, root, "movie_lines")
    out = refresh.refresh_catalogue(movies, delivered, new_run_dir(spark, "refresh"))
    newest = {}
    for r in sorted(lines.parse_movie_lines(delivered).where("valid").collect(), key=lambda r: (r.drop_file.encode(), r.line_no)):
        newest[r.movie_id] = tuple(r[c] for c in movies.columns)
    assert len(newest) > 3
    expected = [r for r in movies.collect() if r.movie_id not in newest] + list(newest.values())
    assert bag(out["movies"].collect()) == bag(expected)
    assert out["quarantine"].count() == delivered.count() - lines.parse_movie_lines(delivered).where("valid").count() > 0
    again = refresh.refresh_catalogue(out["movies"], delivered, new_run_dir(spark, "refresh"))
    assert bag(again["movies"].collect()) == bag(expected)


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_log_takes_each_new_rating_once(spark, scale, request):
    root = request.getfixturevalue(scale)
    delivered, ratings = tables.load_table(spark, root, "rating_lines"), tables.ratings(spark, root)
    valid = lines.parse_rating_lines(delivered).where("valid").select(ratings.columns)
    ratings = ratings.union(valid.limit(40)).union(valid.limit(20))  # some are in the log already, some twice
    out = refresh.refresh_log(ratings, delivered, new_run_dir(spark, "refresh"))["ratings"]
    old, new = [tuple(r) for r in ratings.collect()], {tuple(r) for r in valid.collect()}
    expected = old + list(new - set(old))
    assert len(expected) > len(old) and bag(out.collect()) == bag(expected)
    assert bag(refresh.refresh_log(out, delivered, new_run_dir(spark, "refresh"))["ratings"].collect()) == bag(expected)


def test_reports_are_the_same_after_a_second_delivery(spark, small_root):
    folder = new_run_dir(spark, "reports")
    rows = refresh.deliveries_to_reports_job(spark, small_root, folder).collect()
    assert len({(r.report, r.item) for r in rows}) == len(rows) and len({r.report for r in rows}) == 5
    ratings = refresh.refresh_log(spark.read.parquet(f"{folder}/log/ratings"), tables.load_table(spark, small_root, "rating_lines"), f"{folder}/log2")["ratings"]
    movies = spark.read.parquet(f"{folder}/catalogue/movies")
    assert bag(refresh.publish_reports(movies, tables.movie_genres(spark, small_root), ratings, f"{folder}/again").collect()) == bag(rows)


def test_blocked_join_has_the_pairs_of_the_flat_join_in_bounded_lists(spark, monkeypatch):
    # made-up keys: a hot one on both sides, some small ones, repeated rows, and null keys
    big = [(k % 7, i) for i in range(700) for k in [i if i % 3 == 0 else 1]] + [(None, 1), (9, 1), (-1, 5), (-1, 5)]
    small = [(1, f"s{i}") for i in range(60)] + [(k, "x") for k in (0, 2, 3, -1, -1, 8, None)]
    big_rows, small_rows = spark.createDataFrame(big, "k long, v long"), spark.createDataFrame(small, "k long, name string")
    expected = Counter((a[0], a, b) for a in big for b in small if a[0] is not None and a[0] == b[0])
    for at_once in (100_000, 50):
        monkeypatch.setattr("reelstats.operators.joins.NUMBERED_AT_ONCE", at_once)
        for most in (100, 1):
            rows = blocked_join(small_rows, big_rows, "k", "k", most).collect()
            assert Counter((r.k, tuple(p.big), tuple(p.small)) for r in rows for p in r.pairs) == expected
            assert max(r.n_pairs for r in rows) <= most and all(r.n_pairs == len(r.pairs) > 0 and r.block > 0 for r in rows)
            assert len({(r.k, r.block) for r in rows}) == len(rows)
            totals = Counter(k for k, _, _ in expected.elements())
            assert all(sum(r.k == k for r in rows) == 1 and [r.block for r in rows if r.k == k] == [1] for k, n in totals.items() if n <= most)
