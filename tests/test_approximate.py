"""Sketch-based and sampling jobs within their stated error bounds."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from reelstats.plans import genres
from reelstats.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _frames(root):
    r = pd.read_parquet(tables.table_path(root, "ratings"))
    g = pd.read_parquet(tables.table_path(root, "movie_genres"))
    return r, g


def test_distinct_raters_within_five_percent(spark, root):
    r, g = _frames(root)
    exact = r.merge(g, on="movie_id").groupby("genre").user_id.nunique()
    got = {x["genre"]: x["est_users"] for x in genres.approx_distinct_raters_per_genre_job(spark, root).collect()}
    assert set(got) == set(exact.index)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_median_rank_bounds(spark, root):
    r, g = _frames(root)
    pairs = r[r.rating.notna()].merge(g, on="movie_id")
    got = {x["genre"]: x for x in genres.approx_median_rating_per_genre_job(spark, root).collect()}
    for genre, grp in pairs.groupby("genre"):
        n = len(grp)
        row = got[genre]
        v = row["approx_median"]
        assert row["n_ratings"] == n
        assert (grp.rating == v).any()
        assert (grp.rating < v).sum() <= 0.51 * n and (grp.rating <= v).sum() >= 0.49 * n
