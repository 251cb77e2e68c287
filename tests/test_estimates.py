"""Estimated takings: better than the mean on rows never learned from, and blind to their own revenue."""

from __future__ import annotations

import os
from math import log, sqrt

from pyspark.sql import functions as F

from reelstats.plans.estimates import missing_revenue_estimates
from reelstats.sources import tables


def test_estimates_beat_the_mean_on_unseen_movies(spark, data_dir):
    for scale in ("sf0.01", "sf0.1"):
        movies = tables.movies(spark, os.path.join(data_dir, scale))
        rows = missing_revenue_estimates(movies).collect()
        learned = [r.revenue for r in movies.where("cost > 0 and revenue > 0 and pmod(movie_id, 5) != 0").collect()]
        assert len(rows) == movies.where("cost > 0").count() - len(learned) and all(r.est_revenue > 0 for r in rows)
        mean = sum(map(log, learned)) / len(learned)
        known = [r for r in rows if r.revenue > 0]
        error = sqrt(sum((log(r.est_revenue) - log(r.revenue)) ** 2 for r in known) / len(known))
        assert len(known) > 10 and error < 0.8 * sqrt(sum((mean - log(r.revenue)) ** 2 for r in known) / len(known))


def test_estimates_ignore_the_revenue_of_their_row(spark, odd_root):
    movies = tables.movies(spark, odd_root)
    changed = movies.withColumn("revenue", F.when(F.pmod("movie_id", F.lit(5)) == 0, F.lit(77)).otherwise(F.col("revenue")))
    one, other = ({(r.movie_id, r.cost, round(r.est_revenue, 3)) for r in missing_revenue_estimates(m).where("pmod(movie_id, 5) = 0").collect()} for m in (movies, changed))
    assert one == other and one
    assert missing_revenue_estimates(movies.limit(0)).count() == 0
