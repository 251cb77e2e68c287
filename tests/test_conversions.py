"""CSV round trips and conversions: lossless, never overwriting, rerun-safe."""

from __future__ import annotations

import pytest

from reelstats.plans import catalogue, conversions, genres
from reelstats.session import new_run_dir, path_exists
from reelstats.sources import tables
from tests.conftest import bag


def test_round_trip_jobs_equal_parquet_answers(spark, odd_root):
    t = conversions.csv_round_trip(spark, odd_root, new_run_dir(spark, "rt"))
    for name in ("movies", "movie_genres", "ratings"):
        assert bag(t[name].collect()) == bag(tables.load_table(spark, odd_root, name).collect())
    assert bag(genres.top_reviewer_by_genre(t["ratings"], t["movie_genres"], t["movies"]).collect()) == bag(
        genres.top_reviewer_by_genre_job(spark, odd_root).collect()
    )
    assert bag(catalogue.summary_length_by_period(t["movies"], t["movie_genres"]).collect()) == bag(
        catalogue.summary_length_by_period_job(spark, odd_root).collect()
    )


def test_conversion_never_overwrites_and_reruns_once(spark, odd_root):
    out = new_run_dir(spark, "conv")
    lines = tables.load_table(spark, odd_root, "rating_lines")
    rows, quarantine = conversions.convert_rating_lines(spark, lines, out)
    n, q = rows.count(), quarantine.count()
    assert n + q == lines.count()
    again, _ = conversions.convert_rating_lines(spark, lines.limit(10), out)
    assert again.count() == n
    assert path_exists(spark, f"{out}/quarantine")
    assert set(quarantine.columns) == {"drop_file", "line_no", "line"}


def test_genre_bridge_conversion_is_lossless(spark, odd_root):
    g = tables.movie_genres(spark, odd_root)
    out = conversions.movie_genres_csv_to_parquet(spark, g, new_run_dir(spark, "mg"))
    assert out.schema == tables.MOVIE_GENRES_SCHEMA or [f.dataType for f in out.schema] == [
        f.dataType for f in tables.MOVIE_GENRES_SCHEMA
    ]
    assert bag(out.collect()) == bag(g.collect())


def test_parquet_names_and_named_tables(spark, small_root):
    df = tables.read_parquet(spark, tables.table_path(small_root, "movie_genres"), ["id", "g"])
    assert df.columns == ["id", "g"]
    tables.register_tables(bridge_rows=df)
    n = spark.sql("SELECT count(*) FROM bridge_rows").first()[0]
    assert n == tables.movie_genres(spark, small_root).count()
    spark.catalog.dropTempView("bridge_rows")
