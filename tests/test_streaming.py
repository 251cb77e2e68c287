"""Streams fed in several files and restarted part-way give the same final
result as the batch job over all rows, with nothing lost or written twice."""

from __future__ import annotations

import pytest

from reelstats.plans import conversions, genres
from reelstats.session import new_run_dir
from reelstats.sources import tables
from reelstats.streaming import jobs as sj
from tests.conftest import bag


def _split_table(spark, src_root, name, parts, dst_root):
    """Write table ``name`` as ``parts`` files of a folder table, in row order chunks."""
    df = tables.load_table(spark, src_root, name)
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    folder = tables.table_path(dst_root, name)
    chunks = [rows[i : i + size] for i in range(0, len(rows), size)]
    return df, folder, chunks


def _deliver(spark, schema, folder, chunk, i):
    spark.createDataFrame(chunk, schema).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/part-{i:04d}")


@pytest.fixture()
def feed(spark, small_root):
    root = new_run_dir(spark, "feed")
    for name in ("movies", "movie_genres"):
        tables.load_table(spark, small_root, name).write.parquet(tables.table_path(root, name))
    return root


def _staged(spark, small_root, feed, name, parts=3):
    """Deliver the first two chunks of ``name`` now; return a callable that delivers the rest."""
    df, folder, chunks = _split_table(spark, small_root, name, parts, feed)
    schema = tables.SCHEMAS[name]
    # Each delivery is a folder of files under the table folder; the stream reads them recursively.
    for i, c in enumerate(chunks[:2]):
        _deliver(spark, schema, folder, c, i)

    def rest():
        for i, c in enumerate(chunks[2:], start=2):
            _deliver(spark, schema, folder, c, i)

    return df, rest


def test_ingest_survives_restart(spark, small_root, feed):
    lines_df, rest = _staged(spark, small_root, feed, "rating_lines")
    out = new_run_dir(spark, "ingest")
    first = sj.ratings_ingest(spark, feed, out, max_files_per_trigger=1).count()
    rest()
    final = sj.ratings_ingest(spark, feed, out, max_files_per_trigger=1)
    expected, _ = conversions.convert_rating_lines(spark, lines_df, new_run_dir(spark, "batch"))
    assert 0 < first < final.count()
    assert bag(final.collect()) == bag(expected.collect())


def test_dedup_and_genre_stats_survive_restart(spark, small_root, feed):
    ratings_df, rest = _staged(spark, small_root, feed, "ratings")
    out_d, out_g = new_run_dir(spark, "dedup"), new_run_dir(spark, "gstats")
    sj.ratings_dedup(spark, feed, out_d, max_files_per_trigger=1)
    sj.genre_rating_stats_stream(spark, feed, out_g, max_files_per_trigger=1)
    rest()
    dedup = sj.ratings_dedup(spark, feed, out_d, max_files_per_trigger=1)
    stats = sj.genre_rating_stats_stream(spark, feed, out_g, max_files_per_trigger=1)
    assert bag(dedup.collect()) == bag(ratings_df.distinct().collect())
    assert bag(stats.collect()) == bag(genres.genre_rating_stats(ratings_df, tables.movie_genres(spark, feed)).collect())


def test_sessions_merge_across_late_rows(spark):
    import datetime as dt

    root = new_run_dir(spark, "sess")
    t0 = dt.datetime(2020, 1, 1)
    minute = dt.timedelta(minutes=1)
    # made-up rows for one user: 0 and 30 min (one session), 61 min (new session);
    # a late row at 45 min then joins them into one session
    first = [(1, 10, 4.0, t0), (1, 11, 4.0, t0 + 30 * minute), (1, 12, 4.0, t0 + 61 * minute)]
    late = [(1, 10, 2.0, t0 + 45 * minute)]
    folder = tables.table_path(root, "ratings")
    _deliver(spark, tables.RATINGS_SCHEMA, folder, first, 0)
    out = new_run_dir(spark, "sess_out")
    before = sj.user_sessions(spark, root, out).collect()
    assert len(before) == 2
    _deliver(spark, tables.RATINGS_SCHEMA, folder, late, 1)
    after = sj.user_sessions(spark, root, out).collect()
    assert [(r["n_ratings"], r["n_movies"]) for r in after] == [(4, 3)]


def test_state_partitions_are_recorded_and_session_restored(spark, small_root):
    import glob

    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = new_run_dir(spark, "parts")
    sj.ratings_dedup(spark, small_root, out, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = glob.glob(out.replace("file:", "") + "/_checkpoints/rows/offsets/0")
    assert offsets and '"spark.sql.shuffle.partitions":"3"' in open(offsets[0]).read()
