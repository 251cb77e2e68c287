"""Streams restart after a stop between publishing and committing a batch; other repairs of edge cases."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from reelstats.operators.graph import connected_components
from reelstats.sources import tables
from reelstats.sources.lines import parse_rating_lines
from reelstats.streaming import jobs
from tests.conftest import bag

STREAMS = [
    jobs.latest_ratings_stream,
    jobs.share_of_users_above_stream,
    jobs.daily_ratings,
    jobs.genre_rating_stats_stream,
    jobs.user_sessions,
    jobs.weekly_top_movies,
]


@pytest.mark.parametrize("stream", STREAMS, ids=lambda f: f.__name__)
def test_stream_survives_a_stop_before_the_commit(spark, small_root, tmp_path, stream):
    root, out = tmp_path / "in", tmp_path / "out"
    rows = tables.ratings(spark, small_root).repartition(3, "user_id")
    rows.write.parquet(str(tmp_path / "parts"))
    parts = sorted(glob.glob(str(tmp_path / "parts" / "part-*")))
    os.makedirs(root / "ratings.parquet")
    for name in ("movies", "movie_genres"):
        os.symlink(f"{small_root}/{name}.parquet", root / f"{name}.parquet")
    for part in parts[:-1]:
        shutil.copy(part, root / "ratings.parquet")
    stream(spark, str(root), str(out), max_files_per_trigger=1)
    commits = glob.glob(f"{out}/**/commits/[0-9]*", recursive=True)
    last = max(commits, key=lambda path: int(os.path.basename(path)))
    os.remove(last)
    for checksum in glob.glob(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        os.remove(checksum)
    shutil.copy(parts[-1], root / "ratings.parquet")
    resumed = bag(stream(spark, str(root), str(out), max_files_per_trigger=1).collect())
    assert resumed == bag(stream(spark, str(root), str(tmp_path / "fresh")).collect())


WITHOUT_STATE = [jobs.latest_ratings_stream, jobs.share_of_users_above_stream, jobs.user_sessions, jobs.weekly_top_movies]


@pytest.mark.parametrize("stream", WITHOUT_STATE, ids=lambda f: f.__name__)
def test_stream_keeps_its_rows_in_tables_not_in_executor_memory(spark, small_root, tmp_path, stream):
    assert stream(spark, small_root, str(tmp_path / "out")).count()
    assert glob.glob(f"{tmp_path}/out/_checkpoints/*/commits/0") and not glob.glob(f"{tmp_path}/out/_checkpoints/*/state/*")


def test_batch_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    root, table = tmp_path / "in", tmp_path / "out" / "table"

    def deliver(rows: list[tuple], name: str) -> dict[int, tuple]:
        """Run the stream over the rows so far; returns each bucket's folder with its files."""
        data = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, seconds long")
        data.selectExpr("user_id", "movie_id", "rating", "timestamp_seconds(seconds) as rated_at").coalesce(1).write.parquet(str(tmp_path / name))
        os.makedirs(root / "ratings.parquet", exist_ok=True)
        shutil.copy(glob.glob(str(tmp_path / name / "part-*"))[0], root / "ratings.parquet" / f"{name}.parquet")
        found = jobs.latest_ratings_stream(spark, str(root), str(tmp_path / "out"))
        current.append({(r.user_id, r.movie_id): r.rating for r in found.collect()})
        newest = sorted(glob.glob(f"{table}/batch=*"))[-1]
        return {r.bucket: (r.folder, sorted(os.listdir(r.folder))) for r in spark.read.parquet(newest).collect()}

    current: list[dict] = []
    before = deliver([(user, 1, 3.0, 100) for user in range(500)], "first")
    after = deliver([(7, 1, 5.0, 200), (8, 1, 1.0, 50), (7, 2, 4.0, 10)], "second")  # the call is a restart
    assert len(before) > 40 and 1 <= sum(before[b] != after[b] for b in before) <= 3
    assert current[1] == current[0] | {(7, 1): 5.0, (7, 2): 4.0}


def test_chain_of_nodes_is_one_component(spark):
    chain = spark.range(3000).selectExpr("(id * 7919) % 3001 as a", "((id + 1) * 7919) % 3001 as b")
    found = connected_components(chain).collect()
    assert len(found) == 3001 and {r.component for r in found} == {0}


def test_line_with_a_time_in_microseconds_is_set_aside(spark):
    lines = spark.createDataFrame([("1,2,3.5,1700000000000000",), ("1,2,3.5,1700000000",)], "line string")
    assert [r.valid for r in parse_rating_lines(lines).collect()] == [False, True]
