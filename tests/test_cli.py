"""The command line runs a join with table names and 1-based keys, and a named job."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelstats.__main__ import main
from reelstats.session import new_run_dir
from reelstats.sources.lines import lenient_fields


def test_join_and_run_commands(spark, small_root):
    out = new_run_dir(spark, "cli")
    main(["join", small_root, "movie_genres", "1", "ratings", "2", f"{out}/flat", "--strategy", "repartition"])
    main(["join", small_root, "movie_genres", "1", "ratings", "2", f"{out}/grouped", "--grouped"])
    main(["run", "genre_rating_stats", small_root, f"{out}/stats"])
    flat = pq.read_table(f"{out}/flat").num_rows
    grouped = pq.read_table(f"{out}/grouped").to_pylist()
    assert flat == sum(len(r["pairs"]) for r in grouped) > 0
    assert pq.read_table(f"{out}/stats").num_rows > 0


def test_join_and_convert_any_files(spark, tmp_path):
    # made-up files
    (tmp_path / "small.csv").write_text('7,"a, b"\n8,c\n')
    (tmp_path / "big.csv").write_text("x,7\ny,7\nz,9\n")
    main(["convert", str(tmp_path / "big.csv"), str(tmp_path / "big")])
    main(["join", "", str(tmp_path / "small.csv"), "1", str(tmp_path / "big"), "2", str(tmp_path / "out")])
    got = sorted(tuple(r.values()) for r in pq.read_table(tmp_path / "out").to_pylist())
    assert [(r[0], r[1], r[-1]) for r in got] == [("x", 7, "a, b"), ("y", 7, "a, b")]


def test_lines_quoted_in_any_way(spark):
    # made-up lines
    cases = {'a,"b,""c""",d\r': ["a", 'b,"c"', "d"], '"a"b"c,"d,e': ['ab"c', "d,e"], "": [], '""': [""], " a ,,": [" a ", "", ""]}
    rows = spark.createDataFrame([(x,) for x in cases], "line string").select("line", lenient_fields(F.col("line")))
    assert {r[0]: r[1] for r in rows.collect()} == cases
