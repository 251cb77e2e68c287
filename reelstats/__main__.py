"""Command line: run a job over a folder of tables and write its result as Parquet.

    python -m reelstats join ROOT SMALL SMALL_KEY BIG BIG_KEY OUT [--strategy auto|broadcast|repartition] [--grouped]
    python -m reelstats convert CSV OUT [--multi-line]
    python -m reelstats run JOB ROOT OUT [--folder FOLDER]

``join`` is the generic two-table join: SMALL and BIG are names of tables in ROOT or
paths of CSV or Parquet files, keys are 1-based positions; ``--grouped`` writes one row
per key with all its pairs. ``convert`` stores a headerless CSV file as Parquet, with
inferred types. ``run`` runs any ``*_job`` function of the plan modules by name
(``genre_rating_stats``) and writes its rows; conversions, streams and models keep their
own tables in FOLDER, where a rerun resumes. Outputs are never overwritten.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from reelstats.operators.joins import equi_join
from reelstats.plans.bridge import ratings_movie_grouped_join
from reelstats.plans.conversions import csv_to_parquet
from reelstats.sources import tables

PLAN_MODULES = [
    "reelstats.plans.catalogue",
    "reelstats.plans.ratings",
    "reelstats.plans.genres",
    "reelstats.plans.bridge",
    "reelstats.plans.conversions",
    "reelstats.plans.estimates",
    "reelstats.plans.models",
    "reelstats.plans.pairs",
    "reelstats.plans.refresh",
    "reelstats.plans.sql_queries",
    "reelstats.streaming.jobs",
]


def find_job(name: str):
    for mod in PLAN_MODULES:
        fn = getattr(importlib.import_module(mod), f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="reelstats")
    sub = parser.add_subparsers(dest="cmd", required=True)
    j = sub.add_parser("join")
    j.add_argument("root")
    j.add_argument("small")
    j.add_argument("small_key", type=int)
    j.add_argument("big")
    j.add_argument("big_key", type=int)
    j.add_argument("out")
    j.add_argument("--strategy", default="auto", choices=["auto", "broadcast", "repartition"])
    j.add_argument("--grouped", action="store_true")
    r = sub.add_parser("run")
    r.add_argument("job")
    r.add_argument("root")
    r.add_argument("out")
    r.add_argument("--folder")
    c = sub.add_parser("convert")
    c.add_argument("csv")
    c.add_argument("out")
    c.add_argument("--multi-line", action="store_true", help="records may span lines")
    args = parser.parse_args(argv)
    if args.cmd == "join" and args.grouped and args.strategy != "auto":
        parser.error("--strategy does not apply to --grouped")
    spark = SparkSession.builder.appName("reelstats").getOrCreate()
    if args.cmd == "convert":
        csv_to_parquet(spark, args.csv, args.out, multi_line=args.multi_line)
        return
    if args.cmd == "join" and args.grouped:
        df = ratings_movie_grouped_join(spark, args.root, args.small, args.small_key, args.big, args.big_key)
    elif args.cmd == "join":
        small, big = (tables.open_table(spark, args.root, name) for name in (args.small, args.big))
        df = equi_join(small, big, args.small_key, args.big_key, strategy=args.strategy)
    else:
        df = find_job(args.job)(spark, args.root, *([args.folder] if args.folder else []))
    df.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
