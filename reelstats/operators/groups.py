"""Per-group selection operators that stay distributed on hot groups.

A window partitioned by a group key sorts a whole group in one task; when one
group holds a large share of the rows that task becomes the bottleneck. The
operators here instead reduce each group with a partial (map-side) aggregation
of ``max(struct(...))``, which Spark merges across tasks, and, where all tied
rows are wanted, join the per-group maximum back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import Materializer

#: Rows for each task where rows are dealt by a key.
ROWS_OF_A_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks to deal ``df`` over, so that the share of one doesn't grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_OF_A_TASK + 1)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    ties: str = "all",
) -> DataFrame:
    """Rows of each group whose ``order`` tuple is the group maximum.

    ``order`` is compared field by field like a tuple (null is lowest). With
    ``ties="all"`` every row at the maximum is returned; with ``ties="one"`` the
    maximum is taken over ``order`` followed by every column of the row, so one
    deterministic row remains per group.
    """
    keys = list(keys)
    okey = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    if ties == "all":
        # One order column: a plain max is a hash aggregate; a struct needs a sort-based one.
        key = order[0] if len(order) == 1 else okey
        best = df.groupBy(*keys).agg(F.max(key).alias("__best"))
        return df.join(best, keys).where(key.eqNullSafe(F.col("__best"))).select(*df.columns)
    if ties == "one":
        rest = [c for c in df.columns if c not in keys]
        packed = F.struct(okey.alias("o"), F.struct(*[F.col(c) for c in rest]).alias("r"))
        return df.groupBy(*keys).agg(F.max(packed).alias("__m")).select(*keys, "__m.r.*")
    raise ValueError(f"ties must be 'all' or 'one', not {ties!r}")


def head_sample(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k; each task keeps ``n`` rows)."""
    return df.orderBy(*order_by).limit(n)


def collect_rows(df: DataFrame, key: str, value: str, distinct: bool = True, name: str | None = None) -> DataFrame:
    """Per key, the sorted list of (distinct) values and the number of rows.

    Meant for keys with few values each (a movie's genres); the list of one key
    is one value.
    """
    agg = F.collect_set(value) if distinct else F.collect_list(value)
    return df.groupBy(key).agg(
        F.sort_array(agg).alias(name or f"{value}s"), F.count(F.lit(1)).cast("long").alias("n_rows")
    )


def numbered(df: DataFrame, order: list[str], store: Materializer) -> DataFrame:
    """``df`` with ``ix``, the place of each row in the given order, from 0 without gaps.

    Rows are sorted within ranges of the order; only the number of rows of each range meets in one task.
    """
    ranges = store.save(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(before), "_range").withColumn("ix", F.col("_before") + within - 1).drop("_range", "_before")
