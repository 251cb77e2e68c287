"""Key audits: unmatched references, duplicate keys, distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unmatched_keys(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Distinct non-null ``key`` values of ``left`` that equal no key of ``right``.

    Both sides are reduced to their distinct keys before the anti join, so the
    shuffle carries one row per key rather than the raw rows.
    """
    rk = right_key or key
    lk = left.select(key).where(F.col(key).isNotNull()).distinct()
    r = right.select(F.col(rk).alias(key)).where(F.col(key).isNotNull()).distinct()
    return lk.join(r, key, "left_anti")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def count_keys(df: DataFrame, key: str) -> DataFrame:
    """Exact number of distinct non-null values of ``key``, as one row."""
    return df.agg(F.count_distinct(key).alias("n_keys"))


def table_audit(df: DataFrame, name: str, keys: Sequence[str], catalogue_ids: DataFrame | None) -> DataFrame:
    """One audit row for a table.

    Columns: ``n_rows``, ``n_distinct_rows`` (nulls equal), ``n_keys`` (distinct key
    tuples, nulls equal), ``n_repeated_keys``, ``n_rows_unmatched`` (rows whose
    ``movie_id`` equals no id of ``catalogue_ids``; 0 when that is ``None``) and
    ``n_null_keys``. The rows are reduced to distinct rows, then to keys, by
    partial aggregations; the unmatched count is taken per movie id before an
    anti join against the distinct catalogue ids. The two one-row partial results
    are combined by a union and a sum.
    """
    keys = list(keys)
    null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    per_key = by_row.groupBy(*keys).agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("d"))
    zero = F.lit(0).cast("long")
    parts = per_key.agg(
        F.sum("c").cast("long").alias("n_rows"),
        F.sum("d").cast("long").alias("n_distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.count_if(F.col("c") > 1).cast("long").alias("n_repeated_keys"),
        zero.alias("n_rows_unmatched"),
        F.sum(F.when(null_key, F.col("c")).otherwise(0)).cast("long").alias("n_null_keys"),
    )
    if catalogue_ids is not None:
        per_movie = df.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
        ids = catalogue_ids.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
        unmatched = per_movie.join(ids, "movie_id", "left_anti").agg(
            zero.alias("n_rows"),
            zero.alias("n_distinct_rows"),
            zero.alias("n_keys"),
            zero.alias("n_repeated_keys"),
            F.sum("c").cast("long").alias("n_rows_unmatched"),
            zero.alias("n_null_keys"),
        )
        parts = parts.unionByName(unmatched)
    measures = ["n_rows", "n_distinct_rows", "n_keys", "n_repeated_keys", "n_rows_unmatched", "n_null_keys"]
    return parts.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures]).select(
        F.lit(name).alias("table_name"), *measures
    )
