"""Equi-joins with a chosen strategy, the grouped join shape and a tagged union.

Strategies:

- ``"auto"``: a plain join; Catalyst and adaptive execution pick broadcast or
  sort-merge at run time and split skewed partitions.
- ``"broadcast"``: broadcast the small side, but only after a count of its
  rows and bytes proves it small; otherwise fall back to a shuffle join.
- ``"repartition"``: shuffle both sides on the key (sort-merge join), the
  strategy for two large tables.

Every strategy returns the same rows; keys compare with SQL equality on their
column types, so a null key never matches and ``-1`` is an ordinary value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.groups import tasks_for

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64_000_000


def key_name(df: DataFrame, key: str | int) -> str:
    """A key given as a column name or a 1-based column position."""
    if isinstance(key, int):
        if key < 1 or key > len(df.columns):
            raise ValueError(f"key position {key} outside 1..{len(df.columns)}")
        return df.columns[key - 1]
    if key not in df.columns:
        raise ValueError(f"no column {key!r} in {df.columns}")
    return key


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` of values.

    Each task counts its own rows and only the counts are brought together.
    """
    size = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 8 for c in df.columns), F.lit(0))
    rows, total = df.agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (total or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when its rows and bytes are proven few enough, else ``df``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def _prepare(small: DataFrame, strategy: str, max_rows: int) -> DataFrame:
    if strategy == "auto":
        return small
    if strategy == "broadcast":
        return bounded_broadcast(small, max_rows)
    if strategy == "repartition":
        return small.hint("shuffle_merge")
    raise ValueError(f"strategy must be auto, broadcast or repartition, not {strategy!r}")


def equi_join(
    small: DataFrame,
    big: DataFrame,
    small_key: str | int,
    big_key: str | int,
    strategy: str = "auto",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Many-to-many inner join, one row per matching pair of rows.

    Output columns: every column of ``big``, then the columns of ``small`` except
    its key when that has the same name as the big key. Other name clashes get a
    ``_small`` suffix.
    """
    bk = key_name(big, big_key)
    sk = key_name(small, small_key)
    keep = [c for c in small.columns if not (c == sk and sk == bk)]
    renamed = {c: (f"{c}_small" if c in big.columns else c) for c in keep}
    s = small.select(*[F.col(c).alias(renamed[c]) for c in keep] + ([F.col(sk).alias("__k")] if sk == bk else []))
    skey = "__k" if sk == bk else renamed[sk]
    s = _prepare(s, strategy, max_broadcast_rows)
    out = big.join(s, big[bk] == s[skey], "inner")
    return out.select(*[big[c] for c in big.columns], *[s[renamed[c]] for c in keep])


def grouped_join(
    small: DataFrame,
    big: DataFrame,
    small_key: str | int,
    big_key: str | int,
    big_order: list[str] | None = None,
    small_order: list[str] | None = None,
    key_alias: str | None = None,
) -> DataFrame:
    """The grouped shape of a join: per key present on both sides, every pair of rows.

    Returns ``key``, ``pairs`` (array of ``struct(big, small)``, sorted by the
    ``big_order`` fields then the ``small_order`` fields, nulls first) and
    ``n_pairs``. Each side is first gathered per key with a partial aggregation,
    so only the raw rows are shuffled and the pairs are formed after the join of
    two one-row-per-key tables. A key's pairs form one value, so this shape suits
    keys of bounded fan-out; :func:`equi_join` gives the same pairs as rows.
    """
    bk = key_name(big, big_key)
    sk = key_name(small, small_key)
    big_order = big_order or []
    small_order = small_order or []
    out_key = key_alias or bk
    b = big.where(F.col(bk).isNotNull()).groupBy(F.col(bk).alias("__k")).agg(
        F.collect_list(F.struct(*[F.col(c) for c in big.columns])).alias("__big")
    )
    s = small.where(F.col(sk).isNotNull()).groupBy(F.col(sk).alias("__k")).agg(
        F.collect_list(F.struct(*[F.col(c) for c in small.columns])).alias("__small")
    )
    joined = b.join(s, "__k")

    def sort_key(x: Column, y: Column) -> Column:
        return F.struct(*[x[c] for c in big_order], *[y[c] for c in small_order])

    tagged = F.flatten(
        F.transform(
            "__big",
            lambda x: F.transform(
                "__small",
                lambda y: F.struct(sort_key(x, y).alias("o"), x.alias("big"), y.alias("small")),
            ),
        )
    )
    pairs = F.transform(F.sort_array(tagged), lambda p: F.struct(p["big"].alias("big"), p["small"].alias("small")))
    return joined.select(
        F.col("__k").alias(out_key),
        pairs.alias("pairs"),
        (F.size("__big").cast("long") * F.size("__small").cast("long")).alias("n_pairs"),
    )


#: Rows of one key that are numbered by one task in a blocked join.
NUMBERED_AT_ONCE = 100_000


def blocked_join(small: DataFrame, big: DataFrame, small_key: str | int, big_key: str | int, max_pairs: int = 1000) -> DataFrame:
    """The pairs of an inner join in lists of at most ``max_pairs``, several for a key that has more.

    Returns the key, ``block`` (from 1, different for each row of a key), ``pairs`` (array of
    ``struct(big, small)``) and ``n_pairs``. Both sides of a key are cut into blocks, and every pair of blocks
    makes a row, so no value grows with the key. The rows of a hot key on the big side are dealt over
    several tasks, each of which gets all small rows of the key. They are dealt before anything else is joined to
    them, and over as many tasks as the big side needs, so that no task sorts a whole hot key.
    """
    bk, sk = key_name(big, big_key), key_name(small, small_key)
    if max_pairs < 1:
        raise ValueError(f"max_pairs must be at least 1, not {max_pairs}")
    sides = [df.where(F.col(k).isNotNull()).select(F.col(k).alias("_key"), F.struct(*df.columns).alias("_row")) for df, k in ((big, bk), (small, sk))]
    counts = [df.groupBy("_key").agg(F.count("*").alias(n)) for df, n in zip(sides, ("_big", "_small"), strict=True)]
    width = F.least("_small", F.greatest(F.lit(int(max_pairs**0.5)), F.floor(F.lit(max_pairs) / F.col("_big"))))
    plan = counts[0].join(counts[1], "_key").withColumn("_width", width)
    plan = plan.withColumn("_height", F.floor(F.lit(max_pairs) / F.col("_width"))).withColumn("_deals", F.ceil(F.col("_big") / NUMBERED_AT_ONCE))

    def blocks(side: DataFrame, size: str, keys: list[str], name: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("_row"))) - 1
        numbered = side.withColumn("_block", F.floor(place / F.col(size)))
        return numbered.groupBy(*keys, "_block").agg(F.collect_list("_row").alias(name), F.any_value("_deals").alias("_deals"), F.any_value("_blocks").alias("_blocks"))

    plan = plan.withColumn("_blocks", F.ceil(F.col("_small") / F.col("_width")))
    tasks = tasks_for(big)
    deal = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_deals") - 1))
    # Only keys with many rows are in several deals; there are few of them, however large the tables.
    hot = plan.where(F.col("_deals") > 1).select("_key", F.col("_deals").alias("_hot"))
    large = sides[0].join(F.broadcast(hot), "_key", "left")
    large = large.withColumn("_deal", F.pmod(F.xxhash64("_row"), F.coalesce("_hot", F.lit(1)))).drop("_hot")
    large = large.repartition(tasks, "_key", "_deal").join(plan.withColumn("_deal", deal).repartition(tasks, "_key", "_deal"), ["_key", "_deal"])
    large = blocks(large, "_height", ["_key", "_deal"], "_bigs").drop("_blocks")
    little = blocks(sides[1].join(plan, "_key"), "_width", ["_key"], "_smalls").withColumnRenamed("_block", "_column")
    little = little.withColumn("_deal", deal).drop("_deals").repartition(tasks, "_key", "_deal")
    pairs = F.flatten(F.transform("_bigs", lambda b: F.transform("_smalls", lambda s: F.struct(b.alias("big"), s.alias("small")))))
    block = (F.col("_block") * F.col("_deals") + F.col("_deal")) * F.col("_blocks") + F.col("_column") + 1
    joined = large.join(little, ["_key", "_deal"])
    return joined.select(F.col("_key").alias(bk), block.cast("long").alias("block"), pairs.alias("pairs")).withColumn("n_pairs", F.size("pairs").cast("long"))


def tagged_union(first: DataFrame, second: DataFrame, tag: str = "tag") -> DataFrame:
    """Bag union matched by column name, each row tagged 1 or 2 by origin.

    Columns missing on one side are null there; nothing is merged or removed.
    """
    a = first.withColumn(tag, F.lit(1))
    b = second.withColumn(tag, F.lit(2))
    return a.unionByName(b, allowMissingColumns=True)
