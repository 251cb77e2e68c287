"""Sharding by a weighted hash tree: regions hold racks, racks hold shards.

At each level a document draws one exponential variate for every child, from a hash of its id and
the child's name divided by the child's weight, and goes down to the smallest. A changed weight
moves documents only into or out of the subtrees whose weights changed; all other draws stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reelstats.llm.columns import documents

#: A shard's weight, or the children of a region or rack by name.
Tree = dict[str, "Tree"] | float

#: Groups into which each shard's rows are dealt for numbering.
SLOT_GROUPS = 1024


def tree_of(shards: int, founded: int | None = None, racks: int = 2, per_rack: int = 2) -> dict[str, Tree]:
    """Equal shards named by number: the ``founded`` first ones in regions, all by default.

    Each shard added later forms a region of its own, so that the tree of one more shard keeps every
    older subtree and its weight, and only the new shard receives documents.
    """
    tree: dict[str, Tree] = {}
    for n in range(shards):
        region, rest = divmod(n, racks * per_rack)
        if n < (shards if founded is None else founded):
            tree.setdefault(f"region{region}", {}).setdefault(f"rack{rest // per_rack}", {})[str(n)] = 1.0
        else:
            tree[f"own{n}"] = {"rack0": {str(n): 1.0}}
    return tree


def _weight(tree: Tree) -> float:
    return sum(map(_weight, tree.values())) if isinstance(tree, dict) else float(tree)


def _levels(tree: dict[str, Tree]) -> list[dict[str, list[tuple[str, float]]]]:
    """For each level, the children of every node: their paths and weights."""
    levels, nodes = [], {"": tree}
    while nodes:
        levels.append({p: [(f"{p}/{name}", _weight(c)) for name, c in t.items() if _weight(c) > 0] for p, t in nodes.items()})
        nodes = {f"{p}/{name}": c for p, t in nodes.items() for name, c in t.items() if isinstance(c, dict) and _weight(c) > 0}
    return levels


def shard_of(key: Column, tree: dict[str, Tree]) -> Column:
    """The shard of ``tree`` that ``key`` falls to. All shards stand at the same depth."""
    path = F.lit("")
    kind = T.MapType(T.StringType(), T.ArrayType(T.StructType().add("path", "string").add("weight", "double")))
    for children in _levels(tree):
        table = F.from_json(F.lit(_json(children)), kind)

        def draw(child: Column) -> Column:
            share = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + 0.5) / float(2**53)
            return F.struct((-F.log(share) / child["weight"]).alias("draw"), child["path"].alias("path"))

        path = F.array_min(F.transform(table[path], draw))["path"]
    return F.element_at(F.split(path, "/"), -1)


def _json(children: dict[str, list[tuple[str, float]]]) -> str:
    import json

    return json.dumps({p: [{"path": q, "weight": w} for q, w in own] for p, own in children.items()})


def number_rows(rows: DataFrame, group: str, order: list[str], into: str) -> DataFrame:
    """``rows`` numbered from 0 within each value of ``group``, without gaps.

    No task sees a whole group: its rows are dealt by hash into ``SLOT_GROUPS`` parts, numbered
    within each and moved up by the sizes of the parts before. ``order`` tells rows apart.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(SLOT_GROUPS)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return dealt.withColumn("_own", own).join(offsets, [group, "_part"]).withColumn(into, F.col("_own") + F.col("_offset")).drop("_part", "_own", "_offset")


def assign_shards(docs: DataFrame, shards: int, founded: int | None = None) -> DataFrame:
    """``docs`` with its shard and its place there.

    Adds ``size`` (bytes of text and 1), ``text_crc32``, ``law`` ("key": only the id and the number
    of shards decide), ``shard``, ``slot`` (from 0 without gaps in each shard) and ``grown_shard``,
    the shard with one more of them. A collection that has grown since it was first sharded needs its
    first number of shards as ``founded``, or documents move between old shards. Columns of these names are replaced. A null id is a key like
    any other; a null text has no bytes.
    """
    text, key = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    placed = docs.withColumns(
        {
            "size": F.octet_length(text).cast("long") + 1,
            "text_crc32": F.crc32(text),
            "law": F.lit("key"),
            "shard": shard_of(key, tree_of(shards, founded)).cast("int"),
            "grown_shard": shard_of(key, tree_of(shards + 1, founded or shards)).cast("int"),
        }
    )
    return number_rows(placed, "shard", ["doc_id", "text_crc32"], "slot")


def shard_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards."""
    return assign_shards(documents(spark, root).select("doc_id", "text"), 8).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"
    )
