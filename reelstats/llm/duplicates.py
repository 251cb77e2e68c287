"""Near duplicates by bottom-k sketches of one hash function.

A document is the set of its runs of five words. Its sketch keeps the smallest hashes of that set.
Inverted lists of the retained values bring similar documents together, the share of the smallest
values of both sets that they have in common rules most pairs out, and the whole sets decide.

Lists can be very long, so their members are first compared with the most central document, the one
whose values most other documents share. Copies of one text are thus linked through it, whatever their
number. Members that it doesn't link meet their neighbours in a few orders.

What can still be missing are links between the groups found so far. Short lists are then compared in
full. Members of long ones, such as letters from one template, are described by what sets them apart
from the centre: values that one of the two has and the other lacks. Similar sets that are far from the
centre must share many of those, so no such link is lost, and what merely stands in the template brings
nobody together.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.llm.columns import documents, per_text
from reelstats.llm.words import NOT_SPACE, runs, word_names
from reelstats.operators.graph import connected_components
from reelstats.session import Materializer

#: Words of a shingle, values of a sketch, and neighbouring values that make a key of a list.
SHINGLE, KEPT, KEY = 5, 64, 4
#: Similarity of linked documents in percent unless another is given, the least that the keys are made
#: for, and how far below it an estimate may be to be verified.
SIMILAR, LEAST, MARGIN = 85, 80, 30
#: Members of a list that are put in order at once, and the number of random orders.
ORDERED, ORDERS = 10_000, 16
#: Members of a list up to which all its groups are compared with one another.
FEW = 8
#: Numbers of 64 bits that tell at once how many values two sets can have in common at most.
BITS = [f"bits{k}" for k in range(4)]


def shingles(text: str | None) -> np.ndarray:
    """Names of the text's distinct runs of five words, sorted; all words as one if it has fewer."""
    words = word_names(text, NOT_SPACE)
    return np.unique(runs(words, min(SHINGLE, max(1, len(words)))).view(np.int64))


def _sketch(text: str | None) -> tuple:
    every = shingles(text)
    return len(every), hashlib.blake2b(every.tobytes(), digest_size=16).digest(), every[:KEPT].copy()  # a slice would keep the whole set in memory


def _keys(sketch: Column, size: Column) -> Column:
    """Names of the runs of ``KEY`` neighbouring values; a sketch that holds its whole set is a ring."""
    ring = F.when(size <= KEPT, F.concat(sketch, F.slice(sketch, 1, KEY - 1))).otherwise(sketch)
    starts = F.sequence(F.lit(1), F.size(ring) - (KEY - 1))
    return F.transform(starts, lambda k: F.xxhash64(F.slice(ring, k, KEY)))


def plausible(sets: DataFrame, pairs: DataFrame, similar: int) -> DataFrame:
    """The distinct ``pairs`` of ids ``a, b`` whose sizes and sketches allow that they are similar."""
    one, two = (sets.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}")) for x in "ab")
    smallest = F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, KEPT)
    common = F.size(F.array_intersect(smallest, F.array_intersect("s_a", "s_b")))
    sized = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * similar
    ordered = pairs.where("id != other").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    return ordered.join(one, "a").join(two, "b").where(sized & (common * 100 >= F.size(smallest) * (similar - MARGIN))).select("a", "b")


def inverted_lists(sets: DataFrame, similar: int, store: Materializer) -> DataFrame:
    """Rows ``key, id, n, rank, centre`` of the lists with ``n`` > 1 members; ``rank`` grows with centrality."""
    # smaller sets can't be similar enough to any other, not even with one value more
    large = F.col("n_shingles") * 100 >= (F.col("n_shingles") + 1) * similar
    entries = sets.where(large).select("id", F.explode(_keys(F.col("sketch"), F.col("n_shingles"))).alias("key"))
    lengths = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = store.save(entries.join(lengths, "key"))
    central = shared.groupBy("id").agg(F.sum("n").alias("score"))
    ranked = store.save(shared.join(central, "id").select("key", "id", "n", F.struct("score", "id").alias("rank")))
    middle = ranked.groupBy("key").agg(F.max("rank").alias("top"))
    return store.save(ranked.join(middle, "key").select("key", "id", "n", "rank", F.col("top.id").alias("centre")))


def neighbours(lists: DataFrame) -> DataFrame:
    """Pairs ``id, other`` of members that follow one another by centrality or in one of a few random orders."""
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / ORDERED))
    shuffled = F.xxhash64("id", F.pmod("key", F.lit(ORDERS)))
    beside = [F.lead("id").over(Window.partitionBy("key", part).orderBy(*order)) for order in (["rank"], [shuffled, "id"])]
    beside = lists.select("id", F.array(*beside).alias("others"))
    return beside.select("id", F.explode("others").alias("other")).where("other is not null")


def whole_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The whole sets of the documents with the given ``id``, as ``id, every``."""
    # the ids grow with the documents, so they are never broadcast
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(ids.hint("merge"), "id").dropDuplicates(["id"])
    whole = per_text("every array<long>", lambda: lambda text: (shingles(text),))
    return texts.select("id", whole(F.col("text"))["every"].alias("every"))


def from_centres(members: DataFrame, whole: DataFrame, similar: int, store: Materializer) -> tuple[DataFrame, DataFrame]:
    """What sets the members of long lists, given as ``id, centre``, apart from their centre.

    Returns lists ``key, id, size, apart, left, spare, *BITS`` by such values, and pairs ``id, other`` with the
    member nearest to the centre. Sets with ``apart`` such values can be similar in two ways: both are so
    near to the centre that they are similar to that nearest member as well, or they share enough of the
    values. The rarest come first, and ``left`` are those from the list's value on that others have too. A
    list is left out where these are too few for any similar set. Each value sets one of the ``BITS``, and
    ``spare`` values found their bit set: two sets share no more values than bits and spare ones.
    """
    middle = whole.select(F.col("id").alias("centre"), F.col("every").alias("middle"))
    both = members.join(whole, "id").join(middle, "centre")
    difference = F.concat(F.array_except("every", "middle"), F.array_except("middle", "every"))
    both = store.save(both.select("id", "centre", F.size("every").alias("size"), difference.alias("values")))
    distance = F.size("values") * (100 + similar) - F.col("size") * (100 - similar)
    nearest = both.groupBy("centre").agg(F.min_by("id", F.struct(distance, "id")).alias("other"))
    values = both.select("id", "centre", "size", F.size("values").alias("apart"), F.explode("values").alias("value"))
    held = values.groupBy("centre", "value").agg(F.count("*").alias("held")).where("held > 1")
    own = Window.partitionBy("id", "centre")
    left = F.count("*").over(own) - F.row_number().over(own.orderBy("held", "value")) + 1
    bit = F.expr("shiftleft(1L, cast(pmod(value, 64) as int))")
    bits = {name: F.bit_or(F.when(F.pmod(F.shiftright("value", 6), F.lit(4)) == k, bit).otherwise(0)).over(own) for k, name in enumerate(BITS)}
    spare = F.count("*").over(own) - sum(F.bit_count(name) for name in BITS)
    placed = values.join(held, ["centre", "value"]).withColumns({"left": left, **bits}).withColumn("spare", spare)
    enough = (F.col("apart") - F.col("left")) * similar <= F.col("size") * (100 - similar)
    lists = placed.where(enough).select(F.xxhash64("centre", "value").alias("key"), "id", "size", "apart", "left", "spare", *BITS)
    return lists, both.join(nearest, "centre").select("id", "other")


def pairs_between_groups(lists: DataFrame, groups: DataFrame, similar: int, store: Materializer) -> DataFrame:
    """All pairs ``id, other`` within a list that are in different groups and may be similar.

    Members of a list's largest group meet only the members outside it.
    """
    lists = lists.join(groups, "id")
    counts = lists.groupBy("key", "group").agg(F.count("*").alias("n"))
    largest = counts.groupBy("key").agg(F.max_by("group", "n").alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    lists = store.save(lists.join(largest, "key").drop("groups"))
    others = lists.select("key", *[F.col(c).alias(f"_{c}") for c in ("id", "size", "apart", "left", "spare", *BITS, "group")])
    sizes = F.least("size", "_size") * 100 >= F.greatest("size", "_size") * similar
    needed = (F.col("apart") + F.col("_apart")) * (100 + similar) - (F.col("size") + F.col("_size")) * (100 - similar)
    bits = sum(F.bit_count(F.col(name).bitwiseAND(F.col(f"_{name}"))) for name in BITS)
    enough = 2 * F.least("left", "_left", bits + F.least("spare", "_spare")) * (100 + similar) >= needed
    met = lists.where("group != largest").join(others, "key").where((F.col("group") != F.col("_group")) & sizes & enough)
    return met.select("id", F.col("_id").alias("other"))


def remaining_pairs(sets: DataFrame, whole: DataFrame, lists: DataFrame, links: DataFrame, similar: int, store: Materializer) -> DataFrame:
    """Pairs ``id, other`` that share a list but are not yet connected by ``links``, however long the list is."""
    linked = connected_components(links).withColumnRenamed("node", "id")
    named = sets.select("id", "n_shingles").join(linked, "id", "left")
    named = store.save(named.select("id", F.col("n_shingles").alias("size"), F.coalesce("component", "id").alias("group")))
    members = lists.join(named, "id")
    mixed = members.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    members = store.save(members.join(mixed.select("key"), "key").select("key", "id", "n", "centre", "size"))
    few = members.where(F.col("n") <= FEW).select("key", "id", "size", *[F.lit(0).alias(c) for c in ("apart", "left", "spare", *BITS)])
    many = members.where((F.col("n") > FEW) & (F.col("id") != F.col("centre"))).select("id", "centre").distinct()
    rare, nearest = from_centres(many, whole, similar, store)
    return pairs_between_groups(few.union(rare), named.select("id", "group"), similar, store).union(nearest)


def verified(whole: DataFrame, pairs: DataFrame, similar: int) -> DataFrame:
    """The ``pairs`` whose ``whole`` sets are similar enough."""
    one, two = (whole.select(F.col("id").alias(x), F.col("every").alias(f"s_{x}")) for x in "ab")
    both = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(one, "a").join(two, "b").where(both * 100 >= (F.size("s_a") + F.size("s_b") - both) * similar).select("a", "b")


def groups_of_similar(docs: DataFrame, sets: DataFrame, similar: int, store: Materializer) -> DataFrame:
    """The groups of linked sets as ``id, component``; ``sets`` has ``id, n_shingles, sketch``."""
    lists = inverted_lists(sets, similar, store)
    whole = store.save(whole_sets(docs, lists.select("id").distinct()))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return store.save(verified(whole, store.save(plausible(sets, pairs, similar)), similar))

    links = confirmed(lists.select("id", F.col("centre").alias("other")))
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links = links.union(confirmed(neighbours(lists.where(F.col("n") > FEW).join(linked, "id", "left_anti"))))
    links = links.union(confirmed(remaining_pairs(sets, whole, lists, links, similar, store)))
    return connected_components(links).withColumnRenamed("node", "id")


def near_duplicates(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """One row a document: ``doc_id, n_shingles, component_id, kept``.

    Documents whose sets overlap by at least ``similar`` percent of their union, 80 or more, are linked.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks the document that has
    it. A document without words is linked with nothing. ``doc_id`` tells documents apart: rows with
    one id are one document, and a row without an id stands alone and is kept.
    """
    if not LEAST <= similar <= 100:
        raise ValueError(f"similar must be from {LEAST} to 100 percent, not {similar}")
    store = Materializer(docs.sparkSession, "near-duplicates")
    described = per_text("n_shingles long, name binary, sketch array<long>", lambda: _sketch)
    sketches = store.save(docs.select("doc_id", described(F.col("text")).alias("x")).select("doc_id", "x.*"))
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("name").agg(
        F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("sketch").alias("sketch")
    )
    classes = store.save(classes)
    linked = groups_of_similar(docs, classes, similar, store)
    labels = classes.select("name", "id").join(linked, "id", "left").select("name", F.coalesce("component", "id").alias("component"))
    found = sketches.join(labels, "name", "left")
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component", "doc_id"))
    result = store.save(found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))
    store.release(keep=1)
    return result


def drop_near_duplicates(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    dropped = near_duplicates(docs, similar).where("not kept").select("doc_id")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(documents(spark, root))
