"""Hard negatives: for an anchor and a text of its label, texts of other labels that score nearly as high.

Scores are inner products of whole numbers. The anchors form spanning trees of short edges. A
candidate's score at an anchor differs from its score at the anchor's parent by at most the length of
the edge times the candidate's norm. Only candidates whose range of possible scores meets the wanted
window are scored again, and the window narrows as better ones are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.session import Materializer

#: One in so many rows is an anchor; positives of an anchor, and negatives of each of them.
ANCHORS, POSITIVES, NEGATIVES = 100, 5, 10
#: A negative scores from 30 to 90 percent of the positive.
LOW, HIGH = 30, 90
#: One in so many rows takes the next of the labels 0 to 9. A component of 1 is 256 steps.
MOVED, LABELS, STEPS = 7, 10, 256
#: About as many anchors in a tree, candidates scored at once, and bytes of trees sent to the tasks at once.
TREE, AT_ONCE, TREES_BYTES = 500, 8_000, 8_000_000


def whole_vectors(rows: DataFrame) -> DataFrame:
    """Rows ``vec_id, label, vector`` of the embeddings that take part, with vectors of whole numbers.

    Rows without an id, a label or a vector, or with a missing or endless number in it, are left out.
    """
    number = F.col("embedding").cast("array<double>")
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    moved = F.when(F.col("vec_id") % MOVED == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    found = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    return found.select("vec_id", moved.cast("long").alias("label"), F.transform(number, lambda x: F.floor(x * STEPS)).alias("vector"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, short ones filled up with zeros."""
    values, sizes = vectors.flatten().to_numpy().astype(np.float64), vectors.value_lengths().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


@dataclass(frozen=True)
class Tree:
    """Anchors in an order in which each follows its parent, with the length of the edge between them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The tree of least total length over the anchors, grown from the first."""
    count = len(ids)
    near, parent, left = np.full(count, np.inf), np.zeros(count, dtype=np.int64), np.ones(count, dtype=bool)
    order, edges, at = [0], [0.0], 0
    for _ in range(count - 1):
        left[at] = False
        far = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
        closer = left & (far < near)
        near[closer], parent[closer] = far[closer], at
        at = int(np.where(left, near, np.inf).argmin())
        order.append(at)
        edges.append(float(near[at]))
    place = np.empty(count, dtype=np.int64)
    place[order] = np.arange(count)
    return Tree(ids[order], labels[order], vectors[order], place[parent[order]], np.array(edges))


def scored(tree: Tree, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the candidates with a score from ``low`` to ``high``, and their scores."""
    norms = np.sqrt((vectors**2).sum(axis=1)) * (1 + 1e-9) + 1e-9
    least = np.full((len(tree.ids), len(vectors)), -np.inf)
    most = np.full_like(least, np.inf)
    for k, parent in enumerate(tree.parents):
        if k:
            reach = tree.edges[k] * norms
            np.subtract(least[parent], reach, out=least[k])
            np.add(most[parent], reach, out=most[k])
        rows = np.flatnonzero((most[k] >= low[k]) & (least[k] <= high[k]))
        scores = (vectors if len(rows) == len(vectors) else vectors[rows]) @ tree.vectors[k]
        least[k, rows] = most[k, rows] = scores
        wanted = (scores >= low[k]) & (scores <= high[k])
        yield k, rows[wanted], scores[wanted]


class Best:
    """The highest scores met so far for each of several targets, the smallest id first if equal."""

    def __init__(self, targets: int, count: int):
        self.count = count
        self.found = [(np.empty(0, dtype=np.int64), np.empty(0))] * targets

    def add(self, target: int, ids: np.ndarray, scores: np.ndarray) -> float:
        """Take in candidates; returns the score that a further one needs at least."""
        if len(scores) > 4 * self.count:
            some = scores >= np.partition(scores, -self.count)[-self.count]
            ids, scores = ids[some], scores[some]
        old_ids, old_scores = self.found[target]
        ids, scores = np.concatenate([old_ids, ids]), np.concatenate([old_scores, scores])
        first = np.lexsort((ids, -scores))[: self.count]
        self.found[target] = ids[first], scores[first]
        return scores[first[-1]] if len(first) == self.count else -np.inf

    def rows(self) -> pa.RecordBatch:
        sizes = [len(ids) for ids, _ in self.found]
        ids, scores = (np.concatenate([x[k] for x in self.found]) if sizes else np.empty(0) for k in (0, 1))
        columns = [np.repeat(np.arange(len(sizes)), sizes), ids.astype(np.int64), scores.astype(np.int64)]
        return pa.record_batch([pa.array(x) for x in columns], ["target", "id", "score"])


def search(rows: DataFrame, trees: list[Tree], width: int, positives: list[list[tuple[int, int]]] | None = None) -> DataFrame:
    """Rows ``target, id, score, rank`` of the best candidates among ``rows``.

    Without ``positives``, targets are the anchors in the order of the trees and candidates have their
    label. With the ``id, score`` of each anchor's positives, a target is ``POSITIVES`` times the anchor's
    number plus that of the positive, and candidates have another label and a score in its window.
    """
    shared = rows.sparkSession.sparkContext.broadcast((trees, positives))
    wanted = NEGATIVES if positives else POSITIVES

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, positives = shared.value
        total = sum(len(t.ids) for t in trees)
        best = Best(total * (POSITIVES if positives else 1), wanted)
        low, high = np.full(total, -np.inf), np.full(total, np.inf)
        if positives:
            low = np.array([min((LOW * s / 100 for _, s in x), default=np.inf) for x in positives]) - 1e-6
            high = np.array([max((HIGH * s / 100 for _, s in x), default=-np.inf) for x in positives]) + 1e-6
        floor = low.copy()
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                ids, labels, vectors = part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], width)
                first = 0
                for tree in trees:
                    own = slice(first, first + len(tree.ids))
                    for k, found, scores in scored(tree, vectors, low[own], high[own]):
                        anchor = first + k
                        if not positives:
                            fits = (labels[found] == tree.labels[k]) & (ids[found] != tree.ids[k])
                            low[anchor] = best.add(anchor, ids[found[fits]], scores[fits])
                            continue
                        fits = labels[found] != tree.labels[k]
                        found, scores = ids[found[fits]], scores[fits]
                        needed = []
                        for n, (_, score) in enumerate(positives[anchor]):
                            inside = (100 * scores >= LOW * score) & (100 * scores <= HIGH * score)
                            needed.append(max(best.add(POSITIVES * anchor + n, found[inside], scores[inside]), LOW * score / 100))
                        low[anchor] = max(floor[anchor], min(needed, default=np.inf) - 1e-6)
                    first += len(tree.ids)
        yield best.rows()

    rank = F.row_number().over(Window.partitionBy("target").orderBy(F.desc("score"), "id"))
    return rows.mapInArrow(task, "target long, id long, score long").withColumn("rank", rank).where(F.col("rank") <= wanted)


def planted(anchors: DataFrame, count: int, width: int) -> DataFrame:
    """The ``count`` anchors as spanning trees: a row with the fields of ``Tree`` for each, made by one task."""

    def grow(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("vec_id")
        tree = spanning_tree(table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"].combine_chunks(), width))
        fields = [tree.ids, tree.labels, tree.vectors.ravel(), tree.parents, tree.edges]
        return pa.table([pa.array([x]) for x in fields], names=["ids", "labels", "vectors", "parents", "edges"])

    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(-(-count // TREE)))
    schema = "ids array<long>, labels array<long>, vectors array<double>, parents array<long>, edges array<double>"
    return anchors.groupBy(dealt.alias("tree")).applyInArrow(grow, schema).withColumn("number", F.monotonically_increasing_id())


NEGATIVE_FIELDS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """For each anchor and positive up to ``NEGATIVES`` rows of other labels with a score in the window.

    Columns: ``NEGATIVE_FIELDS``. One in ``ANCHORS`` ids is an anchor. Its positives are the rows of its
    label with the highest scores. Scores are exact up to 2**53; equal ones are ranked by id. See
    ``whole_vectors`` for the rows that take part. Shorter vectors count as filled up with zeros. Of
    anchors with one id the first by label and vector is taken; among candidates every row counts.

    Anchors go to the tasks in trees of bounded size, as many as ``TREES_BYTES`` hold at once.
    """
    spark = embeddings.sparkSession
    store = Materializer(spark, "negatives")
    rows = store.save(whole_vectors(embeddings))
    anchors = rows.where(F.col("vec_id") % ANCHORS == 0).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.*")
    count, width = anchors.count(), rows.agg(F.max(F.size("vector"))).first()[0]
    if not count:
        return spark.createDataFrame([], NEGATIVE_FIELDS)
    trees = store.save(planted(anchors, count, width))
    numbers = sorted(r.number for r in trees.select("number").collect())
    at_once, results = max(1, TREES_BYTES // (8 * TREE * max(1, width))), []
    for first in range(0, len(numbers), at_once):
        some = [
            Tree(np.array(r.ids), np.array(r.labels), np.array(r.vectors).reshape(len(r.ids), width), np.array(r.parents), np.array(r.edges))
            for r in trees.where(F.col("number").isin(numbers[first : first + at_once])).drop("number").collect()
        ]
        ids = [int(x) for tree in some for x in tree.ids]
        positives: list[list[tuple[int, int]]] = [[] for _ in ids]
        for r in search(rows, some, width).orderBy("target", "rank").collect():
            positives[r.target].append((r.id, r.score))
        pairs = [(POSITIVES * k + n, ids[k], other, score) for k, own in enumerate(positives) for n, (other, score) in enumerate(own)]
        named = spark.createDataFrame(pairs, "target long, anchor_id long, positive_id long, positive_score long")
        found = search(rows, some, width, positives).join(named, "target")
        results.append(store.save(found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))))
    store.release(keep=len(results))
    return reduce(DataFrame.union, results)


def hard_negatives_job(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding."""
    return hard_negatives(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
