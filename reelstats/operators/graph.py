"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import Materializer


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as columns ``node`` and ``component``.

    ``edges`` has two columns of one comparable type; direction, repeats and loops don't matter.
    Nodes without an edge to another node are left out.

    Every round links each node's larger neighbours to its smallest one, then its smaller
    neighbours among themselves in the same way, until only stars around the smallest nodes are
    left. That takes a number of rounds logarithmic in the number of nodes, for long chains too. Each
    round is written to the work folder; only a count and a checksum return to the driver.
    """
    store = Materializer(edges.sparkSession, "components")
    one, other = edges.columns
    links = edges.select(
        F.greatest(F.col(one), F.col(other)).alias("u"), F.least(F.col(one), F.col(other)).alias("v")
    )
    links = store.save(links.where("u > v").distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        links = store.save(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        lower = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = store.save(least.select("u", F.col("m").alias("v")).union(lower).distinct())
        store.release(keep=1)
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def bipartite_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every user and movie with the smallest movie id of its connected component.

    ``edges`` holds ``(user_id, movie_id)`` pairs. Returns ``(user_labels, movie_labels)`` with
    columns ``user_id, component`` and ``movie_id, component``. Each user's movies are linked to the
    smallest of them, so that only movies are left to connect.
    """
    first = edges.groupBy("user_id").agg(F.min("movie_id").alias("first"))
    links = edges.join(first, "user_id").select("movie_id", "first").distinct()
    labels = connected_components(links).withColumnRenamed("node", "movie_id")
    component = F.coalesce("component", "movie_id").alias("component")  # a movie without links is its own
    movies = edges.select("movie_id").distinct().join(labels, "movie_id", "left").select("movie_id", component)
    users = first.withColumnRenamed("first", "movie_id").join(movies, "movie_id").select("user_id", "component")
    return users, movies
