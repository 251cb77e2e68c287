"""Catalogue ids that probably stand for the same movie: same release year, nearly the same title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import release_year
from reelstats.sources import tables


def similar_titles(titles: DataFrame) -> DataFrame:
    """Pairs ``year, short, long, distance`` of different titles of a year, at most a tenth of the longer one apart.

    ``titles`` has distinct rows ``year, title``. Titles with different digits are no pair. If a title is cut
    into one more piece than there may be edits, an edited copy keeps one piece whole, moved by a few
    letters at most. So titles are joined on these pieces, and only titles that share one are compared.
    The pieces of a title grow with the cube of its length: about 30 for 20 letters, 1,300 for 100.
    """
    digits = F.regexp_replace("title", r"[^\p{Nd}]+", "")
    titles = titles.select("year", "title", digits.alias("digits"), F.length("title").alias("letters"))
    start, end = "cast(part * size div (edits + 1) as int)", "cast((part + 1) * size div (edits + 1) as int)"

    cut = titles.withColumn("edits", F.explode(F.expr("sequence(cast(letters div 10 as int), cast(letters div 9 as int))")))
    cut = cut.withColumn("part", F.explode(F.expr("sequence(0, edits)"))).withColumnRenamed("letters", "size")
    cut = cut.selectExpr("year", "digits", "size", "edits", "part", "title as short", f"substring(title, {start} + 1, {end} - {start}) as piece")

    sought = titles.withColumn("edits", F.expr("cast(letters div 10 as int)"))
    sought = sought.withColumn("size", F.explode(F.expr("sequence(letters - edits, letters)")))
    sought = sought.withColumn("part", F.explode(F.expr("sequence(0, edits)")))
    moves = "sequence(-cast((edits - letters + size) div 2 as int), cast((edits + letters - size) div 2 as int))"
    sought = sought.withColumn("move", F.explode(F.expr(moves))).where(f"{start} + move >= 0 and {end} + move <= letters")
    sought = sought.selectExpr("year", "digits", "size", "edits", "part", "title as long", f"substring(title, {start} + move + 1, {end} - {start}) as piece")

    met = cut.join(sought, ["year", "digits", "size", "edits", "part", "piece"]).where("short != long")
    met = met.select("year", "short", "long", "edits").distinct().withColumn("distance", F.levenshtein("short", "long"))
    return met.where("distance <= edits").select("year", "short", "long", "distance")


def possible_duplicate_movies(movies: DataFrame) -> DataFrame:
    """Pairs of ids with the same release year and nearly the same title, with the least distance of their titles.

    Of a title only letters and digits count, in lower case. ``distance`` is the number of characters to
    insert, delete or replace. Rows without a release date or without letters and digits have no partner.
    """
    title = F.regexp_replace(F.lower("title"), r"[^\p{L}\p{Nd}]+", "")
    rows = movies.select("movie_id", release_year().alias("year"), title.alias("title"))
    rows = rows.where("movie_id is not null and year is not null and title != ''").distinct()
    titles = rows.select("year", "title").distinct()
    near = similar_titles(titles).unionByName(titles.selectExpr("year", "title as short", "title as long", "0 as distance"))
    near = near.join(rows.selectExpr("year", "title as short", "movie_id as a"), ["year", "short"])
    near = near.join(rows.selectExpr("year", "title as long", "movie_id as b"), ["year", "long"]).where("a != b")
    pair = [F.least("a", "b").alias("movie_a"), F.greatest("a", "b").alias("movie_b")]
    return near.groupBy(*pair).agg(F.min("distance").alias("distance"))


def possible_duplicate_movies_job(spark: SparkSession, root: str) -> DataFrame:
    return possible_duplicate_movies(tables.movies(spark, root))
