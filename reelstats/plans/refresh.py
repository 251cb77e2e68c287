"""Taking new deliveries into the catalogue and the rating log, and publishing the analyses over them.

Each refresh writes a new version of its table, with the lines that can't be read beside it, and makes both
visible by one rename. Delivering the same lines again changes no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.joins import bounded_broadcast
from reelstats.plans import catalogue, genres
from reelstats.plans import ratings as rating_jobs
from reelstats.session import new_run_dir, path_exists, publish
from reelstats.sources import lines, tables

QUARANTINE = "quarantine"


def publish_tables(spark: SparkSession, out: str, parts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables under ``out`` in one visible step; a finished ``out`` is left as it is and read."""
    if not path_exists(spark, out):
        staging = f"{out}.staging-{new_run_dir(spark, 'x').rsplit('-', 1)[-1]}"
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{staging}/{name}")
        publish(spark, staging, out)
    return {name: spark.read.parquet(f"{out}/{name}") for name in parts}


def _unreadable(parsed: DataFrame) -> DataFrame:
    return parsed.where("not valid").select("drop_file", "line_no", "line")


def refreshed_catalogue(movies: DataFrame, parsed: DataFrame) -> DataFrame:
    """``movies`` with the newest delivered version in place of all rows of its id, or added.

    ``parsed`` are delivered lines with the movie's fields and ``valid``. The newest one has the greatest
    ``drop_file``, then ``line_no``. Rows of other ids stay as they are, repeats included.
    """
    fields = [c for c in movies.columns if c != "movie_id"]
    version = F.struct("drop_file", "line_no", *fields)
    newest = parsed.where("valid").groupBy("movie_id").agg(F.max(version).alias("_v"))
    newest = newest.select("movie_id", *[F.col("_v")[c].alias(c) for c in fields]).select(movies.columns)
    return movies.join(newest.select("movie_id"), "movie_id", "left_anti").select(movies.columns).union(newest)


def refreshed_log(ratings: DataFrame, parsed: DataFrame) -> DataFrame:
    """``ratings`` with each distinct delivered row that it doesn't hold yet, nulls equal to nulls.

    Old rows stay as they are, repeats included. The log is only searched for the delivered rows: where
    these are proven few, they are broadcast and the log isn't shuffled.
    """
    columns = ["user_id", "movie_id", "rating", "rated_at"]
    new = parsed.where("valid").select(columns).distinct()

    def same(one: DataFrame, other: DataFrame):
        return [one[c].eqNullSafe(other[f"_{c}"]) for c in columns]

    delivered = bounded_broadcast(new.select(*[F.col(c).alias(f"_{c}") for c in columns]))
    known = ratings.select(columns)
    known = known.join(delivered, same(known, delivered), "left_semi").distinct().select(*[F.col(c).alias(f"_{c}") for c in columns])
    return ratings.select(columns).union(new.join(known, same(new, known), "left_anti"))


def refresh_catalogue(movies: DataFrame, movie_lines: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the refreshed catalogue as ``out/movies`` and unreadable lines as ``out/quarantine``."""
    parsed = lines.parse_movie_lines(movie_lines.select("drop_file", "line_no", "line"))
    return publish_tables(movies.sparkSession, out, {"movies": refreshed_catalogue(movies, parsed), QUARANTINE: _unreadable(parsed)})


def refresh_log(ratings: DataFrame, rating_lines: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the refreshed log as ``out/ratings`` and unreadable lines as ``out/quarantine``."""
    parsed = lines.parse_rating_lines(rating_lines.select("drop_file", "line_no", "line"))
    return publish_tables(ratings.sparkSession, out, {"ratings": refreshed_log(ratings, parsed), QUARANTINE: _unreadable(parsed)})


def publish_reports(movies: DataFrame, movie_genres: DataFrame, ratings: DataFrame, out: str) -> DataFrame:
    """Write five analyses in full under ``out``; returns their main figures as ``report, item, value``."""
    analyses = {
        "most_profitable_by_year": (catalogue.most_profitable_by_year(movies), "year", "profit_pct"),
        "share_of_users_above": (rating_jobs.share_of_users_above(ratings), None, "percentage"),
        "genre_rating_stats": (genres.genre_rating_stats(ratings, movie_genres), "genre", "mean_rating"),
        "summary_length_by_period": (catalogue.summary_length_by_period(movies, movie_genres), "period", "mean_words"),
        "top_reviewer_by_genre": (genres.top_reviewer_by_genre(ratings, movie_genres, movies), "genre", "n_ratings"),
    }
    written = publish_tables(movies.sparkSession, out, {name: df for name, (df, _, _) in analyses.items()})
    report = None
    for name, (_, item, value) in analyses.items():
        item_text = F.col(item).cast("string") if item else F.lit("all")
        rows = written[name].select(F.lit(name).alias("report"), item_text.alias("item"), F.col(value).cast("double").alias("value")).distinct()
        report = rows if report is None else report.union(rows)
    return report


def catalogue_refresh_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The catalogue after taking in the delivered lines."""
    out = folder or new_run_dir(spark, "catalogue")
    return refresh_catalogue(tables.movies(spark, root), tables.load_table(spark, root, "movie_lines"), out)["movies"]


def ratings_log_refresh_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The rating log after taking in the delivered lines."""
    out = folder or new_run_dir(spark, "log")
    return refresh_log(tables.ratings(spark, root), tables.load_table(spark, root, "rating_lines"), out)["ratings"]


def deliveries_to_reports_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Take in both deliveries, then publish five analyses over the refreshed tables."""
    out = folder or new_run_dir(spark, "reports")
    movies = catalogue_refresh_job(spark, root, f"{out}/catalogue")
    ratings = ratings_log_refresh_job(spark, root, f"{out}/log")
    return publish_reports(movies, tables.movie_genres(spark, root), ratings, f"{out}/analyses")
