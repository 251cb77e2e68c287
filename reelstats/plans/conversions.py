"""CSV-to-Parquet conversions and jobs answered over tables read back from CSV.

Conversions publish their output with one rename of a fully written staging
folder: a reader sees either no table or the complete one, an existing table is
never overwritten, and a rerun after a stop finds the finished table and writes
nothing twice. Invalid lines are kept unchanged in a quarantine table beside the
rows, with their file name and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans import catalogue, genres, ratings as rating_jobs
from reelstats.session import new_run_dir, path_exists, publish
from reelstats.sources import csv, lines, tables

ROWS = "rows"
QUARANTINE = "quarantine"


def _publish_split(spark: SparkSession, parsed: DataFrame, columns: list[str], out: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and quarantined lines under ``out`` in one atomic step."""
    if not path_exists(spark, out):
        staging = f"{out}.staging-{new_run_dir(spark, 'x').rsplit('-', 1)[-1]}"
        parsed.where("valid").select(*columns).write.mode("errorifexists").parquet(f"{staging}/{ROWS}")
        parsed.where(~F.col("valid")).select("drop_file", "line_no", "line").write.mode("errorifexists").parquet(
            f"{staging}/{QUARANTINE}"
        )
        publish(spark, staging, out)
    return spark.read.parquet(f"{out}/{ROWS}"), spark.read.parquet(f"{out}/{QUARANTINE}")


def convert_rating_lines(spark: SparkSession, rating_lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Ratings CSV lines to a typed ratings table (``out/rows``) and a quarantine (``out/quarantine``)."""
    parsed = lines.parse_rating_lines(rating_lines.select("drop_file", "line_no", "line"))
    return _publish_split(spark, parsed, ["user_id", "movie_id", "rating", "rated_at"], out)


def convert_movie_lines(spark: SparkSession, movie_lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Catalogue CSV lines to a typed movies table (``out/rows``) and a quarantine."""
    parsed = lines.parse_movie_lines(movie_lines.select("drop_file", "line_no", "line"))
    cols = [f.name for f in tables.MOVIES_SCHEMA.fields]
    return _publish_split(spark, parsed, cols, out)


def csv_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str,
    names: list[str] | None = None,
    text_columns=(),
    schema=None,
    multi_line: bool = False,
) -> DataFrame:
    """Convert a headerless CSV table to Parquet, with a fixed ``schema`` or inferred types.

    Writes to a staging folder and publishes it as ``dst`` by one rename; an
    existing ``dst`` is left untouched and returned. ``multi_line`` reads records that span lines.
    """
    if not path_exists(spark, dst):
        if schema is not None:
            df = csv.read_csv(spark, src, schema, multi_line=multi_line)
        else:
            df = csv.read_csv_inferred(spark, src, names, text_columns, multi_line)
        staging = f"{dst}.staging-{new_run_dir(spark, 'x').rsplit('-', 1)[-1]}"
        df.write.mode("errorifexists").parquet(staging)
        publish(spark, staging, dst)
    return spark.read.parquet(dst)


def movie_genres_csv_to_parquet(spark: SparkSession, movie_genres: DataFrame, work: str) -> DataFrame:
    """Round-trip the genre bridge through headerless CSV text and store it as Parquet.

    The CSV line quotes a genre holding a comma, a quote or surrounding white
    space; reading infers the column types, which are then widened to the
    table's (a 64-bit id, text genre).
    """
    text_path = f"{work}/movie_genres_csv"
    movie_genres.select(csv.csv_line("movie_id", "genre").alias("value")).write.mode("errorifexists").text(text_path)
    out = csv_to_parquet(spark, text_path, f"{work}/movie_genres_parquet", names=["movie_id", "genre"])
    return csv.conform(out, tables.MOVIE_GENRES_SCHEMA)


CSV_TABLES = ("movies", "movie_genres", "ratings")
TEXT_COLUMNS = {"movies": ("title", "summary", "released", "extra"), "movie_genres": ("genre",), "ratings": ()}


def csv_round_trip(spark: SparkSession, root: str, work: str) -> dict[str, DataFrame]:
    """Write the three core tables as headerless CSV under ``work`` and read them back.

    Column types are inferred from the files; text columns stay text, and every
    column is then cast to the table's type, so the jobs see the same values as
    over Parquet.
    """
    out = {}
    for name in CSV_TABLES:
        path = f"{work}/{name}_csv"
        csv.write_csv(tables.load_table(spark, root, name), path)
        schema = tables.SCHEMAS[name]
        names = [f.name for f in schema.fields]
        df = csv.read_csv_inferred(spark, path, names, TEXT_COLUMNS[name], multi_line=name == "movies")
        out[name] = csv.conform(df, schema)
    return out


def comma_titles_after_conversion(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Convert the catalogue CSV file ``src`` to the Parquet table ``dst``; its rows whose title holds a comma.

    Such titles are the ones that a careless conversion cuts or shifts.
    """
    movies = csv_to_parquet(spark, src, dst, schema=tables.MOVIES_SCHEMA, multi_line=True)
    return catalogue.titles_containing(movies, ",")


def join_csv_files(spark: SparkSession, big: str, big_key: int, small: str, small_key: int) -> DataFrame:
    """Join two headerless CSV files, one record a line, on the text of a field given by its 1-based position.

    One row per pair of lines with equal keys: ``join_key``, ``big_fields``, ``small_fields``. Fields
    may be quoted and are never trimmed. A line too short to have the key joins nothing.
    """

    def side(path: str, key: int, name: str) -> DataFrame:
        if key < 1:
            raise ValueError(f"key positions start at 1, not {key}")
        fields = spark.read.option("lineSep", "\n").text(path).select(lines.lenient_fields(F.col("value")).alias(name))
        return fields.withColumn("join_key", F.get(name, key - 1))

    pairs = side(big, big_key, "big_fields").join(side(small, small_key, "small_fields"), "join_key")
    return pairs.select("join_key", "big_fields", "small_fields")


# Runners. Those that write take the folder of their output; a rerun with the same folder
# finds the finished table there. Without one they use a new folder under the work folder.


def ratings_csv_to_parquet_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    delivered = tables.load_table(spark, root, "rating_lines")
    rows, _ = convert_rating_lines(spark, delivered, folder or new_run_dir(spark, "ratings"))
    return rows


def movies_csv_to_parquet_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    delivered = tables.load_table(spark, root, "movie_lines")
    rows, _ = convert_movie_lines(spark, delivered, folder or new_run_dir(spark, "movies"))
    return rows


def ratings_split_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return lines.split_rating_lines(tables.load_table(spark, root, "rating_lines"))


def movie_genres_csv_to_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_genres_csv_to_parquet(
        spark, tables.movie_genres(spark, root), new_run_dir(spark, "movie_genres_csv")
    )


def most_profitable_by_year_csv_job(spark: SparkSession, root: str) -> DataFrame:
    t = csv_round_trip(spark, root, new_run_dir(spark, "csv_tables"))
    return catalogue.most_profitable_by_year(t["movies"])


def share_of_users_above_csv_job(spark: SparkSession, root: str) -> DataFrame:
    t = csv_round_trip(spark, root, new_run_dir(spark, "csv_tables"))
    return rating_jobs.share_of_users_above(t["ratings"])


def genre_rating_stats_csv_job(spark: SparkSession, root: str) -> DataFrame:
    t = csv_round_trip(spark, root, new_run_dir(spark, "csv_tables"))
    return genres.genre_rating_stats(t["ratings"], t["movie_genres"])


def summary_length_by_period_csv_job(spark: SparkSession, root: str) -> DataFrame:
    t = csv_round_trip(spark, root, new_run_dir(spark, "csv_tables"))
    return catalogue.summary_length_by_period(t["movies"], t["movie_genres"])


def top_reviewer_by_genre_csv_job(spark: SparkSession, root: str) -> DataFrame:
    t = csv_round_trip(spark, root, new_run_dir(spark, "csv_tables"))
    return genres.top_reviewer_by_genre(t["ratings"], t["movie_genres"], t["movies"])
