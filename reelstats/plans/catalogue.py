"""Catalogue jobs: profit, summary length and genre membership of movies.

The catalogue is a dimension table; these jobs filter it early (the release date
and money predicates reach the Parquet scan as column filters) and join the genre
bridge only after reducing it to what the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import period, profit_pct, release_year, word_count
from reelstats.operators.groups import top_per_group
from reelstats.sources import tables

# Release date in DuckDB SQL: the first ten characters as yyyy-MM-dd, else NULL.
RELEASE_DATE_SQL = (
    "CASE WHEN regexp_matches(substr(released, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN CAST(try_strptime(substr(released, 1, 10), '%Y-%m-%d') AS DATE) END"
)


def _dated_money(movies: DataFrame) -> DataFrame:
    """Catalogue rows with a release year, cost not 0 and revenue not 0.

    One projection and one filter; the money predicates still reach the scan.
    """
    return movies.select(
        *movies.columns,
        release_year("released").alias("year"),
        profit_pct("cost", "revenue").alias("profit_pct"),
    ).where((F.col("cost") != 0) & (F.col("revenue") != 0) & F.col("year").isNotNull())


def movie_profit(movies: DataFrame) -> DataFrame:
    """Per catalogue row with money and a release date: year and percentage profit."""
    return _dated_money(movies).select("movie_id", "title", "year", "profit_pct")


MOVIE_PROFIT_SQL = f"""
SELECT movie_id, title, CAST(year({RELEASE_DATE_SQL}) AS INTEGER) AS year,
       CAST(revenue - cost AS DOUBLE) / CAST(cost AS DOUBLE) * 100 AS profit_pct
FROM movies
WHERE cost <> 0 AND revenue <> 0 AND ({RELEASE_DATE_SQL}) IS NOT NULL
"""


def most_profitable_by_year(movies: DataFrame, since: int = 2000, ties: str = "all") -> DataFrame:
    """For each release year from ``since`` on, the movie(s) with the highest profit.

    ``ties="all"`` keeps every row at the year's maximum (a repeated catalogue row
    is repeated in the output). ``ties="one"`` keeps one row per year: the lowest
    ``movie_id``, then the smallest title. The per-year maximum is a partial
    aggregation joined back, so a year with many movies is not sorted in one task.
    """
    rows = _dated_money(movies).where(F.col("year") >= since)
    if ties == "all":
        best = top_per_group(rows, ["year"], [F.col("profit_pct")], ties="all")
        return best.select(F.col("year").cast("int"), "title", "profit_pct").orderBy("year")
    if ties == "one":
        # min over (-profit, id, title): highest profit, then lowest id, then smallest title.
        one = rows.groupBy("year").agg(
            F.min(F.struct((-F.col("profit_pct")).alias("k"), "movie_id", "title", "profit_pct")).alias("w")
        )
        return one.select(F.col("year").cast("int"), "w.movie_id", "w.title", "w.profit_pct").orderBy("year")
    raise ValueError(f"ties must be 'all' or 'one', not {ties!r}")


MOST_PROFITABLE_BY_YEAR_SQL = f"""
WITH p AS (
  SELECT CAST(year({RELEASE_DATE_SQL}) AS INTEGER) AS year, movie_id, title,
         CAST(revenue - cost AS DOUBLE) / CAST(cost AS DOUBLE) * 100 AS profit_pct
  FROM movies
  WHERE cost <> 0 AND revenue <> 0 AND ({RELEASE_DATE_SQL}) IS NOT NULL
)
SELECT p.year, p.title, p.profit_pct
FROM p JOIN (SELECT year, max(profit_pct) AS m FROM p GROUP BY year) b
  ON p.year = b.year AND p.profit_pct = b.m
WHERE p.year >= 2000
ORDER BY p.year
"""

MOST_PROFITABLE_BY_YEAR_ONE_SQL = f"""
WITH p AS (
  SELECT CAST(year({RELEASE_DATE_SQL}) AS INTEGER) AS year, movie_id, title,
         CAST(revenue - cost AS DOUBLE) / CAST(cost AS DOUBLE) * 100 AS profit_pct
  FROM movies
  WHERE cost <> 0 AND revenue <> 0 AND ({RELEASE_DATE_SQL}) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY profit_pct DESC, movie_id, title) AS rn
  FROM p WHERE year >= 2000
)
SELECT year, movie_id, title, profit_pct FROM r WHERE rn = 1 ORDER BY year
"""


def summary_features(movies: DataFrame) -> DataFrame:
    """Per catalogue row: summary words and characters, release year and five-year period."""
    year = release_year("released")
    return movies.select(
        "movie_id",
        word_count("summary", missing="null").cast("int").alias("words"),
        F.char_length("summary").cast("int").alias("n_chars"),
        year.cast("int").alias("year"),
        period(year).cast("int").alias("period"),
    )


SUMMARY_FEATURES_SQL = f"""
SELECT movie_id,
       CAST(length(summary) - length(replace(summary, ' ', '')) + 1 AS INTEGER) AS words,
       CAST(length(summary) AS INTEGER) AS n_chars,
       CAST(year({RELEASE_DATE_SQL}) AS INTEGER) AS year,
       CAST(CASE WHEN year({RELEASE_DATE_SQL}) >= 2000
            THEN floor((year({RELEASE_DATE_SQL}) - 2000) / 5) + 1 END AS INTEGER) AS period
FROM movies
"""


def titles_containing(movies: DataFrame, text: str = ",") -> DataFrame:
    """Catalogue rows whose title contains ``text`` literally (by default, titles with a comma)."""
    return movies.where(F.col("title").contains(text))


def movies_in_genre(movies: DataFrame, movie_genres: DataFrame, genre: str = "Drama") -> DataFrame:
    """Catalogue rows of the movies listed under ``genre`` (exact match).

    One row per pair of a catalogue row and a matching bridge row, so repeated
    rows on either side multiply; this is a join, not a semi join.
    """
    g = movie_genres.where(F.col("genre") == F.lit(genre)).select("movie_id")
    return movies.join(g, "movie_id").select(
        "movie_id", "title", "summary", "released", "cost", "revenue", "popularity"
    )


MOVIES_IN_GENRE_SQL = """
SELECT m.movie_id, m.title, m.summary, m.released, m.cost, m.revenue, m.popularity
FROM movies m JOIN movie_genres g ON m.movie_id = g.movie_id
WHERE g.genre = 'Drama'
"""


def summary_length_by_period(
    movies: DataFrame,
    movie_genres: DataFrame,
    genre: str = "Drama",
    since: int = 2000,
    width: int = 5,
    missing: str = "zero",
    n_periods: int | None = None,
) -> DataFrame:
    """Mean summary word count per release period for one genre.

    Each catalogue row counts once per matching bridge row. The bridge is first
    reduced to one row per movie with its number of matching rows, so the join
    never multiplies rows; the mean is the weighted sum of words over the
    weighted number of pairs. ``missing`` says what a null summary adds
    (``"zero"``: 0 words but the pair counts; ``"one"``: 1 word). ``n_periods``
    pools the years after the last period as period 0.
    """
    weight = (
        movie_genres.where(F.col("genre") == F.lit(genre))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    year = release_year("released")
    kept = movies.select("movie_id", "summary", year.alias("year")).where(F.col("year") >= since)
    rows = kept.join(weight, "movie_id").select(
        period("year", since, width, n_periods).alias("period"),
        (word_count("summary", missing=missing) * F.col("w")).alias("words"),
        F.col("w"),
    )
    return (
        rows.groupBy("period")
        .agg((F.sum("words").cast("double") / F.sum("w").cast("double")).alias("mean_words"))
        .select(F.col("period").cast("int"), "mean_words")
        .orderBy("period")
    )


def _summary_length_sql(missing_words: str, period_expr: str) -> str:
    return f"""
WITH k AS (
  SELECT m.summary, CAST(year({RELEASE_DATE_SQL}) AS INTEGER) AS year
  FROM movies m JOIN movie_genres g ON m.movie_id = g.movie_id
  WHERE g.genre = 'Drama' AND year({RELEASE_DATE_SQL}) >= 2000
)
SELECT CAST({period_expr} AS INTEGER) AS period,
       CAST(sum(coalesce(length(summary) - length(replace(summary, ' ', '')) + 1, {missing_words})) AS DOUBLE)
         / count(*) AS mean_words
FROM k GROUP BY 1 ORDER BY 1
"""


SUMMARY_LENGTH_BY_PERIOD_SQL = _summary_length_sql("0", "floor((year - 2000) / 5) + 1")
SUMMARY_LENGTH_BY_PERIOD_MISSING_ONE_SQL = _summary_length_sql("1", "floor((year - 2000) / 5) + 1")
SUMMARY_LENGTH_BY_PERIOD_CAPPED_SQL = _summary_length_sql(
    "0", "CASE WHEN year >= 2020 THEN 0 ELSE floor((year - 2000) / 5) + 1 END"
)


def profit_by_genre_year(movies: DataFrame, movie_genres: DataFrame, since: int = 2000) -> DataFrame:
    """Per genre and release year from ``since`` on: movie count, money totals, mean profit.

    Identical catalogue rows count once and a repeated bridge row counts once.
    """
    rows = _dated_money(movies.distinct()).where(F.col("year") >= since)
    member = movie_genres.select("movie_id", "genre").distinct()
    return (
        rows.join(member, "movie_id")
        .groupBy("genre", "year")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.sum("cost").cast("long").alias("total_cost"),
            F.sum("revenue").cast("long").alias("total_revenue"),
            F.avg("profit_pct").alias("mean_profit_pct"),
        )
        .select("genre", F.col("year").cast("int"), "n_movies", "total_cost", "total_revenue", "mean_profit_pct")
    )


PROFIT_BY_GENRE_YEAR_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM movies),
p AS (
  SELECT movie_id, cost, revenue, CAST(year({RELEASE_DATE_SQL}) AS INTEGER) AS year,
         CAST(revenue - cost AS DOUBLE) / CAST(cost AS DOUBLE) * 100 AS profit_pct
  FROM m WHERE cost <> 0 AND revenue <> 0 AND year({RELEASE_DATE_SQL}) >= 2000
)
SELECT g.genre, p.year, count(*) AS n_movies, CAST(sum(p.cost) AS BIGINT) AS total_cost,
       CAST(sum(p.revenue) AS BIGINT) AS total_revenue, avg(p.profit_pct) AS mean_profit_pct
FROM p JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g ON p.movie_id = g.movie_id
GROUP BY g.genre, p.year
"""


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Movie ids with more than one catalogue row: row count and distinct versions."""
    versions = movies.groupBy(*movies.columns).agg(F.count(F.lit(1)).alias("c"))
    return (
        versions.groupBy("movie_id")
        .agg(F.sum("c").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


DUPLICATE_MOVIE_IDS_SQL = """
SELECT movie_id, sum(c) :: BIGINT AS n_rows, count(*) :: BIGINT AS n_versions
FROM (SELECT movie_id, title, summary, released, extra, cost, revenue, popularity, count(*) AS c
      FROM movies GROUP BY ALL)
GROUP BY movie_id HAVING sum(c) > 1
"""


# Runners: read the tables from a folder of Parquet tables and run one job.


def movie_profit_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_profit(tables.movies(spark, root))


def most_profitable_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return most_profitable_by_year(tables.movies(spark, root), ties="all")


def most_profitable_by_year_one_job(spark: SparkSession, root: str) -> DataFrame:
    return most_profitable_by_year(tables.movies(spark, root), ties="one")


def summary_features_job(spark: SparkSession, root: str) -> DataFrame:
    return summary_features(tables.movies(spark, root))


def movies_in_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return movies_in_genre(tables.movies(spark, root), tables.movie_genres(spark, root), "Drama")


def summary_length_by_period_job(spark: SparkSession, root: str) -> DataFrame:
    return summary_length_by_period(tables.movies(spark, root), tables.movie_genres(spark, root))


def summary_length_by_period_missing_one_job(spark: SparkSession, root: str) -> DataFrame:
    return summary_length_by_period(tables.movies(spark, root), tables.movie_genres(spark, root), missing="one")


def summary_length_by_period_capped_job(spark: SparkSession, root: str) -> DataFrame:
    return summary_length_by_period(tables.movies(spark, root), tables.movie_genres(spark, root), n_periods=4)


def profit_by_genre_year_job(spark: SparkSession, root: str) -> DataFrame:
    return profit_by_genre_year(tables.movies(spark, root), tables.movie_genres(spark, root))


def duplicate_movie_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_movie_ids(tables.movies(spark, root))
